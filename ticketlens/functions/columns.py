"""Column-level building blocks of the review model.

Every function returns a ``Column`` built from Spark's own expressions, so it runs inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null part of a surrogate key. It must stay exactly this value
# so that keys agree with warehouse tables already keyed by the same rule.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Separator placed between the parts of a surrogate key.
KEY_SEPARATOR = "-"


def _as_col(part) -> Column:
    return part if isinstance(part, Column) else F.col(part)


def surrogate_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', each part cast to text.

    A null part is written as ``NULL_KEY_PART``; ``concat_ws`` alone would silently skip it
    and make ``key('a', null)`` equal ``key('a')``. Literal tags are passed as
    ``F.lit('autoqa')``; plain strings name columns. Integers render as decimal digits.
    Do not pass doubles: Spark writes 1e7 as ``1.0E7``.
    """
    texts = [F.coalesce(_as_col(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *texts))


def score_to_rating(score, scale) -> Column:
    """Percentage score to whole rating points on a 1..scale range.

    ``score * scale / 100`` in double precision (multiply first), rounded half away from
    zero to a 64-bit integer. A plain cast would truncate. Null in, null out.
    """
    s = _as_col(score).cast("double")
    return F.round(s * _as_col(scale).cast("double") / F.lit(100.0)).cast("long")


def rating_to_score(rating, scale) -> Column:
    """Rating points to a percentage of the scale maximum, as an unrounded double.

    The arithmetic stays in double precision (a SQL literal ``100.0`` would be a decimal and
    round the result). A null rating gives null whatever the maximum. A non-null rating over
    a zero maximum raises an error, independent of the session's ANSI setting: the build
    must fail rather than invent a value.
    """
    r = _as_col(rating)
    m = _as_col(scale)
    return (
        F.when(r.isNull(), F.lit(None).cast("double"))
        .when(
            m == F.lit(0),
            F.raise_error(
                F.concat(
                    F.lit("rating_to_score: division by zero, rating "),
                    r.cast("string"),
                    F.lit(" with rating_max 0"),
                )
            ).cast("double"),
        )
        .otherwise(r.cast("double") * F.lit(100.0) / m.cast("double"))
    )


def sentinel_to_null(col, sentinel: int = 42) -> Column:
    """Null where the value equals the 'not applicable' sentinel; other values unchanged."""
    c = _as_col(col)
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def id_to_string(col) -> Column:
    """An integer id as decimal text, so it can share a column with text ids."""
    return _as_col(col).cast("long").cast("string")


def coalesce_default(*cols, default) -> Column:
    """The first non-null of ``cols``, else the literal ``default``."""
    return F.coalesce(*[_as_col(c) for c in cols], F.lit(default))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")

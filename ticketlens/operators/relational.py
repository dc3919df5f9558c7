"""Reusable table operators: tagging, unions, joins, deduplication and top-1 per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_and_pad(df: DataFrame, tag_col: str, tag: str, pad: Sequence[tuple[str, str]]) -> DataFrame:
    """Append a constant source tag and typed null columns that this source lacks.

    ``pad`` lists (column, type) pairs; each is added as ``NULL`` cast to the type, so the
    rows can later be stacked with a source that does have the column.
    """
    out = df.withColumn(tag_col, F.lit(tag))
    for name, dtype in pad:
        out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept. All inputs must share one schema."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def full_join_prefer_left(
    left: DataFrame,
    right: DataFrame,
    key: str,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Full outer equi-join on ``key``; null keys never match.

    The key column takes the left value, else the right one. Each column in ``shared``
    appears once, holding the left value unless it is null, then the right one. The other
    columns of both sides are kept as they are (their names must not collide).
    """
    l = left.alias("l")
    r = right.alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "full")
    cols: list[Column] = [F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key)]
    for c in shared:
        cols.append(F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c))
    skip = {key, *shared}
    cols += [F.col(f"l.{c}") for c in left.columns if c not in skip]
    cols += [F.col(f"r.{c}") for c in right.columns if c not in skip]
    return joined.select(*cols)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols`` and drop repeated rows; nulls compare equal."""
    return df.select(*cols).distinct()


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``order`` (descending, nulls oldest).

    Remaining ties are broken by the whole row, descending, so the choice does not depend
    on partitioning. All rows with a null key form one group. Spark plans the
    ``row_number() == 1`` filter as a group limit that also runs before the shuffle, so a
    key with very many rows is cut down on the map side.
    """
    ordering = [F.col(c).desc_nulls_last() for c in order]
    ordering.append(F.struct(*[F.col(c) for c in df.columns]).desc_nulls_last())
    w = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def batch_date_bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: the least and greatest value of ``col`` as ``date_min`` and ``date_max``."""
    return df.agg(F.min(col).alias("date_min"), F.max(col).alias("date_max"))


def date_range_filter(df: DataFrame, col: str, bounds: DataFrame) -> DataFrame:
    """Rows whose ``col`` lies within the one-row ``bounds`` (inclusive on both ends).

    The bounds enter as scalar subqueries (Spark evaluates the one-row aggregate once and
    merges both bounds into a single subquery), so no join is needed.
    """
    lo = bounds.select("date_min").scalar()
    hi = bounds.select("date_max").scalar()
    return df.where(F.col(col).between(lo, hi))

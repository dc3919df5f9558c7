"""Key checks of a growing table that read only its new rows.

Each load leaves a small table of its keys and how often each occurs. Such counts add up, so
the next load only has to look up its own keys among them: the failures of the whole table are
those of the last load plus the ones that the new rows caused.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ticketlens.session import materialize


class KeyFailures(NamedTuple):
    """Rows of a table, distinct non-null keys in more than one row, and rows without a key."""

    rows: int = 0
    repeated: int = 0
    null: int = 0


def key_counts(rows: DataFrame, column: str) -> DataFrame:
    """``key`` and ``n``, the rows that have it; null is a key of its own."""
    return rows.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def possible_matches(earlier: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame | None:
    """The rows of ``earlier`` that may equal a new row in ``columns``, found by comparing hashes; None if there are none.

    Loads rarely repeat what earlier ones had. So the shuffle carries eight bytes for each earlier row,
    and whole rows are only taken where hashes are equal. Both are written first, so that Spark knows how
    few they are before it plans a join with them. Where no hashes are equal, the earlier rows aren't read again.
    """
    code = F.xxhash64(*columns).alias("__code")
    shared = earlier.select(code).join(new.select(code), "__code", "left_semi").distinct()
    shared = materialize(shared, "shared-hashes")
    if shared.isEmpty():
        return None
    found = earlier.select("*", code).join(shared, "__code", "left_semi").drop("__code")
    return materialize(found, "possible-matches")


def _totals() -> list[Column]:
    """The failures among the rows behind some key counts, as aggregates over those."""
    repeated = F.count_if(F.col("key").isNotNull() & (F.col("n") > 1))
    null = F.sum(F.when(F.col("key").isNull(), F.col("n")))
    return [F.sum("n").alias("rows"), repeated.alias("repeated"), null.alias("null")]


def write_key_counts(counts: DataFrame, path: str) -> tuple[DataFrame, KeyFailures]:
    """Write key counts; return them and the failures among their own rows, which are summed up on the way."""
    seen = Observation()
    counts.observe(seen, *_totals()).write.parquet(path)
    found = seen.get  # nothing for a plan that Spark knew to give no rows
    own = KeyFailures(*(found.get(name) or 0 for name in KeyFailures._fields))
    return counts.sparkSession.read.schema(counts.schema).parquet(path), own


def merge_failures(
    before: KeyFailures, new: DataFrame, earlier: DataFrame | None = None, own: KeyFailures | None = None
) -> KeyFailures:
    """The failures of a table after a load.

    ``before`` has those ahead of the load, ``new`` the load's key counts, and ``earlier`` the
    counts of all loads before it, in any number of rows for a key; keys that the load lacks may be
    missing there. ``own`` has the failures among the load's rows alone, if they are known.
    """
    own = own or KeyFailures(*(n or 0 for n in new.agg(*_totals()).first()))
    rows, repeated, null = (a + b for a, b in zip(before, own, strict=True))
    if earlier is not None:
        # A key counts once: when it comes for the second time, be it in this load or over two.
        known = earlier.groupBy("key").agg(F.sum("n").alias("old"))
        again = new.join(known, "key").agg(F.count_if(F.col("old") == 1), F.count_if(F.col("n") > 1)).first()
        repeated += again[0] - again[1]
    return KeyFailures(rows, repeated, null)

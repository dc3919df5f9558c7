"""Key checks on built tables: 'unique' and 'not_null', singly or as a suite.

Each check returns the failing rows or values, so an empty result means the check passes.
The suite computes both checks of a column in a single aggregation per table: one pass
counts null rows and, through a partial (map-side) aggregation by key, the keys seen more
than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.relational import union_all


class ChecksFailed(Exception):
    """Raised when at least one key check fails."""


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-null value of ``col`` seen in more than one row, with its row count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """The rows whose ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_suite(tables: dict[str, DataFrame], checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Run (model, column, check) triples over named tables and report each one.

    Output: model, column_name, check_name, failures, passed — one row per check, in the
    order given, whether or not other checks fail. Each checked column is aggregated once:
    rows are counted per key value (partially, before the shuffle), and one pass over those
    counts gives both the repeated keys and the null rows. The per-column results are then
    unpivoted into one row per check.
    """
    for _, _, check in checks:
        if check not in ("unique", "not_null"):
            raise ValueError(f"unknown check {check!r}")
    columns = list(dict.fromkeys((model, column) for model, column, _ in checks))
    per_column = []
    for model, column in columns:
        per_key = tables[model].groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
        per_column.append(
            per_key.agg(
                F.count(F.when(F.col(column).isNotNull() & (F.col("__n") > 1), 1)).alias("unique"),
                F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("__n"))), F.lit(0)).alias("not_null"),
            ).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "unique", "not_null")
        )
    wide = union_all(*per_column)
    long = wide.select(
        "model",
        "column_name",
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("check_name"), F.col("unique").cast("long").alias("failures")),
                F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").cast("long").alias("failures")),
            )
        ).alias("c"),
    ).select("model", "column_name", "c.*")
    order = F.create_map(*[x for i, (m, c, k) in enumerate(checks) for x in (F.lit(f"{m}|{c}|{k}"), F.lit(i))])
    position = F.element_at(order, F.concat_ws("|", "model", "column_name", "check_name"))
    # A handful of report rows: order them in one partition rather than range-partitioning,
    # which would sample (and so recompute) every checked table first.
    return (
        long.withColumn("__order", position)
        .where(F.col("__order").isNotNull())
        .withColumn("passed", F.col("failures") == 0)
        .coalesce(1)
        .sortWithinPartitions("__order")
        .select("model", "column_name", "check_name", "failures", "passed")
    )

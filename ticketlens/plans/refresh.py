"""Keep the support-quality model current by adding deliveries of new source rows.

Reviews and ratings only ever gain rows, so a delivery writes its own and leaves the others
alone. Root causes gain the pairs that no earlier delivery had. Tickets and categories are
merged: the latest state, and the greatest name and weight, of the old and the new rows.

Rows lie in storage tables with one partition for each delivery. What users read are views over
them with exactly the model's columns. A delivery is written to new folders first, and one
catalog change then adds or replaces its partition. So a stop leaves every table readable, and
running the delivery again replaces what the stopped run had added. A run is remembered, with its
report, once all tables have its rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.key_counts import KeyFailures, key_counts, merge_failures, possible_matches, write_key_counts
from ticketlens.operators.relational import latest_per_key
from ticketlens.plans import marts, staging
from ticketlens.plans.publish import write_table
from ticketlens.session import ensure_database

RUNS = (
    "delivery date, table_name string, table_rows bigint, repeated_keys bigint, null_keys bigint, "
    "run int, keys string"
)
_KEYS = {table: column for table, column, _ in marts.MODEL_CHECKS}
_BUILDERS = {name: (builder, inputs) for name, builder, inputs in marts.MODEL_TABLES}


def finished_runs(spark: SparkSession, work: str) -> DataFrame:
    """One row for each finished delivery and table, with the table's rows and key failures after it."""
    try:
        return spark.read.schema(RUNS).parquet(f"{work}/runs")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS)


def _storage(database: str, table: str) -> str:
    return f"{database}.{table}_deliveries"


def _written(rows: DataFrame, table: str, delivery: dt.date, work: str) -> tuple[DataFrame, str]:
    """Write rows to a folder of their own; return them as written, and the folder."""
    path = f"{work}/{table}/{delivery}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def _add_partition(rows: DataFrame, path: str, database: str, table: str, delivery: dt.date) -> None:
    """Make the rows in a folder the delivery's partition of a table."""
    spark, storage = rows.sparkSession, _storage(database, table)
    if not spark.catalog.tableExists(storage):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {storage} ({columns}, delivery string) USING parquet PARTITIONED BY (delivery)")
    partition = f"PARTITION (delivery = '{delivery}')"
    spark.sql(f"ALTER TABLE {storage} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {storage} {partition} SET LOCATION '{path}'")
    spark.catalog.refreshTable(storage)
    names = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT {names} FROM {storage}")


def _stored_alike(pairs: DataFrame, database: str, table: str, delivery: dt.date) -> DataFrame | None:
    """Root causes of other deliveries that may have a key of the new ones; None if there are none.

    Equal pairs have equal keys, so these serve both to leave out known pairs and to check the keys.
    """
    spark = pairs.sparkSession
    if not spark.catalog.tableExists(_storage(database, table)):
        return None
    others = spark.table(_storage(database, table)).where(F.col("delivery") != str(delivery))
    return possible_matches(others, pairs, [_KEYS[table]])


def _unseen_pairs(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Root causes that no other delivery holds."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in pairs.columns]
    return pairs.alias("new").join(stored.alias("old"), same, "left_anti")


def _merge(new: DataFrame, database: str, table: str, merged) -> DataFrame:
    """Replace a table by ``merged`` of its rows and the new ones."""
    spark, name = new.sparkSession, f"{database}.{table}"
    rows = spark.table(name).unionByName(new) if spark.catalog.tableExists(name) else new
    write_table(merged(rows), database, table)
    return spark.table(name)


def _refresh_tickets(database: str, new: DataFrame) -> DataFrame:
    """The latest state of each ticket; whole staged rows are kept, since they decide ties."""
    states = _merge(new, database, "ticket_states", lambda rows: latest_per_key(rows, "external_ticket_id", ["imported_at", "updated_at"]))
    shown = marts.fact_conversations(new).columns
    new.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {database}.fact_conversations AS SELECT {', '.join(shown)} FROM {database}.ticket_states"
    )
    return states


def _refresh_categories(database: str, auto: DataFrame, manual: DataFrame) -> DataFrame:
    """Greatest names and weights are greatest among those of the old and the new rows."""
    auto = _merge(auto.select("category_id", "category_name"), database, "auto_categories", marts.auto_categories)
    weight = ("category_weight", "weight")
    manual = _merge(
        manual.select("category_id", "category_name", F.col("weight").alias("category_weight")),
        database,
        "manual_categories",
        lambda rows: marts.manual_categories(rows.withColumnRenamed(*weight)),
    )
    write_table(marts.dim_category(auto, manual.withColumnRenamed(*weight)), database, "dim_category")
    return auto.sparkSession.table(f"{database}.dim_category")


def refresh_model(sources: dict[str, DataFrame], delivery: dt.date, database: str, work: str) -> DataFrame:
    """Add one delivery of new rows to the six model tables in ``database``; return all runs' reports.

    ``sources`` has the new rows of each source table, and ``work`` is a lasting folder for the
    rows and what is remembered between runs. After the run, the tables hold what a full build makes
    of all rows delivered so far. A delivery that was finished before changes nothing. Runs must
    follow one another; they may come from different sessions that share the catalog.
    """
    spark = next(iter(sources.values())).sparkSession
    done = finished_runs(spark, work).collect()  # six small rows for each run
    if any(r.delivery == delivery for r in done):
        return finished_runs(spark, work)
    ensure_database(spark, database)
    staged = {view: stage(sources[source]) for view, _, stage, source in staging.STAGING_MODELS}
    run = 1 + max((r.run for r in done), default=0)
    finished = sorted({str(r.delivery) for r in done})
    last = {r.table_name: KeyFailures(r.table_rows, r.repeated_keys, r.null_keys) for r in done if r.run == run - 1}

    def refreshed(table: str) -> tuple:
        builder, inputs = _BUILDERS[table]
        new = [staged[i] for i in inputs]
        if table == "dim_category":
            return delivery, table, _refresh_categories(database, *new).count(), None, None, run, None
        if table == "fact_conversations":
            found = merge_failures(KeyFailures(), key_counts(_refresh_tickets(database, *new), _KEYS[table]))
            return delivery, table, *found, run, None
        column = _KEYS[table]
        rows, path = _written(builder(*new), table, delivery, work)
        earlier = None
        if table == "fact_rating_rootcause_autoqa":
            stored = _stored_alike(rows, database, table, delivery)
            if stored is not None:
                rows, path = _written(_unseen_pairs(rows, stored), table, delivery, work)
                earlier = key_counts(stored.where(F.col("delivery").isin(finished)), column)
        _add_partition(rows, path, database, table, delivery)
        keys = f"{work}/keys/{table}-{uuid.uuid4().hex[:12]}"
        counts, own = write_key_counts(key_counts(rows, column), keys)
        known = [r.keys for r in done if r.table_name == table]
        if known and table != "fact_rating_rootcause_autoqa":
            earlier = possible_matches(spark.read.schema(counts.schema).parquet(*known), counts, ["key"])
        return delivery, table, *merge_failures(last.get(table, KeyFailures()), counts, earlier, own), run, keys

    with ThreadPoolExecutor(len(_BUILDERS)) as pool:
        report = list(pool.map(refreshed, _BUILDERS))
    spark.createDataFrame(report, RUNS).coalesce(1).write.mode("append").parquet(f"{work}/runs")
    return finished_runs(spark, work)

"""Jobs over billing exports: parsing, validation, typing, loading and subscription reports.

Every job reads the ``subscription_exports`` table of ``data_dir`` (file_name, landed_at,
body). Parsing, and the typed records of every parseable file, are materialised once per
job under the checkpoint folder so that validation rounds and per-file loads do not parse
documents again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import utc_date
from ticketlens.plans import revenue
from ticketlens.plans import subscriptions as subs
from ticketlens.session import materialize, scratch_dir, use_utc
from ticketlens.sources import exports
from ticketlens.sources.tables import read_table
from ticketlens.streaming import subscription_load

# Moment used by the as-of view of the subscription table.
AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "subscription_exports")


def parsed_exports(spark: SparkSession, data_dir: str) -> subs.Exports:
    """Parse every export once (documents are materialised), then check and type them."""
    documents = materialize(exports.parse_documents(_exports(spark, data_dir)), "export-documents")
    checks = materialize(subs.file_checks(documents), "export-checks")
    records = materialize(subs.conform_elements(exports.list_elements(documents)), "export-records")
    return subs.Exports(documents, checks, records)


def _accepted(spark, data_dir):
    parsed = parsed_exports(spark, data_dir)
    rejected = subs.quarantine(parsed)
    rejected = materialize(rejected, "export-rejected")
    return parsed, rejected, subs.accepted_records(parsed, rejected), subs.accepted_files(parsed, rejected)


def _with_position(records: DataFrame, *cols: str) -> DataFrame:
    return records.select("file_name", "position", *cols)


def export_scan(spark, data_dir):
    """Elements of every strict-JSON export; other files give no rows."""
    docs = exports.parse_documents(_exports(spark, data_dir), allow_literals=False)
    return exports.element_summary(exports.list_elements(docs))


def literal_export_ingest(spark, data_dir):
    """Elements of every export written as JSON or as a Python literal."""
    docs = exports.parse_documents(_exports(spark, data_dir))
    return exports.element_summary(exports.list_elements(docs))


def export_quarantine(spark, data_dir):
    """Rejected export files with the first reason found.

    Only each element's id is needed to find repeated matched ids, so the elements are not
    typed here.
    """
    documents = materialize(exports.parse_documents(_exports(spark, data_dir)), "export-documents")
    checks = materialize(subs.file_checks(documents), "export-checks")
    ids = exports.list_elements(documents).select(
        "file_name", "landed_at", F.expr("try_variant_get(element, '$.subscription.id', 'string')").alias("id")
    )
    return subs.quarantine(subs.Exports(documents, checks, ids))


def flatten_export(spark, data_dir):
    """One record per element of accepted files: subscription id, status, customer."""
    parsed, rejected, _, _ = _accepted(spark, data_dir)
    docs = parsed.documents.join(rejected.select("file_name"), "file_name", "left_anti")
    elements = exports.list_elements(docs)
    return elements.select(
        "file_name",
        "position",
        F.expr("try_variant_get(element, '$.subscription.id', 'string')").alias("id"),
        F.expr("try_variant_get(element, '$.subscription.status', 'string')").alias("status"),
        F.expr("try_variant_get(element, '$.subscription.customer_id', 'string')").alias("customer_id"),
        F.coalesce(F.expr("to_json(variant_get(element, '$.customer'))"), F.lit("null")).alias("customer"),
        (F.size(F.expr("try_variant_get(element, '$.subscription', 'map<string, variant>')")) + 1).cast("int").alias("key_count"),
    )


def nested_to_json(spark, data_dir):
    _, _, records, _ = _accepted(spark, data_dir)
    return _with_position(records, "customer", *subs.JSON_KEYS)


def epoch_to_timestamp(spark, data_dir):
    _, _, records, _ = _accepted(spark, data_dir)
    return _with_position(records, *subs.EPOCH_KEYS)


def partition_date(spark, data_dir):
    _, _, records, _ = _accepted(spark, data_dir)
    return _with_position(records, "created_at", "created_date")


def conform_schema(spark, data_dir):
    _, _, records, _ = _accepted(spark, data_dir)
    return _with_position(records, *subs.COLUMN_NAMES)


def batch_date_bounds(spark, data_dir):
    _, _, records, files = _accepted(spark, data_dir)
    per_file = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("created_date").alias("date_min"), F.max("created_date").alias("date_max")
    )
    return files.join(per_file, "file_name", "left").select(
        "file_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "date_min", "date_max"
    )


def date_range_filter(spark, data_dir):
    """Each accepted batch filtered to its own date bounds; reports rows in and kept."""
    _, _, records, files = _accepted(spark, data_dir)
    bounds = records.groupBy("file_name").agg(F.min("created_date").alias("date_min"), F.max("created_date").alias("date_max"))
    kept = records.join(bounds, "file_name").where(F.col("created_date").between(F.col("date_min"), F.col("date_max")))
    rows_in = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_kept = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_kept"))
    return (
        files.join(rows_in, "file_name", "left")
        .join(rows_kept, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
        )
    )


def merge_match(spark, data_dir):
    _, _, records, files = _accepted(spark, data_dir)
    return subs.merge_statistics(records, files)


def _file_order(files: DataFrame) -> list[str]:
    """Accepted file names in load order. One small row per file reaches the driver."""
    return [r.file_name for r in files.orderBy("landed_at", "file_name").select("file_name").collect()]


def _new_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh database under the checkpoint folder and a table name inside it."""
    root = scratch_dir(spark, purpose)
    db = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
    return root, f"{db}.subscriptions"


def landing_overwrite(spark, data_dir):
    """Land every accepted file in turn; return the landing table after the last one."""
    _, _, records, files = _accepted(spark, data_dir)
    landing = scratch_dir(spark, "landing") + "/landing"
    names = _file_order(files)
    for name in names:
        subs.land_batch(records.where(F.col("file_name") == name), landing)
    if not names:
        return spark.createDataFrame([], subs.table_ddl())
    return spark.read.parquet(landing).select(*subs.COLUMN_NAMES)


def partitioned_table_create(spark, data_dir):
    """Create the target table twice (the second call changes nothing) and describe it."""
    _, _, records, files = _accepted(spark, data_dir)
    root, table = _new_table(spark, "target")
    subs.create_table(spark, table)
    names = _file_order(files)
    if names:
        subs.upsert_batch(
            spark, table, records.where(F.col("file_name") == names[0]), f"{root}/landing", f"{root}/staging-0"
        )
    before = spark.table(table).count()
    created_again = subs.create_table(spark, table)
    if created_again or spark.table(table).count() != before:
        raise RuntimeError("creating an existing table changed it")
    columns = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def _load_files(spark, records: DataFrame, names: list[str], purpose: str) -> str:
    root, table = _new_table(spark, purpose)
    subs.create_table(spark, table)
    subs.upsert_files(spark, table, records, names, table.rsplit(".", 1)[0] + ".landing", root)
    return table


def merge_upsert(spark, data_dir):
    """Load the first accepted file into an empty table, then upsert the second into it."""
    _, _, records, files = _accepted(spark, data_dir)
    root, table = _new_table(spark, "upsert")
    subs.create_table(spark, table)
    for i, name in enumerate(_file_order(files)[:2]):
        subs.upsert_batch(
            spark, table, records.where(F.col("file_name") == name), f"{root}/landing", f"{root}/staging-{i}"
        )
    return spark.table(table).select(*subs.COLUMN_NAMES)


def subscription_export_load(spark, data_dir):
    """Apply every accepted export file, in load order, to a new partitioned table.

    Rejected files are kept, with their reason, in a ``quarantine`` table beside the target.
    """
    _, rejected, records, files = _accepted(spark, data_dir)
    table = _load_files(spark, records, _file_order(files), "subscriptions")
    rejected.write.mode("overwrite").saveAsTable(table.rsplit(".", 1)[0] + ".quarantine")
    return spark.table(table).select(*subs.COLUMN_NAMES)


def subscription_daily_load(spark, data_dir, table: str | None = None, work: str | None = None):
    """Load the exports day by day, in one run for each UTC day on which files landed; report the runs.

    Runs with the same ``table`` and lasting folder ``work`` go on where the last one stopped, from
    any session that shares the catalog. Without them the load starts afresh in a new table.
    """
    if (table is None) != (work is None):
        raise ValueError("a lasting table needs a lasting work folder, and the reverse")
    if work is None:
        work, table = _new_table(spark, "daily")
    landed = _exports(spark, data_dir)
    days = subscription_load.open_days(spark, landed, work)
    if days:  # the files of all waiting days are parsed together; each day's run then applies its own
        waiting = landed.where(utc_date("landed_at").isin(days))
        prepared = subscription_load.prepare(waiting, f"{work}/ledger", f"{work}/work/{uuid.uuid4().hex}")
    for day in days:
        subscription_load.run_day(spark, landed, day, table, work, prepared)
    return subscription_load.daily_runs(spark, work)


def subscription_backfill(spark, data_dir):
    """Load every accepted export file into a new partitioned table in one declarative pass."""
    _, _, records, _ = _accepted(spark, data_dir)
    _, table = _new_table(spark, "backfill")
    subs.backfill(spark, table, records)
    return spark.table(table).select(*subs.COLUMN_NAMES)


def _subset(parsed: subs.Exports, keep) -> subs.Exports:
    return subs.Exports(parsed.documents.where(keep), parsed.checks.where(keep), parsed.records.where(keep))


def subscription_catchup_load(spark, data_dir, as_of: dt.datetime = AS_OF):
    """Restore the table as of ``as_of`` in one pass, then catch up on every later file in one pass.

    The result equals loading every file one at a time (``subscription_export_load``).
    """
    parsed = parsed_exports(spark, data_dir)
    early = F.col("landed_at") <= F.lit(as_of)
    before = _subset(parsed, early)
    root, table = _new_table(spark, "catchup")
    rejected = subs.quarantine(before)
    subs.backfill(spark, table, subs.accepted_records(before, rejected))
    subs.catch_up(spark, table, _subset(parsed, ~early), f"{root}/catch-up")
    return spark.table(table).select(*subs.COLUMN_NAMES)


def loaded_table(spark, data_dir) -> DataFrame:
    """The table the full load produces, computed in one declarative pass."""
    _, _, records, _ = _accepted(spark, data_dir)
    return subs.replay(records)


def subscription_versions(spark, data_dir):
    _, _, records, _ = _accepted(spark, data_dir)
    return subs.versions(records)


def subscription_state_asof(spark, data_dir, as_of: dt.datetime = AS_OF):
    _, _, records, _ = _accepted(spark, data_dir)
    table = subs.replay(records.where(F.col("landed_at") <= F.lit(as_of)))
    return table.where(F.col("id").isNotNull()).select("id", "status", "mrr", "currency_code", "updated_at", "created_date")


def subscription_status_transitions(spark, data_dir):
    return subs.status_transitions(subscription_versions(spark, data_dir))


def stale_overwrites(spark, data_dir):
    _, _, records, _ = _accepted(spark, data_dir)
    return subs.stale_overwrites(records)


def mrr_by_currency(spark, data_dir):
    t = loaded_table(spark, data_dir).where(~F.coalesce(F.col("deleted"), F.lit(False)))
    return t.groupBy("currency_code", "status").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.sum("mrr").cast("long").alias("mrr_total")
    )


def daily_new_subscriptions(spark, data_dir):
    t = loaded_table(spark, data_dir)
    return t.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.countDistinct("customer_id").alias("customers")
    )


def subscription_customer_mrr(spark, data_dir):
    t = loaded_table(spark, data_dir).where(
        ~F.coalesce(F.col("deleted"), F.lit(False)) & F.col("status").isin("active", "non_renewing")
    )
    return t.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("mrr").cast("long").alias("mrr_total"),
        F.countDistinct("currency_code").alias("currencies"),
    )


def mrr_movements_monthly(spark, data_dir):
    """New, reactivated, expanded, contracted and churned revenue of each month and currency."""
    _, _, records, _ = _accepted(spark, data_dir)
    return revenue.mrr_movements(records)


def subscription_line_items(spark, data_dir):
    """What every subscription of the loaded table is billed for, one row per item."""
    return revenue.line_items(loaded_table(spark, data_dir))

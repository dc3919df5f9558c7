"""Subscription exports: validation, typing, replay and per-file upsert.

Files are batches applied in load order (``landed_at``, then ``file_name``) to a table keyed
on ``id`` and partitioned by ``created_date``. A batch replaces every table row whose id it
holds (whole rows, nulls included, even when the batch row is older), inserts the rest and
deletes nothing; a null id never matches. A file is rejected whole for the first problem
found (see ``REASONS``).

Equivalent ways to get the table:

* ``upsert_batch`` applies one file to a physical table: the batch is landed (overwriting the
  landing folder), the affected partitions — the batch's own dates plus the old dates of the
  ids it replaces — are merged with one full outer join on id, staged, and written back by
  dynamic partition overwrite; partitions left empty are dropped. Only affected partitions
  are read (the semi-join on the partition column prunes the scan) and rewritten.
  ``upsert_files`` lands many files one by one and merges them together.
* ``replay`` computes the table after any prefix of files in one declarative pass, with one
  shuffle by id: an id keeps the row count its first accepted file gave it and the values of
  its last accepted file. Reports, version history and as-of views use it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions import utc_date
from ticketlens.operators.relational import batch_date_bounds, date_range_filter
from ticketlens.session import materialize
from ticketlens.sources import exports

# The declared columns of the subscription table, in table order, with their Spark types.
# customer and created_date are not subscription keys: customer comes from the element,
# created_date is derived from created_at.
TABLE_COLUMNS: list[tuple[str, str]] = [
    ("customer", "string"),
    ("id", "string"),
    ("billing_period", "bigint"),
    ("billing_period_unit", "string"),
    ("customer_id", "string"),
    ("status", "string"),
    ("current_term_start", "timestamp"),
    ("current_term_end", "timestamp"),
    ("next_billing_at", "timestamp"),
    ("created_at", "timestamp"),
    ("started_at", "timestamp"),
    ("activated_at", "timestamp"),
    ("created_from_ip", "string"),
    ("updated_at", "timestamp"),
    ("has_scheduled_changes", "boolean"),
    ("channel", "string"),
    ("resource_version", "bigint"),
    ("deleted", "boolean"),
    ("object", "string"),
    ("coupon", "string"),
    ("currency_code", "string"),
    ("subscription_items", "string"),
    ("item_tiers", "string"),
    ("coupons", "string"),
    ("due_invoices_count", "bigint"),
    ("due_since", "timestamp"),
    ("total_dues", "bigint"),
    ("mrr", "bigint"),
    ("exchange_rate", "double"),
    ("base_currency_code", "string"),
    ("has_scheduled_advance_invoices", "boolean"),
    ("create_pending_invoices", "boolean"),
    ("auto_close_invoices", "boolean"),
    ("auto_collection", "string"),
    ("offline_payment_method", "string"),
    ("created_date", "date"),
]
COLUMN_NAMES = [c for c, _ in TABLE_COLUMNS]
PARTITION_COLUMN = "created_date"

# Subscription keys stored as JSON text.
JSON_KEYS = ["subscription_items", "item_tiers", "coupons"]
# Subscription keys holding epoch seconds, stored as timestamps. resource_version is not one.
EPOCH_KEYS = [
    "current_term_start",
    "current_term_end",
    "next_billing_at",
    "created_at",
    "started_at",
    "activated_at",
    "updated_at",
    "due_since",
]
# The 34 declared subscription keys.
DECLARED_KEYS = [c for c in COLUMN_NAMES if c not in ("customer", "created_date")]

# Rejection reasons, in the order they are tested; a file gets the first that applies.
REASONS = [
    "unparseable",
    "no_list",
    "no_subscription",
    "customer_in_subscription",
    "undeclared_key",
    "missing_created_at",
    "bad_epoch",
    "created_date_supplied",
    "bad_type",
    "repeated_matched_id",
]

# Epoch seconds of the years 1 to 9999. The first is also the arrival time given to stored rows
# that act as the first batch of a replay.
EARLIEST_SECONDS, LATEST_SECONDS = -62135596800, 253402300799

_NUMBER_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
_INTEGRAL_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


def load_order() -> Column:
    """Sort key of files: arrival time, then file name."""
    return F.struct(F.col("landed_at"), F.col("file_name"))


def _sub(key: str) -> str:
    return f"variant_get(element, '$.subscription.{key}')"


def _kind(name: str, dtype: str) -> str:
    if name in EPOCH_KEYS:
        return "epoch"
    if name in JSON_KEYS:
        return "json"
    return dtype


# Kind of each subscription key: epoch, json, or the Spark type its value must fit.
KEY_KINDS = {name: _kind(name, dtype) for name, dtype in TABLE_COLUMNS if name in DECLARED_KEYS}


def _entry_rank() -> Column:
    """Per subscription entry (key, value): index into REASONS of its problem, or null."""
    kinds = F.create_map(*[x for k, v in KEY_KINDS.items() for x in (F.lit(k), F.lit(v))])
    kind = F.element_at(kinds, F.col("key"))
    vtype = F.expr("schema_of_variant(value)")
    is_number = vtype.rlike(_NUMBER_PATTERN)
    digits = (vtype == "STRING") & F.expr("variant_get(value, '$', 'string')").rlike("^[0-9]+$")
    whole = F.expr("try_variant_get(value, '$', 'bigint')").isNotNull()
    seconds = F.expr("try_variant_get(value, '$', 'decimal(38,9)')")
    in_range = F.coalesce(seconds.between(EARLIEST_SECONDS, LATEST_SECONDS), F.lit(False))
    fits = (
        F.when(kind == "string", vtype == "STRING")
        .when(kind == "bigint", vtype.rlike(_INTEGRAL_PATTERN) & whole)
        .when(kind == "double", is_number)
        .when(kind == "boolean", vtype == "BOOLEAN")
        .otherwise(F.lit(True))
    )
    return (
        F.when(F.col("key") == "customer", F.lit(3))
        .when(kind.isNull() & (F.col("key") != "created_date"), F.lit(4))
        .when((kind == "epoch") & ~((is_number | digits) & in_range), F.lit(6))
        .when(F.col("key") == "created_date", F.lit(7))
        .when((vtype != "VOID") & ~fits, F.lit(8))
    )


def file_checks(documents: DataFrame) -> DataFrame:
    """Per file: file_name, landed_at, static_reason (null when no per-file problem is found).

    Covers every reason but 'repeated_matched_id', which depends on earlier files. Elements
    are checked as a whole (is there a subscription object, does it have created_at) and
    entry by entry (each key and the type of its value); a file's reason is the least
    index found among all its elements and entries.
    """
    elements = exports.list_elements(documents).select(
        "file_name",
        F.coalesce(
            F.expr("schema_of_variant(variant_get(element, '$.subscription'))").startswith("OBJECT"), F.lit(False)
        ).alias("is_object"),
        F.expr("try_variant_get(element, '$.subscription', 'map<string, variant>')").alias("sub_map"),
    )
    element_rank = elements.select(
        "file_name",
        F.when(~F.col("is_object"), F.lit(2))
        .when(~F.map_contains_key("sub_map", F.lit("created_at")), F.lit(5))
        .alias("rank"),
    )
    entries = elements.where("is_object").select("file_name", F.explode("sub_map").alias("key", "value"))
    entry_rank = entries.select("file_name", _entry_rank().alias("rank"))
    ranks = element_rank.unionByName(entry_rank).groupBy("file_name").agg(F.min("rank").alias("rank"))
    file_rank = (
        F.when(F.col("spelling").isNull(), F.lit(0))
        .when(F.col("unlisted"), F.lit(1))
        .otherwise(F.col("rank"))
    )
    reasons = F.array(*[F.lit(r) for r in REASONS])
    return (
        documents.select("file_name", "landed_at", "spelling", F.isnull("elements").alias("unlisted"))
        .join(ranks, "file_name", "left")
        .select(
            "file_name",
            "landed_at",
            F.when(file_rank.isNotNull(), F.element_at(reasons, (file_rank + 1).cast("int"))).alias("static_reason"),
        )
    )


def conform_elements(elements: DataFrame) -> DataFrame:
    """Type each element of an accepted file into the 36 table columns.

    Keeps file_name, landed_at and position in front. JSON text is compact with sorted keys;
    it compares equal to the source by parsed value. Epochs are truncated to whole seconds.
    """
    cols: list[Column] = []
    for name, dtype in TABLE_COLUMNS:
        if name == "customer":
            c = F.coalesce(F.expr("to_json(variant_get(element, '$.customer'))"), F.lit("null"))
        elif name == "created_date":
            c = utc_date(F.col("created_at"))
        elif name in JSON_KEYS:
            c = F.expr(f"to_json({_sub(name)})")
        elif name in EPOCH_KEYS:
            seconds = F.expr(f"try_variant_get(element, '$.subscription.{name}', 'decimal(38,9)')").cast("long")
            # Files with other epochs are rejected; their records must not stop the load.
            c = F.when(seconds.between(EARLIEST_SECONDS, LATEST_SECONDS), F.timestamp_seconds(seconds))
        else:
            c = F.expr(f"try_variant_get(element, '$.subscription.{name}', '{dtype}')")
        cols.append(c.cast(dtype).alias(name))
    base = elements.select("file_name", "landed_at", "position", *cols[:-1])
    return base.withColumn("created_date", utc_date(F.col("created_at")))


@dataclass
class Exports:
    """Parsed exports of one source: per-file checks and typed records of every parseable file."""

    documents: DataFrame
    checks: DataFrame
    records: DataFrame


def read_exports(exports_df: DataFrame) -> Exports:
    documents = exports.parse_documents(exports_df)
    checks = file_checks(documents)
    records = conform_elements(exports.list_elements(documents))
    return Exports(documents, checks, records)


def quarantine(parsed: Exports, held_ids: DataFrame | None = None) -> DataFrame:
    """Rejected files: file_name, landed_at, reason.

    'repeated_matched_id' depends on which earlier files were accepted, so it is resolved as
    a fixpoint: a file is rejected when an id it repeats occurs in an accepted earlier file.
    Each round finds the earliest accepted file of every id that some file repeats, with one row
    for each id and file and never a pair of files; the rounds stop when the rejected set no
    longer changes. A file's status depends on earlier files only, so it is final after at most
    as many rounds as there are files before it that repeat ids: the loop always ends, with the
    exact answer.

    ``held_ids`` (one column ``id``) are ids a non-empty target already holds before the
    first of these files; a file repeating one of them is always rejected.
    """
    ok_files = parsed.checks.where(F.col("static_reason").isNull()).select("file_name")
    recs = parsed.records.join(ok_files, "file_name", "left_semi").where(F.col("id").isNotNull())
    counts = recs.groupBy("id", "file_name", load_order().alias("order")).agg(F.count(F.lit(1)).alias("n"))
    # Only ids that some file repeats can reject a file.
    seen = counts.join(counts.where(F.col("n") > 1).select("id").distinct(), "id", "left_semi").cache()
    repeated = seen.where(F.col("n") > 1)
    base = repeated.select("file_name").limit(0)
    if held_ids is not None:
        base = repeated.join(held_ids.select("id").distinct(), "id", "left_semi").select("file_name").distinct()
    rejected = base = base.cache()
    size, converged = base.count(), repeated.isEmpty()
    while not converged:
        accepted = seen.join(rejected, "file_name", "left_anti")
        first = accepted.groupBy("id").agg(F.min("order").alias("first"))
        late = repeated.join(first, "id").where(F.col("first") < F.col("order")).select("file_name")
        now = late.unionByName(base).distinct().cache()
        previous, size = size, now.count()
        converged = size == previous and now.exceptAll(rejected).isEmpty()
        rejected = now
    seen.unpersist()
    by_repeat = rejected.select("file_name", F.lit("repeated_matched_id").alias("repeat_reason"))
    return (
        parsed.checks.join(by_repeat, "file_name", "left")
        .select("file_name", "landed_at", F.coalesce("static_reason", "repeat_reason").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted_records(parsed: Exports, rejected: DataFrame) -> DataFrame:
    """Typed records of accepted files, with file_name, landed_at and position in front."""
    return parsed.records.join(rejected.select("file_name"), "file_name", "left_anti")


def accepted_files(parsed: Exports, rejected: DataFrame) -> DataFrame:
    return parsed.checks.join(rejected.select("file_name"), "file_name", "left_anti").select("file_name", "landed_at")


def replay(records: DataFrame) -> DataFrame:
    """The table after applying the files of ``records`` in load order, in one pass.

    For a non-null id: the row count its first file gave it, with the values of its last file
    (if that is the first file, its rows as they are). Null ids are all inserted.
    """
    keyed = records.where(F.col("id").isNotNull()).withColumn("__order", load_order())
    per_file = keyed.groupBy("id", "__order").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("id")
    spans = per_file.select(
        "id",
        "__order",
        F.min("__order").over(w).alias("__first"),
        F.max("__order").over(w).alias("__last"),
        F.min_by("__n", "__order").over(w).alias("__copies"),
    ).where(F.col("__order") == F.col("__last"))
    latest = keyed.join(spans, ["id", "__order"])
    repeat = F.when(F.col("__first") == F.col("__last"), F.lit(1)).otherwise(F.col("__copies"))
    kept = latest.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), repeat.cast("int")))).select(*COLUMN_NAMES)
    nulls = records.where(F.col("id").isNull()).select(*COLUMN_NAMES)
    return kept.unionByName(nulls)


def versions(records: DataFrame) -> DataFrame:
    """Every record with a non-null id and the interval in which its file's version was current."""
    keyed = records.where(F.col("id").isNotNull()).withColumn("__order", load_order())
    files = keyed.select("id", "__order", "landed_at").distinct()
    w = Window.partitionBy("id").orderBy("__order")
    nxt = files.select("id", "__order", F.lead("landed_at").over(w).alias("valid_to"))
    return keyed.join(nxt, ["id", "__order"]).select(
        "id",
        "file_name",
        "position",
        "landed_at",
        "updated_at",
        "status",
        "mrr",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
    )


def status_transitions(version_rows: DataFrame) -> DataFrame:
    """Monthly counts of status changes between consecutive versions of each id."""
    w = Window.partitionBy("id").orderBy(F.col("landed_at"), F.col("file_name"), F.col("position"))
    pairs = version_rows.select(
        "landed_at", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
        F.lag("id").over(w).alias("prev"),
    ).where(F.col("prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy(F.trunc(utc_date("landed_at"), "month").alias("month"), "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def merge_statistics(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per accepted file: how its batch matched the table as it stood just before it."""
    rows = records.withColumn("__order", load_order())
    keyed = rows.where(F.col("id").isNotNull())
    per_file = keyed.groupBy("id", "__order").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("id")
    firsts = per_file.select(
        "id", "__order", F.min("__order").over(w).alias("__first"), F.min_by("__n", "__order").over(w).alias("__copies")
    )
    flagged = rows.join(firsts, ["id", "__order"], "left").withColumn(
        "__matched", F.col("id").isNotNull() & (F.col("__order") > F.col("__first"))
    )
    per_batch = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(F.col("__matched"), 1)).alias("matched_batch_rows"),
        F.coalesce(F.sum(F.when(F.col("__matched"), F.col("__copies"))), F.lit(0)).alias("updated_table_rows"),
    )
    summary = (
        files.join(per_batch, "file_name", "left")
        .na.fill(0, ["batch_rows", "matched_batch_rows", "updated_table_rows"])
        .withColumn("inserted_rows", F.col("batch_rows") - F.col("matched_batch_rows"))
    )
    # One row per file: the running table size is a window over file summaries only.
    before = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("table_rows_before", F.coalesce(F.sum("inserted_rows").over(before), F.lit(0)))
    return summary.select(
        "file_name",
        F.col("batch_rows").cast("long"),
        F.col("matched_batch_rows").cast("long"),
        F.col("inserted_rows").cast("long"),
        F.col("updated_table_rows").cast("long"),
        (F.col("table_rows_before") - F.col("updated_table_rows")).cast("long").alias("untouched_table_rows"),
    )


def stale_overwrites(records: DataFrame) -> DataFrame:
    """Replacements where the stored row had a later updated_at than the batch row."""
    keyed = records.where(F.col("id").isNotNull()).withColumn("__order", load_order())
    per_file = keyed.groupBy("id", "__order", "file_name").agg(
        F.collect_list("updated_at").alias("__times"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy("id").orderBy("__order")
    whole = Window.partitionBy("id")
    chained = per_file.select(
        "id",
        "file_name",
        "__order",
        F.lag("__times").over(w).alias("__old_times"),
        F.lag("__n").over(w).alias("__old_n"),
        F.min_by("__n", "__order").over(whole).alias("__copies"),
    ).where(F.col("__old_times").isNotNull())
    new_rows = keyed.select("id", "__order", F.col("updated_at").alias("new_updated_at"))
    old = chained.select(
        "id", "file_name", "__order", F.explode("__old_times").alias("old_updated_at"),
        (F.col("__copies") / F.col("__old_n")).cast("int").alias("__rep"),
    ).withColumn("__k", F.explode(F.array_repeat(F.lit(1), F.col("__rep"))))
    return (
        old.join(new_rows, ["id", "__order"])
        .where(F.col("old_updated_at") > F.col("new_updated_at"))
        .select("file_name", "id", "old_updated_at", "new_updated_at")
    )


# Physical table -------------------------------------------------------------------------


# Rows per written file when a date partition is large; smaller dates get one file.
ROWS_PER_FILE = 1_000_000


def overwrite_partitions(table: str, rows: DataFrame) -> set[dt.date]:
    """Replace the partitions of ``table`` that ``rows`` covers (dynamic partition overwrite).

    Rows are spread over all task slots by (date, salt). Each date's salt range is sized from
    its measured row count, so a date holding a large share of the rows is written by
    several tasks, while a small date stays in one file. The per-date counts are one row per
    calendar day. Returns the dates written.
    """
    spark = rows.sparkSession
    sizes = {r[0]: r[1] for r in rows.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1))).collect()}
    files = {day: -(-n // ROWS_PER_FILE) for day, n in sizes.items() if day is not None and n > ROWS_PER_FILE}
    salt = F.lit(0).cast("long")
    if files:
        by_date = F.create_map(*[F.lit(x) for entry in files.items() for x in entry])
        salt = F.pmod(F.xxhash64(*COLUMN_NAMES), F.coalesce(F.try_element_at(by_date, F.col(PARTITION_COLUMN)), F.lit(1)))
    spread = spark.sparkContext.defaultParallelism
    ordered = rows.withColumn("__salt", salt).repartition(spread, PARTITION_COLUMN, "__salt").select(*COLUMN_NAMES)
    previous_mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous_mode)
    return set(sizes)


class RepeatedMatchedId(Exception):
    """A batch repeats an id that the table already holds; the batch is not applied."""


def table_ddl() -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_COLUMNS)


def create_table(spark: SparkSession, table: str) -> bool:
    """Create the partitioned subscription table unless it exists. Returns True if created."""
    existed = spark.catalog.tableExists(table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({table_ddl()}) USING parquet PARTITIONED BY ({PARTITION_COLUMN})"
    )
    return not existed


def land_batch(batch: DataFrame, landing_path: str) -> DataFrame:
    """Replace the landing folder with this batch and return it read back."""
    batch.select(*COLUMN_NAMES).write.mode("overwrite").parquet(landing_path)
    return batch.sparkSession.read.parquet(landing_path).select(*COLUMN_NAMES)


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, landing_path: str, staging_path: str) -> None:
    """Apply one landed batch to ``table`` by upsert on id.

    Raises ``RepeatedMatchedId`` (changing nothing) when the batch repeats an id the table
    holds. Not atomic across partitions, and meant for a single writer; a stop between the two
    steps, or during the second, is mended by repeating ``apply_staged``.
    """
    apply_staged(spark, table, staging_path, stage_upsert(spark, table, batch, landing_path, staging_path).dates)


class StagedUpsert(NamedTuple):
    """What a staged batch changes: the partitions' dates, rows it adds and stored rows it replaces."""

    dates: list[dt.date]
    inserted_rows: int
    updated_rows: int


def stage_upsert(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    landing_path: str,
    staging_path: str,
    held_dates: list[dt.date] | None = None,
) -> StagedUpsert:
    """Merge a batch with the partitions it affects and write them to ``staging_path``.

    The table stays as it is. Matches are looked for in the id and date columns of the partitions
    of ``held_dates`` (see ``id_index``), or of all partitions without it; only the affected
    partitions are read in full (a static filter on the partition column prunes the rest).
    """
    landed = land_batch(batch, landing_path)
    # The merge source is the batch within its own date bounds (every row, since the bounds
    # come from the batch itself); the bounds are one aggregated row.
    b = date_range_filter(landed, PARTITION_COLUMN, batch_date_bounds(landed, PARTITION_COLUMN)).cache()
    try:
        batch_ids = b.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        held = spark.table(table).where(F.col("id").isNotNull()).select("id", PARTITION_COLUMN)
        if held_dates is not None:
            held = held.where(F.col(PARTITION_COLUMN).isin(held_dates))
        # The dates a batch touches are bounded by its own size; they drive partition pruning.
        dates, rows = F.collect_set(PARTITION_COLUMN).alias("dates"), F.count(F.lit(1)).alias("rows")
        old = held.join(batch_ids, "id").agg(dates, rows, F.max("n").alias("n"), F.count_distinct("id").alias("ids")).first()
        if old.rows and old.n > 1:
            raise RepeatedMatchedId(table)
        new = b.agg(dates, rows).first()
        affected = sorted({*old.dates, *new.dates})
        current = spark.table(table).where(F.col(PARTITION_COLUMN).isin(affected)).select(*COLUMN_NAMES)
        has_id = F.col("id").isNotNull()
        tb = current.where(has_id).select(F.col("id").alias("__tid"), F.struct(*COLUMN_NAMES).alias("__t"))
        bb = b.where(has_id).select(F.col("id").alias("__bid"), F.struct(*COLUMN_NAMES).alias("__b"))
        merged = tb.join(bb, F.col("__tid") == F.col("__bid"), "full").select(
            F.when(F.col("__b").isNotNull(), F.col("__b")).otherwise(F.col("__t")).alias("__row")
        ).select("__row.*")
        # Rows without an id match nothing. In the join they would all meet in one task.
        merged = merged.unionByName(current.where(~has_id)).unionByName(b.where(~has_id).select(*COLUMN_NAMES))
        merged.write.mode("overwrite").parquet(staging_path)
    finally:
        b.unpersist()
    return StagedUpsert(affected, new.rows - old.ids, old.rows)


def apply_staged(spark: SparkSession, table: str, staging_path: str, affected: list[dt.date]) -> None:
    """Put the staged partitions of ``stage_upsert`` in place; repeating it changes nothing more."""
    staged = spark.read.parquet(staging_path).select(*COLUMN_NAMES)
    kept = overwrite_partitions(table, staged)
    for day in sorted(set(affected) - kept):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = DATE'{day.isoformat()}')")


# Files whose rows one merge of ``upsert_files`` takes together.
FILES_PER_MERGE = 100


def upsert_files(spark: SparkSession, table: str, records: DataFrame, names: list[str], landing: str, work: str) -> None:
    """Apply accepted files to ``table`` one after another, in load order, as ``upsert_batch`` would.

    Each file is landed by itself: the table ``landing`` then holds its rows and no others. A merge
    takes up to ``FILES_PER_MERGE`` landed files together, so a partition is rewritten once for all of
    them and not once for each. ``work`` is a new folder for landed and staged rows.
    """
    columns = ["file_name", "landed_at", *COLUMN_NAMES]

    def land(file: tuple[int, str]) -> str:
        path = f"{work}/landed-{file[0]}"
        records.where(F.col("file_name") == file[1]).select(*columns).write.parquet(path)
        return path

    spark.sql(f"CREATE TABLE IF NOT EXISTS {landing} ({table_ddl()}) USING parquet LOCATION '{work}/landing'")
    files = list(enumerate(names))
    with ThreadPoolExecutor(8) as pool:
        for start in range(0, len(files), FILES_PER_MERGE):
            landed = []
            for path in pool.map(land, files[start : start + FILES_PER_MERGE]):
                spark.sql(f"ALTER TABLE {landing} SET LOCATION '{path}'")
                landed.append(path)
            rows = spark.read.schema(records.select(*columns).schema).parquet(*landed)
            merge_files(spark, table, rows, f"{work}/staged-{start}")


def backfill(spark: SparkSession, table: str, records: DataFrame) -> None:
    """Load a whole backlog of accepted records into an empty ``table`` in one pass.

    Gives the table the file-by-file load would give (see ``replay``) with one shuffle by id
    and one write per partition, instead of one merge per file.
    """
    create_table(spark, table)
    if not spark.table(table).isEmpty():
        raise ValueError(f"{table} is not empty; use upsert_batch to add files to it")
    overwrite_partitions(table, replay(records).select(*COLUMN_NAMES))


def catch_up(spark: SparkSession, table: str, parsed: Exports, staging_path: str) -> DataFrame:
    """Apply every file of ``parsed``, in load order, to a non-empty ``table`` in one pass.

    Gives the table that applying the files one at a time would give. The stored rows of
    the ids the files touch act as the first batch of a ``replay``; rows of other ids stay
    untouched, and only the partitions holding touched ids (before or after) are rewritten.
    Returns the rejected files with their reason.
    """
    held = spark.table(table).where(F.col("id").isNotNull()).select("id")
    # Decided against the table as it stands now, before it is rewritten below.
    rejected = materialize(quarantine(parsed, held_ids=held), "catch-up-rejected")
    merge_files(spark, table, accepted_records(parsed, rejected), staging_path)
    return rejected


def merge_files(spark: SparkSession, table: str, records: DataFrame, staging_path: str) -> None:
    """Apply the accepted files of ``records``, in load order, to ``table`` in one pass (see ``catch_up``)."""
    apply_staged(spark, table, staging_path, stage_files(spark, table, records, staging_path))


def as_first_batch(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored rows of the ids in ``records``, as a batch that landed before all others."""
    ids = records.where(F.col("id").isNotNull()).select("id").distinct()
    return stored.join(ids, "id", "left_semi").select(
        F.lit("").alias("file_name"), F.timestamp_seconds(F.lit(EARLIEST_SECONDS)).alias("landed_at"), *COLUMN_NAMES
    )


def stage_files(
    spark: SparkSession, table: str, records: DataFrame, staging_path: str, held_dates: list[dt.date] | None = None
) -> list[dt.date]:
    """Merge accepted files with the partitions they affect, write those to ``staging_path`` and return their dates.

    Stored ids are looked for in the partitions of ``held_dates``, or in all partitions without it.
    """
    records = records.select("file_name", "landed_at", *COLUMN_NAMES)
    new_ids = records.where(F.col("id").isNotNull()).select("id").distinct()
    stored = spark.table(table).select(*COLUMN_NAMES)
    held = stored if held_dates is None else stored.where(F.col(PARTITION_COLUMN).isin(held_dates))
    old_dates = held.where(F.col("id").isNotNull()).join(new_ids, "id", "left_semi").select(PARTITION_COLUMN)
    # The dates touched are bounded by the calendar span of the data; they drive pruning.
    affected = [
        r[0] for r in records.select(PARTITION_COLUMN).union(old_dates).distinct().collect() if r[0] is not None
    ]
    current = stored.where(F.col(PARTITION_COLUMN).isin(affected))
    untouched = current.join(new_ids, "id", "left_anti")
    merged = untouched.unionByName(replay(as_first_batch(current, records).unionByName(records)))
    merged.write.mode("overwrite").parquet(staging_path)
    return affected

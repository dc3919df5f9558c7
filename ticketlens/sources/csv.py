"""CSV exports: read by header name, infer column types, register a folder of files as tables.

Files have one header row, comma separators and double-quote quoting with inner quotes
doubled; quoted fields may hold newlines. Setting ``escape='"'`` matters: with Spark's
default escape character a doubled quote stays in the text and a backslash before a closing
quote swallows the next field. ``multiLine`` reads each file in one task, so large exports
scale by file count; ``register_csv_sources`` cuts large files into smaller ones. Columns are bound by header name, never by position, and an empty field
reads as null. Records may end in LF or CR LF; in files whose records end in LF every
character of a quoted value is kept, CR included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticketlens.session import ensure_database
from ticketlens.sources.csv_records import csv_records
from ticketlens.sources.tables import SOURCE_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# Text form of timestamps in the exports, always UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class MissingColumns(ValueError):
    """The header of a CSV export lacks declared columns."""


def read_csv_strings(spark: SparkSession, path: str | list[str], header: Sequence[str] | None = None) -> DataFrame:
    """Every column of the files at ``path`` as text, named by the header.

    A file whose header differs from the first one's makes the job fail, since its columns
    would be read into the wrong ones. Give the ``header`` if it is known, so that no file is opened for it.
    """
    schema = header and StructType([StructField(c, StringType()) for c in header])
    return spark.read.options(**CSV_OPTIONS, inferSchema="false", enforceSchema="false").csv(path, schema=schema)


def _parse(col: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return F.to_timestamp(F.concat(col, F.lit(" +00:00")), TIMESTAMP_FORMAT + " XXX")
    if dtype == "date":
        return F.to_date(col, "yyyy-MM-dd")
    return col.cast(dtype)


def read_csv_table(spark: SparkSession, path: str | list[str], table: str, header: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV export of a known source table, typed and in declared column order.

    Raises ``MissingColumns`` when the header lacks a declared column.
    """
    raw = read_csv_strings(spark, path, header)
    declared = SOURCE_COLUMNS[table]
    missing = [c for c, _ in declared if c not in raw.columns]
    if missing:
        raise MissingColumns(f"{path}: header lacks {', '.join(missing)}")
    return raw.select(*[_parse(F.col(f"`{c}`"), t).alias(c) for c, t in declared])


def read_csv_exports(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source table from a CSV file, or a folder of them, each with a column order of its own.

    Files with the same header are read together, and columns are bound by name. Other columns
    than the declared ones are left out. Raises ``MissingColumns`` when any file's header lacks a
    declared column, so a file cut short to nothing is noticed too.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    files = sorted(row.path for row in listing.select("path").collect())

    def header(file: str) -> tuple[str, ...]:
        return tuple(read_csv_strings(spark, file).columns)  # reads the file's beginning only

    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, columns in zip(files, pool.map(header, files), strict=True):
            groups[columns].append(file)
    if not files:
        raise FileNotFoundError(f"no CSV files in {path}")
    return reduce(DataFrame.union, [read_csv_table(spark, group, table, columns) for columns, group in groups.items()])


# Candidate types in the order they are tried; a column takes the first every value fits.
INFERENCE_ORDER = ["bigint", "double", "timestamp", "boolean"]


# Casts also read Java's number suffixes, as in 12d, and days without a time.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DAY_AND_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"


def _fits(col: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return col.try_cast("bigint").isNotNull()
    if dtype == "double":
        return col.rlike(_DECIMAL) & col.try_cast("double").isNotNull()
    if dtype == "timestamp":
        return col.rlike(_DAY_AND_TIME) & col.try_cast("timestamp").isNotNull()
    return F.lower(col).isin("true", "false")


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """position, column_name, data_type of each header column, from one pass over the values.

    Each column gets the first of bigint, double, timestamp, boolean that every non-empty
    value parses as, else string; a column with no value at all is string. One aggregation
    computes every flag at once (partial aggregation runs on each file split).
    """
    raw = read_csv_strings(spark, path)
    flags = []
    for i, name in enumerate(raw.columns):
        col = F.col(f"`{name}`")
        present = col.isNotNull() & (col != "")
        flags.append(F.max(present.cast("int")).alias(f"n{i}"))
        for dtype in INFERENCE_ORDER:
            flags.append(F.min((~present | _fits(col, dtype)).cast("int")).alias(f"{dtype}{i}"))
    row = raw.agg(*flags)
    cases = []
    for i, name in enumerate(raw.columns):
        chosen = F.lit("string")
        for dtype in reversed(INFERENCE_ORDER):
            chosen = F.when(F.col(f"{dtype}{i}") == 1, F.lit(dtype)).otherwise(chosen)
        chosen = F.when(F.coalesce(F.col(f"n{i}"), F.lit(0)) == 0, F.lit("string")).otherwise(chosen)
        cases.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), chosen.alias("data_type")))
    return row.select(F.explode(F.array(*cases)).alias("c")).select("c.*")


# Types of registered tables: a column takes the first whose pattern and cast fit all its values.
TYPE_PATTERNS = {
    "bigint": r"^[+-]?\d+$",
    "double": r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)$",
    "boolean": r"^(true|false)$",
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "timestamp": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$",
}


class DetectedColumn(NamedTuple):
    """A text column with the type that fits all its values, and how many of them aren't empty."""

    name: str
    type: str
    known_values: int


def detect_types(raw: DataFrame) -> list[DetectedColumn]:
    """The type and the number of values of each text column, from one pass over all values.

    Types are tried in the order of ``TYPE_PATTERNS``; one value that doesn't fit rules a type out
    for the whole column. Columns that fit none, or have no value but empty ones, are string.
    """
    found = []
    for i, name in enumerate(raw.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        fit = [value.rlike(p) & value.try_cast(t).isNotNull() for t, p in TYPE_PATTERNS.items()]
        fits = F.array(*[F.bool_and(F.when(value.isNotNull(), f)) for f in fit])  # null without any value
        found += [fits.alias(f"fits{i}"), F.count(value).alias(f"known{i}")]
    row = raw.agg(*found).first()
    return [
        DetectedColumn(name, next((t for t, fit in zip(TYPE_PATTERNS, row[f"fits{i}"], strict=True) if fit), "string"), row[f"known{i}"])
        for i, name in enumerate(raw.columns)
    ]


def register_typed_csv(spark: SparkSession, exports: dict[str, str], database: str) -> dict[str, list[DetectedColumn]]:
    """Register CSV exports (table name to file or folder) as tables with the types of their values.

    A folder's files must share one header. Reading a registered table fails, rather than giving
    nulls, when a file has changed so that a value no longer fits its column. Empty values are null.
    Returns what was detected for each table.
    """
    ensure_database(spark, database)
    with ThreadPoolExecutor(8) as pool:
        detected = pool.map(lambda path: detect_types(read_csv_strings(spark, path)), exports.values())
        detected = dict(zip(exports, detected, strict=True))
    for name, columns in detected.items():
        declared = ", ".join(f"`{c.name}` {c.type}" for c in columns)
        options = ", ".join(f"{k} '{v}'" for k, v in {**CSV_OPTIONS, "enforceSchema": "false", "path": exports[name]}.items())
        spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")
        spark.sql(f"CREATE TABLE {database}.`{name}` ({declared}) USING csv OPTIONS ({options})")
    return detected


def describe_tables(
    spark: SparkSession, tables: list[str], database: str, detected: dict[str, list[DetectedColumn]] | None = None
) -> DataFrame:
    """table_name, position, column_name, data_type and the number of non-null values of each column.

    ``detected`` is what ``register_typed_csv`` has just returned for these tables. They aren't read again
    then, since every value that it counted fits the type of its column.
    """
    if detected is not None:
        rows = [
            (name, i, column, dtype, found.known_values)
            for name in tables
            for i, ((column, dtype), found) in enumerate(zip(spark.table(f"{database}.`{name}`").dtypes, detected[name], strict=True), 1)
        ]
        return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, known_values bigint")
    described = []
    for name in tables:
        table = spark.table(f"{database}.`{name}`")
        columns = [
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                F.count(F.col(f"`{c}`")).alias("known_values"),
            )
            for i, (c, t) in enumerate(table.dtypes, 1)
        ]
        described.append(table.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return reduce(DataFrame.union, described)


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and lengths of the files directly in ``folder`` whose names end in '.csv' (contents unread)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    return listing.select("path", "length")


#: Bytes of the largest file that is registered where it lies, and so read by one task.
LARGEST_FILE = 256 * 1024 * 1024


def register_csv_sources(spark: SparkSession, folder: str, database: str) -> list[tuple[str, str]]:
    """Register each '<name>.csv' of ``folder`` as table ``database.<name>``; other files are skipped.

    A file longer than ``LARGEST_FILE`` is copied into the table in pieces that tasks can read side by
    side; such a table doesn't change with its file until it is registered again.
    """
    ensure_database(spark, database)
    out = []
    # One row per file reaches the driver: the catalog needs one statement per table.
    for row in csv_files(spark, folder).collect():
        path = row.path
        name = path.rstrip("/").rsplit("/", 1)[-1][: -len(".csv")]
        spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")
        if row.length > LARGEST_FILE:
            _copy_in_pieces(spark, path, f"{database}.`{name}`")
        else:
            options = ", ".join(f"{k} '{v}'" for k, v in {**CSV_OPTIONS, "path": path}.items() if k != "mode")
            spark.sql(f"CREATE TABLE {database}.`{name}` USING csv OPTIONS ({options})")
        out.append((database, name))
    return out


def _copy_in_pieces(spark: SparkSession, path: str, table: str) -> None:
    """Create ``table`` with the records of one CSV file, in files that hold no header."""
    columns = ", ".join(f"`{c}` string" for c in read_csv_strings(spark, path).columns)
    options = ", ".join(f"{k} '{v}'" for k, v in {**CSV_OPTIONS, "header": "false", "lineSep": "\\n"}.items() if k != "mode")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING csv OPTIONS ({options})")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    records = csv_records(spark, path)
    beginning = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    if beginning.value.endswith("\r"):  # pieces end their records in LF, also where the file has CR LF
        records = records.select(F.regexp_replace("text", r"\r(\n|\z)", "$1"))
    records.write.mode("append").text(described.data_type)
    spark.catalog.refreshTable(table)

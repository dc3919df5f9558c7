"""Publishing: source tables, staging views and model tables in environment databases.

Database names follow one rule: with no layer the database is the environment name; in
``prod`` it is the (trimmed) layer name alone, such as ``stg`` or ``model``; in any other
environment it is ``<env>_<layer>``, such as ``dev_stg``.

Views are replaced in place; model tables are written in full to new folders that the catalog
then points to, so a rerun on the same input gives the same tables and nothing is appended.
Databases are created, when absent, in the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import quality
from ticketlens.plans import marts, staging
from ticketlens.session import ensure_database
from ticketlens.sources.csv import read_csv_exports

SOURCE_DATABASE = "source"
STAGING_LAYER = "stg"
MODEL_LAYER = "model"
PROD = "prod"


def database_name(env: str, layer: str | None = None) -> str:
    if layer is None:
        return env
    if env == PROD:
        return layer.strip()
    return f"{env}_{layer.strip()}"


def write_table(rows: DataFrame, database: str, name: str) -> None:
    """Replace a table by ``rows``, which may read the old one.

    The rows go to a new folder under the database's location, and only then does the catalog
    entry point to it. A stop while writing leaves the old table as it was. Folders of replaced
    tables stay for readers that still use them.
    """
    spark = rows.sparkSession
    location = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE DATABASE {database}").collect()}["Location"]
    path = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    table = f"{database}.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        kept = spark.table(table).schema.simpleString() == rows.schema.simpleString()
        if kept and not any(r.col_name == "# Partition Information" for r in spark.sql(f"DESCRIBE TABLE {table}").collect()):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(f"{database}.{name}", path, "parquet", rows.schema)


def register_parquet_sources(spark: SparkSession, data_dir: str, tables: list[str], database: str = SOURCE_DATABASE) -> None:
    """Expose each ``<table>.parquet`` of a folder as an external table ``database.table``."""
    ensure_database(spark, database)
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(
            f"CREATE TABLE {database}.{table} USING parquet LOCATION '{data_dir.rstrip('/')}/{table}.parquet'"
        )


def import_csv_sources(spark: SparkSession, folder: str, tables: list[str], database: str = SOURCE_DATABASE) -> None:
    """Write the CSV exports ``<table>.csv`` of a folder (files or folders of files) as typed tables.

    A CSV file with quoted line breaks can't be split among tasks, so each is read once, here;
    everything after reads Parquet. All headers are checked before any table is written.
    """
    ensure_database(spark, database)
    sources = {table: read_csv_exports(spark, f"{folder.rstrip('/')}/{table}.csv", table) for table in tables}
    for table, rows in sources.items():
        write_table(rows, database, table)


def publish_views(spark: SparkSession, env: str, source_database: str = SOURCE_DATABASE) -> list[tuple[str, str]]:
    """Create or replace the six staging views for ``env``; returns (database, view) pairs."""
    database = database_name(env, STAGING_LAYER)
    ensure_database(spark, database)
    out = []
    for view, spec, _, source in staging.STAGING_MODELS:
        sql = staging.view_sql(spec, f"{source_database}.{source}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {sql}")
        out.append((database, view))
    return out


def build_models(spark: SparkSession, env: str) -> dict[str, DataFrame]:
    """The six model tables of ``env`` as lazy DataFrames over its published staging views."""
    stg = database_name(env, STAGING_LAYER)
    view = {name: spark.table(f"{stg}.{name}") for name, *_ in staging.STAGING_MODELS}
    return {
        name: builder(*[view[i] for i in inputs]) for name, builder, inputs in marts.MODEL_TABLES
    }


def publish_tables(spark: SparkSession, env: str, models: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Write each model in full into the model database of ``env``; returns (database, table)."""
    database = database_name(env, MODEL_LAYER)
    ensure_database(spark, database)
    out = []
    for name, df in models.items():
        write_table(df, database, name)
        out.append((database, name))
    return out


ChecksFailed = quality.ChecksFailed


def check_models(spark: SparkSession, env: str) -> DataFrame:
    """The ten declared key checks over the published model tables of ``env``."""
    database = database_name(env, MODEL_LAYER)
    tables = {name: spark.table(f"{database}.{name}") for name, *_ in marts.MODEL_TABLES}
    return quality.check_suite(tables, marts.MODEL_CHECKS)


def raise_on_failures(report: DataFrame) -> None:
    failed = [f"{r.model}.{r.column_name} {r.check_name}: {r.failures}" for r in report.where("NOT passed").collect()]
    if failed:
        raise ChecksFailed("; ".join(failed))

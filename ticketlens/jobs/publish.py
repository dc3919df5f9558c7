"""Publishing jobs: staging views and model tables for the dev and prod environments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketlens.plans import publish, refresh, reports
from ticketlens.session import use_utc
from ticketlens.sources.tables import REVIEW_SOURCES, read_table

ENVIRONMENTS = ["dev", "prod"]


def _rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def publish_views(spark, data_dir):
    """Register the raw sources, then publish the staging views for dev and prod."""
    use_utc(spark)
    publish.register_parquet_sources(spark, data_dir, REVIEW_SOURCES)
    rows = []
    for env in ENVIRONMENTS:
        for database, view in publish.publish_views(spark, env):
            rows.append((env, database, view, spark.table(f"{database}.{view}").count()))
    return _rows(spark, rows, "env string, database string, view_name string, row_count bigint")


def publish_tables(spark, data_dir):
    """Write the six model tables for dev and prod, each from its environment's views."""
    use_utc(spark)
    publish.register_parquet_sources(spark, data_dir, REVIEW_SOURCES)
    rows = []
    for env in ENVIRONMENTS:
        publish.publish_views(spark, env)
        for database, table in publish.publish_tables(spark, env, publish.build_models(spark, env)):
            rows.append((env, database, table, spark.table(f"{database}.{table}").count()))
    return _rows(spark, rows, "env string, database string, table_name string, row_count bigint")


def review_model_build(spark, data_dir, env: str = "prod"):
    """Stage, publish and rebuild the whole model for one environment; row count per table."""
    use_utc(spark)
    publish.register_parquet_sources(spark, data_dir, REVIEW_SOURCES)
    publish.publish_views(spark, env)
    written = publish.publish_tables(spark, env, publish.build_models(spark, env))
    rows = [(table, spark.table(f"{database}.{table}").count()) for database, table in written]
    return _rows(spark, rows, "table_name string, row_count bigint")


def review_model_from_csv(spark, data_dir, env: str = "prod"):
    """Build the whole model for one environment from CSV exports; ratings with their category and review.

    ``data_dir`` holds ``<table>.csv`` for each source, a file or a folder of files. They become
    typed source tables, from which the views and model tables are published as in
    ``review_model_build``. The returned rows come from the written tables.
    """
    use_utc(spark)
    publish.import_csv_sources(spark, data_dir, REVIEW_SOURCES)
    publish.publish_views(spark, env)
    publish.publish_tables(spark, env, publish.build_models(spark, env))
    database = publish.database_name(env, publish.MODEL_LAYER)
    return reports.ratings_star_join(*[spark.table(f"{database}.{t}") for t in ("fact_ratings", "dim_category", "fact_reviews")])


def review_model_refresh(spark, data_dir, delivery: dt.date, database: str, work: str):
    """Add the new rows in ``data_dir`` to the lasting model in ``database``; report every run so far.

    ``delivery`` names the new rows: running a finished delivery again changes nothing.
    """
    use_utc(spark)
    new = {table: read_table(spark, data_dir, table) for table in REVIEW_SOURCES}
    return refresh.refresh_model(new, delivery, database, work)


def published_model_checks(spark, data_dir, env: str = "prod"):
    """Build the model for ``env`` and run the declared key checks on the written tables."""
    review_model_build(spark, data_dir, env)
    return publish.check_models(spark, env)

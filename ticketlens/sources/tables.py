"""Raw source tables and their declared column types.

A source folder holds one Parquet file or directory per table, named ``<table>.parquet``.
Columns are selected by name and cast to the declared type, so extra columns or another
column order in an export do not change the result, and the scan reads only the declared
columns (the Parquet reader prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of the six review-side exports, in export order.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "autoqa_reviews": [
        ("autoqa_review_id", "string"),
        ("payment_id", "bigint"),
        ("payment_token_id", "bigint"),
        ("external_ticket_id", "bigint"),
        ("created_at", "timestamp"),
        ("conversation_created_at", "timestamp"),
        ("conversation_created_date", "date"),
        ("team_id", "bigint"),
        ("reviewee_internal_id", "bigint"),
        ("updated_at", "timestamp"),
    ],
    "autoqa_ratings": [
        ("autoqa_review_id", "string"),
        ("autoqa_rating_id", "string"),
        ("payment_id", "bigint"),
        ("team_id", "bigint"),
        ("payment_token_id", "bigint"),
        ("external_ticket_id", "bigint"),
        ("rating_category_id", "bigint"),
        ("rating_category_name", "string"),
        ("rating_scale_score", "bigint"),
        ("score", "double"),
        ("reviewee_internal_id", "bigint"),
    ],
    "autoqa_root_causes": [
        ("autoqa_rating_id", "string"),
        ("category", "string"),
        ("count", "bigint"),
        ("root_cause", "string"),
    ],
    "manual_reviews": [
        ("review_id", "bigint"),
        ("payment_id", "bigint"),
        ("payment_token_id", "bigint"),
        ("created", "timestamp"),
        ("conversation_created_date", "date"),
        ("conversation_external_id", "bigint"),
        ("team_id", "bigint"),
        ("reviewer_id", "bigint"),
        ("reviewee_id", "bigint"),
        ("comment_id", "bigint"),
        ("scorecard_id", "bigint"),
        ("scorecard_tag", "string"),
        ("score", "double"),
        ("updated_at", "timestamp"),
        ("updated_by", "bigint"),
        ("assignment_review", "boolean"),
        ("seen", "boolean"),
        ("disputed", "boolean"),
        ("review_time_seconds", "bigint"),
        ("assignment_name", "string"),
        ("imported_at", "timestamp"),
    ],
    "manual_ratings": [
        ("payment_id", "bigint"),
        ("team_id", "bigint"),
        ("review_id", "bigint"),
        ("category_id", "bigint"),
        ("rating", "bigint"),
        ("cause", "string"),
        ("rating_max", "bigint"),
        ("weight", "double"),
        ("critical", "boolean"),
        ("category_name", "string"),
    ],
    "ticket_snapshots": [
        ("payment_id", "bigint"),
        ("payment_token_id", "bigint"),
        ("external_ticket_id", "bigint"),
        ("conversation_created_at", "timestamp"),
        ("conversation_created_at_date", "date"),
        ("channel", "string"),
        ("assignee_id", "bigint"),
        ("updated_at", "timestamp"),
        ("closed_at", "timestamp"),
        ("message_count", "bigint"),
        ("last_reply_at", "timestamp"),
        ("language", "string"),
        ("imported_at", "timestamp"),
        ("unique_public_agent_count", "bigint"),
        ("public_mean_character_count", "double"),
        ("public_mean_word_count", "double"),
        ("private_message_count", "bigint"),
        ("public_message_count", "bigint"),
        ("sentiment", "string"),
        ("is_closed", "boolean"),
        ("agent_most_public_messages", "bigint"),
        ("first_response_time", "bigint"),
        ("first_resolution_time_seconds", "bigint"),
        ("full_resolution_time_seconds", "bigint"),
        ("most_active_internal_user_id", "bigint"),
        ("deleted_at", "timestamp"),
    ],
    "subscription_exports": [
        ("file_name", "string"),
        ("landed_at", "timestamp"),
        ("body", "string"),
    ],
}

REVIEW_SOURCES = [
    "autoqa_reviews",
    "autoqa_ratings",
    "autoqa_root_causes",
    "manual_reviews",
    "manual_ratings",
    "ticket_snapshots",
]


def ddl(table: str) -> str:
    """The declared schema of a source table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SOURCE_COLUMNS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their types."""
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in SOURCE_COLUMNS[table]])


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one source table from a folder of Parquet tables, typed and in declared order."""
    return conform(spark.read.parquet(table_path(folder, table)), table)

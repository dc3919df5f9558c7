"""Staging models: a projection, renames and one recode over each raw source.

Staging keeps every row (repeats included) and copies values unchanged, apart from the
human 'not applicable' rating 42, which becomes null. Each model is declared once as a list
of (output column, SQL expression) pairs; the same declaration gives the DataFrame
transformation and the text of the published view. Each is a narrow projection that
Catalyst fuses into the scan; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The rating value that human reviewers use for "not applicable".
NOT_APPLICABLE_RATING = 42


def _same(*cols: str) -> list[tuple[str, str]]:
    return [(c, f"`{c}`") for c in cols]


AUTO_RATINGS = [
    *_same("autoqa_review_id", "autoqa_rating_id", "payment_id", "team_id", "payment_token_id", "external_ticket_id"),
    ("category_id", "rating_category_id"),
    ("category_name", "rating_category_name"),
    *_same("rating_scale_score", "score", "reviewee_internal_id"),
]

AUTO_REVIEWS = [
    *_same(
        "autoqa_review_id",
        "payment_id",
        "payment_token_id",
        "external_ticket_id",
        "created_at",
        "conversation_created_at",
        "conversation_created_date",
        "team_id",
    ),
    ("reviewee_id", "reviewee_internal_id"),
    *_same("updated_at"),
]

ROOT_CAUSES = _same("autoqa_rating_id", "category", "count", "root_cause")

CONVERSATION_COLUMNS = [
    "payment_id",
    "payment_token_id",
    "external_ticket_id",
    "conversation_created_at",
    "conversation_created_at_date",
    "channel",
    "assignee_id",
    "updated_at",
    "closed_at",
    "message_count",
    "last_reply_at",
    "language",
    "imported_at",
    "unique_public_agent_count",
    "public_mean_character_count",
    "public_mean_word_count",
    "private_message_count",
    "public_message_count",
    "sentiment",
    "is_closed",
    "agent_most_public_messages",
    "first_response_time",
    "first_resolution_time_seconds",
    "full_resolution_time_seconds",
    "most_active_internal_user_id",
    "deleted_at",
]
CONVERSATIONS = _same(*CONVERSATION_COLUMNS)

MANUAL_RATINGS = [
    *_same("payment_id", "team_id", "review_id", "category_id"),
    ("rating", f"CASE WHEN rating = {NOT_APPLICABLE_RATING} THEN NULL ELSE rating END"),
    *_same("cause", "rating_max", "weight", "critical", "category_name"),
]

MANUAL_REVIEWS = [
    *_same("review_id", "payment_id", "payment_token_id"),
    ("created_at", "created"),
    *_same("conversation_created_date"),
    ("external_ticket_id", "conversation_external_id"),
    *_same(
        "team_id",
        "reviewer_id",
        "reviewee_id",
        "comment_id",
        "scorecard_id",
        "scorecard_tag",
        "score",
        "updated_at",
        "updated_by",
        "assignment_review",
        "seen",
        "disputed",
        "review_time_seconds",
        "assignment_name",
        "imported_at",
    ),
]


def _select(spec: list[tuple[str, str]]) -> list[str]:
    return [f"{expr} AS `{name}`" for name, expr in spec]


def view_sql(spec: list[tuple[str, str]], source: str) -> str:
    """SELECT text of a staging model over a source table name."""
    return f"SELECT {', '.join(_select(spec))} FROM {source}"


def stage_auto_ratings(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_select(AUTO_RATINGS))


def stage_auto_reviews(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_select(AUTO_REVIEWS))


def stage_root_causes(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_select(ROOT_CAUSES))


def stage_conversations(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_select(CONVERSATIONS))


def stage_manual_ratings(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_select(MANUAL_RATINGS))


def stage_manual_reviews(df: DataFrame) -> DataFrame:
    return df.selectExpr(*_select(MANUAL_REVIEWS))


# Staging view name, column spec, staging function and raw source of each staging model.
STAGING_MODELS = [
    ("stg__autoqa_ratings", AUTO_RATINGS, stage_auto_ratings, "autoqa_ratings"),
    ("stg__autoqa_reviews", AUTO_REVIEWS, stage_auto_reviews, "autoqa_reviews"),
    ("stg__autoqa_root_cause", ROOT_CAUSES, stage_root_causes, "autoqa_root_causes"),
    ("stg__conversations", CONVERSATIONS, stage_conversations, "ticket_snapshots"),
    ("stg__manual_rating", MANUAL_RATINGS, stage_manual_ratings, "manual_ratings"),
    ("stg__manual_reviews", MANUAL_REVIEWS, stage_manual_reviews, "manual_reviews"),
]

"""The support-quality model: one category dimension and five fact tables.

Each table is rebuilt in full from the staged sources. The facts never read one another:
each recomputes its parent's surrogate key, so the tables can be built in parallel and
still join on ``review_key`` and ``rating_key``.

Plan shape: fact_reviews, fact_reviews_manual and fact_ratings are narrow projections and
bag unions — no shuffle at all. dim_category aggregates each side before its one full
join (partial aggregation runs map-side, so a hot category costs nothing extra).
fact_conversations is one top-1-per-ticket window and fact_root_causes one distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import (
    coalesce_default,
    id_to_string,
    rating_to_score,
    score_to_rating,
    surrogate_key,
)
from ticketlens.operators.relational import (
    distinct_rows,
    full_join_prefer_left,
    latest_per_key,
    tag_and_pad,
    union_all,
)

AUTO = "autoqa"
MANUAL = "manual"

# Weight used for a category that no human rating gives a weight.
DEFAULT_CATEGORY_WEIGHT = 1.0


def auto_review_key(col="autoqa_review_id"):
    return surrogate_key(col, F.lit(AUTO))


def manual_review_key(col="review_id"):
    return surrogate_key(col, F.lit(MANUAL))


def auto_rating_key(col="autoqa_rating_id"):
    return surrogate_key(col, F.lit(AUTO))


def manual_rating_key(review="review_id", category="category_id"):
    return surrogate_key(review, category, F.lit(MANUAL))


def auto_categories(stg_auto_ratings: DataFrame) -> DataFrame:
    """Greatest (code-point order) non-null category name per automated category id."""
    return stg_auto_ratings.groupBy("category_id").agg(F.max("category_name").alias("category_name"))


def manual_categories(stg_manual_ratings: DataFrame) -> DataFrame:
    """Greatest name and greatest weight per human category id, taken separately."""
    return stg_manual_ratings.groupBy("category_id").agg(
        F.max("category_name").alias("category_name"),
        F.max("weight").alias("category_weight"),
    )


def category_list_join(auto: DataFrame, manual: DataFrame) -> DataFrame:
    """Full join of the two category lists; the automated name wins unless it is null."""
    joined = full_join_prefer_left(
        auto.withColumnRenamed("category_name", "auto_name"),
        manual.withColumnRenamed("category_name", "manual_name"),
        "category_id",
    )
    return joined.select(
        "category_id",
        "auto_name",
        "manual_name",
        F.coalesce("auto_name", "manual_name").alias("category_name"),
        "category_weight",
    )


def dim_category(stg_auto_ratings: DataFrame, stg_manual_ratings: DataFrame) -> DataFrame:
    joined = category_list_join(auto_categories(stg_auto_ratings), manual_categories(stg_manual_ratings))
    return joined.select(
        "category_id",
        "category_name",
        coalesce_default("category_weight", default=DEFAULT_CATEGORY_WEIGHT).alias("category_weight"),
    )


def fact_conversations(stg_conversations: DataFrame) -> DataFrame:
    """Current state of each ticket: its most recently imported snapshot."""
    latest = latest_per_key(stg_conversations, "external_ticket_id", ["imported_at", "updated_at"])
    return latest.drop("payment_id", "payment_token_id")


def fact_reviews(stg_auto_reviews: DataFrame, stg_manual_reviews: DataFrame) -> DataFrame:
    common = [
        "payment_id",
        "payment_token_id",
        "external_ticket_id",
        "created_at",
        "team_id",
        "reviewee_id",
        "updated_at",
    ]
    auto = stg_auto_reviews.select(
        auto_review_key().alias("review_key"),
        F.lit(AUTO).alias("review_source"),
        F.col("autoqa_review_id").alias("source_review_id"),
        *common,
    )
    manual = stg_manual_reviews.select(
        manual_review_key().alias("review_key"),
        F.lit(MANUAL).alias("review_source"),
        id_to_string("review_id").alias("source_review_id"),
        *common,
    )
    return union_all(auto, manual)


def fact_reviews_manual(stg_manual_reviews: DataFrame) -> DataFrame:
    return stg_manual_reviews.select(
        manual_review_key().alias("review_key"),
        *[c for c in stg_manual_reviews.columns if c not in ("conversation_created_date", "external_ticket_id")],
    )


def auto_fact_ratings(stg_auto_ratings: DataFrame) -> DataFrame:
    tagged = tag_and_pad(stg_auto_ratings, "rating_source", AUTO, [("cause", "string")])
    return tagged.select(
        auto_rating_key().alias("rating_key"),
        auto_review_key().alias("review_key"),
        "rating_source",
        F.col("autoqa_review_id").alias("source_review_id"),
        "payment_id",
        "team_id",
        "category_id",
        "rating_scale_score",
        score_to_rating("score", "rating_scale_score").alias("rating"),
        "score",
        "cause",
    )


def manual_fact_ratings(stg_manual_ratings: DataFrame) -> DataFrame:
    return stg_manual_ratings.select(
        manual_rating_key().alias("rating_key"),
        manual_review_key().alias("review_key"),
        F.lit(MANUAL).alias("rating_source"),
        id_to_string("review_id").alias("source_review_id"),
        "payment_id",
        "team_id",
        "category_id",
        F.col("rating_max").alias("rating_scale_score"),
        "rating",
        rating_to_score("rating", "rating_max").alias("score"),
        "cause",
    )


def fact_ratings(stg_auto_ratings: DataFrame, stg_manual_ratings: DataFrame) -> DataFrame:
    """Every rating of both sources as points and as a percentage, on common keys."""
    return union_all(auto_fact_ratings(stg_auto_ratings), manual_fact_ratings(stg_manual_ratings))


def fact_root_causes(stg_root_causes: DataFrame) -> DataFrame:
    """Distinct (rating, root cause) pairs, keyed to link with fact_ratings."""
    pairs = distinct_rows(stg_root_causes, ["autoqa_rating_id", "root_cause"])
    return pairs.select(
        surrogate_key("autoqa_rating_id", "root_cause").alias("autoqa_rootcause_key"),
        auto_rating_key().alias("rating_key"),
        "root_cause",
    )


# Model tables in build order: table name, builder, staging inputs.
MODEL_TABLES = [
    ("dim_category", dim_category, ["stg__autoqa_ratings", "stg__manual_rating"]),
    ("fact_conversations", fact_conversations, ["stg__conversations"]),
    ("fact_reviews", fact_reviews, ["stg__autoqa_reviews", "stg__manual_reviews"]),
    ("fact_reviews_manual", fact_reviews_manual, ["stg__manual_reviews"]),
    ("fact_ratings", fact_ratings, ["stg__autoqa_ratings", "stg__manual_rating"]),
    ("fact_rating_rootcause_autoqa", fact_root_causes, ["stg__autoqa_root_cause"]),
]

# Declared key checks of the model: (table, column, check).
MODEL_CHECKS = [
    ("fact_reviews", "review_key", "unique"),
    ("fact_reviews", "review_key", "not_null"),
    ("fact_reviews_manual", "review_key", "unique"),
    ("fact_reviews_manual", "review_key", "not_null"),
    ("fact_ratings", "rating_key", "unique"),
    ("fact_ratings", "rating_key", "not_null"),
    ("fact_rating_rootcause_autoqa", "autoqa_rootcause_key", "unique"),
    ("fact_rating_rootcause_autoqa", "autoqa_rootcause_key", "not_null"),
    ("fact_conversations", "external_ticket_id", "unique"),
    ("fact_conversations", "external_ticket_id", "not_null"),
]

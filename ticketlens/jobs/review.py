"""Jobs over the support-quality model: staging, model tables, checks and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import coalesce_default, id_to_string, rating_to_score, score_to_rating, sentinel_to_null
from ticketlens.operators import quality
from ticketlens.operators.relational import distinct_rows, latest_per_key, tag_and_pad
from ticketlens.plans import coaching, marts, reports, staging
from ticketlens.plans.staging import NOT_APPLICABLE_RATING
from ticketlens.session import materialize, use_utc
from ticketlens.sources.tables import read_table


def _src(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, table)


# Staging -----------------------------------------------------------------------------

def stage_auto_ratings(spark, data_dir):
    return staging.stage_auto_ratings(_src(spark, data_dir, "autoqa_ratings"))


def stage_auto_reviews(spark, data_dir):
    return staging.stage_auto_reviews(_src(spark, data_dir, "autoqa_reviews"))


def stage_root_causes(spark, data_dir):
    return staging.stage_root_causes(_src(spark, data_dir, "autoqa_root_causes"))


def stage_conversations(spark, data_dir):
    return staging.stage_conversations(_src(spark, data_dir, "ticket_snapshots"))


def stage_manual_ratings(spark, data_dir):
    return staging.stage_manual_ratings(_src(spark, data_dir, "manual_ratings"))


def stage_manual_reviews(spark, data_dir):
    return staging.stage_manual_reviews(_src(spark, data_dir, "manual_reviews"))


# Column functions shown on whole tables ----------------------------------------------

def surrogate_keys(spark, data_dir):
    """Rating and review keys of every rating row of both sources."""
    auto = _src(spark, data_dir, "autoqa_ratings").select(
        F.lit(marts.AUTO).alias("rating_source"),
        F.col("autoqa_rating_id").alias("source_id"),
        marts.auto_rating_key().alias("rating_key"),
        marts.auto_review_key().alias("review_key"),
    )
    manual = _src(spark, data_dir, "manual_ratings").select(
        F.lit(marts.MANUAL).alias("rating_source"),
        F.concat_ws("_", id_to_string("review_id"), id_to_string("category_id")).alias("source_id"),
        marts.manual_rating_key().alias("rating_key"),
        marts.manual_review_key().alias("review_key"),
    )
    return auto.unionByName(manual)


def score_to_rating_points(spark, data_dir):
    df = _src(spark, data_dir, "autoqa_ratings")
    return df.select(
        "autoqa_rating_id",
        "score",
        "rating_scale_score",
        score_to_rating("score", "rating_scale_score").alias("rating"),
    )


def rating_to_score_percent(spark, data_dir):
    df = stage_manual_ratings(spark, data_dir)
    return df.select(
        "review_id", "category_id", "rating", "rating_max", rating_to_score("rating", "rating_max").alias("score")
    )


def sentinel_to_null_values(spark, data_dir):
    manual = _src(spark, data_dir, "manual_ratings").select(
        F.lit(marts.MANUAL).alias("rating_source"),
        F.concat_ws("_", id_to_string("review_id"), id_to_string("category_id")).alias("source_rating_id"),
        F.col("rating").cast("double").alias("raw_value"),
        sentinel_to_null("rating", NOT_APPLICABLE_RATING).cast("double").alias("value"),
    )
    auto = _src(spark, data_dir, "autoqa_ratings").select(
        F.lit(marts.AUTO).alias("rating_source"),
        F.col("autoqa_rating_id").alias("source_rating_id"),
        F.col("score").alias("raw_value"),
        F.col("score").alias("value"),
    )
    return manual.unionByName(auto)


def tag_and_pad_auto_ratings(spark, data_dir):
    return tag_and_pad(stage_auto_ratings(spark, data_dir), "rating_source", marts.AUTO, [("cause", "string")])


def review_id_to_string(spark, data_dir):
    df = _src(spark, data_dir, "manual_reviews")
    return df.select("review_id", id_to_string("review_id").alias("source_review_id"))


def union_review_sources(spark, data_dir):
    return reports.union_sources(_src(spark, data_dir, "autoqa_reviews"), _src(spark, data_dir, "manual_reviews"))


def weight_or_default(spark, data_dir):
    df = _src(spark, data_dir, "manual_ratings")
    return df.select(
        "review_id", "category_id", "weight", coalesce_default("weight", default=1.0).alias("weight_or_default")
    )


# Model pieces -------------------------------------------------------------------------

def auto_categories(spark, data_dir):
    return marts.auto_categories(stage_auto_ratings(spark, data_dir))


def manual_categories(spark, data_dir):
    return marts.manual_categories(stage_manual_ratings(spark, data_dir))


def category_lists_joined(spark, data_dir):
    return marts.category_list_join(auto_categories(spark, data_dir), manual_categories(spark, data_dir))


def latest_ticket_snapshot(spark, data_dir):
    return latest_per_key(stage_conversations(spark, data_dir), "external_ticket_id", ["imported_at", "updated_at"])


def distinct_root_cause_pairs(spark, data_dir):
    return distinct_rows(stage_root_causes(spark, data_dir), ["autoqa_rating_id", "root_cause"])


# Model tables -------------------------------------------------------------------------

def dim_category(spark, data_dir):
    return marts.dim_category(stage_auto_ratings(spark, data_dir), stage_manual_ratings(spark, data_dir))


def fact_conversations(spark, data_dir):
    return marts.fact_conversations(stage_conversations(spark, data_dir))


def fact_reviews(spark, data_dir):
    return marts.fact_reviews(stage_auto_reviews(spark, data_dir), stage_manual_reviews(spark, data_dir))


def fact_reviews_manual(spark, data_dir):
    return marts.fact_reviews_manual(stage_manual_reviews(spark, data_dir))


def fact_ratings(spark, data_dir):
    return marts.fact_ratings(stage_auto_ratings(spark, data_dir), stage_manual_ratings(spark, data_dir))


def fact_root_causes(spark, data_dir):
    return marts.fact_root_causes(stage_root_causes(spark, data_dir))


def model_tables(spark, data_dir) -> dict[str, DataFrame]:
    """The six model tables by their published names, as lazy DataFrames."""
    return {
        "dim_category": dim_category(spark, data_dir),
        "fact_conversations": fact_conversations(spark, data_dir),
        "fact_reviews": fact_reviews(spark, data_dir),
        "fact_reviews_manual": fact_reviews_manual(spark, data_dir),
        "fact_ratings": fact_ratings(spark, data_dir),
        "fact_rating_rootcause_autoqa": fact_root_causes(spark, data_dir),
    }


# Checks -------------------------------------------------------------------------------

def duplicate_rating_keys(spark, data_dir):
    return quality.check_unique(fact_ratings(spark, data_dir).select("rating_key"), "rating_key")


def snapshots_without_ticket(spark, data_dir):
    return quality.check_not_null(stage_conversations(spark, data_dir), "external_ticket_id")


def model_key_checks(spark, data_dir, fail: bool = False):
    """The ten declared key checks over freshly built model tables.

    The report (one row per check) is computed once. When a check fails, an error naming
    the failing checks is logged, and with ``fail=True`` ``ChecksFailed`` is raised.
    """
    report = quality.check_suite(model_tables(spark, data_dir), marts.MODEL_CHECKS)
    rows = report.collect()
    failed = [f"{r.model}.{r.column_name} {r.check_name}: {r.failures}" for r in rows if not r.passed]
    if failed:
        message = "key checks failed: " + "; ".join(failed)
        logging.getLogger("ticketlens").error(message)
        if fail:
            raise quality.ChecksFailed(message)
    return spark.createDataFrame(rows, report.schema)


# Reports ------------------------------------------------------------------------------

def _written_categories(spark, data_dir):
    """The category list, written first: its known small size spares the ratings a shuffle by category."""
    return materialize(dim_category(spark, data_dir), "categories")


def ratings_star_join(spark, data_dir):
    return reports.ratings_star_join(
        fact_ratings(spark, data_dir), _written_categories(spark, data_dir), fact_reviews(spark, data_dir)
    )


def weighted_quality_score(spark, data_dir):
    return reports.weighted_quality_score(fact_ratings(spark, data_dir), _written_categories(spark, data_dir))


def team_monthly_review_stats(spark, data_dir):
    return reports.team_monthly_review_stats(_src(spark, data_dir, "manual_reviews"))


def reviewer_workload(spark, data_dir):
    return reports.reviewer_workload(_src(spark, data_dir, "manual_reviews"))


def auto_manual_agreement(spark, data_dir):
    return reports.auto_manual_agreement(
        _src(spark, data_dir, "autoqa_ratings"),
        _src(spark, data_dir, "manual_ratings"),
        _src(spark, data_dir, "manual_reviews"),
    )


def auto_to_manual_calibration(spark, data_dir):
    return reports.auto_to_manual_calibration(
        _src(spark, data_dir, "autoqa_ratings"),
        _src(spark, data_dir, "manual_ratings"),
        _src(spark, data_dir, "manual_reviews"),
    )


def root_cause_frequency(spark, data_dir):
    return reports.root_cause_frequency(
        _src(spark, data_dir, "autoqa_root_causes"), _src(spark, data_dir, "autoqa_ratings")
    )


def review_coverage(spark, data_dir):
    return reports.review_coverage(
        _src(spark, data_dir, "ticket_snapshots"),
        _src(spark, data_dir, "autoqa_reviews"),
        _src(spark, data_dir, "manual_reviews"),
    )


def orphan_reviews(spark, data_dir):
    return reports.orphan_reviews(union_review_sources(spark, data_dir), _src(spark, data_dir, "ticket_snapshots"))


def sentiment_by_channel(spark, data_dir):
    return reports.sentiment_by_channel(fact_conversations(spark, data_dir))


def ticket_snapshot_history(spark, data_dir):
    return reports.ticket_snapshot_history(_src(spark, data_dir, "ticket_snapshots"))


def reopened_tickets(spark, data_dir):
    return reports.reopened_tickets(_src(spark, data_dir, "ticket_snapshots"))


def top_reviewees_by_score(spark, data_dir):
    return reports.top_reviewees_by_score(_src(spark, data_dir, "manual_reviews"))


def category_score_distribution(spark, data_dir):
    return reports.category_score_distribution(fact_ratings(spark, data_dir))


def first_response_by_channel(spark, data_dir):
    return reports.first_response_by_channel(fact_conversations(spark, data_dir))


def reviewee_monthly_score(spark, data_dir):
    return reports.reviewee_monthly_score(fact_ratings(spark, data_dir), fact_reviews(spark, data_dir))


def assignee_ticket_load(spark, data_dir):
    return reports.assignee_ticket_load(fact_conversations(spark, data_dir))


def ticket_resolution_percentiles(spark, data_dir):
    return reports.ticket_resolution_percentiles(fact_conversations(spark, data_dir))


def distinct_reviewed_tickets_approx(spark, data_dir):
    return reports.distinct_reviewed_tickets_approx(
        _src(spark, data_dir, "autoqa_reviews"), _src(spark, data_dir, "manual_reviews")
    )


def review_score_median_approx(spark, data_dir):
    return reports.review_score_median_approx(_src(spark, data_dir, "manual_reviews"))


# Learning -----------------------------------------------------------------------------

def reviewer_leniency(spark, data_dir):
    from ticketlens.plans import learning

    return learning.reviewer_leniency(_src(spark, data_dir, "manual_reviews"))


def reviewer_reviewee_components(spark, data_dir):
    from ticketlens.plans import learning

    return learning.connected_components(learning.review_graph(_src(spark, data_dir, "manual_reviews")))


def dispute_prediction(spark, data_dir):
    from ticketlens.plans import learning

    return learning.dispute_prediction(_src(spark, data_dir, "manual_reviews"), _src(spark, data_dir, "manual_ratings"))


def review_agreement_monthly(spark, data_dir):
    return reports.review_agreement_monthly(
        _src(spark, data_dir, "autoqa_ratings"),
        _src(spark, data_dir, "manual_ratings"),
        _src(spark, data_dir, "manual_reviews"),
    )


def review_coaching_effect(spark, data_dir):
    """Each human review with the reviewed agent's automated scores in the 30 days before and after it."""
    sources = [_src(spark, data_dir, t) for t in ("manual_reviews", "autoqa_reviews", "autoqa_ratings")]
    return coaching.review_coaching_effect(*sources)

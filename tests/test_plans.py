"""Plan shape and model invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from ticketlens.jobs import review


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_unions_do_not_shuffle(spark):
    folder = data_dir("sf0.01")
    for job in (review.fact_reviews, review.fact_reviews_manual, review.fact_ratings):
        plan = physical_plan(job(spark, folder))
        assert "Exchange" not in plan, job.__name__


def test_review_side_runs_no_python(spark):
    folder = data_dir("sf0.01")
    for name, job in review.__dict__.items():
        if callable(job) and getattr(job, "__module__", "") == review.__name__ and not name.startswith("_"):
            if name in ("model_tables",):
                continue
            plan = physical_plan(job(spark, folder))
            for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
                assert marker not in plan, (name, marker)


def test_scans_read_only_needed_columns(spark):
    # The weighted score needs team, category and score; names and agents are never read.
    plan = physical_plan(review.weighted_quality_score(spark, data_dir("sf0.01")))
    assert "rating_category_name" not in plan and "reviewee_internal_id" not in plan
    assert "PushedFilters: [IsNotNull(score)]" in plan


def test_model_row_counts_and_keys_link(spark):
    folder = data_dir("odd")
    t = review.model_tables(spark, folder)
    raw = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("autoqa_reviews", "manual_reviews", "autoqa_ratings", "manual_ratings")}
    assert t["fact_reviews"].count() == raw["autoqa_reviews"].count() + raw["manual_reviews"].count()
    assert t["fact_ratings"].count() == raw["autoqa_ratings"].count() + raw["manual_ratings"].count()
    # Every category of a rating is in the dimension.
    assert t["fact_ratings"].where(F.col("category_id").isNotNull()).join(
        t["dim_category"], "category_id", "left_anti"
    ).count() == 0
    # Every human rating whose review exists finds that review's key.
    manual = t["fact_ratings"].where("rating_source = 'manual'")
    known = raw["manual_reviews"].select("review_id").distinct()
    linked = manual.join(t["fact_reviews"].select("review_key").distinct(), "review_key", "left_anti")
    assert linked.join(known.select(F.col("review_id").cast("string").alias("source_review_id")), "source_review_id").count() == 0
    # Root-cause rows keep the key of their rating.
    roots = t["fact_rating_rootcause_autoqa"].join(t["fact_ratings"].select("rating_key").distinct(), "rating_key")
    assert roots.count() > 0


@pytest.mark.parametrize("job", ["ratings_star_join", "weighted_quality_score"])
def test_ratings_are_not_shuffled_by_category(spark, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = physical_plan(getattr(review, job)(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(category_id" not in plan

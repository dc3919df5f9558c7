"""Reports over the review model: scores, volumes, coverage, ticket history and agreement.

All reports aggregate with Spark's partial (map-side) aggregation before any shuffle, so a
workspace or team holding a large share of the rows is combined locally first. Joins are
plain equi-joins; adaptive execution broadcasts a side only when its measured size is
under the broadcast threshold, and otherwise keeps the sort-merge plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import rating_to_score, utc_month
from ticketlens.plans.marts import AUTO, MANUAL
from ticketlens.plans.staging import NOT_APPLICABLE_RATING

# Relative accuracy parameter of the approximate percentiles: rank error at most 1/10000.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def ratings_star_join(fact_ratings: DataFrame, dim_category: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    r = fact_ratings.alias("r")
    c = dim_category.alias("c")
    v = fact_reviews.alias("v")
    return (
        r.join(c, F.col("r.category_id") == F.col("c.category_id"), "left")
        .join(v, F.col("r.review_key") == F.col("v.review_key"), "left")
        .select(
            F.col("r.rating_key"),
            F.col("r.rating_source"),
            F.col("r.category_id"),
            F.col("c.category_name"),
            F.col("c.category_weight"),
            F.col("r.rating"),
            F.col("r.score"),
            F.col("v.created_at").alias("review_created_at"),
            F.col("v.reviewee_id"),
            F.col("v.external_ticket_id"),
        )
    )


def weighted_quality_score(fact_ratings: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Category-weighted mean score per team and rating source."""
    weights = dim_category.select("category_id", "category_weight")
    rows = fact_ratings.where(F.col("score").isNotNull()).join(weights, "category_id", "left")
    w = F.when(F.col("category_id").isNull(), F.lit(1.0)).otherwise(F.col("category_weight"))
    rows = rows.withColumn("w", w)
    agg = rows.groupBy("team_id", "rating_source").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("score") * F.col("w")).alias("sw"),
        F.sum("w").alias("w_total"),
    )
    return agg.select(
        "team_id",
        "rating_source",
        "n_ratings",
        F.when(F.col("w_total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("sw") / F.col("w_total"))
        .alias("weighted_score"),
    )


def team_monthly_review_stats(manual_reviews: DataFrame) -> DataFrame:
    rows = manual_reviews.distinct().withColumn("month", utc_month("created"))
    return rows.groupBy("team_id", "month").agg(
        F.countDistinct("review_id").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.countDistinct(F.when(F.col("disputed"), F.col("review_id"))).alias("disputed_reviews"),
    )


def reviewer_workload(manual_reviews: DataFrame) -> DataFrame:
    rows = manual_reviews.distinct().withColumn("month", utc_month("created"))
    return rows.groupBy("reviewer_id", "month").agg(
        F.countDistinct("review_id").alias("reviews"),
        F.coalesce(F.sum("review_time_seconds"), F.lit(0)).cast("long").alias("review_time_total"),
        F.countDistinct(F.when(F.col("disputed"), F.col("review_id"))).alias("disputed_reviews"),
    )


def auto_scores_by_ticket(autoqa_ratings: DataFrame) -> DataFrame:
    """(ticket, category, score) of automated ratings with a score, from distinct rows."""
    return (
        autoqa_ratings.distinct()
        .where(F.col("score").isNotNull())
        .select(
            F.col("external_ticket_id").alias("ticket"),
            F.col("rating_category_id").alias("category_id"),
            F.col("score").alias("value"),
        )
    )


def human_scores_by_ticket(
    manual_ratings: DataFrame, manual_reviews: DataFrame, extra: dict[str, Column] | None = None
) -> DataFrame:
    """(ticket, category, percentage) of applicable human ratings, one per matching review row.

    ``extra`` maps names to expressions over the review row (such as its workspace or
    month) that are carried along.
    """
    extra = extra or {}
    ratings = (
        manual_ratings.distinct()
        .where(
            F.col("rating").isNotNull()
            & (F.col("rating") != NOT_APPLICABLE_RATING)
            & (F.col("rating_max") > 0)
        )
        .select("review_id", "category_id", rating_to_score("rating", "rating_max").alias("value"))
    )
    reviews = manual_reviews.distinct().select(
        "review_id", F.col("conversation_external_id").alias("ticket"), *[c.alias(n) for n, c in extra.items()]
    )
    return ratings.join(reviews, "review_id").select("ticket", "category_id", "value", *extra)


def _paired_stats(auto: DataFrame, human: DataFrame) -> DataFrame:
    """Per (ticket, category): sufficient statistics of all (auto, human) pairs.

    Pairs are never materialised: each side is reduced to counts and sums per group, and
    the pair statistics follow from products of those (n_pairs = nA·nM, Σx = ΣA·nM, ...).
    """
    keys = ["ticket", "category_id"]
    a = (
        auto.where(F.col("ticket").isNotNull() & F.col("category_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("na"),
            F.sum("value").alias("sa"),
            F.sum(F.col("value") * F.col("value")).alias("qa"),
            F.min("value").alias("amin"),
            F.max("value").alias("amax"),
        )
    )
    m = (
        human.where(F.col("ticket").isNotNull() & F.col("category_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("nm"), F.sum("value").alias("sm"))
    )
    return a.join(m, keys)


def _sum_abs_pair_diff(auto: DataFrame, human: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (ticket, category) and human-side columns ``by``: Σ|a − h| over all pairs,
    without emitting the pairs.

    Both sides are collapsed to (value, multiplicity); within a group, values are sorted and
    a running count and sum of automated values below each human value give that value's
    total distance to every automated value.
    """
    keys = ["ticket", "category_id"]
    a = (
        auto.where(F.col("ticket").isNotNull() & F.col("category_id").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("side", F.lit(0))
    )
    m = (
        human.where(F.col("ticket").isNotNull() & F.col("category_id").isNotNull())
        .groupBy(*keys, *by, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("side", F.lit(1))
    )
    for c in by:
        a = a.withColumn(c, F.lit(None).cast(m.schema[c].dataType))
    both = a.unionByName(m)
    is_a = F.col("side") == 0
    running = Window.partitionBy(*keys).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    acnt = F.when(is_a, F.col("cnt")).otherwise(0)
    asum = F.when(is_a, F.col("cnt") * F.col("value")).otherwise(0.0)
    both = (
        both.withColumn("below_n", F.sum(acnt).over(running))
        .withColumn("below_s", F.sum(asum).over(running))
        .withColumn("tot_n", F.sum(acnt).over(whole))
        .withColumn("tot_s", F.sum(asum).over(whole))
    )
    h = F.col("value")
    dist = (
        h * F.col("below_n")
        - F.col("below_s")
        + (F.col("tot_s") - F.col("below_s"))
        - h * (F.col("tot_n") - F.col("below_n"))
    )
    return (
        both.where(F.col("side") == 1)
        .groupBy(*keys, *by)
        .agg(
            F.sum(F.col("cnt") * F.col("tot_n")).alias("n_pairs"),
            F.sum(F.col("cnt") * dist).alias("abs_sum"),
        )
    )


def auto_manual_agreement(autoqa_ratings: DataFrame, manual_ratings: DataFrame, manual_reviews: DataFrame) -> DataFrame:
    """Mean |automated − human| score per category over same-ticket pairs."""
    auto = auto_scores_by_ticket(autoqa_ratings)
    human = human_scores_by_ticket(manual_ratings, manual_reviews)
    per_group = _sum_abs_pair_diff(auto, human)
    return (
        per_group.groupBy("category_id")
        .agg(F.sum("n_pairs").cast("long").alias("n_pairs"), F.sum("abs_sum").alias("abs_sum"))
        .where(F.col("n_pairs") > 0)
        .select("category_id", "n_pairs", (F.col("abs_sum") / F.col("n_pairs")).alias("mean_abs_diff"))
    )


def review_agreement_monthly(autoqa_ratings: DataFrame, manual_ratings: DataFrame, manual_reviews: DataFrame) -> DataFrame:
    """Monthly automated-versus-human agreement per workspace and category.

    Pairs as in ``auto_manual_agreement``; each pair is dated by its human review (UTC month
    of ``created``) and filed under that review's workspace. Tracks drift of the automated
    reviewer against human judgement over time.
    """
    auto = auto_scores_by_ticket(autoqa_ratings)
    human = human_scores_by_ticket(
        manual_ratings, manual_reviews, {"payment_id": F.col("payment_id"), "month": utc_month("created")}
    )
    per_group = _sum_abs_pair_diff(auto, human, by=("payment_id", "month"))
    return (
        per_group.groupBy("payment_id", "category_id", "month")
        .agg(F.sum("n_pairs").cast("long").alias("n_pairs"), F.sum("abs_sum").alias("abs_sum"))
        .where(F.col("n_pairs") > 0)
        .select("payment_id", "category_id", "month", "n_pairs", (F.col("abs_sum") / F.col("n_pairs")).alias("mean_abs_diff"))
    )


def auto_to_manual_calibration(autoqa_ratings: DataFrame, manual_ratings: DataFrame, manual_reviews: DataFrame) -> DataFrame:
    """Per category, least-squares line human = intercept + slope · auto over same-ticket pairs."""
    auto = auto_scores_by_ticket(autoqa_ratings)
    human = human_scores_by_ticket(manual_ratings, manual_reviews)
    g = _paired_stats(auto, human)
    per_cat = g.groupBy("category_id").agg(
        F.sum(F.col("na") * F.col("nm")).alias("n"),
        F.sum(F.col("sa") * F.col("nm")).alias("sx"),
        F.sum(F.col("sm") * F.col("na")).alias("sy"),
        F.sum(F.col("sa") * F.col("sm")).alias("sxy"),
        F.sum(F.col("qa") * F.col("nm")).alias("sxx"),
        F.min("amin").alias("lo"),
        F.max("amax").alias("hi"),
    )
    n = F.col("n").cast("double")
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / n
    varies = F.col("hi") > F.col("lo")
    slope = sxy_c / sxx_c
    return (
        per_cat.where((F.col("n") >= 2) & varies)
        .select(
            "category_id",
            F.col("n").cast("long").alias("n_pairs"),
            ((F.col("sy") - slope * F.col("sx")) / n).alias("intercept"),
            slope.alias("slope"),
        )
    )


def root_cause_frequency(autoqa_root_causes: DataFrame, autoqa_ratings: DataFrame) -> DataFrame:
    pairs = autoqa_root_causes.select("autoqa_rating_id", "root_cause").distinct()
    cats = autoqa_ratings.select(
        "autoqa_rating_id", F.col("rating_category_id").alias("category_id")
    ).distinct()
    return (
        pairs.join(cats, "autoqa_rating_id")
        .groupBy("category_id", "root_cause")
        .agg(F.countDistinct("autoqa_rating_id").alias("n_ratings"))
    )


def review_coverage(ticket_snapshots: DataFrame, autoqa_reviews: DataFrame, manual_reviews: DataFrame) -> DataFrame:
    tickets = (
        ticket_snapshots.where(F.col("external_ticket_id").isNotNull())
        .select("payment_id", F.col("external_ticket_id").alias("ticket"))
        .distinct()
    )
    auto = (
        autoqa_reviews.where(F.col("external_ticket_id").isNotNull())
        .select(F.col("external_ticket_id").alias("ticket"))
        .distinct()
        .withColumn("a", F.lit(1))
    )
    manual = (
        manual_reviews.where(F.col("conversation_external_id").isNotNull())
        .select(F.col("conversation_external_id").alias("ticket"))
        .distinct()
        .withColumn("m", F.lit(1))
    )
    flagged = tickets.join(auto, "ticket", "left").join(manual, "ticket", "left")
    a = F.col("a").isNotNull()
    m = F.col("m").isNotNull()
    return flagged.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(a, 1)).alias("auto_reviewed"),
        F.count(F.when(m, 1)).alias("manual_reviewed"),
        F.count(F.when(a & m, 1)).alias("both_reviewed"),
    )


def union_sources(autoqa_reviews: DataFrame, manual_reviews: DataFrame) -> DataFrame:
    auto = autoqa_reviews.select(
        F.lit(AUTO).alias("review_source"),
        F.col("autoqa_review_id").alias("source_review_id"),
        "external_ticket_id",
        "created_at",
    )
    manual = manual_reviews.select(
        F.lit(MANUAL).alias("review_source"),
        F.col("review_id").cast("string").alias("source_review_id"),
        F.col("conversation_external_id").alias("external_ticket_id"),
        F.col("created").alias("created_at"),
    )
    return auto.unionByName(manual)


def orphan_reviews(reviews: DataFrame, ticket_snapshots: DataFrame) -> DataFrame:
    known = ticket_snapshots.select("external_ticket_id").where(F.col("external_ticket_id").isNotNull()).distinct()
    return (
        reviews.where(F.col("external_ticket_id").isNotNull())
        .join(known, "external_ticket_id", "left_anti")
        .select("review_source", "source_review_id", "external_ticket_id")
        .distinct()
    )


def sentiment_by_channel(fact_conversations: DataFrame) -> DataFrame:
    counts = fact_conversations.groupBy("channel", "sentiment").agg(F.count(F.lit(1)).alias("tickets"))
    per_channel = Window.partitionBy("channel")
    return counts.withColumn("share", F.col("tickets") / F.sum("tickets").over(per_channel))


def ticket_instants(ticket_snapshots: DataFrame) -> DataFrame:
    """Distinct (ticket, imported_at) instants with closed flag, snapshot count and messages."""
    rows = ticket_snapshots.where(
        F.col("external_ticket_id").isNotNull() & F.col("imported_at").isNotNull()
    ).distinct()
    return rows.groupBy("external_ticket_id", "imported_at").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max(F.coalesce(F.col("is_closed"), F.lit(False))).alias("is_closed"),
        F.max("message_count").alias("message_count"),
    )


def ticket_snapshot_history(ticket_snapshots: DataFrame) -> DataFrame:
    inst = ticket_instants(ticket_snapshots)
    w = Window.partitionBy("external_ticket_id").orderBy("imported_at")
    return inst.select(
        "external_ticket_id",
        F.col("imported_at").alias("valid_from"),
        F.lead("imported_at").over(w).alias("valid_to"),
        "snapshots",
        "is_closed",
        "message_count",
    )


def reopened_tickets(ticket_snapshots: DataFrame) -> DataFrame:
    inst = ticket_instants(ticket_snapshots)
    w = Window.partitionBy("external_ticket_id").orderBy("imported_at")
    flagged = inst.withColumn("reopen", F.lag("is_closed").over(w) & ~F.col("is_closed"))
    return (
        flagged.where(F.col("reopen"))
        .groupBy("external_ticket_id")
        .agg(F.count(F.lit(1)).alias("reopen_count"), F.max("imported_at").alias("last_reopened_at"))
    )


def top_reviewees_by_score(manual_reviews: DataFrame, top: int = 3, min_reviews: int = 5) -> DataFrame:
    rows = manual_reviews.distinct().where(
        F.col("team_id").isNotNull() & F.col("reviewee_id").isNotNull() & F.col("score").isNotNull()
    )
    per = rows.groupBy("team_id", "reviewee_id").agg(
        F.countDistinct("review_id").alias("reviews"), F.avg("score").alias("avg_score")
    )
    w = Window.partitionBy("team_id").orderBy(F.col("avg_score").desc(), F.col("reviewee_id").asc())
    return (
        per.where(F.col("reviews") >= min_reviews)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("team_id", "rank", "reviewee_id", "avg_score", "reviews")
    )


def category_score_distribution(fact_ratings: DataFrame) -> DataFrame:
    return fact_ratings.groupBy("rating_source", "category_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def first_response_by_channel(fact_conversations: DataFrame) -> DataFrame:
    rows = fact_conversations.withColumn("month", utc_month("conversation_created_at"))
    return rows.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("first_response_time").alias("avg_first_response"),
        F.max("first_response_time").alias("max_first_response"),
    )


def reviewee_monthly_score(fact_ratings: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    r = fact_ratings.where(F.col("score").isNotNull()).select("review_key", "rating_source", "score")
    v = fact_reviews.select("review_key", "reviewee_id", utc_month("created_at").alias("month"))
    return (
        r.join(v, "review_key")
        .groupBy("reviewee_id", "month", "rating_source")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg_score"))
    )


def assignee_ticket_load(fact_conversations: DataFrame) -> DataFrame:
    live = F.col("deleted_at").isNull()
    closed = F.col("is_closed") == F.lit(True)
    return fact_conversations.groupBy("assignee_id").agg(
        F.count(F.when(live & ~F.coalesce(closed, F.lit(False)), 1)).alias("open_tickets"),
        F.count(F.when(live & closed, 1)).alias("closed_tickets"),
        F.count(F.when(~live, 1)).alias("deleted_tickets"),
        F.avg("message_count").alias("avg_messages"),
    )


def ticket_resolution_percentiles(fact_conversations: DataFrame) -> DataFrame:
    rows = fact_conversations.where(F.col("full_resolution_time_seconds").isNotNull())
    q = F.percentile_approx(
        F.col("full_resolution_time_seconds").cast("double"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        rows.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
        .select(
            "channel",
            "tickets",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def distinct_reviewed_tickets_approx(autoqa_reviews: DataFrame, manual_reviews: DataFrame) -> DataFrame:
    pairs = autoqa_reviews.select("payment_id", F.col("external_ticket_id").alias("ticket")).unionByName(
        manual_reviews.select("payment_id", F.col("conversation_external_id").alias("ticket"))
    )
    return (
        pairs.where(F.col("ticket").isNotNull())
        .groupBy("payment_id")
        .agg(F.approx_count_distinct("ticket", DISTINCT_RSD).cast("double").alias("tickets_estimate"))
    )


def review_score_median_approx(manual_reviews: DataFrame) -> DataFrame:
    rows = manual_reviews.where(F.col("score").isNotNull())
    return rows.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("score", 0.5, PERCENTILE_ACCURACY).cast("double").alias("median_score"),
    )

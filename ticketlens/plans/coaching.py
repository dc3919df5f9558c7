"""Do human reviews help? An agent's automated scores shortly before and after each human review.

Reviews are not paired with scores, of which an agent may have very many. For each review, the
number and sum of the agent's scores up to four moments are looked up, and their differences are
the scores in between. Running totals are kept for each agent and day, and those of whole days are
added up apart, so no task needs all scores of one agent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import utc_date

DAYS = 30
# Exact sums, so that a difference of large totals loses nothing. Holds scores of up to 13 digits.
EXACT = "decimal(28,15)"


def dated_scores(autoqa_ratings: DataFrame, autoqa_reviews: DataFrame) -> DataFrame:
    """agent, at, score of every distinct automated rating with a score, dated by its review's earliest creation."""
    dates = autoqa_reviews.where("created_at IS NOT NULL").groupBy("autoqa_review_id").agg(F.min("created_at").alias("at"))
    scored = autoqa_ratings.where("score IS NOT NULL AND reviewee_internal_id IS NOT NULL").distinct()
    return scored.join(dates, "autoqa_review_id").select(
        F.col("reviewee_internal_id").alias("agent"), "at", F.col("score").try_cast(EXACT).alias("score")
    ).where("score IS NOT NULL")


def review_coaching_effect(
    manual_reviews: DataFrame, autoqa_reviews: DataFrame, autoqa_ratings: DataFrame, days: int = DAYS
) -> DataFrame:
    """Number and mean of the reviewed agent's scores in the ``days`` before and after each human review.

    Both outer limits belong to their span, the moment of the review to neither. Reviews without an
    agent or a time are left out, as are scores that are no finite number.
    """
    key = ["review_id", "reviewee_id", "created"]
    reviews = manual_reviews.select(*key).dropna().distinct()
    span = F.lit(dt.timedelta(days=days))

    def moment(at: Column, counts_itself: bool, before: int, after: int) -> Column:
        # rank puts a moment before or after the scores of the same microsecond
        rank = F.lit(2 if counts_itself else 0)
        return F.struct(at.alias("at"), rank.alias("rank"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    created = F.col("created")
    moments = F.array(
        moment(created - span, False, -1, 0),
        moment(created, False, 1, 0),
        moment(created, True, 0, -1),
        moment(created + span, True, 0, 1),
    )
    asked = reviews.select(F.col("reviewee_id").alias("agent"), *key, F.explode(moments).alias("m")).select("agent", *key, "m.*")
    scores = dated_scores(autoqa_ratings, autoqa_reviews).withColumn("rank", F.lit(1))
    events = asked.unionByName(scores, allowMissingColumns=True).withColumn("day", utc_date("at"))

    so_far = Window.partitionBy("agent", "day").orderBy("at", "rank").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("agent").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = events.withColumn("n", F.count("score").over(so_far)).withColumn("total", F.sum("score").over(so_far))
    by_day = events.groupBy("agent", "day").agg(F.count("score").alias("day_n"), F.sum("score").alias("day_total"))
    past = by_day.select(
        "agent", "day", F.sum("day_n").over(earlier).alias("past_n"), F.sum("day_total").over(earlier).alias("past_total")
    )
    known = within.where("rank != 1").join(past, ["agent", "day"])
    n = F.col("n") + F.coalesce("past_n", F.lit(0))
    total = (F.coalesce("total", F.lit(0)) + F.coalesce("past_total", F.lit(0))).cast("decimal(38,15)")

    def between(side: str) -> list[Column]:
        def difference(amount: Column) -> Column:
            plus, minus = F.sum(F.when(F.col(side) == 1, amount)), F.sum(F.when(F.col(side) == -1, amount))
            return plus - minus

        count = difference(n)
        mean = F.when(count > 0, difference(total).cast("double") / count)
        return [count.cast("long").alias(f"ratings_{side}"), mean.alias(f"score_{side}")]

    return known.groupBy(*key).agg(*between("before"), *between("after")).withColumnRenamed("created", "created_at")

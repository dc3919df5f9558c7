"""Scores around human reviews: ties at every limit, and scores that count for several reviews."""

from __future__ import annotations

import datetime as dt

from ticketlens.plans.coaching import review_coaching_effect

TICK = dt.timedelta(microseconds=1)
SPAN = dt.timedelta(days=30)
NOON = dt.datetime(2024, 3, 1, 12)


def effect(spark, reviews, scores):
    """Made-up reviews (id, agent, time) and scores (agent, time, score), each rating in a review of its own."""
    manual = spark.createDataFrame(reviews, "review_id long, reviewee_id long, created timestamp")
    auto = spark.createDataFrame([(str(i), at) for i, (_, at, _) in enumerate(scores)], "autoqa_review_id string, created_at timestamp")
    ratings = spark.createDataFrame(
        [(str(i), agent, score) for i, (agent, _, score) in enumerate(scores)],
        "autoqa_review_id string, reviewee_internal_id long, score double",
    )
    found = review_coaching_effect(manual, auto, ratings).collect()
    return {(r.review_id, r.created_at): tuple(r)[3:] for r in found}


def test_limits_belong_to_their_span_and_the_review_to_neither(spark):
    at = [-SPAN - TICK, -SPAN, -TICK, dt.timedelta(0), TICK, SPAN, SPAN + TICK]
    scores = [(1, NOON + d, float(2**i)) for i, d in enumerate(at)]
    assert effect(spark, [(7, 1, NOON)], scores) == {(7, NOON): (2, 3.0, 2, 24.0)}


def test_reviews_share_scores_and_need_none(spark):
    later = NOON + dt.timedelta(days=2)
    reviews = [(1, 1, NOON), (1, 1, NOON), (1, 1, later), (2, 1, NOON), (3, 9, NOON), (4, None, NOON), (None, 1, NOON)]
    scores = [(1, NOON + dt.timedelta(days=1), 50.0), (1, NOON + dt.timedelta(days=1), 100.0)]
    scores += [(2, NOON, 1.0), (1, None, 3.0), (1, later, None), (1, NOON - TICK, float("nan"))]
    assert effect(spark, reviews, scores) == {
        (1, NOON): (0, None, 2, 75.0),
        (1, later): (2, 75.0, 0, None),
        (2, NOON): (0, None, 2, 75.0),
        (3, NOON): (0, None, 0, None),
    }

"""Learning jobs against brute-force versions: a dense ridge solve, union-find, held-out AUC."""

from __future__ import annotations

import numpy as np

from tests.conftest import data_dir
from ticketlens.jobs import review
from ticketlens.plans import learning


def dense_leniency(rows, penalty=5.0):
    reviewees = sorted({r[0] for r in rows})
    reviewers = sorted({r[1] for r in rows})
    ia = {v: k for k, v in enumerate(reviewees)}
    jb = {v: k for k, v in enumerate(reviewers)}
    x = np.zeros((len(rows), 1 + len(ia) + len(jb)))
    y = np.array([r[2] for r in rows])
    for k, (i, j, _) in enumerate(rows):
        x[k, 0] = 1
        x[k, 1 + ia[i]] = 1
        x[k, 1 + len(ia) + jb[j]] = 1
    pen = np.eye(x.shape[1]) * penalty
    pen[0, 0] = 0
    beta = np.linalg.solve(x.T @ x + pen, x.T @ y)
    return {j: beta[1 + len(ia) + k] for j, k in jb.items()}


def test_leniency_reaches_the_ridge_minimiser(spark):
    df = spark.read.parquet(data_dir("odd") + "/manual_reviews.parquet")
    got = {r.reviewer_id: (r.leniency, r.reviews) for r in learning.reviewer_leniency(df).collect()}
    rows = [
        (r.reviewee_id, r.reviewer_id, r.score)
        for r in df.distinct().where("score IS NOT NULL AND reviewer_id IS NOT NULL AND reviewee_id IS NOT NULL").collect()
    ]
    expected = dense_leniency(rows)
    assert set(got) == set(expected)
    for j, value in expected.items():
        assert abs(got[j][0] - value) < 1e-4
    counts = {}
    for _, j, _ in rows:
        counts[j] = counts.get(j, 0) + 1
    assert {j: v[1] for j, v in got.items()} == counts


def test_leniency_on_a_crossed_design(spark):
    # Two reviewers score the same three agents; reviewer 2 is 10 points more generous.
    rows = [(a, r, 50.0 + 10 * a + (10.0 if r == 2 else 0.0) + 0.5 * k) for a in (1, 2, 3) for r in (1, 2) for k in range(4)]
    df = spark.createDataFrame(
        [(100 * a + 10 * r + k, a, r, s) for k, (a, r, s) in enumerate(rows)],
        "review_id long, reviewee_id long, reviewer_id long, score double",
    )
    got = {r.reviewer_id: r.leniency for r in learning.reviewer_leniency(df).collect()}
    expected = dense_leniency(rows)
    assert abs(got[2] - expected[2]) < 1e-6 and got[2] > got[1]


def test_leniency_takes_few_rounds_with_very_busy_people(spark):
    # Made-up scores: one reviewer and one agent take part in most reviews, which couples all effects.
    rows = [(k % 40 if k % 3 else 0, k % 37 if k % 2 else 0, float((k * k) % 101)) for k in range(3000)]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "review_id long, reviewee_id long, reviewer_id long, score double")
    got = {r.reviewer_id: r.leniency for r in learning.reviewer_leniency(df, max_rounds=20).collect()}
    expected = dense_leniency(rows)
    assert set(got) == set(expected) and all(abs(got[j] - expected[j]) < 1e-4 for j in expected)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    df = spark.read.parquet(data_dir("odd") + "/manual_reviews.parquet")
    got = {r.user_id: r.component_id for r in review.reviewer_reviewee_components(spark, data_dir("odd")).collect()}
    edges = [(r.reviewer_id, r.reviewee_id) for r in df.where("reviewer_id IS NOT NULL AND reviewee_id IS NOT NULL").collect()]
    assert got == union_find(edges)


def test_components_on_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100), (200, 201)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.user_id: r.component_id for r in learning.connected_components(df).collect()}
    assert got == union_find(edges)


def test_dispute_prediction_ranks_held_out_disputes(spark):
    folder = data_dir("sf0.1")
    pred = {r.review_id: r.dispute_probability for r in review.dispute_prediction(spark, folder).collect()}
    labels = {}
    for r in spark.read.parquet(folder + "/manual_reviews.parquet").where("disputed IS NOT NULL AND review_id % 5 = 0").collect():
        labels[r.review_id] = max(labels.get(r.review_id, 0), int(r.disputed))
    assert set(pred) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in pred.values())
    pos = [pred[k] for k, y in labels.items() if y == 1]
    neg = [pred[k] for k, y in labels.items() if y == 0]
    assert len(pos) >= 20 and len(neg) >= 20
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.62

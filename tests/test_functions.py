"""Column functions and table operators on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ticketlens.functions import (
    id_to_string,
    rating_to_score,
    score_to_rating,
    sentinel_to_null,
    surrogate_key,
    utc_date,
    utc_month,
)
from ticketlens.operators.relational import full_join_prefer_left, latest_per_key
from ticketlens.plans import marts


def test_surrogate_key_known_values(spark):
    df = spark.createDataFrame([(7, 3, "a1")], "r long, c long, a string")
    row = df.select(
        surrogate_key("r", F.lit("manual")).alias("k1"),
        surrogate_key("r", "c", F.lit("manual")).alias("k2"),
        surrogate_key("a", F.lit("autoqa")).alias("k3"),
        surrogate_key("a", F.lit(None)).alias("k4"),
    ).first()
    assert row.k1 == "2da552bd6d6d12311497c468d993eec5"
    assert row.k2 == "99477b2757b1e2b8d0e090fed4e8968d"
    assert row.k3 == "e326702471ea86edf166f7122acf3514"
    assert row.k4 == "72f660eb636c3ea51b64544ea3e349de"


def test_surrogate_key_tag_separates_sources(spark):
    df = spark.createDataFrame([("7",)], "id string")
    row = df.select(surrogate_key("id", F.lit("autoqa")).alias("a"), surrogate_key("id", F.lit("manual")).alias("m")).first()
    assert row.a != row.m


def test_score_to_rating_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(50.0, 5), (50.0, 1), (33.33, 3), (-50.0, 5), (None, 5), (70.0, None)], "s double, k long")
    got = [r[0] for r in df.select(score_to_rating("s", "k")).collect()]
    assert got == [3, 1, 1, -3, None, None]


def test_rating_to_score(spark):
    df = spark.createDataFrame([(1, 3), (None, 5), (None, 0)], "r long, m long")
    got = [r[0] for r in df.select(rating_to_score("r", "m")).collect()]
    assert got == [pytest.approx(33.333333333333336), None, None]


def test_rating_to_score_fails_on_zero_maximum(spark):
    df = spark.createDataFrame([(1, 0)], "r long, m long")
    with pytest.raises(PySparkException):
        df.select(rating_to_score("r", "m")).collect()


def test_sentinel_and_id_text(spark):
    df = spark.createDataFrame([(42, -5), (3, 0), (None, 120)], "r long, i long")
    got = [tuple(r) for r in df.select(sentinel_to_null("r"), id_to_string("i")).collect()]
    assert got == [(None, "-5"), (3, "0"), (None, "120")]


def test_utc_calendar_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1712966399,)], "e long").select(F.timestamp_seconds("e").alias("t"))
        row = df.select(utc_date("t"), utc_month("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == dt.date(2024, 4, 12) and row[1] == dt.date(2024, 4, 1)


def ts(hour):
    return dt.datetime(2024, 1, 1, hour)


def test_latest_per_key(spark):
    rows = [
        (1, ts(10), "a"), (1, ts(11), "b"), (1, None, "c"),
        (2, ts(9), "x"), (2, ts(9), "y"),
        (None, ts(1), "n1"), (None, ts(2), "n2"), (None, None, "n3"),
    ]
    df = spark.createDataFrame(rows, "k long, imported_at timestamp, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["imported_at"]).collect()}
    assert got[1] == "b"
    assert got[2] in ("x", "y")
    assert got[None] == "n2"
    again = {r.k: r.v for r in latest_per_key(df.repartition(7), "k", ["imported_at"]).collect()}
    assert again == got


def test_dim_category_rules(spark):
    auto = spark.createDataFrame([(1, "Tone"), (1, "tone"), (2, None), (None, "x")], "category_id long, category_name string")
    manual = spark.createDataFrame(
        [(2, "Tone", 1.0), (2, "Empathy", 3.0), (3, "Grammar", None), (None, "y", 2.0)],
        "category_id long, category_name string, weight double",
    )
    got = sorted(
        (tuple(r) for r in marts.dim_category(auto, manual).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1])
    )
    assert got == [
        (1, "tone", 1.0),
        (2, "Tone", 3.0),
        (3, "Grammar", 1.0),
        (None, "x", 1.0),
        (None, "y", 2.0),
    ]


def test_full_join_prefer_left_keeps_unmatched_null_keys(spark):
    left = spark.createDataFrame([(1, "l"), (None, "ln")], "k long, v string")
    right = spark.createDataFrame([(1, "r"), (2, "r2"), (None, "rn")], "k long, v string")
    got = sorted(
        (tuple(r) for r in full_join_prefer_left(left, right, "k", shared=["v"]).collect()), key=repr
    )
    assert got == sorted([(1, "l"), (2, "r2"), (None, "ln"), (None, "rn")], key=repr)

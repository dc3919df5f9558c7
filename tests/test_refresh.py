"""The model refresh: deliveries add up to the full build, and its key checks to the full checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from ticketlens.jobs import publish as jobs
from ticketlens.operators.key_counts import KeyFailures, key_counts, merge_failures, possible_matches, write_key_counts
from ticketlens.operators.quality import check_suite
from ticketlens.plans import marts, refresh, staging
from ticketlens.sources.tables import REVIEW_SOURCES, read_table

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]


@pytest.fixture(scope="module")
def thirds(spark, tmp_path_factory):
    """The odd tables, each row in one of three parts, so that copies and keys are spread over deliveries."""
    folder = tmp_path_factory.mktemp("thirds")
    for table in REVIEW_SOURCES:
        rows = read_table(spark, data_dir("odd"), table)
        part = F.pmod(F.monotonically_increasing_id(), F.lit(3))
        rows.withColumn("part", part).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def dealt(spark, folder, parts):
    rows = {table: spark.read.parquet(f"{folder}/{table}.parquet") for table in REVIEW_SOURCES}
    return {table: df.where(F.col("part").isin(parts)).drop("part") for table, df in rows.items()}


def full_build(spark, folder, parts):
    rows = dealt(spark, folder, parts)
    staged = {view: stage(rows[source]) for view, _, stage, source in staging.STAGING_MODELS}
    return {name: build(*[staged[i] for i in inputs]) for name, build, inputs in marts.MODEL_TABLES}


def assert_same(spark, database, expected):
    for name, rows in expected.items():
        got = spark.table(f"{database}.{name}")
        assert got.columns == rows.columns
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty(), name


def test_deliveries_add_up_to_the_full_build(spark, thirds, tmp_path, monkeypatch):
    database, work = "refresh_whole", str(tmp_path)
    refresh.refresh_model(dealt(spark, thirds, [0]), DAYS[0], database, work)
    assert_same(spark, database, full_build(spark, thirds, [0]))

    with monkeypatch.context() as patched:  # a run that stops while it writes the category list
        patched.setattr(refresh, "_refresh_categories", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_model(dealt(spark, thirds, [1]), DAYS[1], database, work)
    assert all(spark.table(f"{database}.{name}").count() for name, *_ in marts.MODEL_TABLES)

    for _ in range(2):  # the second time nothing changes
        refresh.refresh_model(dealt(spark, thirds, [1]), DAYS[1], database, work)
    assert_same(spark, database, full_build(spark, thirds, [0, 1]))
    report = refresh.refresh_model(dealt(spark, thirds, [2]), DAYS[2], database, work).collect()
    expected = full_build(spark, thirds, [0, 1, 2])
    assert_same(spark, database, expected)

    assert len(report) == 18
    last = {r.table_name: r for r in report if r.delivery == DAYS[2]}
    assert {n: r.table_rows for n, r in last.items()} == {n: rows.count() for n, rows in expected.items()}
    for check in check_suite(expected, marts.MODEL_CHECKS).collect():
        row = last[check.model]
        assert check.failures == (row.repeated_keys if check.check_name == "unique" else row.null_keys), check
    assert last["dim_category"].repeated_keys is None


def test_a_folder_is_a_delivery(spark, tmp_path):
    report = jobs.review_model_refresh(spark, data_dir("sf0.001"), DAYS[0], "refresh_folder", str(tmp_path))
    built = {r.table_name: r.row_count for r in jobs.review_model_build(spark, data_dir("sf0.001"), env="once").collect()}
    assert {r.table_name: r.table_rows for r in report.collect()} == built


def test_key_counts_merge(spark):
    def counts(*keys):
        return key_counts(spark.createDataFrame([(k,) for k in keys], "k string"), "k")

    first, second, third = counts("a", "a", "b", None), counts("a", "b", "c", None, None), counts("b", "d", "d", "c")
    found = merge_failures(KeyFailures(), first)
    assert found == (4, 1, 1)
    found = merge_failures(found, second, first)
    assert found == (9, 2, 3)
    assert merge_failures(found, third, first.union(second)) == (13, 4, 3)
    assert merge_failures(found, counts(), first) == found


def test_only_possible_matches_of_earlier_rows_are_taken(spark):
    schema = "a string, b int"
    earlier = spark.createDataFrame([("x", 1), ("x", 2), (None, 1), ("y", None), ("x", 1), ("z", 3)], schema)
    new = spark.createDataFrame([("x", 1), ("x", 1), (None, 1), ("w", 3)], schema)
    found = possible_matches(earlier, new, ["a", "b"]).collect()
    assert sorted((r.a or "", r.b) for r in found) == [("", 1), ("x", 1), ("x", 1)]


def test_own_failures_are_found_while_keys_are_written(spark, tmp_path):
    def load(name, *keys):
        return write_key_counts(key_counts(spark.createDataFrame([(k,) for k in keys], "k string"), "k"), f"{tmp_path}/{name}")

    first, own = load("first", "a", "a", "a", "b", "c", "", None, None)
    assert own == (8, 1, 2)
    assert sorted((r.key or "", r.n) for r in first.collect()) == [("", 1), ("", 2), ("a", 3), ("b", 1), ("c", 1)]
    second, again = load("second", "a", "b", "c", "c", "d", "d", None)
    assert again == (7, 2, 1)
    total = merge_failures(own, second, first, again)  # a, b, c and d are repeated now
    assert total == (15, 4, 3) == merge_failures(own, second, first)
    assert load("none")[1] == KeyFailures()


def test_earlier_rows_are_not_read_again_without_equal_hashes(spark, tmp_path):
    spark.range(9).write.parquet(f"{tmp_path}/earlier")
    earlier = spark.read.parquet(f"{tmp_path}/earlier")
    assert possible_matches(earlier, spark.range(20, 30), ["id"]) is None
    assert [r.id for r in possible_matches(earlier, spark.range(8, 30), ["id"]).collect()] == [8]


def test_known_root_causes_and_their_keys_are_found_in_one_lookup(spark, thirds, tmp_path, monkeypatch):
    looked_up = []

    def counted(earlier, new, columns):
        looked_up.append(columns)
        return possible_matches(earlier, new, columns)

    monkeypatch.setattr(refresh, "possible_matches", counted)
    for day, parts in zip(DAYS, ([0], [1]), strict=False):
        refresh.refresh_model(dealt(spark, thirds, parts), day, "refresh_lookups", str(tmp_path))
    assert sorted(looked_up) == [["autoqa_rootcause_key"], ["key"], ["key"], ["key"]]


def test_root_causes_are_made_distinct_once(spark, thirds, tmp_path):
    """A filter counts the rows that the delivery's root causes are read for."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    for day, parts in zip(DAYS, ([0], [1]), strict=False):
        sources = dealt(spark, thirds, parts)
        causes, before = sources["autoqa_root_causes"], read.value
        sources["autoqa_root_causes"] = causes.where(counted.asNondeterministic()("autoqa_rating_id"))
        refresh.refresh_model(sources, day, "refresh_distinct", str(tmp_path))
        assert read.value - before == causes.count()


def test_new_categories_are_merged_in_one_aggregation(spark, tmp_path, monkeypatch):
    """Null ids, names and weights are merged as a full build does, from rows that weren't grouped before."""
    plans, write = {}, refresh.write_table

    def watched(rows, database, name):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        write(rows, database, name)

    monkeypatch.setattr(refresh, "write_table", watched)
    refresh.ensure_database(spark, "refresh_categories")
    auto, manual = "category_id bigint, category_name string", "category_id bigint, category_name string, weight double"
    first = [(1, "a"), (1, None), (None, "x"), (2, None)], [(1, "z", 2.0), (3, "c", None), (None, None, 9.0)]
    second = [(1, "b"), (2, "d"), (None, None)], [(3, "b", 0.5), (3, None, 10.0), (1, "a", 9.5)]
    for autos, manuals in (first, second):
        refresh._refresh_categories("refresh_categories", spark.createDataFrame(autos, auto), spark.createDataFrame(manuals, manual))
        assert plans["auto_categories"].count("Aggregate") == plans["manual_categories"].count("Aggregate") == 1
    whole = marts.dim_category(spark.createDataFrame(first[0] + second[0], auto), spark.createDataFrame(first[1] + second[1], manual))
    got = spark.table("refresh_categories.dim_category")
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()

"""Publishing: environment database names, view and table row counts, reruns replace tables."""

from __future__ import annotations

import uuid

import pytest

from tests.conftest import data_dir
from ticketlens.jobs import publish as jobs
from ticketlens.plans import publish
from ticketlens.plans.sql import load
from ticketlens.session import checkpoint_root
from ticketlens.sources.csv import MissingColumns, read_csv_exports, read_csv_table


def test_database_names():
    assert publish.database_name("prod", " stg ") == "stg"
    assert publish.database_name("dev", "stg") == "dev_stg"
    assert publish.database_name("dev") == "dev"
    assert publish.database_name("prod", "model") == "model"


def test_rebuild_replaces_tables(spark):
    folder = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in jobs.review_model_build(spark, folder, env="qa").collect()}
    second = {r.table_name: r.row_count for r in jobs.review_model_build(spark, folder, env="qa").collect()}
    assert first == second
    assert spark.table("qa_model.fact_ratings").schema.simpleString().startswith("struct<rating_key:string,review_key:string")
    assert spark.table("qa_stg.stg__manual_rating").where("rating = 42").count() == 0


def test_a_stop_while_writing_leaves_the_old_table(spark):
    publish.ensure_database(spark, "keeps_model")
    publish.write_table(spark.range(5), "keeps_model", "numbers")
    with pytest.raises(Exception, match="made to fail"):
        publish.write_table(spark.range(9).selectExpr("if(id = 8, raise_error('made to fail'), id) as id"), "keeps_model", "numbers")
    assert spark.table("keeps_model.numbers").count() == 5
    publish.write_table(spark.table("keeps_model.numbers").where("id > 2"), "keeps_model", "numbers")
    assert [r.id for r in spark.table("keeps_model.numbers").orderBy("id").collect()] == [3, 4]
    publish.write_table(spark.range(1).selectExpr("'a' as name"), "keeps_model", "numbers")
    assert spark.table("keeps_model.numbers").first().name == "a"
    location = spark.sql("DESCRIBE DATABASE keeps_model").where("info_name = 'Location'").first().info_value
    assert checkpoint_root(spark) not in location


def test_csv_files_are_bound_by_their_own_header(spark, tmp_path):
    """Made up root causes: other column orders, an extra column, quotes and line breaks."""
    folder = tmp_path / "autoqa_root_causes.csv"
    folder.mkdir()
    (folder / "a.csv").write_text('autoqa_rating_id,category,count,root_cause\n007,"a ""b""\nc",2,\n')
    (folder / "b.csv").write_text("count,extra,root_cause,category,autoqa_rating_id\n10,z,slow,late,8\n")
    rows = read_csv_exports(spark, str(folder), "autoqa_root_causes")
    assert rows.dtypes == [("autoqa_rating_id", "string"), ("category", "string"), ("count", "bigint"), ("root_cause", "string")]
    assert sorted(tuple(r) for r in rows.collect()) == [("007", 'a "b"\nc', 2, None), ("8", "late", 10, "slow")]
    (folder / "c.csv").write_text("autoqa_rating_id,category,count\n9,late,1\n")
    with pytest.raises(MissingColumns, match="root_cause"):
        read_csv_exports(spark, str(folder), "autoqa_root_causes")


def jobs_of(spark, action):
    """Spark jobs that an action starts."""
    group = f"counted-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_replacing_a_table_takes_one_job(spark):
    publish.ensure_database(spark, "few_jobs_model")
    for _ in range(2):  # first a new table, then another in its place
        assert jobs_of(spark, lambda: publish.write_table(spark.range(5), "few_jobs_model", "numbers")) == 1
    assert spark.table("few_jobs_model.numbers").count() == 5


def test_a_table_partitioned_before_is_replaced_by_a_plain_one(spark):
    publish.ensure_database(spark, "parts_model")
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").saveAsTable("parts_model.numbers")
    publish.write_table(spark.range(3).selectExpr("id", "id AS part"), "parts_model", "numbers")
    assert [tuple(r) for r in spark.table("parts_model.numbers").orderBy("id").collect()] == [(0, 0), (1, 1), (2, 2)]


def test_files_are_not_opened_for_a_known_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("root_cause,autoqa_rating_id,count,category\nslow,8,10,late\n")
    header = ("root_cause", "autoqa_rating_id", "count", "category")
    assert jobs_of(spark, lambda: read_csv_table(spark, str(tmp_path), "autoqa_root_causes", header)) == 0
    assert tuple(read_csv_table(spark, str(tmp_path), "autoqa_root_causes", header).first()) == ("8", "late", 10, "slow")
    with pytest.raises(Exception, match="CSV_HEADER|header"):
        read_csv_table(spark, str(tmp_path), "autoqa_root_causes", header[::-1]).collect()

"""CSV reading on small hand-written files with awkward fields."""

from __future__ import annotations

import datetime as dt

import pytest

from ticketlens.sources import csv
from ticketlens.sources.tables import SOURCE_COLUMNS

HEADER = ",".join(c for c, _ in reversed(SOURCE_COLUMNS["manual_reviews"]))


def manual_review_line(review_id, name_field):
    values = {c: "" for c, _ in SOURCE_COLUMNS["manual_reviews"]}
    values.update(
        review_id=str(review_id),
        created="2024-04-12 23:59:59.123456",
        conversation_created_date="2024-04-12",
        disputed="true",
        score="33.5",
        assignment_name=name_field,
    )
    return ",".join(values[c] for c, _ in reversed(SOURCE_COLUMNS["manual_reviews"]))


def write(path, text):
    path.write_text(text, encoding="utf-8", newline="")


def test_awkward_fields_keep_their_text(spark, tmp_path):
    body = "\n".join(
        [
            HEADER,
            manual_review_line(1, '"weekly, ""core""\nqueue"'),
            manual_review_line(2, '""'),
            manual_review_line(3, '"ends with backslash\\"'),
            manual_review_line(4, '"Zoë\r\nline"'),
            manual_review_line(5, ""),
        ]
    ) + "\n"
    write(tmp_path / "reviews.csv", body)
    rows = {r.review_id: r for r in csv.read_csv_table(spark, str(tmp_path / "reviews.csv"), "manual_reviews").collect()}
    assert rows[1].assignment_name == 'weekly, "core"\nqueue'
    assert rows[2].assignment_name is None
    assert rows[3].assignment_name == "ends with backslash\\"
    assert rows[4].assignment_name == "Zoë\r\nline"
    assert rows[5].assignment_name is None
    assert rows[1].created == dt.datetime(2024, 4, 12, 23, 59, 59, 123456)
    assert rows[1].conversation_created_date == dt.date(2024, 4, 12)
    assert rows[1].disputed is True and rows[1].score == 33.5 and rows[1].reviewer_id is None


def test_records_ending_in_crlf(spark, tmp_path):
    body = "\r\n".join([HEADER, manual_review_line(1, '"a, ""b"""'), manual_review_line(2, "plain")]) + "\r\n"
    write(tmp_path / "crlf.csv", body)
    rows = {r.review_id: r for r in csv.read_csv_table(spark, str(tmp_path / "crlf.csv"), "manual_reviews").collect()}
    assert rows[1].assignment_name == 'a, "b"' and rows[2].assignment_name == "plain"


def test_missing_header_column_fails(spark, tmp_path):
    header = HEADER.replace("assignment_name,", "")
    write(tmp_path / "short.csv", header + "\n")
    with pytest.raises(csv.MissingColumns):
        csv.read_csv_table(spark, str(tmp_path / "short.csv"), "manual_reviews")


def test_inference_order(spark, tmp_path):
    write(
        tmp_path / "t.csv",
        "a,b,c,d,e,f\n1,1.5,2024-01-01 00:00:00.000001,true,x1,\n22,2,2024-01-02 00:00:00.000000,false,2,\n,,,,,\n",
    )
    got = [tuple(r) for r in csv.infer_csv_schema(spark, str(tmp_path / "t.csv")).collect()]
    assert got == [
        (1, "a", "bigint"),
        (2, "b", "double"),
        (3, "c", "timestamp"),
        (4, "d", "boolean"),
        (5, "e", "string"),
        (6, "f", "string"),
    ]


def test_register_skips_other_files(spark, tmp_path):
    write(tmp_path / "one.csv", "x,y\n1,2\n3,4\n")
    write(tmp_path / "two.csv", 'x\n"a\nb"\n')
    write(tmp_path / "readme.txt", "not a table\n")
    write(tmp_path / "meta.json", "{}\n")
    got = sorted(csv.register_csv_sources(spark, str(tmp_path), "csv_test"))
    assert got == [("csv_test", "one"), ("csv_test", "two")]
    assert spark.table("csv_test.one").count() == 2
    assert spark.table("csv_test.two").count() == 1


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_read_by_several_tasks(spark, tmp_path, monkeypatch, end):
    # Made up for the test: values with line breaks, quotes, commas and CR, one of them longer than a part of the file.
    texts = [f'{i} "said"\r\n,\n' * (i % 5) + "plain" for i in range(3000)] + ["line\n" * 9000]
    rows = [(str(i), text, None if i % 3 else "x") for i, text in enumerate(texts)]
    with open(tmp_path / "notes.csv", "w", encoding="utf-8", newline="") as f:
        f.write(f'id,"the text",flag{end}')
        for i, text, flag in rows:
            f.write(f'{i},"{text.replace(chr(34), chr(34) * 2)}",{flag or ""}{end}')
    if end == "\r\n":  # then line breaks in values are read as LF
        rows = [(i, text.replace("\r\n", "\n"), flag) for i, text, flag in rows]
    monkeypatch.setattr(csv, "LARGEST_FILE", 10_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for _ in range(2):  # registering again replaces the table
            assert csv.register_csv_sources(spark, str(tmp_path), "large_files") == [("large_files", "notes")]
            table = spark.table("large_files.notes")
            assert table.columns == ["id", "the text", "flag"]
            assert sorted(map(tuple, table.collect()), key=lambda r: int(r[0])) == rows
            assert table.count() == len(rows)
            assert table.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_ids_headers_with_spaces_and_whole_second_times_are_inferred(spark, tmp_path):
    """A made-up export whose values only look like numbers to a cast."""
    (tmp_path / "a.csv").write_text("ticket id,code,at,share\n1,12d,2024-01-01 00:00:00,1.5\n2,3f,2024-01-02 10:00:00,2e3\n")
    found = {r.column_name: r.data_type for r in csv.infer_csv_schema(spark, str(tmp_path)).collect()}
    assert found == {"ticket id": "bigint", "code": "string", "at": "timestamp", "share": "double"}


def test_a_second_file_with_another_column_order_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv.read_csv_strings(spark, str(tmp_path)).collect()


def test_registered_tables_have_the_types_of_their_values(spark, tmp_path):
    """Made-up exports in two files, of which the second widens three columns."""
    header = "n,weight,flag,day,at,code,none,odd name,big\n"
    first = '1,2.0,true,2024-01-31,2024-01-31 10:00:00.000001,7,,"a\nb",9223372036854775807\n'
    second = '-2,1e3,false,,2024-02-01 00:00:00,x7,"",2024-02-30,9223372036854775808\n,NaN,,2023-02-01,,,,,\n'
    folder = tmp_path / "measures"
    folder.mkdir()
    write(folder / "a.csv", header + first)
    write(folder / "b.csv", header + second)
    csv.register_typed_csv(spark, {"measures": str(folder)}, "csv_typed")
    table = spark.table("csv_typed.measures")
    types = ["bigint", "double", "boolean", "date", "timestamp", "string", "string", "string", "double"]
    assert [t for _, t in table.dtypes] == types
    assert table.where("weight > 10 and weight < 2000").first().n == -2  # compared as numbers, not as text
    assert table.where("n = 1").select("day", "at", "odd name").first() == (
        dt.date(2024, 1, 31), dt.datetime(2024, 1, 31, 10, 0, 0, 1), "a\nb"
    )
    known = {r.column_name: r.known_values for r in csv.describe_tables(spark, ["measures"], "csv_typed").collect()}
    assert list(known.values()) == [2, 3, 2, 2, 2, 2, 0, 2, 2]

    write(folder / "b.csv", header + "many,1.0,,,,,,,\n")
    spark.catalog.refreshTable("csv_typed.measures")
    with pytest.raises(Exception, match="(?i)malformed"):
        spark.table("csv_typed.measures").select("n").collect()


def test_detected_counts_are_those_of_the_registered_table(spark, tmp_path):
    """Made-up values of every type, each in a spelling at the edge of what its type takes; and empty ones."""
    columns = {
        "whole": ["+5", "-9223372036854775808", "007", ""],
        "decimal": ["-Infinity", "+1.5E-3", ".5", "NaN"],
        "flag": ["true", "false", '""', ""],
        "day": ["0001-01-01", "9999-12-31", "2024-02-29", ""],
        "at": ["2024-01-31T10:00:00Z", "2024-01-31 10:00:00.1+05:30", "1582-10-10 00:00:00", ""],
        "text": [" ", '"a\nb"', '"say ""x"""', ""],
        "empty": ["", '""', "", ""],
    }
    folder = tmp_path / "edges"
    folder.mkdir()
    write(folder / "a.csv", "\n".join([",".join(columns), *[",".join(row) for row in zip(*columns.values(), strict=True)]]) + "\n")
    detected = csv.register_typed_csv(spark, {"edges": str(folder)}, "csv_edges")
    read = csv.describe_tables(spark, ["edges"], "csv_edges")
    described = csv.describe_tables(spark, ["edges"], "csv_edges", detected)
    assert described.dtypes == read.dtypes and described.collect() == read.collect()
    assert [c.known_values for c in detected["edges"]] == [3, 4, 2, 3, 3, 3, 0]
    assert [c.type for c in detected["edges"]] == ["bigint", "double", "boolean", "date", "timestamp", "string", "string"]
    assert "csv" not in described._jdf.queryExecution().optimizedPlan().toString()

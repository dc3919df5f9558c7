"""Subscription exports: Spark jobs against a plain-Python file-by-file load, plus hand-made cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import sequential_load as ref
from tests.conftest import data_dir
from ticketlens.jobs import subscriptions as jobs
from ticketlens.plans import subscriptions as subs
from ticketlens.plans.subscriptions import COLUMN_NAMES, JSON_KEYS

JSON_COLS = {"customer", *JSON_KEYS}


def canon(name, v):
    if name in JSON_COLS and v is not None:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows, names):
    out = [tuple(canon(n, r[n]) for n in names) for r in rows]
    return sorted(out, key=repr)


def read_files(folder):
    t = pq.read_table(os.path.join(folder, "subscription_exports.parquet")).to_pylist()
    return [(r["file_name"], r["landed_at"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["body"]) for r in t]


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "file_name": [f[0] for f in files],
            "landed_at": pa.array([f[1] for f in files], pa.timestamp("us", tz="UTC")),
            "body": [f[2] for f in files],
        }
    )
    pq.write_table(table, os.path.join(folder, "subscription_exports.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, ref.run(read_files(folder))


def test_quarantine_matches_sequential_load(spark, case):
    folder, expected = case
    got = [(r.file_name, r.reason) for r in jobs.export_quarantine(spark, folder).collect()]
    assert sorted(got) == sorted((f, reason) for f, _, reason in expected["rejected"])


def test_physical_load_matches_sequential_load(spark, case):
    folder, expected = case
    got = [r.asDict() for r in jobs.subscription_export_load(spark, folder).collect()]
    assert bag(got, COLUMN_NAMES) == bag(expected["table"], COLUMN_NAMES)


def test_replay_equals_physical_load(spark, case):
    folder, expected = case
    got = [r.asDict() for r in jobs.loaded_table(spark, folder).collect()]
    assert bag(got, COLUMN_NAMES) == bag(expected["table"], COLUMN_NAMES)


def test_merge_statistics_match_sequential_load(spark, case):
    folder, expected = case
    got = sorted(tuple(r) for r in jobs.merge_match(spark, folder).collect())
    assert got == sorted(expected["stats"])


def test_stale_overwrites_match_sequential_load(spark, case):
    folder, expected = case
    got = sorted(tuple(canon("", v) for v in r) for r in jobs.stale_overwrites(spark, folder).collect())
    assert got == sorted(expected["stale"])


def test_conformed_records_match_sequential_load(spark, case):
    folder, expected = case
    names = ["file_name", "position", *COLUMN_NAMES]
    got = [r.asDict() for r in jobs.conform_schema(spark, folder).collect()]
    assert bag(got, names) == bag(expected["records"], names)


def test_as_of_view_applies_only_landed_files(spark, case):
    folder, _ = case
    as_of = dt.datetime(2024, 6, 30, 23, 59, 59)
    expected = ref.run(read_files(folder), as_of=as_of)["table"]
    names = ["id", "status", "mrr", "currency_code", "updated_at", "created_date"]
    got = [r.asDict() for r in jobs.subscription_state_asof(spark, folder).collect()]
    assert bag(got, names) == bag([r for r in expected if r["id"] is not None], names)


# Hand-made documents. Customer and subscription values are invented for these tests.

BASE = {"id": "s1", "status": "active", "created_at": 1712966399, "updated_at": 1712966400, "mrr": 4900}


def doc(*subs, literal=False, **extra):
    body = {"list": [{"customer": {"id": "c7", "name": "Zoë", "vat": None}, "subscription": s} for s in subs], **extra}
    return repr(body) if literal else json.dumps(body)


def at(day):
    return dt.datetime(2024, 5, day, 12, 0, 0)


def run_case(spark, tmp_path, files):
    folder = str(tmp_path / "exports")
    write_files(folder, files)
    return folder


def test_rejection_reasons(spark, tmp_path):
    files = [
        ("a.json", at(1), doc(BASE)),
        ("b.json", at(2), '{"list": [1, 2'),
        ("c.json", at(3), json.dumps({"items": []})),
        ("d.json", at(4), json.dumps({"list": [{"customer": {}}]})),
        ("e.json", at(5), doc({**BASE, "customer": "x"})),
        ("f.json", at(6), doc({**BASE, "surprise": 1})),
        ("g.json", at(7), doc({k: v for k, v in BASE.items() if k != "created_at"})),
        ("h.json", at(8), doc({**BASE, "updated_at": None})),
        ("i.json", at(9), doc({**BASE, "updated_at": "soon"})),
        ("j.json", at(10), doc({**BASE, "created_date": "2024-04-12"})),
        ("k.json", at(11), doc({**BASE, "mrr": "lots"})),
        ("l.json", at(12), doc({**BASE, "id": "s1"}, {**BASE, "id": "s1"})),
        ("m.json", at(13), doc({**BASE, "id": "s2"}, {**BASE, "id": "s2"})),
        ("n.json", at(14), doc(literal=True)),
    ]
    folder = run_case(spark, tmp_path, files)
    got = {r.file_name: r.reason for r in jobs.export_quarantine(spark, folder).collect()}
    assert got == {
        "b.json": "unparseable",
        "c.json": "no_list",
        "d.json": "no_subscription",
        "e.json": "customer_in_subscription",
        "f.json": "undeclared_key",
        "g.json": "missing_created_at",
        "h.json": "bad_epoch",
        "i.json": "bad_epoch",
        "j.json": "created_date_supplied",
        "k.json": "bad_type",
        "l.json": "repeated_matched_id",
    }
    expected = ref.run(files)
    assert sorted((f, r) for f, _, r in expected["rejected"]) == sorted(got.items())
    table = jobs.subscription_export_load(spark, folder).collect()
    # s1 once from a.json; s2 twice from m.json (new to the table, so both copies are inserted).
    assert sorted(r.id for r in table) == ["s1", "s2", "s2"]


def test_repeated_id_rejection_depends_on_accepted_files_only(spark, tmp_path):
    files = [
        ("a.json", at(1), doc({**BASE, "id": "x"}, {**BASE, "id": "x"})),
        ("b.json", at(2), doc({**BASE, "id": "y"}, {**BASE, "id": "y", "mrr": "bad"})),
        ("c.json", at(3), doc({**BASE, "id": "y"}, {**BASE, "id": "y"})),
        ("d.json", at(4), doc({**BASE, "id": "x"}, {**BASE, "id": "x"})),
    ]
    folder = run_case(spark, tmp_path, files)
    got = {r.file_name: r.reason for r in jobs.export_quarantine(spark, folder).collect()}
    # b is rejected for its type, so y is new when c arrives; x is held when d arrives.
    assert got == {"b.json": "bad_type", "d.json": "repeated_matched_id"}


def test_literal_and_json_spellings_agree(spark, tmp_path):
    sub = {**BASE, "coupons": None, "deleted": False, "subscription_items": [{"item": "plan", "quantity": 2}]}
    files = [("a.json", at(1), doc(sub)), ("b.json", at(2), doc({**sub, "id": "s9"}, literal=True))]
    folder = run_case(spark, tmp_path, files)
    rows = {r.id: r.asDict() for r in jobs.conform_schema(spark, folder).collect()}
    a, b = rows["s1"], rows["s9"]
    for name in COLUMN_NAMES:
        if name != "id":
            assert canon(name, a[name]) == canon(name, b[name]), name
    assert a["created_at"] == dt.datetime(2024, 4, 12, 23, 59, 59)
    assert a["created_date"] == dt.date(2024, 4, 12)
    assert a["coupons"] == "null" and a["item_tiers"] is None
    assert json.loads(a["customer"]) == {"id": "c7", "name": "Zoë", "vat": None}
    assert a["deleted"] is False


def test_epoch_spellings(spark, tmp_path):
    files = [
        ("a.json", at(1), doc({**BASE, "id": "p", "created_at": 1712966399.9}, {**BASE, "id": "q", "created_at": "1712966400"})),
    ]
    folder = run_case(spark, tmp_path, files)
    got = {r.file_name + str(r.position): r.created_date for r in jobs.partition_date(spark, folder).collect()}
    assert got == {"a.json0": dt.date(2024, 4, 12), "a.json1": dt.date(2024, 4, 13)}


def test_upsert_moves_rows_and_keeps_null_ids(spark, tmp_path):
    files = [
        ("a.json", at(1), doc({**BASE, "id": "s1"}, {**BASE, "id": None}, {**BASE, "id": "s3"})),
        ("b.json", at(2), doc({**BASE, "id": "s1", "created_at": 1712966399 + 86400 * 3, "status": "cancelled"},
                              {**BASE, "id": None})),
    ]
    folder = run_case(spark, tmp_path, files)
    rows = jobs.subscription_export_load(spark, folder).collect()
    assert sorted((r.id or "", r.status, str(r.created_date)) for r in rows) == [
        ("", "active", "2024-04-12"),
        ("", "active", "2024-04-12"),
        ("s1", "cancelled", "2024-04-15"),
        ("s3", "active", "2024-04-12"),
    ]
    replayed = jobs.loaded_table(spark, folder).collect()
    assert sorted((r.id or "", r.status, str(r.created_date)) for r in replayed) == sorted(
        (r.id or "", r.status, str(r.created_date)) for r in rows
    )


def test_emptied_partition_is_dropped(spark, tmp_path):
    files = [
        ("a.json", at(1), doc({**BASE, "id": "s1", "created_at": 1700000000})),
        ("b.json", at(2), doc({**BASE, "id": "s1", "created_at": 1712966399})),
    ]
    folder = run_case(spark, tmp_path, files)
    from ticketlens.jobs.subscriptions import _accepted, _file_order, _load_files

    _, _, records, accepted = _accepted(spark, folder)
    table = _load_files(spark, records, _file_order(accepted), "emptied")
    partitions = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert partitions == ["created_date=2024-04-12"]


def test_many_files_are_landed_one_by_one_and_merged_together(spark, tmp_path, monkeypatch):
    from ticketlens.plans import subscriptions as plan

    files = [
        (f"{k}.json", at(k), doc({**BASE, "id": "all", "mrr": k, "created_at": 1700000000 + k * 86400}, {**BASE, "id": f"s{k % 3}"}, {**BASE, "id": None}))
        for k in range(1, 8)
    ]
    folder = run_case(spark, tmp_path, files)
    _, _, records, accepted = jobs._accepted(spark, folder)
    writes, overwrite = [], plan.overwrite_partitions
    monkeypatch.setattr(plan, "FILES_PER_MERGE", 4)
    monkeypatch.setattr(plan, "overwrite_partitions", lambda *args: writes.append(1) or overwrite(*args))
    table = jobs._load_files(spark, records, jobs._file_order(accepted), "together")
    assert len(writes) == 2
    assert bag([r.asDict() for r in spark.table(table).collect()], COLUMN_NAMES) == bag(ref.run(files)["table"], COLUMN_NAMES)
    landed = spark.table(table.replace(".subscriptions", ".landing")).collect()
    assert len(landed) == 3 and [r.mrr for r in landed if r.id == "all"] == [7]


def test_backfill_equals_file_by_file_load(spark, case):
    folder, expected = case
    got = [r.asDict() for r in jobs.subscription_backfill(spark, folder).collect()]
    assert bag(got, COLUMN_NAMES) == bag(expected["table"], COLUMN_NAMES)


def test_empty_list_missing_customer_and_repeated_target_ids(spark, tmp_path):
    no_customer = json.dumps({"list": [{"subscription": {**BASE, "id": "s5"}}]})
    files = [
        ("a.json", at(1), doc({**BASE, "id": "s2"}, {**BASE, "id": "s2", "mrr": 1})),
        ("b.json", at(2), json.dumps({"list": [], "next_offset": None})),
        ("c.json", at(3), doc({**BASE, "id": "s2", "status": "paused", "mrr": 7})),
        ("d.json", at(4), no_customer),
    ]
    folder = run_case(spark, tmp_path, files)
    assert jobs.export_quarantine(spark, folder).count() == 0
    rows = jobs.subscription_export_load(spark, folder).collect()
    assert sorted((r.id, r.status, r.mrr) for r in rows) == [("s2", "paused", 7), ("s2", "paused", 7), ("s5", "active", 4900)]
    assert [r.customer for r in rows if r.id == "s5"] == ["null"]
    bounds = {r.file_name: (r.n_rows, r.date_min) for r in jobs.batch_date_bounds(spark, folder).collect()}
    assert bounds["b.json"] == (0, None)
    stats = {r.file_name: tuple(r)[1:] for r in jobs.merge_match(spark, folder).collect()}
    # c.json: one matched batch row replaces both stored copies of s2.
    assert stats["c.json"] == (1, 1, 0, 2, 0)
    assert stats["b.json"] == (0, 0, 0, 0, 2)


def test_element_listing_of_both_spellings(spark, tmp_path):
    body = {
        "list": [
            {"customer": None, "subscription": {"id": "s1", "x": 1}},
            {"subscription": None},
            {"customer": {"id": "c"}},
            5,
        ],
        "next_offset": "[1]",
    }
    files = [
        ("a.json", at(1), json.dumps(body)),
        ("b.json", at(2), repr(body)),
        ("c.json", at(3), '{"list": [1,'),
    ]
    folder = run_case(spark, tmp_path, files)
    expected = [
        (0, True, True, 2, "s1"),
        (1, False, True, None, None),
        (2, True, False, None, None),
        (3, False, False, None, None),
    ]
    strict = sorted((r.file_name, *tuple(r)[1:]) for r in jobs.export_scan(spark, folder).collect())
    assert strict == [("a.json", *e) for e in expected]
    both = sorted((r.file_name, *tuple(r)[1:]) for r in jobs.literal_export_ingest(spark, folder).collect())
    assert both == [(f, *e) for f in ("a.json", "b.json") for e in expected]


def test_reloading_a_clean_batch_changes_nothing(spark, tmp_path):
    files = [("a.json", at(1), doc({**BASE, "id": "s1"}, {**BASE, "id": "s2", "created_at": 1700000000}))]
    folder = run_case(spark, tmp_path, files)
    from ticketlens.jobs.subscriptions import _accepted, _new_table
    from ticketlens.plans import subscriptions as plan

    _, _, records, _ = _accepted(spark, folder)
    root, table = _new_table(spark, "reload")
    plan.create_table(spark, table)
    plan.upsert_batch(spark, table, records, f"{root}/landing", f"{root}/s1")
    first = sorted(repr(r) for r in spark.table(table).collect())
    plan.upsert_batch(spark, table, records, f"{root}/landing", f"{root}/s2")
    assert sorted(repr(r) for r in spark.table(table).collect()) == first


def test_chain_of_repeated_id_dependencies(spark, tmp_path):
    def twice(i):
        return doc({**BASE, "id": i}, {**BASE, "id": i})

    files = [
        ("a.json", at(1), twice("x")),
        ("b.json", at(2), doc({**BASE, "id": "x"}, {**BASE, "id": "x"}, {**BASE, "id": "y"})),
        ("c.json", at(3), twice("y")),
        ("d.json", at(4), doc({**BASE, "id": "y"}, {**BASE, "id": "y"}, {**BASE, "id": "z"})),
        ("e.json", at(5), twice("z")),
        ("f.json", at(6), twice("z")),
    ]
    folder = run_case(spark, tmp_path, files)
    got = sorted((r.file_name, r.reason) for r in jobs.export_quarantine(spark, folder).collect())
    expected = sorted((f, r) for f, _, r in ref.run(files)["rejected"])
    # b rejected (x held), so y is new at c; c accepted, so d rejected; z new at e, held at f.
    assert got == expected == [
        ("b.json", "repeated_matched_id"),
        ("d.json", "repeated_matched_id"),
        ("f.json", "repeated_matched_id"),
    ]


def test_batch_load_keeps_rejected_files_with_reason(spark, tmp_path):
    files = [("a.json", at(1), doc(BASE)), ("b.json", at(2), "{'list': [")]
    folder = run_case(spark, tmp_path, files)
    before = {d.name for d in spark.catalog.listDatabases()}
    jobs.subscription_export_load(spark, folder)
    new = [d for d in {d.name for d in spark.catalog.listDatabases()} - before if d.startswith("subscriptions_")]
    assert len(new) == 1
    got = [(r.file_name, r.reason) for r in spark.table(f"{new[0]}.quarantine").collect()]
    assert got == [("b.json", "unparseable")]


def test_hot_date_is_split_across_files(spark, tmp_path, monkeypatch):
    import glob

    from ticketlens.jobs.subscriptions import _new_table
    from ticketlens.plans import subscriptions as plan

    monkeypatch.setattr(plan, "ROWS_PER_FILE", 10)
    # Invented subscriptions: 100 on one creation day, 3 on another.
    hot = [{**BASE, "id": f"h{k}"} for k in range(100)]
    cold = [{**BASE, "id": f"c{k}", "created_at": 1700000000} for k in range(3)]
    folder = run_case(spark, tmp_path, [("a.json", at(1), doc(*hot, *cold))])
    records = jobs.conform_schema(spark, folder).drop("file_name", "position")
    root, table = _new_table(spark, "hot")
    plan.create_table(spark, table)
    plan.overwrite_partitions(table, records)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    location = location.replace("file:", "")
    hot_files = glob.glob(f"{location}/created_date=2024-04-12/*.parquet")
    cold_files = glob.glob(f"{location}/created_date=2023-11-14/*.parquet")
    assert len(hot_files) > 1 and len(cold_files) == 1
    assert spark.table(table).count() == 103


@pytest.mark.parametrize("split", [1, 2])
def test_catch_up_equals_file_by_file(spark, tmp_path, split):
    from ticketlens.jobs.subscriptions import _new_table
    from ticketlens.plans import subscriptions as plan

    def twice(i, **kw):
        return doc({**BASE, "id": i, **kw}, {**BASE, "id": i, **kw})

    files = [
        ("a.json", at(1), doc({**BASE, "id": "s1"}, {**BASE, "id": None}, {**BASE, "id": "s3", "created_at": 1700000000})),
        ("b.json", at(2), twice("x")),
        ("c.json", at(3), doc({**BASE, "id": "s3", "status": "paused"}, {**BASE, "id": None})),
        ("d.json", at(4), twice("x", mrr=1)),
        ("e.json", at(5), doc({**BASE, "id": "x", "status": "cancelled", "created_at": 1600000000})),
        ("f.json", at(6), twice("y")),
        ("g.json", at(7), '{"list": ['),
    ]
    early = [f for f in files if f[0] in ("a.json", "b.json")[:split]]
    late = [f for f in files if f not in early]
    folder_early = run_case(spark, tmp_path / "early", early)
    folder_late = run_case(spark, tmp_path / "late", late)
    root, table = _new_table(spark, "catchup")
    plan.create_table(spark, table)
    _, _, records, accepted = jobs._accepted(spark, folder_early)
    for i, name in enumerate(jobs._file_order(accepted)):
        plan.upsert_batch(spark, table, records.where(f"file_name = '{name}'"), f"{root}/landing", f"{root}/s{i}")
    rejected = plan.catch_up(spark, table, jobs.parsed_exports(spark, folder_late), f"{root}/catch-up")
    expected = ref.run(files)
    assert bag([r.asDict() for r in spark.table(table).collect()], COLUMN_NAMES) == bag(expected["table"], COLUMN_NAMES)
    assert sorted((r.file_name, r.reason) for r in rejected.collect()) == sorted(
        (f, r) for f, _, r in expected["rejected"] if f not in [e[0] for e in early]
    )


def test_catch_up_load_equals_full_load(spark, case):
    folder, expected = case
    got = [r.asDict() for r in jobs.subscription_catchup_load(spark, folder).collect()]
    assert bag(got, COLUMN_NAMES) == bag(expected["table"], COLUMN_NAMES)


def test_documents_with_more_than_one_value_or_impossible_numbers_are_rejected(spark):
    """Made-up documents: each differs from a valid one in a single point."""

    def body(created="1700000000", extra="", after=""):
        return f'{{"list": [{{"customer": {{}}, "subscription": {{"id": "a", "created_at": {created}{extra}}}}}]}}{after}'

    bodies = {
        "good": body(),
        "repeated_key": body(extra=', "id": "b"'),
        "two_documents": body(after=body()),
        "listed_documents": body(after="," + body()),
        "trailing_text": body(after=" end"),
        "large_integer": body(extra=', "mrr": 99999999999999999999'),
        "milliseconds": body(created="1700000000000"),
        "far_epoch": body(created="100000000000000000"),
    }
    rows = spark.createDataFrame([(n, b) for n, b in bodies.items()], "file_name string, body string").withColumn(
        "landed_at", F.timestamp_seconds(F.lit(0))
    )
    parsed = subs.read_exports(rows)
    reasons = {r.file_name: r.static_reason for r in parsed.checks.collect()}
    assert reasons == {
        "good": None,
        "repeated_key": None,
        "two_documents": "unparseable",
        "listed_documents": "unparseable",
        "trailing_text": "unparseable",
        "large_integer": "bad_type",
        "milliseconds": "bad_epoch",
        "far_epoch": "bad_epoch",
    }
    assert {r.id for r in parsed.records.where("file_name = 'repeated_key'").collect()} == {"b"}

"""The day-by-day subscription load: lasting table, remembered runs, and the index of ids."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from tests import sequential_load as ref
from tests.conftest import data_dir
from tests.test_subscriptions import bag, read_files, write_files
from ticketlens.jobs import subscriptions as jobs
from ticketlens.plans import subscriptions as subs

DAY = 86_400


def export(name, landed, *rows):  # made up for the tests: (id, days until its creation, mrr)
    items = [{"id": i, "created_at": 1_700_000_000 + DAY * d, "mrr": m} for i, d, m in rows]
    return name, landed, json.dumps({"list": [{"customer": {}, "subscription": item} for item in items]})


def at(day, hour=12):
    return dt.datetime(2024, 5, day, hour)


FILES = [
    export("a", at(1, 0), ("x", 0, 1), ("x", 0, 2), (None, 0, 3), ("y", 1, 4)),
    export("b", at(1, 23), ("y", 2, 5), ("z", 0, 6), (None, 0, 7)),
    ("c", at(2), '{"list": ['),
    export("d", at(4), ("x", 3, 8), ("new", 3, 9)),
    export("e", at(4, 13), ("z", 0, 1), ("z", 0, 2)),
]
REPORT = [
    (dt.date(2024, 5, 1), 2, 0, 6, 1, 6),
    (dt.date(2024, 5, 2), 0, 1, 0, 0, 6),
    (dt.date(2024, 5, 4), 1, 1, 1, 2, 7),
]


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def contents(spark, table):
    spark.catalog.refreshTable(table)
    return bag([r.asDict() for r in spark.table(table).collect()], subs.COLUMN_NAMES)


@pytest.fixture
def lasting(spark, tmp_path, request):
    database = f"daily_{abs(hash(request.node.name))}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    return f"{database}.subscriptions", str(tmp_path / "work")


def test_files_of_all_waiting_days_are_parsed_together(spark, tmp_path, lasting, monkeypatch):
    folder, parsed = str(tmp_path / "exports"), []
    write_files(folder, FILES)
    parse = subs.exports.parse_documents
    monkeypatch.setattr(subs.exports, "parse_documents", lambda *args: parsed.append(1) or parse(*args))
    assert rows(jobs.subscription_daily_load(spark, folder, *lasting)) == REPORT
    assert len(parsed) == 1


def test_a_stopped_run_is_finished_by_the_next(spark, tmp_path, lasting, monkeypatch):
    folder = str(tmp_path / "exports")
    write_files(folder, FILES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(subs, "apply_staged", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.subscription_daily_load(spark, folder, *lasting)
    assert rows(jobs.subscription_daily_load(spark, folder, *lasting)) == REPORT
    assert contents(spark, lasting[0]) == bag(ref.run(FILES)["table"], subs.COLUMN_NAMES)


def test_daily_load_of_whole_tables(spark):
    folder = data_dir("odd")
    expected = ref.run(read_files(folder))
    report = rows(jobs.subscription_daily_load(spark, folder))
    assert report[-1][-1] == len(expected["table"])
    assert sum(r[1] for r in report) == len(expected["stats"]) and sum(r[2] for r in report) == len(expected["rejected"])
    assert sum(r[3] for r in report) == sum(s[3] for s in expected["stats"])
    assert sum(r[4] for r in report) == sum(s[4] for s in expected["stats"])

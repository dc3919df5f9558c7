"""Results worked out by hand for subscription jobs and approximate reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.test_subscriptions import write_files
from ticketlens.jobs import subscriptions as jobs
from ticketlens.plans import reports
from ticketlens.plans import subscriptions as subs

MAY, JUNE = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 6, 2, 12)
FIRST, SECOND = dt.date(2023, 11, 14), dt.date(2023, 11, 15)


def element(id, days, customer, status, mrr, currency):
    created = 1_700_000_000 + 86_400 * days
    fields = {"id": id, "created_at": created, "customer_id": customer, "status": status, "mrr": mrr, "currency_code": currency}
    return {"subscription": fields, "customer": {"id": customer}}


FILES = [
    ("a", MAY, json.dumps({"list": [element("x", 0, "c1", "active", 100, "USD"), element("y", 1, "c2", "in_trial", 50, "EUR")]})),
    ("b", JUNE, json.dumps({"list": [element("x", 0, "c1", "cancelled", 0, "USD"), element("z", 1, "c1", "active", 30, "USD")]})),
    ("broken", JUNE, '{"list": ['),
]
CASES = {
    "flatten_export": (
        ["file_name", "position", "id", "status", "customer_id", "customer", "key_count"],
        [
            ("a", 0, "x", "active", "c1", '{"id":"c1"}', 7),
            ("a", 1, "y", "in_trial", "c2", '{"id":"c2"}', 7),
            ("b", 0, "x", "cancelled", "c1", '{"id":"c1"}', 7),
            ("b", 1, "z", "active", "c1", '{"id":"c1"}', 7),
        ],
    ),
    "landing_overwrite": (["id", "status", "mrr"], [("x", "cancelled", 0), ("z", "active", 30)]),
    "merge_upsert": (
        ["id", "status", "mrr", "created_date"],
        [("x", "cancelled", 0, FIRST), ("y", "in_trial", 50, SECOND), ("z", "active", 30, SECOND)],
    ),
    "date_range_filter": (["file_name", "rows_in", "rows_kept"], [("a", 2, 2), ("b", 2, 2)]),
    "subscription_versions": (
        ["id", "file_name", "status", "valid_from", "valid_to"],
        [
            ("x", "a", "active", MAY, JUNE),
            ("x", "b", "cancelled", JUNE, None),
            ("y", "a", "in_trial", MAY, None),
            ("z", "b", "active", JUNE, None),
        ],
    ),
    "subscription_status_transitions": (
        ["month", "from_status", "to_status", "n"], [(dt.date(2024, 6, 1), "active", "cancelled", 1)]
    ),
    "mrr_by_currency": (
        ["currency_code", "status", "subscriptions", "mrr_total"],
        [("EUR", "in_trial", 1, 50), ("USD", "active", 1, 30), ("USD", "cancelled", 1, 0)],
    ),
    "daily_new_subscriptions": (["created_date", "subscriptions", "customers"], [(FIRST, 1, 1), (SECOND, 2, 2)]),
    "subscription_customer_mrr": (["customer_id", "subscriptions", "mrr_total", "currencies"], [("c1", 1, 30, 1)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("exports"))
    write_files(path, FILES)
    return path


@pytest.mark.parametrize("job", CASES)
def test_subscription_job(spark, folder, job):
    columns, expected = CASES[job]
    rows = getattr(jobs, job)(spark, folder).select(*columns).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_created_table_is_partitioned_by_creation_date(spark, folder):
    columns = jobs.partitioned_table_create(spark, folder).orderBy("position").collect()
    assert [c.column_name for c in columns] == subs.COLUMN_NAMES
    assert [c.column_name for c in columns if c.is_partition] == ["created_date"]


def test_approximate_reports_are_exact_on_few_rows(spark):
    tickets = spark.createDataFrame([("email", n) for n in [*range(1, 101), None]], "channel string, full_resolution_time_seconds long")
    assert [tuple(r) for r in reports.ticket_resolution_percentiles(tickets).collect()] == [("email", 100, 50, 90, 99)]

    auto = spark.createDataFrame([(1, 1), (1, 2), (1, None), (2, 2)], "payment_id long, external_ticket_id long")
    manual = spark.createDataFrame(
        [(1, 2, 7, 10.0), (1, 3, 7, 90.0), (1, 3, 7, 20.0), (1, None, 7, None)],
        "payment_id long, conversation_external_id long, team_id long, score double",
    )
    found = reports.distinct_reviewed_tickets_approx(auto, manual).collect()
    assert sorted(map(tuple, found)) == [(1, 3.0), (2, 1.0)]
    assert [tuple(r) for r in reports.review_score_median_approx(manual).collect()] == [(7, 3, 20.0)]

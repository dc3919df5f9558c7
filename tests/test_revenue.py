"""Monthly revenue movements against a plain count of every month end, and billed items of odd JSON."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests import sequential_load as ref
from tests.conftest import data_dir
from tests.test_subscriptions import read_files
from ticketlens.jobs import subscriptions as jobs
from ticketlens.plans import revenue


def next_month(day):
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def movements(records):
    """Every subscription's revenue at every month end, one after another, and its changes."""
    versions = defaultdict(list)
    for r in records:
        if r["id"] is not None:
            at = r["updated_at"] or r["created_at"]
            versions[r["id"]].append(((at, r["landed_at"], r["file_name"], r["position"]), r))
    times = [key[0] for v in versions.values() for key, _ in v]
    month, last = min(times).date().replace(day=1), max(times).date()
    held, paid_before, out, total = {}, set(), defaultdict(lambda: [0] * 7), defaultdict(int)
    while month <= last:
        end, changed, opening = dt.datetime.combine(next_month(month), dt.time()), set(), dict(total)
        for i, known in versions.items():
            effective = [v for v in known if v[0][0] < end]
            now = {}
            if effective:
                r = max(effective, key=lambda v: v[0])[1]
                if r["status"] in ("active", "non_renewing") and (r["mrr"] or 0) > 0 and r["deleted"] is not True:
                    now = {r["currency_code"]: r["mrr"]}
            old, held[i] = held.get(i, {}), now
            for currency in set(old) | set(now):
                a, b = old.get(currency, 0), now.get(currency, 0)
                if a == b:
                    continue
                kind = (1 if (i, currency) not in paid_before else 2) if a == 0 else 5 if b == 0 else 3 if b > a else 4
                out[month, currency][kind] += abs(b - a)
                total[currency] += b - a
                paid_before.add((i, currency))
                changed.add(currency)
        for currency in changed:
            out[month, currency][0], out[month, currency][6] = opening.get(currency, 0), total[currency]
        month = next_month(month)
    return sorted(((*key, *values) for key, values in out.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_movements_of_whole_tables(spark, scale):
    folder = data_dir(scale)
    got = sorted((tuple(r) for r in jobs.mrr_movements_monthly(spark, folder).collect()), key=repr)
    assert got == movements(ref.run(read_files(folder))["records"])
    assert all(r[2] + r[3] + r[4] + r[5] - r[6] - r[7] == r[8] and min(r[2:]) >= 0 for r in got)


def test_movements_of_single_subscriptions(spark):
    def version(i, month, mrr, currency="EUR", status="active", deleted=None, position=0, updated=True):
        at = dt.datetime(2024, month, 10)  # made-up versions of made-up subscriptions
        return {
            "id": i, "updated_at": at if updated else None, "created_at": at, "landed_at": dt.datetime(2024, 12, 1),
            "file_name": "f", "position": position, "status": status, "mrr": mrr, "currency_code": currency, "deleted": deleted,
        }

    records = [
        version("a", 1, 10), version("a", 2, 30), version("a", 3, 20), version("a", 4, 20, status="paused"), version("a", 6, 5),
        version("b", 1, 7, currency=None), version("b", 2, 7, currency="EUR"), version("b", 5, 7, currency=None),
        version("c", 2, 100, position=1), version("c", 2, 1, position=2, updated=False),
        version("d", 1, 50, deleted=True), version("d", 3, -5), version("d", 4, None), version("d", 5, 9, status="Active"),
        version(None, 1, 1000),
    ]
    schema = (
        "id string, updated_at timestamp, created_at timestamp, landed_at timestamp, file_name string, position int, "
        "status string, mrr bigint, currency_code string, deleted boolean"
    )
    got = sorted((tuple(r) for r in revenue.mrr_movements(spark.createDataFrame(records, schema)).collect()), key=repr)
    assert got == movements(records)
    by_key = {(m.month, c): values for m, c, *values in got}
    assert by_key[2, "EUR"] == [10, 8, 0, 20, 0, 0, 38]
    assert by_key[5, None] == [0, 0, 7, 0, 0, 0, 7]
    assert by_key[6, "EUR"] == [1, 0, 5, 0, 0, 0, 6]


def test_line_items_of_odd_values(spark):
    # Made-up items: each differs in one point from what a billing export holds.
    texts = {
        "plain": '[{"item_price_id": "p", "item_type": "plan", "quantity": 2, "unit_price": 450, "amount": 900, "free": 1}]',
        "order": '[ {"amount": 900, "unit_price":450,\n "quantity": 2.0, "item_type": "plan", "item_price_id": "p"} ]',
        "places": '[5, {"item_price_id": "q"}, null, [], {"quantity": 1e3}, {"quantity": 1e3}]',
        "kinds": '[{"item_price_id": 7, "item_type": null, "quantity": "2", "unit_price": 2.5, "amount": true}]',
        "limits": '[{"quantity": 9223372036854775807, "unit_price": 9223372036854775808, "amount": -9223372036854775808}]',
        "tiny": '[{"quantity": 1.0000000000000000000000001, "unit_price": 1e300, "amount": -0.0}]',
        "null": "null", "empty": "[]", "object": '{"item_price_id": "p"}', "text": '"[]"', "missing": None,
    }
    rows = [(i, "c", "active", "EUR", dt.date(2024, 1, 1), text) for i, text in texts.items()]
    schema = "id string, customer_id string, status string, currency_code string, created_date date, subscription_items string"
    got = defaultdict(list)
    for r in revenue.line_items(spark.createDataFrame(rows, schema)).collect():
        assert tuple(r)[1:5] == ("c", "active", "EUR", dt.date(2024, 1, 1))
        got[r.subscription_id].append(tuple(r)[5:])
    assert got == {
        "plain": [(0, "p", "plan", 2, 450, 900)],
        "order": [(0, "p", "plan", 2, 450, 900)],
        "places": [(1, "q", None, None, None, None), (4, None, None, 1000, None, None), (5, None, None, 1000, None, None)],
        "kinds": [(0, None, None, None, None, None)],
        "limits": [(0, None, None, 2**63 - 1, None, -(2**63))],
        "tiny": [(0, None, None, None, None, 0)],
    }


def test_line_items_keep_every_item_of_the_loaded_table(spark):
    import json

    folder = data_dir("odd")
    expected = 0
    for row in ref.run(read_files(folder))["table"]:
        items = json.loads(row["subscription_items"] or "null")
        expected += sum(isinstance(item, dict) for item in items) if isinstance(items, list) else 0
    assert jobs.subscription_line_items(spark, folder).count() == expected

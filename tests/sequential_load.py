"""A plain-Python, file-by-file version of the subscription load, used as a test oracle.

It follows the load's rules literally, one file at a time on one machine, so the Spark jobs
can be checked against an independent implementation on small inputs.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
from decimal import Decimal

from ticketlens.plans.subscriptions import DECLARED_KEYS, EPOCH_KEYS, JSON_KEYS, TABLE_COLUMNS

TYPES = dict(TABLE_COLUMNS)


def parse(body):
    try:
        return json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))), "json"
    except (ValueError, RecursionError):
        pass
    try:
        value = ast.literal_eval(body)
    except Exception:
        return None, None
    stack = [value]
    while stack:
        v = stack.pop()
        if isinstance(v, dict):
            stack.extend(v.values())
        elif isinstance(v, list):
            stack.extend(v)
        elif not (v is None or isinstance(v, (str, int, float, bool))):
            return None, None
    return value, "literal"


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _fits(name, v):
    t = TYPES[name]
    if v is None or name in JSON_KEYS:
        return True
    if t == "string":
        return isinstance(v, str)
    if t == "bigint":
        return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())
    if t == "double":
        return _is_number(v)
    if t == "boolean":
        return isinstance(v, bool)
    return True


def static_reason(doc):
    if doc is None:
        return "unparseable"
    if not isinstance(doc, dict) or not isinstance(doc.get("list"), list):
        return "no_list"
    elements = doc["list"]
    known = set(DECLARED_KEYS) | {"created_date", "customer"}
    tests = [
        ("no_subscription", lambda e, s: s is None),
        ("customer_in_subscription", lambda e, s: "customer" in s),
        ("undeclared_key", lambda e, s: any(k not in known for k in s)),
        ("missing_created_at", lambda e, s: "created_at" not in s),
        (
            "bad_epoch",
            lambda e, s: any(
                k in s and not (_is_number(s[k]) or (isinstance(s[k], str) and s[k].isascii() and s[k].isdigit()))
                for k in EPOCH_KEYS
            ),
        ),
        ("created_date_supplied", lambda e, s: "created_date" in s),
        (
            "bad_type",
            lambda e, s: any(
                not _fits(k, v) for k, v in s.items() if k in DECLARED_KEYS and k not in EPOCH_KEYS
            ),
        ),
    ]
    subs = []
    for e in elements:
        s = e.get("subscription") if isinstance(e, dict) else None
        subs.append((e, s if isinstance(s, dict) else None))
    for reason, test in tests:
        for e, s in subs:
            if reason != "no_subscription" and s is None:
                continue
            if test(e, s):
                return reason
    return None


def epoch(v):
    if v is None:
        return None
    seconds = int(Decimal(str(v)))
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def conform(element):
    s = element["subscription"]
    row = {}
    for name, dtype in TABLE_COLUMNS:
        if name == "customer":
            row[name] = json.dumps(element.get("customer"))
        elif name == "created_date":
            row[name] = row["created_at"].date()
        elif name in JSON_KEYS:
            row[name] = json.dumps(s[name]) if name in s else None
        elif name in EPOCH_KEYS:
            row[name] = epoch(s.get(name))
        elif dtype == "bigint":
            row[name] = None if s.get(name) is None else int(s[name])
        elif dtype == "double":
            row[name] = None if s.get(name) is None else float(s[name])
        else:
            row[name] = s.get(name)
    return row


def run(files, as_of=None):
    """Apply export files [(file_name, landed_at, body)] in load order.

    Returns a dict with the final table, rejected files, per-file merge statistics,
    stale overwrites and accepted records.
    """
    table = []
    rejected, stats, stale, records = [], [], [], []
    for name, landed, body in sorted(files, key=lambda f: (f[1], f[0])):
        if as_of is not None and landed > as_of:
            continue
        doc, _ = parse(body)
        reason = static_reason(doc)
        batch = [] if reason else [conform(e) for e in doc["list"]]
        if not reason:
            ids = [r["id"] for r in batch if r["id"] is not None]
            held = {r["id"] for r in table if r["id"] is not None}
            if any(ids.count(i) > 1 and i in held for i in set(ids)):
                reason = "repeated_matched_id"
        if reason:
            rejected.append((name, landed, reason))
            continue
        held = {r["id"] for r in table if r["id"] is not None}
        by_id = {r["id"]: r for r in batch if r["id"] is not None}
        matched = sum(1 for r in batch if r["id"] is not None and r["id"] in held)
        updated = 0
        new_table = []
        for r in table:
            if r["id"] is not None and r["id"] in by_id:
                b = by_id[r["id"]]
                if r["updated_at"] is not None and b["updated_at"] is not None and r["updated_at"] > b["updated_at"]:
                    stale.append((name, r["id"], r["updated_at"], b["updated_at"]))
                new_table.append(b)
                updated += 1
            else:
                new_table.append(r)
        inserted = [r for r in batch if r["id"] is None or r["id"] not in held]
        stats.append((name, len(batch), matched, len(batch) - matched, updated, len(table) - updated))
        table = new_table + inserted
        for pos, r in enumerate(batch):
            records.append({"file_name": name, "landed_at": landed, "position": pos, **r})
    return {"table": table, "rejected": rejected, "stats": stats, "stale": stale, "records": records}

"""Export documents of any length and spelling, cut into elements.

All documents in here are made up for the tests.
"""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketlens.sources.exports import _split_batches, element_summary, list_elements, parse_documents, split_document

ELEMENTS = [{"customer": {"id": "c, ]"}, "subscription": {"id": "s'1", "note": 'a "b" [c'}}, [1, [2]], None, "x]", 1.5]


@pytest.mark.parametrize("elements", [ELEMENTS, [], [{}]])
def test_literals_are_cut_into_the_same_elements_as_json(elements):
    document = {"a": [1, 2], "list": elements, "next_offset": {"list": [3]}}
    for body, spelling in ((json.dumps(document), "json"), (repr(document), "literal"), (repr(document).replace("[]", "[ ]"), "literal")):
        found, texts = split_document(body)
        # Plain JSON may also be a Python literal; null and true are not.
        assert found in ("json", spelling) and [json.loads(t) for t in texts] == elements


def test_odd_literals():
    assert split_document("{'list': [1, 2,], }") == ("literal", ["1", "2"])
    assert split_document("{'list': [1], 'list': [2]}") == ("literal", ["2"])
    assert split_document("{'list': ['a' 'b', # ]\n 'c']}") == ("literal", ['"ab"', '"c"'])
    assert split_document("{'list': None}") == ("literal", None)
    assert split_document("['list', [1]]") == ("literal", None)
    for broken in ("{'list': [1, 2", "{'list': [1, , 2]}", "{'list': [open('x')]}", "{'list': [1]} x", "{'list': [(1, 2)]}", "", None):
        assert split_document(broken) == (None, None), broken


def test_documents_are_split_one_at_a_time():
    files = pd.DataFrame({"file_name": ["a", "b", "c"], "landed_at": pd.Timestamp(0), "body": ["{'list': [1, None]}", "{", None]})
    parts = list(_split_batches(iter([files])))
    assert [len(part) for part in parts] == [1, 1, 1]
    assert [(p.file_name.iloc[0], p.spelling.iloc[0], p.elements.iloc[0]) for p in parts] == [
        ("a", "literal", ["1", "null"]),
        ("b", None, None),
        ("c", None, None),
    ]


def test_document_beyond_the_limit_of_a_variant(spark):
    """150 MB in one document: a VARIANT holds no more than 128 MiB."""
    element = """concat('{"customer":{"note":"', repeat('x', 50000), '"},"subscription":{"id":"s', i, '"}}')"""
    rows = spark.range(1).select(
        F.lit("large.json").alias("file_name"),
        F.current_timestamp().alias("landed_at"),
        F.expr(f"""concat('{{"list":[', array_join(transform(sequence(0, 2999), i -> {element}), ','), ']}}')""").alias("body"),
    )
    documents = parse_documents(rows, allow_literals=False)
    found = element_summary(list_elements(documents)).collect()
    assert sorted((r.position, r.has_customer, r.subscription_id) for r in found) == [(i, True, f"s{i}") for i in range(3000)]

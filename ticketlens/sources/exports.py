"""Billing export documents: split whole documents into the elements of their list.

An export file holds one document ``{"list": [{"customer": {...}, "subscription": {...}}, ...],
...}``. Most files are strict JSON; others are written as Python literals (single quotes,
``True``/``False``/``None``). Each file is read once:

1. Spark's strict JSON reader takes every body that is exactly one JSON value and gives the text
   of each element of its ``list``.
2. Only the bodies it rejects go to Python on the executors, through ``mapInPandas``: a body
   that is valid JSON for the standard library (for instance with repeated keys), or else a
   Python literal read with ``ast.literal_eval`` - which evaluates no code - gives its elements
   as strict JSON texts. Literals are cut into elements first, so that only one element's
   syntax tree is in memory at a time. Other bodies are unparseable.

Each element then becomes a VARIANT of its own, and everything after that (key checks, typing)
runs in Spark SQL. So a document may be much longer than the 128 MiB that a VARIANT can hold; it
has to fit one task as text. The work scales with the number of files.
"""

from __future__ import annotations

import ast
import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The document rewriter runs on the executors; ship its code with the task so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON = "json"
LITERAL = "literal"

_BATCH_SETTING, _DEFAULT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"
_SPLIT_SCHEMA = "file_name string, landed_at timestamp, spelling string, elements array<string>"


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def _is_plain(value) -> bool:
    """True when a parsed literal holds only dicts, lists, strings, numbers, booleans and None."""
    stack = [value]
    while stack:
        v = stack.pop()
        if isinstance(v, dict):
            for k, item in v.items():
                if not isinstance(k, (str, int, float, bool)) and k is not None:
                    return False
                stack.append(item)
        elif isinstance(v, list):
            stack.extend(v)
        elif not (v is None or isinstance(v, (str, int, float, bool))):
            return False
    return True


#: Strings and comments of a Python literal, which hide brackets, and the brackets and commas outside them.
_LITERAL_PARTS = re.compile(r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"|#[^\n]*|[\[\](){},]""", re.DOTALL)
_LIST_KEY = re.compile(r"""[{,]\s*(?:'list'|"list")\s*:\s*\[""")


def _cut_list(body: str) -> tuple[str, list[str]] | None:
    """A Python dict's text with its ``list`` emptied, and the texts of the list's elements; None if it isn't that plain."""
    depth, start, end, marks = 0, None, None, []
    for part in _LITERAL_PARTS.finditer(body):
        c = part.group()
        if c in ("[", "(", "{"):
            depth += 1
            if depth == 2 and c == "[" and _LIST_KEY.fullmatch(body, max(body.rfind("{", 0, part.start()), body.rfind(",", 0, part.start())), part.end()):
                if start is not None:
                    return None
                start, marks = part.end(), [part.end()]
        elif c in ("]", ")", "}"):
            depth -= 1
            if depth == 1 and start is not None and end is None:
                end = part.start()
                marks.append(end + 1)
        elif c == "," and depth == 2 and start is not None and end is None:
            marks.append(part.end())
        elif c[0] == "#" or (c[0] in "\"'" and body.startswith(c[0], part.end())):
            return None
    if end is None:
        return None
    texts = [body[a : b - 1] for a, b in zip(marks[:-1], marks[1:])]
    if texts and not texts[-1].strip():
        texts.pop()  # an empty list, or a comma after the last element
    return body[:start] + body[end:], texts


def _texts(elements) -> list[str] | None:
    return [json.dumps(e, ensure_ascii=False, allow_nan=False) for e in elements] if isinstance(elements, list) else None


def _plain_literal(text: str):
    value = ast.literal_eval(text)
    if not _is_plain(value):
        raise ValueError("not a plain value")
    return value


def split_document(body: str | None) -> tuple[str | None, list[str] | None]:
    """Spelling of one document and the strict JSON text of each element of its ``list``.

    The spelling is None if the body is neither JSON nor a Python literal; there are no elements
    (None) if the document has no such list.
    """
    if body is None:
        return None, None
    try:
        value = json.loads(body, parse_constant=_reject_constant)
        return JSON, _texts(value.get("list") if isinstance(value, dict) else None)
    except (ValueError, RecursionError):
        pass
    try:
        cut = _cut_list(body)
        if cut is not None:
            _plain_literal(cut[0])
            return LITERAL, [json.dumps(_plain_literal(text.strip()), ensure_ascii=False, allow_nan=False) for text in cut[1]]
        value = _plain_literal(body)
        json.dumps(value, allow_nan=False)
        return LITERAL, _texts(value.get("list") if isinstance(value, dict) else None)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None, None


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split one document after another, so that only one document's elements are in memory at a time."""
    for pdf in batches:
        for i in range(len(pdf)):
            file = pdf.iloc[i : i + 1]
            spelling, elements = split_document(file["body"].iloc[0])
            yield file[["file_name", "landed_at"]].assign(
                spelling=pd.Series([spelling], index=file.index, dtype=object),
                elements=pd.Series([elements], index=file.index, dtype=object),
            )


#: Only what the JSON standard allows, and no document in parts.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _read_strictly(body: Column) -> Column:
    """The document and a mark of our own after it, or anything else if the body isn't exactly one JSON object.

    The reader stops after the first value. Inside an array with a last element of our own,
    whatever follows the value makes the array malformed or longer than two.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(',{"end":"end"}]'))
    return F.from_json(wrapped, "array<struct<list: array<string>, end: string>>", _STRICT)


def parse_documents(exports: DataFrame, allow_literals: bool = True) -> DataFrame:
    """One row per export file: file_name, landed_at, spelling and elements (JSON texts, or null without a list).

    ``spelling`` is 'json' or 'literal' for a readable body and null for an unparseable one.
    With ``allow_literals=False`` only strict JSON is read and nothing runs in Python.
    """
    # A repeated key is valid JSON; its last value counts.
    exports.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parsing is per document and CPU-bound: spread the files over all task slots first, so
    # an export table stored in few large row groups is still parsed in parallel.
    spread = exports.sparkSession.sparkContext.defaultParallelism
    files = exports.select("file_name", "landed_at", "body").repartition(spread, "file_name")
    # Filters stay above an explode, so that each document is read once.
    files = files.select("*", F.explode(F.array(_read_strictly(F.col("body")))).alias("read"))
    whole = (F.size("read") == 2) & (F.col("read")[1]["end"] == "end") & F.col("read")[0]["list"].isNotNull()
    files = files.withColumn("whole", F.coalesce(whole, F.lit(False)))
    direct = files.where("whole").select("file_name", "landed_at", F.lit(JSON).alias("spelling"), F.col("read")[0]["list"].alias("elements"))
    others = files.where("not whole").select("file_name", "landed_at", "body")
    if allow_literals:
        # Documents go to Python a few at a time, unless the session has a batch size of its own.
        conf = exports.sparkSession.conf
        if conf.get(_BATCH_SETTING) == _DEFAULT_BATCH:
            conf.set(_BATCH_SETTING, "8m")
        others = others.mapInPandas(_split_batches, _SPLIT_SCHEMA)
    else:
        none = F.lit(None)
        others = others.select("file_name", "landed_at", none.cast("string").alias("spelling"), none.cast("array<string>").alias("elements"))
    return direct.unionByName(others)


def list_elements(documents: DataFrame) -> DataFrame:
    """One row per element of each document's top-level 'list'.

    Columns: file_name, landed_at, position (0-based int) and element (VARIANT). Documents
    without a list, and empty lists, give no rows.
    """
    return documents.select(
        "file_name",
        "landed_at",
        F.posexplode(F.transform("elements", lambda e: F.coalesce(F.try_parse_json(e), F.parse_json(F.lit("null"))))).alias(
            "position", "element"
        ),
    ).withColumn("position", F.col("position").cast("int"))


def element_summary(elements: DataFrame) -> DataFrame:
    """file_name, position, has_customer, has_subscription, subscription_key_count, subscription_id.

    has_customer and has_subscription tell whether the element has the key, even with a
    null value; the key count and id need a subscription object.
    """
    sub = F.expr("variant_get(element, '$.subscription')")
    is_object = F.coalesce(F.expr("schema_of_variant(variant_get(element, '$.subscription'))").startswith("OBJECT"), F.lit(False))
    sub_map = F.expr("try_variant_get(element, '$.subscription', 'map<string, variant>')")
    return elements.select(
        "file_name",
        "position",
        F.expr("variant_get(element, '$.customer') IS NOT NULL").alias("has_customer"),
        sub.isNotNull().alias("has_subscription"),
        F.when(is_object, F.size(sub_map)).cast("int").alias("subscription_key_count"),
        F.when(is_object, F.expr("try_variant_get(element, '$.subscription.id', 'string')")).alias("subscription_id"),
    )

"""Merkle trees against trees built in plain Python.

All records in here are made up for the tests.
"""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ticketlens.llm.merkle import folded_root, merkle_proofs, record_digest


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def built(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][k : k + arity]) for k in range(0, len(levels[-1]), arity)])
    return levels


def siblings(levels: list[list[str]], at: int, arity: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        first = at // arity * arity
        out += level[first:at] + level[at + 1 : first + arity]
        at //= arity
    return out


@pytest.mark.parametrize("arity", [2, 16])
def test_trees_equal_plain_python(spark, arity):
    sizes = {None: 3, "": 1, "b": 70, "a": 17, "é": 16, "Z": 2, "z": 33}
    rows = [(tree, i * 7 % 101, f"text {i}") for tree, n in sizes.items() for i in range(n)] + [("b", None, None), ("b", 7, "text 1")]
    records = spark.createDataFrame(rows, "source string, doc_id long, tree string").repartition(5)
    leaves = records.withColumn("leaf", record_digest("doc_id", "tree")).withColumn("root", F.lit("old"))
    found = merkle_proofs(leaves, arity=arity)
    found = found.withColumn("folded", folded_root("leaf", "siblings")).withColumn("other", folded_root(F.lit("0"), "siblings")).collect()

    def leaf(key: int | None, text: str | None) -> str:
        return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))

    trees = {}
    for tree in sizes:
        members = sorted(((k is not None, k or 0, leaf(k, t)) for s, k, t in rows if s == tree))
        trees[tree] = built([digest for *_, digest in members], arity)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    top = built([trees[t][-1][0] for t in names], arity)
    expected = sorted(
        (digest, trees[t][-1][0], top[-1][0], "".join(siblings(trees[t], i, arity) + siblings(top, k, arity)))
        for k, t in enumerate(names)
        for i, digest in enumerate(trees[t][0])
    )
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.siblings)) for r in found) == expected
    assert all(r.folded == r.root != r.other for r in found)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([("a", 1, "digest")], "source string, doc_id long, leaf string")
    row = merkle_proofs(one).first()
    assert (row.subroot, row.root, row.siblings) == ("digest", "digest", [])
    assert merkle_proofs(one.limit(0)).count() == 0

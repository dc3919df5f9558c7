"""Runs of repeated words against a search of every period.

All texts in here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import odd_rows
from ticketlens.llm.periodic_runs import collapse_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i - period
            elif not equal and start is not None:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_search_of_every_period(spark):
    rng, texts = random.Random(7), []
    for k in range(150):
        words: list[str] = []
        while len(words) < 250:
            part = rng.choices("aAbcdefg"[: rng.choice([1, 2, 3, 8])], k=rng.choice([1, 2, 3, 5, 8, 13, 30]))
            words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randrange(len(part))]
        texts.append(words)
    texts += [["x"] * 5, ["x"] * 6, ["x", "X"] * 3, ["x", "y"] * 4, ["long"] * 3000]
    rows = [(i, rng.choice([" ", "\n\n", "\t "]).join(t)) for i, t in enumerate(texts)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id]
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_and_empty_tables(spark):
    rows = odd_rows(spark).withColumn("runs", F.lit(1))
    found = collapse_runs(rows).collect()
    assert sorted(len(r.collapsed.split()) for r in found) == [0, 0, 0, 0, 1, 1, 1, 5000]
    assert all(r.runs == [] for r in found)
    assert collapse_runs(rows.limit(0)).count() == 0

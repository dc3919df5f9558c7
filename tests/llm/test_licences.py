"""Licence phrases against a search at every word, and notices with changed words.

All texts in here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import odd_rows
from ticketlens.llm.licences import PHRASES, scan_licences

NOTICE = "Permission is granted to copy this made up file, to change it and to pass it on as long as this text stays with it"


def test_phrases_equal_search_at_every_word(spark):
    rng = random.Random(5)
    words = "gnu General public LICENSE apache cc by mit the a-b".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(200)) for _ in range(40)]
    texts += ["mit license", "CC BY", "cc", "gnu general public", "xapache license", "apache licenseé"]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices=[]).collect()
    for row in rows:
        read = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        expected = [
            (i, label) for label, phrase in PHRASES for i in range(len(read)) if read[i : i + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(read)
        assert sorted((p.start, p.label) for p in row.phrases) == sorted(expected)


def test_changed_notices_are_found_where_they_stand(spark):
    words = NOTICE.split()
    changed, shortened = list(words), list(words)
    changed[9], changed[16] = "text,", "hand"
    del shortened[12:14]
    around = "some other words before".split()
    texts = [words, changed, shortened, words[:8], words[:3], words[:2], words[::3]]
    rows = [(i, " ".join([*around, *t, *around, *t])) for i, t in enumerate(texts)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), phrases=[("x", "x y")], notices=[("own", NOTICE)])
    got = {r.doc_id: [(n.start, n.end, round(n.share * len(words))) for n in r.notices] for r in found.collect()}
    n = len(words)
    assert got[0] == [(4, 4 + n, n), (8 + n, 8 + 2 * n, n)]
    assert got[1] == [(4, 4 + n, n - 2), (8 + n, 8 + 2 * n, n - 2)]
    assert got[2] == [(4, 2 + n, n - 2), (6 + n, 4 + 2 * n, n - 2)]
    assert [share for *_, share in got[3]] == [8, 8] and [share for *_, share in got[4]] == [3, 3]
    assert got[5] == got[6] == []


def test_odd_and_empty_tables(spark):
    rows = odd_rows(spark).withColumn("phrases", F.lit(1)).withColumn("__text2", F.lit(1))
    found = scan_licences(rows).collect()
    assert sorted(r.n_words for r in found) == [0, 0, 0, 0, 1, 1, 1, 5000]
    assert all(r.phrases == [] and r.notices == [] for r in found)
    assert scan_licences(rows.limit(0)).count() == 0

"""The corpus pipeline, stage by stage and as a whole, on a small corpus made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import made_text

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"
#: Stand for offensive words.
TOXIC = "grobax vilgar snorful drekkish"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with clean and toxic documents, copies, benchmark passages, an address, and rows without text or id."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(11)
    texts = {i: made_text(1000 + i, 60) for i in range(300)}
    for i in range(300, 380):
        words = made_text(1000 + i, 60).split()
        for at in rng.sample(range(60), 8):
            words[at] = rng.choice(TOXIC.split())
        texts[i] = " ".join(words)
    passage = made_text(5, 30)
    texts |= {400: texts[7] + " more", 401: texts[7], 402: f"{made_text(6, 40)} {passage} {made_text(7, 40)}"}
    texts |= {403: made_text(8, 50) + " write to ann.lee@example.org", 404: None, 405: "", None: made_text(9, 50)}
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, FIELDS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(300 <= i)) for i in range(0, 380)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_clean_documents_and_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    every = {r.doc_id for r in docs.collect()}
    gone = [set(range(300, 380)), {400, 401}, {402}, set()]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, gone, strict=False):
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns, name
        assert every - {r.doc_id for r in kept.collect()} == expected, name


def test_all_stages_one_after_another(spark, corpus):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert set(found) == set(range(300)) | {403, 404, 405, None}
    assert found[3].decoded == made_text(1003, 60) and not found[404].decoded and found[405].decoded == ""
    assert "ann.lee@" not in found[403].decoded and found[403].decoded.startswith(made_text(8, 50) + " write to ")


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0

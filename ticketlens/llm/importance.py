"""Choose documents like a target corpus by importance resampling.

Two bags of hashed n-grams are counted: one of target texts, one of all raw texts. The ratio of
their likelihoods is a document's importance weight. Adding Gumbel noise to log weights and
taking the highest sums samples documents without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.words import mix, slices, utf8, words_of
from ticketlens.session import materialize

BUCKETS = 1 << 16


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, word pairs and word ends, and the texts' bounds among them.

    The two bytes that end a word tell prose from tables, symbols and shouting even where the
    words themselves are new.
    """
    words = words_of(texts)
    raw, _ = utf8(texts)
    last = raw[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, raw[words.ends - 2], 0).astype(np.uint64)
    ends = mix(last * np.uint64(256) + before + np.uint64(1 << 40))
    following = np.append(words.hashes[1:], np.uint64(0))[: len(words.hashes)]
    closing = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    following[closing] = 0
    pairs = mix(words.hashes + following * np.uint64(0x9E3779B97F4A7C15))
    grams = np.column_stack([words.hashes, pairs, ends]).ravel()
    return (grams % np.uint64(BUCKETS)).astype(np.int64), words.bounds * 3


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for whole in batches:
        for batch in slices(whole, "text"):
            grams, bounds = _ngrams(batch.column(0))
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            of_target = np.repeat(target, np.diff(bounds))
            counts[0] += np.bincount(grams[of_target], minlength=BUCKETS)
            counts[1] += np.bincount(grams[~of_target], minlength=BUCKETS)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["bucket", "target", "raw"]
    )


def _weighed(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "__text"):
            grams, bounds = _ngrams(batch.column(batch.num_columns - 1))
            total = np.concatenate([[0.0], np.cumsum(ratio[grams])])
            weight = total[bounds[1:]] - total[bounds[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(weight)], names=[*batch.schema.names[:-1], "log_weight"]
            )


def _gumbel(seed: int, *columns: str) -> Column:
    """Noise that is the same for the same row in every run."""
    uniform = (F.xxhash64(F.lit(seed), *columns).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample_by_importance(
    documents: DataFrame, target: DataFrame, share: float, id_column: str = "doc_id", text_column: str = "text", seed: int = 1
) -> DataFrame:
    """Mark the ``share`` of documents sampled by their likeness to the texts of ``target``.

    Replaces the text column by ``log_weight``, ``sort_key`` (with noise) and ``kept``. Exactly
    the stated share of rows is kept, rounded to whole rows; equal keys go by id. Null and empty
    texts have weight 1, so their log weight is 0. Without target texts all weights are 1.
    """
    texts = documents.select(F.col(text_column).alias("text"), F.lit(False).alias("target"))
    texts = texts.union(target.select(text_column, F.lit(True)))
    counts = (
        texts.mapInArrow(_counted, "bucket long, target long, raw long")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toArrow()
    )
    found = np.zeros((2, BUCKETS))
    found[:, counts["bucket"].to_numpy()] = counts["target"].to_numpy(), counts["raw"].to_numpy()
    # The raw share of a bucket is its prior in the target, worth ten n-grams.
    raw = (found[1] + 1) / (found[1].sum() + BUCKETS)
    wanted_share = (found[0] + 10 * raw) / (found[0].sum() + 10)
    ratio = np.log(wanted_share / raw)

    new = ("log_weight", "sort_key", "kept")
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column and c not in new]
    rows = documents.select(*others, F.col(text_column).alias("__text"))
    schema = rows.drop("__text").schema.add("log_weight", "double")
    weighed = rows.mapInArrow(partial(_weighed, ratio=ratio), schema)
    weighed = materialize(weighed.withColumn("sort_key", F.col("log_weight") + _gumbel(seed, id_column)), "weights")

    # The last key to keep lies in one narrow range of keys; only that range has to be put in order.
    key = F.col("sort_key")
    group = F.floor(F.signum(key) * F.log1p(F.abs(key)) * 2000)
    sizes = weighed.groupBy(group.alias("range")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("range")))
    wanted = round(share * weighed.count())
    edge = sizes.withColumn("above", above).where(F.col("above") >= wanted).orderBy(F.desc("range")).first()
    if edge is None or wanted == 0:
        return weighed.withColumn("kept", F.lit(wanted > 0))
    rest = wanted - (edge["above"] - edge["n"])
    inside = weighed.where(group == edge["range"])
    place = F.row_number().over(Window.orderBy(F.desc("sort_key"), id_column))
    chosen = inside.withColumn("kept", place <= rest)
    return weighed.where(group != edge["range"]).withColumn("kept", group > edge["range"]).unionByName(chosen)

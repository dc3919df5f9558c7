"""Find documents that hold passages of benchmark items, even with some words replaced.

Spaced seeds: a fixed mask picks some words out of a run and ignores the others, so the run's
hash survives replaced words at the ignored places. The hashes of benchmark items and documents
are joined. Around each hit, the item is laid beside the document and the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import in_small_batches, mix, slices, words_of
from ticketlens.session import materialize

#: Places of the words that count, from the first word of a run. Wherever a fifth of the words of
#: a run of 12 to 17 or 20 words is replaced, at least one mask fits between them.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 6, 7, 8), (0, 2, 3, 4, 7, 9), (0, 1, 2, 6, 9, 10), (0, 1, 2, 3, 4, 5))
#: Bits of the filter that documents' hashes pass before the join: 4 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 25


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits within one text and the hashes there."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    for number, mask in enumerate(MASKS):
        at = np.flatnonzero(np.arange(len(hashes)) + mask[-1] < ends)
        value = np.full(len(at), number + 1, np.uint64)
        for k, place in enumerate(mask):
            value += hashes[at + place] * np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * k & (1 << 64) - 1)
        yield at, mix(value)


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = words_of(batch.column(1))
        for at, seeds in _seeds(words.hashes, words.bounds):
            item = np.searchsorted(words.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), batch.column(0).take(pa.array(item)), pa.array(at - words.bounds[item])],
                names=["seed", "item", "item_at"],
            )


def _hits(batches: Iterator[pa.RecordBatch], listed: np.ndarray) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words = words_of(batch.column(1))
            for at, seeds in _seeds(words.hashes, words.bounds):
                place = seeds % np.uint64(FILTER_BITS)
                maybe = listed[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)
                at, seeds = at[maybe == 1], seeds[maybe == 1]
                text = np.searchsorted(words.bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text)),
                        pa.array(seeds.view(np.int64)),
                        pa.array(at - words.bounds[text]),
                    ],
                    names=["key", "seed", "at"],
                )


def best_overlap(same: np.ndarray, share: float) -> int:
    """Length of the longest run of which at least ``share`` is true."""
    gain = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - share, -share))])
    # A run reaches the share if the gain at its end is no lower than at its begin.
    begins = np.searchsorted(-np.minimum.accumulate(gain), -gain - 1e-9)
    return int(np.max(np.arange(len(gain)) - begins))


def _verified(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, items = words_of(batch.column(2)), words_of(batch.column(3))
        overlaps = []
        for i, shifts in enumerate(batch.column(4).to_pylist()):
            text = texts.hashes[texts.bounds[i] : texts.bounds[i + 1]]
            item = items.hashes[items.bounds[i] : items.bounds[i + 1]]
            best = 0
            for shift in shifts:  # word k of the item lies on word k + shift of the document
                first, last = max(0, -shift), min(len(item), len(text) - shift)
                if last > first:
                    best = max(best, best_overlap(item[first:last] == text[first + shift : last + shift], share))
            overlaps.append(best)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(overlaps, pa.int64())], names=["key", "item", "overlap"]
        )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    min_words: int = 12,
    share: float = 0.8,
) -> DataFrame:
    """Add ``benchmark_items``, the ids of items of which a document holds a passage.

    A passage is a run of at least ``min_words`` words of which at least ``share`` stand in the
    same order and distance in both texts. Null and empty texts hold none, nor do items without
    an id or shorter than a passage give any. All rows and columns stay; a column already named
    ``benchmark_items`` is replaced. The array is empty for clean documents.
    """
    items = benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item"), F.col("text").alias("item_text"))
    item_type = items.schema["item"].dataType.simpleString()
    seeds = items.mapInArrow(_benchmark_seeds, f"seed long, item {item_type}, item_at long")
    seeds = materialize(seeds.distinct(), "benchmark-seeds")
    # The filter's size is a power of two, so the lowest bits of a hash are its place.
    place = F.col("seed").bitwiseAND(FILTER_BITS - 1)
    bits = (
        seeds.select(place.alias("place"))
        .select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    listed = np.zeros(FILTER_BITS // 64, np.uint64)
    listed[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    documents = documents.drop("benchmark_items")
    keyed = documents.where(F.length(text_column) > 0).select(
        F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")
    )
    hits = in_small_batches(keyed).mapInArrow(partial(_hits, listed=listed), "key long, seed long, at long")
    shifts = materialize(
        hits.join(seeds, "seed")
        .select("key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .groupBy("key", "item")
        .agg(F.collect_set("shift").alias("shifts")),
        "benchmark-hits",
    )
    texts = keyed.join(shifts.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    beside = shifts.join(texts, "key").join(items.dropDuplicates(), "item").select("key", "item", "text", "item_text", "shifts")
    found = (
        beside.mapInArrow(partial(_verified, share=share), f"key long, item {item_type}, overlap long")
        .where(F.col("overlap") >= min_words)
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item")).alias("benchmark_items"))
    )
    found = materialize(found, "benchmark-found").withColumnRenamed("key", "__key")
    none = F.array().cast(f"array<{item_type}>")
    return (
        documents.join(found, F.xxhash64(documents[text_column]) == F.col("__key"), "left")
        .withColumn("benchmark_items", F.coalesce("benchmark_items", none))
        .drop("__key")
    )

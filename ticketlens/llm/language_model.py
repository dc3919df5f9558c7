"""Word pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs: tasks count what they read, and the counts of each range of
keys meet in one task, which writes them as sorted arrays into the shared checkpoint folder.
Scoring tasks map those files into memory, so that a model larger than a task's memory only
costs page reads. A pair is kept as two 32-bit word hashes; single words have 64 bits.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import slices, words_of
from ticketlens.session import scratch_dir

#: Words counted by one task of the second step, about; more words mean more tasks.
PART_WORDS = 4_000_000
#: Stand for the end of a text, a word of its own, and for what precedes its first word.
END, START = np.uint64(0x9D6F0E2B7C51A834), np.uint64(0x51ED270B9F2A6C37)


@dataclass
class LanguageModel:
    """Where the counts lie, and what all words share."""

    words: list[str]
    pairs: list[str]
    followers: list[str]
    tokens: int = 0
    types: int = 0
    texts: int = 0
    #: First halves of the hashes of words so frequent that their pairs are spread over all parts.
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    #: For each frequent word: how many words follow it once, twice and more often.
    frequent_followers: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))
    pair_types: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    #: How many words stand before one, two and more different words.
    preceded: np.ndarray = field(default_factory=lambda: np.zeros(3))


def _store(folder: str, array: np.ndarray) -> str:
    files, path = _file_system(f"{folder}/{uuid4().hex}.bin")
    with files.open_output_stream(path) as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    return f"{folder}/{path.rsplit('/', 1)[-1]}"


def _file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


@lru_cache(maxsize=None)
def _mapped(uri: str, kind: str) -> np.ndarray:
    """A stored array, mapped into memory; files of a remote store are copied to a nameless local one."""
    files, path = _file_system(uri)
    if not files.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(files, pa.fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    copy = tempfile.TemporaryFile()
    with files.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, kind, "r")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by an end, and the bounds of the texts."""
    words = words_of(texts)
    bounds = words.bounds + np.arange(len(words.bounds))
    out = np.full(bounds[-1], END)
    inside = np.ones(bounds[-1], bool)
    inside[bounds[1:] - 1] = False
    out[inside] = words.hashes
    return out, bounds


def _pair_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    before = np.concatenate([[START], tokens[:-1]])
    before[bounds[:-1]] = START
    return before & np.uint64(0xFFFFFFFF00000000) | tokens >> np.uint64(32)


def _range_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _part_of_pairs(keys: np.ndarray, parts: int, frequent: np.ndarray) -> np.ndarray:
    """By the first word, but by the second for frequent first words."""
    return _range_of(np.where(np.isin(keys >> np.uint64(32), frequent), keys << np.uint64(32), keys), parts)


def _dealt(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row for each part with its keys and counts as bytes."""
    order = np.argsort(part, kind="stable")
    keys, counts, part = keys[order], counts[order].astype(np.uint32), part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else part
    ends = np.append(starts[1:], len(part))
    rows = [(int(part[a]), keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(starts, ends, strict=False)]
    part_of, key_of, count_of = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(part_of, pa.int64()), pa.array(key_of, pa.binary()), pa.array(count_of, pa.binary())],
        names=["part", "keys", "counts"],
    )


_DEALT = "part long, keys binary, counts binary"


def _count(batches: Iterator[pa.RecordBatch], pairs: bool, parts: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count what a task reads, about two million words at a time."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return _dealt(keys, counts, _part_of_pairs(keys, parts, frequent) if pairs else _range_of(keys, parts))

    for whole in batches:
        for batch in slices(whole, "text"):
            tokens, bounds = _tokens(batch.column(0))
            held.append(_pair_keys(tokens, bounds) if pairs else tokens)
            if sum(map(len, held)) > 2_000_000:
                yield counted()
    yield counted()


def _summed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a part in order with their total counts."""
    keys = np.concatenate([np.frombuffer(b, np.uint64) for b in rows["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(b, np.uint32) for b in rows["counts"].to_pylist()])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts)


def _classes(counts: np.ndarray, most: int) -> list[int]:
    """How many counts are 1, 2, ... and ``most`` or more."""
    return np.bincount(np.minimum(counts, most), minlength=most + 1)[1:].tolist()


def _store_words(rows: pa.Table, folder: str, often: int) -> pa.Table:
    keys, counts = _summed(rows)
    frequent = (keys[counts > often] >> np.uint64(32)).view(np.int64)
    return pa.table(
        {
            "part": [rows["part"][0].as_py()],
            "file": [_store(folder, keys) + "|" + _store(folder, counts.astype(np.uint32))],
            "types": [len(keys)],
            "tokens": [int(counts.sum())],
            "frequent": pa.array([frequent.tolist()], pa.list_(pa.int64())),
        }
    )


def _store_pairs(rows: pa.Table, folder: str, parts: int, frequent: np.ndarray) -> pa.Table:
    """Write one part of the pairs; pass on how often each second word follows another first one."""
    keys, counts = _summed(rows)
    first = keys >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    follow = np.stack([np.add.reduceat((np.minimum(counts, 3) == n).astype(np.int64), starts) for n in (1, 2, 3)], axis=1)
    shared = np.isin(first[starts], frequent)
    spread = [[int(w), *f] for w, f in zip(first[starts][shared].tolist(), follow[shared].tolist(), strict=True)]
    own = ~shared
    stored = [
        _store(folder, keys),
        _store(folder, counts.astype(np.uint32)),
        _store(folder, first[starts][own].astype(np.uint32)),
        _store(folder, follow[own].astype(np.uint32)),
    ]
    second, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
    second = second << np.uint64(32)
    dealt = pa.Table.from_batches([_dealt(second, before, _range_of(second, parts))])
    n = dealt.num_rows
    report = pa.table(
        {
            "part": pa.array([-1 - rows["part"][0].as_py()]),
            "keys": pa.array([b""], pa.binary()),
            "counts": pa.array([b""], pa.binary()),
            "file": ["|".join(stored)],
            "classes": pa.array([_classes(counts, 4) + [len(keys)]], pa.list_(pa.int64())),
            "frequent": pa.array([spread], pa.list_(pa.list_(pa.int64()))),
        }
    )
    blank = {name: pa.nulls(n, report.schema.field(name).type) for name in ("file", "classes", "frequent")}
    for name, values in blank.items():
        dealt = dealt.append_column(name, values)
    return pa.concat_tables([report, dealt])


def _store_preceding(rows: pa.Table, folder: str) -> pa.Table:
    keys, counts = _summed(rows)
    stored = _store(folder, (keys >> np.uint64(32)).astype(np.uint32)) + "|" + _store(folder, counts.astype(np.uint32))
    return pa.table({"part": [rows["part"][0].as_py()], "file": [stored], "classes": pa.array([_classes(counts, 4)], pa.list_(pa.int64()))})


def _discounts(classes: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more; halves where the table is too small to tell."""
    n1, n2, n3, n4 = np.maximum(classes[:4], 1e-9)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.where((found > 0) & (found < [1, 1, 2, 3]) & (min(classes[:4]) > 0), found, [0, 0.5, 1, 1.5])


def train_language_model(texts: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count the words and word pairs of all texts; null and empty texts hold only an end."""
    texts = texts.select(F.col(text_column).alias("text"))
    folder = scratch_dir(texts.sparkSession, "language-model")
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    parts = 1 + int((size["bytes"] or 0) / 6 // PART_WORDS)

    none = np.zeros(0, np.uint64)
    words = texts.mapInArrow(partial(_count, pairs=False, parts=parts, frequent=none), _DEALT)
    stored = words.groupBy("part").applyInArrow(
        lambda rows: _store_words(rows, folder, PART_WORDS // 4),
        "part long, file string, types long, tokens long, frequent array<long>",
    )
    found = sorted(stored.collect())
    model = LanguageModel([""] * parts, [""] * parts, [""] * parts, texts=size["n"])
    for row in found:
        model.words[row.part] = row.file
        model.types += row.types
        model.tokens += row.tokens
    model.frequent = np.array(sorted({w for row in found for w in row.frequent}), np.uint64)
    if model.texts > PART_WORDS // 4:
        model.frequent = np.union1d(model.frequent, START >> np.uint64(32))

    spread = model.frequent
    pairs = texts.mapInArrow(partial(_count, pairs=True, parts=parts, frequent=spread), _DEALT)
    stored = pairs.groupBy("part").applyInArrow(
        lambda rows: _store_pairs(rows, folder, parts, spread),
        _DEALT + ", file string, classes array<long>, frequent array<array<long>>",
    )
    # Written once: the files that a second run of these tasks wrote would have other names.
    path = f"{folder}/preceding"
    stored.write.parquet(path)
    stored = texts.sparkSession.read.parquet(path)
    classes, frequent = np.zeros(5), {int(w): np.zeros(3) for w in model.frequent}
    for row in stored.where("part < 0").select("part", "file", "classes", "frequent").collect():
        model.pairs[-1 - row.part] = row.file
        classes += row.classes
        for word, *follow in row.frequent:
            frequent[word] += follow
    model.frequent_followers = np.array([frequent[int(w)] for w in model.frequent]).reshape(-1, 3)
    model.pair_types, model.pair_discounts = int(classes[4]), _discounts(classes)

    preceding = stored.where("part >= 0").select("part", "keys", "counts").groupBy("part")
    classes = np.zeros(4)
    for row in preceding.applyInArrow(
        lambda rows: _store_preceding(rows, folder), "part long, file string, classes array<long>"
    ).collect():
        model.followers[row.part] = row.file
        classes += row.classes
    model.word_discounts = _discounts(classes)
    model.preceded = np.array([classes[0], classes[1], classes[2] + classes[3]])
    return model


def _look_up(keys: np.ndarray, part: np.ndarray, files: list[str], at: int, kind: str, values: str, width: int = 1) -> np.ndarray:
    """Values stored beside sorted keys; 0 for keys that aren't there."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(len(files) + 1))
    for number, names in enumerate(files):
        here = order[edges[number] : edges[number + 1]]
        if names and len(here):
            stored = _mapped(names.split("|")[at], kind)
            if len(stored):
                place = np.minimum(np.searchsorted(stored, keys[here]), len(stored) - 1)
                hit = stored[place] == keys[here]
                out[here[hit]] = _mapped(names.split("|")[at + 1], values).reshape(-1, width)[place[hit]]
    return out if width > 1 else out[:, 0]


def _scored(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    parts, high = len(model.words), np.uint64(32)
    pairs_all = max(model.pair_types, 1)
    for whole in batches:
        for batch in slices(whole, "__text"):
            tokens, bounds = _tokens(batch.column(batch.num_columns - 1))
            words, at = np.unique(tokens, return_inverse=True)
            counts = _look_up(words, _range_of(words, parts), model.words, 0, "uint64", "uint32")
            short = words >> high
            preceding = _look_up(short.astype(np.uint32), _range_of(words, parts), model.followers, 0, "uint32", "uint32")
            left = model.preceded @ model.word_discounts[1:] / pairs_all if model.pair_types else 1.0
            lower = (preceding - model.word_discounts[np.minimum(preceding, 3)]) / pairs_all + left / (model.types + 1)

            follow = _look_up(short.astype(np.uint32), _range_of(words, parts), model.pairs, 2, "uint32", "uint32", 3)
            first = np.append(follow, _look_up(
                np.array([START >> high], np.uint32), _range_of(np.array([START]), parts), model.pairs, 2, "uint32", "uint32", 3
            ), axis=0)
            often = np.append(short, START >> high)
            if len(model.frequent):
                place = np.minimum(np.searchsorted(model.frequent, often), len(model.frequent) - 1)
                hit = model.frequent[place] == often
                first[hit] = model.frequent_followers[place[hit]]
            # A word is followed by something as often as it occurs; a text's start, once a text.
            total = np.append(counts, model.texts)

            keys = _pair_keys(tokens, bounds)
            before = np.append(len(words), at[:-1])
            before[bounds[:-1]] = len(words)
            pair, pair_at = np.unique(keys, return_inverse=True)
            together = _look_up(pair, _part_of_pairs(pair, parts, model.frequent), model.pairs, 0, "uint64", "uint32")[pair_at]
            seen = total[before] > 0
            size = np.maximum(total[before], 1)
            higher = (together - model.pair_discounts[np.minimum(together, 3)]) / size
            back = np.where(seen, (first @ model.pair_discounts[1:])[before] / size, 1.0)
            chance = np.log10(np.maximum(higher + back * lower[at], 1e-300))
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.types + 1)))[at]
            starts = bounds[:-1]
            new = {
                "n_tokens": pa.array(np.diff(bounds)),
                "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64)[at], starts)),
                "base_score": pa.array(np.add.reduceat(base, starts)),
                "lm_score": pa.array(np.add.reduceat(chance, starts)),
            }
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *new.values()], names=[*batch.schema.names[:-1], *new]
            )


def score_texts(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Replace the text column by the text's scores, sums of log10 probabilities of its words and its end.

    ``lm_score`` is the model's, ``base_score`` that of single words with 0.1 added to each count,
    ``n_tokens`` counts the words and the end, ``n_known`` those that the model has seen.
    Perplexity is ``10 ** (-lm_score / n_tokens)``. Null and empty texts hold only an end. Columns
    already named like the new ones are replaced.
    """
    new = {"n_tokens": "long", "n_known": "long", "base_score": "double", "lm_score": "double"}
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column and c not in new]
    rows = documents.select(*others, F.col(text_column).alias("__text"))
    schema = rows.drop("__text").schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(partial(_scored, model=model), schema)

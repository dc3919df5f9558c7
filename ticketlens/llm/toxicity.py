"""Toxic spans by a linear-chain conditional random field with two states.

Documents are labelled as a whole, so the words of the training documents are labelled first:
a word of a toxic document is toxic if it, or its beginning, occurs in toxic documents far more
often than chance allows. The field learns from these words, with the word and its first bytes
as features, which carries over to other forms of a word. Forward-backward marginals give each
word's probability; a document's score follows from its words, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.words import Words, in_small_batches, mix, shingle_hashes, slices, utf8, words_of

PREFIXES = (3, 4, 5, 6)
BUCKETS = 1 << 20
#: Words in one chain; a document is read as consecutive chains.
CHAIN = 64


@dataclass
class ToxicityModel:
    """Weights of the toxic state by feature bucket, transitions, and the document-level fit."""

    weights: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Bucket of each word and of its beginnings, one row a word."""
    kinds = np.arange(1 + len(PREFIXES), dtype=np.uint64)
    return (mix(np.column_stack([words.hashes, words.prefixes]) + kinds) % np.uint64(BUCKETS)).astype(np.int32)


def _chains(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word as (chain, step), chains never spanning two documents."""
    counts = np.diff(bounds)
    first = np.concatenate([[0], np.cumsum(-(-counts // CHAIN))])
    within = np.arange(len(values)) - np.repeat(bounds[:-1], counts)
    return np.repeat(first[:-1], counts) + within // CHAIN, within % CHAIN


def _marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at each step, and expected transitions; padding scores -inf.

    ``scores`` has one chain a row: the toxic state's score against 0 for the other state.
    """
    chains, steps = scores.shape
    weight = np.exp(np.clip(scores, -40, 40)) * np.isfinite(scores)
    move = np.exp(transitions)
    ahead = np.empty((steps, 2, chains))
    ahead[0, 0], ahead[0, 1] = 1, weight[:, 0]
    ahead[0] /= ahead[0].sum(axis=0)
    for t in range(1, steps):
        ahead[t, 0] = ahead[t - 1, 0] * move[0, 0] + ahead[t - 1, 1] * move[1, 0]
        ahead[t, 1] = (ahead[t - 1, 0] * move[0, 1] + ahead[t - 1, 1] * move[1, 1]) * weight[:, t]
        ahead[t] /= ahead[t].sum(axis=0)
    toxic = np.empty((chains, steps))
    pairs = np.zeros((2, 2))
    back = np.ones((2, chains))
    for t in range(steps - 1, -1, -1):
        both = ahead[t] * back
        toxic[:, t] = both[1] / both.sum(axis=0)
        if t:
            here = np.stack([back[0], back[1] * weight[:, t]])
            joint = ahead[t - 1][:, None, :] * move[:, :, None] * here[None]
            pairs += (joint / joint.sum(axis=(0, 1)) * np.isfinite(scores[:, t])).sum(axis=2)
            back = np.stack([move[0, 0] * here[0] + move[0, 1] * here[1], move[1, 0] * here[0] + move[1, 1] * here[1]])
            back /= back.sum(axis=0)
    return toxic, pairs


def _word_probabilities(features: np.ndarray, bounds: np.ndarray, model: ToxicityModel) -> np.ndarray:
    if not len(features):
        return np.zeros(0)
    chain, step = _chains(features, bounds)
    scores = np.full((chain[-1] + 1, CHAIN), -np.inf)
    scores[chain, step] = model.weights[features].sum(axis=1)
    return _marginals(scores, model.transitions)[0][chain, step]


def _document_features(probabilities: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each document: 1, its most toxic word's log-odds, and the log of its expected toxic words."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), 3))
    out[:, 0] = 1
    out[:, 1:] = np.log([1e-4, 1e-4])
    some = counts > 0
    if some.any():
        at = bounds[:-1][some]
        top = np.clip(np.maximum.reduceat(probabilities, at), 1e-4, 1 - 1e-4)
        out[some, 1] = np.log(top / (1 - top))
        out[some, 2] = np.log(np.add.reduceat(np.where(probabilities > 0.01, probabilities, 0), at) + 1e-4)
    return out


def _probable(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(read: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Which buckets occur in toxic documents far more often than chance allows."""
    seen = np.zeros((2, BUCKETS))
    document = 0
    for features, bounds in read:
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            seen[int(toxic[document]), np.unique(features[a:b])] += 1
            document += 1
    rate = toxic.mean()
    total = np.maximum(seen.sum(axis=0), 1)
    gain = seen[1] * np.log(np.maximum(seen[1], 1e-9) / (total * rate)) + seen[0] * np.log(
        np.maximum(seen[0], 1e-9) / (total * (1 - rate))
    )
    return (gain > np.log(BUCKETS)) & (seen[1] > 4 * seen[0] * rate / (1 - rate)) & (seen[1] > seen[0])


def _first_of_copies(rows: pa.RecordBatch) -> np.ndarray:
    """Positions of texts that aren't edited copies of an earlier one.

    Copies share most of their five-word shingles, so one of four least hashes is equal.
    Without this, all words of a much copied toxic document would look toxic.
    """
    seen: set[int] = set()
    first, begin = [], 0
    for part in slices(rows, "text"):
        shingles, bounds = shingle_hashes(*words_of(part.column(0))[:2], 5)
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            least = [np.minimum.reduceat(mix(shingles + np.uint64(k)), bounds[some]) for k in range(4)]
            for text, keys in zip((some + begin).tolist(), np.column_stack(least).tolist(), strict=True):
                if seen.isdisjoint(keys):
                    first.append(text)
                seen.update(keys)
        begin += part.num_rows
    return np.array(first, np.int64)


def _training_chains(
    read: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chain, step, features and label of words to learn from: all chains with a toxic word, an eighth of the rest."""
    telling = _telling(read, toxic)
    parts, chains, document = [], 0, 0
    for features, bounds in read:
        if len(features):
            here = toxic[document : document + len(bounds) - 1].astype(bool)
            labels = telling[features].any(axis=1) & np.repeat(here, np.diff(bounds))
            chain, step = _chains(features, bounds)
            used = mix(np.arange(chain[-1] + 1, dtype=np.uint64)) % np.uint64(8) == 0
            used[chain[labels]] = True
            row, words = np.cumsum(used) - 1 + chains, used[chain]
            parts.append((row[chain[words]], step[words], features[words], labels[words]))
            chains += int(used.sum())
        document += len(bounds) - 1
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def fit_toxicity(
    texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, steps: int = 80, penalty: float = 1e-3
) -> ToxicityModel:
    """Fit the field on labelled documents, copies counting once.

    ``weights`` tell how many documents each one stands for. With one label only, every score
    is that label's share.
    """
    first = _first_of_copies(pa.RecordBatch.from_arrays([texts], names=["text"]))
    rows = pa.RecordBatch.from_arrays([texts.take(pa.array(first))], names=["text"])
    toxic, weights = toxic[first], weights[first] * len(first) / max(weights[first].sum(), 1e-9)
    model = ToxicityModel(np.zeros(BUCKETS), np.zeros((2, 2)), np.zeros(3))
    share = (toxic @ weights + 0.5) / (len(toxic) + 1)
    model.document[0] = np.log(share / (1 - share))
    if not 0 < toxic.sum() < len(toxic):
        return model
    read = []
    for part in slices(rows, "text"):
        words = words_of(part.column(0), PREFIXES)
        read.append((_features(words), words.bounds))
    chain, step, features, labels = _training_chains(read, toxic)
    state, real = np.zeros((2, chain[-1] + 1, CHAIN), bool)
    state[chain, step], real[chain, step] = labels, True
    observed = np.zeros((2, 2))
    np.add.at(observed, (state[:, :-1][real[:, 1:]].astype(int), state[:, 1:][real[:, 1:]].astype(int)), 1)
    model.weights += -1.0
    moments = [np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros((2, 2)), np.zeros((2, 2))]
    scores = np.full(state.shape, -np.inf)
    for k in range(1, steps + 1):
        scores[chain, step] = model.weights[features].sum(axis=1)
        toxic_now, pairs = _marginals(scores, model.transitions)
        error = np.repeat(toxic_now[chain, step] - labels, features.shape[1])
        slope = np.bincount(features.ravel(), error, BUCKETS) + penalty * (model.weights + 1.0)
        for value, gradient, m in ((model.weights, slope, 0), (model.transitions, pairs - observed, 2)):
            moments[m] = 0.9 * moments[m] + 0.1 * gradient
            moments[m + 1] = 0.99 * moments[m + 1] + 0.01 * gradient**2
            pace = moments[m] / (1 - 0.9**k) / (np.sqrt(moments[m + 1] / (1 - 0.99**k)) + 1e-8)
            value -= (0.15 if m == 0 else 0.05) * pace
    x = np.concatenate([_document_features(_word_probabilities(f, b, model), b) for f, b in read])
    model.document[:] = 0
    for _ in range(100):  # ridge regression on the bounded curve of the logistic loss, which never overshoots
        p = _probable(x @ model.document)
        slope = x.T @ (weights * (toxic - p)) - 0.5 * model.document
        model.document += np.linalg.solve(x.T @ (x * weights[:, None]) / 4 + 0.5 * np.eye(3), slope)
    return model


def learn_toxicity(labelled: DataFrame, toxic_sample: int = 1_500, clean_sample: int = 5_000) -> ToxicityModel:
    """Fit on rows (text, toxic 0 or 1), about so many of each label at most, picked by a hash of the text.

    Rows without a label are left out. Texts in a repeated row count once.
    """
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("toxic"))
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return ToxicityModel(np.zeros(BUCKETS), np.zeros((2, 2)), np.zeros(3))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = {label: min(1, (toxic_sample if label else clean_sample) / n) for label, n in sizes.items()}
    chosen = [(F.col("toxic") == label) & (place < int(1_000_000 * part)) for label, part in share.items()]
    picked = rows.where(reduce(lambda a, b: a | b, chosen)).distinct().toArrow()
    picked = picked.sort_by([("text", "ascending"), ("toxic", "ascending")]).combine_chunks()
    toxic = picked["toxic"].to_numpy()
    weights = np.array([1 / share[label] for label in toxic.tolist()])
    return fit_toxicity(picked["text"].combine_chunks(), toxic, weights)


def _scored(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, at_least: float, keep_text: bool
) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for whole in batches:
        for batch in slices(whole, "__text"):
            words = words_of(batch.column(batch.num_columns - 1), PREFIXES)
            chance = _word_probabilities(_features(words), words.bounds, model)
            score = _probable(_document_features(chance, words.bounds) @ model.document)
            raw, offsets = utf8(batch.column(batch.num_columns - 1))
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for w in np.flatnonzero(chance >= at_least):
                text = int(np.searchsorted(offsets, words.starts[w], "right")) - 1
                start = len(raw[offsets[text] : words.starts[w]].tobytes().decode())
                length = len(raw[words.starts[w] : words.ends[w]].tobytes().decode())
                spans[text].append({"start": start, "end": start + length})
            kept = batch.num_columns - (not keep_text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(score), pa.array(spans, pa.list_(span))],
                names=[*batch.schema.names[:kept], "toxicity", "toxic_spans"],
            )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", at_least: float = 0.5, keep_text: bool = False
) -> DataFrame:
    """Replace the text column by ``toxicity`` (0 to 1) and ``toxic_spans``, or keep it and add them.

    Spans are start and end in characters of the words that are toxic with probability
    ``at_least``. Null and empty texts have no spans and the score of a text without toxic
    words. Columns already named like the two new ones are replaced.
    """
    new = ("toxicity", "toxic_spans")
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column and c not in new]
    rows = documents.select(*others, F.col(text_column).alias("__text"))
    schema = T.StructType([*rows.schema.fields] if keep_text else rows.schema.fields[:-1]).add("toxicity", "double")
    schema = schema.add("toxic_spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
    scored = in_small_batches(rows).mapInArrow(partial(_scored, model=model, at_least=at_least, keep_text=keep_text), schema)
    return scored.withColumnRenamed("__text", text_column)

"""Stretches of a text that repeat one sequence of words over and over.

A run of period q is a stretch in which every word equals the one q words before it. Words are
read with their earlier occurrences: an occurrence d words back opens lag d, and each following
word that also equals the one d words back makes the lag's match longer. A lag whose match ends
long enough is a run.

Opening a lag at every word would cost the square of a word's count. But a run spans its period
several times, so its lag is still open at one of every q words. Lags from s to 2 s are
therefore opened only at every s-th word, followed for 2 s words, and only then measured to
both ends. Where a run of a smaller period already covers all of that, no other run can hold,
and nothing is opened. The work for each s grows with the number of words, whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.words import in_small_batches, mix, slices, utf8, words_of

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
#: Comparisons made at once; bounds the memory of a step.
_CELLS = 1 << 18


def _matched(words: np.ndarray, at: np.ndarray, lag: np.ndarray, most: int, step: int = 1) -> np.ndarray:
    """For each position and lag, how many words from there on (or back) equal the word ``lag`` before them."""
    done = np.zeros(len(at), np.int64)
    going, width = np.arange(len(at)), 4
    while len(going):
        ahead = done[going, None] + np.arange(width)
        here = at[going, None] + step * ahead
        there = here - lag[going, None]
        same = (there >= 0) & (here < len(words)) & (ahead < most)
        same &= words[np.where(same, here, 0)] == words[np.where(same, there, 0)]
        whole = same.all(axis=1)
        done[going] += np.where(whole, width, same.argmin(axis=1))
        going = going[whole]
        width = max(1, min(2 * width, _CELLS // max(len(going), 1)))
    return done


def find_runs(words: np.ndarray, longest: int, times: int = 4, least: int = 6) -> np.ndarray:
    """Start, end and smallest period of all runs, one row each, by start and period.

    ``words`` are numbers that are equal for equal words, ``longest`` bounds the length of a
    run, which spans its period at least ``times`` (four or more) and has ``least`` words.
    """
    if times < 4:
        raise ValueError("runs must span their period four times or more")
    n = len(words)
    order = np.argsort(words, kind="stable")
    sorted_words = words[order]
    group = np.concatenate([[0], np.cumsum(sorted_words[1:] != sorted_words[:-1])])[:n] * n
    places = group + order  # ascending: all occurrences of a word in order, word by word
    covered = np.zeros(n, np.int64)  # the furthest end of a run that starts here or before
    found = [np.zeros((0, 3), np.int64)]
    opening, scale = np.arange(n), 1
    while times * scale <= longest and len(opening):
        at, word = order[opening], group[opening]
        free = (at < scale) | (covered[at - scale] < at + 2 * scale)
        at, word = at[free], word[free]
        first = np.searchsorted(places, word + np.maximum(at - 2 * scale + 1, 0))
        many = np.maximum(np.searchsorted(places, word + at - scale, "right") - first, 0)
        which = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
        at = np.repeat(at, many)
        lag = at - order[which]
        open_still = _matched(words, at, lag, 2 * scale) == 2 * scale
        at, lag = at[open_still], lag[open_still]
        if len(at):
            by_lag = np.lexsort((at, lag))
            at, lag = at[by_lag], lag[by_lag]
            new = np.append(True, (lag[1:] != lag[:-1]) | (at[1:] - at[:-1] > 2 * scale))
            head, tail, lag = at[new], at[np.append(new[1:], True)] + 2 * scale, lag[new]
            start = head - lag - _matched(words, head - 1, lag, n, -1)
            end = tail + _matched(words, tail, lag, n)
            enough = end - start >= np.maximum(times * lag, least)
            found.append(np.column_stack([start, end, lag])[enough])
            np.maximum.at(covered, start[enough], end[enough])
            covered = np.maximum.accumulate(covered)
        scale *= 2
        opening = opening[order[opening] % scale == 0]
    runs = np.unique(np.concatenate(found), axis=0)  # a run is also found with multiples of its period
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch], times: int, least: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "__text"):
            texts = batch.column(batch.num_columns - 1)
            read = words_of(texts, same_case=True)
            counts = np.diff(read.bounds)
            owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
            runs = find_runs(mix(read.hashes + owner * np.uint64(0x9E3779B97F4A7C15)), int(counts.max()), times, least)
            change = np.zeros(len(owner) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            raw, offsets = utf8(texts)
            data, short = raw.tobytes(), []
            for text, (a, b) in enumerate(zip(read.bounds[:-1], read.bounds[1:], strict=True)):
                parts = data[offsets[text] : offsets[text + 1]].split()
                short.append(b" ".join(parts if kept[a:b].all() else compress(parts, kept[a:b])))
            text = np.searchsorted(read.bounds, runs[:, 0], "right") - 1
            lists = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
            fields = [runs[:, 0] - read.bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
            values = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(lists), values), pa.array(short, pa.binary()).cast(pa.string())],
                names=[*batch.schema.names[:-1], "runs", "collapsed"],
            )


def collapse_runs(documents: DataFrame, text_column: str = "text", times: int = 4, least: int = 6) -> DataFrame:
    """Replace the text column by its ``runs`` and the ``collapsed`` text that has each run's sequence once.

    Words are parted by white space, and upper and lower case differ. ``runs`` lists start
    (counted in words from 0), length and smallest period of every stretch that spans its period
    ``times`` or more, has ``least`` words and can't be made longer, by start and period.
    ``collapsed`` has all words outside runs and the first period of each, with single spaces.
    Null and empty texts have no runs and an empty ``collapsed``; very long texts are read whole,
    in memory of some 200 bytes a word. Columns already named like the two new ones are replaced.
    """
    new = ("runs", "collapsed")
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column and c not in new]
    rows = documents.select(*others, F.col(text_column).alias("__text"))
    run = T.StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = rows.drop("__text").schema.add("runs", T.ArrayType(run)).add("collapsed", "string")
    return in_small_batches(rows).mapInArrow(partial(_collapsed, times=times, least=least), schema)

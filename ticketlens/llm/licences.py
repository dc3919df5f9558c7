"""Licence phrases and licence notices in texts, by a generalised suffix automaton.

The automaton holds every run of words of all phrases and notices. Read along a text, it tells
at each word the longest run that ends there and occurs in a template (the text's matching
statistics). Long runs are then chained: runs of one template, in the same order in text and
template and close to each other, form one span, so changed, dropped and added words only
lower the share of the template that it covers.

Most words of a text stand in no pair that a template has. The automaton is only run where
such pairs follow each other, since elsewhere no run has two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.words import in_small_batches, mix, slices, words_of

#: Label and phrase; a phrase counts only as a whole.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: Label and text of common licence notices, which may be changed in places.
NOTICES = [
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
]

#: Bytes that part words: ASCII characters other than letters and digits.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Fewest words of a run that counts in a notice, and most words between two runs of one span.
_LONG, _GAP = 3, 8


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


class Templates:
    """Suffix automaton of the words of all phrases and notices."""

    def __init__(self, phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]):
        read = words_of(pa.array([text for _, text in (*phrases, *notices)], pa.string()), breaks=_BREAKS)
        if (np.diff(read.bounds) < 2).any():
            raise ValueError("phrases and notices need two words at least")
        self.labels = [label for label, _ in (*phrases, *notices)]
        self.phrases = len(phrases)
        texts = [read.hashes[a:b] for a, b in zip(read.bounds[:-1], read.bounds[1:], strict=True)]
        self.sizes = [len(t) for t in texts]
        self.pairs = np.unique(np.concatenate([_pairs(t[:-1], t[1:]) for t in texts]))
        # State 0 is the empty run. A state stands for the runs that end at the same places.
        self.next: list[dict[int, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        for text in texts:
            state = 0
            for word in text.tolist():
                state = self._extended(state, word)
        # Where each state's runs end, as (template, words up to there), and the whole phrases that end with them.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        self.whole: list[list[int]] = [[] for _ in self.next]
        for template, text in enumerate(texts):
            state = 0
            for end, word in enumerate(text.tolist(), 1):
                state = self.next[state][word]
                self.ends[state].append((template, end))
            if template < self.phrases:
                self.whole[state].append(template)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in by_length:
            self.whole[state] += self.whole[self.shorter[state]]
        for state in reversed(by_length):
            if self.shorter[state]:
                self.ends[self.shorter[state]] += self.ends[state]

    def _state(self, following: dict[int, int], shorter: int, length: int) -> int:
        self.next.append(following)
        self.shorter.append(shorter)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, holding no longer runs than one more word than ``state``'s."""
        target, length = self.next[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        part = self._state(dict(self.next[target]), self.shorter[target], length)
        self.shorter[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.shorter[state]
        return part

    def _extended(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state({}, 0, self.length[state] + 1)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new

    def read(self, words: list[int], at: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Whole phrases (start, template) and longest runs (end, template, end there, length) in words from ``at`` on."""
        whole, runs = [], []
        state = length = 0
        for here, word in enumerate([*words, None], at):
            before, reached = state, length
            while state and word not in self.next[state]:
                state = self.shorter[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length <= reached and reached >= _LONG:  # the run before could not go on
                runs += [(here, t, end, reached) for t, end in self.ends[before] if t >= self.phrases]
            whole += [(here + 1 - self.sizes[t], t) for t in self.whole[state] if self.sizes[t] <= length]
        return whole, runs


def _spans(runs: list[tuple[int, int, int, int]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """Chain runs of each template into spans: start, end, template and the share of it that is covered."""
    chains: dict[int, list[tuple[int, int, int, int]]] = {}
    for end, template, inner, length in sorted(runs):
        ended = chains.setdefault(template, [])
        covered, start = length, end - length
        for last, last_inner, last_covered, first in reversed(ended):
            if last < end - length - _GAP:
                break
            added = min(length, end - last, inner - last_inner)
            if added > 0 and inner - length - last_inner <= _GAP and last_covered + added > covered:
                covered, start = last_covered + added, first
        ended.append((end, inner, covered, start))
    spans = []
    for template, ended in chains.items():
        best: list[tuple[int, int, int, float]] = []
        for end, _, covered, start in ended:
            span = (start, end, template, covered / sizes[template])
            if best and start < best[-1][1]:
                if span[3] > best[-1][3]:
                    best[-1] = span
            else:
                best.append(span)
        spans += best
    return sorted(spans)


@lru_cache(maxsize=4)
def templates(phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> Templates:
    """One automaton for each set of templates and Python worker."""
    return Templates(phrases, notices)


_PHRASE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_NOTICE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])


def _scanned(
    batches: Iterator[pa.RecordBatch], phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]
) -> Iterator[pa.RecordBatch]:
    known = templates(phrases, notices)
    for whole in batches:
        for batch in slices(whole, "__text"):
            words = words_of(batch.column(batch.num_columns - 1), breaks=_BREAKS)
            pairs = _pairs(words.hashes[:-1], words.hashes[1:])
            found = known.pairs[np.searchsorted(known.pairs, pairs) % len(known.pairs)] == pairs
            last = words.bounds[1:-1] - 1  # a text's last word has no next one
            found[last[(last >= 0) & (last < len(found))]] = False
            edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]])))
            rows = [([], []) for _ in range(batch.num_rows)]
            for a, b in edges.reshape(-1, 2).tolist():
                text = int(np.searchsorted(words.bounds, a, "right")) - 1
                in_phrases, in_notices = known.read(words.hashes[a : b + 1].tolist(), a - int(words.bounds[text]))
                rows[text][0].extend(in_phrases)
                rows[text][1].extend(in_notices)
            whole_phrases = [[{"label": known.labels[t], "start": at} for at, t in sorted(row[0])] for row in rows]
            spans = [
                [{"label": known.labels[t], "start": a, "end": b, "share": share} for a, b, t, share in _spans(row[1], known.sizes)]
                for row in rows
            ]
            new = [pa.array(np.diff(words.bounds)), pa.array(whole_phrases, pa.list_(_PHRASE)), pa.array(spans, pa.list_(_NOTICE))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], "n_words", "phrases", "notices"]
            )


def scan_licences(
    documents: DataFrame,
    text_column: str = "text",
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Replace the text column by ``n_words``, the whole ``phrases`` found and the ``notices`` found in part.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
    ``phrases`` lists label and start of every place where a phrase stands word for word.
    ``notices`` lists label, start, end (words from 0, without the end) and share of each span
    that has at least three words in a row of a notice; the share of its words found there is 1
    for an unchanged notice, and callers choose how much is enough. Spans of one notice don't
    overlap. Null and empty texts have no words and empty lists; very long texts are read whole.
    Columns already named like the three new ones are replaced.
    """
    new = ("n_words", "phrases", "notices")
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column and c not in new]
    rows = documents.select(*others, F.col(text_column).alias("__text"))
    phrase = T.StructType().add("label", "string").add("start", "long")
    notice = T.StructType().add("label", "string").add("start", "long").add("end", "long").add("share", "double")
    schema = rows.drop("__text").schema.add("n_words", "long").add("phrases", T.ArrayType(phrase)).add("notices", T.ArrayType(notice))
    return in_small_batches(rows).mapInArrow(partial(_scanned, phrases=tuple(phrases), notices=tuple(notices)), schema)

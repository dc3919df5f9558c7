"""Words of whole texts as 64-bit hashes, computed over Arrow string buffers.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D, with A-Z
lower-cased; all other characters stay as they are. Callers may name other bytes that part
words, or keep the case. Hashing works on the UTF-8 bytes of a whole batch at once, so no
Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes hashed at a time; bounds the memory of the helper arrays.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(same_case: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if not same_case:
        values[65:91] += np.uint64(32)
    return mix((values + np.uint64(1)) * np.uint64(_BASE))


#: Value of each byte, with A-Z lower-cased and as it is.
_VALUES = [_byte_values(same_case) for same_case in (False, True)]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        _tables[:] = [_powers(_BASE, n), _powers(_INVERSE, n)]
    return _tables


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text (one more than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


class Words(NamedTuple):
    """All words of a column of texts in order."""

    hashes: np.ndarray
    #: Where each text's words begin among all words; one more than there are texts.
    bounds: np.ndarray
    #: First byte of each word, and the byte after its last, in the bytes of all texts.
    starts: np.ndarray
    ends: np.ndarray
    #: One column for each asked prefix length in bytes; a shorter word stands for itself.
    prefixes: np.ndarray


def words_of(
    column: pa.Array | pa.ChunkedArray, prefixes: tuple[int, ...] = (), breaks: np.ndarray = _SPACE, same_case: bool = False
) -> Words:
    """Split whole texts into words and hash them, and if asked their first bytes too.

    ``breaks`` tells for each of the 256 bytes whether it parts words; ``same_case`` keeps A-Z apart from a-z.
    """
    values = _VALUES[same_case]
    raw, offsets = utf8(column)
    hashes, starts, ends, heads = [], [], [], []
    begin = 0
    while begin < len(raw):
        end = min(len(raw), begin + CHUNK_BYTES)
        if end < len(raw):  # cut at white space or at the end of a text, never inside a word
            spaces = np.flatnonzero(breaks[raw[begin:end]])
            last_text = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            cut = max(begin + int(spaces[-1]) + 1 if len(spaces) else 0, last_text)
            if cut <= begin:  # one very long word: take it whole
                following = np.flatnonzero(breaks[raw[end:]])
                cut = min(
                    end + int(following[0]) if len(following) else len(raw),
                    int(offsets[np.searchsorted(offsets, end, "left")]),
                )
            end = max(cut, begin + 1)
        part = raw[begin:end]
        solid = ~breaks[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        inner = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        inner = inner[(inner > 0) & (inner < len(part))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        power, inverse = _power_tables(max(len(part), CHUNK_BYTES))
        total = np.cumsum(values[part] * power[: len(part)], dtype=np.uint64)
        before = np.where(a > 0, total[a - 1], np.uint64(0)) if len(a) else total[:0]
        hashes.append(mix((total[b] - before) * inverse[a]))
        if prefixes:
            cuts = [mix((total[np.minimum(b, a + n - 1)] - before) * inverse[a]) for n in prefixes]
            heads.append(np.stack(cuts, axis=1))
        starts.append(a + begin)
        ends.append(b + begin + 1)
        begin = end
    first = np.concatenate([np.zeros(0, np.int64), *starts])
    return Words(
        np.concatenate([np.zeros(0, np.uint64), *hashes]),
        np.searchsorted(first, offsets, "left"),
        first,
        np.concatenate([np.zeros(0, np.int64), *ends]),
        np.concatenate([np.zeros((0, len(prefixes)), np.uint64), *heads]),
    )


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and where each text's words start and end."""
    return words_of(column)[:2]


_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's bounds among them.

    A text with fewer words (but at least one) has its whole sequence as its only shingle.
    """
    counts = np.diff(bounds)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(windows)])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], windows)
    present = np.repeat(np.minimum(counts, size), windows)
    value = present.astype(np.uint64)
    for k in range(size):
        inside = present > k
        value = value + np.where(inside, words[np.where(inside, at + k, 0)] * _STEPS[k], np.uint64(0))
    return mix(value), out


def distinct_sets(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, with new bounds."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)])


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose texts hold about ``limit`` bytes at most.

    A single longer text forms a run of its own.
    """
    if not batch.num_rows:
        return
    ends = utf8(batch.column(batch.schema.get_field_index(column)))[1][1:]
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


_BATCH_SETTING, _DEFAULT_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def in_small_batches(rows: DataFrame) -> DataFrame:
    """Hand texts to Python in batches of 8 MB, or as large as the session says if it doesn't keep the default."""
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_SETTING) == _DEFAULT_BYTES:
        conf.set(_BATCH_SETTING, "8m")
    return rows

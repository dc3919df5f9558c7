"""SentencePiece BPE encoding by last-token tables, and decoding.

The usual encoder merges neighbouring pieces, best score first. The same result follows from
one scan: a sequence of pieces is the encoding of its text exactly if each two neighbours are
the encoding of theirs, because a merge across a border would already happen between those two
alone. So every prefix of a text has one last piece. An automaton lists the pieces that end at
each position; the last piece is the one compatible with the last piece of the prefix before
it. Going backwards from the end of the text then gives the ids.

Pieces never hold white space after other characters, nor characters such as line ends, so a
text falls into segments that can be encoded alone; frequent segments are kept in memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ticketlens.llm.words import in_small_batches

SPACE = "▁"
#: Characters that often follow a word.
MARKS = ".,;:!?)\"$#*%"
#: Segments, and pairs of pieces, remembered by each Python worker; as many of the ones before are kept.
REMEMBERED = 150_000


class Remembered(dict):
    """Results of a function by its argument. When full, results not used since it was last full go."""

    def __init__(self, function: Callable, kept: Callable = lambda argument: True):
        self.function, self.kept = function, kept
        self.before: dict = {}

    def __missing__(self, argument):
        result = self.before.get(argument)
        if result is None:
            result = self.function(argument)
            if not self.kept(argument):
                return result
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[argument] = result
        return result


class PieceEncoder:
    """Encodes as the library does with the same BPE model, without sampling or extra ids."""

    def __init__(self, model_file: str):
        self.library = library(model_file)
        model = self.library
        if model.normalize(" aÅ  ﬁ\t ") != f"{SPACE}{SPACE}aÅ{SPACE}{SPACE}ﬁ\t{SPACE}":
            raise ValueError("only models that leave texts as they are and add a leading space are supported")
        ids = range(model.get_piece_size())
        if any(model.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces are not supported")
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.texts = {i: model.id_to_piece(i) for i in ids if i not in special}
        self.size = len(ids)
        self.scores = {piece: model.get_score(i) for i, piece in self.texts.items()}
        self.automaton = ahocorasick.Automaton()
        self.characters = {piece: i for i, piece in self.texts.items() if len(piece) == 1}
        for i, piece in self.texts.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            self.segment = re.compile(r"[\s\S]+")
        else:
            joined = {c for piece in self.scores if len(piece) > 1 for c in piece}
            alone = "".join(re.escape(c) for c in "\n\t\r|0123456789" if c not in joined)
            # Marks stand apart from the word before them, but for the few characters that join one.
            joining = {a for piece in self.scores for a, b in zip(piece, piece[1:]) if b in MARKS and re.match(r"\w", a)}
            not_joining = f"(?<![{''.join(map(re.escape, sorted(joining)))}])" * bool(joining)
            rest = f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"
            parts = [f"[{alone}]"] * bool(alone) + [f"{SPACE}*\\w+{not_joining}(?=[{re.escape(MARKS)}])", rest]
            self.segment = re.compile("|".join(parts))
        self.known = Remembered(self.encode_segment, lambda segment: len(segment) <= 64)
        self.compatible = Remembered(self.test)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging neighbours, best score first, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def text_of(self, piece: int) -> str:
        """The text of a piece; ids beyond the vocabulary stand for characters outside it."""
        return self.texts[piece] if piece < self.size else chr(piece - self.size)

    def test(self, pair: int) -> bool:
        """Whether a piece can stand right after another (-1 at the start) in an encoding.

        ``pair`` is the first one's id times the size of the vocabulary, plus the second one's.
        """
        parts = [self.text_of(p) for p in divmod(pair, self.size) if p >= 0]
        return self.merged("".join(parts)) == parts

    def encode_segment(self, text: str) -> tuple[int, ...]:
        # Where no longer piece fits, a prefix's last piece is its last character, maybe one outside the vocabulary.
        size, compatible, characters, done = self.size, self.compatible, self.characters, -1
        last = [-1] + [characters[c] if c in characters else size + ord(c) for c in text]
        for end, (piece, length) in self.automaton.iter(text):  # longest first at each end
            if end != done:
                if compatible[last[end + 1 - length] * size + piece]:
                    last[end + 1] = piece
                    done = end
        ids: list[int] = []
        end = len(text)
        while end:
            piece = last[end]
            if piece < size:
                ids.append(piece)
                end -= len(self.texts[piece])
            else:
                end -= 1
                ids.extend(self.bytes[b] for b in reversed(text[end].encode()))
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        segments = self.segment.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.known.__getitem__, segments)))


@lru_cache(maxsize=2)
def library(model_file: str) -> SentencePieceProcessor:
    """The library's own model, all that decoding needs."""
    return SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for each model and Python worker."""
    return PieceEncoder(model_file)


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str, add_end: bool) -> Iterator[pa.RecordBatch]:
    model = encoder(model_file)
    end = [model.library.eos_id()] if add_end else []
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            rows = [np.array(model.encode(text.as_py() or "") + end, np.int32) for text in part.column(-1)]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=[*part.schema.names[:-1], "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    model = library(model_file)
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            ids = part.column(part.num_columns - 1)
            lists = np.split(ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0))[:-1])
            texts = [model.decode(row.tolist()) if there else None for row, there in zip(lists, ids.is_valid().to_pylist())]
            columns = [*part.columns, pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "decoded"])


def _model(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    documents: DataFrame, text_column: str = "text", model_file: str | None = None, add_end: bool = True
) -> DataFrame:
    """Replace the text column by ``ids``, an array of the text's piece ids.

    The other columns stay, but for one already named ``ids``, which is replaced. Null and
    empty texts have the end id only. ``model_file`` must be readable on every executor; by
    default it is the 32k-piece model in the folder that TOKENIZER_DIR names.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text_column, "ids")]
    rows = documents.select(*others, F.col(text_column).alias("__text"))
    schema = rows.drop("__text").schema.add("ids", T.ArrayType(T.IntegerType()))
    return in_small_batches(rows).mapInArrow(partial(_encoded, model_file=_model(model_file), add_end=add_end), schema)


def decode_pieces(encoded: DataFrame, ids_column: str = "ids", model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that an array of piece ids stands for; null ids give null.

    Control ids such as the end stand for nothing. A column already named ``decoded`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in encoded.columns if c not in (ids_column, "decoded")]
    rows = encoded.select(*others, ids_column)
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(partial(_decoded, model_file=_model(model_file)), schema)

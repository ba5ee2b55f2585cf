"""SentencePiece vocabularies: encoding, decoding and counting by Viterbi over an Aho-Corasick automaton.

The automaton reports, in one pass over a text, every piece that ends at each character, the longest first. Each
of them may improve the best score of a split up to there; the first of equal scores stays, as in the
tokenizers of this kind. No piece holds a space after another character, so a text is split before each
run of spaces and each part is solved once per task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Scores are whole multiples of 1 / UNIT, so that sums are exact and ties are real ties.
UNIT = 1 << 16
#: Parts of texts that a Python worker remembers, up to twice as many, and the longest it does.
REMEMBERED, REMEMBERED_LENGTH = 100_000, 40

#: Below the score of any split.
_NEVER = -(1 << 62)

_PARTS = re.compile(" ( *[^ ]*)")


class Vocabulary:
    """Pieces with their ids and scores; spaces stand for themselves."""

    def __init__(self, pieces: dict[str, tuple[int, int]], byte_ids: list[int]):
        self.pieces = pieces
        self.byte_ids = byte_ids
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("a piece holds a space after another character")

    @classmethod
    def load(cls, model_file: str, ranked: bool = True) -> Vocabulary:
        """Read a SentencePiece model that has byte pieces and no normalisation but the leading space.

        ``ranked`` models, those of the BPE kind, score pieces by rank; by Zipf's law the piece of rank r has a
        probability in proportion to 1 / (r + 1). The scores of unigram models are used as they are.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids = {}, []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                byte_ids.append(i)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                score = model.get_score(i)
                pieces[model.id_to_piece(i).replace("▁", " ")] = i, round((-math.log(1 - score) if ranked else score) * UNIT)
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no piece for each byte")
        return cls(pieces, byte_ids)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Pieces, and each other character of theirs as an unknown one that scores less than any piece."""
        unknown = min(score for _, score in self.pieces.values()) - 10 * UNIT
        automaton = ahocorasick.Automaton()
        for character in set(chain.from_iterable(self.pieces)):
            automaton.add_word(character, (1, unknown, -1))
        for piece, (i, score) in self.pieces.items():
            automaton.add_word(piece, (len(piece), score, i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def foreign(self) -> re.Pattern:
        """Runs of characters that no piece holds."""
        return re.compile("([^" + re.escape("".join(sorted(set(chain.from_iterable(self.pieces))))) + "]+)")

    @cached_property
    def encoded_parts(self) -> _Remembered:
        return _Remembered(self.encode_part)

    @cached_property
    def counted_parts(self) -> _Remembered:
        return _Remembered(self.count_part)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.encoded_parts.__getitem__, _parts(text)))) if text else []

    @cached_property
    def damaged(self) -> set[str]:
        """Parts met so far whose pieces don't spell them."""
        return set()

    def _checked_part(self, text: str) -> tuple[int, ...]:
        ids = self.encode_part(text)
        if b"".join([self.spelled.get(i, b"") for i in ids]) != text.encode():
            self.damaged.add(text[1:])
        return ids

    @cached_property
    def checked_parts(self) -> _Remembered:
        return _Remembered(self._checked_part)

    def encode_checked(self, text: str) -> tuple[list[int], bool]:
        """Ids, and whether they spell the text: whether its parts make it up and the ids of each spell that part.

        A part is checked when it is solved, so one that occurs often is decoded once.
        """
        parts = _parts(text) if text else []
        ids = list(chain.from_iterable(map(self.checked_parts.__getitem__, parts)))
        return ids, " ".join(parts) == text and (not self.damaged or self.damaged.isdisjoint(parts))

    def count(self, text: str) -> int:
        return sum(map(self.counted_parts.__getitem__, _parts(text))) if text else 0

    def _bytes(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode()]

    def encode_part(self, text: str) -> tuple[int, ...]:
        """Ids of the best split of a text, taken as it stands."""
        ids: list[int] = []
        for k, run in enumerate(self.foreign.split(text)):
            if k % 2:
                ids += self._bytes(run)
            elif run:
                best = [0] + [_NEVER] * len(run)
                last: list[tuple[int, int, int]] = [(0, 0, 0)] * (len(run) + 1)
                for end, piece in self.automaton.iter(run):
                    end += 1
                    score = piece[1] + best[end - piece[0]]
                    if score > best[end]:
                        best[end], last[end] = score, piece
                path, end = [], len(run)
                while end:
                    size, _, i = last[end]
                    path.append([i] if i >= 0 else self._bytes(run[end - 1]))
                    end -= size
                ids += chain.from_iterable(reversed(path))
        return tuple(ids)

    def count_part(self, text: str) -> int:
        """Length of :meth:`encode_part`'s result, without keeping the split."""
        total = 0
        for k, run in enumerate(self.foreign.split(text)):
            if k % 2:
                total += len(run.encode())
            elif run:
                best: list[int | None] = [0] + [None] * len(run)
                count = [0] * (len(run) + 1)
                for end, (size, score, i) in self.automaton.iter(run):
                    start = end + 1 - size
                    score += best[start]
                    if best[end + 1] is None or score > best[end + 1]:
                        best[end + 1] = score
                        count[end + 1] = count[start] + (1 if i >= 0 else len(run[end].encode()))
                total += count[-1]
        return total

    @cached_property
    def spelled(self) -> dict[int, bytes]:
        return {i: piece.encode() for piece, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def decode(self, ids: list[int]) -> str:
        """The text of ids; unknown ids, such as control pieces, are passed over."""
        return b"".join([self.spelled.get(i, b"") for i in ids]).decode(errors="replace")[1:]


class _Remembered(dict):
    """Results by part of a text. When full it keeps those that are asked for again."""

    def __init__(self, solve: Callable):
        self.solve = solve
        self.older: dict = {}

    def __missing__(self, part: str):
        result = self.older.get(part)
        if result is None:
            result = self.solve(" " + part)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[part] = result
        return result


def _parts(text: str) -> list[str]:
    """The parts of a text, each without the space that it starts with; the first one's is added in encoding."""
    return _PARTS.findall(" " + text) if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Piece ids of each whole text; null for a null text, none for an empty one."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([None if t is None else np.array(shared.value.encode(t), np.int32) for t in batch], dtype=object)

    return encoded(text)


def encode_checked(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """``piece_ids`` as :func:`encode` gives them, and ``lossless``: whether decoding them gives the text back.

    Both run in one Python worker, which saves a copy of the vocabulary and of the ids in each task.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("piece_ids array<int>, lossless boolean")
    def checked(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            ids, lossless = [], []
            for t in batch:
                own, same = (None, True) if t is None else shared.value.encode_checked(t)
                lossless.append(same)
                ids.append(own if own is None else np.array(own, np.int32))
            yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "lossless": lossless})

    return checked(text)


def decode(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The texts that :func:`encode` was given."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if i is None else shared.value.decode(i.tolist()) for i in batch], dtype=object)

    return decoded(ids)


def count(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Number of pieces of each whole text; 0 for one that is null or empty."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.count(t or "") for t in batch], dtype="int64")

    return counted(text)

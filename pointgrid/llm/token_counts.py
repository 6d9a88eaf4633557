"""Counting a unigram tokenizer's pieces without building them.

For each word, an Aho-Corasick automaton lists all vocabulary pieces in it; dynamic programming
carries, for each end, the best score so far and the number of pieces on that path. Of equal
scores the longest last piece wins. A character that no single piece covers is unknown, at a
penalty below the least score; unknown characters in a row count as one piece.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pointgrid.llm.rows import WORD

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker keeps.
KEPT_WORDS = 1 << 19


def ranked_vocabulary(model: bytes) -> dict[str, float]:
    """The text pieces of a SentencePiece file with log probabilities by Zipf's law.

    The pieces of such a file stand in order of their frequency; control, unknown and byte
    pieces are left out.
    """
    m = SentencePieceProcessor(model_proto=model)
    pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())
              if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
    return {p: -math.log(rank) for rank, p in enumerate(dict.fromkeys(pieces), 2)}


class PieceCounter:
    """Counts pieces word by word; a word is preceded by the space mark, as in SentencePiece."""

    def __init__(self, vocabulary: dict[str, float]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            if SPACE_MARK not in piece[1:]:  # no word has it inside
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.word = lru_cache(KEPT_WORDS)(self._word)

    def _word(self, word: str) -> int:
        word = SPACE_MARK + word
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for end, piece in self.pieces.iter(word) if len(self.pieces) else ():
            ending[end + 1].append(piece)
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best, start, known = -math.inf, end - 1, False
            for length, s in sorted(ending[end], reverse=True):
                if s + score[end - length] > best:
                    best, start, known = s + score[end - length], end - length, True
            if not any(length == 1 for length, _ in ending[end]) and self.unknown + score[end - 1] > best:
                best, start, known = self.unknown + score[end - 1], end - 1, False
            score[end], unknown[end] = best, not known
            count[end] = count[start] + (known or not unknown[start])
        return count[n]

    def text(self, words: list[str]) -> int:
        return sum(map(self.word, words))


@lru_cache(maxsize=1)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(ranked_vocabulary(model))


def count_pieces(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The number of pieces of each whole text as a long; 0 for null, empty and blank texts."""
    import re

    model_, words = spark.sparkContext.broadcast(model), re.compile(WORD)

    def count(texts: pd.Series) -> pd.Series:
        c = counter(model_.value)
        return pd.Series([0 if t is None else c.text(words.findall(t)) for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(text)

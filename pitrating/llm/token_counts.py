"""Count the tokens of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every piece of the vocabulary that occurs in a
text. Dynamic programming keeps, for each position, the best score of a way to
get there and its number of pieces. Of equal scores the one whose last piece
starts earlier wins, as in the common unigram tokenizers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import text_or_empty

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers; beyond that it starts anew.
REMEMBERED = 400_000


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """Ordinary pieces and scores of a SentencePiece model that falls back to bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    numbers = range(model.get_piece_size())
    if sum(model.is_byte(i) for i in numbers) != 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in numbers if not special(i))


class PieceCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Where no piece runs on from a letter into a space, words can be solved one by one.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = re.compile(r"(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, int] = {}

    def solve(self, text: str) -> int:
        """Pieces of ``text``; a character that no piece covers counts as its UTF-8 bytes."""
        scores, counts, at = [0.0] * (len(text) + 1), [0] * (len(text) + 1), 0
        best, count = None, 0

        def close(end: int) -> None:
            # The unknown character starts last of all, so it must be better, not equal.
            nonlocal best, count
            if not single and (best is None or scores[end - 1] + self.unknown > best):
                best, count = scores[end - 1] + self.unknown, counts[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
            scores[end], counts[end] = best, count
            best = None

        single = False
        # Matches come by their end and then from the longest to the shortest.
        for last, (length, score) in self.automaton.iter(text):
            while at < last:
                at += 1
                close(at)
                single = False
            start = last + 1 - length
            if best is None or scores[start] + score > best:
                best, count = scores[start] + score, counts[start] + 1
            single = single or length == 1
        while at < len(text):
            at += 1
            close(at)
            single = False
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text, which is led by a space unless it is empty."""
        if not text:
            return 0
        known, total = self.known, 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            tokens = known.get(word)
            if tokens is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                tokens = self.solve(word)
                if len(word) < 100:
                    known[word] = tokens
            total += tokens
        return total


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """doc_id and ``tokens`` of every row of ``docs``. A null or empty text has none."""

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(pieces)
        for batch in batches:
            yield pd.Series([counter.count(text) for text in batch], dtype="int64")

    return docs.select("doc_id", F.pandas_udf(counted, "bigint")(text_or_empty()).alias("tokens"))

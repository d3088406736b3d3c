"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word. Dynamic programming over the
word's positions keeps two numbers for each, the best score of a segmentation and its number of
pieces. Ties go to the longer last piece, as in the ``tokenizers`` library's unigram model: a new
segmentation replaces an earlier one only if it scores higher.

Text is split at ASCII white space, and a word begins with the mark that stands for the blank.
A character outside the vocabulary costs a token for each of its UTF-8 bytes if the vocabulary has
pieces for bytes; if not, a run of such characters is one token.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronodim.llm.texts import map_texts, words_of

BLANK = "▁"
# A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Distinct words whose count is remembered between batches.
MEMORY = 1_000_000


class UnigramCounter:
    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool = False):
        self.byte_fallback = byte_fallback
        self.automaton = ahocorasick.Automaton()
        scores = []
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
                scores.append(score)
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation, with unknown characters as bytes or a run of them as one."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        best, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            found = sorted(ending[end - 1], reverse=True)  # the longest starts first
            if not found or found[-1][0] != 1:
                found.append((1, self.unknown))
                alone = True
            else:
                alone = False
            top = None
            for size, score in found:
                total = best[end - size] + score
                if top is None or total > top:
                    top, start = total, end - size
            lost = alone and start == end - 1
            best[end], unknown[end] = top, lost
            if lost and self.byte_fallback:
                count[end] = count[start] + len(word[start].encode())
            else:
                count[end] = count[start] + (0 if lost and unknown[start] else 1)
        return count[n]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        words = words_of(texts)
        runs, which = words.distinct()
        if len(self.known) > MEMORY:
            self.known = {}
        for run in runs:
            if run not in self.known:
                self.known[run] = self.count_word(BLANK + run.decode())
        sizes = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        sums = np.concatenate([[0], np.cumsum(sizes[which])])
        return np.diff(sums[words.first])


@functools.lru_cache(2)
def _counter(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> UnigramCounter:
    return UnigramCounter(pieces, byte_fallback)


def read_pieces(path: str) -> tuple[tuple[tuple[str, float], ...], bool]:
    """Normal pieces and scores of a sentencepiece model file, and whether it has all 256 bytes too."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in range(len(model))
                   if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return pieces, sum(map(model.is_byte, range(len(model)))) == 256


def token_counts(docs: DataFrame, pieces: tuple[tuple[str, float], ...], byte_fallback: bool = False) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``; NULL and blank texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return map_texts(docs, lambda texts: {"n_tokens": _counter(shared.value, byte_fallback).count_texts(texts)},
                     "n_tokens long")

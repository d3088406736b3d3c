"""Byte-pair encoding by a trie of the distinct words, and decoding.

Whatever the merges do later, the last token of a prefix's encoding depends on the prefix alone.
So each trie node holds one state, the last token of the text up to it, found from the states
above it. Words that share a prefix share its states, and a word's encoding is read by walking
the last tokens back to its start.

The vocabulary is a ``tokenizers`` JSON file of lower-casing BPE with a word-end suffix. The
result equals that library's ``encode(text, add_special_tokens=False)`` without truncation and
padding, and its ``decode(ids, skip_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from chronodim.llm.texts import map_texts, words_of

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Bytes of encoded runs remembered between batches, and what a run takes besides its text and tokens.
MEMORY = 100_000_000
MEMORY_PER_RUN = 300
# Bytes of text encoded at a time: its new words are held in one trie.
SLICE_BYTES = 1_000_000
# Longer words are walked alone: they share no useful prefix, and a trie of them would be deep.
TRIE_DEPTH = 100


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TrieBpe:
    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.longest = max(map(len, self.ids))
        self.symbols = dict(enumerate(byte_symbols()))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: By pair of tokens, when they merge; by token, when it is made and of what.
        self.merged_at: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right = self.ids[a], self.ids[b]
            self.merged_at[left, right] = rank
            self.made[self.ids[a + b]] = (rank, left, right)
        self.adjacent = functools.lru_cache(1 << 18)(self._adjacent)
        self._forget()

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens stay side by side when their joined text is encoded.

        Undo the merges that made them, latest first. At each step the two symbols at the border
        existed until the undone merge; had they merged before it, the border would be gone.
        """
        until = float("inf")
        while True:
            if self.merged_at.get((left, right), until) < until:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                until, left = left_made[0], left_made[2]
            else:  # of equal merges, the one further left comes first
                until, right = right_made[0] + 0.5, right_made[1]

    def _extend(self, text: str, last: list[int], start_of: list[int], suffix: str = "") -> None:
        """Append the state of ``text`` to those of its prefixes: last token and its start.

        Exactly one token fits, so the likeliest are tried first: the last token grown by the new
        symbol, then the symbols after it, then longer ones.
        """
        size, ids = len(last), self.ids
        before = start_of[-1]
        for start in (before, *range(size - 1, before, -1), *range(before - 1, max(-1, size - self.longest - 1), -1)):
            token = ids.get(text[start:size] + suffix)
            if token is not None and (start == 0 or self.adjacent(last[start], token)):
                last.append(token)
                start_of.append(start)
                return
        raise ValueError(f"no token ends {text[:size]!r}")

    @staticmethod
    def _walk_back(last: list[int], start_of: list[int]) -> bytes:
        tokens, at = array("I"), len(last) - 1
        while at:
            tokens.append(last[at])
            at = start_of[at]
        tokens.reverse()
        return tokens.tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, written in byte symbols; ids as 32-bit integers."""
        found: dict[str, bytes] = {}
        trie: dict[str, dict | None] = {}
        for word in words:
            if len(word) > TRIE_DEPTH:
                last, start_of = [-1], [0]
                while len(last) < len(word):
                    self._extend(word, last, start_of)
                self._extend(word, last, start_of, self.end)
                found[word] = self._walk_back(last, start_of)
                continue
            node = trie
            for symbol in word[:-1]:
                node = node.setdefault(symbol, {})
            node[word[-1] + self.end] = None

        last, start_of, stack = [-1], [0], [("", trie)]
        while stack:
            prefix, node = stack.pop()
            if prefix:
                del last[len(prefix):], start_of[len(prefix):]
                self._extend(prefix, last, start_of)
            for symbol, below in node.items():
                if below is not None:
                    stack.append((prefix + symbol, below))
                    continue
                word = prefix + symbol[0]
                self._extend(word, last, start_of, self.end)
                found[word] = self._walk_back(last, start_of)
                last.pop(), start_of.pop()
        return found

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))

    def _words(self, run: bytes) -> list[str]:
        """Words of a run without white space; special tokens come with a blank before them."""
        text = run.decode()
        if run.isalpha():  # ASCII letters only
            return [text.lower()]
        out: list[str] = []
        for i, part in enumerate(self.split_special.split(text)):
            if i % 2:
                out.append(" " + part)
            else:
                part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                out += [w if w.isascii() and w.isprintable()
                        else w.encode().decode("latin-1").translate(self.symbols)
                        for w in WORDS.findall(part)]
        return out

    def _learn(self, runs: list[bytes]) -> None:
        """Encode runs of text; words not yet remembered go through one trie."""
        words = [self._words(run) for run in runs]
        self.by_word.update(self.encode_words({w for ws in words for w in ws}.difference(self.by_word)))
        for run, parts in zip(runs, words):
            # Most runs are one word and share its ids.
            ids = self.by_word[parts[0]] if len(parts) == 1 else b"".join(map(self.by_word.__getitem__, parts))
            self.by_run[run] = ids
            self.held += 2 * (len(run) + len(ids)) + MEMORY_PER_RUN

    def _tokens_of(self, runs: list[bytes]) -> list[bytes]:
        """Token ids of distinct runs without white space."""
        self._learn([run for run in runs if run not in self.by_run])
        tokens = [self.by_run[run] for run in runs]
        if self.held > MEMORY:
            self._forget()
        return tokens

    def _forget(self) -> None:
        self.held = 0
        self.by_run: dict[bytes, bytes] = {}
        self.by_word: dict[str, bytes] = {" " + t: array("I", [i]).tobytes() for t, i in self.special.items()}

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. Every distinct run without white space is encoded once."""
        words = words_of(texts)
        runs, which = words.distinct()
        tokens = self._tokens_of(runs)
        flat = np.frombuffer(b"".join(tokens), np.uint32)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        begin = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        ids = flat[np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], sizes[which])]
        return np.split(ids, ends[words.first[1:-1]])


@functools.lru_cache(2)
def tokenizer(spec: str) -> TrieBpe:
    return TrieBpe(json.loads(spec))


def _shared_tokenizer(spark: SparkSession, path: str):
    """The file's content, sent once to each executor: the file need only exist on the driver."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def bpe_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``.

    Ids are hashed as little-endian unsigned 32-bit integers. NULL and blank texts have no tokens.
    """
    shared = _shared_tokenizer(docs.sparkSession, path)

    def work(texts: pa.Array) -> dict[str, object]:
        bpe = tokenizer(shared.value)
        ids = bpe.encode_texts(texts)
        decoded = (bpe.decode(i.tolist()) for i in ids)
        return {"n_tokens": list(map(len, ids)),
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(d.encode()).hexdigest() for d in decoded]}

    return map_texts(docs, work, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     most=SLICE_BYTES)


def encoded_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, source, token_ids, n_tokens`` for every row of ``docs``: the training input."""
    shared = _shared_tokenizer(docs.sparkSession, path)

    def work(texts: pa.Array) -> dict[str, object]:
        ids = tokenizer(shared.value).encode_texts(texts)
        return {"token_ids": ids, "n_tokens": list(map(len, ids))}

    return map_texts(docs, work, "token_ids array<int>, n_tokens long", keep=("doc_id", "source"),
                     most=SLICE_BYTES)

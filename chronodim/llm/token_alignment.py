"""How the tokens of two tokenizers correspond, by inverted bitmaps of token pairs.

Both tokenizers cover the same bytes. Two tokens are linked where their byte ranges overlap, and the
places where tokens of both end cut a text into groups. Which pairs are linked often, corpus-wide, is
kept as an inverted index: for each block of documents and each pair of token ids, compressed bitmaps
of the documents that link it. The first bitmap tells which do at all; further ones are the binary
digits of how many more links each has (multiplicity planes). Their set bits count documents and links
for each pair, and the same bitmaps, read as postings, return each pair's count to its documents.

A bitmap is the list of its 16-bit document numbers, or plain bits where those are shorter.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chronodim.llm.storage import stored
from chronodim.llm.texts import text_slices
from chronodim.llm.trie_bpe import byte_symbols

# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder runs out of stack on longer white space; such texts go to the other library.
LONG_SPACE = re.compile(r"\s{100000}")
# Bytes of text that form a block; one longer text forms its own.
BLOCK_BYTES = 3_000_000


class BytePairs:
    """A byte-level BPE vocabulary in a ``tokenizers`` JSON file whose ids follow the merges."""

    def __init__(self, spec: str):
        import tiktoken

        self.spec = spec
        parsed = json.loads(spec)
        special = {t["content"] for t in parsed["added_tokens"]}
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(value.__getitem__, token)): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    @functools.cached_property
    def thorough(self):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.thorough.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class SentencePieces:
    """A ``sentencepiece`` model that puts a blank before each text by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(map(self.model.id_to_piece, range(len(self.model))))]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text[1:])


class Aligner:
    def __init__(self, byte_level: str, sentence_model: bytes):
        self.sides = (BytePairs(byte_level), SentencePieces(sentence_model))
        self.sizes = [np.array([len(p) for p in side.pieces], np.int64) for side in self.sides]
        self.ids = max(map(len, self.sizes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of both sides; none for an empty text or one that either side changes."""
        whole = f" {text}"
        ids = [side.encode(whole) for side in self.sides] if text else [[], []]
        raw = whole.encode()
        if not all(b"".join(map(side.pieces.__getitem__, i)) == raw for side, i in zip(self.sides, ids)):
            ids = [[], []]
        return np.array(ids[0], np.int32), np.array(ids[1], np.int32)

    def align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> tuple[dict[str, object], np.ndarray]:
        """Counts and groups of each text, and ``a, b, text number`` of every link."""
        ids = [np.concatenate([e[k] for e in encoded]) for k in (0, 1)]
        counts = [np.array([len(e[k]) for e in encoded]) for k in (0, 1)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        total = int(ends[0][-1]) if len(ends[0]) else 0
        # By byte: how many tokens of each side have ended there; texts follow each other.
        ended = np.zeros((2, total + 1), np.int32)
        for k in (0, 1):
            ended[k, ends[k]] = 1
        both = np.flatnonzero(ended[0] & ended[1])
        cuts = np.flatnonzero(ended[0] | ended[1])
        groups = np.cumsum(ended[0] & ended[1], dtype=np.int32)
        np.cumsum(ended, 1, out=ended)
        text_end = np.concatenate([[0], ended_bytes(ends[0], counts[0])])
        text_of = np.searchsorted(text_end, cuts) - 1
        links = np.stack([ids[0][ended[0, cuts - 1]], ids[1][ended[1, cuts - 1]], text_of])

        # Each group lists its tokens of the first side, then those of the second.
        group = [groups[e - 1] for e in ends]
        seen = [np.concatenate([[0], ended[k, both]]) for k in (0, 1)]
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int32)
        for k, place in ((0, seen[1][group[0]]), (1, seen[0][1:][group[1]])):
            last = groups[ends[k]] > group[k]
            order[np.arange(len(ids[k])) + place] = ids[k] + np.where(last, k + 1, 0) * self.ids
        stops = np.cumsum(counts[0] + counts[1]).tolist()
        return {
            "n_a": counts[0], "n_b": counts[1],
            "n_groups": np.diff(np.searchsorted(both, text_end, side="right")),
            "n_links": np.bincount(text_of, minlength=len(encoded)),
            "groups_sha256": [self._digest(order[a:b]) if b > a else "" for a, b in zip([0, *stops], stops)],
        }, links

    def _digest(self, order: np.ndarray) -> str:
        written = "".join(map(self.written.__getitem__, order.tolist()))
        return sha256(written[:-1].encode()).hexdigest()


def ended_bytes(ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The byte at which each text ends, from the ends of its tokens."""
    return np.concatenate([[0], ends])[np.cumsum(counts)]


@functools.lru_cache(1)
def _aligner(byte_level: str, sentence_model: bytes) -> Aligner:
    return Aligner(byte_level, sentence_model)


def _binaries(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow array of byte strings that lie one after another in ``rows``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def bitmaps(links: np.ndarray, texts: int) -> Iterator[dict[str, object]]:
    """Planes of every pair in ``links``: ``plane, a, b, docs`` (bits set) and ``bits``, column by column."""
    pair, text = links[0].astype(np.int64) << 32 | links[1], links[2]
    order = np.lexsort([text, pair])
    pair, text = pair[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])]))
    more = np.diff(np.concatenate([first, [len(pair)]])) - 1
    pair, text = pair[first], text[first]
    for plane in range(1 + int(more.max()).bit_length()):
        chosen = np.flatnonzero(more >> (plane - 1) & 1) if plane else np.arange(len(pair))
        if not len(chosen):
            continue
        own, numbers = pair[chosen], text[chosen]
        start = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        docs = np.diff(np.concatenate([start, [len(own)]]))
        packed = 2 * docs > -(-texts // 8)
        row = np.repeat(np.arange(len(start)), docs)
        dense = np.zeros((int(packed.sum()), texts), bool)
        dense[(np.cumsum(packed) - 1)[row[packed[row]]], numbers[packed[row]]] = True
        dense = np.packbits(dense, 1)
        for kind, data, sizes in ((~packed, numbers[~packed[row]].astype(np.uint16), 2 * docs[~packed]),
                                  (packed, dense, np.full(len(dense), dense.shape[1]))):
            if kind.any():
                yield {"plane": np.full(int(kind.sum()), plane), "a": own[start[kind]] >> 32,
                       "b": own[start[kind]] & 0xFFFFFFFF, "docs": docs[kind], "bits": _binaries(data, sizes)}


def postings_of(docs: np.ndarray, bits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and document number of every bit set; ``docs`` tells how many each bitmap has."""
    sizes = np.array([len(b) for b in bits.to_pylist()])
    packed = sizes < 2 * docs
    plain = bits.filter(pa.array(~packed)).to_pylist()
    rows, numbers = [np.repeat(np.flatnonzero(~packed), docs[~packed])], [np.frombuffer(b"".join(plain), np.uint16)]
    for i in np.flatnonzero(packed):
        found = np.flatnonzero(np.unpackbits(np.frombuffer(bits[int(i)].as_py(), np.uint8)))
        rows.append(np.full(len(found), i))
        numbers.append(found)
    return np.concatenate(rows), np.concatenate(numbers)


PER_TEXT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
PER_PAIR = "plane int, a long, b long, docs long, bits binary"


def aligned_blocks(docs: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    """A row for each document, and one for each plane of each pair that its block links.

    ``block, number`` tell the document within its block; ``plane`` is NULL in rows of documents.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as a, open(sentence_model, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id {id_type}, number int, {PER_TEXT}, {PER_PAIR}"
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def batch(size: int, columns: dict[str, object]) -> pa.RecordBatch:
        filled = [columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in arrow]
        return pa.RecordBatch.from_arrays(
            [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(filled, arrow)],
            schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for rows in batches:
            for start, stop in text_slices(rows.column(1), BLOCK_BYTES):
                size = stop - start
                texts = rows.column(1).slice(start, size)
                per_text, links = aligner.align([aligner.encode(t.as_py()) for t in texts])
                yield batch(size, per_text | {"block": np.full(size, block), "number": np.arange(size),
                                              "doc_id": rows.column(0).slice(start, size)})
                if links.size:
                    for part in bitmaps(links, size):
                        yield batch(len(part["a"]), part | {"block": np.full(len(part["a"]), block)})
                block += 1

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_links`` for every pair of token ids that is linked anywhere."""
    return (blocks.where(F.col("plane").isNotNull()).groupBy("a", "b")
            .agg(F.sum(F.when(F.col("plane") == 0, F.col("docs"))).alias("n_docs"),
                 F.sum(F.col("docs") * _weight()).alias("n_links")))


def _weight():
    """Links that a bit of a plane stands for: the first two planes hold ones, the next twos, fours ..."""
    return F.expr("shiftleft(1L, greatest(plane - 1, 0))")


def _returned(table: pa.Table) -> pa.Table:
    """For one block, what its pairs' counts add up to in each document."""
    table = table.combine_chunks()
    column = {name: table[name].to_numpy() for name in ("docs", "weight", "count", "best")}
    row, number = postings_of(column["docs"], table["bits"].chunk(0))
    totals = np.zeros((2, int(number.max()) + 1), np.int64)
    np.add.at(totals[0], number, (column["weight"] * column["best"])[row])
    np.add.at(totals[1], number, (column["weight"] * column["count"])[row])
    numbers = np.flatnonzero(totals[1])
    return pa.table({"block": pa.array(np.full(len(numbers), table["block"][0].as_py())),
                     "number": pa.array(numbers, pa.int32()),
                     "n_best": totals[0][numbers], "count_sum": totals[1][numbers]})


def token_alignment(docs: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    """Alignment of both tokenizers for every row of ``docs``, with corpus-wide counts of its links.

    ``n_a, n_b, n_groups, n_links``: tokens of either side, groups and links. ``n_best``: links whose
    pair is the commonest of its second token; ``count_sum``: the pairs' counts added up over all links.
    ``groups_sha256``: digest of the ids by group, ``a1,a2|b1;a3|b2``. NULL and empty texts, and those
    that a tokenizer does not keep byte by byte, have zeros and an empty digest. Special tokens in a
    text are plain text.
    """
    blocks = stored(aligned_blocks(docs, byte_level, sentence_model), "alignment")
    counts = stored(pair_counts(blocks), "pair-counts")
    top = counts.groupBy("b").agg(F.max("n_links").alias("top"))
    ranked = counts.join(top, "b").select(
        "a", "b", F.col("n_links").alias("count"), (F.col("n_links") == F.col("top")).cast("long").alias("best"))
    back = (blocks.where(F.col("plane").isNotNull())
            .select("block", "a", "b", "docs", "bits", _weight().alias("weight")).join(ranked, ["a", "b"])
            .select("block", "docs", "bits", "weight", "count", "best")
            .groupBy("block").applyInArrow(_returned, "block long, number int, n_best long, count_sum long"))
    zero = F.lit(0).cast("long")
    return (blocks.where(F.col("plane").isNull()).join(back, ["block", "number"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))

"""Apply a Python function to the texts of a table, and find their words as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of text that a function gets at a time; one longer text comes alone.
SLICE_BYTES = 2_000_000


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes, and at least one row."""
    ends = _offsets(texts)[1:]
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else _offsets(texts)[0]) + most
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield start, stop
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], kind, count=texts.offset + len(texts) + 1)
    return raw[texts.offset:].astype(np.int64)


def map_texts(docs: DataFrame, work: Callable[[pa.Array], dict[str, object]], schema: str,
              text: str = "text", keep: tuple[str, ...] = ("doc_id",), most: int = SLICE_BYTES) -> DataFrame:
    """``keep`` columns of every row with the columns that ``work`` makes of its text.

    ``work`` takes an Arrow array of whole texts (NULL arrives as the empty text), at most ``most`` bytes
    or one text at a time, and returns one value per text for each column that ``schema`` adds.
    """
    kept = docs.select(*keep)
    full = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), schema])
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], full).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(len(keep)), most):
                part = batch.slice(start, stop - start)
                made = work(part.column(len(keep)))
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                columns += [pa.array(made[f.name], f.type) for f in list(arrow)[len(keep):]]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    rows = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text"))
    return rows.mapInArrow(run, full)


@dataclass(frozen=True)
class Words:
    """Words of several texts: runs of bytes without a separator."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: Index of each text's first word, and the number of words at the end.
    first: np.ndarray
    #: Running hash sums by byte: word beginnings are hashed from them.
    sums: np.ndarray

    def prefix_hash(self, where: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words at ``where``; whole words if shorter."""
        start = self.start[where]
        return _hash(self.sums, start, np.minimum(start + size, self.end[where]))

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The distinct words, told apart by 64-bit hash, and for each word which one it is."""
        _, where, which = np.unique(self.hash, return_index=True, return_inverse=True)
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.start[where].tolist(), self.end[where].tolist())], which


#: By byte: blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: By byte: everything in ASCII but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 4
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    known = _POWERS.get(base)
    if known is not None and n <= len(known):
        return known[:n]
    steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
    steps[0] = 1
    powers = np.cumprod(steps)
    if n <= SLICE_BYTES + 1:  # those of a longer text are not kept
        _POWERS[base] = powers
    return powers[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums and ranges of them are even."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    back = _powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mixed((sums[end] - sums[start]) * back[start])


def words_of(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """All words of ``texts`` with a polynomial hash each; ``lower`` folds A-Z first."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    border = np.zeros(n + 1, bool)  # a text ends before byte i
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, n), out=sums[1:])
    return Words(data, start, end, _hash(sums, start, end), np.searchsorted(start, offsets), sums)

"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the space again and again: a level projects on one random direction, and every
node cuts near the median of its part of a sample. A vector goes down to one leaf, and spills
into a second one: the leaf across the cut it came closest to.

Trees see a sketch of each vector, one byte for each number. A few trees at a time, the sketches
of a leaf are compared, with room for what rounding can change. Only vectors with a likely partner
are fetched whole, once, and compared by exact cosine. Links are joined into components.

Deeper trees part more pairs, and so do dense regions. Trees are therefore added until, of pairs
made at the threshold itself around vectors of the table, less than a share of ``MISSED`` never
meets. Where ``MOST_TREES`` would not do, the trees get fewer levels and larger leaves instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chronodim.llm.components import connected_components
from chronodim.llm.storage import stored

# The fewest and most trees, and the share of pairs at the threshold that may miss each other in all trees.
TREES = 8
MOST_TREES = 32
MISSED = 0.002
# Trees whose leaves are shuffled at a time.
ROUND = 4
# Vectors that a leaf should hold, and the most that are compared in one task at a time.
LEAF = 400
BLOCK = 4000
# Distinct vectors from which the cuts are chosen.
SAMPLE = 20_000
# Further ones, around which pairs are made to test the trees.
PROBES = 4_000
# A part whose vectors are this alike is not cut: they are each other's duplicates.
TIGHT = 0.8


def sketches(vectors: np.ndarray) -> np.ndarray:
    """Each vector scaled to a largest number of 127 and rounded; a sketch is its own sketch."""
    rows = vectors.astype(np.float64)
    return np.rint(rows * (127 / np.abs(rows).max(1, keepdims=True))).astype(np.int8)


@dataclass(frozen=True)
class Forest:
    directions: np.ndarray  # tree x level x dimension, whole numbers
    cuts: np.ndarray  # tree x node; children of node i are 2i + 1 and 2i + 2

    def leaves(self, vectors: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """The two leaves of each vector in trees ``first`` to ``last``: vector x tree x 2.

        Leaves are numbered over all trees. Sketches and directions are whole numbers, so every
        task finds the same leaves for a vector.
        """
        _, levels, size = self.directions.shape
        trees = range(len(self.cuts))[first:last]
        found = np.zeros((len(vectors), len(trees), 2), np.int64)
        whole = sketches(vectors).astype(np.float64)
        norms = np.sqrt((whole ** 2).sum(1))[:, None]
        routed = np.zeros((len(vectors), size))
        routed[:, :whole.shape[1]] = whole[:, :size]
        for t in trees:
            heights = routed @ self.directions[t].T / norms
            flip = np.full(len(vectors), -1)
            for side in (0, 1):
                node = np.zeros(len(vectors), np.int64)
                nearest = np.full(len(vectors), np.inf)
                for level in range(levels):
                    gap = heights[:, level] - self.cuts[t, node]
                    right = (gap >= 0) ^ (flip == level)
                    if side == 0:
                        flip = np.where(np.abs(gap) < nearest, level, flip)
                        nearest = np.minimum(nearest, np.abs(gap))
                        right = gap >= 0
                    node = 2 * node + 1 + right
                found[:, t - first, side] = node + t * self.leaves_of_tree
        return found

    @property
    def leaves_of_tree(self) -> int:
        """Numbers set aside for the leaves of one tree."""
        return 2 * self.cuts.shape[1] + 2


def _grow_tree(sample: np.ndarray, levels: int, rng: np.random.Generator) -> Forest:
    """One tree whose nodes cut near the median of their part of ``sample``."""
    directions = np.rint(rng.normal(size=(1, levels, sample.shape[1])) * 1000)
    cuts = np.zeros((1, 2 ** levels - 1))
    node = np.zeros(len(sample), np.int64)
    for level in range(levels if len(sample) else 0):
        heights = sample @ directions[0, level]
        order = np.lexsort((heights, node))
        nodes, first, size = np.unique(node[order], return_index=True, return_counts=True)
        middle = (heights[order[first + (size - 1) // 2]] + heights[order[first + size // 2]]) / 2
        # The mean vector of near-duplicates is about as long as each of them.
        means = np.add.reduceat(sample[order], first) / size[:, None]
        tight = (size > 1) & ((means ** 2).sum(1) >= TIGHT)
        cuts[0, nodes] = np.where(tight, np.inf, middle)
        node = 2 * node + 1 + (heights >= cuts[0, node])
    return Forest(directions, cuts)


def partners(probes: np.ndarray, sample: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """For each probe a vector at cosine ``least``, towards the most similar of ``sample`` beyond that.

    Pairs within a dense region are the ones that cuts part most often.
    """
    made = np.zeros_like(probes)
    for at in range(0, len(probes), 250):
        part = probes[at:at + 250]
        alike = part @ sample.T
        aim = sample[np.where(alike < least, alike, -2).argmax(1)] + rng.normal(size=part.shape) * 1e-3
        aside = aim - (aim * part).sum(1, keepdims=True) * part
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        made[at:at + 250] = least * part + np.sqrt(max(0.0, 1 - least ** 2)) * aside
    return made


def grow_forest(sample: np.ndarray, count: int, least: float, seed: int = 11) -> Forest:
    """Trees for ``count`` vectors like those in ``sample``, with leaves of ``LEAF`` or more.

    There are as many as ``MISSED`` asks for. Part of the sample chooses no cuts and tests them.
    Levels are taken away while ``MOST_TREES`` trees seem too few; a tree without any parts no pair.
    """
    rng = np.random.default_rng(seed)
    tests = np.arange(len(sample)) % ((SAMPLE + PROBES) // PROBES) == 1
    one, sample = sample[tests], sample[~tests]
    two = partners(one, sample, least, np.random.default_rng(seed + 1))
    # The tests are a sample too: a quarter of the share among them leaves room for chance.
    allowed = MISSED / 4 * len(one)
    for levels in range(max(0, int(np.ceil(np.log2(max(1, count) / LEAF)))), -1, -1):
        trees: list[Forest] = []
        apart = np.ones(len(one), bool)
        while len(trees) < TREES or apart.sum() > allowed:
            trees.append(_grow_tree(sample, levels, rng))
            a, b = (trees[-1].leaves(side[apart])[:, 0] for side in (one, two))
            apart[apart] = ~(a[:, :, None] == b[:, None]).any((1, 2))
            # Each further tree parts about the same share of the pairs as those before it.
            hopeless = apart.mean() ** (MOST_TREES / len(trees)) * len(one) > max(allowed, 1) if len(one) else False
            if len(trees) >= MOST_TREES or len(trees) == TREES and hopeless:
                break
        if apart.sum() <= allowed:
            break
    return Forest(*(np.concatenate([getattr(t, k) for t in trees]) for k in ("directions", "cuts")))


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    """The rows in double precision, at length 1."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and sketches of the vectors of one length, from batches of ``id, size, embedding``."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            yield part.column("id").to_numpy(), sketches(_rows(part.column("embedding")))


def _binary(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _sample(vectors: DataFrame) -> np.ndarray:
    """Sketches of a bounded sample, at length 1; of several vector lengths, the longest."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _sketched(batches):
            yield pa.RecordBatch.from_arrays([_binary(rows)], ["sketch"])

    drawn = vectors.sort(F.xxhash64("key_a")).limit(SAMPLE + PROBES).select("id", "size", "embedding")
    found = [bytes(r.sketch) for r in drawn.mapInArrow(sketch, "sketch binary").collect()]
    length = max(map(len, found), default=1)
    rows = np.frombuffer(b"".join(v for v in found if len(v) == length), np.int8).reshape(-1, length)
    return _units(rows) if len(rows) else rows.astype(np.float64)


def _leaf_sizes(vectors: DataFrame, forest: Broadcast) -> DataFrame:
    """``leaf, size, n``: how many vectors of each length a leaf holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _sketched(batches):
            leaves = forest.value.leaves(rows)
            again = leaves[..., 0] == leaves[..., 1]
            leaf, n = np.unique(np.concatenate([leaves[..., 0].ravel(), leaves[..., 1][~again]]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(np.full(len(leaf), rows.shape[1], np.int32)), pa.array(n)],
                ["leaf", "size", "n"])

    return vectors.mapInArrow(count, "leaf long, size int, n long").groupBy("leaf", "size").agg(F.sum("n").alias("n"))


def _routes(vectors: DataFrame, forest: Broadcast, first: int) -> DataFrame:
    """``leaf, size, id, sketch``: a row for each vector and leaf of ``ROUND`` trees from ``first``."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _sketched(batches):
            leaves = forest.value.leaves(rows, first, first + ROUND)
            for t in range(leaves.shape[1]):
                for side in (0, 1):
                    new = np.flatnonzero((leaves[:, t, 0] != leaves[:, t, 1]) | (side == 0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaves[new, t, side]), pa.array(np.full(len(new), rows.shape[1], np.int32)),
                         pa.array(ids[new]), _binary(rows[new])], ["leaf", "size", "id", "sketch"])

    return vectors.mapInArrow(route, "leaf long, size int, id long, sketch binary")


def _tiles(rows: DataFrame, sizes: DataFrame) -> GroupedData:
    """``rows`` by leaf; those of a leaf with more than ``BLOCK`` go block against block."""
    full = stored(sizes.where(F.col("n") > BLOCK)
                  .select("leaf", "size", F.ceil(F.col("n") / BLOCK).alias("blocks")), "full-leaves")
    blocks = F.coalesce("blocks", F.lit(1))
    return (rows.join(full, ["leaf", "size"], "left")
            .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("blocks")
            .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
            .groupBy("leaf", "size", "one", "two"))


def _first_meetings(forest: Forest, rows: np.ndarray, leaf: int, a: np.ndarray, b: np.ndarray) -> tuple:
    """The pairs ``a, b`` of ``rows`` that share no leaf of a lower number than ``leaf``."""
    used, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = places[:len(a)], places[len(a):]
    leaves = forest.leaves(rows[used], 0, leaf // forest.leaves_of_tree + 1)
    for t in range(leaves.shape[1]):
        for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
            met = leaves[one, t, i]
            new = (met != leaves[two, t, j]) | (met >= leaf)
            one, two = one[new], two[new]
    return used[one], used[two]


def _likely(forest: Broadcast, least: float):
    """The vectors of one tile that may link with another one which they met in no earlier leaf."""
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf, across = key[0].as_py(), key[2].as_py() != key[3].as_py()
        ids, block = (table.column(n).to_numpy() for n in ("id", "block"))
        rows = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.int8).reshape(len(ids), -1)
        norms = np.linalg.norm(rows.astype(np.float64), axis=1)
        units = (rows / norms[:, None]).astype(np.float32)
        # Rounding moves a vector by at most this angle; single precision takes the rest.
        off = np.arcsin(np.minimum(1, rows.shape[1] ** 0.5 / 2 / norms))
        bound = np.cos(np.minimum(np.pi, np.arccos(least) + off + off.max())) - 1e-4
        likely = np.zeros(len(ids), bool)
        for at in range(0, len(ids), 250):
            near = units[at:at + 250] @ units.T >= bound[at:at + 250, None]
            np.fill_diagonal(near[:, at:], False)
            if across:  # pairs within a block belong to that block's own tile
                near &= block[at:at + 250, None] != block
            if near.any():
                a, b = np.nonzero(near)
                for side in _first_meetings(forest.value, rows, leaf, a + at, b):
                    likely[side] = True
        some = np.flatnonzero(likely)
        return pa.table({"leaf": np.full(len(some), leaf), "id": ids[some]})

    return compare


def _links(forest: Broadcast, least: float):
    """Links between the vectors of one tile: counts by vector, and links that span components."""
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf, across = key[0].as_py(), key[2].as_py() != key[3].as_py()
        ids, copies, block = (table.column(n).to_numpy() for n in ("id", "copies", "block"))
        rows = _rows(table.column("embedding").combine_chunks())
        units = _units(rows)
        linked = np.zeros((len(ids), len(ids)), bool)
        counts = np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), 250):
            near = units[at:at + 250] @ units.T >= least
            np.fill_diagonal(near[:, at:], False)
            if across:
                near &= block[at:at + 250, None] != block
            linked[at:at + 250] = near
            if near.any():
                a, b = np.nonzero(near)
                a, b = _first_meetings(forest.value, rows, leaf, a + at, b)
                counts += np.bincount(a, copies[b], len(ids)).astype(np.int64)
        some = np.flatnonzero(counts)
        out = [np.stack([ids[some], ids[some], counts[some]])]
        open_rows = linked.any(1)
        for seed in np.flatnonzero(open_rows):
            queue = [seed] if open_rows[seed] else []
            open_rows[seed] = False
            while queue:
                at = queue.pop()
                reached = np.flatnonzero(linked[at] & open_rows)
                open_rows[reached] = False
                queue += reached.tolist()
                out.append(np.stack([np.full(len(reached), ids[at]), ids[reached], 0 * reached]))
        a, b, n = np.concatenate(out, axis=1)
        return pa.table({"a": a, "b": b, "n": n})

    return compare


def vector_links(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Near-duplicates of every row of ``vectors`` (``vec_id``, ``embedding``) by cosine.

    Returns ``vec_id, n_links, component_id, kept``: how many other vectors link directly (cosine
    of at least ``least``, in double precision), the smallest id reachable by links, and whether
    that is the row's own. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    numbers, link with nothing, and neither do rows without an id; vectors of different lengths do
    not link. Equal vectors are compared once and count as each other's links. An id that repeats
    stands for all its vectors.
    """
    value = F.col("embedding")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(value, number) & F.exists(value, lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), value).alias("embedding")).withColumn(
        "double", F.col("embedding").cast("array<double>")).select(
        "vec_id", "embedding", F.when(F.col("embedding").isNotNull(), F.xxhash64("double")).alias("key_a"),
        F.xxhash64(F.lit(1), "double").alias("key_b"))
    distinct = stored(keyed.where("key_a is not null").groupBy("key_a", "key_b")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                           F.first("embedding").alias("embedding"))
                      .withColumn("size", F.size("embedding")), "distinct-vectors")

    grown = grow_forest(_sample(distinct), distinct.count(), least)
    forest = vectors.sparkSession.sparkContext.broadcast(grown)
    routed = distinct.select("id", "size", "embedding")
    sizes = stored(_leaf_sizes(routed, forest), "leaf-sizes")
    likely = [stored(_tiles(_routes(routed, forest, first), sizes)
                     .applyInArrow(_likely(forest, least), "leaf long, id long").distinct(), "likely-links")
              for first in range(0, len(grown.cuts), ROUND)]
    whole = reduce(DataFrame.union, likely).join(distinct.select("id", "copies", "size", "embedding"), "id")
    members = reduce(DataFrame.union, likely).join(distinct.select("id", "size"), "id")
    found = stored(_tiles(whole, members.groupBy("leaf", "size").agg(F.count("*").alias("n")))
                   .applyInArrow(_links(forest, least), "a long, b long, n long"), "vector-links")

    groups = connected_components(found.where("a != b").select("a", "b"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("others"))
    classes = stored(distinct.select("key_a", "key_b", "id", "copies")
                     .join(counts, F.col("id") == F.col("a"), "left")
                     .join(groups, F.col("id") == F.col("node"), "left")
                     .select("key_a", "key_b", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")), "vector-classes")
    component = F.coalesce("component_id", "vec_id")
    return (keyed.select("vec_id", "key_a", "key_b").join(classes, ["key_a", "key_b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))

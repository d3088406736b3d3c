"""Near-duplicate texts: a Jaccard join of word n-gram sets.

Sets are hashed, and equal sets count once. Only sets of like size can be similar, so they meet
in tiles of one size band and one bucket of smallest hashes. Each set enters ``TILES`` tiles, with
so many smallest hashes for each that two sets at the threshold itself miss each other in all of
them with a chance below ``MISSED``.

Sets that share a tile form families. Within one, a bitmap of hashed shingles stands for each
set: every bit that one set has and the other lacks is a shingle they do not share, which bounds
their overlap from above. What passes is decided by intersecting the sorted sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.components import connected_components
from chronodim.llm.storage import stored
from chronodim.llm.texts import Words, map_texts, mixed, words_of

# Sizes in one band differ by this factor at most.
BAND = 1.5
TILES = 32
MISSED = 1e-7
# Sets, and shingles in them, that one block holds; larger families are compared block against block.
BLOCK = 4000
BLOCK_SHINGLES = 4_000_000
# Longest bitmap of a set. Larger sets share bits, which loosens the bound and loses no pair.
MOST_BITS = 1 << 16
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D], np.uint64)


def _band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


BAND_STARTS = _band_starts()


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and where each text begins.

    A text with fewer words than ``width`` has its whole sequence as its only shingle; a text
    without words has none.
    """
    count = np.diff(words.first)
    sizes = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
    end = np.repeat(words.first[1:], sizes)
    hashes = np.zeros(len(at), np.uint64)
    padded = np.append(words.hash, np.uint64(0))
    for i in range(width):
        # Position and word enter together; beyond a short text's end nothing is added.
        step = mixed(padded[np.minimum(at + i, len(words.hash))] + _STEPS[i])
        hashes += np.where(at + i < end, step * _STEPS[-1 - i], np.uint64(0))
    hashes = mixed(hashes)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][sizes > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


def hashes_per_tile(percent: int) -> int:
    """The most smallest hashes a tile can ask for while ``MISSED`` holds at the threshold."""
    agree = 1 - MISSED ** (1 / TILES)
    return max(1, int(np.log(agree) / np.log(min(percent, 99) / 100)))


def _tile_keys(hashes: np.ndarray, first: np.ndarray, per_tile: int) -> np.ndarray:
    """For each non-empty set and tile, a hash of its smallest hashes under that tile's orders."""
    orders = np.random.default_rng(31).integers(1, 1 << 63, (TILES, per_tile)).astype(np.uint64)
    keys = np.zeros((len(first) - 1, TILES), np.uint64)
    for t in range(TILES):
        for i in range(per_tile):
            order = orders[t, i] * np.uint64(2) + np.uint64(1)
            smallest = np.minimum.reduceat(hashes * order, first[:-1])
            keys[:, t] = mixed(keys[:, t] + mixed(smallest + _STEPS[i % 8]))
        keys[:, t] += np.uint64(t)
    return keys


def _fingerprints(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, keys``: set hashes, and tile keys once per set and task."""
    per_tile = hashes_per_tile(percent)
    seen: set[tuple[int, int]] = set()  # each task starts with its own empty copy

    def work(texts: pa.Array) -> dict[str, object]:
        hashes, first = shingle_sets(words_of(texts, lower=True), width)
        sizes = np.diff(first)
        set_a, set_b = _sums(hashes, first), _sums(mixed(hashes), first)
        fresh = np.zeros(len(sizes), bool)
        for i, pair in enumerate(zip(set_a.tolist(), set_b.tolist())):
            if sizes[i] and pair not in seen:
                seen.add(pair)
                fresh[i] = True
        rows = np.flatnonzero(fresh)
        keys = np.zeros((0, TILES), np.uint64)
        if len(rows):
            picked = np.concatenate([hashes[first[i]:first[i + 1]] for i in rows])
            keys = _tile_keys(picked, np.concatenate([[0], np.cumsum(sizes[rows])]), per_tile)
        # A set also enters each higher band that begins with sets small enough to be similar.
        band = np.searchsorted(BAND_STARTS, sizes[rows], "right") - 1
        more = np.searchsorted(BAND_STARTS, 100 * sizes[rows] // percent, "right") - 1 - band
        by_row: list[np.ndarray | None] = [None] * len(sizes)
        by_band = [mixed(keys + ((band + i).astype(np.uint64) * _STEPS[0])[:, None])
                   for i in range(more.max(initial=0) + 1)]
        for i, row in enumerate(rows):
            by_row[row] = np.concatenate([k[i] for k in by_band[:more[i] + 1]]).view(np.int64)
        return {"n_shingles": sizes, "set_a": set_a.view(np.int64), "set_b": set_b.view(np.int64),
                "keys": by_row}

    return map_texts(docs, work, "n_shingles long, set_a long, set_b long, keys array<long>")


def _linked_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of one batch that share a tile key, so that each key leaves it with one set.

    A key that many sets share would otherwise bring all of them to one task. Links have the set
    itself as key, which spreads them.
    """
    for batch in batches:
        keys, sets = (batch.column(i).to_numpy() for i in (0, 1))
        unique, first, place = np.unique(keys, return_index=True, return_inverse=True)
        pairs = np.stack([sets, sets[first][place]])
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        near = pa.array(np.concatenate([np.zeros(len(unique), np.int64), pairs[1]]),
                        mask=np.arange(len(unique) + pairs.shape[1]) < len(unique))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([unique, pairs[0]])), pa.array(np.concatenate([sets[first], pairs[0]])), near],
            ["key", "set_a", "near"])


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: the links among them, and one of every other set to the first with its key."""
    key = leader = None
    for batch in batches:
        known = batch.filter(batch.column("near").is_valid())
        yield pa.RecordBatch.from_arrays([known.column("set_a"), known.column("near")], ["a", "b"])
        batch = batch.filter(batch.column("near").is_null())
        keys, sets = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if keys[0] != key else key))
        if keys[0] == key:
            starts = np.concatenate([[0], starts])
        leaders = sets[starts]
        if keys[0] == key:
            leaders[0] = leader
        linked = np.repeat(leaders, np.diff(starts, append=len(keys)))
        key, leader = keys[-1], linked[-1]
        pairs = np.unique(np.stack([sets, linked])[:, sets != linked], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of sorted arrays without repeats."""
    flat = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    ends = np.cumsum([len(o) for o in others])
    hits = np.concatenate([[0], np.cumsum(one[place] == flat)])
    return np.diff(hits[ends], prepend=0)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar ones of ``sets`` (sorted, no repeats) into their components.

    A set is compared with those that no link has reached yet, so a component of n sets gives
    n - 1 links, and every set without a link has been compared with all others of its size band.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = min(MOST_BITS, -(-2 * int(sizes[-1]) // 64) * 64)
    marks = np.zeros((len(sets), bits), bool) if len(sets) * bits < 1 << 24 else None
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, values in enumerate(sets):
        row = marks[i] if marks is not None else np.zeros(bits, bool)
        row[(values % np.uint64(bits)).astype(np.int64)] = True
        maps[i] = np.packbits(row).view(np.uint64)
    links, open_sets = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):
        queue = [seed] if open_sets[seed] else []
        open_sets[seed] = False
        while queue:
            at = queue.pop()
            low = np.searchsorted(sizes, -(-percent * sizes[at] // 100))
            high = np.searchsorted(sizes, 100 * sizes[at] // percent, "right")
            near = low + np.flatnonzero(open_sets[low:high])
            if not len(near):
                continue
            need = -(-percent * (sizes[near] + sizes[at]) // (100 + percent))
            lacking = np.bitwise_count(maps[at] & ~maps[near]).sum(1, dtype=np.int64)
            extra = np.bitwise_count(~maps[at] & maps[near]).sum(1, dtype=np.int64)
            able = np.minimum(sizes[at] - lacking, sizes[near] - extra) >= need
            near, need = near[able], need[able]
            if len(near):
                near = near[_overlaps(sets[at], [sets[i] for i in near]) >= need]
                open_sets[near] = False
                queue += near.tolist()
                links += [(int(order[at]), int(order[i])) for i in near]
    return links


def _verified(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links between sets, from ``doc_id, text, family, blocks`` of one row per set.

    A family of several blocks is compared block against block, so no task holds all of it.
    """
    def work(batch: pa.Array) -> dict[str, object]:
        hashes, first = shingle_sets(words_of(batch, lower=True), width)
        return {"shingles": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                                     pa.array(hashes.view(np.int64)))}

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        column = table.column("shingles").combine_chunks()
        flat, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        found = linked_sets([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        pairs = ids[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    sets = map_texts(texts, work, "shingles array<long>", keep=("doc_id", "family", "blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (stored(sets, "family-shingles")
             .select("doc_id", "family", "shingles", block.alias("own"), other.alias("other"))
             .select("doc_id", "family", "shingles", F.least("own", "other").alias("one"),
                     F.greatest("own", "other").alias("two")))
    return tiles.groupBy("family", "one", "two").applyInArrow(link, "a long, b long")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) linked by similar sets of word n-grams.

    Texts link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. Words are runs without ASCII white space, with A-Z in lower case. Returns
    ``doc_id, n_shingles, component_id``: the smallest id reachable by links, its own without any.
    NULL and blank texts have no shingles and no links. An id that repeats stands for all its texts.
    """
    marks = stored(_fingerprints(docs, width, percent), "shingle-marks")
    keyed = (marks.select(F.explode("keys").alias("key"), "set_a")
             .mapInArrow(_linked_here, "key long, set_a long, near long")
             .repartition("key").sortWithinPartitions("key", "set_a"))
    families = stored(connected_components(keyed.mapInArrow(_to_first, "a long, b long"))
                      .select(F.col("node").alias("set_a"), F.col("component").alias("family")), "families")

    sets = stored(marks.where("n_shingles > 0").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"),
                       F.first("n_shingles").alias("n_shingles")), "shingle-sets")
    members = sets.join(families, "set_a").select("set_id", "family", "n_shingles")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    size = members.groupBy("family").agg(blocks.alias("blocks"))
    members = stored(members.join(size, "family").drop("n_shingles"), "family-members")
    # One plan at every size: texts are shuffled whether the members are few or many.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), F.col("doc_id") == F.col("set_id"))
    groups = connected_components(_verified(texts, width, percent))

    classes = stored(sets.join(groups, F.col("set_id") == F.col("node"), "left")
                     .where("copies > 1 or component is not null")
                     .select("set_a", "set_b", F.coalesce("component", "set_id").alias("component")), "classes")
    return (marks.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest id."""
    groups = jaccard_components(docs, width, percent)
    dropped = stored(groups.where("component_id != doc_id").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

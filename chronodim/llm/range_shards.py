"""Shards of near-equal size by sampled splitters.

Rows are ordered by a key. A sample, drawn with chances in proportion to size, gives the quantile
keys that cut the order into ranges. Keys that fill several quantiles by themselves are
subdivided by a hash of the row's id, so that no task gets them whole. Such large groups are placed
first, each in one shard while one has room for it, and the other groups fill up the shards in the order
of their keys. A shard's size differs from the mean by about one small group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.storage import stored

# Rows that one task orders at a time.
ROWS_PER_RANGE = 500_000
# The fewest sampled keys between two splitters, and for each shard: enough to notice every large group.
DRAWS_PER_RANGE = 64
DRAWS_PER_SHARD = 512
# A key group above this share of a shard is placed by itself, and counted in parts of about this size.
LARGEST_GROUP = 0.02


@dataclass(frozen=True)
class Splitters:
    """Sorted keys that begin a range, and the keys to subdivide with their number of parts."""

    starts: list[int]
    parts: dict[int, int]


def _chance(seed: int) -> Column:
    """A number in [0, 1) that depends on the row's id and the seed alone."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def sample_splitters(rows: DataFrame, shards: int, seed: int) -> Splitters:
    """Quantile keys from a size-weighted sample of ``rows`` (``id, key, size``).

    A range has about ``ROWS_PER_RANGE`` rows.
    """
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not total:
        return Splitters([], {})
    ranges = shards * -(-n // (shards * ROWS_PER_RANGE))
    draws = max(DRAWS_PER_RANGE, DRAWS_PER_SHARD * shards // ranges)
    step = total / (ranges * draws)
    drawn = rows.select("key", F.floor(F.col("size") / step + _chance(seed)).alias("draws"))
    hits = (drawn.where("draws > 0").groupBy("key").agg(F.sum("draws").alias("draws"))
            .sort("key").collect())
    limit = LARGEST_GROUP * total / shards
    starts, seen = [], 0
    for row in hits:
        if seen // draws < (seen + row.draws) // draws:
            starts.append(row.key)
        seen += row.draws
    return Splitters(starts, {r.key: -int(-r.draws * step // limit) for r in hits
                              if r.draws * step > limit})


def range_of(key: Column, starts: list[int]) -> Column:
    """How many splitters are at or below ``key``: a binary search inside the expression."""
    if not starts:
        return F.lit(0)
    sorted_keys = F.array(*[F.lit(k) for k in starts])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(starts).bit_length()))])

    def forward(found: Column, step: Column) -> Column:
        reach = found + step
        inside = F.when(reach <= len(starts), F.get(sorted_keys, reach - 1) <= key)
        return F.when(inside, reach).otherwise(found)

    return F.aggregate(steps, F.lit(0), forward)


def place_groups(groups: dict[int, dict[int, int]], shards: int, mean: float) -> tuple[dict[tuple[int, int], int], list[int]]:
    """A shard for each ``(group, part)`` of the sizes ``groups``, and how much each shard then holds.

    The largest come first and go to the emptiest shard. A group that no shard has room for is parted.
    """
    place, held = {}, [0] * shards
    for group, parts in sorted(groups.items(), key=lambda g: (-sum(g[1].values()), g[0])):
        at = held.index(min(held))
        fits = held[at] + sum(parts.values()) <= mean
        for part, size in sorted(parts.items()):
            if not fits and held[at] + size > mean:
                at = held.index(min(held))
            place[group, part] = at
            held[at] += size
    return place, held


def range_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """A shard and a place in it for every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the text's UTF-8 bytes plus 16
    for its id and length; a NULL text has no bytes and counts as equal to an empty one. Slots count from 0
    without gaps. Equal texts share a shard, unless together they exceed the room that the emptiest one has.
    Ids may be NULL or repeated: each row gets a place. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-sizes")
    cut = sample_splitters(rows, shards, seed)

    # Each large group holds over LARGEST_GROUP of a shard, so there are few of them. Their cells are key and
    # part, those of the others range and 0.
    heavy = rows.sparkSession.createDataFrame(list(cut.parts.items()), "key long, parts int")
    part = F.coalesce(F.pmod(F.xxhash64("id", "text_crc32", F.lit(seed + 1)), F.col("parts")) + 1, F.lit(0))
    group = F.when(F.col("parts").isNull(), range_of(F.col("key"), cut.starts)).otherwise(F.col("key"))
    placed = (rows.join(F.broadcast(heavy), "key", "left")
              .select("id", "key", "size", "text_crc32", group.cast("long").alias("group"), part.cast("int").alias("part")))

    cell = ["group", "part"]
    # One row for each range and part of a large group.
    sizes = placed.groupBy(*cell).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).sort("part", "group").collect()
    large: dict[int, dict[int, int]] = {}
    for c in sizes:
        if c.part:
            large.setdefault(c.group, {})[c.part] = c.bytes
    place, held = place_groups(large, shards, sum(c.bytes for c in sizes) / shards)
    small = sum(c.bytes for c in sizes if not c.part)
    room = [max(0.0, sum(c.bytes for c in sizes) / shards - h) for h in held]
    borders = [int(small * sum(room[:k]) / (sum(room) or 1)) for k in range(1, shards)]

    before, bytes_before, rows_before = [], 0, [0] * (shards + 1)
    for c in sizes:
        shard = place.get((c.group, c.part))
        counted = shards if shard is None else shard
        before.append((c.group, c.part, shard, bytes_before, rows_before[counted]))
        bytes_before += c.bytes
        rows_before[counted] += c.rows
    before = rows.sparkSession.createDataFrame(
        before, "group long, part int, whole int, bytes_before long, rows_before long")

    by_row = Window.partitionBy(*cell).orderBy("key", "id", "text_crc32")
    # The default frame ends with the last row of equal key: a group has one position.
    by_group = Window.partitionBy(*cell).orderBy("key")
    end = F.col("bytes_before") + F.sum("size").over(by_group)
    ordered = (placed.join(F.broadcast(before), cell)
               .withColumn("row", F.col("rows_before") + F.row_number().over(by_row))
               .withColumn("shard", F.coalesce("whole", range_of(end - 1, borders)).cast("int")))
    # Large groups follow the other rows of their shard.
    first = (ordered.where("whole is null").groupBy("shard")
             .agg(F.min("row").alias("first"), F.count("*").alias("others")))
    slot = F.when(F.col("whole").isNull(), F.col("row") - F.col("first")).otherwise(
        F.coalesce("others", F.lit(0)) + F.col("row") - 1)
    return (ordered.join(F.broadcast(first), "shard", "left")
            .select(F.col("id").alias("doc_id"), "size", "text_crc32", "shard", slot.alias("slot")))

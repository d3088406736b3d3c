"""Mix sources to target weights by capped water-filling.

Every source gets a share of the budget by weight, but no more than ``max_epochs`` passes over
its own words. What a capped source cannot take is shared among the others by weight until no
source is above its cap. A source's target then becomes whole passes over its documents plus a
seeded choice of documents for the part of a pass that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronodim.llm.storage import stored

# Ranges of the seeded order in which the choice is first located, by exact range totals.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct ``source`` values the weights in turn, in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return (sources.select("source").distinct()
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)))


def fill_targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, weight, source_size``), one row per source.

    Sources that reach their cap first, those with the least room per weight, come first. Going
    through them in that order, a source is capped when an equal level of what is left over the
    remaining weights would exceed its room. One level then holds for all others.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    room = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.orderBy("room", F.col("source").asc_nulls_last())
    past = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    levels = (sources.withColumn("cap", cap).withColumn("room", room)
              .withColumn("budget", F.sum("source_size").over(all_rows) * F.lit(float(budget_share)))
              .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(past), F.lit(0.0)))
              .withColumn("level", F.try_divide("left", F.sum("weight").over(rest)))
              .withColumn("open", F.coalesce(F.col("level") < F.col("room"), F.lit(False))))
    shared = F.min(F.when(F.col("open"), F.struct("room", "level"))).over(all_rows)["level"]
    return (levels.withColumn("shared", shared)
            .select("source", "source_size", "weight",
                    F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap")))
                    .alias("target")))


def _seeded(doc_id: Column, seed: int) -> Column:
    """Place of a document in the seeded order, from its id alone: 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 2)


def plan_mix(sized: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float,
             seed: int) -> DataFrame:
    """How to take each source: ``source, source_size, target, whole, cut, extra``.

    ``sized`` has ``doc_id, source, size``. A document is taken ``whole`` times, and once more
    when its place in the seeded order is at most ``cut`` or equals ``extra``: the document whose
    size comes nearest to what the cut leaves open. Exact totals of ``BUCKETS`` ranges of the
    order locate the cut, so no task orders a whole source.
    """
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    placed = sized.select("source", "size", _seeded(F.col("doc_id"), seed).alias("place"))
    placed = placed.withColumn("bucket", F.shiftright("place", 62 - BUCKETS.bit_length() + 1))
    buckets = stored(placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")),
                     "mix-buckets")
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    filled = fill_targets(
        sizes.alias("s").join(weights.alias("p"), same).select("s.*", "p.weight"),
        budget_share, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = stored(filled.withColumn("whole", F.coalesce(passes, F.lit(0)))
                     .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")),
                     "mix-targets")

    upto = Window.partitionBy("s.source").orderBy("s.bucket")
    edges = (buckets.alias("s").join(targets.alias("p"), same)
             .select("s.source", "bucket", "words", "need", F.sum("words").over(upto).alias("end"))
             .where("end > need")
             .groupBy("source").agg(F.min(F.struct("bucket", "end", "words", "need")).alias("edge"))
             .select("source", "edge.bucket", "edge.need",
                     (F.col("edge.end") - F.col("edge.words")).alias("before")))
    in_bucket = Window.partitionBy("p.source").orderBy("s.place")
    at_edge = (placed.alias("s")
               .join(edges.alias("p"), same & (F.col("s.bucket") == F.col("p.bucket")))
               .select("p.source", "s.place", "need",
                       (F.col("before") + F.sum("s.size").over(in_bucket)).alias("end"))
               .where("end <= need")
               .groupBy("source").agg(F.max("place").alias("place"), F.max("end").alias("end")))
    start = F.shiftleft(F.col("s.bucket"), 62 - BUCKETS.bit_length() + 1) - 1
    cuts = stored(edges.alias("s").join(at_edge.alias("p"), same, "left")
                  .select("s.source", F.coalesce("p.place", start).alias("cut"),
                          (F.col("need") - F.coalesce("p.end", "before")).alias("open")), "mix-cuts")

    off = F.abs(F.col("s.size") - F.col("p.open"))
    nearest = (placed.alias("s").join(cuts.alias("p"), same)
               .where((F.col("s.place") > F.col("p.cut")) & (off < F.col("p.open")))
               .groupBy("p.source").agg(F.min(F.struct(off.alias("off"), "s.place")).alias("best"))
               .select("source", F.col("best.place").alias("extra")))
    return (targets.alias("s").join(cuts.alias("p"), same, "left")
            .select("s.*", F.coalesce("p.cut", F.lit(-1)).alias("cut")).alias("s")
            .join(nearest.alias("p"), same, "left")
            .select("s.source", "s.source_size", "s.target", "s.whole", "s.cut", "p.extra"))


def _planned(docs: DataFrame, weights: tuple[float, ...], budget_share: float, max_epochs: float,
             seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes (``doc_id, source, size``) and the plan made of them, both stored."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sized, rotating_weights(sized, weights), budget_share, max_epochs, seed)
    return sized, stored(plan, "mix-plan")


def _with_times(rows: DataFrame, plan: DataFrame, doc_id: str, source: str, seed: int) -> DataFrame:
    """``rows`` joined with its source's plan, and ``times``: how often the mix takes the row."""
    place = _seeded(F.col(doc_id), seed)
    chosen = (place <= F.col("plan.cut")) | F.coalesce(place == F.col("plan.extra"), F.lit(False))
    return (rows.join(plan.alias("plan"), F.col(source).eqNullSafe(F.col("plan.source")))
            .withColumn("times", F.col("plan.whole") + chosen.cast("long")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], budget_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 29) -> DataFrame:
    """Words that the mix takes from every row of ``docs`` (``doc_id, source, text``).

    Returns ``doc_id, size, source_size, target, taken``. A NULL source is a source of its own; a
    NULL or blank text has no words and takes none; rows that repeat an id are chosen together.
    """
    sized, plan = _planned(docs, weights, budget_share, max_epochs, seed)
    return _with_times(sized.alias("d"), plan, "d.doc_id", "d.source", seed).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], budget_share: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 29) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    _, plan = _planned(docs, weights, budget_share, max_epochs, seed)
    rows = docs.select(F.struct("*").alias("row"))
    return (_with_times(rows, plan, "row.doc_id", "row.source", seed).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
            .select("row.*"))

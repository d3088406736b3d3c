"""HR change-log operators: de-duplication, event kinds, next events, marks and checks.

The log carries a full image of the employee on every event. Source systems redeliver events
and repeat rows, so every consumer first reduces the log to one row per source event
(``distinct_events``): the first delivery of each ``event_seq`` among rows with an operation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class EventSpec:
    """Column names and operation codes of a change log, so any entity can be versioned."""

    key: str = "employee_id"
    seq: str = "event_seq"
    time: str = "logged_at"
    op: str = "op"
    ingested: str = "ingested_at"
    batch: str = "batch_no"
    hire: str = "HIRE"
    change: str = "CHANGE"
    terminate: str = "TERMINATE"
    attributes: tuple[str, ...] = ("name", "branch", "department", "job_title")
    hire_date: str = "hire_date"
    termination_date: str = "termination_date"

    @property
    def order(self) -> list[str]:
        """Order of a key's events: log time, then source sequence for exact ties."""
        return [self.time, self.seq]

    @property
    def global_order(self) -> list[str]:
        """Global version order used for surrogate keys."""
        return [self.time, self.key, self.seq]

    def key_window(self):
        return Window.partitionBy(self.key).orderBy(*self.order)


EMPLOYEE = EventSpec()


def first_delivery(log: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """One row per ``event_seq``: its earliest delivery (smallest ingest time, then batch).

    An aggregate, not a window: partial aggregation collapses copies before the shuffle, and a
    repeated event never forms a group larger than its copies.
    """
    cols = log.columns
    best = F.min_by(F.struct(*cols), F.struct(spec.ingested, spec.batch))
    return log.groupBy(spec.seq).agg(best.alias("_e")).select("_e.*")


def distinct_events(log: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Events that count: rows with an operation, one per source event (first delivery)."""
    return first_delivery(log.where(F.col(spec.op).isNotNull()), spec)


def is_termination(spec: EventSpec = EMPLOYEE) -> Column:
    return F.col(spec.op) == spec.terminate


def version_events(events: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Events that open a version: every non-termination, with its effective date."""
    return (events.where(~is_termination(spec))
            .withColumn("effective_date", F.to_date(spec.time)))


def termination_events(events: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Terminations with the log date as effective date and the date a dimension stores."""
    eff = F.to_date(spec.time)
    return (events.where(is_termination(spec))
            .select(spec.seq, spec.key, spec.time,
                    eff.alias("effective_date"),
                    F.date_sub(eff, 1).alias("stored_termination_date"),
                    F.col(spec.termination_date).alias("logged_termination_date")))


def lead_within_key(df: DataFrame, key: str, order: list[str], bucket: Column,
                    cols: list[str], prefix: str = "next_", backwards: bool = False) -> DataFrame:
    """``lead(cols)`` over ``partitionBy(key).orderBy(order)`` without one task per key.

    A window per key puts all of a hot key's rows into one task. Here the window runs per
    ``(key, bucket)``, where ``bucket`` is monotone in ``order`` (for example the day of the
    log time), so a hot key is split across many tasks. The last row of each group then takes
    the first row of the key's next non-empty bucket, found by a second window over the groups
    table - one row per (key, bucket), far smaller than the rows. The rows are shuffled once;
    only the groups table is shuffled again. ``backwards`` gives ``lag`` instead.
    """
    sort = [F.col(c).desc() for c in order] if backwards else [F.col(c) for c in order]
    group_sort = F.col("_bucket").desc() if backwards else F.col("_bucket")
    w = Window.partitionBy(key, "_bucket").orderBy(*sort)
    rows = (df.withColumn("_bucket", bucket)
            .withColumns({f"_lead_{c}": F.lead(c).over(w) for c in cols})
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    pick = F.max_by if backwards else F.min_by
    firsts = rows.groupBy(key, "_bucket").agg(
        pick(F.struct(*cols), F.struct(*order)).alias("_first"))
    following = firsts.select(
        key, "_bucket",
        F.lead("_first").over(Window.partitionBy(key).orderBy(group_sort)).alias("_following"))
    joined = rows.join(following, [key, "_bucket"], "left")
    return (joined.withColumns({
        f"{prefix}{c}": F.when(F.col("_last"), F.col("_following")[c])
                         .otherwise(F.col(f"_lead_{c}"))
        for c in cols})
        .drop("_bucket", "_last", "_following", *[f"_lead_{c}" for c in cols]))


def running_counts_before(df: DataFrame, key: str, order: list[str], bucket: Column,
                          flags: dict[str, Column]) -> DataFrame:
    """Per row and per flag, the number of earlier rows of its key (in ``order``) where it holds.

    Same splitting as ``lead_within_key``: running sums inside (key, bucket) groups plus, per
    group, the totals of the key's earlier groups from a window over the groups table. Several
    flags share one pass.
    """
    w = (Window.partitionBy(key, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_bucket", bucket).withColumns(
        {f"_flag_{n}": f.cast("long") for n, f in flags.items()})
    rows = rows.withColumns({f"_local_{n}": F.coalesce(F.sum(f"_flag_{n}").over(w), F.lit(0))
                             for n in flags})
    totals = rows.groupBy(key, "_bucket").agg(
        *[F.sum(f"_flag_{n}").alias(f"_total_{n}") for n in flags])
    offsets = totals.select(key, "_bucket", *[
        F.coalesce(F.sum(f"_total_{n}").over(earlier), F.lit(0)).alias(f"_offset_{n}")
        for n in flags])
    out = rows.join(offsets, [key, "_bucket"], "left").withColumns(
        {n: F.col(f"_local_{n}") + F.col(f"_offset_{n}") for n in flags})
    return out.drop("_bucket", *[f"_{p}_{n}" for n in flags for p in ("flag", "local", "offset")])


def running_count_before(df: DataFrame, key: str, order: list[str], bucket: Column,
                         flag: Column, out: str) -> DataFrame:
    """Per row, the number of earlier rows of its key (in ``order``) where ``flag`` holds."""
    return running_counts_before(df, key, order, bucket, {out: flag})


def running_max_before(df: DataFrame, key: str, order: list[str], bucket: Column,
                       value: Column, out: str) -> DataFrame:
    """Per row, the largest ``value`` among earlier rows of its key (NULL for the first row).

    Split by ``(key, bucket)`` like ``running_count_before``.
    """
    w = (Window.partitionBy(key, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = (df.withColumn("_bucket", bucket).withColumn("_value", value)
            .withColumn("_local", F.max("_value").over(w)))
    totals = rows.groupBy(key, "_bucket").agg(F.max("_value").alias("_group_max"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.max("_group_max").over(earlier).alias("_before"))
    return (rows.join(offsets, [key, "_bucket"], "left")
            .withColumn(out, F.greatest("_local", "_before"))
            .drop("_bucket", "_value", "_local", "_before"))


def with_next_event(events: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Attach the time and operation of the same key's next event (NULL on the last).

    Computed per (key, log day) with a bridge between days, so a key with a very long history
    does not serialise into one task (see ``lead_within_key``).
    """
    return lead_within_key(events, spec.key, spec.order, F.to_date(spec.time),
                           [spec.time, spec.op])


def after_mark(events: DataFrame, mark: dt.datetime | None, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Events strictly later than ``mark``; all of them when there is no mark (empty target).

    The mark is a literal, so the comparison reaches the Parquet scan as a pushed filter.
    """
    if mark is None:
        return events
    # A datetime literal would carry the process's time zone into the session's.
    return events.where(F.col(spec.time) > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))


def new_events(log: DataFrame, mark: dt.datetime | None, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Distinct events logged strictly after ``mark``.

    A redelivery repeats its event, log time included, so the mark can be applied to the raw
    rows before de-duplication: the comparison reaches the Parquet scan and an incremental run
    reads only the tail of the log instead of its whole history.
    """
    return distinct_events(after_mark(log, mark, spec), spec)


def first_event_per_key(events: DataFrame, spec: EventSpec = EMPLOYEE,
                        columns: list[str] | None = None) -> DataFrame:
    """Each key's earliest event by (log time, sequence), any operation."""
    cols = columns or events.columns
    first = F.min_by(F.struct(*cols), F.struct(*spec.order))
    return events.groupBy(spec.key).agg(first.alias("_e")).select("_e.*")


def validate_log(log: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """Every (event_seq, ingested_at, rule) broken by a log row; rows breaking nothing are absent.

    Rules: ``op_null``, ``op_unknown``, ``repeat`` (an exact copy exists), ``redelivered`` (the
    same event was delivered earlier), ``before_hire`` (a change or termination logged before
    the key's first hire, or a key without hire) and ``late`` (logged at or before the newest
    event of earlier batches, so an incremental load skips it).
    """
    op = F.col(spec.op)
    known = [spec.hire, spec.change, spec.terminate]
    all_cols = log.columns
    # Copies and earlier deliveries are both found within an event: windows by event_seq and by
    # all columns (which include event_seq) share one shuffle. First hires, one row per key, are
    # aggregated before they meet the log.
    # Per-batch maxima form a table with one row per batch, broadcast back.
    first_hires = (log.where(op == spec.hire).groupBy(spec.key)
                   .agg(F.min(spec.time).alias("_first_hire")))
    rows = (log.withColumn("_first_ingest",
                           F.min(spec.ingested).over(Window.partitionBy(spec.seq)))
            .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(spec.seq, *[
                c for c in all_cols if c != spec.seq])))
            .join(first_hires, spec.key, "left"))
    batch_max = log.groupBy(spec.batch).agg(F.max(spec.time).alias("_bmax"))
    prior = Window.orderBy(spec.batch).rowsBetween(Window.unboundedPreceding, -1)
    marks = batch_max.select(spec.batch, F.max("_bmax").over(prior).alias("_prior_mark"))

    checked = rows.join(F.broadcast(marks), spec.batch, "left")
    rules = F.array(
        F.when(op.isNull(), F.lit("op_null")),
        F.when(op.isNotNull() & ~op.isin(*known), F.lit("op_unknown")),
        F.when(F.col("_copies") > 1, F.lit("repeat")),
        F.when(F.col(spec.ingested) > F.col("_first_ingest"), F.lit("redelivered")),
        F.when(op.isin(spec.change, spec.terminate)
               & (F.col("_first_hire").isNull() | (F.col(spec.time) < F.col("_first_hire"))),
               F.lit("before_hire")),
        F.when(F.col(spec.time) <= F.col("_prior_mark"), F.lit("late")),
    )
    return (checked.select(spec.seq, spec.ingested, spec.key, F.explode(rules).alias("rule"))
            .where(F.col("rule").isNotNull())
            .dropDuplicates([spec.seq, spec.ingested, "rule", spec.key]))


def quarantine(log: DataFrame, rules: DataFrame, spec: EventSpec = EMPLOYEE) -> DataFrame:
    """The log rows that break a rule, each with the sorted list of rules it breaks."""
    per_row = (rules.groupBy(spec.seq, spec.ingested)
               .agg(F.array_sort(F.collect_set("rule")).alias("rules")))
    return log.join(per_row, [spec.seq, spec.ingested])


def rule_counts(rules: DataFrame) -> DataFrame:
    """Number of flagged (event_seq, ingested_at) rows per rule."""
    return rules.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


def late_arrivals(df: DataFrame, value_col: str, batch_col: str = "batch_no",
                  source: str | None = None) -> DataFrame:
    """Per batch ``k >= 2``: rows at or before the newest value of earlier batches, and all rows.

    Per-batch maxima form a table with one row per batch; their running maximum is joined back.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(value_col).alias("_bmax"),
                                          F.count(F.lit(1)).alias("total_rows"))
    prior = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(batch_col, "total_rows", F.max("_bmax").over(prior).alias("_mark"))
    late = (df.join(F.broadcast(marks.select(batch_col, "_mark")), batch_col)
            .where(F.col(value_col) <= F.col("_mark"))
            .groupBy(batch_col).agg(F.count(F.lit(1)).alias("late_rows")))
    out = (marks.where(F.col(batch_col) >= 2)
           .join(late, batch_col, "left")
           .select(F.col(batch_col).cast("int").alias("batch_no"),
                   F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
                   F.col("total_rows").cast("bigint")))
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "*")
    return out

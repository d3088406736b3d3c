"""Type-2 slowly changing dimension: full builds, incremental loads and merge steps.

A version starts on the log date of its event and ends the day before the key's next event of
any kind; the last one ends on 9999-12-31 and is current. When the next event is a termination,
the version stores ``termination_date = valid_to``. So a full build needs one window per key
(the next event) and one global numbering - no merge and no self-join.

An incremental load numbers the new versions after the largest existing key, closes each key's
current row the day before its first new event, and unions the two parts: one plan, one write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.functions.dates import OPEN_END
from chronodim.operators import events as E
from chronodim.operators.keys import dense_keys
from chronodim.sources.tables import DIMENSION_COLUMNS

SK = "employee_sk"


def _open_end():
    return F.lit(OPEN_END)


def version_rows(events: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Versions of already de-duplicated events, with validity and stored termination, unnumbered.

    One window per key finds the next event of any kind: the version ends the day before it
    (9999-12-31 when there is none) and stores a termination date when that event terminates.
    """
    nxt = E.with_next_event(events, spec)
    next_time, next_op = F.col(f"next_{spec.time}"), F.col(f"next_{spec.op}")
    valid_to = F.coalesce(F.date_sub(F.to_date(next_time), 1), _open_end())
    return (nxt.where(~E.is_termination(spec))
            .withColumns({
                "valid_from": F.to_date(spec.time),
                "valid_to": valid_to,
                "is_current": next_time.isNull().cast("int"),
                spec.termination_date: F.when(next_op == spec.terminate, valid_to)
                                        .otherwise(F.col(spec.termination_date)),
            }))


def log_versions(log: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Versions of a log's events, unnumbered: ``version_rows`` of its first deliveries.

    Intervals need few columns. They are found on those alone, and the others join them at the end, so
    the wide rows are shuffled once.
    """
    core = _core_columns(spec)
    narrow = [*core, spec.termination_date]
    rest = [c for c in log.columns if c not in narrow]
    details = E.distinct_events(log.select(*core, *rest), spec).select(spec.seq, *rest)
    return version_rows(E.distinct_events(log.select(*narrow), spec), spec).join(details, spec.seq)


def _core_columns(spec: E.EventSpec) -> list[str]:
    """What orders the events of a log and tells their deliveries apart."""
    return [spec.seq, spec.key, spec.time, spec.op, spec.ingested, spec.batch]


def build_versions(log: DataFrame, spec: E.EventSpec = E.EMPLOYEE, offset=0,
                   sk: str = SK) -> DataFrame:
    """Versions of a log's events, numbered densely from ``offset + 1``.

    Keeps ``event_seq`` beside the dimension columns so callers can trace a version to its event.
    """
    # Only the columns that order the versions are numbered; the numbers then join the full rows.
    events = E.distinct_events(log.select(*_core_columns(spec)), spec)
    order = events.where(~E.is_termination(spec)).select(*spec.global_order)
    keys = dense_keys(order, spec.global_order, sk, offset).select(spec.seq, sk)
    return log_versions(log, spec).join(keys, spec.seq)


def to_dimension(versions: DataFrame) -> DataFrame:
    """The stored dimension's twelve columns, in order."""
    return versions.select(*DIMENSION_COLUMNS)


def scd2_full(log: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Rebuild the dimension from the whole log (NULL operations and redeliveries dropped)."""
    return build_versions(log, spec)


def validity_intervals(events: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Intervals among a key's versions only, before terminations are applied."""
    versions = events.where(~E.is_termination(spec))
    nxt = E.lead_within_key(versions, spec.key, spec.order, F.to_date(spec.time), [spec.time],
                            prefix="_next_")
    return (nxt.withColumnRenamed(f"_next_{spec.time}", "_next")
            .withColumns({
                "valid_from": F.to_date(spec.time),
                "valid_to": F.coalesce(F.date_sub(F.to_date("_next"), 1), _open_end()),
                "is_current": F.col("_next").isNull().cast("int"),
            }).drop("_next"))


def apply_terminations(versions: DataFrame, terminations: DataFrame,
                       spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Close current versions with the key's earliest termination logged at or after them.

    ``terminations`` has the key and log time of each termination. The stored termination date
    and ``valid_to`` become the termination's log date minus one day. No row is added.
    """
    current = versions.where(F.col("is_current") == 1)
    others = versions.where(~(F.col("is_current") == 1) | F.col("is_current").isNull())
    t = terminations.select(F.col(spec.key).alias("_tk"), F.col(spec.time).alias("_tt"))
    hits = (current.join(t, (F.col(spec.key) == F.col("_tk")) & (F.col("_tt") >= F.col(spec.time)))
            .groupBy(SK).agg(F.min("_tt").alias("_first_term")))
    end = F.date_sub(F.to_date("_first_term"), 1)
    closed = (current.join(hits, SK, "left")
              .withColumns({
                  spec.termination_date: F.when(F.col("_first_term").isNotNull(), end)
                                          .otherwise(F.col(spec.termination_date)),
                  "valid_to": F.when(F.col("_first_term").isNotNull(), end)
                               .otherwise(F.col("valid_to")),
                  "is_current": F.when(F.col("_first_term").isNotNull(), F.lit(0))
                                 .otherwise(F.col("is_current")).cast("int"),
              }).drop("_first_term"))
    return others.unionByName(closed)


def expire_current(dim: DataFrame, first_new: DataFrame, spec: E.EventSpec = E.EMPLOYEE,
                   store_termination: bool = False) -> DataFrame:
    """Close each current row whose key has a first new event, the day before that event.

    Only current rows take part in the join; the rest of the dimension passes through untouched,
    so the shuffle is proportional to the open versions, not to the whole history.
    With ``store_termination`` a closing termination also sets ``termination_date``.
    """
    is_cur = F.col("is_current") == 1
    current = dim.where(is_cur)
    others = dim.where(~is_cur | F.col("is_current").isNull())
    fn = first_new.select(F.col(spec.key).alias("_fk"), F.col(spec.time).alias("_ft"),
                          F.col(spec.op).alias("_fop"))
    hit = F.col("_ft").isNotNull()
    end = F.date_sub(F.to_date("_ft"), 1)
    updates = {
        "valid_to": F.when(hit, end).otherwise(F.col("valid_to")),
        "is_current": F.when(hit, F.lit(0)).otherwise(F.col("is_current")).cast("int"),
    }
    if store_termination:
        updates[spec.termination_date] = (F.when(hit & (F.col("_fop") == spec.terminate), end)
                                          .otherwise(F.col(spec.termination_date)))
    closed = (current.join(fn, F.col(spec.key) == F.col("_fk"), "left")
              .withColumns(updates).drop("_fk", "_ft", "_fop"))
    return others.unionByName(closed)


def marks(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> tuple[dt.datetime | None, int]:
    """High-water marks of a stored dimension: newest version log time and largest key."""
    row = dim.agg(F.max(spec.time).alias("m"), F.max(SK).alias("k")).first()
    return row["m"], int(row["k"] or 0)


def scd2_incremental(dim: DataFrame, log: DataFrame, spec: E.EventSpec = E.EMPLOYEE,
                     known_marks: tuple[dt.datetime | None, int] | None = None,
                     columns: list[str] = DIMENSION_COLUMNS) -> DataFrame:
    """Apply events logged after the dimension's mark; existing keys never change.

    Marks are read from the target. New versions follow the full-build rules over the new events
    only and are numbered after the largest key. Each key's first new event (of any kind)
    closes its current row - expire, insert and terminate in one plan. An empty target loads
    everything. Rerunning with the same input is a no-op: only terminations can lie after the
    mark, and the rows they would close are already closed. ``columns`` may add the event's sequence
    number to the twelve of the dimension, if ``dim`` has it too.
    """
    mark, max_sk = known_marks if known_marks is not None else marks(dim, spec)
    # A redelivery repeats its event's log time, so the mark is applied before it is dropped.
    new_rows = E.after_mark(log, mark, spec)
    inserted = build_versions(new_rows, spec, offset=max_sk).select(*columns)
    first_new = E.first_event_per_key(E.distinct_events(new_rows.select(*_core_columns(spec)), spec), spec,
                                      [spec.key, spec.time, spec.seq, spec.op])
    existing = expire_current(dim.select(*columns), first_new, spec,
                              store_termination=True)
    return existing.unionByName(inserted)


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current") == 1)


def hire_versions(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Versions starting on the hire date: the attributes as hired."""
    return dim.where(F.col(spec.hire_date).isNotNull()
                     & (F.col(spec.hire_date) == F.col("valid_from")))


def terminated_versions(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    return dim.where(F.col(spec.termination_date).isNotNull())


def ordered_history(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Dimension rows with their 1-based position by (log time, surrogate key)."""
    return dense_keys(dim, [spec.time, SK], "position")


def latest_versions(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Each key's version with the largest surrogate key (a type-1 view)."""
    latest = F.max_by(F.struct(*dim.columns), F.col(SK))
    return dim.groupBy(spec.key).agg(latest.alias("_v")).select("_v.*")


def versions_on(dim: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day`` (both interval ends included)."""
    return dim.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day)))


def integrity_report(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE,
                     version_key: str = SK) -> DataFrame:
    """Per key: current rows, inverted intervals and overlapping pairs of proper intervals.

    Overlapping pairs are counted by a sweep, not by pairing rows: in (start, key) order, row j
    overlaps every earlier row whose end is not before j's start, i.e. (rows before j) minus
    (ends strictly before j's start). Only keys that break an invariant are returned.
    """
    k = spec.key
    base = dim.groupBy(k).agg(
        F.count(F.when(F.col("is_current") == 1, 1)).alias("current"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), 1)).alias("inverted"))
    proper = dim.where(F.col("valid_to") >= F.col("valid_from"))
    points = proper.select(k, F.col("valid_from").alias("d"), F.lit(0).alias("kind"),
                           version_key).unionByName(
        proper.select(k, F.col("valid_to").alias("d"), F.lit(1).alias("kind"), version_key))
    order = ["d", "kind", version_key]
    swept = (E.running_counts_before(points, k, order, F.col("d"),
                                     {"_starts_before": F.col("kind") == 0,
                                      "_ends_before": F.col("kind") == 1})
             .where(F.col("kind") == 0))
    pairs = swept.groupBy(k).agg(
        F.sum(F.col("_starts_before") - F.col("_ends_before")).cast("bigint").alias("overlapping_pairs"))
    return (base.join(pairs, k, "left")
            .select(k, F.col("current").cast("bigint"), F.col("inverted").cast("bigint"),
                    F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"))
            .where((F.col("current") > 1) | (F.col("inverted") > 0)
                   | (F.col("overlapping_pairs") > 0)))


class DimensionIntegrityError(RuntimeError):
    """Raised when a built dimension has several current rows or overlapping versions."""


def broken_keys(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE,
                version_key: str = SK) -> DataFrame:
    """Keys with several current rows or with a proper interval overlapping an earlier one.

    A cheaper test than ``integrity_report`` for failing a load: a version overlaps an earlier
    one exactly when it starts on or before the latest end among the key's earlier versions
    (in start order), so one running maximum per key suffices.
    """
    k = spec.key
    several = (dim.groupBy(k).agg(F.count(F.when(F.col("is_current") == 1, 1)).alias("_cur"))
               .where(F.col("_cur") > 1).select(k))
    proper = dim.where(F.col("valid_to") >= F.col("valid_from"))
    ends = E.running_max_before(proper, k, ["valid_from", version_key], F.col("valid_from"),
                                F.col("valid_to"), "_prev_end")
    overlapping = ends.where(F.col("_prev_end") >= F.col("valid_from")).select(k)
    return several.unionByName(overlapping).distinct()


def assert_integrity(dim: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> None:
    """Fail a load whose dimension has a key with several current rows or overlaps."""
    bad = broken_keys(dim, spec).limit(5).collect()
    if bad:
        raise DimensionIntegrityError(f"dimension invariants broken for keys {bad}")

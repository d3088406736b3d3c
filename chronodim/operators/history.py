"""Reports over an employee's version history: attribute changes, transfers, employment spells.

All are per-key windows over the dimension or the log, ordered by surrogate key or log time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.operators import events as E

TRACKED_ATTRIBUTES = ("name", "branch", "department", "job_title")


def previous_version(dim: DataFrame, cols: list[str], key: str = "employee_id",
                     sk: str = "employee_sk") -> DataFrame:
    """Add ``_prev_<col>`` from the key's previous version (by surrogate key).

    Surrogate keys follow log time, so the log day is a monotone bucket and the lag is computed
    per (key, day) with a bridge between days, keeping a long history off a single task.
    """
    return E.lead_within_key(dim, key, [sk], F.to_date("logged_at"), cols, prefix="_prev_",
                             backwards=True)


def attribute_changes(dim: DataFrame, attributes=TRACKED_ATTRIBUTES,
                      key: str = "employee_id", sk: str = "employee_sk") -> DataFrame:
    """One row per (version, attribute) whose value differs from the predecessor's.

    Comparison is exact text with NULL equal only to NULL; a version's change date is its
    ``valid_from``. A key's first version has no predecessor and adds no row.
    """
    prev = previous_version(dim.select(key, sk, "logged_at", "valid_from", *attributes),
                            [*attributes, sk], key, sk)
    changes = F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"_prev_{a}")),
               F.struct(F.lit(a).alias("attribute"), F.col(f"_prev_{a}").alias("old_value"),
                        F.col(a).alias("new_value")))
        for a in attributes])
    return (prev.where(F.col(f"_prev_{sk}").isNotNull())
            .select(sk, key, F.col("valid_from").alias("change_date"),
                    F.explode(changes).alias("c"))
            .where(F.col("c").isNotNull())
            .select(sk, "c.attribute", key, "c.old_value", "c.new_value", "change_date"))


def branch_transfers(dim: DataFrame, key: str = "employee_id", sk: str = "employee_sk",
                     column: str = "branch") -> DataFrame:
    """Moves between consecutive versions whose ``column`` differs, counted per year and pair."""
    prev = previous_version(dim.select(key, sk, "logged_at", "valid_from", column),
                            [column, sk], key, sk)
    moves = (prev.select(sk, "valid_from", F.col(column).alias("to_branch"),
                         F.col(f"_prev_{column}").alias("from_branch"),
                         F.col(f"_prev_{sk}").alias("_prev_sk"))
             .where(F.col("_prev_sk").isNotNull()
                    & ~F.col("to_branch").eqNullSafe(F.col("from_branch"))))
    return (moves.groupBy(F.year("valid_from").cast("int").alias("year"),
                          "from_branch", "to_branch")
            .agg(F.count(F.lit(1)).alias("transfers")))


def cohort_retention(spells: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each year's hires still employed on each anniversary of their start.

    ``spells`` come from ``employment_spells``; a rehire is a new spell. Only spells whose n-th
    anniversary lies on or before ``as_of`` count in the row of ``years = n``. Someone hired on 29
    February has the anniversary on 28 February in common years.
    """
    start, day = F.year("start_date"), F.add_months("start_date", F.col("years") * 12)
    reached = (spells.where(start < as_of.year)
               .select("start_date", "end_date", start.alias("cohort"),
                       F.explode(F.sequence(F.lit(1), F.lit(as_of.year) - start)).alias("years"))
               .withColumn("_day", day).where(F.col("_day") <= F.lit(as_of)))
    stayed = F.col("end_date").isNull() | (F.col("end_date") >= F.col("_day"))
    return (reached.groupBy("cohort", "years")
            .agg(F.count(F.lit(1)).alias("observed"), F.count_if(stayed).alias("retained"))
            .withColumn("retention", F.col("retained") / F.col("observed")))


def employment_spells(events: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Split each key's events into spells ended by terminations, counting rehires.

    A termination closes the spell it belongs to; the next event opens a new one. Spells with
    no version event (a termination right after a termination) are dropped before numbering.
    """
    tagged = E.running_count_before(events, spec.key, spec.order, F.to_date(spec.time),
                                    E.is_termination(spec), "_spell")
    spells = tagged.groupBy(spec.key, "_spell").agg(
        F.min_by(F.to_date(spec.time), F.struct(*spec.order)).alias("start_date"),
        F.max(F.when(E.is_termination(spec), F.date_sub(F.to_date(spec.time), 1)))
         .alias("end_date"),
        F.count(F.when(~E.is_termination(spec), 1)).alias("versions"))
    kept = spells.where(F.col("versions") > 0)
    w = Window.partitionBy(spec.key).orderBy("_spell")
    return kept.select(spec.key, F.row_number().over(w).cast("int").alias("spell_no"),
                       "start_date", "end_date", F.col("versions").cast("bigint"))

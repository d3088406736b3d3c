"""Hours fact: keying staged hours, incremental appends, repairs and data-quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.operators.temporal import YEAR_GROUP, point_in_time_join, with_year_group
from chronodim.sources.tables import FACT_COLUMNS

STAGED_COLUMNS = ["employee_id", "work_date", "hours_available", "hours_worked"]


def key_hours(hours: DataFrame, dim: DataFrame, carry: list[str] | tuple[str, ...] = (),
              sk: str = "employee_sk") -> DataFrame:
    """Every staged row with the key (``sk``) of the version valid on its date, NULL when none.

    Repeated rows are kept; the row count never changes.
    """
    return point_in_time_join(hours.select(*STAGED_COLUMNS), dim, sk=sk, carry=carry)


def fact_mark(fact: DataFrame) -> dt.date | None:
    """Latest loaded work date of a stored fact (``None`` when empty)."""
    return fact.agg(F.max("work_date").alias("m")).first()["m"]


def hours_after(hours: DataFrame, mark: dt.date | None) -> DataFrame:
    """Staged rows dated strictly after the mark (NULL dates never qualify once a mark exists)."""
    return hours if mark is None else hours.where(F.col("work_date") > F.lit(mark))


def rekey_missing(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Give unkeyed fact rows the key of the version now valid on their date; keyed rows stay."""
    keyed = fact.where(F.col("employee_sk").isNotNull())
    missing = fact.where(F.col("employee_sk").isNull()).select(*STAGED_COLUMNS)
    return keyed.select(*FACT_COLUMNS).unionByName(
        key_hours(missing, dim).select(*FACT_COLUMNS))


def latest_deliveries(hours: DataFrame, shared: tuple[int, ...] = ()) -> DataFrame:
    """Rows of each employee's day in its latest delivery, and those that nothing replaces, in one table."""
    kept, others = latest_and_shared(hours, shared)
    return kept.unionByName(others).drop(YEAR_GROUP)


def latest_and_shared(hours: DataFrame, shared: tuple[int, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows of each employee's day in its latest delivery, which replaces all earlier ones.

    Rows that are equal in all columns share one, with their number as ``copies``. ``corrected`` is 1 if
    an earlier delivery held a pair of hours that the latest lacks. Rows without a date and those of
    ``shared`` employee numbers, behind which many people stand, replace nothing: all of them stay. They come
    as a second table, so that neither has to be shuffled again to find its versions.
    """
    replaces = F.col("work_date").isNotNull() & ~F.col("employee_id").isin(*shared)
    day = ["employee_id", YEAR_GROUP, "work_date"]
    # Everything about an employee's day, and the join with versions after it, needs the rows together just once.
    dated = with_year_group(hours.where(replaces)).repartition("employee_id", YEAR_GROUP)
    # A pair of hours last seen before the latest delivery was corrected.
    latest, seen = (F.max("batch_no").over(Window.partitionBy(*by)) for by in (day, [*day, "hours_available", "hours_worked"]))
    kept = (dated.groupBy(*dated.columns).agg(F.count(F.lit(1)).alias("copies"))
            .withColumns({"_latest": latest, "_seen": seen})
            .withColumn("_oldest", F.min("_seen").over(Window.partitionBy(*day)))
            .where(F.col("batch_no") == F.col("_latest"))
            .withColumn("corrected", (F.col("_oldest") < F.col("_latest")).cast("int")).drop("_latest", "_seen", "_oldest"))
    others = with_year_group(hours.where(~replaces).groupBy(*hours.columns).agg(F.count(F.lit(1)).alias("copies"))
                             .withColumn("corrected", F.lit(0)))
    return kept, others.select(*kept.columns)


def duplicate_days(hours: DataFrame) -> DataFrame:
    """Employee-days delivered more than once: row count, distinct value pairs, batches."""
    return (hours.where(F.col("work_date").isNotNull())
            .groupBy("employee_id", "work_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("hours_available", "hours_worked"))
                  .alias("distinct_values"),
                 F.array_sort(F.collect_set("batch_no")).alias("batches"))
            .where(F.col("rows") >= 2))


def overtime_by_month(facts_with_month: DataFrame) -> DataFrame:
    """Hours worked beyond those available per employee and month, and the days with overtime."""
    ot = F.greatest(F.col("hours_worked") - F.col("hours_available"), F.lit(0.0))
    rows = (facts_with_month
            .where(F.col("hours_worked").isNotNull() & F.col("hours_available").isNotNull()
                   & F.col("month_key").isNotNull())
            .withColumn("_ot", ot))
    return (rows.groupBy("employee_id", "month_key")
            .agg(F.sum("_ot").alias("overtime_hours"),
                 F.count_distinct(F.when(F.col("_ot") > 0, F.col("work_date"))).alias("days"))
            .where(F.col("overtime_hours") > 0))


def unkeyed_reasons(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Why unkeyed facts found no version: NULL date, unknown employee, before the first
    version, or outside every version (after termination, in a rehire gap, inverted only)."""
    first = dim.groupBy("employee_id").agg(F.min("valid_from").alias("_first_from"))
    # One row per employee and day before the join, so a very common employee stays small.
    days = (fact.where(F.col("employee_sk").isNull()).groupBy("employee_id", "work_date")
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum("hours_worked").alias("_worked")))
    unkeyed = days.join(first, "employee_id", "left")
    reason = (F.when(F.col("work_date").isNull(), "null_date")
              .when(F.col("_first_from").isNull(), "unknown_employee")
              .when(F.col("work_date") < F.col("_first_from"), "before_first_version")
              .otherwise("outside_versions"))
    return (unkeyed.groupBy(reason.alias("reason"))
            .agg(F.sum("_rows").alias("rows"),
                 F.count_distinct("employee_id").alias("employees"),
                 F.sum("_worked").alias("hours_worked")))

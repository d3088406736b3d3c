"""Warehouse refresh jobs: rebuild or update the dimension, the hours fact and the calendar.

Each job is one entry point taking the inputs, the as-of date and the table locations. The
dimension step runs first; the fact and calendar are written only if it succeeded. A dimension is
checked before it becomes current. Tables live in versioned folders (see ``sources.versioned``), so
a job can replace a table it reads and a stop never exposes a half-written table. A step that finds
nothing to change writes nothing.

Limit on Parquet: the three tables are not committed atomically together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chronodim.functions.dates import as_date
from chronodim.operators import calendar as C
from chronodim.operators import scd2
from chronodim.operators.hours import fact_mark, hours_after, key_hours, rekey_missing
from chronodim.plans.dimension_store import apply_events, read_dimension, replace_dimension
from chronodim.sources import versioned as V
from chronodim.sources.tables import FACT_SCHEMA


FACT_MONTH = "work_month"


def fact_partitions() -> dict:
    """The stored fact is partitioned by work month (``yyyymm``; NULL dates in their own folder)."""
    return {FACT_MONTH: (F.year("work_date") * 100 + F.month("work_date")).cast("int")}


@dataclass(frozen=True)
class Locations:
    """Where the warehouse tables live: versioned roots for dimension, fact and calendar."""

    dimension: str
    fact: str
    calendar: str


def _write_calendar(spark: SparkSession, log: DataFrame, as_of: dt.date, target: str,
                    future_years: int, fiscal_start_month: int) -> None:
    """Commit the rebuilt calendar as the table's next version, unless it is the same already."""
    spec = C.calendar_spec_from_log(log.select("hire_date"), as_of, future_years,
                                    fiscal_start_month)
    cal = C.calendar_dimension(spark, spec)
    if V.current_path(spark, target):
        stored = V.read_current(spark, target, cal.schema)
        if stored.exceptAll(cal).isEmpty() and cal.exceptAll(stored).isEmpty():
            return
    V.commit(cal, target, cal.schema)


def stored_fact_mark(spark: SparkSession, fact_root: str) -> dt.date | None:
    """Latest work date of the stored fact, read from its newest month partition only."""
    path = V.current_path(spark, fact_root)
    if path is None:
        return None
    months = V.partition_values(spark, path, FACT_MONTH)
    if not months:
        return fact_mark(V.read_version(spark, path, FACT_SCHEMA))
    latest = max(int(m) for m in months)
    newest = V.read_version(spark, path).where(F.col(FACT_MONTH) == latest)
    return fact_mark(newest.select("work_date"))


def full_refresh(spark: SparkSession, log: DataFrame, hours: DataFrame, as_of: str | dt.date,
                 locations: Locations, future_years: int = 0, fiscal_start_month: int = 4,
                 check_integrity: bool = True) -> DataFrame:
    """Rebuild the dimension, then (on success) the hours fact and the calendar; return the fact."""
    as_of = as_date(as_of)
    dim = replace_dimension(scd2.to_dimension(scd2.scd2_full(log)), locations.dimension, check_integrity)
    fact = key_hours(hours, dim)
    V.commit(fact, locations.fact, FACT_SCHEMA, fact_partitions())
    _write_calendar(spark, log, as_of, locations.calendar, future_years, fiscal_start_month)
    return V.read_current(spark, locations.fact, FACT_SCHEMA)


def incremental_refresh(spark: SparkSession, log: DataFrame, hours: DataFrame,
                        as_of: str | dt.date, locations: Locations, future_years: int = 0,
                        fiscal_start_month: int = 4, check_integrity: bool = True) -> DataFrame:
    """Apply new events, append newly dated hours, rebuild the calendar; return the fact.

    The dimension writes the buckets of the employees that changed. The fact's mark (latest loaded work date) is
    read before anything is appended; rows dated after it are keyed against the new dimension
    and appended by name. A rerun finds no event after the dimension mark that changes a row and
    no hours after the fact mark, so it writes nothing.
    """
    as_of = as_date(as_of)
    hours_mark = stored_fact_mark(spark, locations.fact)
    marks = scd2.marks(read_dimension(spark, locations.dimension))
    dim = apply_events(log, locations.dimension, marks, check_integrity)
    new_hours = hours_after(hours, hours_mark)
    if not new_hours.isEmpty():
        V.append(key_hours(new_hours, dim), locations.fact, FACT_SCHEMA, fact_partitions())
    _write_calendar(spark, log, as_of, locations.calendar, future_years, fiscal_start_month)
    return V.read_current(spark, locations.fact, FACT_SCHEMA)


def changed_months(changed: DataFrame, month: Column) -> Column | None:
    """Whether ``month`` is one in which ``changed`` has rows; ``None`` if it has no rows at all."""
    months = [r[0] for r in changed.select(fact_partitions()[FACT_MONTH]).distinct().collect()]
    if not months:
        return None
    dated = month.isin([m for m in months if m is not None])
    return dated | month.isNull() if None in months else dated


def rekey_fact(spark: SparkSession, fact_root: str, dim: DataFrame) -> DataFrame:
    """Repair unkeyed facts against ``dim``; read and write anew only the months where one found a version.

    Keyed rows are copied unchanged; the row count is preserved. When no unkeyed row finds a
    version, as in a rerun, nothing is written.
    """
    current = V.read_current(spark, fact_root, StructType([*FACT_SCHEMA.fields, StructField(FACT_MONTH, IntegerType())]))
    found = key_hours(current.where(F.col("employee_sk").isNull()), dim).where(F.col("employee_sk").isNotNull())
    months = changed_months(found, F.col(FACT_MONTH))
    if months is not None:
        V.replace_partitions(rekey_missing(current.where(months), dim), fact_root, FACT_SCHEMA, fact_partitions())
    return V.read_current(spark, fact_root, FACT_SCHEMA)

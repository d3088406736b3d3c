"""Inputs and default parameters shared by the jobs.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds ``hr_event_log.parquet``,
``work_hours.parquet``, ``timesheet_files.parquet`` and ``branch_directory.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.operators import calendar as C
from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.sources.tables import read_source

# Run date of the reports: "today" for relative calendar labels and the as-of month.
AS_OF = dt.date(2026, 6, 30)
# Batches already loaded when an incremental run starts, and the last delivered batch.
LOADED_BATCH = 12
LAST_BATCH = 31
# Employee numbers that many people share: the pool of temporary staff.
SHARED_EMPLOYEES = (999001,)
# First day of staged work hours (start of the daily headcount report).
HOURS_START = dt.date(2019, 1, 1)
# Snapshot date of the attribute snapshot report.
SNAPSHOT_DATE = dt.date(2025, 6, 30)
# First month of the fiscal year.
FISCAL_START_MONTH = 4


def event_log(spark: SparkSession, data_dir: str, max_batch: int | None = None,
              only_batch: int | None = None) -> DataFrame:
    """The HR change log, optionally limited to the batches delivered so far."""
    log = read_source(spark, data_dir, "hr_event_log")
    if max_batch is not None:
        log = log.where(F.col("batch_no") <= max_batch)
    if only_batch is not None:
        log = log.where(F.col("batch_no") == only_batch)
    return log


def work_hours(spark: SparkSession, data_dir: str, max_batch: int | None = None) -> DataFrame:
    hours = read_source(spark, data_dir, "work_hours")
    if max_batch is not None:
        hours = hours.where(F.col("batch_no") <= max_batch)
    return hours


def branch_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "branch_directory")


def timesheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "timesheet_files")


def full_dimension(spark: SparkSession, data_dir: str, max_batch: int | None = None) -> DataFrame:
    """The type-2 dimension rebuilt from the log (up to ``max_batch``), twelve columns."""
    return scd2.to_dimension(scd2.scd2_full(event_log(spark, data_dir, max_batch)))


VERSION_CORE = ["event_seq", "employee_id", "hire_date", "termination_date", "logged_at",
                "valid_from", "valid_to", "is_current"]


def versions(spark: SparkSession, data_dir: str, max_batch: int | None = None,
             attributes: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The dimension's versions without surrogate keys, each identified by its ``event_seq``.

    Same rows, intervals and attributes as ``full_dimension``; reports that never show a
    surrogate key use this and skip the global numbering (a range shuffle and a checkpoint).
    ``attributes`` limits the text columns carried (all four by default): the log is projected
    before de-duplication, so unused wide columns are neither read nor shuffled.
    """
    attrs = list(E.EMPLOYEE.attributes if attributes is None else attributes)
    spec = E.EMPLOYEE
    needed = [spec.seq, spec.key, spec.time, spec.op, spec.ingested, spec.batch,
              spec.hire_date, spec.termination_date, *attrs]
    events = E.distinct_events(event_log(spark, data_dir, max_batch).select(*needed))
    return scd2.version_rows(events).select(*VERSION_CORE, *attrs)


def calendar_spec(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                  legacy: bool = False) -> C.CalendarSpec:
    """Calendar from 1 January of the first hire year to the end of the as-of year."""
    return C.calendar_spec_from_log(event_log(spark, data_dir).select("hire_date"), as_of,
                                    future_years=0, fiscal_start_month=FISCAL_START_MONTH,
                                    legacy=legacy)


def calendar(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
             legacy: bool = False) -> tuple[DataFrame, C.CalendarSpec]:
    spec = calendar_spec(spark, data_dir, as_of, legacy)
    return C.calendar_dimension(spark, spec), spec

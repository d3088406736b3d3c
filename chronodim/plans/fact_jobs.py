"""Hours fact jobs: full and incremental loads, repairs, refresh jobs and staged-hours reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chronodim.operators import hours as H
from chronodim.operators.temporal import point_in_time_join
from chronodim.plans import common
from chronodim.plans import refresh as R
from chronodim.plans.dimension_jobs import (
    K, K2, dimension_ctes, incremental_ctes, stored_full_dimension,
)
from chronodim.sources import timesheets as T
from chronodim.sources import versioned as V
from chronodim.sources.tables import (
    DIMENSION_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, TIMESHEET_FILES_SCHEMA, WORK_HOURS_SCHEMA,
    shared_work_dir,
)


REJECTED_SCHEMA = StructType([*TIMESHEET_FILES_SCHEMA.fields, StructField("reason", StringType())])


def hours_fact_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every staged row against the stored full dimension and replace the fact table."""
    work = shared_work_dir(spark, "fact")
    dim = V.read_version(spark, stored_full_dimension(spark, data_dir, None, work), DIMENSION_SCHEMA)
    path = V.commit(H.key_hours(common.work_hours(spark, data_dir), dim), f"{work}/fact_hours",
                    FACT_SCHEMA, R.fact_partitions())
    return V.read_version(spark, path, FACT_SCHEMA)


def loaded_warehouse(spark: SparkSession, data_dir: str, work: str) -> R.Locations:
    """A warehouse after a full refresh over the first ``K`` batches."""
    loc = R.Locations(f"{work}/dim_employee", f"{work}/fact_hours", f"{work}/dim_calendar")
    R.full_refresh(spark, common.event_log(spark, data_dir, K), common.work_hours(spark, data_dir, K),
                   common.AS_OF, loc, fiscal_start_month=common.FISCAL_START_MONTH)
    return loc


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh over the first batches, then one incremental refresh over all batches."""
    loc = loaded_warehouse(spark, data_dir, shared_work_dir(spark, "refresh"))
    return R.incremental_refresh(spark, common.event_log(spark, data_dir, K2),
                                 common.work_hours(spark, data_dir, K2), common.AS_OF, loc,
                                 fiscal_start_month=common.FISCAL_START_MONTH)


def hours_fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_refresh(spark, data_dir)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    work = shared_work_dir(spark, "refresh")
    loc = R.Locations(f"{work}/dim_employee", f"{work}/fact_hours", f"{work}/dim_calendar")
    return R.full_refresh(spark, common.event_log(spark, data_dir), common.work_hours(spark, data_dir),
                          common.AS_OF, loc, fiscal_start_month=common.FISCAL_START_MONTH)


def hours_fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental fact, then unkeyed rows repaired against the full dimension of the whole log."""
    work = shared_work_dir(spark, "rekey")
    loc = loaded_warehouse(spark, data_dir, work)
    R.incremental_refresh(spark, common.event_log(spark, data_dir, K2),
                          common.work_hours(spark, data_dir, K2), common.AS_OF, loc)
    dim = V.read_version(spark, stored_full_dimension(spark, data_dir, None, work, "dim_now"),
                     DIMENSION_SCHEMA)
    return R.rekey_fact(spark, loc.fact, dim)


def load_corrected_hours(spark: SparkSession, hours: DataFrame, dim: DataFrame, root: str) -> DataFrame:
    """Add delivered ``hours`` and rebuild the fact in which later deliveries replace earlier ones.

    Deliveries are kept at ``<root>/work_hours``, each once, so they may come in any order or again. The
    fact at ``<root>/fact_hours`` depends only on which have come.
    """
    V.append_batches(hours, f"{root}/work_hours", WORK_HOURS_SCHEMA)
    staged = V.read_current(spark, f"{root}/work_hours", WORK_HOURS_SCHEMA)
    kept, others = (point_in_time_join(rows, dim).select(*H.STAGED_COLUMNS, "batch_no", "employee_sk", "copies", "corrected")
                    for rows in H.latest_and_shared(staged, common.SHARED_EMPLOYEES))
    fact = kept.unionByName(others)
    return V.read_version(spark, V.commit(fact, f"{root}/fact_hours", partition_by=R.fact_partitions())).drop(R.FACT_MONTH)


def corrected_hours_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours fact without repeats and replaced deliveries."""
    work = shared_work_dir(spark, "corrected-hours")
    dim = V.read_version(spark, stored_full_dimension(spark, data_dir, None, work), DIMENSION_SCHEMA)
    return load_corrected_hours(spark, common.work_hours(spark, data_dir), dim, work)


def ingest_timesheets(spark: SparkSession, lines: DataFrame, root: str, batch_no: int,
                      ingested_at: dt.datetime) -> DataFrame:
    """Parse delivered timesheet lines and add the valid ones to the staged hours as one batch.

    Tables under ``root``: ``work_hours`` (staged hours, which the fact loads read), ``parsed``
    and ``quarantine`` (rejected lines of all deliveries with their reason). A batch is staged once:
    ingesting the same ``batch_no`` again leaves both tables as they are. Returns the parsed rows.
    """
    parsed = T.parse_timesheet_lines(lines)
    V.append_batches(T.rejected_rows(parsed).withColumn("batch_no", F.lit(batch_no)), f"{root}/quarantine",
                     StructType([*REJECTED_SCHEMA.fields, WORK_HOURS_SCHEMA["batch_no"]]))
    rows = V.read_version(spark, V.commit(T.valid_rows(parsed), f"{root}/parsed"))
    staged = rows.select(*H.STAGED_COLUMNS, F.lit(batch_no).alias("batch_no"),
                         F.lit(ingested_at.isoformat()).cast("timestamp_ntz").alias("ingested_at"),
                         F.col("file_name").alias("source_file"))
    V.append_batches(staged, f"{root}/work_hours", WORK_HOURS_SCHEMA)
    return rows


def timesheet_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered timesheet files, staged as the batch after the last one of the hours."""
    landed = dt.datetime.combine(common.AS_OF + dt.timedelta(days=2), dt.time())
    return ingest_timesheets(spark, common.timesheet_files(spark, data_dir),
                             shared_work_dir(spark, "timesheets"), K2 + 1, landed)


def load_timesheets(spark: SparkSession, lines: DataFrame, dim: DataFrame, root: str) -> DataFrame:
    """Load delivered timesheet files straight into an hours fact; return the stored fact.

    Valid lines go to ``<root>/fact_timesheets`` with the key of the employee's version on that day
    (NULL without one), rejected lines to ``<root>/quarantine``. A file is loaded once: files that a
    table already holds are left out, so a rerun, also after a stop, adds what is missing.
    """
    parsed = T.parse_timesheet_lines(lines)
    keyed = point_in_time_join(T.valid_rows(parsed).select("file_name", "line_no", *H.STAGED_COLUMNS), dim)
    fact_schema = StructType([*TIMESHEET_FILES_SCHEMA.fields[:2], *FACT_SCHEMA.fields])
    for rows, name, schema in ((T.rejected_rows(parsed), "quarantine", REJECTED_SCHEMA),
                               (keyed, "fact_timesheets", fact_schema)):
        known = V.read_current(spark, f"{root}/{name}", schema).select("file_name").distinct()
        V.append(rows.join(known, "file_name", "left_anti"), f"{root}/{name}", schema)
    return V.read_current(spark, f"{root}/fact_timesheets", fact_schema)


def timesheet_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered timesheet files keyed against the dimension of the whole log."""
    work = shared_work_dir(spark, "timesheet-fact")
    dim = V.read_version(spark, stored_full_dimension(spark, data_dir, None, work), DIMENSION_SCHEMA)
    return load_timesheets(spark, common.timesheet_files(spark, data_dir), dim, work)


def duplicate_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.duplicate_days(common.work_hours(spark, data_dir))


def unkeyed_facts_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only whether a fact found a version matters here, so versions keyed by event suffice."""
    versions = common.versions(spark, data_dir, attributes=[])
    fact = (H.key_hours(common.work_hours(spark, data_dir), versions, sk="event_seq")
            .withColumnRenamed("event_seq", "employee_sk"))
    return H.unkeyed_reasons(fact, versions)


# --- reference SQL ------------------------------------------------------------------------------

def fact_ctes(p: str = "") -> str:
    """CTEs ``{p}dim`` and ``fact``: hours keyed against the full dimension."""
    return f"""{dimension_ctes(p=p)},
fact AS (
  SELECT h.employee_id, h.work_date, h.hours_available, h.hours_worked, d.employee_sk
  FROM work_hours h LEFT JOIN {p}dim d ON h.employee_id = d.employee_id
   AND h.work_date BETWEEN d.valid_from AND d.valid_to)"""


FACT_COLS = ", ".join(FACT_COLUMNS)

# Every staged hours row keyed to the version valid on its date.
HOURS_FACT_SQL = f"WITH {fact_ctes()}\nSELECT {FACT_COLS} FROM fact"

# Fact over batches <= 12 keyed against the dimension of those batches, plus rows dated after
# its last work date keyed against the incrementally loaded dimension.
HOURS_FACT_INCREMENTAL_SQL = f"""WITH {incremental_ctes()},
old_fact AS (
  SELECT h.employee_id, h.work_date, h.hours_available, h.hours_worked, d.employee_sk
  FROM work_hours h LEFT JOIN o_dim d ON h.employee_id = d.employee_id
   AND h.work_date BETWEEN d.valid_from AND d.valid_to WHERE h.batch_no <= {K}),
hmark AS (SELECT max(work_date) AS m FROM old_fact),
new_fact AS (
  SELECT h.employee_id, h.work_date, h.hours_available, h.hours_worked, d.employee_sk
  FROM work_hours h LEFT JOIN inc_dim d ON h.employee_id = d.employee_id
   AND h.work_date BETWEEN d.valid_from AND d.valid_to, hmark
  WHERE h.batch_no <= {K2} AND (hmark.m IS NULL OR h.work_date > hmark.m))
SELECT {FACT_COLS} FROM old_fact UNION ALL SELECT {FACT_COLS} FROM new_fact"""

HOURS_FACT_REKEY_SQL = f"""WITH {incremental_ctes()},
{dimension_ctes(p='f_')},
old_fact AS (
  SELECT h.employee_id, h.work_date, h.hours_available, h.hours_worked, d.employee_sk
  FROM work_hours h LEFT JOIN o_dim d ON h.employee_id = d.employee_id
   AND h.work_date BETWEEN d.valid_from AND d.valid_to WHERE h.batch_no <= {K}),
hmark AS (SELECT max(work_date) AS m FROM old_fact),
new_fact AS (
  SELECT h.employee_id, h.work_date, h.hours_available, h.hours_worked, d.employee_sk
  FROM work_hours h LEFT JOIN inc_dim d ON h.employee_id = d.employee_id
   AND h.work_date BETWEEN d.valid_from AND d.valid_to, hmark
  WHERE h.batch_no <= {K2} AND (hmark.m IS NULL OR h.work_date > hmark.m)),
stored AS (SELECT * FROM old_fact UNION ALL SELECT * FROM new_fact)
SELECT s.employee_id, s.work_date, s.hours_available, s.hours_worked,
  coalesce(s.employee_sk, d.employee_sk) AS employee_sk
FROM stored s LEFT JOIN f_dim d ON s.employee_sk IS NULL AND s.employee_id = d.employee_id
  AND s.work_date BETWEEN d.valid_from AND d.valid_to"""

# Latest delivery of each employee and day; shared employee numbers and rows without a date keep all.
CORRECTED_HOURS_FACT_SQL = f"""WITH {dimension_ctes()},
h AS (SELECT *, count(*) AS copies, work_date IS NOT NULL AND employee_id NOT IN (999001) AS replaces
  FROM work_hours GROUP BY ALL),
m AS (SELECT *, max(batch_no) OVER (PARTITION BY employee_id, work_date) AS latest,
    max(batch_no) OVER (PARTITION BY employee_id, work_date, hours_available, hours_worked) AS seen FROM h),
c AS (SELECT *, CAST(replaces AND min(seen) OVER (PARTITION BY employee_id, work_date) < latest AS INTEGER) AS corrected FROM m)
SELECT c.employee_id, work_date, hours_available, hours_worked, batch_no, d.employee_sk, copies, corrected
FROM c LEFT JOIN dim d ON c.employee_id = d.employee_id AND work_date BETWEEN valid_from AND valid_to
WHERE NOT replaces OR batch_no = latest"""

DUPLICATE_HOURS_REPORT_SQL = """SELECT employee_id, work_date, count(*) AS rows,
  count(DISTINCT (hours_available, hours_worked)) AS distinct_values,
  list_sort(list_distinct(list(batch_no))) AS batches
FROM work_hours WHERE work_date IS NOT NULL GROUP BY employee_id, work_date HAVING count(*) >= 2"""

UNKEYED_FACTS_BREAKDOWN_SQL = f"""WITH {fact_ctes()},
firsts AS (SELECT employee_id, min(valid_from) AS first_from FROM dim GROUP BY 1),
u AS (SELECT f.*, CASE WHEN f.work_date IS NULL THEN 'null_date'
                       WHEN x.first_from IS NULL THEN 'unknown_employee'
                       WHEN f.work_date < x.first_from THEN 'before_first_version'
                       ELSE 'outside_versions' END AS reason
      FROM fact f LEFT JOIN firsts x ON f.employee_id = x.employee_id
      WHERE f.employee_sk IS NULL)
SELECT reason, count(*) AS rows, count(DISTINCT employee_id) AS employees,
  sum(hours_worked) AS hours_worked FROM u GROUP BY reason"""

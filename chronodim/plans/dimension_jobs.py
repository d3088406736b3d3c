"""Employee dimension jobs: event selection, keys, intervals, merges, loads and log upkeep.

Incremental loads read their high-water marks from the stored target, so the existing dimension
is written to a table first (as it would be in production) and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.operators.hours import fact_mark, key_hours
from chronodim.operators.keys import dense_keys
from chronodim.plans import common
from chronodim.plans.dimension_store import (
    append_events, apply_events, newest_marks, read_dimension, replace_dimension, stored_loads,
)
from chronodim.sources import versioned as V
from chronodim.sources.tables import (
    DIMENSION_SCHEMA, EVENT_LOG_SCHEMA, FACT_SCHEMA, shared_work_dir,
)

K, K2 = common.LOADED_BATCH, common.LAST_BATCH


# --- storage-backed building blocks ---------------------------------------------------------

def write_dimension(dim: DataFrame, target: str) -> DataFrame:
    """Replace the dimension at ``target`` (a versioned table) and read the new version back.

    The written rows are checked before they become current: a load that would leave an employee
    with two current or two overlapping versions fails, and readers keep the previous version.
    """
    version = V.commit(dim, target, DIMENSION_SCHEMA, check=scd2.assert_integrity)
    return V.read_version(dim.sparkSession, version, DIMENSION_SCHEMA)


def load_full(spark: SparkSession, log: DataFrame, target: str) -> DataFrame:
    """Full load: rebuild from the whole log and replace the stored dimension."""
    return write_dimension(scd2.to_dimension(scd2.scd2_full(log)), target)


def stored_full_dimension(spark: SparkSession, data_dir: str, max_batch: int | None,
                          work: str, name: str = "dim_full") -> str:
    """Write the full load over batches up to ``max_batch`` under ``work``; return the path of
    the committed version."""
    root = f"{work}/{name}"
    load_full(spark, common.event_log(spark, data_dir, max_batch), root)
    return V.current_path(spark, root)


# --- event selection --------------------------------------------------------------------------

# Columns every event selection needs: identity, order, kind and delivery.
EVENT_CORE = ["event_seq", "employee_id", "logged_at", "op", "ingested_at", "batch_no"]


def _events(spark: SparkSession, data_dir: str, max_batch: int | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """Distinct events; ``columns`` (beyond the core ones) projects the log before de-duplication."""
    log = common.event_log(spark, data_dir, max_batch)
    if columns is not None:
        log = log.select(*EVENT_CORE, *[c for c in columns if c not in EVENT_CORE])
    return E.distinct_events(log)


def version_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.version_events(_events(spark, data_dir)).select(
        "event_seq", "employee_id", "name", "branch", "department", "job_title", "hire_date",
        "termination_date", "op", "logged_at", "effective_date")


def termination_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.termination_events(_events(spark, data_dir, columns=["termination_date"]))


def next_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_next_event(_events(spark, data_dir, columns=[])).select(
        "event_seq", "employee_id", "op", "logged_at", "next_logged_at", "next_op")


def _new_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Events after the mark of the stored dimension over the loaded batches, and its max key."""
    work = shared_work_dir(spark, "marks")
    existing = V.read_version(spark, stored_full_dimension(spark, data_dir, K, work), DIMENSION_SCHEMA)
    mark, max_sk = scd2.marks(existing)
    log = common.event_log(spark, data_dir, K2).select(*EVENT_CORE)
    return E.new_events(log, mark), max_sk


def events_after_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    new, _ = _new_events(spark, data_dir)
    return new.select("event_seq", "employee_id", "op", "logged_at")


def first_new_event_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    new, _ = _new_events(spark, data_dir)
    return E.first_event_per_key(new, columns=["event_seq", "employee_id", "op", "logged_at"])


# --- keys and intervals -----------------------------------------------------------------------

def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = E.version_events(_events(spark, data_dir, columns=[])).select(
        "event_seq", "employee_id", "logged_at")
    return dense_keys(versions, E.EMPLOYEE.global_order, "employee_sk").select(
        "event_seq", "employee_sk")


def surrogate_keys_continued(spark: SparkSession, data_dir: str) -> DataFrame:
    new, max_sk = _new_events(spark, data_dir)
    versions = E.version_events(new).select("event_seq", "employee_id", "logged_at")
    return dense_keys(versions, E.EMPLOYEE.global_order, "employee_sk", offset=max_sk).select(
        "event_seq", "employee_sk")


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.validity_intervals(_events(spark, data_dir, columns=[])).select(
        "event_seq", "employee_id", "valid_from", "valid_to", "is_current")


def apply_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions from ``validity_intervals``, closed by the terminations that follow them."""
    events = _events(spark, data_dir)
    intervals = scd2.validity_intervals(events)
    keyed = dense_keys(intervals, E.EMPLOYEE.global_order, "employee_sk")
    terms = E.termination_events(events)
    return scd2.to_dimension(scd2.apply_terminations(keyed, terms))


def expire_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    work = shared_work_dir(spark, "expire")
    existing = V.read_version(spark, stored_full_dimension(spark, data_dir, K, work), DIMENSION_SCHEMA)
    mark, _ = scd2.marks(existing)
    new = E.new_events(common.event_log(spark, data_dir, K2), mark)
    first = E.first_event_per_key(new, columns=["employee_id", "logged_at", "event_seq", "op"])
    return scd2.expire_current(existing, first).select(*DIMENSION_SCHEMA.fieldNames())


# --- selections over the dimension ------------------------------------------------------------

def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.current_versions(common.full_dimension(spark, data_dir))


def hire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.hire_versions(common.full_dimension(spark, data_dir))


def terminated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.terminated_versions(common.full_dimension(spark, data_dir))


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = common.full_dimension(spark, data_dir)
    return scd2.ordered_history(dim).select("employee_sk", "employee_id", "logged_at", "position")


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks of the dimension and fact loaded from the first batches, read from storage."""
    work = shared_work_dir(spark, "marks")
    dim = V.read_version(spark, stored_full_dimension(spark, data_dir, K, work), DIMENSION_SCHEMA)
    fact_path = V.commit(key_hours(common.work_hours(spark, data_dir, K), dim),
                         f"{work}/fact_hours", FACT_SCHEMA)
    fact = V.read_version(spark, fact_path, FACT_SCHEMA)
    max_logged_at, _ = scd2.marks(dim)
    max_sk = dim.agg(F.max("employee_sk")).first()[0]
    max_work_date = fact_mark(fact)
    return spark.createDataFrame(
        [(max_logged_at, max_sk, max_work_date)],
        "max_logged_at TIMESTAMP_NTZ, max_employee_sk BIGINT, max_work_date DATE")


# --- loads ------------------------------------------------------------------------------------

def employee_dim_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    target = shared_work_dir(spark, "dimension") + "/dim_employee"
    return load_full(spark, common.event_log(spark, data_dir), target)


def incremental_from_batches(spark: SparkSession, data_dir: str, loaded: int = K,
                             last: int = K2, work: str | None = None) -> str:
    """Full load over ``batch_no <= loaded``, then one incremental run over ``<= last``, in place."""
    root = f"{work or shared_work_dir(spark, 'incremental')}/dim_employee"
    existing = replace_dimension(common.full_dimension(spark, data_dir, loaded), root)
    apply_events(common.event_log(spark, data_dir, last), root, scd2.marks(existing))
    return root


def employee_dim_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dimension(spark, incremental_from_batches(spark, data_dir))


def employee_dim_incremental_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental step applied twice with the same input; the second run changes nothing."""
    root = incremental_from_batches(spark, data_dir)
    return apply_events(common.event_log(spark, data_dir, K2), root, scd2.marks(read_dimension(spark, root)))


def replay_batches(spark: SparkSession, data_dir: str, work: str,
                   first_batch: int = 1, last_batch: int = K2) -> DataFrame:
    """Full load of the first batch, then one incremental run per later batch, in order.

    Each batch is one load of the dimension under ``work``, so the state after every batch stays readable
    and a load writes only what its batch changes. A restart resumes after the last published load.
    Marks only grow, so events up to the present one are never applied: the later ones are stored by batch
    first, and no step reads the whole log.
    """
    root = f"{work}/dim_employee"
    if not stored_loads(spark, root):
        first = common.event_log(spark, data_dir, only_batch=first_batch)
        replace_dimension(scd2.to_dimension(scd2.scd2_full(first)), root)
    left = range(first_batch + stored_loads(spark, root), last_batch + 1)
    if left:
        marks = scd2.marks(read_dimension(spark, root))
        ahead = V.commit(E.after_mark(common.event_log(spark, data_dir, last_batch), marks[0]), f"{work}/events_ahead",
                         EVENT_LOG_SCHEMA, {"batch_no": F.col("batch_no")})
        events = V.read_version(spark, ahead, EVENT_LOG_SCHEMA)
    for k in left:
        append_events(events.where(F.col("batch_no") <= k), root, marks, always=True)
        marks = newest_marks(spark, root, marks)
    return read_dimension(spark, root, last_batch - first_batch + 1)


def employee_dim_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_batches(spark, data_dir, shared_work_dir(spark, "replay"))


def dimension_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariants per employee; versions keyed by event (no surrogate key is shown)."""
    return scd2.integrity_report(common.versions(spark, data_dir, attributes=[]),
                                 version_key="event_seq")


# --- log upkeep -------------------------------------------------------------------------------

def append_batch(spark: SparkSession, log_path: str, batch: DataFrame) -> list[int]:
    """Append delivered batches to the stored log, each at most once; return the batches added."""
    return V.append_batches(batch, log_path, EVENT_LOG_SCHEMA)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return V.read_current(spark, log_path, EVENT_LOG_SCHEMA)


def compact_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Replace the stored log by the first delivery of each of its events.

    The compacted log is the table's next version, so later batches are appended to it and loads
    read it; a stop leaves the log as it was.
    """
    V.commit(E.first_delivery(read_log(spark, log_path)), log_path, EVENT_LOG_SCHEMA,
             {"batch_no": F.col("batch_no")})
    return read_log(spark, log_path)


def event_log_batch_append(spark: SparkSession, data_dir: str, batch_no: int = K2) -> DataFrame:
    log_path = shared_work_dir(spark, "event_log") + "/hr_event_log"
    source = common.event_log(spark, data_dir)
    append_batch(spark, log_path, source.where(F.col("batch_no") < batch_no))
    new_batch = source.where(F.col("batch_no") == batch_no)
    append_batch(spark, log_path, new_batch)
    append_batch(spark, log_path, new_batch)
    return read_log(spark, log_path)


def event_log_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivered log, then compact it in place to one row per event."""
    log_path = shared_work_dir(spark, "event_log") + "/hr_event_log"
    append_batch(spark, log_path, common.event_log(spark, data_dir))
    return compact_log(spark, log_path)


def validate_and_quarantine(spark: SparkSession, log: DataFrame, target: str) -> DataFrame:
    """Write rejected rows to ``<target>/quarantine`` and counts per rule to
    ``<target>/rule_counts``; return the (event_seq, ingested_at, employee_id, rule) report."""
    report = V.commit(E.validate_log(log).select("event_seq", "ingested_at", "employee_id",
                                                 "rule"), f"{target}/report")
    rules = V.read_version(spark, report)
    V.commit(E.quarantine(log, rules), f"{target}/quarantine")
    V.commit(E.rule_counts(rules), f"{target}/rule_counts")
    return rules


def event_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_and_quarantine(spark, common.event_log(spark, data_dir),
                                   shared_work_dir(spark, "validation"))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.event_log(spark, data_dir).select("batch_no", F.col("logged_at").alias("v"))
    hours = (common.work_hours(spark, data_dir).select("batch_no", F.col("work_date").alias("v")))
    return E.late_arrivals(log, "v", source="hr_event_log").unionByName(
        E.late_arrivals(hours, "v", source="work_hours"))


# --- reference SQL ------------------------------------------------------------------------------

def dimension_ctes(batch_filter: str = "", p: str = "") -> str:
    """CTEs ``{p}events``, ``{p}versions`` and ``{p}dim``: the full load over the filtered log."""
    return f"""
{p}events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_seq ORDER BY ingested_at, batch_no) AS rn
    FROM hr_event_log WHERE op IS NOT NULL {batch_filter}) WHERE rn = 1),
{p}nexts AS (
  SELECT *, lead(logged_at) OVER w AS next_at, lead(op) OVER w AS next_op
  FROM {p}events WINDOW w AS (PARTITION BY employee_id ORDER BY logged_at, event_seq)),
{p}versions AS (
  SELECT *, CAST(logged_at AS DATE) AS valid_from,
    coalesce(CAST(CAST(next_at AS DATE) - 1 AS DATE), DATE '9999-12-31') AS valid_to,
    CAST(next_at IS NULL AS INTEGER) AS is_current,
    CASE WHEN next_op = 'TERMINATE' THEN CAST(CAST(next_at AS DATE) - 1 AS DATE)
         ELSE termination_date END AS term_date
  FROM {p}nexts WHERE op <> 'TERMINATE'),
{p}dim AS (
  SELECT CAST(row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS BIGINT) AS employee_sk,
    employee_id, name, branch, department, job_title, hire_date, term_date AS termination_date,
    logged_at, valid_from, valid_to, is_current, event_seq
  FROM {p}versions)"""


DIM_COLS = ("employee_sk, employee_id, name, branch, department, job_title, hire_date, "
            "termination_date, logged_at, valid_from, valid_to, is_current")

# The full load over the whole log.
EMPLOYEE_DIM_SQL = f"WITH {dimension_ctes()}\nSELECT {DIM_COLS} FROM dim"


def incremental_ctes(loaded: int = K, last: int = K2) -> str:
    """CTEs ending in ``inc_dim``: full load over ``<= loaded`` plus one incremental run."""
    return f"""{dimension_ctes(f'AND batch_no <= {loaded}', 'o_')},
{dimension_ctes(f'AND batch_no <= {last}', 'n_').split('n_nexts AS')[0].rstrip().rstrip(',')},
mark AS (SELECT max(logged_at) AS m, coalesce(max(employee_sk), 0) AS k FROM o_dim),
new_events AS (SELECT e.* FROM n_events e, mark WHERE mark.m IS NULL OR e.logged_at > mark.m),
new_nexts AS (
  SELECT *, lead(logged_at) OVER w AS next_at, lead(op) OVER w AS next_op,
    row_number() OVER w AS key_rank
  FROM new_events WINDOW w AS (PARTITION BY employee_id ORDER BY logged_at, event_seq)),
first_new AS (SELECT employee_id, logged_at AS f_at, op AS f_op FROM new_nexts WHERE key_rank = 1),
inserted AS (
  SELECT CAST((SELECT k FROM mark) + row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS BIGINT) AS employee_sk,
    employee_id, name, branch, department, job_title, hire_date,
    CASE WHEN next_op = 'TERMINATE' THEN CAST(CAST(next_at AS DATE) - 1 AS DATE) ELSE termination_date END AS termination_date,
    logged_at, CAST(logged_at AS DATE) AS valid_from,
    coalesce(CAST(CAST(next_at AS DATE) - 1 AS DATE), DATE '9999-12-31') AS valid_to,
    CAST(next_at IS NULL AS INTEGER) AS is_current
  FROM new_nexts WHERE op <> 'TERMINATE'),
expired AS (
  SELECT d.employee_sk, d.employee_id, d.name, d.branch, d.department, d.job_title, d.hire_date,
    CASE WHEN f.f_at IS NOT NULL AND d.is_current = 1 AND f.f_op = 'TERMINATE'
         THEN CAST(CAST(f.f_at AS DATE) - 1 AS DATE) ELSE d.termination_date END AS termination_date,
    d.logged_at, d.valid_from,
    CASE WHEN f.f_at IS NOT NULL AND d.is_current = 1 THEN CAST(CAST(f.f_at AS DATE) - 1 AS DATE)
         ELSE d.valid_to END AS valid_to,
    CASE WHEN f.f_at IS NOT NULL AND d.is_current = 1 THEN 0 ELSE d.is_current END AS is_current
  FROM o_dim d LEFT JOIN first_new f ON d.employee_id = f.employee_id),
inc_dim AS (SELECT * FROM expired UNION ALL SELECT * FROM inserted)"""


# Full load over batches 1..12 followed by one incremental run over batches 1..31.
EMPLOYEE_DIM_INCREMENTAL_SQL = f"WITH {incremental_ctes()}\nSELECT {DIM_COLS} FROM inc_dim"

# Distinct events (first delivery of each event with an operation).
EVENTS_CTE = dimension_ctes().split("nexts AS")[0].rstrip().rstrip(",")

VERSION_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_seq, employee_id, name, branch, department, job_title, hire_date, termination_date,
  op, logged_at, CAST(logged_at AS DATE) AS effective_date
FROM events WHERE op <> 'TERMINATE'"""

TERMINATION_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_seq, employee_id, logged_at, CAST(logged_at AS DATE) AS effective_date,
  CAST(CAST(logged_at AS DATE) - 1 AS DATE) AS stored_termination_date,
  termination_date AS logged_termination_date
FROM events WHERE op = 'TERMINATE'"""

NEXT_EVENT_TIME_SQL = f"""WITH {EVENTS_CTE}
SELECT event_seq, employee_id, op, logged_at,
  lead(logged_at) OVER w AS next_logged_at, lead(op) OVER w AS next_op
FROM events WINDOW w AS (PARTITION BY employee_id ORDER BY logged_at, event_seq)"""

SURROGATE_KEYS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_seq, CAST(row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS BIGINT) AS employee_sk
FROM events WHERE op <> 'TERMINATE'"""

VALIDITY_INTERVALS_SQL = f"""WITH {EVENTS_CTE},
v AS (SELECT *, lead(logged_at) OVER (PARTITION BY employee_id ORDER BY logged_at, event_seq) AS nxt
      FROM events WHERE op <> 'TERMINATE')
SELECT event_seq, employee_id, CAST(logged_at AS DATE) AS valid_from,
  coalesce(CAST(CAST(nxt AS DATE) - 1 AS DATE), DATE '9999-12-31') AS valid_to,
  CAST(nxt IS NULL AS INTEGER) AS is_current
FROM v"""

CURRENT_VERSIONS_SQL = f"WITH {dimension_ctes()}\nSELECT {DIM_COLS} FROM dim WHERE is_current = 1"
HIRE_VERSIONS_SQL = (f"WITH {dimension_ctes()}\nSELECT {DIM_COLS} FROM dim "
                     "WHERE hire_date IS NOT NULL AND hire_date = valid_from")
TERMINATED_VERSIONS_SQL = (f"WITH {dimension_ctes()}\nSELECT {DIM_COLS} FROM dim "
                           "WHERE termination_date IS NOT NULL")
ORDERED_HISTORY_SQL = f"""WITH {dimension_ctes()}
SELECT employee_sk, employee_id, logged_at,
  CAST(row_number() OVER (ORDER BY logged_at, employee_sk) AS BIGINT) AS position FROM dim"""

EVENTS_AFTER_HIGH_WATER_MARK_SQL = f"""WITH {incremental_ctes()}
SELECT event_seq, employee_id, op, logged_at FROM new_events"""

FIRST_NEW_EVENT_PER_EMPLOYEE_SQL = f"""WITH {incremental_ctes()}
SELECT event_seq, employee_id, op, logged_at FROM new_nexts WHERE key_rank = 1"""

SURROGATE_KEYS_CONTINUED_SQL = f"""WITH {incremental_ctes()}
SELECT event_seq, CAST((SELECT k FROM mark) + row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS BIGINT) AS employee_sk
FROM new_events WHERE op <> 'TERMINATE'"""

EXPIRE_CURRENT_VERSIONS_SQL = f"""WITH {incremental_ctes()}
SELECT d.employee_sk, d.employee_id, d.name, d.branch, d.department, d.job_title, d.hire_date,
  d.termination_date, d.logged_at, d.valid_from,
  CASE WHEN f.f_at IS NOT NULL AND d.is_current = 1 THEN CAST(CAST(f.f_at AS DATE) - 1 AS DATE) ELSE d.valid_to END AS valid_to,
  CASE WHEN f.f_at IS NOT NULL AND d.is_current = 1 THEN 0 ELSE d.is_current END AS is_current
FROM o_dim d LEFT JOIN first_new f ON d.employee_id = f.employee_id"""

HIGH_WATER_MARKS_SQL = f"""WITH {incremental_ctes()},
hours_k AS (SELECT * FROM work_hours WHERE batch_no <= {K})
SELECT (SELECT max(logged_at) FROM o_dim) AS max_logged_at,
  (SELECT max(employee_sk) FROM o_dim) AS max_employee_sk,
  (SELECT max(work_date) FROM hours_k) AS max_work_date"""

APPLY_TERMINATIONS_SQL = f"""WITH {EVENTS_CTE},
v AS (SELECT *, lead(logged_at) OVER (PARTITION BY employee_id ORDER BY logged_at, event_seq) AS nxt
      FROM events WHERE op <> 'TERMINATE'),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS BIGINT) AS employee_sk,
        CAST(logged_at AS DATE) AS valid_from,
        coalesce(CAST(CAST(nxt AS DATE) - 1 AS DATE), DATE '9999-12-31') AS vt,
        CAST(nxt IS NULL AS INTEGER) AS cur FROM v),
t AS (SELECT employee_id, logged_at FROM events WHERE op = 'TERMINATE'),
hit AS (SELECT k.employee_sk, min(t.logged_at) AS ft FROM k JOIN t
          ON k.employee_id = t.employee_id AND t.logged_at >= k.logged_at
        WHERE k.cur = 1 GROUP BY k.employee_sk)
SELECT k.employee_sk, employee_id, name, branch, department, job_title, hire_date,
  CASE WHEN ft IS NOT NULL THEN CAST(CAST(ft AS DATE) - 1 AS DATE) ELSE termination_date END AS termination_date,
  logged_at, valid_from,
  CASE WHEN ft IS NOT NULL THEN CAST(CAST(ft AS DATE) - 1 AS DATE) ELSE vt END AS valid_to,
  CASE WHEN ft IS NOT NULL THEN 0 ELSE cur END AS is_current
FROM k LEFT JOIN hit ON k.employee_sk = hit.employee_sk"""

EVENT_LOG_DEDUP_MERGE_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_seq ORDER BY ingested_at, batch_no) AS rn
  FROM hr_event_log) WHERE rn = 1"""

EVENT_LOG_BATCH_APPEND_SQL = "SELECT * FROM hr_event_log WHERE batch_no <= 31"

DIMENSION_INTEGRITY_REPORT_SQL = f"""WITH {dimension_ctes()},
proper AS (SELECT * FROM dim WHERE valid_to >= valid_from),
pairs AS (SELECT a.employee_id, count(*) AS n FROM proper a JOIN proper b
            ON a.employee_id = b.employee_id AND a.employee_sk < b.employee_sk
           AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to GROUP BY a.employee_id),
per_key AS (SELECT employee_id, CAST(count(*) FILTER (WHERE is_current = 1) AS BIGINT) AS current,
              CAST(count(*) FILTER (WHERE valid_to < valid_from) AS BIGINT) AS inverted
            FROM dim GROUP BY employee_id)
SELECT p.employee_id, p.current, p.inverted, CAST(coalesce(q.n, 0) AS BIGINT) AS overlapping_pairs
FROM per_key p LEFT JOIN pairs q ON p.employee_id = q.employee_id
WHERE p.current > 1 OR p.inverted > 0 OR coalesce(q.n, 0) > 0"""

LATE_ARRIVALS_REPORT_SQL = """WITH
src AS (SELECT 'hr_event_log' AS source, batch_no, CAST(logged_at AS TIMESTAMP) AS v FROM hr_event_log
        UNION ALL SELECT 'work_hours', batch_no, CAST(work_date AS TIMESTAMP) FROM work_hours),
per_batch AS (SELECT source, batch_no, max(v) AS bmax, count(*) AS total_rows FROM src GROUP BY 1, 2),
marks AS (SELECT source, batch_no, total_rows,
            max(bmax) OVER (PARTITION BY source ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM per_batch)
SELECT m.source, CAST(m.batch_no AS INTEGER) AS batch_no,
  CAST((SELECT count(*) FROM src s WHERE s.source = m.source AND s.batch_no = m.batch_no AND s.v <= m.mark) AS BIGINT) AS late_rows,
  CAST(m.total_rows AS BIGINT) AS total_rows
FROM marks m WHERE m.batch_no >= 2"""

EVENT_LOG_VALIDATION_SQL = """WITH
log AS (SELECT *, count(*) OVER (PARTITION BY event_seq, employee_id, name, branch, department, job_title,
          hire_date, termination_date, op, logged_at, batch_no, ingested_at) AS copies FROM hr_event_log),
fi AS (SELECT event_seq, min(ingested_at) AS first_ingest FROM hr_event_log GROUP BY 1),
fh AS (SELECT employee_id, min(logged_at) AS first_hire FROM hr_event_log WHERE op = 'HIRE' GROUP BY 1),
bm AS (SELECT batch_no, max(logged_at) AS bmax FROM hr_event_log GROUP BY 1),
pm AS (SELECT batch_no, max(bmax) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark FROM bm),
j AS (SELECT l.*, fi.first_ingest, fh.first_hire, pm.prior_mark FROM log l
        LEFT JOIN fi ON l.event_seq = fi.event_seq LEFT JOIN fh ON l.employee_id = fh.employee_id
        LEFT JOIN pm ON l.batch_no = pm.batch_no),
r AS (
  SELECT event_seq, ingested_at, employee_id, 'op_null' AS rule FROM j WHERE op IS NULL
  UNION ALL SELECT event_seq, ingested_at, employee_id, 'op_unknown' FROM j
    WHERE op IS NOT NULL AND op NOT IN ('HIRE', 'CHANGE', 'TERMINATE')
  UNION ALL SELECT event_seq, ingested_at, employee_id, 'repeat' FROM j WHERE copies > 1
  UNION ALL SELECT event_seq, ingested_at, employee_id, 'redelivered' FROM j WHERE ingested_at > first_ingest
  UNION ALL SELECT event_seq, ingested_at, employee_id, 'before_hire' FROM j
    WHERE op IN ('CHANGE', 'TERMINATE') AND (first_hire IS NULL OR logged_at < first_hire)
  UNION ALL SELECT event_seq, ingested_at, employee_id, 'late' FROM j WHERE logged_at <= prior_mark)
SELECT DISTINCT event_seq, ingested_at, employee_id, rule FROM r"""

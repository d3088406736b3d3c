"""Dimension jobs beside the change log: from full snapshots, and with what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronodim.operators.as_known import dimension_as_known
from chronodim.operators.snapshots import versions_from_snapshots
from chronodim.plans import common
from chronodim.sources import versioned as V
from chronodim.sources.tables import shared_work_dir

SNAPSHOT_ATTRIBUTES = ["name", "branch", "department", "job_title", "hire_date"]


def load_snapshots(spark: SparkSession, snapshots: DataFrame, target: str) -> DataFrame:
    """Replace the dimension at ``target`` by the versions of ``snapshots`` (with ``snapshot_date``)."""
    return V.read_version(spark, V.commit(versions_from_snapshots(snapshots, SNAPSHOT_ATTRIBUTES), target))


def employee_dim_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the log with the deliveries between which it looked that way."""
    target = shared_work_dir(spark, "as-known") + "/dim_employee"
    return V.read_version(spark, V.commit(dimension_as_known(common.event_log(spark, data_dir)), target))


# Each state is built anew from the deliveries up to it; equal neighbours are then joined.
EMPLOYEE_DIM_AS_KNOWN_SQL = """WITH batches AS (SELECT batch_no AS k, row_number() OVER (ORDER BY batch_no) AS i
  FROM (SELECT DISTINCT batch_no FROM hr_event_log)),
events AS (SELECT * FROM (SELECT k, i, h.*, row_number() OVER (PARTITION BY k, event_seq ORDER BY ingested_at, batch_no) AS rn
  FROM batches JOIN hr_event_log h ON h.batch_no <= k WHERE op IS NOT NULL) WHERE rn = 1),
nexts AS (SELECT *, lead(logged_at) OVER w AS next_at, lead(op) OVER w AS next_op
  FROM events WINDOW w AS (PARTITION BY k, employee_id ORDER BY logged_at, event_seq)),
states AS (SELECT i, k, event_seq, employee_id, name, branch, department, job_title, hire_date,
    CASE WHEN next_op = 'TERMINATE' THEN CAST(CAST(next_at AS DATE) - 1 AS DATE) ELSE termination_date END AS termination_date,
    logged_at, CAST(logged_at AS DATE) AS valid_from,
    coalesce(CAST(CAST(next_at AS DATE) - 1 AS DATE), DATE '9999-12-31') AS valid_to,
    CAST(next_at IS NULL AS INTEGER) AS is_current
  FROM nexts WHERE op <> 'TERMINATE'),
marked AS (SELECT *, CASE WHEN lag(i) OVER w = i - 1
    AND lag((termination_date, valid_to, is_current)) OVER w IS NOT DISTINCT FROM (termination_date, valid_to, is_current)
    THEN 0 ELSE 1 END AS fresh FROM states WINDOW w AS (PARTITION BY event_seq ORDER BY i)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY event_seq ORDER BY i) AS run FROM marked)
SELECT event_seq AS version_event_seq, CAST(min(k) AS INTEGER) AS known_from,
  CAST(CASE WHEN max(i) < (SELECT max(i) FROM batches) THEN max(k) END AS INTEGER) AS known_to,
  employee_id, name, branch, department, job_title, hire_date, termination_date, logged_at, valid_from, valid_to, is_current
FROM runs GROUP BY event_seq, run, employee_id, name, branch, department, job_title, hire_date, termination_date, logged_at,
  valid_from, valid_to, is_current"""

"""Repair of the dimension and the hours fact after late deliveries.

Incremental loads leave out events and hours dated at or before their marks. The repair adds them and
corrects every fact key, without changing the key of a stored version. For that, the stored dimension
keeps the event that each version came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.operators.hours import STAGED_COLUMNS, fact_mark, hours_after, key_hours
from chronodim.operators.keys import dense_keys
from chronodim.operators.temporal import point_in_time_join
from chronodim.plans import common
from chronodim.plans.dimension_jobs import K, K2, dimension_ctes
from chronodim.plans.refresh import FACT_MONTH, changed_months, fact_partitions
from chronodim.sources import versioned as V
from chronodim.sources.tables import (
    DIMENSION_SCHEMA, EVENT_LOG_SCHEMA, FACT_SCHEMA, WORK_HOURS_SCHEMA, shared_work_dir,
)

TRACED_DIMENSION_SCHEMA = StructType([*DIMENSION_SCHEMA.fields, EVENT_LOG_SCHEMA["event_seq"]])
_OLD_KEY = StructField("old_employee_sk", FACT_SCHEMA["employee_sk"].dataType)
REPAIRED_SCHEMA = StructType([*[WORK_HOURS_SCHEMA[c] for c in STAGED_COLUMNS], _OLD_KEY, FACT_SCHEMA["employee_sk"],
                              StructField("change", StringType())])


def repaired_versions(stored: DataFrame, log: DataFrame) -> DataFrame:
    """The versions of the whole log; stored ones keep their keys, missed ones are numbered after them."""
    events = E.distinct_events(log.select("event_seq", "employee_id", "logged_at", "op", "ingested_at", "batch_no"))
    keys = stored.select("event_seq", scd2.SK)
    missed = (E.version_events(events).select(*E.EMPLOYEE.global_order)
              .join(keys, "event_seq", "left_anti"))
    added = dense_keys(missed, E.EMPLOYEE.global_order, scd2.SK, offset=scd2.marks(stored)[1])
    return (scd2.log_versions(log).join(keys.unionByName(added.select("event_seq", scd2.SK)), "event_seq")
            .select(*TRACED_DIMENSION_SCHEMA.fieldNames()))


def repaired_hours(fact: DataFrame, hours: DataFrame, dim: DataFrame) -> DataFrame:
    """Every row of ``hours`` with its key in ``dim``, its key in the stored ``fact`` and the ``change``.

    Rows have no identity and repeat. So all rows of the fact keep their stored keys, and as many equal rows
    as ``hours`` holds beyond them are ``added``. ``hours`` must hold all rows of the fact.
    """
    n = F.col("n")
    both = hours.select(*STAGED_COLUMNS, F.lit(1).alias("n")).union(fact.select(*STAGED_COLUMNS, F.lit(-1).alias("n")))
    # Most rows are on both sides and cancel out: one number for each is all that a task has to hold.
    missed = both.repartition(*STAGED_COLUMNS).groupBy(*STAGED_COLUMNS).agg(F.sum("n").alias("n")).where(n > 0)
    added = (missed.withColumn("_copy", F.explode(F.sequence(F.lit(1), n.cast("int"))))
             .select(*STAGED_COLUMNS, F.lit(None).cast("bigint").alias("old_employee_sk"), F.lit(True).alias("added")))
    loaded = fact.select(*STAGED_COLUMNS, F.col("employee_sk").alias("old_employee_sk"), F.lit(False).alias("added"))
    change = (F.when(F.col("added"), "added")
              .when(F.col("old_employee_sk").eqNullSafe(F.col("employee_sk")), "kept").otherwise("rekeyed"))
    return point_in_time_join(loaded.union(added), dim).withColumn("change", change).select(*REPAIRED_SCHEMA.fieldNames())


def backfill(spark: SparkSession, log: DataFrame, hours: DataFrame, dimension: str, fact: str, report: str) -> DataFrame:
    """Repair the tables at ``dimension`` and ``fact``; return the fact's rows with what became of each.

    The returned rows are kept at ``report``. Of the fact, only months with a repair are written; a table
    that needs none is not written.
    """
    stored = V.read_current(spark, dimension, TRACED_DIMENSION_SCHEMA)
    path = V.commit(repaired_versions(stored, log), f"{report}/versions", TRACED_DIMENSION_SCHEMA,
                    check=scd2.assert_integrity)
    dim = V.read_version(spark, path, TRACED_DIMENSION_SCHEMA)
    if not dim.exceptAll(stored).isEmpty():
        V.commit(dim, dimension, TRACED_DIMENSION_SCHEMA)
    rows = V.read_version(spark, V.commit(repaired_hours(V.read_current(spark, fact, FACT_SCHEMA), hours, dim),
                                          f"{report}/hours", REPAIRED_SCHEMA), REPAIRED_SCHEMA)
    months = changed_months(rows.where(F.col("change") != "kept"), fact_partitions()[FACT_MONTH])
    if months is not None:
        V.replace_partitions(rows.where(months), fact, FACT_SCHEMA, fact_partitions())
    return rows


def load_with_events(spark: SparkSession, data_dir: str, dimension: str, fact: str) -> None:
    """A full load of the first deliveries and an incremental one of the rest; versions keep their events."""
    first = scd2.scd2_full(common.event_log(spark, data_dir, K))
    stored = V.read_version(spark, V.commit(first, dimension, TRACED_DIMENSION_SCHEMA), TRACED_DIMENSION_SCHEMA)
    V.commit(key_hours(common.work_hours(spark, data_dir, K), stored), fact, FACT_SCHEMA, fact_partitions())
    grown = scd2.scd2_incremental(stored, common.event_log(spark, data_dir, K2),
                                  columns=TRACED_DIMENSION_SCHEMA.fieldNames())
    dim = V.read_version(spark, V.commit(grown, dimension, TRACED_DIMENSION_SCHEMA), TRACED_DIMENSION_SCHEMA)
    later = hours_after(common.work_hours(spark, data_dir, K2), fact_mark(V.read_current(spark, fact, FACT_SCHEMA)))
    V.append(key_hours(later, dim), fact, FACT_SCHEMA, fact_partitions())


def late_data_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load as usual, then repair what the late deliveries missed."""
    work = shared_work_dir(spark, "backfill")
    dimension, fact = f"{work}/dim_employee", f"{work}/fact_hours"
    load_with_events(spark, data_dir, dimension, fact)
    return backfill(spark, common.event_log(spark, data_dir, K2), common.work_hours(spark, data_dir, K2),
                    dimension, fact, f"{work}/repairs")


def _keyed(hours: str, dim: str) -> str:
    return f"""SELECT h.employee_id, h.work_date, h.hours_available, h.hours_worked, d.employee_sk
  FROM {hours} h LEFT JOIN {dim} d ON h.employee_id = d.employee_id AND h.work_date BETWEEN d.valid_from AND d.valid_to"""


# Stored keys by event, the repaired dimension, and equal fact rows told apart by their number.
LATE_DATA_BACKFILL_SQL = f"""WITH {dimension_ctes(f'AND batch_no <= {K}', 'o_')},
{dimension_ctes(f'AND batch_no <= {K2}', 'f_')},
mark AS (SELECT max(logged_at) AS m, coalesce(max(employee_sk), 0) AS k FROM o_dim),
later AS (SELECT event_seq, (SELECT k FROM mark) + row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS employee_sk
  FROM f_versions, mark WHERE logged_at > m OR m IS NULL),
stored AS (SELECT event_seq, employee_sk FROM o_dim UNION ALL SELECT * FROM later),
missed AS (SELECT event_seq, (SELECT coalesce(max(employee_sk), 0) FROM stored)
    + row_number() OVER (ORDER BY logged_at, employee_id, event_seq) AS employee_sk
  FROM f_versions WHERE event_seq NOT IN (SELECT event_seq FROM stored)),
repaired AS (SELECT v.employee_id, v.valid_from, v.valid_to, k.employee_sk
  FROM f_versions v JOIN (SELECT * FROM stored UNION ALL SELECT * FROM missed) k USING (event_seq)),
f_new AS (SELECT f.event_seq, f.employee_id, f.logged_at, f.op FROM f_events f, mark WHERE f.logged_at > m OR m IS NULL),
n_next AS (SELECT *, lead(logged_at) OVER (PARTITION BY employee_id ORDER BY logged_at, event_seq) AS next_at FROM f_new),
firsts AS (SELECT employee_id, min(logged_at) AS first_at FROM f_new GROUP BY 1),
inc AS (SELECT employee_id, valid_from, CASE WHEN is_current = 1 AND first_at IS NOT NULL THEN CAST(CAST(first_at AS DATE) - 1 AS DATE)
    ELSE valid_to END AS valid_to, employee_sk FROM o_dim LEFT JOIN firsts USING (employee_id)
  UNION ALL SELECT employee_id, CAST(logged_at AS DATE), coalesce(CAST(CAST(next_at AS DATE) - 1 AS DATE), DATE '9999-12-31'),
    employee_sk FROM n_next JOIN later USING (event_seq)),
h_old AS (SELECT * FROM work_hours WHERE batch_no <= {K}),
h_new AS (SELECT * FROM work_hours WHERE batch_no <= {K2} AND work_date > (SELECT max(work_date) FROM h_old)),
h_all AS (SELECT * FROM work_hours WHERE batch_no <= {K2}),
fact AS (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date, hours_available, hours_worked) AS copy
  FROM ({_keyed('h_old', 'o_dim')} UNION ALL {_keyed('h_new', 'inc')})),
now AS (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date, hours_available, hours_worked) AS copy
  FROM ({_keyed('h_all', 'repaired')}))
SELECT n.employee_id, n.work_date, n.hours_available, n.hours_worked, CAST(f.employee_sk AS BIGINT) AS old_employee_sk,
  CAST(n.employee_sk AS BIGINT) AS employee_sk,
  CASE WHEN f.copy IS NULL THEN 'added' WHEN f.employee_sk IS DISTINCT FROM n.employee_sk THEN 'rekeyed' ELSE 'kept' END AS change
FROM now n LEFT JOIN fact f ON n.copy = f.copy AND n.employee_id = f.employee_id
  AND n.work_date IS NOT DISTINCT FROM f.work_date AND n.hours_available IS NOT DISTINCT FROM f.hours_available
  AND n.hours_worked IS NOT DISTINCT FROM f.hours_worked"""

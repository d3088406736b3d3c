"""The warehouse in catalog tables: full and incremental refresh that read and write by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.operators import calendar as C
from chronodim.operators import scd2
from chronodim.operators.hours import fact_mark, hours_after, key_hours
from chronodim.plans import common
from chronodim.plans.calendar_jobs import DATE_SPINE_SQL
from chronodim.plans.dimension_jobs import K, K2, incremental_ctes
from chronodim.plans.fact_jobs import HOURS_FACT_INCREMENTAL_SQL
from chronodim.plans.refresh import fact_partitions
from chronodim.sources.catalog import NamedTable
from chronodim.sources.tables import DIMENSION_SCHEMA, EVENT_LOG_SCHEMA, FACT_SCHEMA

# The column that tells how recent each table is.
LATEST = {"event_log": "logged_at", "dim_employee": "logged_at", "fact_hours": "work_date", "dim_calendar": "date"}


class NamedWarehouse:
    """``event_log``, ``dim_employee``, ``fact_hours`` and ``dim_calendar`` in one catalog database.

    The fact and the calendar are loaded only after the dimension has passed its check and is published.
    """

    def __init__(self, spark: SparkSession, database: str, as_of: dt.date):
        self.as_of = as_of
        self.log = NamedTable(spark, f"{database}.event_log", EVENT_LOG_SCHEMA, {"batch_no": F.col("batch_no")})
        self.dimension = NamedTable(spark, f"{database}.dim_employee", DIMENSION_SCHEMA)
        self.fact = NamedTable(spark, f"{database}.fact_hours", FACT_SCHEMA, fact_partitions())
        self.calendar = f"{database}.dim_calendar"

    def _load_calendar(self, log: DataFrame) -> None:
        spec = C.calendar_spec_from_log(log.select("hire_date"), self.as_of, future_years=0,
                                        fiscal_start_month=common.FISCAL_START_MONTH)
        days = C.calendar_dimension(log.sparkSession, spec)
        NamedTable(log.sparkSession, self.calendar, days.schema).replace(days)

    def refresh_full(self, events: DataFrame, hours: DataFrame) -> None:
        """Replace all four tables."""
        log = self.log.replace(events)
        dim = self.dimension.replace(scd2.to_dimension(scd2.scd2_full(log)), scd2.assert_integrity)
        self.fact.replace(key_hours(hours, dim))
        self._load_calendar(log)

    def refresh_incremental(self, events: DataFrame, hours: DataFrame) -> None:
        """Append newly delivered events, apply them to the dimension, append hours dated after the last."""
        log = self.log.append_batches(events)
        dim = self.dimension.replace(scd2.scd2_incremental(self.dimension.read(), log), scd2.assert_integrity)
        new_hours = hours_after(hours, fact_mark(self.fact.read()))
        if not new_hours.isEmpty():
            self.fact.append(key_hours(new_hours, dim))
        self._load_calendar(log)

    def contents(self) -> list[tuple[str, int, dt.date | None]]:
        """Rows and latest date of each table."""
        database = self.calendar.split(".")[0]
        spark = self.log.spark
        return [(name, *spark.table(f"{database}.{name}").agg(F.count(F.lit(1)), F.to_date(F.max(latest))).first())
                for name, latest in LATEST.items()]


def warehouse_refresh_by_name(spark: SparkSession, data_dir: str, database: str = "chronodim_warehouse") -> DataFrame:
    """What a full refresh over the first deliveries, then an incremental one over the rest, left behind."""
    warehouse = NamedWarehouse(spark, database, common.AS_OF)
    log, found = common.event_log(spark, data_dir), []
    warehouse.refresh_full(log.where(F.col("batch_no") <= K), common.work_hours(spark, data_dir, K))
    found += [(1, *row) for row in warehouse.contents()]
    warehouse.refresh_incremental(log.where(F.col("batch_no").between(K + 1, K2)), common.work_hours(spark, data_dir, K2))
    found += [(2, *row) for row in warehouse.contents()]
    return spark.createDataFrame(found, "run_no int, table_name string, rows bigint, latest date")


def _calendar_sql(last_batch: int) -> str:
    log = f"(SELECT * FROM hr_event_log WHERE batch_no <= {last_batch})"
    return DATE_SPINE_SQL.replace("hr_event_log", log)


# Rows and latest date of each table after either refresh.
WAREHOUSE_REFRESH_SQL = f"""WITH {incremental_ctes()},
fact AS ({HOURS_FACT_INCREMENTAL_SQL}),
c1 AS ({_calendar_sql(K)}), c2 AS ({_calendar_sql(K2)}),
found AS (
  SELECT 1 AS run_no, 'event_log' AS table_name, count(*) AS n, max(logged_at) AS latest FROM hr_event_log WHERE batch_no <= {K}
  UNION ALL SELECT 2, 'event_log', count(*), max(logged_at) FROM hr_event_log WHERE batch_no <= {K2}
  UNION ALL SELECT 1, 'dim_employee', count(*), max(logged_at) FROM o_dim
  UNION ALL SELECT 2, 'dim_employee', count(*), max(logged_at) FROM inc_dim
  UNION ALL SELECT 1, 'fact_hours', count(*), max(work_date) FROM work_hours WHERE batch_no <= {K}
  UNION ALL SELECT 2, 'fact_hours', count(*), max(work_date) FROM fact
  UNION ALL SELECT 1, 'dim_calendar', count(*), max(date) FROM c1
  UNION ALL SELECT 2, 'dim_calendar', count(*), max(date) FROM c2)
SELECT CAST(run_no AS INTEGER) AS run_no, table_name, n AS rows, CAST(latest AS DATE) AS latest FROM found"""

"""Workforce reports over the dimension, the hours fact and the calendar.

Reports on hours key the staged hours to their version and carry the few attributes they group
by in the same join (one shuffle instead of fact-to-dimension plus dimension lookups), then join
the calendar - bounded by its day count and broadcast - and aggregate with map-side partial
aggregation. Headcount reports never expand versions to days: they sweep start/end events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronodim.functions import dates as D
from chronodim.operators import calendar as C
from chronodim.operators import events as E
from chronodim.operators import history as Hist
from chronodim.operators import hours as H
from chronodim.operators import measures as M
from chronodim.operators import scd2
from chronodim.operators import temporal as T
from chronodim.plans import common
from chronodim.plans.calendar_jobs import CALENDAR_DIM_SQL
from chronodim.plans.dimension_jobs import EVENTS_CTE, dimension_ctes
from chronodim.plans.fact_jobs import fact_ctes
from chronodim.sources import versioned as V
from chronodim.sources.tables import shared_work_dir


class _Model:
    """The star schema of one report: dimension, calendar and its spec, each built on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._dim = None
        self._versions = {}
        self._calendar = None

    @property
    def dim(self) -> DataFrame:
        """The dimension with its dense surrogate keys (for reports that show them)."""
        if self._dim is None:
            self._dim = common.full_dimension(self.spark, self.data_dir)
        return self._dim

    def versions(self, attributes: list[str] = ()) -> DataFrame:
        """The same versions keyed by ``event_seq``, carrying only ``attributes`` (for reports
        that never show a key)."""
        key = tuple(attributes)
        if key not in self._versions:
            self._versions[key] = common.versions(self.spark, self.data_dir, attributes=key)
        return self._versions[key]

    @property
    def calendar(self) -> DataFrame:
        if self._calendar is None:
            self._calendar, self._spec = common.calendar(self.spark, self.data_dir)
        return self._calendar

    @property
    def spec(self):
        _ = self.calendar
        return self._spec

    def keyed_hours(self, carry: list[str] = ()) -> DataFrame:
        """Staged hours with the surrogate key and ``carry`` attributes of their version."""
        return H.key_hours(common.work_hours(self.spark, self.data_dir), self.dim, carry=carry)

    def hours_with(self, carry: list[str]) -> DataFrame:
        """Staged hours with only the ``carry`` attributes of their version (no key shown)."""
        hours = common.work_hours(self.spark, self.data_dir)
        return H.key_hours(hours, self.versions(carry), carry=carry,
                           sk="event_seq").drop("event_seq")

    def cal(self, cols: list[str]) -> DataFrame:
        return self.calendar.select("date", *cols)


def _absence(spark, data_dir, grain: list[str], by: list[str]) -> DataFrame:
    m = _Model(spark, data_dir)
    out = M.absenteeism(m.hours_with(by), m.calendar, grain, by)
    return out.select(*grain, *by, "available", "worked", "absenteeism")


# --- hours measures ----------------------------------------------------------------------------

def absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    return _absence(spark, data_dir, ["year"], ["branch"])


def monthly_absenteeism_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return _absence(spark, data_dir, ["month_key"], ["job_title"])


def fiscal_quarter_absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    return _absence(spark, data_dir, ["fiscal_year", "fiscal_quarter"], ["department"])


def iso_week_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absenteeism per ISO week; no employee attribute is shown, so staged hours are summed."""
    m = _Model(spark, data_dir)
    return M.absenteeism(common.work_hours(spark, data_dir), m.calendar, ["week_key"], []).select(
        "week_key", "available", "worked", "absenteeism")


def normalized_branch(c) -> F.Column:
    """Branch text compared without surrounding white space or case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def absenteeism_by_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absenteeism per region and quarter; versions map to regions through the branch directory.

    The directory is one row per branch (a small, fixed-size table) and is broadcast.
    """
    m = _Model(spark, data_dir)
    directory = (common.branch_directory(spark, data_dir)
                 .select(normalized_branch(F.col("branch_name")).alias("_bn"), "region")
                 .dropDuplicates(["_bn"]))
    located = m.versions(["branch"]).join(
        F.broadcast(directory), normalized_branch(F.col("branch")) == F.col("_bn"), "left")
    facts = H.key_hours(common.work_hours(spark, data_dir), located, carry=["region"], sk="event_seq")
    return M.absenteeism(facts, m.calendar, ["quarter_key"], ["region"]).select(
        "region", "quarter_key", "available", "worked", "absenteeism")


def hours_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals; the fact keeps every staged row, so the staged rows are summed directly."""
    return M.hours_totals(common.work_hours(spark, data_dir))


def holiday_work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    facts = M.with_calendar(common.work_hours(spark, data_dir), m.calendar, ["holiday", "is_holiday"])
    return (facts.where(F.col("is_holiday") == 1)
            .groupBy("work_date", "holiday")
            .agg(F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("worked"),
                 F.count_distinct(F.when(F.col("hours_worked") > 0, F.col("employee_id")))
                  .alias("employees")))


def rolling_12m_absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month sums over a monthly table (one row per month, so a global window)."""
    m = _Model(spark, data_dir)
    facts = M.with_calendar(common.work_hours(spark, data_dir), m.calendar, ["month_key"])
    monthly = (facts.where(F.col("month_key").isNotNull()).groupBy("month_key")
               .agg(F.sum("hours_available").alias("available"),
                    F.sum("hours_worked").alias("worked_raw")))
    return M.rolling_absenteeism(monthly)


def overtime_by_employee_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    facts = M.with_calendar(common.work_hours(spark, data_dir), m.calendar, ["month_key"])
    return H.overtime_by_month(facts)


def approx_distinct_employees_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct employees per month (1% relative standard error).

    The fact holds exactly the staged rows with their employee and date, so the staged hours are
    read directly and only two columns are scanned.
    """
    hours = common.work_hours(spark, data_dir).where(F.col("work_date").isNotNull())
    return (hours.groupBy(D.month_key("work_date").alias("month_key"))
            .agg(F.approx_count_distinct("employee_id", rsd=0.01).cast("double")
                 .alias("employees_estimate")))


def approx_hours_worked_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of daily hours worked per year (rank error <= 1e-4 n)."""
    hours = common.work_hours(spark, data_dir).where(
        F.col("hours_worked").isNotNull() & F.col("work_date").isNotNull())
    q = F.percentile_approx("hours_worked", [0.5, 0.9, 0.99], 10000)
    return (hours.groupBy(F.year("work_date").cast("int").alias("year")).agg(q.alias("_q"))
            .select("year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# --- joins -------------------------------------------------------------------------------------

def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    facts = m.keyed_hours(["branch", "department", "job_title"])
    return M.with_calendar(facts, m.calendar, ["month_key", "fiscal_year", "is_business_day"])


def role_playing_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    joined = T.role_playing_date_join(m.dim, m.calendar,
                                      {"hire_date": "hire", "termination_date": "termination"},
                                      ["month_key", "fiscal_year"])
    return joined.select("employee_sk", "employee_id", "hire_month_key", "hire_fiscal_year",
                         "termination_month_key", "termination_fiscal_year")


def period_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    months = C.period_bounds(m.calendar, ["month_key"])
    pairs = T.period_overlap_join(m.dim.select("employee_sk", "employee_id", "valid_from", "valid_to"),
                                  months, ["month_key"], m.spec.start, m.spec.end, grain="month")
    return pairs.select("employee_sk", "employee_id", "month_key")


# --- headcount measures --------------------------------------------------------------------------

def distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = common.versions(spark, data_dir, attributes=["branch"])
    return dim.groupBy("branch").agg(F.count_distinct("employee_id").alias("employees"))


def hires(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    return M.hires(m.versions(["branch"]), m.calendar, ["year"], ["branch"])


def terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    return M.terminations(m.versions(["branch"]), m.calendar, ["year"], ["branch"])


def active_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    return M.active_headcount(m.versions(["branch"]), m.calendar, ["year"], ["branch"], m.spec.start,
                              m.spec.end, bucket="year", version_key="event_seq")


def _yearly_turnover(spark: SparkSession, data_dir: str, blank_as_zero: bool) -> DataFrame:
    m = _Model(spark, data_dir)
    t = M.turnover_table(m.versions(), m.calendar, ["year"], [], m.spec.start, m.spec.end,
                         blank_as_zero=blank_as_zero, bucket="year", version_key="event_seq")
    years = m.calendar.select("year").distinct()
    out = years.join(t, "year", "left")
    if blank_as_zero:
        out = out.withColumns({"hires": F.coalesce("hires", F.lit(0)),
                               "terminations": F.coalesce("terminations", F.lit(0))})
    return out.select("year", F.col("hires").cast("bigint"), F.col("terminations").cast("bigint"),
                      F.col("active").cast("bigint"),
                      M.turnover_expr(blank_as_zero=blank_as_zero).alias("turnover"))


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return _yearly_turnover(spark, data_dir, blank_as_zero=False)


def turnover_blank_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return _yearly_turnover(spark, data_dir, blank_as_zero=True)


def yearly_turnover_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    t = M.turnover_table(m.versions(["department"]), m.calendar, ["year"], ["department"],
                         m.spec.start,
                         m.spec.end, bucket="year", version_key="event_seq")
    return t.select("year", "department", F.col("hires").cast("bigint"),
                    F.col("terminations").cast("bigint"), F.col("active").cast("bigint"),
                    "turnover")


def workforce_measures(spark: SparkSession, data_dir: str, grain: list[str], by: list[str],
                       totals: bool = True) -> DataFrame:
    """All five measures per period and attributes, for any slice of the workforce.

    ``grain`` lists calendar columns (``["year"]``, ``["month_key"]``), ``by`` employee attributes
    (``["branch"]``, ``["department", "job_title"]``). With ``totals``, each period of the calendar
    also gets a row over all employees, with ``is_total`` 1 and NULL attributes.
    """
    m = _Model(spark, data_dir)
    return M.workforce_report(m.hours_with(by), m.versions(by), m.calendar, grain, by,
                              m.spec.start, m.spec.end, totals)


def workforce_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five measures per (year, branch), plus yearly totals recomputed over all branches."""
    return workforce_measures(spark, data_dir, ["year"], ["branch"])


def workforce_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures for each period grain and each combination of branch, department and job
    title, as one table that reports can filter."""
    m = _Model(spark, data_dir)
    by = M.CUBE_ATTRIBUTES
    # Hours and each headcount read the versions, so they are computed once and kept.
    versions = V.read_version(spark, V.commit(m.versions(by), f"{shared_work_dir(spark, 'cube')}/versions"))
    hours = H.key_hours(common.work_hours(spark, data_dir), versions, carry=by, sk="event_seq")
    return M.workforce_cube(hours, versions, m.calendar, m.spec.start, m.spec.end)


def daily_active_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = common.versions(spark, data_dir, attributes=["department"])
    return T.headcount_on_days(dim, ["department"], common.HOURS_START, common.AS_OF)


def headcount_end_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    months = m.calendar.groupBy("month_key").agg(F.max("date").alias("last_date"))
    return T.headcount_on_month_ends(m.versions(["branch"]), ["branch"], months, m.spec.start,
                                     m.spec.end)


def net_workforce_change(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _Model(spark, data_dir)
    as_of_month = common.AS_OF.year * 100 + common.AS_OF.month
    months = m.calendar.where(F.col("month_key") <= as_of_month).select("month_key").distinct()
    h = M.hires(m.versions(), m.calendar, ["month_key"], [])
    t = M.terminations(m.versions(), m.calendar, ["month_key"], [])
    out = months.join(h, "month_key", "left").join(t, "month_key", "left")
    hc, tc = F.coalesce("hires", F.lit(0)).cast("bigint"), F.coalesce("terminations", F.lit(0)).cast("bigint")
    return out.select("month_key", hc.alias("hires"), tc.alias("terminations"),
                      (hc - tc).alias("net_change"))


# --- history -----------------------------------------------------------------------------------

def employee_snapshot_as_of(spark: SparkSession, data_dir: str,
                            as_of_date: dt.date = common.SNAPSHOT_DATE) -> DataFrame:
    dim = common.full_dimension(spark, data_dir)
    return scd2.versions_on(dim, as_of_date).select(
        "employee_id", "employee_sk", "name", "branch", "department", "job_title", "hire_date")


def current_employee_view(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = scd2.latest_versions(common.full_dimension(spark, data_dir))
    return latest.select("employee_id", "employee_sk", "name", "branch", "department", "job_title",
                         "hire_date", "termination_date", F.col("is_current").alias("is_active"))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.event_log(spark, data_dir).select(
        "event_seq", "employee_id", "logged_at", "op", "ingested_at", "batch_no")
    return Hist.employment_spells(E.distinct_events(log))


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's hires still employed one, two and more years later."""
    return Hist.cohort_retention(employment_spells(spark, data_dir), common.AS_OF)


def attribute_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Hist.attribute_changes(common.full_dimension(spark, data_dir))


def branch_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = common.versions(spark, data_dir, attributes=["branch"])
    return Hist.branch_transfers(versions, sk="event_seq")


# --- reference SQL -------------------------------------------------------------------------------

STAR_CTES = f"""{fact_ctes()},
cal AS ({CALENDAR_DIM_SQL}),
star AS (
  SELECT f.*, d.branch, d.department, d.job_title, c.* EXCLUDE (date)
  FROM fact f LEFT JOIN dim d ON f.employee_sk = d.employee_sk LEFT JOIN cal c ON f.work_date = c.date)"""

MODEL_CTES = f"""{dimension_ctes()},
cal AS ({CALENDAR_DIM_SQL})"""


def absence_sql(grain: list[str], by: list[str]) -> str:
    g = ", ".join(grain + by)
    return f"""WITH {STAR_CTES}
SELECT {g}, sum(hours_available) AS available, coalesce(sum(hours_worked), 0.0) AS worked,
  CASE WHEN sum(hours_available) <> 0
       THEN (sum(hours_available) - coalesce(sum(hours_worked), 0.0)) / sum(hours_available) END AS absenteeism
FROM star GROUP BY {g}"""


ABSENTEEISM_SQL = absence_sql(["year"], ["branch"])
MONTHLY_ABSENTEEISM_BY_JOB_TITLE_SQL = absence_sql(["month_key"], ["job_title"])
FISCAL_QUARTER_ABSENTEEISM_SQL = absence_sql(["fiscal_year", "fiscal_quarter"], ["department"])
ISO_WEEK_HOURS_SQL = absence_sql(["week_key"], [])

ABSENTEEISM_BY_REGION_QUARTER_SQL = f"""WITH {STAR_CTES},
dir AS (SELECT lower(trim(branch_name)) AS bn, min(region) AS region FROM branch_directory GROUP BY 1),
s AS (SELECT star.*, dir.region FROM star LEFT JOIN dir ON lower(trim(star.branch)) = dir.bn)
SELECT region, quarter_key, sum(hours_available) AS available, coalesce(sum(hours_worked), 0.0) AS worked,
  CASE WHEN sum(hours_available) <> 0
       THEN (sum(hours_available) - coalesce(sum(hours_worked), 0.0)) / sum(hours_available) END AS absenteeism
FROM s GROUP BY region, quarter_key"""

HOURS_TOTALS_SQL = """SELECT CAST(year(work_date) * 100 + month(work_date) AS INTEGER) AS month_key,
  sum(hours_available) AS available, sum(hours_worked) AS worked,
  coalesce(sum(hours_available), 0) - coalesce(sum(hours_worked), 0) AS missing_hours
FROM work_hours GROUP BY 1"""

HOLIDAY_WORK_HOURS_SQL = f"""WITH cal AS ({CALENDAR_DIM_SQL})
SELECT h.work_date, c.holiday, coalesce(sum(h.hours_worked), 0.0) AS worked,
  count(DISTINCT CASE WHEN h.hours_worked > 0 THEN h.employee_id END) AS employees
FROM work_hours h JOIN cal c ON h.work_date = c.date WHERE c.is_holiday = 1
GROUP BY h.work_date, c.holiday"""

ROLLING_12M_ABSENTEEISM_SQL = f"""WITH cal AS ({CALENDAR_DIM_SQL}),
monthly AS (SELECT c.month_key, sum(h.hours_available) AS a, sum(h.hours_worked) AS w
            FROM work_hours h JOIN cal c ON h.work_date = c.date GROUP BY 1),
idx AS (SELECT *, (month_key // 100) * 12 + month_key % 100 - 1 AS mi FROM monthly),
roll AS (SELECT x.month_key, sum(y.a) AS available, coalesce(sum(y.w), 0.0) AS worked
         FROM idx x JOIN idx y ON y.mi BETWEEN x.mi - 11 AND x.mi GROUP BY x.month_key)
SELECT month_key, available, worked,
  CASE WHEN available <> 0 THEN (available - worked) / available END AS absenteeism FROM roll"""

OVERTIME_BY_EMPLOYEE_MONTH_SQL = f"""WITH cal AS ({CALENDAR_DIM_SQL}),
r AS (SELECT h.employee_id, c.month_key, h.work_date,
        greatest(h.hours_worked - h.hours_available, 0.0) AS ot
      FROM work_hours h JOIN cal c ON h.work_date = c.date
      WHERE h.hours_worked IS NOT NULL AND h.hours_available IS NOT NULL)
SELECT employee_id, month_key, sum(ot) AS overtime_hours,
  count(DISTINCT CASE WHEN ot > 0 THEN work_date END) AS days
FROM r GROUP BY employee_id, month_key HAVING sum(ot) > 0"""

STAR_JOIN_SQL = f"""WITH {STAR_CTES}
SELECT employee_id, work_date, hours_available, hours_worked, employee_sk, branch, department,
  job_title, month_key, fiscal_year, is_business_day FROM star"""

ROLE_PLAYING_DATE_JOIN_SQL = f"""WITH {MODEL_CTES}
SELECT d.employee_sk, d.employee_id, h.month_key AS hire_month_key, h.fiscal_year AS hire_fiscal_year,
  t.month_key AS termination_month_key, t.fiscal_year AS termination_fiscal_year
FROM dim d LEFT JOIN cal h ON d.hire_date = h.date LEFT JOIN cal t ON d.termination_date = t.date"""

PERIOD_OVERLAP_JOIN_SQL = f"""WITH {MODEL_CTES},
months AS (SELECT month_key, min(date) AS f, max(date) AS l FROM cal GROUP BY 1)
SELECT d.employee_sk, d.employee_id, m.month_key
FROM dim d JOIN months m ON d.valid_from <= m.l AND d.valid_to >= m.f"""

DISTINCT_EMPLOYEES_SQL = f"""WITH {dimension_ctes()}
SELECT branch, count(DISTINCT employee_id) AS employees FROM dim GROUP BY branch"""

HIRES_SQL = f"""WITH {MODEL_CTES}
SELECT c.year, d.branch, count(DISTINCT d.employee_id) AS hires
FROM dim d JOIN cal c ON d.hire_date = c.date WHERE d.hire_date = d.valid_from GROUP BY 1, 2"""

TERMINATIONS_SQL = f"""WITH {MODEL_CTES}
SELECT c.year, d.branch, count(DISTINCT d.employee_id) AS terminations
FROM dim d JOIN cal c ON d.termination_date = c.date GROUP BY 1, 2"""

ACTIVE_HEADCOUNT_SQL = f"""WITH {MODEL_CTES},
years AS (SELECT year, min(date) AS f, max(date) AS l FROM cal GROUP BY 1)
SELECT y.year, d.branch, count(DISTINCT d.employee_id) AS active
FROM dim d JOIN years y ON d.valid_from <= y.l AND d.valid_to >= y.f GROUP BY 1, 2"""


def _turnover_sql(by: str | None, blank_as_zero: bool = False, totals_only_years: bool = True) -> str:
    g = "year" + (f", {by}" if by else "")
    sel_by = f", {by}" if by else ""
    if blank_as_zero:
        h, t = "coalesce(h.hires, 0)", "coalesce(t.terminations, 0)"
        turn = f"({h} + {t}) / 2.0 / nullif(a.active, 0)"
    else:
        h, t = "h.hires", "t.terminations"
        turn = (f"coalesce(({h} + {t}) / 2.0, CAST({h} AS DOUBLE), CAST({t} AS DOUBLE)) "
                "/ a.active")
    return f"""WITH {MODEL_CTES},
years AS (SELECT year, min(date) AS f, max(date) AS l FROM cal GROUP BY 1),
h AS (SELECT c.year{sel_by.replace(', ', ', d.')}, count(DISTINCT d.employee_id) AS hires
      FROM dim d JOIN cal c ON d.hire_date = c.date WHERE d.hire_date = d.valid_from GROUP BY ALL),
t AS (SELECT c.year{sel_by.replace(', ', ', d.')}, count(DISTINCT d.employee_id) AS terminations
      FROM dim d JOIN cal c ON d.termination_date = c.date GROUP BY ALL),
a AS (SELECT y.year{sel_by.replace(', ', ', d.')}, count(DISTINCT d.employee_id) AS active
      FROM dim d JOIN years y ON d.valid_from <= y.l AND d.valid_to >= y.f GROUP BY ALL),
keys AS ({'SELECT year FROM years' if not by else f'SELECT {g} FROM h UNION SELECT {g} FROM t UNION SELECT {g} FROM a'})
SELECT k.year{sel_by.replace(', ', ', k.')}, CAST({h} AS BIGINT) AS hires, CAST({t} AS BIGINT) AS terminations,
  CAST(a.active AS BIGINT) AS active, {turn} AS turnover
FROM keys k
LEFT JOIN h ON k.year = h.year {f'AND k.{by} IS NOT DISTINCT FROM h.{by}' if by else ''}
LEFT JOIN t ON k.year = t.year {f'AND k.{by} IS NOT DISTINCT FROM t.{by}' if by else ''}
LEFT JOIN a ON k.year = a.year {f'AND k.{by} IS NOT DISTINCT FROM a.{by}' if by else ''}"""


TURNOVER_SQL = _turnover_sql(None)
TURNOVER_BLANK_AS_ZERO_SQL = _turnover_sql(None, blank_as_zero=True)
YEARLY_TURNOVER_BY_DEPARTMENT_SQL = _turnover_sql("department")

DAILY_ACTIVE_HEADCOUNT_SQL = f"""WITH {MODEL_CTES},
days AS (SELECT date FROM cal WHERE date BETWEEN DATE '2019-01-01' AND DATE '2026-06-30')
SELECT x.date, d.department, count(DISTINCT d.employee_id) AS headcount
FROM days x JOIN dim d ON d.valid_from <= x.date AND x.date <= d.valid_to GROUP BY 1, 2"""

HEADCOUNT_END_OF_MONTH_SQL = f"""WITH {MODEL_CTES},
ends AS (SELECT month_key, max(date) AS d FROM cal GROUP BY 1)
SELECT e.month_key, v.branch, count(DISTINCT v.employee_id) AS headcount
FROM ends e JOIN dim v ON v.valid_from <= e.d AND e.d <= v.valid_to GROUP BY 1, 2"""

NET_WORKFORCE_CHANGE_SQL = f"""WITH {MODEL_CTES},
months AS (SELECT DISTINCT month_key FROM cal WHERE month_key <= 202606),
h AS (SELECT c.month_key, count(DISTINCT d.employee_id) AS n FROM dim d JOIN cal c ON d.hire_date = c.date
      WHERE d.hire_date = d.valid_from GROUP BY 1),
t AS (SELECT c.month_key, count(DISTINCT d.employee_id) AS n FROM dim d JOIN cal c ON d.termination_date = c.date GROUP BY 1)
SELECT m.month_key, CAST(coalesce(h.n, 0) AS BIGINT) AS hires, CAST(coalesce(t.n, 0) AS BIGINT) AS terminations,
  CAST(coalesce(h.n, 0) - coalesce(t.n, 0) AS BIGINT) AS net_change
FROM months m LEFT JOIN h ON m.month_key = h.month_key LEFT JOIN t ON m.month_key = t.month_key"""

EMPLOYEE_SNAPSHOT_AS_OF_SQL = f"""WITH {dimension_ctes()}
SELECT employee_id, employee_sk, name, branch, department, job_title, hire_date FROM dim
WHERE valid_from <= DATE '2025-06-30' AND DATE '2025-06-30' <= valid_to"""

CURRENT_EMPLOYEE_VIEW_SQL = f"""WITH {dimension_ctes()}
SELECT employee_id, employee_sk, name, branch, department, job_title, hire_date, termination_date,
  is_current AS is_active
FROM dim QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY employee_sk DESC) = 1"""

EMPLOYMENT_SPELLS_SQL = f"""WITH {EVENTS_CTE},
tagged AS (SELECT *, coalesce(sum(CASE WHEN op = 'TERMINATE' THEN 1 ELSE 0 END) OVER (
             PARTITION BY employee_id ORDER BY logged_at, event_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spell FROM events),
spells AS (SELECT employee_id, spell, arg_min(CAST(logged_at AS DATE), (logged_at, event_seq)) AS start_date,
             max(CASE WHEN op = 'TERMINATE' THEN CAST(CAST(logged_at AS DATE) - 1 AS DATE) END) AS end_date,
             count(*) FILTER (WHERE op <> 'TERMINATE') AS versions
           FROM tagged GROUP BY 1, 2)
SELECT employee_id, CAST(row_number() OVER (PARTITION BY employee_id ORDER BY spell) AS INTEGER) AS spell_no,
  start_date, end_date, CAST(versions AS BIGINT) AS versions
FROM spells WHERE versions > 0"""

ATTRIBUTE_CHANGE_HISTORY_SQL = f"""WITH {dimension_ctes()},
p AS (SELECT *, lag(name) OVER w AS p_name, lag(branch) OVER w AS p_branch,
        lag(department) OVER w AS p_department, lag(job_title) OVER w AS p_job_title,
        lag(employee_sk) OVER w AS p_sk
      FROM dim WINDOW w AS (PARTITION BY employee_id ORDER BY employee_sk)),
c AS (
  SELECT employee_sk, 'name' AS attribute, employee_id, p_name AS old_value, name AS new_value, valid_from AS change_date
  FROM p WHERE p_sk IS NOT NULL AND name IS DISTINCT FROM p_name
  UNION ALL SELECT employee_sk, 'branch', employee_id, p_branch, branch, valid_from
  FROM p WHERE p_sk IS NOT NULL AND branch IS DISTINCT FROM p_branch
  UNION ALL SELECT employee_sk, 'department', employee_id, p_department, department, valid_from
  FROM p WHERE p_sk IS NOT NULL AND department IS DISTINCT FROM p_department
  UNION ALL SELECT employee_sk, 'job_title', employee_id, p_job_title, job_title, valid_from
  FROM p WHERE p_sk IS NOT NULL AND job_title IS DISTINCT FROM p_job_title)
SELECT * FROM c"""

BRANCH_TRANSFER_MATRIX_SQL = f"""WITH {dimension_ctes()},
p AS (SELECT *, lag(branch) OVER w AS from_branch, lag(employee_sk) OVER w AS p_sk
      FROM dim WINDOW w AS (PARTITION BY employee_id ORDER BY employee_sk))
SELECT CAST(year(valid_from) AS INTEGER) AS year, from_branch, branch AS to_branch, count(*) AS transfers
FROM p WHERE p_sk IS NOT NULL AND branch IS DISTINCT FROM from_branch GROUP BY 1, 2, 3"""

WORKFORCE_REPORT_SQL = f"""WITH {STAR_CTES},
years AS (SELECT year, min(date) AS f, max(date) AS l FROM cal GROUP BY 1),
ab AS (SELECT year, branch, CASE WHEN sum(hours_available) <> 0 THEN (sum(hours_available)
         - coalesce(sum(hours_worked), 0.0)) / sum(hours_available) END AS absenteeism FROM star GROUP BY 1, 2),
hb AS (SELECT c.year, d.branch, count(DISTINCT d.employee_id) AS hires FROM dim d JOIN cal c
         ON d.hire_date = c.date WHERE d.hire_date = d.valid_from GROUP BY 1, 2),
tb AS (SELECT c.year, d.branch, count(DISTINCT d.employee_id) AS terminations FROM dim d JOIN cal c
         ON d.termination_date = c.date GROUP BY 1, 2),
acb AS (SELECT y.year, d.branch, count(DISTINCT d.employee_id) AS active FROM dim d JOIN years y
         ON d.valid_from <= y.l AND d.valid_to >= y.f GROUP BY 1, 2),
keys AS (SELECT year, branch FROM ab UNION SELECT year, branch FROM hb UNION SELECT year, branch FROM tb
         UNION SELECT year, branch FROM acb),
cells AS (
  SELECT k.year, k.branch, 0 AS is_total, ab.absenteeism, hb.hires, tb.terminations, acb.active
  FROM keys k
  LEFT JOIN ab ON k.year IS NOT DISTINCT FROM ab.year AND k.branch IS NOT DISTINCT FROM ab.branch
  LEFT JOIN hb ON k.year IS NOT DISTINCT FROM hb.year AND k.branch IS NOT DISTINCT FROM hb.branch
  LEFT JOIN tb ON k.year IS NOT DISTINCT FROM tb.year AND k.branch IS NOT DISTINCT FROM tb.branch
  LEFT JOIN acb ON k.year IS NOT DISTINCT FROM acb.year AND k.branch IS NOT DISTINCT FROM acb.branch),
abs_tot AS (SELECT year, CASE WHEN sum(hours_available) <> 0 THEN (sum(hours_available)
         - coalesce(sum(hours_worked), 0.0)) / sum(hours_available) END AS absenteeism FROM star GROUP BY 1),
ht AS (SELECT c.year, count(DISTINCT d.employee_id) AS hires FROM dim d JOIN cal c
         ON d.hire_date = c.date WHERE d.hire_date = d.valid_from GROUP BY 1),
tt AS (SELECT c.year, count(DISTINCT d.employee_id) AS terminations FROM dim d JOIN cal c
         ON d.termination_date = c.date GROUP BY 1),
act AS (SELECT y.year, count(DISTINCT d.employee_id) AS active FROM dim d JOIN years y
         ON d.valid_from <= y.l AND d.valid_to >= y.f GROUP BY 1),
totals AS (
  SELECT y.year, CAST(NULL AS VARCHAR) AS branch, 1 AS is_total, abs_tot.absenteeism, ht.hires,
    tt.terminations, act.active
  FROM years y LEFT JOIN abs_tot ON y.year = abs_tot.year LEFT JOIN ht ON y.year = ht.year
  LEFT JOIN tt ON y.year = tt.year LEFT JOIN act ON y.year = act.year),
u AS (SELECT * FROM cells UNION ALL SELECT * FROM totals)
SELECT year, branch, CAST(is_total AS INTEGER) AS is_total, absenteeism, CAST(hires AS BIGINT) AS hires,
  CAST(terminations AS BIGINT) AS terminations, CAST(active AS BIGINT) AS active,
  coalesce((hires + terminations) / 2.0, CAST(hires AS DOUBLE), CAST(terminations AS DOUBLE)) / active AS turnover
FROM u"""


# --- added reports -------------------------------------------------------------------------------

def headcount_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with a version valid on each month's last calendar day, by tenure band.

    Versions are cut where tenure crosses 1, 3 and 5 years, then swept like any headcount.
    """
    m = _Model(spark, data_dir)
    months = m.calendar.groupBy("month_key").agg(F.max("date").alias("last_date"))
    pieces = T.split_at_anniversaries(m.versions().where(F.col("valid_from") <= F.col("valid_to")))
    return T.headcount_on_month_ends(pieces, ["tenure_band"], months, m.spec.start, m.spec.end)


def absenteeism_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absenteeism per weekday and business-day flag (weekend work versus weekday absence)."""
    m = _Model(spark, data_dir)
    facts = common.work_hours(spark, data_dir)
    out = M.absenteeism(facts, m.calendar, ["weekday", "weekday_name", "is_business_day"], [])
    return out.select("weekday", "weekday_name", "is_business_day", "available", "worked",
                      "absenteeism")


HEADCOUNT_BY_TENURE_BAND_SQL = f"""WITH {MODEL_CTES},
ends AS (SELECT month_key, max(date) AS d FROM cal GROUP BY 1),
v AS (SELECT e.month_key, e.d, dim.employee_id, dim.hire_date FROM ends e JOIN dim
        ON dim.valid_from <= e.d AND e.d <= dim.valid_to)
SELECT month_key, CASE WHEN hire_date IS NULL THEN 'unknown'
    WHEN d < CAST(hire_date + INTERVAL 12 MONTH AS DATE) THEN '<1'
    WHEN d < CAST(hire_date + INTERVAL 36 MONTH AS DATE) THEN '1-3'
    WHEN d < CAST(hire_date + INTERVAL 60 MONTH AS DATE) THEN '3-5' ELSE '5+' END AS tenure_band,
  count(DISTINCT employee_id) AS headcount
FROM v GROUP BY 1, 2"""

ABSENTEEISM_BY_WEEKDAY_SQL = f"""WITH cal AS ({CALENDAR_DIM_SQL}),
s AS (SELECT h.*, c.weekday, c.weekday_name, c.is_business_day FROM work_hours h
        LEFT JOIN cal c ON h.work_date = c.date)
SELECT weekday, weekday_name, is_business_day, sum(hours_available) AS available,
  coalesce(sum(hours_worked), 0.0) AS worked,
  CASE WHEN sum(hours_available) <> 0
       THEN (sum(hours_available) - coalesce(sum(hours_worked), 0.0)) / sum(hours_available) END AS absenteeism
FROM s GROUP BY 1, 2, 3"""

HIRE_COHORT_RETENTION_SQL = f"""WITH spells AS ({EMPLOYMENT_SPELLS_SQL}),
days AS (SELECT CAST(year(start_date) AS INTEGER) AS cohort, n AS years, end_date,
           CAST(start_date + to_years(n) AS DATE) AS day
         FROM spells, (SELECT CAST(range AS INTEGER) AS n FROM range(1, 100)))
SELECT cohort, years, count(*) AS observed,
  count(*) FILTER (WHERE end_date IS NULL OR end_date >= day) AS retained,
  count(*) FILTER (WHERE end_date IS NULL OR end_date >= day) / count(*) AS retention
FROM days WHERE day <= DATE '{common.AS_OF}' GROUP BY cohort, years"""

"""Calendar jobs: the calendar dimension, its parts, holidays, label sorting and period bounds.

The calendar starts on 1 January of the first hire year (so every hire date has a day) and ends
on 31 December of the as-of year. ``*_SQL`` constants state the same results in DuckDB SQL over
the delivered tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronodim.operators import calendar as C
from chronodim.plans import common
from chronodim.sources import versioned as V
from chronodim.sources.tables import shared_work_dir


def _parts(spark: SparkSession, data_dir: str, cols: list[str], legacy: bool = False) -> DataFrame:
    cal, _ = common.calendar(spark, data_dir, legacy=legacy)
    return cal.select("date", *cols)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = common.calendar_spec(spark, data_dir)
    return C.date_spine(spark, spec.start, spec.end)


def fixed_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = common.calendar_spec(spark, data_dir)
    return C.fixed_holidays(spark, spec.first_year, spec.last_year)


def movable_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = common.calendar_spec(spark, data_dir)
    return C.movable_holidays(spark, spec.first_year, spec.last_year)


def holiday_table(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = common.calendar_spec(spark, data_dir)
    return C.holiday_table(spark, spec.first_year, spec.last_year)


def calendar_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["holiday", "is_holiday"])


def calendar_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["year", "day", "month", "quarter", "weekday", "month_key",
                                    "quarter_key"])


def calendar_localized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["month_name", "month_abbr", "weekday_name", "weekday_abbr"])


def calendar_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["month_label", "quarter_label"])


def calendar_iso_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["iso_week", "iso_year", "week_key", "week_label"])


def calendar_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["is_weekend", "is_business_day"])


def calendar_relative_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["relative_date", "relative_week", "relative_month",
                                    "relative_quarter", "relative_year"])


def calendar_fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, ["fiscal_year", "fiscal_month", "fiscal_month_name",
                                    "fiscal_month_abbr", "fiscal_quarter"])


def load_calendar(spark: SparkSession, data_dir: str, target: str, legacy: bool = False) -> DataFrame:
    """Generate the calendar and replace the versioned table at ``target`` (data and schema
    together: each version carries its own schema)."""
    cal, _ = common.calendar(spark, data_dir, legacy=legacy)
    return V.read_version(spark, V.commit(cal, target))


def calendar_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_calendar(spark, data_dir, shared_work_dir(spark, "calendar") + "/dim_calendar")


def calendar_dim_legacy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_calendar(spark, data_dir, shared_work_dir(spark, "calendar") + "/dim_calendar_legacy",
                         legacy=True)


def sort_labels_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    cal, _ = common.calendar(spark, data_dir)
    return C.sort_labels_by_key(cal)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    cal, _ = common.calendar(spark, data_dir)
    return C.period_bounds(cal, ["month_name"])


def _calendar_sql(legacy: bool) -> str:
    weekday = "dayofweek(date) + 1" if legacy else "isodow(date)"
    easter = (
        "DATE '1899-12-30' + CAST(7 * ceil(date_diff('day', DATE '1899-12-30', make_date(y, 4, 1)) "
        "/ 7.0 + 0.14::DOUBLE * (((19 * (y % 19) - 7) % 30 + 30) % 30)) - 6 AS INTEGER)"
        if legacy else
        "make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1)"
    )
    week_year = "year" if legacy else "iso_year"
    fiscal_sep = "CASE WHEN month >= 4 THEN '-' ELSE '/' END" if legacy else "'-'"
    return f"""
WITH bounds AS (
  SELECT make_date(CAST(year(min(hire_date)) AS INTEGER), 1, 1) AS s, DATE '2026-12-31' AS e
  FROM hr_event_log),
spine AS (
  SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds),
years AS (
  SELECT CAST(unnest(range(CAST(year(s) AS INTEGER), CAST(year(e) AS INTEGER) + 1)) AS INTEGER) AS y FROM bounds),
comp AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years),
comp2 AS (
  SELECT y, a, b, c, b // 4 AS d, b % 4 AS ee, (b + 8) // 25 AS f FROM comp),
comp3 AS (
  SELECT y, a, b, c, d, ee, (19 * a + b - d - (b - f + 1) // 3 + 15) % 30 AS h, c // 4 AS i, c % 4 AS k FROM comp2),
comp4 AS (
  SELECT y, a, h, (32 + 2 * ee + 2 * i - h - k) % 7 AS l FROM comp3),
easter AS (
  SELECT y, {easter} AS easter FROM (SELECT y, a, h, l, (a + 11 * h + 22 * l) // 451 AS m FROM comp4)),
fixed_rules(mo, dd, holiday) AS (VALUES
  (1, 1, 'Confraternização Universal'), (1, 25, 'Aniversário de São Paulo'), (4, 21, 'Tiradentes'),
  (5, 1, 'Dia do Trabalho'), (7, 9, 'Revolução Constitucionalista'), (9, 7, 'Independência do Brasil'),
  (10, 12, 'Nossa Senhora Aparecida'), (11, 2, 'Finados'), (11, 15, 'Proclamação da República'),
  (11, 20, 'Consciência Negra'), (12, 24, 'Véspera de Natal'), (12, 25, 'Natal'),
  (12, 31, 'Véspera de Ano Novo')),
movable_rules(off, holiday) AS (VALUES
  (-48, 'Segunda-feira de Carnaval'), (-47, 'Terça-feira de Carnaval'), (-46, 'Quarta-feira de Cinzas'),
  (-2, 'Sexta-feira Santa'), (0, 'Páscoa'), (60, 'Corpus Christi')),
holidays AS (
  SELECT holiday, make_date(y, mo, dd) AS date FROM years, fixed_rules
  UNION ALL
  SELECT holiday, CAST(easter + off AS DATE) AS date FROM easter, movable_rules),
named AS (
  SELECT date, string_agg(holiday, '; ' ORDER BY holiday) AS holiday FROM holidays GROUP BY date),
base AS (
  SELECT s.date, n.holiday, CAST(n.holiday IS NOT NULL AS INTEGER) AS is_holiday,
         CAST(year(s.date) AS INTEGER) AS year, CAST(day(s.date) AS INTEGER) AS day,
         CAST(month(s.date) AS INTEGER) AS month, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST({weekday.replace('date', 's.date')} AS INTEGER) AS weekday,
         CAST(week(s.date) AS INTEGER) AS iso_week, CAST(isoyear(s.date) AS INTEGER) AS iso_year
  FROM spine s LEFT JOIN named n ON s.date = n.date),
named_parts AS (
  SELECT *,
    ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro',
     'Novembro','Dezembro'][month] AS month_name,
    ['Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado',
     'Domingo'][weekday] AS weekday_name,
    year * 100 + month AS month_key, year * 100 + quarter AS quarter_key,
    iso_year * 100 + iso_week AS week_key
  FROM base),
labelled AS (
  SELECT *, substr(month_name, 1, 3) AS month_abbr, substr(weekday_name, 1, 3) AS weekday_abbr,
    substr(month_name, 1, 3) || '/' || strftime(date, '%y') AS month_label,
    'T' || quarter || '-' || lpad(CAST(year AS VARCHAR), 4, '0') AS quarter_label,
    'S' || lpad(CAST(iso_week AS VARCHAR), 2, '0') || '-' || CAST({week_year} AS VARCHAR) AS week_label,
    CAST(weekday IN (6, 7) AS INTEGER) AS is_weekend,
    CASE WHEN month >= 4 THEN year ELSE year - 1 END AS fy,
    CAST((month - 4 + 12) % 12 + 1 AS INTEGER) AS fiscal_month
  FROM named_parts)
SELECT date, holiday, is_holiday, year, day, month, month_name, month_abbr, month_label, month_key,
  quarter, quarter_key, quarter_label, weekday, weekday_name, weekday_abbr, iso_week, iso_year,
  week_key, week_label, is_weekend,
  CAST(is_weekend = 0 AND is_holiday = 0 AS INTEGER) AS is_business_day,
  CASE WHEN date = DATE '2026-06-30' THEN 'Data atual' ELSE strftime(date, '%Y-%m-%d') END AS relative_date,
  CASE WHEN week_key = 202627 THEN 'Semana atual' ELSE week_label END AS relative_week,
  CASE WHEN month_key = 202606 THEN 'Mês atual' ELSE month_label END AS relative_month,
  CASE WHEN quarter_key = 202602 THEN 'Trimestre atual' ELSE quarter_label END AS relative_quarter,
  CASE WHEN year = 2026 THEN 'Ano atual' ELSE CAST(year AS VARCHAR) END AS relative_year,
  CAST(fy AS VARCHAR) || {fiscal_sep} || CAST(fy + 1 AS VARCHAR) AS fiscal_year,
  fiscal_month, month_name AS fiscal_month_name, month_abbr AS fiscal_month_abbr,
  'T' || CAST(ceil(fiscal_month / 3.0) AS INTEGER) AS fiscal_quarter
FROM labelled
"""


# The calendar dimension as of 2026-06-30 with an April fiscal start.
CALENDAR_DIM_SQL = _calendar_sql(legacy=False)
# The same calendar under the legacy weekday, Easter, week-label and fiscal-label rules.
CALENDAR_DIM_LEGACY_SQL = _calendar_sql(legacy=True)

# The holiday list for the calendar's years: 13 fixed and 6 Easter-based holidays a year.
HOLIDAY_TABLE_SQL = (CALENDAR_DIM_SQL.split("named AS (")[0].rstrip().rstrip(",")
                     + "\nSELECT holiday, date FROM holidays")


def calendar_columns_sql(columns: list[str]) -> str:
    """SQL selecting ``date`` and ``columns`` from the calendar dimension."""
    return f"SELECT date, {', '.join(columns)} FROM ({CALENDAR_DIM_SQL}) cal"


# One row per calendar day.
DATE_SPINE_SQL = f"SELECT date FROM ({CALENDAR_DIM_SQL}) cal"

FIXED_HOLIDAYS_SQL = (CALENDAR_DIM_SQL.split("named AS (")[0].rstrip().rstrip(",")
                      + "\nSELECT holiday, make_date(y, mo, dd) AS date FROM years, fixed_rules")

MOVABLE_HOLIDAYS_SQL = (CALENDAR_DIM_SQL.split("named AS (")[0].rstrip().rstrip(",")
                        + "\nSELECT holiday, CAST(easter + off AS DATE) AS date FROM easter, movable_rules")

CALENDAR_HOLIDAY_FLAGS_SQL = calendar_columns_sql(["holiday", "is_holiday"])
CALENDAR_DATE_PARTS_SQL = calendar_columns_sql(["year", "day", "month", "quarter", "weekday",
                                                "month_key", "quarter_key"])
CALENDAR_LOCALIZED_NAMES_SQL = calendar_columns_sql(["month_name", "month_abbr", "weekday_name",
                                                     "weekday_abbr"])
CALENDAR_PERIOD_LABELS_SQL = calendar_columns_sql(["month_label", "quarter_label"])
CALENDAR_ISO_WEEKS_SQL = calendar_columns_sql(["iso_week", "iso_year", "week_key", "week_label"])
CALENDAR_BUSINESS_DAYS_SQL = calendar_columns_sql(["is_weekend", "is_business_day"])
CALENDAR_RELATIVE_LABELS_SQL = calendar_columns_sql(["relative_date", "relative_week",
                                                     "relative_month", "relative_quarter",
                                                     "relative_year"])
CALENDAR_FISCAL_PERIODS_SQL = calendar_columns_sql(["fiscal_year", "fiscal_month",
                                                    "fiscal_month_name", "fiscal_month_abbr",
                                                    "fiscal_quarter"])

PERIOD_BOUNDS_SQL = (f"SELECT month_name, min(date) AS first_date, max(date) AS last_date "
                     f"FROM ({CALENDAR_DIM_SQL}) cal GROUP BY month_name")

SORT_LABELS_BY_KEY_SQL = f"""WITH cal AS ({CALENDAR_DIM_SQL}),
s AS ({' UNION ALL '.join(
    f"SELECT '{label}' AS label_column, {label} AS label, CAST("
    + ("year(date) * 10000 + month(date) * 100 + day(date)" if key == "date_key" else key)
    + " AS BIGINT) AS k FROM cal"
    for label, key in C.LABEL_SORT_KEYS)}),
g AS (SELECT label_column, label, min(k) AS sort_key FROM s GROUP BY 1, 2)
SELECT label_column, label, sort_key,
  CAST(row_number() OVER (PARTITION BY label_column ORDER BY sort_key, label) AS INTEGER) AS position
FROM g"""

"""Calendar dimension: date spine, Brazilian holidays, date parts, labels and fiscal periods.

The calendar is generated, not read: ``spark.range`` produces the day numbers in parallel and
every column is a built-in expression. Its size is known before it is built
(``CalendarSpec.days``), so joins against it can broadcast it behind an explicit check.

``legacy=True`` applies the legacy calendar rules, for comparison with reports built on a
calendar that used them: weekdays numbered from Sunday but named from Monday (so the weekend is
Friday and Saturday), a spreadsheet Easter rule that is a week late in some years, week labels carrying the calendar
year, and fiscal-year labels joined with ``/`` in the months before the fiscal start.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.functions import dates as D

# Fixed-date holidays as (month, day, name): national dates plus the São Paulo ones.
FIXED_HOLIDAYS = [
    (1, 1, "Confraternização Universal"),
    (1, 25, "Aniversário de São Paulo"),
    (4, 21, "Tiradentes"),
    (5, 1, "Dia do Trabalho"),
    (7, 9, "Revolução Constitucionalista"),
    (9, 7, "Independência do Brasil"),
    (10, 12, "Nossa Senhora Aparecida"),
    (11, 2, "Finados"),
    (11, 15, "Proclamação da República"),
    (11, 20, "Consciência Negra"),
    (12, 24, "Véspera de Natal"),
    (12, 25, "Natal"),
    (12, 31, "Véspera de Ano Novo"),
]

# Movable holidays as (days from Easter Sunday, name).
MOVABLE_HOLIDAYS = [
    (-48, "Segunda-feira de Carnaval"),
    (-47, "Terça-feira de Carnaval"),
    (-46, "Quarta-feira de Cinzas"),
    (-2, "Sexta-feira Santa"),
    (0, "Páscoa"),
    (60, "Corpus Christi"),
]

# Labels shown for the period that contains the as-of date.
CURRENT_DAY, CURRENT_WEEK, CURRENT_MONTH = "Data atual", "Semana atual", "Mês atual"
CURRENT_QUARTER, CURRENT_YEAR = "Trimestre atual", "Ano atual"

# Text label -> the column that orders it, for sorting labels by time rather than alphabetically.
LABEL_SORT_KEYS = [
    ("month_name", "month"),
    ("month_abbr", "month"),
    ("month_label", "month_key"),
    ("relative_month", "month_key"),
    ("quarter_label", "quarter_key"),
    ("relative_quarter", "quarter_key"),
    ("weekday_name", "weekday"),
    ("weekday_abbr", "weekday"),
    ("week_label", "week_key"),
    ("relative_week", "week_key"),
    ("relative_date", "date_key"),
    ("relative_year", "year"),
    ("fiscal_month_name", "fiscal_month"),
    ("fiscal_month_abbr", "fiscal_month"),
]

CALENDAR_COLUMNS = [
    "date", "holiday", "is_holiday", "year", "day", "month", "month_name", "month_abbr",
    "month_label", "month_key", "quarter", "quarter_key", "quarter_label", "weekday",
    "weekday_name", "weekday_abbr", "iso_week", "iso_year", "week_key", "week_label",
    "is_weekend", "is_business_day", "relative_date", "relative_week", "relative_month",
    "relative_quarter", "relative_year", "fiscal_year", "fiscal_month", "fiscal_month_name",
    "fiscal_month_abbr", "fiscal_quarter",
]


@dataclass(frozen=True)
class CalendarSpec:
    """Parameters of a calendar: first day, as-of ("today"), future years and fiscal start."""

    start: dt.date
    as_of: dt.date
    future_years: int = 0
    fiscal_start_month: int = 4
    legacy: bool = False

    @property
    def end(self) -> dt.date:
        return dt.date(self.as_of.year + self.future_years, 12, 31)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def first_year(self) -> int:
        return self.start.year

    @property
    def last_year(self) -> int:
        return self.end.year


def first_hire_year_start(log: DataFrame, hire_col: str = "hire_date") -> dt.date:
    """1 January of the year of the earliest non-NULL hire date (a one-row aggregate)."""
    first = log.agg(F.min(hire_col).alias("d")).first()["d"]
    if first is None:
        raise ValueError("the log has no hire date to start the calendar from")
    return dt.date(first.year, 1, 1)


def calendar_spec_from_log(log: DataFrame, as_of: str | dt.date, future_years: int = 0,
                           fiscal_start_month: int = 4, legacy: bool = False) -> CalendarSpec:
    """Calendar starting in the first hire year, so every hire date has a calendar day."""
    return CalendarSpec(first_hire_year_start(log), D.as_date(as_of), future_years,
                        fiscal_start_month, legacy)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in parallel."""
    n = (end - start).days + 1
    if n <= 0:
        raise ValueError("the calendar ends before it starts")
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def _years(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    return spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))


def fixed_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """The 13 fixed-date holidays of every year in ``[first_year, last_year]``."""
    rules = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(d).alias("d"), F.lit(n).alias("n"))
                      for m, d, n in FIXED_HOLIDAYS])
    return (_years(spark, first_year, last_year)
            .select("year", F.explode(rules).alias("r"))
            .select(F.col("r.n").alias("holiday"),
                    F.make_date("year", F.col("r.m"), F.col("r.d")).alias("date")))


def movable_holidays(spark: SparkSession, first_year: int, last_year: int,
                     legacy: bool = False) -> DataFrame:
    """The six Easter-based holidays of every year; Gregorian Easter unless ``legacy``."""
    rules = F.array(*[F.struct(F.lit(o).alias("o"), F.lit(n).alias("n"))
                      for o, n in MOVABLE_HOLIDAYS])
    easter = D.legacy_easter("year") if legacy else D.gregorian_easter("year")
    return (_years(spark, first_year, last_year)
            .select(easter.alias("easter"), F.explode(rules).alias("r"))
            .select(F.col("r.n").alias("holiday"),
                    F.date_add("easter", F.col("r.o")).alias("date")))


def holiday_table(spark: SparkSession, first_year: int, last_year: int,
                  legacy: bool = False) -> DataFrame:
    """Fixed and movable holidays together, 19 rows a year; coinciding holidays stay two rows."""
    return fixed_holidays(spark, first_year, last_year).unionByName(
        movable_holidays(spark, first_year, last_year, legacy))


def holiday_flags(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Attach holiday names (sorted by code point, joined with ``'; '``) and a 0/1 flag.

    Holidays are grouped by date before the join, so two holidays on one date never duplicate
    the day. The grouped table is at most 19 rows a year and is broadcast.
    """
    named = (holidays.groupBy("date")
             .agg(F.array_join(F.array_sort(F.collect_list("holiday")), "; ").alias("holiday")))
    return (days.join(F.broadcast(named), "date", "left")
            .withColumn("is_holiday", F.col("holiday").isNotNull().cast("int")))


def add_date_parts(df: DataFrame, legacy: bool = False) -> DataFrame:
    """year, day, month, quarter, weekday, month_key and quarter_key of ``date``."""
    d = F.col("date")
    weekday = F.dayofweek(d) if legacy else D.iso_weekday(d)
    return df.withColumns({
        "year": F.year(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "weekday": weekday.cast("int"),
        "month_key": D.month_key(d),
        "quarter_key": (F.year(d) * 100 + F.quarter(d)).cast("int"),
    })


def add_localized_names(df: DataFrame) -> DataFrame:
    """pt-BR month and weekday names and their three-letter abbreviations."""
    return (df.withColumns({"month_name": D.month_name("month"),
                            "weekday_name": D.weekday_name("weekday")})
              .withColumns({"month_abbr": D.abbreviation(F.col("month_name")),
                            "weekday_abbr": D.abbreviation(F.col("weekday_name"))}))


def add_period_labels(df: DataFrame) -> DataFrame:
    """``Jan/21`` month labels and ``T1-2021`` quarter labels."""
    return df.withColumns({
        "month_label": F.concat(D.abbreviation(D.month_name("month")), F.lit("/"),
                                F.date_format("date", "yy")),
        "quarter_label": F.concat(F.lit("T"), F.col("quarter").cast("string"), F.lit("-"),
                                  F.lpad(F.col("year").cast("string"), 4, "0")),
    })


def add_iso_weeks(df: DataFrame, legacy: bool = False) -> DataFrame:
    """ISO week, ISO year, ``iso_year * 100 + week`` and a label such as ``S01-2025``."""
    df = df.withColumns({"iso_week": D.iso_week("date"), "iso_year": D.iso_year("date")})
    label_year = F.col("year") if legacy else F.col("iso_year")
    return df.withColumns({
        "week_key": (F.col("iso_year") * 100 + F.col("iso_week")).cast("int"),
        "week_label": F.concat(F.lit("S"), F.lpad(F.col("iso_week").cast("string"), 2, "0"),
                               F.lit("-"), label_year.cast("string")),
    })


def add_business_days(df: DataFrame) -> DataFrame:
    """Weekend flag (weekday 6 or 7) and business-day flag (neither weekend nor holiday)."""
    weekend = F.col("weekday").isin(6, 7)
    return df.withColumns({
        "is_weekend": weekend.cast("int"),
        "is_business_day": ((~weekend) & (F.col("is_holiday") == 0)).cast("int"),
    })


def add_relative_labels(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Label the day, ISO week, month, quarter and year holding ``as_of``; keep others' labels."""
    iso_y, iso_w, _ = as_of.isocalendar()
    q = (as_of.month - 1) // 3 + 1
    return df.withColumns({
        "relative_date": F.when(F.col("date") == F.lit(as_of), F.lit(CURRENT_DAY))
                          .otherwise(F.date_format("date", "yyyy-MM-dd")),
        "relative_week": F.when(F.col("week_key") == iso_y * 100 + iso_w, F.lit(CURRENT_WEEK))
                          .otherwise(F.col("week_label")),
        "relative_month": F.when(F.col("month_key") == as_of.year * 100 + as_of.month,
                                 F.lit(CURRENT_MONTH)).otherwise(F.col("month_label")),
        "relative_quarter": F.when(F.col("quarter_key") == as_of.year * 100 + q,
                                   F.lit(CURRENT_QUARTER)).otherwise(F.col("quarter_label")),
        "relative_year": F.when(F.col("year") == as_of.year, F.lit(CURRENT_YEAR))
                          .otherwise(F.col("year").cast("string")),
    })


def add_fiscal_periods(df: DataFrame, start_month: int = 4, legacy: bool = False) -> DataFrame:
    """Fiscal year label, fiscal month 1-12 with its names, and fiscal quarter ``T1``-``T4``."""
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1..12")
    in_new_year = F.col("month") >= start_month
    fy = F.when(in_new_year, F.col("year")).otherwise(F.col("year") - 1)
    sep = F.when(in_new_year, F.lit("-")).otherwise(F.lit("/")) if legacy else F.lit("-")
    fiscal_month = (F.pmod(F.col("month") - start_month, F.lit(12)) + 1).cast("int")
    return df.withColumns({
        "fiscal_year": F.concat(fy.cast("string"), sep, (fy + 1).cast("string")),
        "fiscal_month": fiscal_month,
        "fiscal_month_name": D.month_name("month"),
        "fiscal_month_abbr": D.abbreviation(D.month_name("month")),
        "fiscal_quarter": F.concat(F.lit("T"), F.ceil(fiscal_month / F.lit(3)).cast("string")),
    })


def calendar_dimension(spark: SparkSession, spec: CalendarSpec) -> DataFrame:
    """The 32-column calendar: one lazy plan with a single broadcast holiday join."""
    days = date_spine(spark, spec.start, spec.end)
    holidays = holiday_table(spark, spec.first_year, spec.last_year, spec.legacy)
    cal = holiday_flags(days, holidays)
    cal = add_date_parts(cal, spec.legacy)
    cal = add_localized_names(cal)
    cal = add_period_labels(cal)
    cal = add_iso_weeks(cal, spec.legacy)
    cal = add_business_days(cal)
    cal = add_relative_labels(cal, spec.as_of)
    cal = add_fiscal_periods(cal, spec.fiscal_start_month, spec.legacy)
    return cal.select(*CALENDAR_COLUMNS)


def period_bounds(calendar: DataFrame, grain: list[str]) -> DataFrame:
    """First and last calendar date of each period of ``grain`` (envelope across years)."""
    return calendar.groupBy(*grain).agg(F.min("date").alias("first_date"),
                                        F.max("date").alias("last_date"))


def sort_labels_by_key(calendar: DataFrame) -> DataFrame:
    """Each text label with its sort key (smallest key among its rows) and 1-based position."""
    cal = calendar.withColumn(
        "date_key", (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")))
    pairs = ", ".join(f"'{label}', `{label}`, CAST(`{key}` AS BIGINT)"
                      for label, key in LABEL_SORT_KEYS)
    stacked = cal.selectExpr(f"stack({len(LABEL_SORT_KEYS)}, {pairs}) AS (label_column, label, k)")
    keyed = stacked.groupBy("label_column", "label").agg(F.min("k").alias("sort_key"))
    w = Window.partitionBy("label_column").orderBy("sort_key", "label")
    return keyed.withColumn("position", F.row_number().over(w).cast("int"))

"""Workforce measures as grouped aggregations over any calendar grain and employee attributes.

``grain`` is a list of calendar columns, ``by`` a list of attribute columns; either may be empty.
Ratios are ratios of sums, NULL on a zero denominator. Distinct counts are never summed across
groups: totals are recomputed from the rows (someone who moved branch counts in both branches
and once in the total).

Hours measures take *keyed* facts that already carry the attributes in ``by`` (see
``temporal.point_in_time_join(carry=...)``), join the calendar - small, with a known size, so
broadcast - and aggregate with partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.functions import dates as D
from chronodim.operators import scd2
from chronodim.operators.temporal import period_overlap_join


def _cal(calendar: DataFrame, cols: list[str], broadcast: bool) -> DataFrame:
    cal = calendar.select(F.col("date").alias("_cd"), *[c for c in cols if c != "date"])
    return F.broadcast(cal) if broadcast else cal


def with_calendar(facts: DataFrame, calendar: DataFrame, cols: list[str],
                  date_col: str = "work_date", broadcast: bool = True) -> DataFrame:
    """Left-join calendar columns on the fact date; missing or NULL dates give NULL periods."""
    return (facts.join(_cal(calendar, cols, broadcast), F.col(date_col) == F.col("_cd"), "left")
            .drop("_cd"))


def hours_sums(df: DataFrame, group: list[str]) -> DataFrame:
    """available (NULL when all NULL) and worked (0 when all NULL) per group."""
    return df.groupBy(*group).agg(
        F.sum("hours_available").alias("available"),
        F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("worked"))


def absenteeism(keyed_facts: DataFrame, calendar: DataFrame, grain: list[str], by: list[str],
                broadcast_calendar: bool = True) -> DataFrame:
    """(available - worked) / available per grain and attributes; negative with net overtime."""
    j = with_calendar(keyed_facts, calendar, grain, broadcast=broadcast_calendar)
    sums = hours_sums(j, grain + by)
    return sums.withColumn("absenteeism", D.absence_rate(F.col("available"), F.col("worked")))


def hours_totals(facts: DataFrame) -> DataFrame:
    """Monthly available, worked and missing hours (a NULL sum counts as 0 in the difference)."""
    return (facts.groupBy(D.month_key("work_date").alias("month_key"))
            .agg(F.sum("hours_available").alias("available"),
                 F.sum("hours_worked").alias("worked"))
            .withColumn("missing_hours", F.coalesce("available", F.lit(0.0))
                        - F.coalesce("worked", F.lit(0.0))))


def hires(dim: DataFrame, calendar: DataFrame, grain: list[str], by: list[str],
          broadcast_calendar: bool = True) -> DataFrame:
    """Distinct employees hired per period, under their attributes as hired.

    Hire versions are those starting on the hire date; hire dates outside the calendar drop out.
    """
    hv = scd2.hire_versions(dim)
    j = hv.join(_cal(calendar, grain, broadcast_calendar), F.col("hire_date") == F.col("_cd"))
    return j.groupBy(*grain, *by).agg(F.count_distinct("employee_id").alias("hires"))


def terminations(dim: DataFrame, calendar: DataFrame, grain: list[str], by: list[str],
                 broadcast_calendar: bool = True) -> DataFrame:
    """Distinct employees per period of their stored termination date (log date minus a day)."""
    tv = scd2.terminated_versions(dim)
    j = tv.join(_cal(calendar, grain, broadcast_calendar),
                F.col("termination_date") == F.col("_cd"))
    return j.groupBy(*grain, *by).agg(F.count_distinct("employee_id").alias("terminations"))


def active_headcount(dim: DataFrame, calendar: DataFrame, grain: list[str], by: list[str],
                     cal_start: dt.date, cal_end: dt.date, bucket: str = "month",
                     version_key: str = "employee_sk") -> DataFrame:
    """Distinct employees with a version valid at any time in each period (its date envelope).

    Ignores ``is_current``; a period spans its first to its last selected calendar date.
    ``version_key`` is any column unique per version.
    """
    periods = calendar.groupBy(*grain).agg(F.min("date").alias("first_date"),
                                           F.max("date").alias("last_date"))
    pairs = period_overlap_join(dim.select(version_key, "employee_id", "valid_from", "valid_to",
                                           *by),
                                periods, grain, cal_start, cal_end, grain=bucket)
    return pairs.groupBy(*grain, *by).agg(F.count_distinct("employee_id").alias("active"))


def turnover_expr(h: str = "hires", t: str = "terminations", a: str = "active",
                  blank_as_zero: bool = False):
    """Mean of hires and terminations over active headcount.

    By default an empty count is NULL and the mean skips it (two hires and no termination
    average to 2); ``blank_as_zero`` uses the textbook ``(h + t) / 2``.
    """
    hc, tc, ac = F.col(h), F.col(t), F.col(a)
    if blank_as_zero:
        avg = (F.coalesce(hc, F.lit(0)) + F.coalesce(tc, F.lit(0))) / F.lit(2.0)
    else:
        avg = F.coalesce((hc + tc) / F.lit(2.0), hc.cast("double"), tc.cast("double"))
    return F.try_divide(avg, ac.cast("double"))


def combine(frames: list[DataFrame], keys: list[str], values: list[str]) -> DataFrame:
    """Outer-combine measure frames on ``keys`` by union and grouping (NULL keys stay groups).

    Each frame holds at most one row per key, so ``max`` just picks the present value.
    """
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    return u.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])


def turnover_table(dim: DataFrame, calendar: DataFrame, grain: list[str], by: list[str],
                   cal_start: dt.date, cal_end: dt.date, blank_as_zero: bool = False,
                   bucket: str = "month", version_key: str = "employee_sk") -> DataFrame:
    """Hires, terminations, active headcount and turnover per grain and attributes."""
    h = hires(dim, calendar, grain, by)
    t = terminations(dim, calendar, grain, by)
    a = active_headcount(dim, calendar, grain, by, cal_start, cal_end, bucket, version_key)
    out = combine([h, t, a], grain + by, ["hires", "terminations", "active"])
    return out.withColumn("turnover", turnover_expr(blank_as_zero=blank_as_zero))


def workforce_report(facts: DataFrame, versions: DataFrame, calendar: DataFrame,
                     grain: list[str], by: list[str], cal_start: dt.date, cal_end: dt.date,
                     totals: bool = True, version_key: str = "event_seq") -> DataFrame:
    """Absenteeism, hires, terminations, active headcount and turnover per ``grain`` and ``by``.

    ``facts`` are staged hours that carry the attributes in ``by``. Hour sums are additive, so the
    totals add up those of the groups; distinct counts are taken again from ``versions``.
    """
    bucket = "year" if grain == ["year"] else "month"
    sums = hours_sums(with_calendar(facts, calendar, grain), grain + by)

    def cells(group: list[str]) -> DataFrame:
        keys = grain + group
        hours = sums.groupBy(*keys).agg(F.sum("available").alias("_a"), F.sum("worked").alias("_w"))
        absence = hours.select(*keys, D.absence_rate(F.col("_a"), F.col("_w")).alias("absenteeism"))
        return combine([absence, hires(versions, calendar, grain, group),
                        terminations(versions, calendar, grain, group),
                        active_headcount(versions, calendar, grain, group, cal_start, cal_end,
                                         bucket, version_key)],
                       keys, ["absenteeism", "hires", "terminations", "active"])

    out = cells(by).withColumn("is_total", F.lit(0))
    if totals:
        periods = calendar.select(*grain).distinct()
        blank = {c: F.lit(None).cast(versions.schema[c].dataType) for c in by}
        out = out.unionByName(periods.join(cells([]), grain, "left")
                              .withColumns({**blank, "is_total": F.lit(1)}))
    counts = [F.col(c).cast("bigint") for c in ("hires", "terminations", "active")]
    return out.select(*grain, *by, "is_total", "absenteeism", *counts,
                      turnover_expr().alias("turnover"))


CUBE_GRAINS = {"year": "year", "quarter": "quarter_key", "month": "month_key"}
CUBE_ATTRIBUTES = ["branch", "department", "job_title"]
CUBE_COUNTS = ("hires", "terminations", "active")
# The periods of a calendar year by their place: the year itself, its quarters (1-4) and its months (5-16).
_PLACES = 17
_MONTHS = range(1, 13)


def _months_of(place: int) -> range:
    if place == 0:
        return _MONTHS
    return range(3 * place - 2, 3 * place + 1) if place <= 4 else range(place - 4, place - 3)


def _calendar_years(calendar: DataFrame) -> DataFrame:
    """``year, first_date, last_date, places``: a row per year with its periods, their dates and places."""
    places = {"year": F.lit(0), "quarter": F.col("quarter_key") % 100, "month": F.col("month_key") % 100 + 4}
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), F.col(c).cast("int").alias("period"),
                                 places[grain].cast("int").alias("place")) for grain, c in CUBE_GRAINS.items()])
    return (calendar.select("year", "date", F.inline(periods)).groupBy("year", "grain", "period", "place")
            .agg(F.min("date").alias("first"), F.max("date").alias("last"))
            .groupBy("year").agg(F.min("first").alias("first_date"), F.max("last").alias("last_date"),
                                 F.collect_list(F.struct("grain", "period", "place", "first", "last")).alias("places")))


def _over_subsets(rows: DataFrame) -> DataFrame:
    """``rows`` once for every subset of the attributes, named by ``attributes``; those outside it are NULL."""
    subsets = [[a for i, a in enumerate(CUBE_ATTRIBUTES) if chosen >> i & 1]
               for chosen in range(1 << len(CUBE_ATTRIBUTES))]
    chosen = F.array(*[F.struct(F.lit(",".join(s)).alias("attributes"),
                                *[(F.col(a) if a in s else F.lit(None).cast("string")).alias(a) for a in CUBE_ATTRIBUTES])
                       for s in subsets])
    return rows.select(*[c for c in rows.columns if c not in CUBE_ATTRIBUTES], F.inline(chosen))


def _yearly_people(versions: DataFrame, years: DataFrame, cal_start: dt.date, cal_end: dt.date) -> DataFrame:
    """Distinct employees per year and slice: ``<count>_<place>`` for each of ``CUBE_COUNTS`` and each period.

    One number per employee and year has a bit for each count and period, so a slice combines an employee's
    versions by OR and then counts bits. Versions are shuffled once, by employee and year.
    """
    who = ["employee_id", *CUBE_ATTRIBUTES]
    years = F.broadcast(years)

    def bits(rows: DataFrame, count: str, first: str, last: str) -> DataFrame:
        met = F.filter("places", lambda p: (F.col(first) <= p["last"]) & (F.col(last) >= p["first"]))
        shift = _PLACES * CUBE_COUNTS.index(count)
        bit = F.aggregate(met, F.lit(0).cast("long"), lambda sum_, p: sum_ + F.pow(F.lit(2.0), p["place"] + shift).cast("long"))
        return rows.select(*who, "year", bit.alias("bits"))

    def dated(rows: DataFrame, count: str, day: str) -> DataFrame:
        return bits(rows.select(*who, day).join(years, F.year(day) == F.col("year")), count, day, day)

    valid = period_overlap_join(versions.select(*who, "valid_from", "valid_to"), years, ["year", "places"],
                                cal_start, cal_end, grain="year")
    found = (bits(valid, "active", "valid_from", "valid_to")
             .unionByName(dated(scd2.hire_versions(versions), "hires", "hire_date"))
             .unionByName(dated(scd2.terminated_versions(versions), "terminations", "termination_date")))
    # Each row becomes eight after this shuffle. Adaptive execution counts only the bytes before that and would merge
    # partitions into tasks that run out of memory; a given number keeps them apart.
    partitions = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    people = (_over_subsets(found.repartition(partitions, "employee_id", "year"))
              .groupBy("employee_id", "year", "attributes", *CUBE_ATTRIBUTES).agg(F.bit_or("bits").alias("bits")))
    return people.groupBy("year", "attributes", *CUBE_ATTRIBUTES).agg(*[
        F.count_if(F.col("bits").bitwiseAND(F.lit(1 << _PLACES * i + place)) != 0).alias(f"{count}_{place}")
        for i, count in enumerate(CUBE_COUNTS) for place in range(_PLACES)])


def _yearly_hours(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Hours per year and slice: ``available_<month>`` and ``worked_<month>``, NULL in months without facts.

    Facts without a calendar date have a NULL year and stand in its first month.
    """
    hours = hours_sums(with_calendar(facts, calendar, ["year", "month_key"]), ["year", "month_key", *CUBE_ATTRIBUTES])
    month = F.coalesce(F.col("month_key") % 100, F.lit(1))
    return (_over_subsets(hours.withColumn("month", month).drop("month_key"))
            .groupBy("year", "attributes", *CUBE_ATTRIBUTES)
            .agg(*[F.sum(F.when(F.col("month") == m, F.col(c))).alias(f"{c}_{m}")
                   for c in ("available", "worked") for m in _MONTHS]))


def workforce_cube(facts: DataFrame, versions: DataFrame, calendar: DataFrame,
                   cal_start: dt.date, cal_end: dt.date) -> DataFrame:
    """All workforce measures by year, quarter and month, and by every subset of the attributes.

    A slice has one row per year until the end, with the year's periods side by side. Employees are
    counted distinct anew in each slice and period.
    """
    years = _calendar_years(calendar)
    keys = ["attributes", *CUBE_ATTRIBUTES]
    hours, people = _yearly_hours(facts, calendar), _yearly_people(versions, years, cal_start, cal_end)
    values = [c for frame in (hours, people) for c in frame.columns if c not in ("year", *keys)]
    yearly = combine([hours, people], ["year", *keys], values)

    def total(name: str, place: int) -> Column:
        months = [F.col(f"{name}_{m}") for m in _months_of(place)]
        return F.when(F.coalesce(*months).isNotNull(), sum((F.coalesce(m, F.lit(0.0)) for m in months), F.lit(0.0)))

    cells = F.array(*[F.struct(F.lit(p).alias("place"), total("available", p).alias("available"),
                               total("worked", p).alias("worked"),
                               *[F.nullif(F.col(f"{c}_{p}"), F.lit(0)).alias(c) for c in CUBE_COUNTS])
                      for p in range(_PLACES)])
    undated = F.array(*[F.struct(F.lit(grain).alias("grain"), F.lit(place).alias("place"))
                        for grain, place in zip(CUBE_GRAINS, (0, 1, 5))])
    periods = (years.select("year", F.inline("places")).drop("first", "last")
               .unionByName(calendar.sparkSession.range(1).select(F.inline(undated)), allowMissingColumns=True)
               .withColumnsRenamed({"year": "_year", "place": "_place"}))
    out = (yearly.select("year", *keys, F.inline(cells)).where(F.coalesce("worked", *CUBE_COUNTS).isNotNull())
           .join(F.broadcast(periods), F.col("year").eqNullSafe(F.col("_year")) & (F.col("place") == F.col("_place"))))
    return out.select("grain", "period", *keys, D.absence_rate(F.col("available"), F.col("worked")).alias("absenteeism"),
                      *CUBE_COUNTS, turnover_expr().alias("turnover"))


def rolling_absenteeism(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Trailing-window sums over ``month_key`` rows (the month and the ``months - 1`` before).

    ``monthly`` has one row per month with ``available`` and ``worked`` sums; gaps are fine
    because the window ranges over a month index, not over rows.
    """
    idx = (F.floor(F.col("month_key") / 100) * 12 + F.pmod(F.col("month_key"), F.lit(100)) - 1)
    w = Window.orderBy("_mi").rangeBetween(-(months - 1), 0)
    return (monthly.withColumn("_mi", idx.cast("int"))
            .withColumns({"_a": F.sum("available").over(w), "_w": F.sum("worked_raw").over(w)})
            .select("month_key", F.col("_a").alias("available"),
                    F.coalesce("_w", F.lit(0.0)).alias("worked"))
            .withColumn("absenteeism", D.absence_rate(F.col("available"), F.col("worked"))))

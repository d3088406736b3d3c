"""The stored workforce cube, brought up to date by the years that a load touched.

The cube is kept by calendar year. Beside it lies the list of folders of the dimension and the fact that it was
computed from. Published folders never change, so comparing that list with the current one tells what came since:
months with new hours from the folders' names, and years with other hires, terminations or valid versions from
the rows. Only those years are computed again. The list is written last: after a stop the next run repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chronodim.operators import measures as M
from chronodim.operators import scd2
from chronodim.operators.calendar import CalendarSpec
from chronodim.plans.dimension_store import dimension_folders, read_folders
from chronodim.plans.refresh import FACT_MONTH, Locations
from chronodim.sources import versioned as V
from chronodim.sources.tables import FACT_SCHEMA, conform

KEYS = ["grain", "period", "attributes", *M.CUBE_ATTRIBUTES]
MEASURES = ["absenteeism", "hires", "terminations", "active", "turnover"]
CUBE_DDL = ("grain string, period int, attributes string, branch string, department string, job_title string, "
            "absenteeism double, hires long, terminations long, active long, turnover double")
SOURCES = StructType([StructField("source", StringType()), StructField("folder", StringType())])
YEAR = "cube_year"
# The year of hours without a date, or with one outside the calendar.
NO_YEAR = 0
# Differences of ratios up to this come from the order of additions.
TOLERANCE = 1e-9


def _year_of(day: Column, spec: CalendarSpec) -> Column:
    return F.when(day.between(F.lit(spec.start), F.lit(spec.end)), F.year(day)).otherwise(NO_YEAR)


def _yearly_entries(dim: DataFrame, spec: CalendarSpec) -> DataFrame:
    """What each year's headcounts are made of: hires, terminations, and the days on which versions are valid."""
    def entry(kind: str, year: Column, first: Column, last: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), year.alias("year"), first.alias("first"), last.alias("last"))

    start, end = F.greatest("valid_from", F.lit(spec.start)), F.least("valid_to", F.lit(spec.end))
    years = F.when(F.year(start) <= F.year(end), F.sequence(F.year(start), F.year(end))).otherwise(F.array().cast("array<int>"))
    valid = F.transform(years, lambda y: entry("active", y, F.greatest(start, F.make_date(y, F.lit(1), F.lit(1))),
                                               F.least(end, F.make_date(y, F.lit(12), F.lit(31)))))
    who = ["employee_id", *M.CUBE_ATTRIBUTES]
    found = dim.select(*who, F.inline(valid))
    for kind, rows, day in (("hire", scd2.hire_versions(dim), "hire_date"),
                            ("termination", scd2.terminated_versions(dim), "termination_date")):
        found = found.unionByName(rows.select(*who, F.inline(F.array(entry(kind, F.year(day), F.col(day), F.col(day))))))
    return found.where(F.col("year").between(spec.start.year, spec.end.year))


def _changed_years(before: DataFrame, after: DataFrame, spec: CalendarSpec) -> set[int]:
    """Years in which two states of the dimension give different headcounts."""
    both = (_yearly_entries(before, spec).withColumn("n", F.lit(-1))
            .unionByName(_yearly_entries(after, spec).withColumn("n", F.lit(1))))
    changed = both.groupBy(*[c for c in both.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n <> 0")
    return {r[0] for r in changed.select("year").distinct().collect()}


def _loaded_years(spark: SparkSession, loads: set[str], spec: CalendarSpec) -> set[int]:
    """Years with hours in ``loads``, from the names of their month folders."""
    months = {m for load in loads for m in V.folders(spark, load, f"{FACT_MONTH}=")}
    years = {int(m) // 100 if m.isdigit() else NO_YEAR for m in months}
    return {y if spec.start.year <= y <= spec.end.year else NO_YEAR for y in years}


def _year_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The newest folder of each year of the cube."""
    version = V.current_path(spark, root)
    loads = V.published_loads(spark, version) if version else []
    return {int(y): f"{load}/{YEAR}={y}" for load in loads for y in V.folders(spark, load, f"{YEAR}=")}


def _read(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], CUBE_DDL)
    return spark.read.schema(CUBE_DDL).parquet(*folders.values()).where("grain is not null")


def read_cube(spark: SparkSession, root: str) -> DataFrame:
    """The stored cube; empty before the first run."""
    return _read(spark, _year_folders(spark, f"{root}/cube"))


def _compute(fact: DataFrame, dim: DataFrame, calendar: DataFrame, spec: CalendarSpec, years: list[int]) -> DataFrame:
    """The cube's rows of ``years``, from facts that keep the key they were stored with."""
    monthly = (fact.where(_year_of(F.col("work_date"), spec).isin(years))
               .groupBy("employee_sk", F.trunc("work_date", "month").alias("work_date"))
               .agg(F.sum("hours_available").alias("hours_available"), F.sum("hours_worked").alias("hours_worked")))
    hours = monthly.join(dim.select("employee_sk", *M.CUBE_ATTRIBUTES), "employee_sk", "left")
    return M.workforce_cube(hours, dim, calendar.where(F.year("date").isin(years)), spec.start, spec.end)


def _with_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of either cube with the measures of ``after`` and how they changed."""
    rows = before.withColumn("is_new", F.lit(False)).unionByName(after.withColumn("is_new", F.lit(True)))
    # Shuffled by slice, whose periods lie side by side in the files: such runs of like rows compress well.
    both = rows.repartition("attributes", *M.CUBE_ATTRIBUTES).groupBy(*KEYS).agg(
        F.min("is_new").alias("added"), (~F.max("is_new")).alias("removed"),
        *[F.max(F.when(F.col("is_new") == new, F.col(m))).alias(f"{side}_{m}")
          for side, new in (("old", False), ("new", True)) for m in MEASURES])

    def same(name: str) -> Column:
        a, b = F.col(f"old_{name}"), F.col(f"new_{name}")
        close = F.abs(a - b) <= TOLERANCE if name in ("absenteeism", "turnover") else a == b
        return F.coalesce(close, a.isNull() & b.isNull())

    equal = same(MEASURES[0])
    for name in MEASURES[1:]:
        equal &= same(name)
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").when(equal, "kept").otherwise("changed")
    return both.select(*KEYS, *[F.col(f"new_{m}").alias(m) for m in MEASURES], change.alias("change"))


def refresh_cube(spark: SparkSession, tables: Locations, calendar: DataFrame, spec: CalendarSpec, root: str) -> DataFrame:
    """Bring the cube at ``root`` up to date with the stored ``tables``; return its rows with ``change``.

    ``change`` is ``added``, ``changed`` or ``kept``, and ``removed`` for groups that the cube no longer holds; their
    measures are NULL. Without new data nothing is written and every row is ``kept``.
    """
    parts = dimension_folders(spark, tables.dimension)
    version = V.current_path(spark, tables.fact)
    loads = V.published_loads(spark, version) if version else []
    known = [tuple(r) for r in V.read_current(spark, f"{root}/sources", SOURCES).collect()]
    old_parts, old_loads = ([folder for source, folder in known if source == k] for k in ("dimension", "fact"))

    folders = _year_folders(spark, f"{root}/cube")
    touched = {*range(spec.start.year, spec.end.year + 1), NO_YEAR} - set(folders)
    touched |= _loaded_years(spark, set(loads) ^ set(old_loads), spec)
    dim = read_folders(spark, parts)
    if old_parts and parts != old_parts:
        touched |= _changed_years(read_folders(spark, old_parts), dim, spec)
    years = sorted(touched)
    kept = _read(spark, {y: path for y, path in folders.items() if y not in touched})
    if not years:
        return kept.withColumn("change", F.lit("kept"))

    fresh = _compute(V.read_current(spark, tables.fact, FACT_SCHEMA), dim, calendar, spec, years)
    # An empty row for each year: it may have no group left.
    marks = spark.createDataFrame([(y,) for y in years], f"{YEAR} int")
    year = F.coalesce(F.substring(F.col("period").cast("string"), 1, 4).cast("int"), F.lit(NO_YEAR))
    cells = conform(fresh, kept.schema).withColumn(YEAR, year).unionByName(marks, allowMissingColumns=True)
    V.append(cells, f"{root}/cube", spark.createDataFrame([], f"{CUBE_DDL}, {YEAR} int").schema, {YEAR: F.col(YEAR)})
    V.commit(spark.createDataFrame([*(("dimension", p) for p in parts), *(("fact", p) for p in loads)], SOURCES),
             f"{root}/sources", SOURCES)

    now = _year_folders(spark, f"{root}/cube")
    redone = _with_change(_read(spark, {y: folders[y] for y in years if y in folders}), _read(spark, {y: now[y] for y in years}))
    return kept.withColumn("change", F.lit("kept")).unionByName(redone)

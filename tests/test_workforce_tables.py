"""The monthly employee fact and the stored cube, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import _key, make_hours, make_log
from pyspark.sql import functions as F

from chronodim.operators import calendar as C
from chronodim.operators.hours import key_hours
from chronodim.operators.temporal import point_in_time_join
from chronodim.plans import cube_store as CS
from chronodim.plans import refresh as R

AS_OF = dt.date(2025, 6, 30)


def test_a_load_rewrites_only_the_years_of_the_cube_that_it_touches(spark):
    root = tempfile.mkdtemp(prefix="chronodim-cube-")
    tables = R.Locations(f"{root}/dim", f"{root}/fact", f"{root}/calendar")
    hired = dt.date(2022, 2, 1), dt.date(2023, 2, 1)
    log = make_log(spark, [(1, "HIRE", "2022-02-01 08:00:00", "A", hired[0], 1), (2, "HIRE", "2023-02-01 08:00:00", "A", hired[1], 1),
                           (1, "CHANGE", "2025-01-01 08:00:00", "B", hired[0], 2)])
    hours = make_hours(spark, [(1, "05/02/2024", 8.0, 7.0), (1, None, 8.0, 8.0), (1, "05/02/2025", 8.0, 4.0)])
    spec = C.calendar_spec_from_log(log.select("hire_date"), AS_OF, 0, 4)
    calendar = C.calendar_dimension(spark, spec)

    R.full_refresh(spark, log.where("batch_no = 1"), hours.where("work_date is null or year(work_date) < 2025"), AS_OF, tables)
    first = CS.refresh_cube(spark, tables, calendar, spec, root)
    assert {r.change for r in first.collect()} == {"added"}
    before = CS._year_folders(spark, f"{root}/cube")

    R.incremental_refresh(spark, log, hours, AS_OF, tables)
    change = {(r.grain, r.period, r.branch): (r.change, r.active) for r in
              CS.refresh_cube(spark, tables, calendar, spec, root).where("attributes = 'branch'").collect()}
    assert change["year", 2024, "A"] == ("kept", 2)
    assert change["year", 2025, "A"] == ("changed", 1) and change["year", 2025, "B"] == ("added", 1)
    after = CS._year_folders(spark, f"{root}/cube")
    assert {y for y in after if after[y] != before[y]} == {2025}

    anew = CS.refresh_cube(spark, tables, calendar, spec, f"{root}/anew").drop("change")
    stored = CS.read_cube(spark, root)
    assert sorted(map(tuple, stored.collect()), key=_key) == sorted(map(tuple, anew.collect()), key=_key)
    again = CS.refresh_cube(spark, tables, calendar, spec, root)
    assert {r.change for r in again.collect()} == {"kept"} and CS._year_folders(spark, f"{root}/cube") == after


def test_facts_of_any_year_find_their_version(spark):
    spans = [(1, 10, "1990-05-01", "2060-04-30"), (1, 11, "2060-05-01", "9999-12-31")]
    versions = spark.createDataFrame(spans, "employee_id long, employee_sk long, valid_from string, valid_to string") \
        .withColumns({c: F.col(c).cast("date") for c in ("valid_from", "valid_to")})
    days = ["1990-04-30", "1990-05-01", "1999-01-01", "2041-01-01", "2060-04-30", "2060-05-01", "2300-01-01", None]
    facts = spark.createDataFrame([(1, d) for d in days], "employee_id long, work_date string") \
        .withColumn("work_date", F.col("work_date").cast("date"))
    keys = {str(r.work_date): r.employee_sk for r in point_in_time_join(facts, versions).collect()}
    assert [keys[str(d)] for d in days] == [None, 10, 10, 10, 10, 11, 11, None]

"""Workforce measures by any slice, and timesheet files loaded straight into a fact."""

from __future__ import annotations

import tempfile

import pytest
from conftest import _same, data_root, make_log, rows_of_spark

from chronodim.operators import scd2
from chronodim.plans import fact_jobs as FJ
from chronodim.plans import report_jobs as RJ

MEASURES = ["absenteeism", "hires", "terminations", "active", "turnover"]


@pytest.fixture(scope="module")
def cube(spark):
    return RJ.workforce_cube(spark, f"{data_root()}/odd").cache()


@pytest.mark.parametrize("name, column, by", [
    ("year", "year", ["branch"]), ("month", "month_key", ["department", "job_title"]),
    ("quarter", "quarter_key", [])])
def test_cube_holds_each_slice(spark, cube, name, column, by):
    one = RJ.workforce_measures(spark, f"{data_root()}/odd", [column], by, totals=False)
    part = cube.where((cube.grain == name) & (cube.attributes == ",".join(by)))
    want = rows_of_spark(one.select(column, *by, *MEASURES))
    got = rows_of_spark(part.select("period", *by, *MEASURES))
    assert len(got) == len(want) > 0
    assert all(_same(a, b) for a, b in zip(got, want))


def test_timesheet_files_load_once_and_every_line_is_accounted_for(spark):
    # Invented timesheet lines.
    lines = [("b.csv", 1, "id;data;previstas;trabalhadas"), ("b.csv", 2, "1;05/02/2024;8;7,5"),
             ("b.csv", 3, "1;31/02/2024;8;8"), ("b.csv", 4, ""), ("b.csv", 5, "9;05/02/2024;8;8"),
             ("a.csv", 1, "id;data;previstas;trabalhadas"), ("a.csv", 2, "1;06/02/2024;8;8")]
    files = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    dim = scd2.to_dimension(scd2.scd2_full(make_log(spark, [(1, "HIRE", "2024-01-02 08:00:00", "A")])))
    root = tempfile.mkdtemp(prefix="chronodim-files-")
    FJ.load_timesheets(spark, files.where("file_name = 'b.csv'"), dim, root)
    for _ in range(2):
        fact = FJ.load_timesheets(spark, files, dim, root)
    assert [(r.file_name, r.line_no, r.employee_sk) for r in fact.orderBy("file_name", "line_no").collect()] \
        == [("a.csv", 2, 1), ("b.csv", 2, 1), ("b.csv", 5, None)]

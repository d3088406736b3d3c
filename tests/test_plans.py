"""Physical plans: no Python UDFs, no nested-loop keying, filters pushed to the scans."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root

from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.operators.hours import key_hours, latest_and_shared
from chronodim.plans import calendar_jobs, common, report_jobs
from chronodim.plans.backfill import repaired_hours


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.001"


@pytest.mark.parametrize("job", [report_jobs.workforce_report, report_jobs.star_join,
                                 report_jobs.daily_active_headcount,
                                 calendar_jobs.calendar_dim_load])
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_point_in_time_join_is_an_equi_join(spark, data_dir):
    dim = common.full_dimension(spark, data_dir)
    plan = plan_of(key_hours(common.work_hours(spark, data_dir), dim))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "employee_id" in plan and ("HashJoin" in plan or "SortMergeJoin" in plan)


def test_incremental_mark_reaches_the_scan(spark, data_dir):
    log = common.event_log(spark, data_dir)
    plan = plan_of(E.new_events(log, dt.datetime(2025, 1, 1)))
    assert "GreaterThan(logged_at" in plan


def test_only_needed_columns_are_read(spark, data_dir):
    plan = plan_of(report_jobs.hours_totals(spark, data_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "source_file" not in scan and "ingested_at" not in scan


def test_numbering_has_no_window_over_all_rows(spark, data_dir):
    """The only window without a key runs over the slices' lengths, one row per slice."""
    plan = plan_of(scd2.scd2_full(common.event_log(spark, data_dir)))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert any("_key_slice" in line for line in windows)
    assert all("employee_id" in line or "_key_slice" in line for line in windows)


def test_reports_read_only_the_attributes_they_group_by(spark, data_dir):
    plan = plan_of(report_jobs.monthly_absenteeism_by_job_title(spark, data_dir))
    log_scans = [line for line in plan.split("\n")
                 if "FileScan parquet" in line and "hr_event_log" in line]
    assert log_scans
    for scan in log_scans:
        schema = scan.split("ReadSchema: ")[1]
        assert "job_title" in schema and "name:" not in schema and "department" not in schema


def test_the_cube_shuffles_employees_by_year_and_not_by_period(spark, data_dir):
    plan = plan_of(report_jobs.workforce_cube(spark, data_dir))
    people = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "employee_id" in line]
    assert people
    assert not [line for line in people if "period" in line or "grain" in line]


def test_the_cube_keeps_apart_the_partitions_whose_rows_it_multiplies(spark, data_dir):
    plan = plan_of(report_jobs.workforce_cube(spark, data_dir))
    people = [line for line in plan.split("\n") if "Exchange hashpartitioning(employee_id" in line and "year" in line and "REPARTITION_BY" in line]
    assert people and all("REPARTITION_BY_NUM" in line for line in people)


def test_a_dimension_build_reads_the_texts_of_the_log_once(spark, data_dir):
    plan = plan_of(scd2.scd2_full(common.event_log(spark, data_dir)))
    assert len([line for line in plan.split("\n") if "FileScan parquet" in line and "branch" in line]) == 1


def test_replacing_deliveries_shuffles_the_hours_once(spark, data_dir):
    kept, _ = latest_and_shared(common.work_hours(spark, data_dir), common.SHARED_EMPLOYEES)
    assert plan_of(kept).count("Exchange hashpartitioning") == 1


def test_a_repair_compares_stored_and_staged_hours_in_one_shuffle(spark, data_dir):
    hours = common.work_hours(spark, data_dir)
    dim = common.full_dimension(spark, data_dir)
    plan = plan_of(repaired_hours(key_hours(hours, dim), hours, dim))
    assert len([line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "hours_worked" in line]) == 1


def test_a_repair_holds_no_lists_of_stored_keys(spark, data_dir):
    """Lists for each row of the fact fill the memory of the tasks that compare it with the staged hours."""
    hours = common.work_hours(spark, data_dir)
    dim = common.full_dimension(spark, data_dir)
    assert "collect_list" not in plan_of(repaired_hours(key_hours(hours, dim), hours, dim))

"""Refresh jobs on storage: reruns change nothing, replays resume, batch appends stay single."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import _key, data_root, make_hours, make_log
from pyspark.sql import functions as F

from chronodim.plans import common
from chronodim.operators import scd2
from chronodim.operators.hours import key_hours
from chronodim.plans import dimension_jobs as DJ
from chronodim.plans import fact_jobs as FJ
from chronodim.plans import refresh as R
from chronodim.plans.dimension_store import apply_events, read_dimension, replace_dimension
from chronodim.sources import versioned as V
from chronodim.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA, WORK_HOURS_SCHEMA


def _rows(df):
    return sorted(map(tuple, df.collect()), key=_key)


def _published(spark, loc):
    return [V.published_loads(spark, V.current_path(spark, root))
            for root in (loc.dimension, loc.fact, loc.calendar)]


def test_incremental_refresh_rerun_is_a_no_op(spark):
    data = f"{data_root()}/sf0.001"
    root = tempfile.mkdtemp(prefix="chronodim-refresh-")
    loc = R.Locations(f"{root}/dim", f"{root}/fact", f"{root}/cal")
    R.full_refresh(spark, common.event_log(spark, data, 12), common.work_hours(spark, data, 12),
                   "2026-06-30", loc)
    log, hours = common.event_log(spark, data), common.work_hours(spark, data)
    first = _rows(R.incremental_refresh(spark, log, hours, "2026-06-30", loc))
    dim_first = _rows(read_dimension(spark, loc.dimension))
    before = _published(spark, loc)
    second = _rows(R.incremental_refresh(spark, log, hours, "2026-06-30", loc))
    assert first == second
    assert before == _published(spark, loc)
    assert dim_first == _rows(read_dimension(spark, loc.dimension))


def test_replay_resumes_after_a_stop(spark):
    data = f"{data_root()}/sf0.001"
    stopped = tempfile.mkdtemp(prefix="chronodim-replay-")
    DJ.replay_batches(spark, data, stopped, last_batch=4)
    resumed = DJ.replay_batches(spark, data, stopped, last_batch=8)
    fresh = DJ.replay_batches(spark, data, tempfile.mkdtemp(prefix="chronodim-replay-"),
                              last_batch=8)
    assert _rows(resumed) == _rows(fresh)


def test_replay_keeps_every_state_and_adds_only_changes(spark):
    data, work = tempfile.mkdtemp(prefix="chronodim-log-"), tempfile.mkdtemp(prefix="chronodim-replay-")
    hires = [(e, "HIRE", f"2024-01-{e:02d} 08:00:00", "A") for e in range(1, 29)]
    later = [(5, "CHANGE", "2024-03-01 08:00:00", "B", None, 2), (6, "CHANGE", "2024-02-01 08:00:00", "B", None, 4),
             (5, "TERMINATE", "2024-05-02 08:00:00", "B", None, 4), (7, "CHANGE", "2024-05-01 08:00:00", "B", None, 5)]
    make_log(spark, hires + later).write.parquet(f"{data}/hr_event_log.parquet")
    found = DJ.replay_batches(spark, data, work, last_batch=5)
    # Batch 3 is empty, and the change of employee 6 comes too late.
    applied = make_log(spark, hires + later).where("event_seq <> 30")
    assert _rows(found) == _rows(scd2.to_dimension(scd2.scd2_full(applied)))
    for k in range(1, 6):
        state = scd2.to_dimension(scd2.scd2_full(applied.where(F.col("batch_no") <= k)))
        assert _rows(DJ.replay_batches(spark, data, work, last_batch=k)) == _rows(state)
    loads = V.published_loads(spark, V.current_path(spark, f"{work}/dim_employee"))
    assert [len(V.folders(spark, f"{load}/open=1", "bucket=")) for load in loads] == [8, 1, 0, 1, 1]


def test_a_load_that_overlaps_an_ended_version_is_refused(spark):
    root = tempfile.mkdtemp(prefix="chronodim-overlap-") + "/dim"
    events = [(1, "HIRE", "2024-01-01 08:00:00", "A"), (1, "TERMINATE", "2024-03-10 08:00:00", "A")]
    stored = replace_dimension(scd2.to_dimension(scd2.scd2_full(make_log(spark, events))), root)
    before = _rows(stored)
    log = make_log(spark, [*events, (1, "CHANGE", "2024-02-01 08:00:00", "B")])
    with pytest.raises(scd2.DimensionIntegrityError):
        apply_events(log, root, scd2.marks(stored))
    assert _rows(read_dimension(spark, root)) == before


def test_rekey_rerun_writes_nothing(spark):
    data = f"{data_root()}/sf0.001"
    root = tempfile.mkdtemp(prefix="chronodim-rekey-")
    loc = R.Locations(f"{root}/dim", f"{root}/fact", f"{root}/cal")
    R.full_refresh(spark, common.event_log(spark, data, 12), common.work_hours(spark, data),
                   "2026-06-30", loc)
    dim = common.full_dimension(spark, data)
    once = _rows(R.rekey_fact(spark, loc.fact, dim))
    version = V.current_path(spark, loc.fact)
    twice = _rows(R.rekey_fact(spark, loc.fact, dim))
    assert version == V.current_path(spark, loc.fact)
    assert once == twice
    assert len(once) == common.work_hours(spark, data).count()
    assert V.read_current(spark, loc.fact, FACT_SCHEMA).columns == FACT_SCHEMA.fieldNames()


def test_repair_writes_only_the_months_it_changes(spark):
    root = tempfile.mkdtemp(prefix="chronodim-months-") + "/fact"
    rows = [(1, "05/01/2024", 8.0, 8.0), (1, "06/01/2024", 8.0, 7.0), (1, "05/02/2024", 8.0, 8.0), (2, "05/02/2024", 8.0, 8.0),
            (3, None, 8.0, 8.0)]
    dim = spark.createDataFrame([(1, 10, dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (2, 20, dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
                                "employee_id long, employee_sk long, valid_from date, valid_to date")
    V.commit(key_hours(make_hours(spark, rows[:3]), dim), root, FACT_SCHEMA, R.fact_partitions())
    V.append(key_hours(make_hours(spark, rows[3:]), dim), root, FACT_SCHEMA, R.fact_partitions())
    longer = dim.withColumn("valid_to", F.when(F.col("employee_id") == 2, F.lit("2024-12-31").cast("date")).otherwise(F.col("valid_to")))
    for _ in range(2):  # the second repair finds nothing to do
        fact = R.rekey_fact(spark, root, longer)
        assert sorted((r.employee_id, str(r.work_date), r.employee_sk or 0) for r in fact.collect()) == [
            (1, "2024-01-05", 10), (1, "2024-01-06", 10), (1, "2024-02-05", 0), (2, "2024-02-05", 20), (3, "None", 0)]
        loads = V.published_loads(spark, V.current_path(spark, root))
        assert len(loads) == 3 and V.folders(spark, loads[-1], "work_month=") == ["202402"]
    assert R.stored_fact_mark(spark, root) == dt.date(2024, 2, 5)


def test_half_written_append_is_invisible_and_repeated_in_full(spark):
    root = tempfile.mkdtemp(prefix="chronodim-append-") + "/hours"
    rows = make_hours(spark, [(1, "01/02/2024", 8.0, 8.0), (2, "02/02/2024", 8.0, 6.0)])
    V.append_batches(rows, root, WORK_HOURS_SCHEMA)
    later = rows.withColumn("batch_no", F.lit(2))
    # What a stopped append leaves: some files of the load, without its marker.
    version = V.current_path(spark, root)
    later.limit(1).write.partitionBy("batch_no").parquet(f"{version}/load_no=1")
    assert V.read_current(spark, root, WORK_HOURS_SCHEMA).count() == 2
    assert V.append_batches(later, root, WORK_HOURS_SCHEMA) == [2]
    assert V.append_batches(later, root, WORK_HOURS_SCHEMA) == []
    stored = V.read_current(spark, root, WORK_HOURS_SCHEMA)
    assert _rows(stored) == _rows(rows.unionByName(later))


def test_broken_dimension_never_becomes_current(spark):
    root = tempfile.mkdtemp(prefix="chronodim-broken-") + "/dim"
    log = make_log(spark, [(1, "HIRE", "2024-01-02 08:00:00", "A"),
                           (1, "CHANGE", "2024-03-04 08:00:00", "B")])
    good = _rows(DJ.load_full(spark, log, root))
    broken = scd2.to_dimension(scd2.scd2_full(log)).withColumn("is_current", F.lit(1))
    with pytest.raises(scd2.DimensionIntegrityError):
        DJ.write_dimension(broken, root)
    assert _rows(V.read_current(spark, root, DIMENSION_SCHEMA)) == good


def test_compacted_log_replaces_the_stored_one_and_takes_later_batches(spark):
    path = tempfile.mkdtemp(prefix="chronodim-log-") + "/log"
    log = make_log(spark, [(1, "HIRE", "2024-01-02 08:00:00", "A"),
                           (2, "HIRE", "2024-01-03 08:00:00", "B")])
    again = log.withColumns({"batch_no": F.lit(2), "ingested_at": F.expr(
        "ingested_at + interval 40 days")})
    DJ.append_batch(spark, path, log.unionByName(again))
    assert DJ.read_log(spark, path).count() == 4
    assert _rows(DJ.compact_log(spark, path)) == _rows(log)
    DJ.append_batch(spark, path, again.withColumns({"batch_no": F.lit(3),
                                                    "event_seq": F.col("event_seq") + 2}))
    assert DJ.read_log(spark, path).count() == 4


def test_ingested_timesheets_reach_the_fact_once(spark):
    root = tempfile.mkdtemp(prefix="chronodim-sheets-")
    # Invented timesheet lines.
    lines = spark.createDataFrame(
        [("inbox/a.csv", 1, "id;data;previstas;trabalhadas"), ("inbox/a.csv", 2, "1;05/02/2024;8;7,5"),
         ("inbox/a.csv", 3, "1;31/02/2024;8;8")], "file_name string, line_no int, line string")
    for _ in range(2):
        FJ.ingest_timesheets(spark, lines, root, 7, dt.datetime(2024, 3, 2))
    staged = V.read_current(spark, f"{root}/work_hours", WORK_HOURS_SCHEMA)
    assert [(r.batch_no, r.ingested_at) for r in staged.collect()] == [(7, dt.datetime(2024, 3, 2))]
    dim = scd2.to_dimension(scd2.scd2_full(make_log(spark, [(1, "HIRE", "2024-01-02 08:00:00", "A")])))
    assert [tuple(r) for r in key_hours(staged, dim).collect()] == [
        (1, dt.date(2024, 2, 5), 8.0, 7.5, 1)]


def test_a_small_delivery_writes_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="chronodim-buckets-") + "/dim"
    events = [(e, "HIRE", f"2024-01-{e:02d} 08:00:00", "A") for e in range(1, 29)]
    late = [(5, "CHANGE", "2024-03-01 08:00:00", "B"), (6, "TERMINATE", "2024-03-02 08:00:00", "A")]
    replace_dimension(scd2.to_dimension(scd2.scd2_full(make_log(spark, events))), root, buckets=16)
    log = make_log(spark, events + late)
    for _ in range(2):  # the second run writes nothing
        found = apply_events(log, root, scd2.marks(read_dimension(spark, root)))
        assert _rows(found) == _rows(scd2.to_dimension(scd2.scd2_full(log)))
    loads = V.published_loads(spark, V.current_path(spark, root))
    assert len(loads) == 2
    assert len(V.folders(spark, f"{loads[0]}/open=1", "bucket=")) == 16
    assert len(V.folders(spark, f"{loads[1]}/open=1", "bucket=")) == 2


def test_a_bucket_may_lose_its_last_open_version(spark):
    root = tempfile.mkdtemp(prefix="chronodim-buckets-") + "/dim"
    events = [(1, "HIRE", "2024-01-01 08:00:00", "A")]
    replace_dimension(scd2.to_dimension(scd2.scd2_full(make_log(spark, events))), root)
    log = make_log(spark, [*events, (1, "TERMINATE", "2024-03-02 08:00:00", "A")])
    found = apply_events(log, root, scd2.marks(read_dimension(spark, root)))
    assert [(r.is_current, r.valid_to) for r in found.collect()] == [(0, dt.date(2024, 3, 1))]

"""Late events and hours, snapshots, corrected deliveries and named tables, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from conftest import _key, make_hours, make_log
from pyspark.sql import functions as F

from chronodim.operators import scd2
from chronodim.operators.as_known import dimension_as_known, version_states
from chronodim.operators.hours import latest_deliveries
from chronodim.operators.snapshots import versions_from_snapshots
from chronodim.plans import backfill as BF
from chronodim.plans.named_warehouse import NamedWarehouse
from chronodim.sources import versioned as V
from chronodim.sources.catalog import NamedTable
from chronodim.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA, WORK_HOURS_SCHEMA
from chronodim.streaming.hours import read_landing
from chronodim.streaming.keying import start_hours_keying

OPEN = dt.date(9999, 12, 31)


def rows(df):
    return sorted(map(tuple, df.collect()), key=_key)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def late_log(spark):
    """A move that arrives in the second delivery but took effect before the first delivery's last event."""
    return make_log(spark, [
        (1, "HIRE", "2024-01-10 08:00:00", "A", day("2024-01-10"), 1),
        (1, "CHANGE", "2024-02-10 08:00:00", "B", day("2024-01-10"), 2),
        (1, "CHANGE", "2024-03-10 08:00:00", "C", day("2024-01-10"), 1),
        (2, "HIRE", "2024-03-11 08:00:00", "A", day("2024-03-11"), 1),
        (2, "TERMINATE", "2024-05-01 08:00:00", "A", day("2024-03-11"), 2),
    ]).withColumn("ingested_at", F.expr("timestamp_ntz'2024-04-01 00:00:00' + make_interval(0, batch_no)"))


def test_snapshots_with_a_gap_and_a_change_that_is_undone(spark):
    ends = [day(d) for d in ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30")]
    found = [(ends[0], 1, "A"), (ends[1], 1, "A"), (ends[3], 1, "A"),  # absent in March
             (ends[0], 2, "A"), (ends[1], 2, None), (ends[2], 2, None), (ends[3], 2, "A"),
             (ends[0], 3, "A"), (ends[0], 3, "A"), (ends[1], 3, "A"), (ends[2], 3, "A"), (None, 3, "B"), (ends[0], None, "B")]
    df = spark.createDataFrame(found, "snapshot_date date, employee_id long, branch string")
    versions = rows(versions_from_snapshots(df, ["branch"]))
    assert versions == sorted([
        (1, 1, "A", ends[0], day("2024-03-30"), 0), (2, 2, "A", ends[0], day("2024-02-28"), 0),
        (3, 3, "A", ends[0], day("2024-04-29"), 0), (4, 2, None, ends[1], day("2024-04-29"), 0),
        (5, 1, "A", ends[3], OPEN, 1), (6, 2, "A", ends[3], OPEN, 1)], key=_key)
    assert versions_from_snapshots(df.limit(0), ["branch"]).collect() == []


def test_every_past_state_can_be_reproduced(spark):
    log = late_log(spark)
    known = dimension_as_known(log)
    for k in (1, 2):
        then = known.where((F.col("known_from") <= k) & (F.col("known_to").isNull() | (F.col("known_to") >= k)))
        state = scd2.scd2_full(log.where(F.col("batch_no") <= k))
        columns = ["event_seq", *[c for c in DIMENSION_SCHEMA.fieldNames() if c != "employee_sk"]]
        assert rows(then.withColumnRenamed("version_event_seq", "event_seq").select(*columns)) == rows(state.select(*columns))
    first = known.where("version_event_seq = 1").orderBy("known_from").select("known_from", "known_to", "valid_to")
    assert list(map(tuple, first.collect())) == [(1, 1, day("2024-03-09")), (2, None, day("2024-02-09"))]


def test_repair_adds_what_came_late_and_changes_no_stored_key(spark):
    root = tempfile.mkdtemp(prefix="chronodim-backfill-")
    dim_root, fact_root = f"{root}/dim", f"{root}/fact"
    log = late_log(spark)
    first = scd2.scd2_full(log.where("batch_no = 1"))
    V.commit(first, dim_root, BF.TRACED_DIMENSION_SCHEMA)
    hours = make_hours(spark, [(1, "20/02/2024", 8.0, 8.0)] * 3 + [(1, "20/01/2024", 8.0, 7.0), (9, "20/01/2024", 8.0, None),
                                                                   (1, None, 8.0, 8.0)])
    stored = make_hours(spark, [(1, "20/02/2024", 8.0, 8.0)] * 2 + [(1, "20/01/2024", 8.0, 7.0), (9, "20/01/2024", 8.0, None)])
    V.commit(BF.key_hours(stored, first), fact_root, FACT_SCHEMA, BF.fact_partitions())

    def repair(n):
        return rows(BF.backfill(spark, log, hours, dim_root, fact_root, f"{root}/report{n}"))

    moved = (1, day("2024-02-20"), 8.0, 8.0)
    assert repair(1) == sorted([(*moved, 1, 4, "rekeyed")] * 2 + [
        (*moved, None, 4, "added"), (1, day("2024-01-20"), 8.0, 7.0, 1, 1, "kept"),
        (9, day("2024-01-20"), 8.0, None, None, None, "kept"), (1, None, 8.0, 8.0, None, None, "added")], key=_key)
    dim = V.read_current(spark, dim_root, BF.TRACED_DIMENSION_SCHEMA)
    assert {r.event_seq: r.employee_sk for r in dim.collect()} == {1: 1, 3: 2, 4: 3, 2: 4}
    before = [V.current_path(spark, p) for p in (dim_root, fact_root)]
    assert {r[-1] for r in repair(2)} == {"kept"}
    assert before == [V.current_path(spark, p) for p in (dim_root, fact_root)]


def test_equal_rows_of_a_fact_keep_the_key_that_each_was_stored_with(spark):
    dim = scd2.scd2_full(late_log(spark))
    hours = make_hours(spark, [(1, "20/01/2024", 8.0, None)] * 4 + [(1, None, None, None)] * 3 + [(None, "20/01/2024", 8.0, 8.0)] * 2)
    some, undated, nobody = (1, day("2024-01-20"), 8.0, None), (1, None, None, None), (None, day("2024-01-20"), 8.0, 8.0)
    fact = spark.createDataFrame([(*some, 1), (*some, 7), (*some, None), (*undated, None), (*nobody, None)], FACT_SCHEMA)
    assert rows(BF.repaired_hours(fact, hours, dim)) == sorted([
        (*some, 1, 1, "kept"), (*some, 7, 1, "rekeyed"), (*some, None, 1, "rekeyed"), (*some, None, 1, "added"),
        (*undated, None, None, "kept"), *[(*undated, None, None, "added")] * 2,
        (*nobody, None, None, "kept"), (*nobody, None, None, "added")], key=_key)
    assert {r.change for r in BF.repaired_hours(fact.limit(0), hours, dim).collect()} == {"added"}
    assert BF.repaired_hours(fact.limit(0), hours.limit(0), dim).collect() == []


def test_the_latest_delivery_of_a_day_replaces_earlier_ones(spark):
    def delivery(batch, *found):
        return make_hours(spark, found).withColumn("batch_no", F.lit(batch))

    one = delivery(1, (1, "01/02/2024", 8.0, 8.0), (2, "01/02/2024", 8.0, 8.0), (7, "01/02/2024", 8.0, 8.0), (3, None, 8.0, 1.0))
    two = delivery(2, (1, "01/02/2024", 8.0, None), (1, "01/02/2024", 8.0, None), (2, "01/02/2024", 8.0, 8.0),
                   (7, "01/02/2024", 8.0, 9.0), (3, None, 8.0, 2.0))
    found = latest_deliveries(one.unionByName(two), shared=(7,)).select(
        "employee_id", "hours_worked", "batch_no", "copies", "corrected")
    assert rows(found) == sorted([(1, None, 2, 2, 1), (2, 8.0, 2, 1, 0), (7, 8.0, 1, 1, 0), (7, 9.0, 2, 1, 0),
                                  (3, 1.0, 1, 1, 0), (3, 2.0, 2, 1, 0)], key=_key)


def test_hours_keep_the_key_known_when_they_arrived(spark):
    root = tempfile.mkdtemp(prefix="chronodim-keying-")
    V.commit(version_states(late_log(spark), "ingested_at"), f"{root}/states")
    states = V.read_current(spark, f"{root}/states")
    hours = make_hours(spark, [(1, "20/02/2024", 8.0, 8.0), (9, "20/02/2024", 8.0, 8.0)])
    for month in ("05", "06"):  # the log's deliveries come on the first of these months
        arrived = F.lit(f"2024-{month}-02").cast("timestamp_ntz")
        hours.withColumn("ingested_at", arrived).coalesce(1).write.parquet(f"{root}/landing/{month}")
        for _ in range(2):  # the second run finds nothing new
            start_hours_keying(read_landing(spark, f"{root}/landing/*", WORK_HOURS_SCHEMA), states, f"{root}/fact",
                               f"{root}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{root}/fact").select("employee_id", "employee_sk")
    assert rows(found) == sorted([(1, 1), (1, 2), (9, None), (9, None)], key=_key)


def test_a_name_shows_only_published_rows(spark):
    name = f"names_{uuid.uuid4().hex[:8]}.fact_hours"
    table = NamedTable(spark, name, FACT_SCHEMA)
    fact = spark.createDataFrame([(1, day("2024-01-20"), 8.0, 8.0, 1)], FACT_SCHEMA)
    assert table.read().collect() == []
    table.replace(fact)

    def refuse(_):
        raise ValueError("no")

    with pytest.raises(ValueError):
        table.replace(fact.limit(0), refuse)
    assert rows(spark.table(name)) == rows(fact)
    assert table.append(table.read()).count() == 2
    assert table.replace(table.read().limit(1)).count() == 1


def test_named_warehouse_can_be_refreshed_again(spark):
    warehouse = NamedWarehouse(spark, f"warehouse_{uuid.uuid4().hex[:8]}", dt.date(2024, 6, 30))
    log = late_log(spark)
    hours = make_hours(spark, [(1, "20/02/2024", 8.0, 8.0), (1, "20/04/2024", 8.0, 8.0)])
    found = []
    for _ in range(2):
        warehouse.refresh_full(log.where("batch_no = 1"), hours.limit(1))
        found.append(warehouse.contents())
        for _ in range(2):
            warehouse.refresh_incremental(log.where("batch_no = 2"), hours)
            found.append(warehouse.contents())
    assert found[:3] == found[3:] and found[1] == found[2]
    assert [r[:2] for r in found[0]] == [("event_log", 3), ("dim_employee", 3), ("fact_hours", 1), ("dim_calendar", 366)]

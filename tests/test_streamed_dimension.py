"""What a micro-batch of the streamed dimension writes."""

from __future__ import annotations

import tempfile

from conftest import make_log
from pyspark.sql import functions as F

from chronodim.streaming import dimension as SD


def test_a_micro_batch_writes_the_employees_it_changes_and_one_bucket(spark):
    root, buckets = tempfile.mkdtemp(prefix="chronodim-upsert-"), 4
    # Invented events: forty hires, then a move and an earlier move that arrives late.
    events = [(e, "HIRE", "2024-01-02 08:00:00", "A", None, 1) for e in range(1, 41)]
    moves = [(3, "CHANGE", "2024-03-01 08:00:00", "B", None, 2), (3, "CHANGE", "2024-02-01 08:00:00", "C", None, 3)]
    log = make_log(spark, [*events, *moves])
    for epoch in range(3):
        SD.upsert_batch(log.where(F.col("batch_no") == epoch + 1), f"{root}/store", f"{root}/dim", buckets, epoch)
    found = SD.read_dimension(spark, f"{root}/dim")
    assert found.exceptAll(SD.stable_versions(log).select(*found.columns)).isEmpty() and found.count() == 42
    last = spark.read.parquet(f"{root}/dim/epoch=000000000002-*")
    assert last.where((F.col("employee_id") != 3) & (SD.bucket_of("employee_id", buckets) != 2)).isEmpty()
    assert last.where("employee_id = 3").count() == 3


def test_a_micro_batch_reads_the_event_store_once(spark, monkeypatch):
    root, kept, build = tempfile.mkdtemp(prefix="chronodim-upsert-"), [], SD.stable_versions

    def versions(events, *more):
        kept.append((events, events.storageLevel.useMemory))
        return build(events, *more)

    monkeypatch.setattr(SD, "stable_versions", versions)
    # Invented events, one of them delivered twice and one without an operation.
    log = make_log(spark, [(1, "HIRE", "2024-01-02 08:00:00", "A"), (1, None, "2024-01-03 08:00:00", None), (2, "HIRE", "2024-01-02 08:00:00", None)])
    for epoch in range(2):
        SD.upsert_batch(log.unionByName(log.limit(1)), f"{root}/store", f"{root}/dim", 2, epoch)
    assert [held for _, held in kept] == [True, True]
    assert not any(events.storageLevel.useMemory for events, _ in kept)
    found = SD.read_dimension(spark, f"{root}/dim").select("employee_id", "branch", "is_current")
    assert sorted(map(tuple, found.collect())) == [(1, "A", 1), (2, None, 1)]

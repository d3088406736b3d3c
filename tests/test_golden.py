"""A hand-derived sample: a full load, an increment, yearly measures and keyed hours."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import make_hours, make_log
from pyspark.sql import functions as F

from chronodim.operators import calendar as C
from chronodim.operators import measures as M
from chronodim.operators import scd2
from chronodim.operators.hours import key_hours

D = dt.date
OPEN = D(9999, 12, 31)

# Invented for the test: employee 11 leaves and returns, 12 changes twice on one day and leaves in
# the second batch, 13 moves in the second batch.
BATCH1 = [
    (11, "HIRE", "2022-03-14 09:00:00", "A"),
    (12, "HIRE", "2022-05-02 08:30:00", "B"),
    (11, "CHANGE", "2022-09-01 10:00:00", "B"),
    (12, "CHANGE", "2023-01-10 09:00:00", "A"),
    (12, "CHANGE", "2023-01-10 14:00:00", "C"),
    (11, "TERMINATE", "2023-06-30 17:00:00", "B"),
    (13, "HIRE", "2023-07-03 09:00:00", "C"),
    (11, "HIRE", "2023-10-02 09:00:00", "A", D(2023, 10, 2)),
]
BATCH2 = [
    (12, "TERMINATE", "2024-04-16 12:00:00", "C"),
    (13, "CHANGE", "2024-05-06 08:00:00", "B"),
]

# (employee_sk, employee_id, branch, valid_from, valid_to, termination_date, is_current)
EXPECTED = [
    (1, 11, "A", D(2022, 3, 14), D(2022, 8, 31), None, 0),
    (2, 12, "B", D(2022, 5, 2), D(2023, 1, 9), None, 0),
    (3, 11, "B", D(2022, 9, 1), D(2023, 6, 29), D(2023, 6, 29), 0),
    (4, 12, "A", D(2023, 1, 10), D(2023, 1, 9), None, 0),
    (5, 12, "C", D(2023, 1, 10), D(2024, 4, 15), D(2024, 4, 15), 0),
    (6, 13, "C", D(2023, 7, 3), D(2024, 5, 5), None, 0),
    (7, 11, "A", D(2023, 10, 2), OPEN, None, 1),
    (8, 13, "B", D(2024, 5, 6), OPEN, None, 1),
]

COLS = ["employee_sk", "employee_id", "branch", "valid_from", "valid_to", "termination_date",
        "is_current"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


@pytest.fixture(scope="module")
def logs(spark):
    return (make_log(spark, BATCH1, batch_no=1),
            make_log(spark, BATCH1 + BATCH2, batch_no=1)
            .withColumn("batch_no", F.when(F.col("event_seq") > len(BATCH1), 2).otherwise(1)))


def test_full_load_of_first_batch(spark, logs):
    dim = scd2.to_dimension(scd2.scd2_full(logs[0]))
    expected = [r for r in EXPECTED if r[0] <= 7]
    expected = [r[:4] + ((OPEN, None, 1) if r[0] in (5, 6) else r[4:]) for r in expected]
    assert _rows(dim) == expected


def test_incremental_equals_golden(spark, logs):
    first = scd2.to_dimension(scd2.scd2_full(logs[0]))
    dim = scd2.scd2_incremental(first, logs[1])
    assert _rows(dim) == EXPECTED


def test_full_load_of_both_batches_equals_golden(spark, logs):
    assert _rows(scd2.to_dimension(scd2.scd2_full(logs[1]))) == EXPECTED


def test_yearly_measures(spark, logs):
    dim = scd2.to_dimension(scd2.scd2_full(logs[1]))
    spec = C.CalendarSpec(D(2022, 1, 1), D(2024, 12, 31))
    cal = C.calendar_dimension(spark, spec)
    plain = {r["year"]: r for r in M.turnover_table(dim, cal, ["year"], [], spec.start, spec.end,
                                                     bucket="year").collect()}
    zero = {r["year"]: r for r in M.turnover_table(dim, cal, ["year"], [], spec.start, spec.end,
                                                    blank_as_zero=True, bucket="year").collect()}
    expected = {2022: (2, None, 2, 1.0, 0.5), 2023: (2, 1, 3, 0.5, 0.5), 2024: (None, 1, 3, 1 / 3, 1 / 6)}
    for year, (h, t, a, turnover, turnover_zero) in expected.items():
        r = plain[year]
        assert (r["hires"], r["terminations"], r["active"]) == (h, t, a)
        assert r["turnover"] == pytest.approx(turnover)
        assert zero[year]["turnover"] == pytest.approx(turnover_zero)


def test_incremental_rerun_in_another_time_zone(spark, logs):
    """Log times have no zone: neither the session's nor the process's zone moves the mark."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            full = scd2.to_dimension(scd2.scd2_full(logs[1]))
            assert _rows(scd2.scd2_incremental(full, logs[1])) == EXPECTED
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_keying_and_absenteeism(spark, logs):
    dim = scd2.to_dimension(scd2.scd2_full(logs[1]))
    # (employee_id, day, available, worked, expected key): invented hours for the sample.
    cases = [
        (11, "13/03/2022", 8.0, 8.0, None),    # before hire
        (11, "31/08/2022", 8.0, 6.0, 1),       # last day of a version
        (11, "01/09/2022", 8.0, 9.0, 3),       # first day of the next; overtime
        (11, "29/06/2023", 8.0, 4.0, 3),       # day before termination
        (11, "30/06/2023", 8.0, 7.0, None),    # termination day
        (12, "10/01/2023", 8.0, 8.0, 5),       # two changes on this day: the later holds
        (999, "02/01/2024", 8.0, 8.0, None),   # unknown employee
        (13, "06/05/2024", 0.0, 0.0, 8),       # zero denominator
    ]
    hours = make_hours(spark, [c[:4] for c in cases])
    fact = key_hours(hours, dim)
    got = sorted((r["employee_id"], r["work_date"], r["employee_sk"]) for r in fact.collect())
    want = sorted((c[0], dt.datetime.strptime(c[1], "%d/%m/%Y").date(), c[4]) for c in cases)
    assert got == want
    spec = C.CalendarSpec(D(2022, 1, 1), D(2024, 12, 31))
    cal = C.calendar_dimension(spark, spec)
    total = M.absenteeism(fact.withColumn("all", F.lit(1)), cal, [], ["all"]).first()
    assert total["absenteeism"] == pytest.approx(6 / 56)


def test_one_employee_with_most_hours_keeps_every_row(spark, logs):
    dim = scd2.to_dimension(scd2.scd2_full(logs[1]))
    rows = [(13, f"{d:02d}/05/{year}", 8.0, 7.0) for year in (1990, 2022, 2024, 2090)
            for d in range(1, 32)] * 3
    rows += [(11, "01/09/2022", 8.0, 8.0), (12, "15/06/2022", 8.0, 8.0), (12, None, 8.0, 8.0)]
    versions = dim.select("employee_id", "valid_from", "valid_to", "employee_sk").collect()

    def valid(employee, day):
        return [v.employee_sk for v in versions if v.employee_id == employee and day
                and v.valid_from <= day <= v.valid_to] or [None]

    got = key_hours(make_hours(spark, rows), dim).collect()
    assert len(got) == len(rows)
    assert all([r.employee_sk] == valid(r.employee_id, r.work_date) for r in got)

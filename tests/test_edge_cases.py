"""Edge rules of the dimension, the fact and the calendar, each on a few invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import make_hours, make_log
from pyspark.sql import functions as F

from chronodim.operators import calendar as C
from chronodim.operators import events as E
from chronodim.operators import measures as M
from chronodim.operators import scd2
from chronodim.operators.hours import hours_after, key_hours

D = dt.date


def _dim(spark, events):
    return scd2.to_dimension(scd2.scd2_full(make_log(spark, events)))


def test_termination_is_stored_the_day_before_its_log_date(spark):
    dim = _dim(spark, [(1, "HIRE", "2024-01-10 09:00:00", "A"),
                       (1, "TERMINATE", "2024-03-01 09:00:00", "A")])
    r = dim.first()
    assert (r["termination_date"], r["valid_to"], r["is_current"]) == (D(2024, 2, 29), D(2024, 2, 29), 0)
    spec = C.CalendarSpec(D(2024, 1, 1), D(2024, 6, 30))
    t = M.terminations(dim, C.calendar_dimension(spark, spec), ["month"], []).collect()
    assert [(x["month"], x["terminations"]) for x in t] == [(2, 1)]


def test_same_day_changes_leave_an_inverted_version(spark):
    dim = _dim(spark, [(1, "HIRE", "2024-01-10 09:00:00", "A"),
                       (1, "CHANGE", "2024-05-10 09:00:00", "B"),
                       (1, "CHANGE", "2024-05-10 15:00:00", "C")])
    rows = {r["branch"]: r for r in dim.collect()}
    assert rows["B"]["valid_to"] == D(2024, 5, 9)
    fact = key_hours(make_hours(spark, [(1, "10/05/2024", 8.0, 8.0)]), dim, carry=["branch"])
    assert fact.first()["branch"] == "C"


def test_equal_log_times_number_by_sequence(spark):
    events = [(k, "HIRE", "2024-01-01 08:00:00", "A") for k in (5, 3, 9, 1)]
    log = make_log(spark, events)
    first = sorted((r["employee_id"], r["employee_sk"]) for r in scd2.scd2_full(log).collect())
    shuffled = log.repartition(7).orderBy(F.rand(3))
    second = sorted((r["employee_id"], r["employee_sk"]) for r in scd2.scd2_full(shuffled).collect())
    assert first == second == [(1, 1), (3, 2), (5, 3), (9, 4)]


def test_rehire_after_termination(spark):
    dim = _dim(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                       (1, "TERMINATE", "2024-03-01 08:00:00", "A"),
                       (1, "HIRE", "2024-06-01 08:00:00", "A", D(2024, 6, 1))])
    rows = sorted(dim.collect(), key=lambda r: r["employee_sk"])
    assert (rows[0]["valid_to"], rows[0]["is_current"]) == (D(2024, 2, 29), 0)
    assert (rows[1]["valid_to"], rows[1]["is_current"]) == (D(9999, 12, 31), 1)
    fact = key_hours(make_hours(spark, [(1, "15/04/2024", 8.0, 8.0)]), dim)
    assert fact.first()["employee_sk"] is None


def test_rerun_after_a_trailing_termination_changes_nothing(spark):
    events = [(1, "HIRE", "2024-01-01 08:00:00", "A"), (2, "HIRE", "2024-01-02 08:00:00", "A"),
              (1, "CHANGE", "2024-02-01 08:00:00", "B"), (2, "TERMINATE", "2024-03-01 08:00:00", "A")]
    log = make_log(spark, events)
    once = scd2.scd2_incremental(spark.createDataFrame([], scd2.to_dimension(scd2.scd2_full(log)).schema), log)
    twice = scd2.scd2_incremental(once, log)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_late_event_at_or_before_the_mark_is_ignored(spark):
    base = make_log(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                            (1, "CHANGE", "2024-02-01 08:00:00", "B")])
    dim = scd2.to_dimension(scd2.scd2_full(base))
    late = make_log(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                            (1, "CHANGE", "2024-02-01 08:00:00", "B"),
                            (1, "CHANGE", "2024-01-15 08:00:00", "Z")])
    after = scd2.scd2_incremental(dim, late)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, dim.collect()))


def test_unchanged_change_opens_a_version_and_null_op_is_dropped(spark):
    log = make_log(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                           (1, "CHANGE", "2024-02-01 08:00:00", "A"),
                           (1, None, "2024-03-01 08:00:00", "Q")])
    dim = scd2.to_dimension(scd2.scd2_full(log))
    assert dim.count() == 2
    assert dim.where("is_current = 1").first()["valid_from"] == D(2024, 2, 1)


def test_fact_loaded_before_its_hire_stays_unkeyed_until_a_full_load(spark):
    dim_before = _dim(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A")])
    hours = make_hours(spark, [(2, "10/01/2024", 8.0, 8.0)])
    loaded = key_hours(hours, dim_before)
    assert loaded.first()["employee_sk"] is None
    log = make_log(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                           (2, "HIRE", "2024-01-05 08:00:00", "A")])
    dim_after = scd2.scd2_incremental(dim_before, log)
    mark = loaded.agg(F.max("work_date")).first()[0]
    assert hours_after(hours, mark).count() == 0
    full = key_hours(hours, scd2.to_dimension(scd2.scd2_full(log)))
    assert full.first()["employee_sk"] is not None
    assert dim_after.count() == 2


def test_incremental_on_empty_target_equals_full_load(spark):
    log = make_log(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                           (2, "HIRE", "2024-01-02 08:00:00", "A"),
                           (1, "TERMINATE", "2024-02-01 08:00:00", "A")])
    full = scd2.to_dimension(scd2.scd2_full(log))
    empty = spark.createDataFrame([], full.schema)
    assert sorted(map(tuple, scd2.scd2_incremental(empty, log).collect())) == \
        sorted(map(tuple, full.collect()))


def _cal(spark, start, as_of, legacy=False):
    return {r["date"]: r for r in C.calendar_dimension(
        spark, C.CalendarSpec(start, as_of, legacy=legacy)).collect()}


def test_weekend_is_saturday_and_sunday(spark):
    new = _cal(spark, D(2024, 1, 1), D(2024, 2, 15))
    old = _cal(spark, D(2024, 1, 1), D(2024, 2, 15), legacy=True)
    assert (new[D(2024, 1, 5)]["is_weekend"], new[D(2024, 1, 7)]["is_weekend"]) == (0, 1)
    assert (old[D(2024, 1, 5)]["is_weekend"], old[D(2024, 1, 7)]["is_weekend"]) == (1, 0)
    assert new[D(2024, 1, 5)]["weekday_name"] == "Sexta-feira"
    assert old[D(2024, 1, 5)]["weekday_name"] == "Sábado"


@pytest.mark.parametrize("legacy,expected", [
    (False, {2022: D(2022, 4, 17), 2024: D(2024, 3, 31), 2026: D(2026, 4, 5)}),
    (True, {2022: D(2022, 4, 24), 2024: D(2024, 3, 31), 2026: D(2026, 4, 12)}),
])
def test_easter(spark, legacy, expected):
    rows = C.movable_holidays(spark, 2022, 2026, legacy).where("holiday = 'Páscoa'").collect()
    got = {r["date"].year: r["date"] for r in rows}
    assert {y: got[y] for y in expected} == expected


def test_gregorian_easter_matches_python_for_two_centuries(spark):
    from datetime import date

    def easter(y):  # Meeus/Jones/Butcher, written out independently for the test
        a, b, c = y % 19, y // 100, y % 100
        d, e = divmod(b, 4)
        g = (8 * b + 13) // 25
        h = (19 * a + b - d - g + 15) % 30
        i, k = divmod(c, 4)
        l_ = (32 + 2 * e + 2 * i - h - k) % 7
        m = (a + 11 * h + 19 * l_) // 433
        month = (h + l_ - 7 * m + 90) // 25
        return date(y, month, (h + l_ - 7 * m + 33 * month + 19) % 32)

    rows = C.movable_holidays(spark, 1900, 2099).where("holiday = 'Páscoa'").collect()
    assert {r["date"].year: r["date"] for r in rows} == {y: easter(y) for y in range(1900, 2100)}


def test_iso_week_label_uses_the_iso_year(spark):
    new = _cal(spark, D(2024, 1, 1), D(2024, 6, 30))
    old = _cal(spark, D(2024, 1, 1), D(2024, 6, 30), legacy=True)
    r = new[D(2024, 12, 30)]
    assert (r["week_key"], r["week_label"]) == (202501, "S01-2025")
    assert old[D(2024, 12, 30)]["week_label"] == "S01-2024"


def test_fiscal_year_label(spark):
    new = _cal(spark, D(2021, 1, 1), D(2022, 6, 30))
    old = _cal(spark, D(2021, 1, 1), D(2022, 6, 30), legacy=True)
    assert new[D(2021, 12, 31)]["fiscal_year"] == new[D(2022, 1, 1)]["fiscal_year"] == "2021-2022"
    assert old[D(2022, 1, 1)]["fiscal_year"] == "2021/2022"
    assert (new[D(2021, 1, 1)]["fiscal_month"], new[D(2021, 1, 1)]["fiscal_quarter"]) == (10, "T4")


def test_coinciding_holidays_keep_one_row(spark):
    cal = _cal(spark, D(2000, 1, 1), D(2000, 6, 30))
    assert cal[D(2000, 4, 21)]["holiday"] == "Sexta-feira Santa; Tiradentes"
    assert len(cal) == 366


def test_relative_labels(spark):
    cal = C.calendar_dimension(spark, C.CalendarSpec(D(2024, 1, 1), D(2024, 2, 15)))
    counts = {c: cal.where(F.col(c).startswith("Data atual") | F.col(c).contains("atual")).count()
              for c in ["relative_date", "relative_week", "relative_month", "relative_quarter",
                        "relative_year"]}
    assert counts == {"relative_date": 1, "relative_week": 7, "relative_month": 29,
                      "relative_quarter": 91, "relative_year": 366}


def test_hire_logged_after_hire_date_is_active_but_not_hired(spark):
    dim = _dim(spark, [(1, "HIRE", "2024-03-02 08:00:00", "A", D(2024, 3, 1))])
    cal = C.calendar_dimension(spark, C.CalendarSpec(D(2024, 1, 1), D(2024, 6, 30)))
    assert M.hires(dim, cal, ["year"], []).count() == 0
    active = M.active_headcount(dim, cal, ["year"], [], D(2024, 1, 1), D(2024, 12, 31)).first()
    assert active["active"] == 1


def test_calendar_names_are_nfc():
    import unicodedata

    from chronodim.functions.dates import MONTH_NAMES_PT, WEEKDAY_NAMES_PT
    names = [n for _, _, n in C.FIXED_HOLIDAYS] + [n for _, n in C.MOVABLE_HOLIDAYS]
    for n in names + MONTH_NAMES_PT + WEEKDAY_NAMES_PT:
        assert unicodedata.normalize("NFC", n) == n


def test_validation_flags_each_rule(spark):
    log = make_log(spark, [(1, "CHANGE", "2024-01-01 08:00:00", "A"),
                           (1, "HIRE", "2024-01-02 08:00:00", "A"),
                           (2, "PROMOTE", "2024-01-03 08:00:00", "A"),
                           (3, None, "2024-01-04 08:00:00", "A")])
    repeat = log.where("event_seq = 2")
    redelivered = log.where("event_seq = 2").withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))
    late = (make_log(spark, [(4, "HIRE", "2023-12-31 08:00:00", "A")])
            .withColumn("event_seq", F.lit(99).cast("bigint")).withColumn("batch_no", F.lit(2)))
    rules = E.validate_log(log.unionByName(repeat).unionByName(redelivered).unionByName(late))
    got = {(r["event_seq"], r["rule"]) for r in rules.collect()}
    assert {(1, "before_hire"), (2, "repeat"), (2, "redelivered"), (3, "op_unknown"),
            (4, "op_null"), (99, "late")} <= got
    assert (4, "op_unknown") not in got


def test_integrity_check_finds_overlaps_and_double_current(spark):
    dim = _dim(spark, [(1, "HIRE", "2024-01-01 08:00:00", "A"),
                       (2, "HIRE", "2024-01-01 08:00:00", "A")])
    scd2.assert_integrity(dim)
    # An invented corrupted dimension: key 1 gets a second, overlapping current row.
    bad = dim.unionByName(dim.where("employee_id = 1").withColumn("employee_sk", F.lit(99).cast("bigint")))
    assert [r[0] for r in scd2.broken_keys(bad).collect()] == [1]
    with pytest.raises(scd2.DimensionIntegrityError):
        scd2.assert_integrity(bad)
    report = {r["employee_id"]: r for r in scd2.integrity_report(bad).collect()}
    assert (report[1]["current"], report[1]["overlapping_pairs"]) == (2, 1)

"""Properties of the dimension, keys, joins and calendar on generated logs."""

from __future__ import annotations

import datetime as dt

from conftest import make_hours, make_log
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronodim.operators import calendar as C
from chronodim.operators import scd2
from chronodim.operators.hours import key_hours
from chronodim.operators.keys import dense_keys

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# A generated log: per event an employee 1..4, an operation and a distinct minute offset.
events_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["HIRE", "CHANGE", "CHANGE", "TERMINATE"]),
              st.integers(0, 60 * 24 * 400), st.sampled_from(["A", "B", "C"])),
    min_size=1, max_size=25, unique_by=lambda e: e[2])


def _log(spark, evs):
    base = dt.datetime(2023, 1, 1)
    rows = sorted(((k, op, str(base + dt.timedelta(minutes=m)), b) for k, op, m, b in evs),
                  key=lambda e: e[2])
    return make_log(spark, rows), rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


@SETTINGS
@given(evs=events_strategy, cut=st.floats(0, 1))
def test_incremental_equals_full_for_any_split(spark, evs, cut):
    log, rows = _log(spark, evs)
    times = sorted(r[2] for r in rows)
    split = times[int(cut * (len(times) - 1))]
    first = scd2.to_dimension(scd2.scd2_full(log.where(F.col("logged_at") <= F.lit(
        dt.datetime.fromisoformat(split)))))
    inc = scd2.scd2_incremental(first, log)
    assert _rows(inc) == _rows(scd2.to_dimension(scd2.scd2_full(log)))


@SETTINGS
@given(evs=events_strategy)
def test_dimension_invariants(spark, evs):
    log, _ = _log(spark, evs)
    dim = scd2.to_dimension(scd2.scd2_full(log))
    broken = scd2.integrity_report(dim).where("current > 1 OR overlapping_pairs > 0")
    assert broken.count() == 0
    keys = sorted(r[0] for r in dim.select("employee_sk").collect())
    assert keys == list(range(1, len(keys) + 1))


@SETTINGS
@given(n=st.integers(1, 400), parts=st.integers(1, 9), offset=st.integers(0, 50))
def test_dense_keys_match_row_number(spark, n, parts, offset):
    df = spark.range(n).select((F.col("id") * 7919 % 1009).alias("a"), F.col("id").alias("b"))
    df = df.repartition(parts)
    keyed = dense_keys(df, ["a", "b"], "k", offset=offset,
                       partitions=parts if n % 2 else None)
    got = sorted((r["a"], r["b"], r["k"]) for r in keyed.collect())
    want = sorted((a, b) for a, b in ((r["a"], r["b"]) for r in df.collect()))
    assert [k for _, _, k in got] == list(range(offset + 1, offset + n + 1))
    assert [(a, b) for a, b, _ in got] == want


@SETTINGS
@given(evs=events_strategy, days=st.lists(st.integers(-30, 420), min_size=1, max_size=30))
def test_point_in_time_join_keeps_every_row_once(spark, evs, days):
    log, _ = _log(spark, evs)
    dim = scd2.to_dimension(scd2.scd2_full(log))
    base = dt.date(2023, 1, 1)
    hours = make_hours(spark, [(1 + d % 4, (base + dt.timedelta(days=d)).strftime("%d/%m/%Y"),
                                8.0, 8.0) for d in days])
    fact = key_hours(hours, dim)
    assert fact.count() == len(days)
    matched = fact.join(dim, "employee_sk").where(
        (F.col("work_date") < F.col("valid_from")) | (F.col("work_date") > F.col("valid_to")))
    assert matched.count() == 0


@SETTINGS
@given(start=st.dates(dt.date(1990, 1, 1), dt.date(2030, 1, 1)), span=st.integers(0, 3000),
       legacy=st.booleans())
def test_calendar_dates_unique_and_complete(spark, start, span, legacy):
    as_of = start + dt.timedelta(days=span)
    spec = C.CalendarSpec(start, as_of, legacy=legacy)
    cal = C.calendar_dimension(spark, spec)
    stats = cal.agg(F.count("*"), F.count_distinct("date"), F.min("date"), F.max("date")).first()
    assert stats[0] == stats[1] == spec.days
    assert (stats[2], stats[3]) == (spec.start, spec.end)


@SETTINGS
@given(offsets=st.lists(st.integers(0, 60 * 24 * 30), min_size=1, max_size=60),
       flags=st.lists(st.booleans(), min_size=60, max_size=60))
def test_bucketed_lead_lag_and_counts_match_plain_windows(spark, offsets, flags):
    """One hot key spread over many days, with same-day ties, against per-key windows."""
    from pyspark.sql.window import Window

    from chronodim.operators import events as E
    base = dt.datetime(2024, 1, 1)
    rows = [(7 if i % 3 else 8, base + dt.timedelta(minutes=m), i, flags[i % 60])
            for i, m in enumerate(offsets)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, s long, f boolean")
    w = Window.partitionBy("k").orderBy("t", "s")
    plain = df.select("s", F.lead("t").over(w).alias("nt"), F.lag("s").over(w).alias("ps"),
                      F.coalesce(F.sum(F.col("f").cast("long")).over(
                          w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("c"))
    nxt = E.lead_within_key(df, "k", ["t", "s"], F.to_date("t"), ["t"])
    prv = E.lead_within_key(df, "k", ["t", "s"], F.to_date("t"), ["s"], prefix="p_",
                            backwards=True)
    cnt = E.running_count_before(df, "k", ["t", "s"], F.to_date("t"), F.col("f"), "c")
    got = (nxt.select("s", "next_t").join(prv.select("s", "p_s"), "s")
           .join(cnt.select("s", "c"), "s"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))

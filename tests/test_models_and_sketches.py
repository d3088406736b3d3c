"""Termination-risk model on a planted signal, and the approximate aggregates against exact ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
from conftest import make_hours, make_log
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from chronodim.models import termination_risk as TR
from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.plans import model_jobs, report_jobs

D = dt.date


def _planted(spark, n=240, seed=7):
    """Invented staff: half miss many hours and leave within months; the rest stay."""
    rnd = random.Random(seed)
    events, hours = [], []
    for emp in range(1, n + 1):
        hire = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        events.append((emp, "HIRE", f"{hire} 09:00:00", "A"))
        leaver = emp % 2 == 0
        day = hire
        while day < D(2023, 6, 30):
            if day.weekday() < 5:
                worked = rnd.choice([0.0, 2.0, 4.0]) if leaver and rnd.random() < 0.4 else 8.0
                hours.append((emp, day.strftime("%d/%m/%Y"), 8.0, worked))
            day += dt.timedelta(days=7)
        if leaver:
            events.append((emp, "TERMINATE", f"{D(2021, 9, 1) + dt.timedelta(days=emp)} 09:00:00", "A"))
    events.sort(key=lambda e: e[2])
    return make_log(spark, events), make_hours(spark, hours)


def test_model_learns_a_planted_signal(spark):
    log, hours = _planted(spark)
    dim = scd2.to_dimension(scd2.scd2_full(log))
    events = E.distinct_events(log)
    data = TR.training_set(dim, hours, events, [D(2021, 3, 31), D(2021, 6, 30)])
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    model = TR.fit(train)
    pred = model.transform(test.fillna("", subset=TR.CATEGORICAL))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(pred)
    assert auc > 0.8


def test_risk_scores_every_active_employee_once(spark, sf0001):
    scores = model_jobs.termination_risk_model(spark, sf0001)
    rows = scores.collect()
    assert rows
    assert len({r["employee_id"] for r in rows}) == len(rows)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["month_key"]: r["employees_estimate"]
           for r in report_jobs.approx_distinct_employees_by_month(spark, sf001).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT year(work_date) * 100 + month(work_date), count(DISTINCT employee_id) "
        f"FROM '{sf001}/work_hours.parquet' WHERE work_date IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["year"]: r for r in report_jobs.approx_hours_worked_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    values = {}
    for year, v in con.execute(
            f"SELECT year(work_date), hours_worked FROM '{sf001}/work_hours.parquet' "
            f"WHERE work_date IS NOT NULL AND hours_worked IS NOT NULL").fetchall():
        values.setdefault(year, []).append(v)
    assert set(got) == set(values)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
            assert vs[lo - 1] <= got[year][col] <= vs[hi - 1]


def test_snapshot_dates_are_month_ends():
    dates = TR.snapshot_dates(D(2019, 1, 1), D(2020, 12, 31))
    assert dates == [D(2019, 1, 31), D(2019, 7, 31), D(2020, 1, 31), D(2020, 7, 31)]

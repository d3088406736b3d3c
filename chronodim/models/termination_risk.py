"""Termination risk: the probability that an active employee is terminated within a horizon.

Training examples are point-in-time snapshots. For each snapshot date ``c`` (a short list, so it
is inlined as a literal array) every employee with a version valid on ``c`` becomes one example,
with features known on ``c`` only:

* tenure, time in the current version, number of versions and of branch moves so far;
* hours in the twelve months up to ``c``: available, worked, absence rate, overtime, days;
* department and job title (one-hot).

The label is 1 when the log records a termination in ``(c, c + horizon]``. Versions, hours and
terminations reach their snapshot dates through ``explode(filter(dates, ...))`` - each row meets
only the few snapshot dates it is relevant to, never a cross product. A logistic regression
(Spark ML) is fitted on snapshots whose horizon ended before the scoring date, and active
employees are scored on the scoring date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.operators import events as E
from chronodim.sources.tables import cut_lineage

NUMERIC = ["tenure_days", "days_in_version", "versions", "other_branches", "available_12m",
           "worked_12m", "absence_12m", "overtime_12m", "days_12m"]
CATEGORICAL = ["department", "job_title"]


def snapshot_dates(first: dt.date, last: dt.date, months: int = 6) -> list[dt.date]:
    """Month-end snapshot dates every ``months`` months from ``first`` to ``last``."""
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        if d > last:
            return out
        if d >= first:
            out.append(d)
        m += months
        y, m = y + (m - 1) // 12, (m - 1) % 12 + 1


def _dates(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def _explode_dates(df: DataFrame, dates: list[dt.date], keep) -> DataFrame:
    """Pair each row with the snapshot dates for which ``keep(date)`` holds."""
    return df.withColumn("snapshot", F.explode(F.filter(_dates(dates), keep)))


def features(dim: DataFrame, hours: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per (employee, snapshot) with a version valid on the snapshot date."""
    active = _explode_dates(dim, dates, lambda c: (F.col("valid_from") <= c) & (c <= F.col("valid_to")))
    active = active.select(
        "employee_id", "snapshot", "department", "job_title",
        F.datediff("snapshot", F.coalesce("hire_date", "valid_from")).alias("tenure_days"),
        F.datediff("snapshot", "valid_from").alias("days_in_version"))

    past = _explode_dates(dim, dates, lambda c: F.col("valid_from") <= c)
    history = past.groupBy("employee_id", "snapshot").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("branch") - 1).alias("other_branches"))

    window = _explode_dates(hours.where(F.col("work_date").isNotNull()), dates,
                            lambda c: (F.col("work_date") <= c)
                            & (F.col("work_date") > F.date_sub(c, 365)))
    usage = window.groupBy("employee_id", "snapshot").agg(
        F.coalesce(F.sum("hours_available"), F.lit(0.0)).alias("available_12m"),
        F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("worked_12m"),
        F.coalesce(F.sum(F.greatest(F.col("hours_worked") - F.col("hours_available"),
                                    F.lit(0.0))), F.lit(0.0)).alias("overtime_12m"),
        F.count_distinct("work_date").alias("days_12m"))

    out = (active.join(history, ["employee_id", "snapshot"], "left")
           .join(usage, ["employee_id", "snapshot"], "left")
           .fillna(0, subset=["available_12m", "worked_12m", "overtime_12m", "days_12m",
                              "versions", "other_branches"]))
    absence = F.when(F.col("available_12m") > 0,
                     (F.col("available_12m") - F.col("worked_12m")) / F.col("available_12m"))
    return out.withColumn("absence_12m", F.coalesce(absence, F.lit(0.0)))


def labels(events: DataFrame, dates: list[dt.date], horizon_days: int = 365,
           spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """(employee, snapshot) pairs with a termination logged within the horizon after it."""
    terms = events.where(E.is_termination(spec)).select(
        spec.key, F.to_date(spec.time).alias("_d"))
    hit = _explode_dates(terms, dates, lambda c: (F.col("_d") > c)
                         & (F.col("_d") <= F.date_add(c, horizon_days)))
    return hit.select(spec.key, "snapshot").distinct().withColumn("label", F.lit(1.0))


def training_set(dim: DataFrame, hours: DataFrame, events: DataFrame,
                 dates: list[dt.date], horizon_days: int = 365) -> DataFrame:
    feats = features(dim, hours, dates)
    return (feats.join(labels(events, dates, horizon_days), ["employee_id", "snapshot"], "left")
            .fillna(0.0, subset=["label"]))


def pipeline(reg_param: float = 0.01) -> Pipeline:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
              for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label",
                                     regParam=reg_param, standardization=True, maxIter=50))
    return Pipeline(stages=stages)


def _named(rows: DataFrame) -> DataFrame:
    """Categories as text that is never NULL or empty, which the encoder could not name."""
    return rows.withColumns({c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)"))
                             for c in CATEGORICAL})


def fit(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return pipeline(reg_param).fit(_named(train))


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Probability of termination within the horizon for each (employee, snapshot)."""
    scored = model.transform(_named(feats))
    return scored.select("employee_id", F.col("snapshot").alias("scored_on"),
                         vector_to_array("probability")[1].alias("probability"))


def termination_risk(dim: DataFrame, hours: DataFrame, events: DataFrame, as_of: dt.date,
                     first_snapshot: dt.date, horizon_days: int = 365) -> DataFrame:
    """Fit on snapshots whose horizon has passed by ``as_of``; score active employees on it."""
    last_train = as_of - dt.timedelta(days=horizon_days)
    dates = snapshot_dates(first_snapshot, last_train)
    # Every fitting step reads the training rows, so they are computed once and stored.
    model = fit(cut_lineage(training_set(dim, hours, events, dates, horizon_days)))
    return score(model, features(dim, hours, [as_of]))

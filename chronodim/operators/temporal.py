"""Joins over time: point-in-time keying, star and role-playing joins, period overlaps, headcount.

Point-in-time join
    Facts find the version of their key valid on their date. Versions are expanded to the groups of
    calendar years they cover and joined on key and group, with the exact range test as residual. So the
    facts of a very common key (a shared pool account, a bulk import) fall into many join groups
    without a separate pass to find such keys; adaptive execution splits what skew remains.

Period overlaps
    A version overlaps a period when ``valid_from <= last`` and ``valid_to >= first``. Instead of
    a theta join, both sides are expanded to the buckets (months or years) they touch, joined on
    the bucket and filtered by the exact test. A pair is kept only in the first bucket both sides
    touch, so no pair repeats and the output needs no shuffle.

Headcount on dates
    Counting versions valid on each day by expanding versions to days grows with history length.
    A sweep instead emits +1 where a version starts and -1 after it ends, sums them per group and
    day, and takes a running sum per group - only change points are shuffled. A key has at most
    one valid version per day, so the version count equals the distinct-employee count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.functions import dates as D

# Join groups for the facts of one key. A year's group is its number modulo this, so no date is left out
# and an open version is repeated no more often than there are groups.
YEAR_GROUPS = 16
# Facts that carry this column are joined by it: rows that already lie together by key and year group stay.
YEAR_GROUP = "_year_group"


def _year_group(year: Column) -> Column:
    return F.pmod(year, F.lit(YEAR_GROUPS))


def with_year_group(facts: DataFrame, date_col: str = "work_date") -> DataFrame:
    """``facts`` with the year group of their date, by which the point-in-time join finds versions."""
    return facts.withColumn(YEAR_GROUP, _year_group(F.year(date_col)))


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str = "employee_id",
                       date_col: str = "work_date", sk: str = "employee_sk",
                       carry: list[str] | tuple[str, ...] = (), arrived: str | None = None) -> DataFrame:
    """Left join each fact to the version of its key valid on its date (ends inclusive).

    Unmatched facts (unknown key, NULL date, no valid version) keep a NULL ``sk``; every fact row
    is kept exactly once because a key's versions never overlap. ``carry`` adds version columns
    beside the key, so later steps need not join the dimension a second time.

    With ``arrived``, a column of the facts, each is matched to what was known at that time: versions
    then have ``known_from`` and ``superseded_by`` (see ``as_known.version_states``).
    """
    spans = {"_kf": "known_from", "_kt": "superseded_by"} if arrived else {}
    first = F.year("valid_from")
    v = (versions.where(F.col("valid_from") <= F.col("valid_to"))
         .select(F.col(key).alias("_vk"), F.col("valid_from").alias("_vf"),
                 F.col("valid_to").alias("_vt"), F.col(sk).alias("_sk"),
                 *[F.col(c).alias(f"_c_{c}") for c in carry],
                 *[F.col(c).alias(name) for name, c in spans.items()],
                 F.explode(F.sequence(first, F.least(F.year("valid_to"), first + YEAR_GROUPS - 1))).alias("_vy"))
         .withColumn("_vy", _year_group(F.col("_vy"))))
    group = F.col(YEAR_GROUP) if YEAR_GROUP in facts.columns else _year_group(F.year(date_col))
    cond = ((F.col(key) == F.col("_vk")) & (group == F.col("_vy"))
            & (F.col(date_col) >= F.col("_vf")) & (F.col(date_col) <= F.col("_vt")))
    if arrived:
        cond &= (F.col(arrived) >= F.col("_kf")) & (F.col("_kt").isNull() | (F.col(arrived) < F.col("_kt")))
    return facts.join(v, cond, "left").select(*facts.columns, F.col("_sk").alias(sk),
                                              *[F.col(f"_c_{c}").alias(c) for c in carry])


def role_playing_date_join(dim: DataFrame, calendar: DataFrame, roles: dict[str, str],
                           cal_cols: list[str], broadcast_calendar: bool = True) -> DataFrame:
    """Join the calendar once per date role; ``roles`` maps a dim date column to a prefix."""
    out = dim
    for date_col, prefix in roles.items():
        cal = calendar.select(F.col("date").alias(f"_{prefix}d"),
                              *[F.col(c).alias(f"{prefix}_{c}") for c in cal_cols])
        if broadcast_calendar:
            cal = F.broadcast(cal)
        out = out.join(cal, F.col(date_col) == F.col(f"_{prefix}d"), "left").drop(f"_{prefix}d")
    return out


def _bucket(d: Column, grain: str) -> Column:
    return D.month_index(d) if grain == "month" else F.year(d).cast("int")


def period_overlap_join(versions: DataFrame, periods: DataFrame, period_cols: list[str],
                        clip_start: dt.date, clip_end: dt.date, grain: str = "month",
                        broadcast_periods: bool = True) -> DataFrame:
    """Pair versions with every period (``first_date``..``last_date``) their interval overlaps.

    The test is literal: ``valid_from <= last_date and valid_to >= first_date``. Open ends are
    clipped to ``[clip_start, clip_end]`` before expansion, so 9999-12-31 costs nothing.
    """
    lo = F.greatest(F.col("valid_from"), F.lit(clip_start))
    hi = F.least(F.col("valid_to"), F.lit(clip_end))
    vb = (versions
          .withColumn("_blo", _bucket(F.least(lo, hi), grain))
          .withColumn("_bhi", _bucket(F.greatest(lo, hi), grain))
          .where(F.col("valid_from") <= F.lit(clip_end))
          .where(F.col("valid_to") >= F.lit(clip_start))
          .withColumn("_b", F.explode(F.sequence("_blo", "_bhi")))
          .drop("_bhi"))
    pb = (periods
          .withColumn("_plo", _bucket(F.col("first_date"), grain))
          .withColumn("_b", F.explode(F.sequence(F.col("_plo"), _bucket(F.col("last_date"), grain))))
          .select("_b", "_plo", *period_cols, F.col("first_date").alias("_pf"),
                  F.col("last_date").alias("_pl")))
    if broadcast_periods:
        pb = F.broadcast(pb)
    hits = (vb.join(pb, "_b")
            .where((F.col("valid_from") <= F.col("_pl")) & (F.col("valid_to") >= F.col("_pf")))
            .where(F.col("_b") == F.greatest("_blo", "_plo")))
    return hits.drop("_b", "_blo", "_plo", "_pf", "_pl")


def headcount_on_days(dim: DataFrame, by: list[str], start: dt.date, end: dt.date,
                      key: str = "employee_id") -> DataFrame:
    """Versions valid on each day of ``[start, end]`` per group; days with none are absent."""
    lo = F.greatest(F.col("valid_from"), F.lit(start))
    hi = F.least(F.col("valid_to"), F.lit(end))
    live = (dim.where(F.col("valid_from") <= F.col("valid_to"))
            .where((F.col("valid_from") <= F.lit(end)) & (F.col("valid_to") >= F.lit(start)))
            .select(*by, lo.alias("_lo"), hi.alias("_hi")))
    deltas = (live.select(*by, F.col("_lo").alias("date"), F.lit(1).alias("_d"))
              .unionByName(live.select(*by, F.date_add("_hi", 1).alias("date"), F.lit(-1).alias("_d")))
              .groupBy(*by, "date").agg(F.sum("_d").alias("_d")))
    w = Window.partitionBy(*by).orderBy("date")
    runs = (deltas.withColumn("headcount", F.sum("_d").over(w))
            .withColumn("_next", F.lead("date").over(w)))
    segments = runs.where(F.col("headcount") > 0).where(F.col("date") <= F.lit(end))
    seg_end = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(end)), F.lit(end))
    return (segments
            .withColumn("date", F.explode(F.sequence(F.col("date"), seg_end)))
            .select("date", *by, F.col("headcount").cast("bigint")))


def headcount_on_month_ends(dim: DataFrame, by: list[str], calendar_months: DataFrame,
                            cal_start: dt.date, cal_end: dt.date) -> DataFrame:
    """Versions valid on the last calendar day of each month, per group (sweep over month ends).

    ``calendar_months`` has ``month_key`` and ``last_date`` per calendar month. A version covers
    the month ends from ``last_day(valid_from)`` up to, but excluding, the month end after
    ``valid_to``.
    """
    hi = F.least(F.col("valid_to"), F.lit(cal_end))
    first_end = F.last_day("valid_from")
    stop_end = F.last_day(F.date_add(hi, 1))
    live = (dim.select(*by, first_end.alias("_on"), stop_end.alias("_off"),
                       F.col("valid_to").alias("_vt"))
            .where(F.col("_on") < F.col("_off")))
    open_ended = F.col("_vt") >= F.lit(cal_end)
    deltas = (live.select(*by, F.col("_on").alias("d"), F.lit(1).alias("_d"))
              .unionByName(live.where(~open_ended)
                           .select(*by, F.col("_off").alias("d"), F.lit(-1).alias("_d")))
              .groupBy(*by, "d").agg(F.sum("_d").alias("_d")))
    w = Window.partitionBy(*by).orderBy("d")
    runs = (deltas.withColumn("headcount", F.sum("_d").over(w))
            .withColumn("_next", F.lead("d").over(w))
            .where(F.col("headcount") > 0))
    first_m = F.greatest(D.month_index(F.col("d")), D.month_index(F.lit(cal_start)))
    last_m = F.coalesce(D.month_index(F.col("_next")) - 1, D.month_index(F.lit(cal_end)))
    seg = (runs.where(first_m <= last_m)
           .withColumn("_m", F.explode(F.sequence(first_m, last_m))))
    months = calendar_months.select("month_key", "last_date",
                                    D.month_index(F.col("last_date")).alias("_m"))
    return (seg.join(F.broadcast(months), "_m")
            .select("month_key", *by, F.col("headcount").cast("bigint")))


def split_at_anniversaries(dim: DataFrame, start_col: str = "hire_date",
                           years: tuple[int, ...] = (1, 3, 5), band_col: str = "tenure_band") -> DataFrame:
    """Cut each version where the employee completes ``years`` of tenure; label each piece.

    A version becomes at most ``len(years) + 1`` pieces, each with a constant tenure band
    (``<1``, ``1-3``, ``3-5``, ``5+`` for the default years) and its own ``valid_from`` /
    ``valid_to``. Tenure counts whole years from ``start_col`` with ``add_months`` anniversaries;
    rows without a start date form the band ``unknown``.
    """
    edges = [F.add_months(F.col(start_col), 12 * y) for y in years]
    labels = [f"<{years[0]}"] + [f"{a}-{b}" for a, b in zip(years, years[1:])] + [f"{years[-1]}+"]
    lows = [F.col("valid_from")] + edges
    highs = [F.date_sub(e, 1) for e in edges] + [F.col("valid_to")]
    pieces = F.array(*[F.struct(F.lit(lab).alias("band"), lo.alias("lo"), hi.alias("hi"))
                       for lab, lo, hi in zip(labels, lows, highs)])
    known = dim.where(F.col(start_col).isNotNull()).withColumn("_p", F.explode(pieces))
    cut = (known.withColumns({"valid_from": F.greatest("valid_from", "_p.lo"),
                              "valid_to": F.least("valid_to", "_p.hi"),
                              band_col: F.col("_p.band")})
           .where(F.col("valid_from") <= F.col("valid_to"))
           .drop("_p"))
    unknown = dim.where(F.col(start_col).isNull()).withColumn(band_col, F.lit("unknown"))
    return cut.unionByName(unknown)

"""The dimension with a second time: beside each version's validity, when the warehouse knew it.

Late events change the past: they close versions that seemed open and add versions between others. Here
nothing is overwritten. A version has one row for each span of deliveries over which it looked the same,
so any past report can be reproduced, and facts can be keyed by what was known when they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.functions.dates import OPEN_END
from chronodim.operators import events as E


def version_states(log: DataFrame, known: str = "batch_no", spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """One row per version and span of values of ``known`` (a delivery's number or time) that shows it alike.

    ``known_from`` is the first of them, ``superseded_by`` the first one after (NULL: still so). Only
    deliveries that bring events of a key can change its versions, so a key is rebuilt once for each of
    those, from the events known by then. The work grows with a key's deliveries times its events.
    """
    events = E.distinct_events(log, spec)
    columns = [spec.key, spec.seq, spec.time, spec.op, spec.termination_date]
    # Cut down before copies are dropped, so the names and other texts are not shuffled here.
    narrow = (E.distinct_events(log.select(*columns, spec.ingested, spec.batch), spec)
              .select(*columns, F.col(known).alias("_known")))
    changes = narrow.select(spec.key, F.col("_known").alias("known_from")).distinct()
    state = Window.partitionBy(spec.key, "known_from").orderBy(*spec.order)
    following = F.lead(spec.time).over(state)
    ended = F.coalesce(F.date_sub(F.to_date("_next"), 1), F.lit(OPEN_END))
    values = F.struct(ended.alias("valid_to"), F.col("_next").isNull().cast("int").alias("is_current"),
                      F.when(F.col("_next_op") == spec.terminate, ended)
                      .otherwise(F.col(spec.termination_date)).alias(spec.termination_date))
    by_version = Window.partitionBy(spec.seq).orderBy("known_from")
    spans = (changes.join(narrow, spec.key).where(F.col("_known") <= F.col("known_from"))
             .withColumns({"_next": following, "_next_op": F.lead(spec.op).over(state)})
             .where(~E.is_termination(spec))
             .select(spec.seq, "known_from", values.alias("_values"))
             .withColumn("_before", F.lag("_values").over(by_version))
             .where(~F.col("_values").eqNullSafe(F.col("_before")))
             .select(spec.seq, "known_from", F.lead("known_from").over(by_version).alias("superseded_by"), "_values.*"))
    details = events.select(spec.seq, spec.key, *spec.attributes, spec.hire_date, spec.time,
                            F.to_date(spec.time).alias("valid_from"))
    return spans.join(details, spec.seq)


def dimension_as_known(log: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """``version_states`` by delivery, with ``known_to``: the last delivery of the span, NULL if it goes on."""
    # One row per delivery.
    deliveries = log.select(spec.batch).distinct().select(
        F.col(spec.batch).alias("superseded_by"), F.lag(spec.batch).over(Window.orderBy(spec.batch)).alias("known_to"))
    return (version_states(log, spec.batch, spec).join(F.broadcast(deliveries), "superseded_by", "left")
            .select(F.col(spec.seq).alias("version_event_seq"), "known_from", "known_to", spec.key, *spec.attributes,
                    spec.hire_date, spec.termination_date, spec.time, "valid_from", "valid_to", "is_current"))

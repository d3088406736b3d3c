"""A type-2 dimension from periodic full snapshots, for sources that keep no change log.

A snapshot lists every employee at one date. A version starts where an employee is new, is back after
an absence, or differs in any attribute from the snapshot before, and lasts while the following
snapshots repeat it. Changes that are undone between two snapshots leave no trace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.functions.dates import OPEN_END
from chronodim.operators.keys import dense_keys


def versions_from_snapshots(snapshots: DataFrame, attributes: list[str], key: str = "employee_id",
                            taken: str = "snapshot_date", sk: str = "employee_sk") -> DataFrame:
    """``sk, key, attributes, valid_from, valid_to, is_current``, numbered by start and key.

    A version ends the day before the snapshot after its last one; those of the final snapshot are
    current and open. Attributes are compared exactly, and NULL equals only NULL. Of several rows for
    an employee in one snapshot the smallest counts. Rows without a date or a key are ignored.
    """
    dates = snapshots.select(taken).where(F.col(taken).isNotNull()).distinct()
    # One row per snapshot, however many employees there are.
    neighbours = dates.select(taken, F.lag(taken).over(Window.orderBy(taken)).alias("_before"),
                              F.lead(taken).over(Window.orderBy(taken)).alias("_after"))
    rows = (snapshots.where(F.col(key).isNotNull()).groupBy(key, taken)
            .agg(F.min(F.struct(*attributes)).alias("_now"))
            .join(F.broadcast(neighbours), taken))
    by_key = Window.partitionBy(key).orderBy(taken)
    same = reduce(lambda a, b: a & b, [F.col(f"_now.{c}").eqNullSafe(F.col(f"_old.{c}")) for c in attributes],
                  F.lag(taken).over(by_key).eqNullSafe(F.col("_before")) & F.col("_old").isNotNull())
    runs = (rows.withColumn("_old", F.lag("_now").over(by_key))
            .withColumn("_run", F.count(F.when(~same, 1)).over(by_key))
            .groupBy(key, "_run")
            .agg(F.min(taken).alias("valid_from"), F.max(F.struct(taken, "_after")).alias("_last"),
                 F.first("_now").alias("_now")))
    versions = runs.select(
        key, *[F.col(f"_now.{c}").alias(c) for c in attributes], "valid_from",
        F.coalesce(F.date_sub("_last._after", 1), F.lit(OPEN_END)).alias("valid_to"),
        F.col("_last._after").isNull().cast("int").alias("is_current"))
    return dense_keys(versions, ["valid_from", key], sk).select(sk, *versions.columns)

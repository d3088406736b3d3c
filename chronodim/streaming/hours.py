"""Streaming aggregates over staged hours: running daily totals and watermarked daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from chronodim.sources import versioned as V
from chronodim.sources.tables import WORK_HOURS_SCHEMA

DAILY_TOTALS_SCHEMA = StructType([
    StructField("work_date", DateType()), StructField("rows", LongType()),
    StructField("available", DoubleType()), StructField("worked", DoubleType())])


def read_landing(spark: SparkSession, landing: str, schema=WORK_HOURS_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files delivered to ``landing`` (schema declared, not inferred)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def daily_totals(hours: DataFrame) -> DataFrame:
    """Rows and available/worked sums per work date (NULL dates form one group)."""
    return hours.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hours_available").alias("available"),
        F.sum("hours_worked").alias("worked"))


def start_daily_totals(hours_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the versioned table at ``target`` equal to the running daily totals.

    The aggregate is kept in the state store; each micro-batch commits the complete result,
    which has one row per day (bounded by the calendar, not by the data), as the table's next
    version. A micro-batch replayed after a failure commits the same content again.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        V.commit(batch, target, DAILY_TOTALS_SCHEMA)

    return (daily_totals(hours_stream).writeStream
            .outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start())


def watermarked_daily_totals(hours_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily totals that close once the watermark passes the day; rows later than that drop.

    Event time is the work date. A day's totals are emitted once, when no row older than
    ``lateness`` behind the newest work date seen can still change them.
    """
    timed = (hours_stream.where(F.col("work_date").isNotNull())
             .withColumn("event_time", F.col("work_date").cast("timestamp")))
    return (timed.withWatermark("event_time", lateness)
            .groupBy("event_time")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("hours_available").alias("available"),
                 F.sum("hours_worked").alias("worked"))
            .select(F.to_date("event_time").alias("work_date"), "rows", "available",
                    "worked"))


def start_watermarked_totals(hours_stream: DataFrame, target: str, checkpoint: str,
                             lateness: str = "3 days") -> StreamingQuery:
    """Append closed days to ``target`` through the exactly-once Parquet file sink."""
    return (watermarked_daily_totals(hours_stream, lateness).writeStream
            .outputMode("append")
            .format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())

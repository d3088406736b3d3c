"""The employee dimension maintained continuously from the HR log read as a stream.

Late events are placed in log order, closing and reopening intervals as needed, so the streamed
dimension always equals a full rebuild over the events received so far - except for surrogate
keys. Dense keys in log order would have to shift when a late event lands in the middle, so the
streamed dimension keys each version by the source sequence number of its event: unique, and
never changed once emitted.

Each micro-batch (``foreachBatch``):

1. appends its events to an event store partitioned by a hash bucket of the employee;
2. rebuilds the versions of the employees it brought events of, and of one whole bucket, from the store
   (partition pruning keeps the read to their buckets);
3. writes them to a new folder ``epoch=<id>-<whole bucket>-<attempt>/bucket=<b>``.

The dimension is, for each employee, the rows of the newest committed epoch that rebuilt them. The whole
buckets take turns, so readers need only the epochs since a bucket's last turn, and what a micro-batch writes
follows the events it brought. Nothing is overwritten or deleted. A micro-batch replayed after a failure appends its events
again and writes another folder for its epoch; rebuilding de-duplicates by event sequence, so
the content is the same - nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.sources.tables import DIMENSION_COLUMNS, DIMENSION_SCHEMA, EVENT_LOG_SCHEMA, conform

BUCKET = "bucket"
# Up to this many employees of a micro-batch, a few MB, are sent to all tasks that read the store.
BROADCAST_EMPLOYEES = 1_000_000
STORE_SCHEMA = StructType(EVENT_LOG_SCHEMA.fields + [StructField(BUCKET, IntegerType())])


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def stable_versions(events: DataFrame, spec: E.EventSpec = E.EMPLOYEE) -> DataFrame:
    """Versions of the log keyed by their event's sequence number (unique and stable)."""
    versions = scd2.log_versions(events, spec)
    return versions.withColumns({scd2.SK: F.col(spec.seq),
                                 "version_event_seq": F.col(spec.seq)})


def upsert_batch(batch: DataFrame, store: str, dimension: str, buckets: int, epoch: int,
                 spec: E.EventSpec = E.EMPLOYEE) -> None:
    """Merge one micro-batch of log rows into the event store and the bucketed dimension."""
    spark = batch.sparkSession
    rows = conform(batch, EVENT_LOG_SCHEMA).withColumn(BUCKET, bucket_of(spec.key, buckets))
    rows.persist()
    try:
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        rows.write.mode("append").partitionBy(BUCKET).parquet(store)
        whole = epoch % buckets
        keys = rows.select(F.col(spec.key).alias("_key")).distinct()
        if keys.count() <= BROADCAST_EMPLOYEES:
            keys = F.broadcast(keys)
        stored = spark.read.schema(STORE_SCHEMA).parquet(store)
        changed = (stored.where(F.col(BUCKET).isin(touched) & (F.col(BUCKET) != whole))
                   .join(keys, F.col(spec.key).eqNullSafe(F.col("_key")), "left_semi"))
        # Finding intervals and joining the details to them takes these events several times: the store is read once.
        events = changed.unionByName(stored.where(F.col(BUCKET) == whole)).drop(BUCKET).persist()
        try:
            rebuilt = stable_versions(events, spec).withColumn(BUCKET, bucket_of(spec.key, buckets))
            folder = f"{dimension}/epoch={epoch:012d}-{whole}-{uuid.uuid4().hex[:8]}"
            (rebuilt.select(*DIMENSION_COLUMNS, "version_event_seq", BUCKET)
             .write.mode("errorifexists").partitionBy(BUCKET).parquet(folder))
        finally:
            events.unpersist()
    finally:
        rows.unpersist()


def start_dimension_upsert(events_stream: DataFrame, store: str, dimension: str,
                           checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Run the upsert over everything landed so far, then stop (restartable via checkpoint)."""
    def process(batch: DataFrame, epoch: int) -> None:
        upsert_batch(batch, store, dimension, buckets, epoch)

    return (events_stream.writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process)
            .trigger(availableNow=True)
            .start())


def current_bucket_paths(spark: SparkSession, dimension: str) -> list[str]:
    """For each bucket, its folders since the newest committed epoch that rebuilt it whole (one driver-side listing)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(dimension)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    latest: dict[str, list[str]] = {}
    epochs = sorted((st.getPath().getName(), st.getPath()) for st in fs.listStatus(root)
                    if st.isDirectory() and st.getPath().getName().startswith("epoch="))
    for epoch, path in epochs:
        whole = f"{BUCKET}={epoch.split('-')[1]}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            continue
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{BUCKET}="):
                latest[name] = [*(latest.get(name, []) if name != whole else []), st.getPath().toString()]
    return [path for b in sorted(latest) for path in latest[b]]


def read_dimension(spark: SparkSession, dimension: str) -> DataFrame:
    """The streamed dimension: the twelve dimension columns plus ``version_event_seq``."""
    schema = StructType([f for f in DIMENSION_SCHEMA.fields]
                        + [StructField("version_event_seq", LongType())])
    paths = current_bucket_paths(spark, dimension)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = (spark.read.option("basePath", dimension).schema(StructType([*schema.fields, StructField("epoch", StringType())]))
            .parquet(*paths))
    newest = F.max("epoch").over(Window.partitionBy("employee_id"))
    return rows.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")).select(*schema.fieldNames())

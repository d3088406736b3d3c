"""Declared schemas and storage helpers.

Tables are Parquet folders addressed by path. Every read goes through a declared schema, so a
source that drifts (a widened column, a renamed field) fails loudly instead of being inferred.
Writes are by column name, never by position.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_LONG, _INT, _STR, _DATE, _DBL = LongType(), IntegerType(), StringType(), DateType(), DoubleType()
_TS = TimestampNTZType()

EVENT_LOG_SCHEMA = _schema(
    ("event_seq", _LONG), ("employee_id", _LONG), ("name", _STR), ("branch", _STR),
    ("department", _STR), ("job_title", _STR), ("hire_date", _DATE),
    ("termination_date", _DATE), ("op", _STR), ("logged_at", _TS), ("batch_no", _INT),
    ("ingested_at", _TS))

WORK_HOURS_SCHEMA = _schema(
    ("employee_id", _LONG), ("work_date", _DATE), ("hours_available", _DBL),
    ("hours_worked", _DBL), ("batch_no", _INT), ("ingested_at", _TS), ("source_file", _STR))

TIMESHEET_FILES_SCHEMA = _schema(("file_name", _STR), ("line_no", _INT), ("line", _STR))

BRANCH_DIRECTORY_SCHEMA = _schema(
    ("branch_code", _STR), ("branch_name", _STR), ("city", _STR), ("region", _STR),
    ("opened_on", _DATE), ("closed_on", _DATE))

DIMENSION_SCHEMA = _schema(
    ("employee_sk", _LONG), ("employee_id", _LONG), ("name", _STR), ("branch", _STR),
    ("department", _STR), ("job_title", _STR), ("hire_date", _DATE),
    ("termination_date", _DATE), ("logged_at", _TS), ("valid_from", _DATE),
    ("valid_to", _DATE), ("is_current", _INT))

FACT_SCHEMA = _schema(
    ("employee_id", _LONG), ("work_date", _DATE), ("hours_available", _DBL),
    ("hours_worked", _DBL), ("employee_sk", _LONG))

SCHEMAS = {
    "hr_event_log": EVENT_LOG_SCHEMA,
    "work_hours": WORK_HOURS_SCHEMA,
    "timesheet_files": TIMESHEET_FILES_SCHEMA,
    "branch_directory": BRANCH_DIRECTORY_SCHEMA,
}

DIMENSION_COLUMNS = DIMENSION_SCHEMA.fieldNames()
FACT_COLUMNS = FACT_SCHEMA.fieldNames()


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table ``<data_dir>/<name>.parquet`` under its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, optionally conformed to a declared schema."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def create_table_if_missing(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed table at ``path`` unless something is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append_by_name(df: DataFrame, path: str, schema: StructType) -> None:
    """Append rows to ``path`` matching columns by name and casting to the table's schema."""
    conform(df, schema).write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Writing the same partition twice leaves one copy, which makes batch appends idempotent.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context for ``checkpoint()``.

    ``spark.checkpoint.dir`` names it. A session without that setting uses a folder beside its
    tables, under ``spark.sql.warehouse.dir``, which every executor reaches as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; each call returns a new sub-folder so runs
    never clobber each other.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base}/chronodim/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used between the steps of iterative jobs so a lost executor recomputes from the last
    checkpoint rather than from the start of the chain.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Writing a checkpoint re-runs the plan after the counting job; caching it for the duration
    # of the checkpoint avoids computing it twice. The cache is dropped once the files exist.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

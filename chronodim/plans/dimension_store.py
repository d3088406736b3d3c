"""The stored dimension, updated in proportion to the change.

Closed versions never change again, so they are only ever added. Open versions lie apart, in buckets by
employee, and a load writes anew just the buckets that its events touch. The table is one version of a
versioned folder (see ``sources.versioned``): readers take the closed versions of all published loads,
and each bucket of open ones from the newest load that wrote it. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chronodim.operators import events as E
from chronodim.operators import scd2
from chronodim.sources import versioned as V
from chronodim.sources.tables import DIMENSION_SCHEMA, conform
from chronodim.streaming.dimension import bucket_of

# Buckets of a new table. Each should hold some 100 MB of open versions: about 500 for a billion employees.
BUCKETS = 8
_STORED = StructType([*DIMENSION_SCHEMA.fields, StructField("bucket", IntegerType())])


def _partitions() -> dict:
    return {"open": F.coalesce("is_current", F.lit(1)), "bucket": F.col("bucket")}


def _with_buckets(dim: DataFrame, written: list[int], buckets: int) -> DataFrame:
    """``dim`` with its buckets, and an empty row for each bucket written: it may have no open version left."""
    spark = dim.sparkSession
    marks = spark.createDataFrame([(b,) for b in written], "bucket int")
    return dim.withColumn("bucket", bucket_of("employee_id", buckets)).unionByName(marks, allowMissingColumns=True)


def _open_buckets(spark: SparkSession, loads: list[str]) -> dict[int, str]:
    """The newest folder of each bucket of open versions."""
    return {int(b): f"{load}/open=1/bucket={b}" for load in loads
            for b in V.folders(spark, f"{load}/open=1", "bucket=")}


def _closed(spark: SparkSession, loads: list[str]) -> list[str]:
    return [f"{load}/open=0" for load in loads if "0" in V.folders(spark, load, "open=")]


def _read(spark: SparkSession, version: str, paths: list[str]) -> DataFrame:
    rows = spark.read.option("basePath", version).schema(DIMENSION_SCHEMA).parquet(*paths)
    return conform(rows, DIMENSION_SCHEMA).where(F.col(scd2.SK).isNotNull())


def stored_loads(spark: SparkSession, root: str) -> int:
    """How many loads made the current dimension; none before the first."""
    version = V.current_path(spark, root)
    return len(V.published_loads(spark, version)) if version else 0


def dimension_folders(spark: SparkSession, root: str, loads: int | None = None) -> list[str]:
    """Folders that hold the current dimension, or the one after its first ``loads`` loads.

    They never change, so they name this state for good.
    """
    version = V.current_path(spark, root)
    if version is None:
        return []
    published = V.published_loads(spark, version)[:loads]
    return [*_closed(spark, published), *_open_buckets(spark, published).values()]


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The dimension that ``dimension_folders`` named, now or at an earlier time."""
    if not folders:
        return spark.createDataFrame([], DIMENSION_SCHEMA)
    return _read(spark, folders[0].rsplit(f"/{V.LOAD}=", 1)[0], folders)


def read_dimension(spark: SparkSession, root: str, loads: int | None = None) -> DataFrame:
    """The current dimension, or the one after its first ``loads`` loads; empty before the first load."""
    return read_folders(spark, dimension_folders(spark, root, loads))


def replace_dimension(dim: DataFrame, root: str, check: bool = True, buckets: int = BUCKETS) -> DataFrame:
    """Make ``dim`` the table's next version; it is checked before readers see it."""
    def complete(rows: DataFrame) -> None:
        scd2.assert_integrity(rows.where(F.col(scd2.SK).isNotNull()))

    V.commit(_with_buckets(dim, list(range(buckets)), buckets), root, _STORED, _partitions(), complete if check else None)
    return read_dimension(dim.sparkSession, root)


def apply_events(log: DataFrame, root: str, marks: tuple[dt.datetime | None, int], check: bool = True) -> DataFrame:
    """Apply the events of ``log`` after the mark; write only the buckets of employees that they change.

    ``marks`` are those of the stored dimension. When no event changes a version, nothing is written.
    """
    if V.current_path(log.sparkSession, root) is None:
        return replace_dimension(scd2.to_dimension(scd2.scd2_full(log)), root, check)
    append_events(log, root, marks, check)
    return read_dimension(log.sparkSession, root)


def append_events(log: DataFrame, root: str, marks: tuple[dt.datetime | None, int], check: bool = True,
                  always: bool = False) -> None:
    """``apply_events`` to a dimension that exists. With ``always``, events that change nothing make an empty
    load, so that the loads count the deliveries applied."""
    # Several steps need the new events, which are few beside the log: it is read once.
    new = E.after_mark(log.where(F.col("op").isNotNull()), marks[0]).persist()
    try:
        _append_new(new, root, marks, check, always)
    finally:
        new.unpersist()


def newest_marks(spark: SparkSession, root: str, marks: tuple[dt.datetime | None, int]) -> tuple[dt.datetime | None, int]:
    """The dimension's marks, given those before its newest load: new versions are later and have larger keys."""
    version = V.current_path(spark, root)
    return max(marks, scd2.marks(_read(spark, version, V.published_loads(spark, version)[-1:])), key=lambda m: m[1])


def _append_new(new: DataFrame, root: str, marks: tuple[dt.datetime | None, int], check: bool, always: bool) -> None:
    spark = new.sparkSession
    version = V.current_path(spark, root)
    loads = V.published_loads(spark, version)
    folders = _open_buckets(spark, loads)
    bucket = bucket_of("employee_id", len(folders)).alias("bucket")
    opens = dict(map(tuple, new.groupBy(bucket).agg(F.max(~E.is_termination())).collect()))
    touched = [b for b in opens if opens[b]]
    if only_ended := [b for b in opens if not opens[b]]:
        # Terminations alone change a bucket only if one of their employees still has an open version.
        open_rows = _read(spark, version, [folders[b] for b in only_ended])
        touched += [r[0] for r in new.join(open_rows, "employee_id", "left_semi").select(bucket).distinct().collect()]
    if not touched:
        if always:
            V.append(spark.createDataFrame([], _STORED), root, _STORED, _partitions())
        return
    opened = _read(spark, version, [folders[b] for b in touched])
    # Terminations of other buckets were applied before.
    own = bucket_of("employee_id", len(folders)).isin(touched)
    changed = scd2.scd2_incremental(opened, new.where(own), known_marks=marks)
    closed = _closed(spark, loads)

    def consistent(rows: DataFrame) -> None:
        """Only employees with new events can have changed, and only from the mark's day on."""
        rows = conform(rows, DIMENSION_SCHEMA).where(F.col(scd2.SK).isNotNull())
        if closed and marks[0] is not None:
            rows = rows.unionByName(_read(spark, version, closed).where(F.col("valid_to") >= F.lit(marks[0].date())))
        scd2.assert_integrity(rows.join(new.select("employee_id"), "employee_id", "left_semi"))

    V.append(_with_buckets(changed, touched, len(folders)), root, _STORED, _partitions(), consistent if check else None)

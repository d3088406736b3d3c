"""Tables kept as numbered versions, each published only when complete and checked.

Parquet has no transactions and Spark cannot overwrite a path it reads from. A versioned table is
a folder of versions ``<root>/v00000001``, ``<root>/v00000002``, ..., and a version is a series of
loads ``load_no=0``, ``load_no=1``, ...: the first holds the rows it was committed with, each later
one an append. A load counts once its folder holds the marker ``_PUBLISHED``, which is written after
all its files are in place and its check has passed. Readers take the published loads of the highest
version whose first load is published.

A load marked ``_REPLACES`` takes the place of its partitions in all earlier loads of the version, so a
repair writes the partitions it changes and no others.

A stop or a failed check therefore leaves the table as it was, and the next writer takes a new
folder. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronodim.sources.tables import conform

LOAD = "load_no"
PUBLISHED = "_PUBLISHED"
REPLACES = "_REPLACES"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` directly under ``path``, ascending."""
    return sorted(int(v) for v in folders(spark, path, prefix) if v.isdigit())


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders directly under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [name[len(prefix):] for name in names if name.startswith(prefix)]


def _load_path(version: str, number: int) -> str:
    return f"{version}/{LOAD}={number}"


def version_path(root: str, version: int) -> str:
    return f"{root}/v{version:08d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the published versions under ``root``, ascending."""
    return [v for v in _numbered(spark, root, "v")
            if _exists(spark, f"{_load_path(version_path(root, v), 0)}/{PUBLISHED}")]


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def published_loads(spark: SparkSession, version: str) -> list[str]:
    """Folders of the loads of one version that readers may see (one entry per load)."""
    paths = [_load_path(version, n) for n in _numbered(spark, version, f"{LOAD}=")]
    return [p for p in paths if _exists(spark, f"{p}/{PUBLISHED}")]


def _visible_folders(spark: SparkSession, version: str) -> list[str]:
    """The published loads of one version, without the partitions that a later load replaced."""
    visible, replaced = [], set()
    for load in reversed(published_loads(spark, version)):
        replaces = _exists(spark, f"{load}/{REPLACES}")
        partitions = [p for p in folders(spark, load, "") if "=" in p] if replaced or replaces else []
        visible += [f"{load}/{p}" for p in partitions if p not in replaced] if replaced else [load]
        replaced.update(partitions if replaces else [])
    return visible


def _read_loads(spark: SparkSession, version: str, loads: list[str],
                schema: StructType | None) -> DataFrame:
    reader = spark.read.option("basePath", version)
    if schema is None:
        return reader.parquet(*loads).drop(LOAD)
    return conform(reader.schema(schema).parquet(*loads), schema)


def read_version(spark: SparkSession, version: str, schema: StructType | None = None) -> DataFrame:
    """The published rows of the version folder ``version``, optionally under a declared schema."""
    return _read_loads(spark, version, _visible_folders(spark, version), schema)


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The latest published version, or an empty typed table when there is none."""
    path = current_path(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no published version under {root}")
        return spark.createDataFrame([], schema)
    return read_version(spark, path, schema)


def _layout(df: DataFrame, schema: StructType | None, partition_by: dict | None) -> DataFrame:
    """Conform to the schema and add partition columns.

    Partitioned writes are rebalanced on the partition columns: adaptive execution then splits
    large partitions and merges small ones, so each folder gets a few well-sized files instead of
    one file per task per folder, and no single task writes a whole month.
    """
    out = conform(df, schema) if schema is not None else df
    for name, expr in (partition_by or {}).items():
        out = out.withColumn(name, expr)
    return out.hint("rebalance", *partition_by) if partition_by else out


def _publish(df: DataFrame, version: str, number: int, schema: StructType | None,
             partition_by: dict | None, check: Callable[[DataFrame], None] | None,
             replaces: bool = False) -> None:
    """Write one load, check what was written, then let readers see it."""
    spark, path = df.sparkSession, _load_path(version, number)
    writer = _layout(df, schema, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if check is not None:
        check(_read_loads(spark, version, [path], schema))
    for name in [REPLACES, PUBLISHED] if replaces else [PUBLISHED]:
        fs, marker = _fs(spark, f"{path}/{name}")
        fs.create(marker).close()


def commit(df: DataFrame, root: str, schema: StructType | None = None,
           partition_by: dict | None = None,
           check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns the version's path.

    ``partition_by`` maps partition column names to expressions (for example the work month of
    a fact), so readers filtering on them skip whole folders. ``check`` gets the written rows
    before anyone else can read them; if it raises, the previous version stays current.
    """
    taken = _numbered(df.sparkSession, root, "v")
    path = version_path(root, (taken[-1] if taken else 0) + 1)
    _publish(df, path, 0, schema, partition_by, check)
    return path


def append(df: DataFrame, root: str, schema: StructType, partition_by: dict | None = None,
           check: Callable[[DataFrame], None] | None = None) -> str:
    """Append ``df`` to the current version (a new first version when there is none).

    ``check`` gets the written rows before anyone else can read them.
    """
    path = current_path(df.sparkSession, root)
    if path is None:
        return commit(df, root, schema, partition_by, check)
    taken = _numbered(df.sparkSession, path, f"{LOAD}=")
    _publish(df, path, taken[-1] + 1, schema, partition_by, check)
    return path


def replace_partitions(df: DataFrame, root: str, schema: StructType, partition_by: dict) -> str:
    """Let ``df`` take the place of all rows of the current version that lie in the same partitions."""
    path = current_path(df.sparkSession, root)
    if path is None:
        return commit(df, root, schema, partition_by)
    taken = _numbered(df.sparkSession, path, f"{LOAD}=")
    _publish(df, path, taken[-1] + 1, schema, partition_by, None, replaces=True)
    return path


def append_batches(df: DataFrame, root: str, schema: StructType,
                   batch: str = "batch_no") -> list[int]:
    """Append the delivered batches in ``df`` that the table does not hold; return their numbers.

    The table is partitioned by ``batch``, so the batches it holds are known from its folders. A
    load is published as a whole: a rerun after a stop neither repeats nor loses a batch.
    """
    spark = df.sparkSession
    path = current_path(spark, root)
    present = set(partition_values(spark, path, batch)) if path else set()
    delivered = sorted(r[0] for r in df.select(batch).distinct().collect())
    new = [b for b in delivered if str(b) not in present]
    if new:
        append(df.where(F.col(batch).isin(new)), root, schema, {batch: F.col(batch)})
    return new


def partition_values(spark: SparkSession, version: str, column: str) -> list[str]:
    """Values of the partition column ``column`` in a version's published loads (NULL excluded).

    A folder listing on the driver: one entry per load and partition, not per row or file.
    """
    found = {v for load in published_loads(spark, version)
             for v in folders(spark, load, f"{column}=")}
    return sorted(found - {"__HIVE_DEFAULT_PARTITION__"})

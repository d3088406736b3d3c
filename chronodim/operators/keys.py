"""Dense surrogate keys in a global order, by one path at every size and through no single task.

1. The rows are range-partitioned on the (unique) order columns and sorted within each partition,
   so every partition is a contiguous slice of the global order. The order columns end in a unique
   sequence number, so even one very common timestamp is spread over partitions.
2. The slices are written once to the shared checkpoint folder, each row with its slice number and
   its position in the slice. A lost executor rereads the files.
3. The largest position of each slice gives its length. A running sum over the slices - one row
   each - gives every slice its starting offset, which is broadcast back and added.

Choosing the ranges samples the input first, so its work is done twice: give it few columns, and join
the numbers to the full rows. The result equals ``row_number() OVER (ORDER BY order_cols)`` plus ``offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chronodim.sources.tables import shared_work_dir

_SLICE, _POS, _START = "_key_slice", "_key_pos", "_key_start"


def dense_keys(df: DataFrame, order_cols: list[str], name: str,
               offset: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``offset`` + 1-based rank of each row by ``order_cols`` (must be unique).

    ``partitions`` fixes the number of slices; by default adaptive execution merges small ones.
    """
    spark = df.sparkSession
    off = offset if isinstance(offset, Column) else F.lit(offset)
    ranges = [partitions, *order_cols] if partitions else order_cols
    # The identifier's upper bits hold the partition number, its low 33 bits the row's position.
    row_id = F.monotonically_increasing_id()
    path = shared_work_dir(spark, "key-slices")
    (df.repartitionByRange(*ranges).sortWithinPartitions(*order_cols)
     .withColumn("_row_id", row_id)
     .withColumns({_SLICE: F.shiftright("_row_id", 33),
                   _POS: F.col("_row_id").bitwiseAND((1 << 33) - 1)})
     .drop("_row_id").write.parquet(path))
    slices = spark.read.parquet(path)
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.groupBy(_SLICE).agg((F.max(_POS) + 1).alias("_n"))
              .select(_SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_START)))
    return (slices.join(F.broadcast(starts), _SLICE)
            .withColumn(name, (off.cast("long") + F.col(_START) + F.col(_POS) + 1).cast("long"))
            .drop(_SLICE, _POS, _START))

"""Hours keyed as they arrive, to the employee version that was known at that time.

The stream joins a table of version states (see ``operators.as_known``), so no state is kept between
micro-batches and events that arrive later never change a written row. The Parquet sink records which
files belong to which micro-batch: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronodim.operators.hours import STAGED_COLUMNS
from chronodim.operators.temporal import point_in_time_join


def keyed_on_arrival(hours: DataFrame, states: DataFrame) -> DataFrame:
    """``hours`` with the event of the version valid on each day, as known at ``ingested_at``.

    ``states`` are version states by ``ingested_at``. The key is the event's sequence number, as in the
    streamed dimension: it never changes, whenever the hours arrive. Both are NULL without a version.
    """
    found = point_in_time_join(hours, states, sk="event_seq", arrived="ingested_at")
    return found.select(*STAGED_COLUMNS, F.col("event_seq").alias("employee_sk"),
                        F.col("event_seq").alias("version_event_seq"))


def start_hours_keying(hours_stream: DataFrame, states: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append all hours landed so far to the fact at ``target``, then stop."""
    return (keyed_on_arrival(hours_stream, states).writeStream.outputMode("append").format("parquet")
            .option("path", target).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

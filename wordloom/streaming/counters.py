"""Running counts kept in checkpointed streaming state.

A streaming aggregation keeps its counts in the state store under the
query's checkpoint.  The current totals are read from there, as of the last
finished batch, so there is no output to keep in step with the state: a
batch that is replayed after a failure starts from the totals before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_update_counts(
    counts: DataFrame,
    work_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the counts of a streaming ``groupBy(...).agg(...)`` in state under ``work_dir``.

    Restarting with the same ``work_dir`` resumes exactly where the last
    committed batch ended.
    """
    writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{work_dir}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(spark: SparkSession, work_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest totals kept by ``start_update_counts``, with the given names for keys and counts in their order."""
    state = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
    fields = [(part, field) for part in ("key", "value") for field in state.schema[part].dataType.fieldNames()]
    return state.select(*[F.col(part)[field].alias(name) for (part, field), name in zip(fields, [*keys, *values], strict=True)])

"""Consecutive positions over a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead, rows are range-partitioned and sorted by the order, the
result is checkpointed (so the partition boundaries, drawn from a sample,
stay fixed if a task is recomputed after an executor loss), every partition
is counted, and each row's position is its partition's offset plus its index
inside the partition.  Only one small row per partition is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: Sequence[Column], partitions: int | None = None, name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + index_in_part + 1).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )

"""Multiset comparison of two results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten(df: DataFrame, keys: Sequence[str], array_column: str, item: str = "item") -> DataFrame:
    """One row per element of ``array_column``, next to ``keys``."""
    return df.select(*keys, F.explode(array_column).alias(item))


def multiset_difference(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Rows whose multiplicity differs between ``left`` and ``right``.

    Returns ``columns``, ``side`` (the side holding more copies) and
    ``copies`` (the excess).  Left rows count +1 and right rows -1 in one
    union; a single aggregation, combined map-side, sums them, so a value
    repeated many times costs one row per task.  Nulls compare equal.
    """
    signed = left.select(*columns, F.lit(1).alias("_sign")).unionByName(
        right.select(*columns, F.lit(-1).alias("_sign"))
    )
    diff = signed.groupBy(*columns).agg(F.sum("_sign").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *columns,
        F.when(F.col("_d") > 0, F.lit(sides[0])).otherwise(F.lit(sides[1])).alias("side"),
        F.abs("_d").cast("bigint").alias("copies"),
    )

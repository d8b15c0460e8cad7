"""Counting, ranking and picking rows by rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.numbering import number_rows


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Occurrences per key; partial counts are combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def by_count_desc(count: str = "count", key: str = "term", nulls_last: bool = True) -> list[Column]:
    """Sort order: count descending, ties by key ascending (binary), null key last."""
    key_order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    return [F.col(count).desc(), key_order]


def rank_by_count(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """``df`` sorted by count descending, ties by key ascending (binary), null key last.

    A global sort: a range exchange on the sort keys, then a sort within
    each range, so any number of output files stays in order.
    """
    return df.orderBy(*by_count_desc(count, key))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` sorted by ``keys`` ascending, nulls last (numbers by value, strings by bytes)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best
    ``k`` rows and only those are merged, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def nth_row(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The row at 1-based position ``n`` in ``order``, or the last row if fewer.

    Every task keeps its first ``n`` rows only (a bounded top-n), and one
    numbers the merged ones; for an ``n`` too large for a task's memory use
    ``nth_row_of_numbered``.  The result has a ``position`` column with the
    position actually returned and no row when ``df`` is empty.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    head = top_k(df, n, order)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.orderBy(F.col("position").desc()).limit(1)


def nth_row_of_numbered(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The same row as ``nth_row``, for any ``n``.

    All rows are numbered by range partitioning and per-partition offsets, so
    no task holds ``n`` rows; for a small ``n`` that is more work.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    numbered = number_rows(df, order)
    wanted = numbered.agg(F.least(F.max("position"), F.lit(int(n))).alias("_wanted"))
    return numbered.join(F.broadcast(wanted), F.col("position") == F.col("_wanted")).drop("_wanted")

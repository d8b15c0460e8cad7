"""The stop list: a set of verbatim entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stop_list(stop_terms: DataFrame, column: str = "term") -> DataFrame:
    """One row per distinct entry, compared code point for code point.

    Entries are never trimmed or lowercased: ``The`` and ``the``, ``end`` and
    ``end `` are different entries, and an empty entry is a row.
    """
    return stop_terms.select(F.col(column).alias("term")).where(F.col("term").isNotNull()).distinct()


def read_stop_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a stop list from a text file, one verbatim entry per line."""
    return stop_list(spark.read.text(path).withColumnRenamed("value", "term"))

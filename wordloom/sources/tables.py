"""Explicit schemas and readers for the raw input tables.

Each input is one Parquet table in a folder, named after the table.  Text
files are stored one row per line, unparsed; the jobs parse them.  Reading
with a declared schema avoids schema inference and fails loudly when a
column's type changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLOT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)
MOVIE_TSV = PLOT_LINES
CHARACTER_TSV = PLOT_LINES
STOP_TERMS = T.StructType([T.StructField("term", T.StringType())])
EDITOR_LOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("log_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
SESSION_LINES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("producer", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
FEED_LINES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("producer", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("last", T.BooleanType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "plot_lines": PLOT_LINES,
    "movie_tsv": MOVIE_TSV,
    "character_tsv": CHARACTER_TSV,
    "stop_terms": STOP_TERMS,
    "editor_log": EDITOR_LOG,
    "session_lines": SESSION_LINES,
    "feed_lines": FEED_LINES,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path for ``readStream`` that matches the table file or folder.

    The file stream source lists a folder; a single Parquet file has to be
    named through a glob so that it is treated as a listing, not a base path.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Files per micro-batch when a table is streamed: a large backlog is worked
# off in bounded batches (also under ``availableNow``) instead of one batch.
STREAM_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = STREAM_FILES_PER_TRIGGER
) -> DataFrame:
    """Read input table ``name`` from ``folder`` as a stream, declared schema.

    New files are picked up in modification order, at most
    ``max_files_per_trigger`` per micro-batch (``None`` for no bound).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy per-row work.

    A small table stored as one Parquet row group is scanned by one task,
    which then tokenizes or parses every line alone.  When the scan has
    fewer partitions than the cluster's default parallelism, rows are
    redistributed round-robin; a large input, scanned as many splits
    already, is returned unchanged, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

"""Editor command-log jobs over ``editor_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.numbers import format_two_decimals
from wordloom.operators import commands, ranking
from wordloom.session import new_work_dir
from wordloom.sources.sinks import write_report
from wordloom.sources.tables import read_table, spread
from wordloom.sources.text import ordered_place


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return commands.command_events(spread(read_table(spark, folder, "editor_log")))


def command_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed event row per log line."""
    return _events(spark, folder).select(*commands.EVENT_COLUMNS)


def command_lines(spark: SparkSession, folder: str, case_sensitive: bool = False) -> DataFrame:
    """The command lines of every log, verbatim."""
    return commands.command_lines(spread(read_table(spark, folder, "editor_log")), case_sensitive)


def average_time_per_command(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: last timestamp in line order divided by the number of commands."""
    return commands.average_time(_events(spark, folder))


def smoothed_command_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: durations folded in line order with ``acc = (acc + d) / 2``.

    Every log is listed from the log-name column alone; only duration lines
    are folded.
    """
    logs = read_table(spark, folder, "editor_log").select("log_name")
    return commands.smoothed_duration(_events(spark, folder), logs=logs)


def command_counts_per_quarter_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: command lines per 15-minute bucket of their timestamp."""
    return commands.quarter_hour_counts(_events(spark, folder))


def command_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``key, count`` of case-sensitive command lines over all logs."""
    return commands.command_frequency(_events(spark, folder))


def command_frequency_per_log(spark: SparkSession, folder: str) -> DataFrame:
    """``log_name, key, count`` of case-sensitive command lines."""
    return commands.command_frequency(_events(spark, folder), per_log=True)


def command_durations(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, log_name, type, duration`` of commands with both timestamps."""
    return commands.durations(_events(spark, folder))


def mean_command_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: the arithmetic mean of command durations."""
    return commands.mean_duration(commands.durations(_events(spark, folder)))


def duration_by_command_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per command type: count, mean, min and max duration."""
    return commands.duration_by_type(commands.durations(_events(spark, folder)))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per command type: approximate median and 95th percentile duration."""
    return commands.duration_quantiles(commands.durations(_events(spark, folder)))


def command_idle_gaps(spark: SparkSession, folder: str, min_gap_ms: int = commands.IDLE_GAP_MS) -> DataFrame:
    """Per log, idle periods: consecutive timestamped commands at least ``min_gap_ms`` apart."""
    return commands.idle_gaps(_events(spark, folder), min_gap_ms)


def command_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """``from_key, to_key, count``: command keys that follow each other within a log."""
    return commands.command_transitions(_events(spark, folder))


def command_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Command lines without a type or a usable timestamp, with the reason."""
    return commands.quarantine(_events(spark, folder))


def nth_ranked_command(spark: SparkSession, folder: str, n: int = 9) -> DataFrame:
    """``position, key, count`` at rank ``n`` of the command frequency table."""
    freq = command_frequency(spark, folder)
    return ranking.nth_row(freq, ranking.by_count_desc("count", "key"), n).select("position", "key", "count")


# The busiest log of the editor data; any log name can be passed.
DEFAULT_LOG = "log-0000.xml"


def nth_quarter_hour_bucket(spark: SparkSession, folder: str, log_name: str = DEFAULT_LOG, n: int = 5) -> DataFrame:
    """``position, bucket, count`` at position ``n`` of one log's bucket counts.

    The log filter reaches the Parquet scan, so only that log's lines are read.
    """
    log = read_table(spark, folder, "editor_log").where(F.col("log_name") == log_name)
    counts = commands.quarter_hour_counts(commands.command_events(log))
    ranked = ranking.nth_row(counts, [F.col("bucket").asc_nulls_last()], n)
    return ranked.select("position", "bucket", "count")


def write_logs_as_text(log: DataFrame, path: str) -> None:
    """Each log of ``log`` (line_no, log_name, line) as one text file, in the order of its lines.

    A log's file is in the folder ``log==<log_name>`` below ``path``, which is
    replaced.  The second sign keeps an empty name apart from a missing one.
    """
    named = log.select(F.concat(F.lit("="), "log_name").alias("log"), "line_no", "line")
    ordered = named.repartition("log").sortWithinPartitions("log", "line_no")
    ordered.select("log", "line").write.mode("overwrite").partitionBy("log").text(path)


def read_logs_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, log_name, line`` from the files of ``write_logs_as_text``; ``line_no`` orders the lines of a log."""
    files = spark.read.schema("value string, log string").text(path)
    return files.select(ordered_place().alias("line_no"), F.substr("log", F.lit(2)).alias("log_name"), F.col("value").alias("line"))


def log_statistics(events: DataFrame) -> DataFrame:
    """``log_name, statistic, item, value``: all four statistics of every log, from its events.

    ``average_time`` and ``smoothed_duration`` have one row a log,
    ``quarter_hour`` one a bucket and ``command`` one a command key.
    """
    row = lambda df, name, item, value: df.select(
        "log_name", F.lit(name).alias("statistic"), item.cast("string").alias("item"), F.col(value).cast("double").alias("value")
    )
    none = F.lit(None)
    return (
        row(commands.average_time(events), "average_time", none, "avg_time")
        .union(row(commands.smoothed_duration(events, logs=events), "smoothed_duration", none, "smoothed"))
        .union(row(commands.quarter_hour_counts(events), "quarter_hour", F.col("bucket"), "count"))
        .union(row(commands.command_frequency(events, per_log=True), "command", F.col("key"), "count"))
    )


def log_statistics_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """All statistics of every log, read from text files as editors write them.

    The files are parsed once; the statistics read the typed events.
    """
    work = new_work_dir(spark, "log_files")
    write_logs_as_text(read_table(spark, folder, "editor_log"), f"{work}/logs")
    commands.command_events(read_logs_from_text(spark, f"{work}/logs")).write.parquet(f"{work}/events")
    return log_statistics(spark.read.parquet(f"{work}/events"))


def write_average_time_report(df: DataFrame, path: str) -> None:
    """``log_name<TAB>avg_time`` per log, the value as ``#.##`` (half-even)."""
    shown = df.select("log_name", F.coalesce(format_two_decimals("avg_time"), F.lit("")).alias("value"))
    write_report(shown, path, ["log_name", "value"], [F.col("log_name")])


def write_smoothed_report(df: DataFrame, path: str) -> None:
    """``log_name<TAB>smoothed`` per log."""
    write_report(df, path, ["log_name", "smoothed"], [F.col("log_name")])


def write_bucket_report(df: DataFrame, path: str) -> None:
    """One report per log, ``path/log_name=<log>/``: ``bucket<TAB>count`` lines by bucket.

    Rows are clustered by log and sorted by bucket inside each task, which is
    also the order the partitioned writer needs, so each log's file comes out
    in bucket order (the null bucket last).
    """
    line = F.concat_ws("\t", F.coalesce(F.col("bucket").cast("string"), F.lit("")), F.col("count").cast("string"))
    (
        df.repartition("log_name")
        .sortWithinPartitions("log_name", F.col("bucket").asc_nulls_last())
        .select("log_name", line.alias("value"))
        .write.mode("overwrite")
        .partitionBy("log_name")
        .text(path)
    )


def write_command_frequency(df: DataFrame, path: str) -> None:
    """``key<TAB>count`` by count descending, ties by key."""
    write_report(df, path, ["key", "count"], ranking.by_count_desc("count", "key"))

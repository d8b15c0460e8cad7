"""Running corpus and command-log statistics kept by streaming queries.

Each job streams its input table, keeps its counts in checkpointed state and
logs changed totals (see ``wordloom.streaming.counters``).  Run to the end of
the available data, the result equals the batch job of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import commands, corpus, index
from wordloom.session import new_work_dir
from wordloom.sources.tables import stream_table
from wordloom.streaming import counters


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Streaming ``term, count`` from streaming corpus lines."""
    return index.term_counts(corpus.term_occurrences(corpus.parse_corpus(lines)))


def term_doc_counts_stream(lines: DataFrame) -> DataFrame:
    """Streaming ``term, doc_id, tf`` from streaming corpus lines."""
    return index.term_doc_counts(corpus.term_occurrences(corpus.parse_corpus(lines)))


def command_frequency_stream(log: DataFrame) -> DataFrame:
    """Streaming ``key, count`` from streaming editor log lines."""
    return commands.command_frequency(commands.command_events(log))


def command_counts_stream(log: DataFrame) -> DataFrame:
    """Streaming ``log_name, bucket, count`` from streaming editor log lines."""
    return commands.quarter_hour_counts(commands.command_events(log))


def _run(counts: DataFrame, work: str) -> None:
    counters.start_update_counts(counts, work).awaitTermination()


def streaming_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``term, count`` maintained while corpus lines stream in."""
    work = new_work_dir(spark, "word_frequency")
    _run(word_counts_stream(stream_table(spark, folder, "plot_lines")), work)
    return counters.current_counts(spark, work, ["term"], ["count"])


def streaming_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index maintained from per-term, per-document counts in state."""
    work = new_work_dir(spark, "inverted_index")
    _run(term_doc_counts_stream(stream_table(spark, folder, "plot_lines")), work)
    return index.postings(counters.current_counts(spark, work, ["term", "doc_id"], ["tf"]))


def streaming_command_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``key, count`` of command lines maintained while log lines stream in."""
    work = new_work_dir(spark, "command_frequency")
    _run(command_frequency_stream(stream_table(spark, folder, "editor_log")), work)
    return counters.current_counts(spark, work, ["key"], ["count"])


def streaming_command_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-log 15-minute command counts maintained while log lines stream in."""
    work = new_work_dir(spark, "command_counts")
    _run(command_counts_stream(stream_table(spark, folder, "editor_log")), work)
    return counters.current_counts(spark, work, ["log_name", "bucket"], ["count"]).select(
        "log_name", "bucket", F.col("count")
    )

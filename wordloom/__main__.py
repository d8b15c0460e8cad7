"""Run one job from the command line and write its text output.

    python -m wordloom JOB INPUT_FOLDER OUTPUT_PATH [--parts N] [--master URL]

INPUT_FOLDER holds the input tables; OUTPUT_PATH is replaced.  ``--parts``
sets the number of part files of the jobs in LINE_JOBS (they stay globally
ordered); the other jobs write reports, one file each.  Under spark-submit the cluster's session is used.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from wordloom.plans import corpus, logs, movies
from wordloom.session import build_session
from wordloom.sources.sinks import write_total


def _word_frequency(spark, src, out, parts):
    corpus.write_word_frequency(corpus.word_frequency(spark, src), out, parts)


def _word_frequency_without_stopwords(spark, src, out, parts):
    corpus.write_word_frequency(corpus.word_frequency_without_stopwords(spark, src), out, parts)


def _inverted_index(spark, src, out, parts):
    corpus.write_inverted_index(corpus.inverted_index_lines(spark, src), out, parts)


def _token_total(spark, src, out, parts):
    write_total(corpus.corpus_token_total(spark, src), out)


def _word_total(spark, src, out, parts):
    write_total(corpus.corpus_word_total(spark, src), out)


def _top_raw_words(spark, src, out, parts):
    corpus.write_top_words(corpus.top_raw_words(spark, src), out)


def _movie_cast_lines(spark, src, out, parts):
    movies.write_movie_cast_lines(movies.movie_cast_lines(spark, src), out, parts)


def _average_time(spark, src, out, parts):
    logs.write_average_time_report(logs.average_time_per_command(spark, src), out)


def _smoothed(spark, src, out, parts):
    logs.write_smoothed_report(logs.smoothed_command_duration(spark, src), out)


def _buckets(spark, src, out, parts):
    logs.write_bucket_report(logs.command_counts_per_quarter_hour(spark, src), out)


def _command_frequency(spark, src, out, parts):
    logs.write_command_frequency(logs.command_frequency(spark, src), out)


JOBS: dict[str, Callable[[SparkSession, str, str, int | None], None]] = {
    "word_frequency": _word_frequency,
    "word_frequency_without_stopwords": _word_frequency_without_stopwords,
    "inverted_index": _inverted_index,
    "corpus_token_total": _token_total,
    "corpus_word_total": _word_total,
    "top_raw_words": _top_raw_words,
    "movie_cast_lines": _movie_cast_lines,
    "average_time_per_command": _average_time,
    "smoothed_command_duration": _smoothed,
    "command_counts_per_quarter_hour": _buckets,
    "command_frequency": _command_frequency,
}

LINE_JOBS = ("word_frequency", "word_frequency_without_stopwords", "inverted_index", "movie_cast_lines")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wordloom", description="Run a wordloom job and write its text output.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("output", help="output folder, replaced")
    parser.add_argument("--parts", type=int, default=None, help=f"number of part files of {', '.join(LINE_JOBS)}")
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    args = parser.parse_args(argv)
    if args.parts is not None and (args.parts < 1 or args.job not in LINE_JOBS):
        parser.error(f"--parts takes a positive number, with one of {', '.join(LINE_JOBS)}")
    active = SparkSession.getActiveSession()
    spark = active if active is not None and args.master is None else build_session(args.master or "local[*]")
    JOBS[args.job](spark, args.input, args.output, args.parts)
    return 0


if __name__ == "__main__":
    sys.exit(main())

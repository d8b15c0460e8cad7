"""Statistics of logs that are read as text files."""

from __future__ import annotations

import math

import pytest

from wordloom.operators import commands
from wordloom.plans import logs
from wordloom.sources.tables import SCHEMAS, read_table


def _statistics(df):
    rows = df.collect()
    out = {(r.log_name, r.statistic, r.item): r.value for r in rows}
    assert len(out) == len(rows)
    return out


def _same(got: dict, want: dict) -> bool:
    close = lambda a, b: a is b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))
    return got.keys() == want.keys() and all(close(got[k], want[k]) for k in want)


def test_line_breaks_and_names(spark, scratch):
    """Made-up logs: one line holds two commands, parted by a carriage return; one name is empty, one a number."""
    command = lambda kind, *ts: f'<Command _type="{kind}" ' + " ".join(f'timestamp{i or ""}="{t}"' for i, t in zip((0, 2), ts)) + " />"
    rows = [
        (5, "007", command("B", 950_000, 950_010)),
        (2, "007", command("A", 10, 18) + "\r" + command("A", 20, 22)),
        (7, "007", "<text/>\r\n"),
        (1, "", "</Events>"),
        (3, "a/b=c%", command("C", 4)),
    ]
    spark.createDataFrame(rows, SCHEMAS["editor_log"]).write.parquet(f"{scratch}/editor_log.parquet")
    assert _statistics(logs.log_statistics_from_text(spark, scratch)) == {
        ("007", "average_time", None): 950_000 / 3,
        ("007", "smoothed_duration", None): ((8 + 2) / 2 + 10) / 2,
        ("007", "quarter_hour", "0"): 2,
        ("007", "quarter_hour", "1"): 1,
        ("007", "command", "A"): 2,
        ("007", "command", "B"): 1,
        ("", "average_time", None): None,
        ("", "smoothed_duration", None): None,
        ("", "quarter_hour", "0"): 0,
        ("a/b=c%", "average_time", None): 4,
        ("a/b=c%", "smoothed_duration", None): None,
        ("a/b=c%", "quarter_hour", "0"): 1,
        ("a/b=c%", "command", "C"): 1,
    }


@pytest.mark.parametrize("split_bytes", ["128m", "20k"])
def test_files_give_the_same_as_the_table(spark, small, split_bytes):
    """Also where a log is read in many splits."""
    log = read_table(spark, small, "editor_log")
    # Without lines that a reader of text files takes for several.
    log = log.where(~log.line.rlike("[\r\n]"))
    want = _statistics(logs.log_statistics(commands.command_events(log)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = _statistics(logs.log_statistics_from_text(spark, small))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert log.count() == read_table(spark, small, "editor_log").count()
    assert _same(got, want)

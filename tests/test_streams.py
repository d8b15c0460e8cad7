"""Streaming jobs over input that arrives in several files, with restarts.

Every stream is run with ``availableNow`` triggers: new files are dropped
into the input folder between runs, and each run restarts from the same
checkpoint.  Results must equal the batch job over everything, and no run
may count a row twice.  All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
from types import SimpleNamespace

from support import rows
from wordloom.operators import commands, corpus, index
from wordloom.plans import streams
from wordloom.sources.tables import SCHEMAS
from wordloom.streaming import counters, message_log


def _append(spark, data, name, folder):
    spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


CORPUS_PARTS = [
    [(0, "1\tThe cat sat."), (1, "2\ta dog, a cat")],
    [(2, "1\tthe END"), (3, ""), (4, "2\ta dog, a cat")],
    [(5, "3\tCat-dog")],
]


def test_word_counts_survive_restarts(spark, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    for part in CORPUS_PARTS:
        _append(spark, part, "plot_lines", source)
        counters.start_update_counts(streams.word_counts_stream(_stream(spark, "plot_lines", source)), work).awaitTermination()
        so_far = index.term_counts(corpus.term_occurrences(corpus.parse_corpus(spark.read.schema(SCHEMAS["plot_lines"]).parquet(source))))
        assert rows(counters.current_counts(spark, work, ["term"], ["count"])) == rows(so_far)
    # A restart with no new input changes nothing.
    counters.start_update_counts(streams.word_counts_stream(_stream(spark, "plot_lines", source)), work).awaitTermination()
    got = rows(counters.current_counts(spark, work, ["term"], ["count"]))
    batch = spark.read.schema(SCHEMAS["plot_lines"]).parquet(source)
    want = rows(index.term_counts(corpus.term_occurrences(corpus.parse_corpus(batch))))
    assert got == want
    assert dict(got)[("cat", 4)] == 1


def test_inverted_index_adds_across_batches(spark, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    for part in CORPUS_PARTS:
        _append(spark, part, "plot_lines", source)
        counters.start_update_counts(streams.term_doc_counts_stream(_stream(spark, "plot_lines", source)), work).awaitTermination()
    got = rows(index.postings(counters.current_counts(spark, work, ["term", "doc_id"], ["tf"])))
    batch = spark.read.schema(SCHEMAS["plot_lines"]).parquet(source)
    want = rows(index.postings(index.term_doc_counts(corpus.term_occurrences(corpus.parse_corpus(batch)))))
    assert got == want
    postings = {r[0]: r[1] for r in got}
    assert postings["the"] == (("1", 2),)


LOG_PARTS = [
    [(0, "a", '<Command _type="X" timestamp="10" />'), (1, "a", "<text/>"), (2, "b", '<Command _type="Y" timestamp="950000" />')],
    [(3, "a", '<Command _type="X" timestamp="5" />'), (4, "b", '<command _type="Z" />')],
]


def test_command_counts_stream_equals_batch(spark, scratch):
    source, work_freq, work_buckets = f"{scratch}/in", f"{scratch}/freq", f"{scratch}/buckets"
    for part in LOG_PARTS:
        _append(spark, part, "editor_log", source)
        counters.start_update_counts(streams.command_frequency_stream(_stream(spark, "editor_log", source)), work_freq).awaitTermination()
        counters.start_update_counts(streams.command_counts_stream(_stream(spark, "editor_log", source)), work_buckets).awaitTermination()
    batch = commands.command_events(spark.read.schema(SCHEMAS["editor_log"]).parquet(source))
    assert rows(counters.current_counts(spark, work_freq, ["key"], ["count"])) == rows(commands.command_frequency(batch))
    got = rows(counters.current_counts(spark, work_buckets, ["log_name", "bucket"], ["count"]))
    assert got == rows(commands.quarter_hour_counts(batch))
    assert ("a", 0, 2) in got and ("b", None, 1) in got


T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def _msg(msg_id, session_id, producer, seq, line, minute):
    return (msg_id, session_id, producer, seq, line, T0 + datetime.timedelta(minutes=minute))


# Session 10 arrives out of order, with a copy of seq 0 and a late copy of seq 1
# after its sentinel; session 11 sends seq 1 before seq 0; session 12 is a
# producer whose name holds the sentinel.
ARRIVALS = [
    [_msg(0, 10, "p", 0, "a", 0), _msg(3, 10, "p", 3, "c", 1), _msg(0, 10, "p", 0, "a", 2), _msg(5, 11, "q", 1, "y", 3)],
    [_msg(1, 10, "p", 1, "b", 4), _msg(2, 10, "p", 2, ".bye", 5), _msg(7, 12, "x.bye", 0, "hello", 6)],
    [_msg(1, 10, "p", 1, "b", 7), _msg(4, 11, "q", 0, "", 8), _msg(6, 11, "q", 2, "good.bye now", 9)],
]


class _Map(dict):
    """What a processor keeps in its map state, as a dictionary."""

    containsKey, getValue, updateValue, removeKey, iterator = dict.__contains__, dict.get, dict.__setitem__, dict.pop, dict.items


def _ordered(sentinel=".bye"):
    """A processor outside a stream, with the progress of one session."""
    processor = message_log.ReleasedMessages(sentinel)
    processor.progress, processor.lines = SimpleNamespace(get=lambda: None), _Map()
    return processor, processor.figures()


def _take(processor, at, *lines):
    """The numbers of the lines released by (seq, message), one after another."""
    row = lambda seq, message: {"seq": seq, "msg_id": seq, "producer": "p", "message": message, "arrived_at": None, "last": False}
    return [released[0] for line in lines for released in processor.take(at, row(*line))]


def test_release_waits_for_earlier_lines():
    processor, at = _ordered()
    assert _take(processor, at, (0, "p:a"), (2, "p:c"), (3, "p:.bye")) == [0]
    assert (at["next"], at["cut"], at["held"], at["waiting"]) == (1, 3, 1, 2)
    assert _take(processor, at, (1, "p:b"), (0, "p:a")) == [1, 2, 0]
    assert (at["next"], at["cut"], at["held"], processor.lines) == (4, 3, 0, {})
    assert _take(processor, at, (1, "p:b"), (4, "p:d"), (3, "p:.bye")) == [1]


def _write_session(root, producer, name, lines, trailing_newline=True):
    import os
    import urllib.parse

    folder = f"{root}/producer={urllib.parse.quote(producer)}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + ("\n" if lines and trailing_newline else ""))


def test_producer_names_of_session_files(spark, scratch):
    from wordloom.sources.sessions import read_session_files, stream_session_files

    root, names = f"{scratch}/sessions", ["007", "C++", "a:b", "p%q"]
    for name in names:
        _write_session(root, name, "s.txt", ["hi"])
    assert sorted(r.producer for r in read_session_files(spark, root).collect()) == names
    stream = stream_session_files(spark, root).writeStream.format("parquet").trigger(availableNow=True)
    stream.option("checkpointLocation", f"{scratch}/ck").start(f"{scratch}/out").awaitTermination()
    assert sorted(r.producer for r in spark.read.parquet(f"{scratch}/out").collect()) == names


def test_session_out_of_order():
    """A session gives the same rows in the same order however its lines arrive; copies count, too."""
    lines = [(i, m) for i, m in enumerate(["p:hello"] * 30 + ["p:.bye"] + ["p:after"] * 9)]
    for seed in range(20):
        arriving = lines + lines[25:33]
        random.Random(seed).shuffle(arriving)
        processor, at = _ordered()
        released = _take(processor, at, *arriving)
        assert sorted(released) == sorted([*range(30), *range(25, 30)])
        assert list(dict.fromkeys(released)) == list(range(30))
        assert processor.lines == {} and (at["received"], at["delivered"]) == (48, 35)

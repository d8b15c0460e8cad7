"""Exact results on small hand-built inputs that cover the edge cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.functions.text import raw_words
from wordloom.operators import commands, corpus, index, ranking, relational
from wordloom.sources.stoplist import stop_list

CORPUS = [
    (0, "101\tThe cat, the hat."),
    (1, '102\tA well-known cat. "The" END'),
    (2, "103\tU.S. cat  costs 1,000 "),
    (3, "104\t"),
]


@pytest.fixture()
def docs(spark):
    lines = spark.createDataFrame(CORPUS, "line_no bigint, line string")
    return corpus.parse_corpus(lines)


def test_corpus_totals(docs):
    assert corpus.token_total(docs, "whitespace").first().total == 13
    assert corpus.token_total(docs, "stripped").first().total == 14


def test_corpus_total_of_empty_corpus_is_zero(spark):
    empty = corpus.parse_corpus(spark.createDataFrame([], "line_no bigint, line string"))
    assert corpus.token_total(empty).first().total == 0


def test_term_counts(docs):
    counts = {r.term: r["count"] for r in index.term_counts(corpus.term_occurrences(docs)).collect()}
    assert sum(counts.values()) == 16 and len(counts) == 13
    assert counts["cat"] == 3 and counts["the"] == 2
    for term in ['"the"', "000", "1", "a", "costs", "end", "hat", "known", "s", "u", "well"]:
        assert counts[term] == 1


def test_index_rendering(docs):
    tdc = index.term_doc_counts(corpus.term_occurrences(docs))
    assert tdc.count() == 15
    lines = {r.term: r.line for r in index.render_postings(index.postings(tdc)).collect()}
    assert lines["cat"] == "101,1 102,1 103,1 "
    assert lines["the"] == "101,2 "


def test_stop_list_is_verbatim(spark, docs):
    # Entries are compared as they are: capitalised and space-padded ones never match.
    stop = stop_list(spark.createDataFrame([("the",), ("A",), ("end ",), ("the",)], "term string"))
    assert stop.count() == 3
    left = index.term_counts(index.remove_stopwords(corpus.term_occurrences(docs), stop))
    terms = {r.term for r in left.collect()}
    assert len(terms) == 12 and "the" not in terms
    assert {"a", "end", '"the"'} <= terms


def test_raw_words_edge_cases(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a",), ("a  b ",), ("x\ty",)], "line string")
    got = [r.w for r in df.select(raw_words("line").alias("w")).collect()]
    assert got == [[""], [], ["", "a"], ["a", "", "b"], ["x\ty"]]


def test_top_raw_words_tie_break(spark):
    lines = spark.createDataFrame(CORPUS, "line_no bigint, line string")
    words = lines.select(F.explode(raw_words("line")).alias("word"))
    counts = ranking.count_by(words, "word")
    assert counts.count() == 15
    top = [r.word for r in ranking.top_k(counts, 10, ranking.by_count_desc("count", "word")).collect()]
    assert top == ["", '"The"', "1,000", "101\tThe", "102\tA", "103\tU.S.", "104\t", "END", "cat", "cat,"]


def test_corpus_line_parsing(spark):
    # Leading blanks, a space instead of a tab, vertical tab inside the id, blank lines.
    lines = spark.createDataFrame(
        [(0, "  7 a b"), (1, "\t8\t\tx"), (2, "   "), (3, ""), (4, "9\x0bq r"), (5, "10")],
        "line_no bigint, line string",
    )
    got = {r.line_no: (r.doc_id, r.text) for r in corpus.parse_corpus(lines).collect()}
    assert got == {0: ("7", "a b"), 1: ("8", "\tx"), 4: ("9\x0bq", "r"), 5: ("10", "")}


MOVIES = [
    (0, "1\tm1\tAlpha\t2001"),
    (1, "2\tm2\tBeta, Part II"),
    (2, "14\tm14\tDelta"),
    (3, "014\tm14\tDelta"),
    (4, "n/a\tm0\tBroken"),
    (5, "5\tm5"),
]


def _cast_line(key, name):
    return "\t".join([key, "m", "d", "ch", "b", "g", "h", "e", name, "30", "x", "y", "z"])


CAST = [
    (0, _cast_line("1", "Ann")),
    (1, _cast_line("1", "Bob")),
    (2, _cast_line("1", "Ann")),
    (3, _cast_line("1", "")),
    (4, _cast_line("3", "Cy")),
    (5, "1\tshort\trow"),
    (6, _cast_line("", "Nobody")),
]


@pytest.fixture()
def movie_cast(spark):
    movies = relational.movie_titles(spark.createDataFrame(MOVIES, "line_no bigint, line string"))
    cast = relational.cast_names(spark.createDataFrame(CAST, "line_no bigint, line string"))
    return movies, cast


def test_join_rendering(movie_cast):
    movies, cast = movie_cast
    lines = {r.key: r.line for r in relational.render_join(relational.join_collect(movies, cast)).collect()}
    assert lines == {1: "Alpha,,Ann,Ann,Bob", 2: "Beta, Part II", 3: ",Cy", 14: "DeltaDelta"}


def test_rejected_lines(spark):
    rejects = relational.movie_rejects(spark.createDataFrame(MOVIES, "line_no bigint, line string"))
    assert {(r.line_no, r.reason) for r in rejects.collect()} == {(4, "bad_key"), (5, "short_row")}
    cast_rejects = relational.cast_rejects(spark.createDataFrame(CAST, "line_no bigint, line string"))
    assert {(r.line_no, r.reason) for r in cast_rejects.collect()} == {(5, "short_row"), (6, "bad_key")}


def test_fail_on_invalid_line(spark):
    lines = spark.createDataFrame(MOVIES, "line_no bigint, line string")
    with pytest.raises(Exception, match="invalid line 4"):
        relational.movie_titles(lines, on_error="fail").collect()


def test_outer_join_sides(movie_cast):
    movies, cast = movie_cast
    assert {r.key for r in relational.parents_without_children(movies, cast).collect()} == {2, 14}
    assert {r.key: r.names for r in relational.children_without_parent(movies, cast).collect()} == {3: ["Cy"]}
    sizes = {r.key: (r.cast_rows, r.has_movie) for r in relational.cast_size(movies, cast).collect()}
    assert sizes == {1: (4, True), 2: (0, True), 3: (1, False), 14: (0, True)}


def test_rendered_diff_only_where_commas(movie_cast, spark):
    movies, cast = movie_cast
    joined = relational.join_collect(movies, cast)
    # The comma inside a title turns its tail into a spurious name.
    base = {(r.key, r.item, r.side, r.copies) for r in relational.rendered_name_diff(joined).collect()}
    assert base == {(2, " Part II", "rendered", 1)}
    # A name with a comma splits into two pieces when the line is read back.
    extra = relational.cast_names(spark.createDataFrame([(9, _cast_line("3", "Lee, Jr."))], "line_no bigint, line string"))
    diff = relational.rendered_name_diff(relational.join_collect(movies, cast.unionByName(extra)))
    got = {(r.key, r.item, r.side, r.copies) for r in diff.collect()}
    assert got - base == {(3, "Lee, Jr.", "joined", 1), (3, "Lee", "rendered", 1), (3, " Jr.", "rendered", 1)}


def test_key_prefix_lookup(movie_cast):
    movies, cast = movie_cast
    assert {r.key for r in relational.lookup_keys(movies, cast, ["1"]).collect()} == {1}
    assert {r.key for r in relational.lookup_keys(movies, cast, ["1"], prefix=True).collect()} == {1, 14}
    assert relational.lookup_keys(movies, cast, []).count() == 0


LOG = [
    '<?xml version="1.0"?>',
    '<Events startTimestamp="1400000000000">',
    '  <Command __id="1" _type="MoveCaretCommand" timestamp="900000" timestamp2="900100" />',
    '  <Command __id="2" _type="EclipseCommand" commandID="file.save" timestamp="1799999" />',
    '\t<Command __id="3" _type="MoveCaretCommand" timestamp="2700000" timestamp2="2700200" />',
    '  <command __id="4" _type="UndoCommand" timestamp="2800000" timestamp2="2800600" />',
    '  <DocumentChange __id="5" _type="Insert" timestamp="2750001" />',
    "</Events>",
]


@pytest.fixture()
def events(spark):
    log = spark.createDataFrame([(i, "a.xml", line) for i, line in enumerate(LOG)], "line_no bigint, log_name string, line string")
    return commands.command_events(log)


def test_log_statistics(events):
    assert [r.duration for r in commands.durations(events).orderBy("line_no").collect()] == [100, 200, 600]
    avg = commands.average_time(events).first()
    assert (avg.last_ts, avg.commands, avg.avg_time) == (2750001, 4, 687500.25)
    smoothed = commands.smoothed_duration(events).first()
    assert (smoothed.durations, smoothed.smoothed) == (3, 375.0)
    # Seeded with -1, the accumulator averages the seed in first.
    assert commands.smoothed_duration(events, seed=-1.0).first().smoothed == 362.375
    buckets = {(r.bucket, r["count"]) for r in commands.quarter_hour_counts(events).collect()}
    assert buckets == {(0, 0), (1, 2), (3, 2)}
    freq = {(r.key, r["count"]) for r in commands.command_frequency(events).collect()}
    assert freq == {("MoveCaretCommand", 2), ("EclipseCommand:file.save", 1)}


def test_attribute_edge_cases(spark):
    # Made-up lines: lowercase tag, missing type, NaN and empty timestamps, repeated attributes.
    lines = [
        '<command _type="A" timestamp="5" />',
        '<Command timestamp="NaN" />',
        '<Command _type="B" timestamp="" />',
        '<Command _type="C" startTimestamp="9" />',
        '<Command _type="D" timestamp="1" timestamp="-2" _type="E" />',
        "<Commands>",
    ]
    log = spark.createDataFrame([(i, "b.xml", s) for i, s in enumerate(lines)], "line_no bigint, log_name string, line string")
    ev = {r.line_no: r for r in commands.command_events(log).collect()}
    assert ev[0].is_command and not ev[0].is_command_exact and ev[0].ts == 5
    assert ev[1].type is None and ev[1].ts is None
    assert ev[2].ts is None
    assert ev[3].ts is None  # no ' TIMESTAMP=' after a space
    assert (ev[4].ts, ev[4].type) == (-2, "E")
    assert ev[5].is_command and ev[5].is_command_exact
    reasons = {r.line_no: r.reason for r in commands.quarantine(commands.command_events(log)).collect()}
    assert reasons == {1: "no_type", 2: "bad_timestamp", 3: "no_timestamp", 5: "no_type"}


SESSIONS = [
    (1, "ann", ["hi", "there", ".bye", "late"]),
    (2, "bob", ["one", "good.bye now", "two"]),
    (3, "cy", ["", "abye"]),
    (4, "x.bye", ["hello"]),
    (5, "ann", ["back"]),
]


def session_rows():
    out, msg_id = [], 0
    for sid, producer, lines in SESSIONS:
        for seq, line in enumerate(lines):
            out.append((msg_id, sid, producer, seq, line))
            msg_id += 1
    return out


def test_two_decimal_format_is_half_even(spark):
    from wordloom.functions.numbers import format_two_decimals

    # 0.125 and 0.375 are exact halves in binary; 2.675 is stored just below its half.
    df = spark.createDataFrame([(2.675,), (0.375,), (687500.25,), (3.0,), (0.125,)], "x double")
    assert [r.s for r in df.select(format_two_decimals("x").alias("s")).collect()] == ["2.67", "0.38", "687500.25", "3", "0.12"]


def test_sort_helpers_and_multiset_difference(spark):
    from wordloom.operators.ranking import rank_by_count, sort_by_key
    from wordloom.operators.setops import multiset_difference

    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5)], "key string, count bigint")
    assert [r.key for r in rank_by_count(df, "key").collect()] == ["c", "a", "b", None]
    assert [r.key for r in sort_by_key(df, "key").collect()] == ["a", "b", "c", None]
    left = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, None)], "k int, item string")
    right = spark.createDataFrame([(1, "x"), (1, "z"), (2, None)], "k int, item string")
    got = {tuple(r) for r in multiset_difference(left, right, ["k", "item"]).collect()}
    assert got == {(1, "x", "left", 1), (1, "y", "left", 1), (1, "z", "right", 1)}


def test_text_file_corpus_and_tsv(spark, scratch):
    from wordloom.plans.corpus import corpus_from_text
    from wordloom.sources.text import read_tsv

    # Made-up corpus and metadata files.
    with open(f"{scratch}/plots.txt", "w", encoding="utf-8") as fh:
        fh.write("101\tThe cat, the hat.\n\n 102 a b\n")
    docs = corpus_from_text(spark, f"{scratch}/plots.txt").orderBy("line_no").collect()
    assert [(r.doc_id, r.text) for r in docs] == [("101", "The cat, the hat."), ("102", "a b")]
    with open(f"{scratch}/movies.tsv", "w", encoding="utf-8") as fh:
        fh.write("7\tm7\tSeven\t\n8\tm8\n")
    rows_ = read_tsv(spark, f"{scratch}/movies.tsv", {"key": 0, "title": 2, "date": 3}).collect()
    assert sorted((r.key, r.title, r.date) for r in rows_) == [("7", "Seven", ""), ("8", None, None)]


def test_integer_literals(spark):
    from wordloom.functions.numbers import parse_int64

    values = ["007", "+5", "-0", " 5", "5 ", "5\r", "1.0", "", "9223372036854775807", "9223372036854775808", "٣"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(parse_int64("s").alias("v")).collect()]
    assert got == [7, 5, 0, None, None, None, None, None, 9223372036854775807, None, None]


def test_nth_row_small_and_large_paths(spark):
    from wordloom.operators import ranking

    df = spark.createDataFrame([(f"w{i:03d}", i % 7) for i in range(200)], "term string, count bigint")
    order = ranking.by_count_desc("count", "term")
    expected = sorted(((-c, t) for t, c in ((f"w{i:03d}", i % 7) for i in range(200))))
    for pick in (ranking.nth_row, ranking.nth_row_of_numbered):
        for n in (1, 37, 200, 500):
            row = pick(df, order, n).collect()
            pos = min(n, 200)
            assert [(r.position, r.term, r["count"]) for r in row] == [(pos, expected[pos - 1][1], -expected[pos - 1][0])]


def test_idle_gap_beyond_64_bits_is_kept(spark):
    from wordloom.operators import commands

    # Timestamps made up for the test: the lowest and highest 64-bit numbers.
    rows = [("log", 1, -(2**63), True), ("log", 2, 2**63 - 1, True), ("log", 3, 0, True)]
    events = spark.createDataFrame(rows, "log_name string, line_no long, ts long, is_command boolean")
    got = [tuple(r) for r in commands.idle_gaps(events).collect()]
    assert got == [("log", 1, 2, 2**63 - 1)]

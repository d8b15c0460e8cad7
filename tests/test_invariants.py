"""Results checked against brute-force Python, exact counts and each other."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from support import rows
from wordloom.operators import approx, commands, corpus, index, relational
from wordloom.plans import corpus as corpus_jobs
from wordloom.plans import logs as log_jobs
from wordloom.plans import movies as movie_jobs
from wordloom.sources.tables import read_table


def _sequential_fold(values):
    acc = None
    for d in values:
        acc = d if acc is None else (acc + d) / 2
    return acc


def test_smoothed_fold_matches_sequential_fold_across_chunks(spark):
    # Made-up durations on three logs, interleaved so chunks hold several logs.
    rng = random.Random(7)
    lines, expected = [], {}
    for line_no in range(600):
        log = f"log{line_no % 3}"
        if rng.random() < 0.2:
            lines.append((line_no, log, f'<Command _type="T" timestamp="{line_no}" />'))
            continue
        d = rng.randint(-50, 5000)
        lines.append((line_no, log, f'<Command _type="T" timestamp="1000" timestamp2="{1000 + d}" />'))
        expected.setdefault(log, []).append(d)
    lines.append((600, "empty", "<Events>"))
    events = commands.command_events(spark.createDataFrame(lines, "line_no bigint, log_name string, line string"))
    logs = events.select("log_name")
    for chunk_lines, listed in ((1, None), (4, logs), (16, None), (65_536, logs)):
        got = {r.log_name: (r.durations, r.smoothed) for r in commands.smoothed_duration(events, chunk_lines, logs=listed).collect()}
        assert got["empty"] == (0, None)
        for log, values in expected.items():
            n, value = got[log]
            assert n == len(values)
            assert math.isclose(value, _sequential_fold(values), rel_tol=1e-12, abs_tol=1e-9)


def test_approx_vocabulary_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = corpus.parse_corpus(read_table(spark, folder, "plot_lines"))
    est = approx.vocabulary_size(docs).first()
    exact_terms = index.term_counts(corpus.term_occurrences(docs)).count()
    exact_docs = docs.select("doc_id").distinct().count()
    assert abs(est.terms - exact_terms) <= 0.05 * exact_terms
    assert abs(est.documents - exact_docs) <= 0.05 * exact_docs


def test_approx_top_terms_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    k = 20
    exact = {r.term: r["count"] for r in corpus_jobs.word_frequency(spark, folder).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = {r.term: r.count_estimate for r in corpus_jobs.approx_top_terms(spark, folder, k).collect()}
    assert len(got) <= k
    for term, estimate in got.items():
        assert abs(estimate - exact[term]) <= 0.001 * total
        assert exact[term] >= kth - 0.002 * total
    for term, count in exact.items():
        if count > kth + 0.002 * total:
            assert term in got


def test_approx_duration_quantiles_rank_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    durations = {}
    for r in log_jobs.command_durations(spark, folder).collect():
        durations.setdefault(r.type, []).append(r.duration)
    for r in log_jobs.approx_duration_quantiles(spark, folder).collect():
        values = sorted(durations[r.type])
        n = len(values)
        assert r.durations == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_approx_distinct_actors_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cast = relational.cast_names(read_table(spark, folder, "character_tsv"))
    exact = {}
    for r in cast.where(F.col("name") != "").collect():
        exact.setdefault(r.key, set()).add(r.name)
        exact.setdefault(None, set()).add(r.name)
    got = {r.key: r.actors for r in movie_jobs.approx_distinct_actors(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        n = len(names)
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_bucketed_postings_hold_the_same_pairs(spark, small):
    tdc = corpus_jobs.term_document_counts(spark, small)
    whole = {(r.term, p.doc_id, p.tf) for r in index.postings(tdc).collect() for p in r.postings}
    parts = corpus_jobs.bucketed_inverted_index(spark, small, buckets=4).collect()
    assert all(0 <= r.bucket < 4 for r in parts)
    split = [(r.term, p.doc_id, p.tf) for r in parts for p in r.postings]
    assert len(split) == len(set(split)) and set(split) == whole
    assert all(list(r.postings) == sorted(r.postings) for r in parts)


def test_group_vocabulary_with_nulls_and_repeats(spark):
    """A repeated membership counts twice, a null group is none, and rows with a null count only in the sums."""
    tdc = spark.createDataFrame(
        [("a", "1", 2), ("b", "1", 1), ("a", "2", 3), ("b", None, 4), (None, "1", 5), ("c", "3", 5)], "term string, doc_id string, tf bigint"
    )
    groups = spark.createDataFrame(
        [("1", "x"), ("1", "y"), ("2", "x"), ("2", "x"), ("2", None), (None, "x"), ("9", "z")], "doc_id string, genre string"
    )
    got = {(r.genre, r.term): (r.tf, r.documents, round(r.lift, 9)) for r in index.group_vocabulary(tdc, groups, "genre").collect()}
    assert got == {
        ("x", "a"): (8, 3, round((8 / 14) / (5 / 20), 9)),
        ("x", "b"): (1, 1, round((1 / 14) / (5 / 20), 9)),
        ("y", "a"): (2, 1, round((2 / 8) / (5 / 20), 9)),
        ("y", "b"): (1, 1, round((1 / 8) / (5 / 20), 9)),
    }
    assert index.group_vocabulary(tdc.limit(0), groups, "genre").collect() == []


def test_genre_vocabulary_cuts_the_texts_once(spark, small):
    """All its figures come from one shuffle of the term-document counts."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = corpus_jobs.genre_vocabulary(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("posexplode") == 1, plan


def test_idle_gaps_do_not_depend_on_chunking(spark, small):
    events = commands.command_events(read_table(spark, small, "editor_log"))
    results = [rows(commands.idle_gaps(events, min_gap_ms=-(10**12), chunk_lines=c)) for c in (1, 7, 65_536)]
    assert results[0] == results[1] == results[2]
    stamped = events.where(F.col("is_command") & F.col("ts").isNotNull())
    per_log = stamped.groupBy("log_name").count().collect()
    assert sum(results[0].values()) == sum(r["count"] - 1 for r in per_log)


def test_command_transitions_do_not_depend_on_chunking(spark, small):
    events = commands.command_events(read_table(spark, small, "editor_log"))
    results = [rows(commands.command_transitions(events, chunk_lines=c)) for c in (1, 5, 65_536)]
    assert results[0] == results[1] == results[2]
    exact = events.where(F.col("is_command_exact")).groupBy("log_name").count().collect()
    assert sum(r[2] for r in results[0].elements()) == sum(r["count"] - 1 for r in exact)

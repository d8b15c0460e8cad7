"""Text sinks write the documented line formats, in order, replacing the folder."""

from __future__ import annotations

import glob
import math
import re

import pytest
from pyspark.sql import functions as F

from support import rows
from wordloom.operators import index
from wordloom.plans import corpus as corpus_jobs
from wordloom.plans import logs as log_jobs
from wordloom.plans import movies as movie_jobs
from wordloom.sources.sinks import read_parts
from wordloom.sources.text import read_lines


def _lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_frequency_file_is_ranked(spark, small, scratch):
    wf = corpus_jobs.word_frequency(spark, small)
    corpus_jobs.write_word_frequency(wf, f"{scratch}/wf")
    corpus_jobs.write_word_frequency(wf, f"{scratch}/wf")  # a rerun replaces the folder
    lines = _lines(f"{scratch}/wf")
    pairs = [(line.split("\t")[0], int(line.split("\t")[1])) for line in lines]
    assert len(pairs) == wf.count()
    assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0].encode("utf-8")))


def test_join_file_is_ordered_by_numeric_key(spark, small, scratch):
    lines_df = movie_jobs.movie_cast_lines(spark, small)
    movie_jobs.write_movie_cast_lines(lines_df, f"{scratch}/join", parts=3)
    lines = _lines(f"{scratch}/join")
    keys = [int(line.split("\t", 1)[0]) for line in lines]
    assert keys == sorted(keys) and len(keys) == lines_df.count()
    expected = {(r.key, r.line) for r in lines_df.collect()}
    assert {(int(k), rest) for k, rest in (line.split("\t", 1) for line in lines)} == expected


def test_index_file_lines_end_with_space(spark, small, scratch):
    corpus_jobs.write_inverted_index(corpus_jobs.inverted_index_lines(spark, small), f"{scratch}/index")
    lines = _lines(f"{scratch}/index")
    terms = [line.split("\t", 1)[0] for line in lines]
    assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))
    assert all(line.endswith(" ") for line in lines)


def test_total_and_report_files(spark, small, scratch):
    corpus_jobs.write_corpus_total(corpus_jobs.corpus_token_total(spark, small), f"{scratch}/total")
    assert _lines(f"{scratch}/total") == [str(corpus_jobs.corpus_token_total(spark, small).first().total)]
    log_jobs.write_average_time_report(log_jobs.average_time_per_command(spark, small), f"{scratch}/avg")
    report = _lines(f"{scratch}/avg")
    assert len(glob.glob(f"{scratch}/avg/part-*")) == 1
    assert [r.split("\t")[0] for r in report] == sorted(r.split("\t")[0] for r in report)


def test_text_file_lines_keep_order(spark, scratch):
    # Made-up text spread over several files; line order must survive the scan.
    for f in range(3):
        with open(f"{scratch}/f{f}.txt", "w", encoding="utf-8") as fh:
            fh.write("".join(f"{f}:{i}\n" for i in range(2000)))
    df = read_lines(spark, f"{scratch}/f*.txt", ordered=True)
    got = [r.line for r in df.orderBy("line_no").collect()]
    assert got == [f"{f}:{i}" for f in range(3) for i in range(2000)]


def test_stored_index_reads_only_wanted_shards(spark, small, scratch):
    corpus_jobs.build_term_index(spark, small, f"{scratch}/index")
    terms = ["the", "his", "no-such-term"]
    got = corpus_jobs.lookup_stored_index(spark, f"{scratch}/index", terms)
    want = corpus_jobs.index_term_lookup(spark, small, terms)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*shard#\d+ IN \(", plan), plan
    both = corpus_jobs.stored_index_all_terms(spark, f"{scratch}/index", ["the", "his"])
    direct = corpus_jobs.all_terms_search(spark, small, ["the", "his"])
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, direct.collect()))


def test_stored_index_is_written_from_one_read_of_the_counts(spark, scratch):
    """A frequent term is spread over several files, and the counts are computed once for that."""
    words = F.when(F.col("id") % 5 == 0, "the").otherwise(F.concat(F.lit("w"), F.col("id") % 999))
    terms = spark.range(0, 100_000, 1, 4).select(words.alias("term"), F.col("id").cast("string").alias("doc_id"))
    terms = terms.union(spark.createDataFrame([(None, "1"), ("the", None), ("the", None), ("", "")], "term string, doc_id string"))
    counts, sc = index.term_doc_counts(terms), spark.sparkContext
    sizes = [f"spark.sql.adaptive.{x}" for x in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    for size in sizes:
        spark.conf.set(size, "64k")
    sc.setJobGroup("store", "store the index")
    try:
        index.write_term_index(counts, f"{scratch}/index")
    finally:
        for size in sizes:
            spark.conf.unset(size)
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("store") for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    assert len(ran) == 3, "count in each task, merge the counts, write them"
    stored = spark.read.parquet(f"{scratch}/index")
    assert stored.where("term = 'the'").select(F.input_file_name()).distinct().count() > 1
    assert rows(stored.select("term", "doc_id", "tf")) == rows(counts)


def test_bucket_report_per_log(spark, small, scratch):
    counts = log_jobs.command_counts_per_quarter_hour(spark, small)
    log_jobs.write_bucket_report(counts, f"{scratch}/buckets")
    folders = sorted(glob.glob(f"{scratch}/buckets/log_name=*"))
    assert len(folders) == counts.select("log_name").distinct().count()
    total = 0
    for folder in folders:
        lines = _lines(folder)
        buckets = [int(line.split("\t")[0]) for line in lines if line.split("\t")[0] != ""]
        assert buckets == sorted(buckets)
        total += sum(int(line.split("\t")[1]) for line in lines)
    assert total == counts.agg({"count": "sum"}).first()[0]


def test_null_key_keeps_its_field(spark, scratch):
    from wordloom.plans.logs import write_command_frequency

    df = spark.createDataFrame([("A", 3), (None, 2)], "key string, count bigint")
    write_command_frequency(df, f"{scratch}/freq")
    assert _lines(f"{scratch}/freq") == ["A\t3", "\t2"]


def test_stop_file_is_read_verbatim(spark, scratch):
    from wordloom.sources.stoplist import read_stop_file

    with open(f"{scratch}/stop.txt", "w", encoding="utf-8") as fh:
        fh.write("the\nA\nend \n\nthe\n")
    assert sorted(r.term for r in read_stop_file(spark, f"{scratch}/stop.txt").collect()) == ["", "A", "end ", "the"]


def test_spread_only_widens_narrow_scans(spark, small):
    from wordloom.sources.tables import read_table, spread

    narrow = read_table(spark, small, "plot_lines")
    widened = spread(narrow, min_partitions=6)
    assert widened.rdd.getNumPartitions() == 6
    assert sorted(map(tuple, widened.collect())) == sorted(map(tuple, narrow.collect()))
    assert spread(widened, min_partitions=3) is widened


def test_command_line_jobs_write_their_outputs(spark, small, scratch):
    from wordloom.__main__ import JOBS, LINE_JOBS, main

    for job in sorted(JOBS):
        parts = ["--parts", "2"]
        if job not in LINE_JOBS:
            # A report is one file, so a number of files is refused and not left out of account.
            with pytest.raises(SystemExit):
                main([job, small, f"{scratch}/{job}", *parts])
            parts = []
        assert main([job, small, f"{scratch}/{job}", *parts]) == 0
        files = glob.glob(f"{scratch}/{job}/**/part-*", recursive=True)
        assert len(files) == 2 if parts else files
    assert _lines(f"{scratch}/corpus_token_total") == [str(corpus_jobs.corpus_token_total(spark, small).first().total)]


def test_fail_mode_stops_on_real_invalid_lines(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert movie_jobs.movie_rejects(spark, folder).count() > 0
    with pytest.raises(Exception, match="invalid line"):
        movie_jobs.movie_titles(spark, folder, on_error="fail").count()


def test_smoothed_and_top_word_reports(spark, small, scratch):
    smoothed = log_jobs.smoothed_command_duration(spark, small)
    log_jobs.write_smoothed_report(smoothed, f"{scratch}/smoothed")
    lines = _lines(f"{scratch}/smoothed")
    assert len(lines) == smoothed.count() and all(len(line.split("\t")) == 2 for line in lines)
    corpus_jobs.write_top_words(corpus_jobs.top_raw_words(spark, small), f"{scratch}/top")
    top = [line.split("\t") for line in _lines(f"{scratch}/top")]
    assert len(top) == 10
    assert [int(c) for _, c in top] == sorted((int(c) for _, c in top), reverse=True)


def test_exact_number_of_files_in_one_order(spark, small, scratch):
    """Any number of parts gives the same lines in the same places, and replaces an earlier run."""
    words = corpus_jobs.word_frequency_without_stopwords(spark, small)
    expected = [f"{r['term']}\t{r['count']}" for r in sorted(words.collect(), key=lambda r: (-r["count"], r["term"].encode()))]
    for parts in (1, 7, 3):
        corpus_jobs.write_word_frequency(words, f"{scratch}/words", parts)
        assert len(glob.glob(f"{scratch}/words/part-*")) == parts
        got = sorted(map(tuple, read_parts(spark, f"{scratch}/words").collect()), key=lambda r: r[1])
        assert [r[1:] for r in got] == list(enumerate(expected, 1))
        assert [r[0] for r in got] == sorted(r[0] for r in got) and {r[0] for r in got} == set(range(parts))


def test_files_without_lines(spark, scratch):
    """Two lines in five files, and none in three; a carriage return doesn't end a line."""
    words = spark.createDataFrame([("b\rc", 1), ("a ", 1)], "term string, count long")
    corpus_jobs.write_word_frequency(words, f"{scratch}/few", 5)
    assert len(glob.glob(f"{scratch}/few/part-*")) == 5
    assert sorted(r[1:] for r in map(tuple, read_parts(spark, f"{scratch}/few").collect())) == [(1, "a \t1"), (2, "b\rc\t1")]
    corpus_jobs.write_word_frequency(words.where("count = 0"), f"{scratch}/none", 3)
    assert len(glob.glob(f"{scratch}/none/part-*")) == 3 and read_parts(spark, f"{scratch}/none").isEmpty()


def test_stored_index_takes_terms_as_they_are(spark, small):
    look_up = lambda terms: {r.term: r.postings for r in corpus_jobs.stored_index_lookup(spark, small, terms).collect()}
    every = {r.term: r.postings for r in corpus_jobs.inverted_index(spark, small).collect()}
    assert look_up(["the", "His", "his", "his", "", None, "no-such-term"]) == {t: every[t] for t in ("the", "his")}
    assert look_up([]) == {}


def test_genres_and_search_by_hand(spark, scratch):
    """Made-up plots: movie 1 is a drama and a war film, movie 2 a drama, movie 3 has no usable genres."""
    tsv = lambda key, title, genres: f"{key}\tx\t{title}" + "\t" * 6 + genres
    movies = [tsv(1, "One", '{"/m/1": "Drama", "/m/2": "War"}'), tsv("01", "Uno", '{"/m/1": "Drama", "n": 5}'), tsv(2, "Two", '{"a": "Drama"}'), tsv(3, "Three", '{"a": "War"} x')]
    plots = ["1\tcafé war war", "2\tcafé", "3\tcafé Well-known", "4\twell"]
    for name, lines in (("movie_tsv", movies), ("plot_lines", plots)):
        spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{scratch}/{name}.parquet")
    got = {(r.genre, r.term): (r.tf, r.documents, round(r.lift, 6)) for r in corpus_jobs.genre_vocabulary(spark, scratch).collect()}
    # Eight words in all: café 3, war 2, well 2, known 1.
    assert got == {
        ("Drama", "café"): (2, 2, round((2 / 4) / (3 / 8), 6)),
        ("Drama", "war"): (2, 1, round((2 / 4) / (2 / 8), 6)),
        ("War", "café"): (1, 1, round((1 / 3) / (3 / 8), 6)),
        ("War", "war"): (2, 1, round((2 / 3) / (2 / 8), 6)),
    }
    search = lambda query: {r.doc_id: (r.matched, round(r.score, 6), r.titles) for r in corpus_jobs.ranked_movie_search(spark, scratch, query).collect()}
    assert search("CAFÉ, well. café nowhere") == {
        "1": (1, round(math.log(4 / 3), 6), ["One", "Uno"]),
        "2": (1, round(math.log(4 / 3), 6), ["Two"]),
        "3": (2, round(math.log(4 / 3) + math.log(4 / 2), 6), ["Three"]),
        "4": (1, round(math.log(4 / 2), 6), []),
    }
    assert search(" -. ") == {}

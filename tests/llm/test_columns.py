"""Stages keep the caller's columns, also those named like ones that they add for themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordloom.llm import hosts, quality

NAMES = ("_words", "_hashes", "_text_key", "_n", "__n", "upto", "draws", "kept", "leaks", "measures", "row", "secrets", "given.id")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents of 60 words each, a copy, a leaked item and rubbish; every extra column holds its own name."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(3, 8)))
    text = lambda: " ".join(draw.choice(["the", "of", word()]) if i % 4 == 0 else word() for i in range(60))
    texts = [text() for _ in range(12)]
    item = " ".join(word() for _ in range(30)) + "."
    rows = [(i, t, "en", f"s{i % 2}", 9) for i, t in enumerate([*texts, texts[3], texts[4] + " " + item, "short", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    path = str(tmp_path_factory.mktemp("documents"))
    docs.select("*", *[F.lit(name).alias(name) for name in NAMES]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {"quality rules": 14, "near duplicates": 15, "benchmark decontamination": 15, "secret scan": 16}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert [c for c in result.columns if c != "copy_no"] == docs.columns
        rows = result.collect()
        assert len(rows) == kept.get(name, len(rows)) and rows
        assert all(r[c] == c for r in rows for c in NAMES if c != "secrets" or name != "secret scan")


def test_whole_pipeline(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    # The copy (12), the leak (13) and the two without 20 words went; the sources are mixed at random.
    assert {r.doc_id for r in result} <= set(range(12)) and len(result) > 4
    assert all(r.kept == "kept" and r.upto == "upto" for r in result)


def test_stop_words_only_for_languages_with_a_list(spark):
    greek = " ".join(["λόγος", "πόλη", "θάλασσα", "βιβλίο", "δρόμος", "ήλιος"][i % 6] + str(i) for i in range(40))
    docs = spark.createDataFrame([(greek, "el"), (greek, "en"), (greek, "de-AT"), (greek, "EL")], "text string, lang string")
    assert {r.lang: r.kept for r in quality.judge_quality(docs).collect()} == {"el": True, "EL": True, "en": False, "de-AT": False}


def test_sites_under_a_common_suffix_are_apart(spark):
    """Fifty bad pages of one site under co.uk say little about another site there."""
    pages = [(i, "shop.bad.co.uk") for i in range(50)] + [(i, "www.good.co.uk") for i in range(50, 100)] + [(200, "new.good.co.uk"), (201, "new.bad.co.uk")]
    df = spark.createDataFrame(pages, "page_id long, host string")
    outcomes = spark.createDataFrame([(i, i >= 50) for i in range(100)], "page_id long, good boolean")
    rate = {r.host: r.good_rate for r in hosts.host_reputation(df, outcomes).collect()}
    assert rate["new.bad.co.uk"] < 0.3 and rate["new.good.co.uk"] > 0.7
    one_domain = {r.host: r.good_rate for r in hosts.host_reputation(df, outcomes, suffixes=()).collect()}
    assert one_domain["new.bad.co.uk"] == one_domain["new.good.co.uk"]

"""Byte-pair encoding against the tiktoken library, and back to the text."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wordloom.llm import byte_pairs


@pytest.fixture(scope="module")
def known():
    return byte_pairs.vocabulary(byte_pairs.read_ranks())


@pytest.fixture(scope="module")
def library(known):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=known.rank, special_tokens={})


def made_up_texts() -> list[str]:
    draw = random.Random(1)
    parts = ["a", "b", "th", "e", " ", "ing", "Z", "1", "23", "!", "'s", "\n", "é", "zz", "東"]
    long_words = ["ab" * 700, "a" * 5000, "é" * 300, "東京" * 400, "x" * 257, "".join(draw.choices("aeiounrstlhd", k=20000))]
    short = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(500)]
    return ["", " ", "\n\n x", "don't  stop\t\n", " " * 3000 + "x", "<|endoftext|>", *long_words, *short]


def test_ids_equal_those_of_the_library(known, library):
    texts = made_up_texts()
    for text, ids in zip(texts, byte_pairs.encode_texts(texts, known), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_long_texts_are_cut_only_between_pieces(known, monkeypatch):
    texts = ["\n ".join(made_up_texts()), *made_up_texts()]
    whole = list(byte_pairs.encode_texts(texts, known))
    monkeypatch.setattr(byte_pairs, "BLOCK", 700)
    assert list(byte_pairs.encode_texts(texts, known)) == whole


def test_column_round_trip(spark, library):
    texts = [None, "", "same", "same", *made_up_texts()[:40]]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, ids string")
    ranks = byte_pairs.read_ranks()
    encoded = docs.select("text", "ids", byte_pairs.token_ids(spark, F.col("text"), ranks).alias("packed"))
    got = encoded.withColumn("back", byte_pairs.token_bytes(spark, F.col("packed"), ranks)).collect()
    assert sorted(map(str, (r.text for r in got))) == sorted(map(str, texts)) and {r.ids for r in got} == {"kept"}
    for r in got:
        assert r.back == (None if r.text is None else r.text.encode())
        assert r.packed is None or np.frombuffer(r.packed, "<u4").tolist() == library.encode_ordinary(r.text)


def test_no_rows(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(byte_pairs.token_ids(spark, F.col("text"), byte_pairs.read_ranks())).collect() == []

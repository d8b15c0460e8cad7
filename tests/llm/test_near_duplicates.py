"""Which rows stay when one of each group of near duplicates is kept."""

from __future__ import annotations

from wordloom.llm import simhash


def test_one_row_of_each_group_stays_without_or_with_equal_ids(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(60)) for topic in ("sea", "hill", "road", "town", "lake")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4]), (9, texts[4])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))

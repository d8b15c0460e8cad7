"""The text operators against brute force on small rows with nulls, empty and repeated texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import attention, contamination, hosts, licenses, mixing, quality, repeats, scoring, secrets, simhash, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list[str | None]:
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7)))
    base = [" ".join(word() for _ in range(draw.randint(5, 160))) for _ in range(40)]
    shared = " ".join(word() for _ in range(60))
    out: list[str | None] = [None, "", " \n ", "one", "go " * 90, *base]
    out += [base[3], base[3], base[5] + " " + shared, shared + "\n" + base[6], base[7][:200] + " " + shared + " end"]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(_texts())]
    rows += [rows[20], rows[48], (None, rows[9][1], None, None, None)]  # repeated rows and a row without id
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "n_chars").cache()


def _removed(rows, split, join, size: int, same_document: bool):
    """What stays of each text if units in windows that stand earlier go."""
    last = 2**63
    units = [(last if i is None else i, split((t or "").encode())) for i, t in rows]
    first: dict = {}
    for i, u in units:
        for s in range(len(u) - size + 1):
            place = (i, s if same_document else 0)
            first[join(u[s : s + size])] = min(first.get(join(u[s : s + size]), place), place)
    out = []
    for i, u in units:
        gone = [False] * len(u)
        for s in range(len(u) - size + 1):
            if first[join(u[s : s + size])] != (i, s if same_document else 0):
                gone[s : s + size] = [True] * size
        out.append((None if i == last else i, len(u), sum(gone), join([x for x, g in zip(u, gone) if not g])))
    return sorted(out, key=str)


def test_repeated_passages(docs):
    given = [(r.doc_id, r.text) for r in docs.collect()]
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text.encode()) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == _removed(given, bytes.split, b" ".join, repeats.WINDOW, True)


def test_repeated_strings(docs):
    given = [(r.doc_id, r.text) for r in docs.collect()]
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffixes.remove_repeated_strings(docs).collect()]
    assert sorted(got, key=str) == _removed(given, list, bytes, suffixes.LENGTH, False)


def test_simhash_groups(docs):
    got = simhash.link_near_duplicates(docs).collect()
    ids = [(r.doc_id, int(r.fingerprint, 16)) for r in got]
    group = {i: n for n, (i, _) in enumerate(ids)}
    root = list(range(len(ids)))
    for _ in ids:
        for a, (_, x) in enumerate(ids):
            for b, (_, y) in enumerate(ids):
                if (x ^ y).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    least = {}
    for n, (i, _) in enumerate(ids):
        if i is not None:
            least[root[n]] = min(i, least.get(root[n], i))
    assert [r.component_id for r in got] == [least.get(root[n]) for n in range(len(ids))]
    assert group
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_near_links_match_all_pairs():
    import numpy as np

    draw = np.random.default_rng(1)
    codes = draw.integers(0, 2**63, 60).astype(np.uint64)
    codes = np.unique(np.concatenate([codes, *(codes ^ np.uint64(1 << int(b)) for b in draw.integers(0, 63, 8))]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = set(zip(*(x.tolist() for x in simhash.near_links(codes, 2))))
    assert got == {(a, b) for b in range(len(codes)) for a in range(b) if (int(codes[a]) ^ int(codes[b])).bit_count() <= 2}


def test_quality_counts(docs):
    def count(text: str) -> tuple:
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        return len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)

    for r in quality.judge_quality(docs).collect():
        m = r.measures
        want = count(r.text or "")
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)


def test_url_rules(spark):
    urls = ["http://A.Net/x", "https://b.example.net/en/1?q", "x", None, "http://example.com/de/", "ftp://org/fr/#t", "http://net", "http://xnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(0, True), (5, False), (99, None)], "page_id long, good boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, outcomes).collect()}
    assert got[0] == ("a.net", "/x", "net/", "block")
    assert got[1] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][:3] == got[3][:3] == ("", "", None)
    assert got[4][2:] == ("example.com/de/", "block") and got[5][2:] == ("org/fr/", "allow")
    assert got[6][:3] == ("net", "", None) and got[7][2] is None


def test_bad_hosts_are_blocked(spark):
    pages = spark.createDataFrame([(i, f"http://{'bad' if i % 4 == 0 else 'good'}.test/{i}") for i in range(200)], "page_id long, url string")
    outcomes = pages.select("page_id", (~F.col("url").contains("bad")).alias("good"))
    got = hosts.judge_urls(pages, outcomes).groupBy("host").agg(F.collect_set("verdict").alias("v")).collect()
    assert {r.host: r.v for r in got} == {"bad.test": ["block"], "good.test": ["allow"]}
    assert hosts.judge_urls(pages, outcomes.limit(0)).where("verdict = 'block'").isEmpty()


def test_mixed_shares(spark):
    rows = [(i, f"text {i:05}", "en", "big" if i % 10 else "small", 10) for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count().collect()
    got = {r["source"]: r["count"] for r in mixed}
    assert got["big"] == pytest.approx(2000, rel=0.1) and got["small"] == pytest.approx(6000, rel=0.1)
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_secrets():
    # All of these are made up for the test.
    random_key = "q7Zp0Lx9Rk2Vt8Wc5Nb3"
    text = f"é password = 'hunter22' {'ab12' * 6} AKIA{'X1' * 8} auth {random_key} token: abc"
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)]
    assert found == [("assign", "password = 'hunter22"), ("hex", "ab12" * 6), ("access", "AKIA" + "X1" * 8), ("novel", random_key)]
    assert "hunter22" not in secrets.mask(text) and secrets.mask("plain") == "plain" and secrets.mask(None) is None
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_licenses():
    got = licenses.find_licenses("Licensed under the Apache License, Version 2.0. Or the MIT-License, or CC-BY!")
    assert (got["n_words"], got["n_base"], got["first_word"], got["last_word"]) == (15, 3, 3, 13)
    assert got["base_labels"] == ["apache", "cc-by", "mit"] and "apache-2.0" in got["labels"]
    assert licenses.find_licenses(None)["score"] == 0 and licenses.find_licenses("a commit license")["n_base"] == 0


@pytest.mark.parametrize(
    "text, label",
    [
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"),
        ("LGPL 2.1", "lgpl-2.1"),
        ("AGPL-3.0", "agpl-3.0"),
        ("SPDX-License-Identifier: MIT", "mit"),
        ("under GPLv3.", "gpl-3.0"),
        ("the Expat license", "mit"),
        ("Creative Commons Attribution Non-Commercial ShareAlike", "cc-by-nc-sa"),
        ("Creative Commons Attribution NoDerivatives", "cc-by-nd"),
        ("Permission is hereby granted, free of charge, to any person", "mit"),
        ("Redistribution and use in source and binary forms, with or", "bsd"),
        ("GNU General Public License as published by the Free Software Foundation; either version 2 of", "gpl-2.0"),
    ],
)
def test_license_is_found_by_short_name_or_wording(text, label):
    assert label in licenses.find_licenses(f"See below. {text} and more")["labels"]


def test_benchmark_leaks(spark, docs):
    texts = [r.text for r in docs.where("doc_id in (10, 11, 12)").orderBy("doc_id").collect()]
    items = [(1, " ".join(texts[0].split()[:30]).upper()), (2, "nothing like it in any of these texts"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(docs, benchmark).where(F.size("leaks") > 0)
    assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in found.collect()] == [(10, [1])]
    assert contamination.drop_contaminated(docs, benchmark).count() == docs.count() - 1
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_scores(docs):
    import math
    import zlib
    from collections import Counter

    rows = scoring.score_documents(docs).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [b" "]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    given = [(r.doc_id, tokens(r.text)) for r in docs.collect()]
    counts = Counter(t for i, words in given if not held(i) for t in words)
    total = sum(counts.values())
    share = lambda t: math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    want = sorted((str(i), held(i), len(w), sum(counts[t] > 0 for t in w), round(sum(map(share, w)), 6)) for i, w in given)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == want
    assert all(r.train_tokens == total and r.score < 0 for r in rows)


def test_model_learns_from_all_text(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(3000))
    learnt, joined = [], attention.joined
    monkeypatch.setattr(attention, "joined", lambda p, sums, steps: learnt.append(sums["seen"].sum()) or joined(p, sums, steps))
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.RANKS)
    scoring.train_model(spark.createDataFrame([(text,), ("short",), (None,)], "text string"), path)
    spelling = scoring.Spelling(path)
    assert set(learnt) == {sum(len(spelling.ids(t.encode().split())[0]) - 1 for t in (text, "short", ""))}


def test_rare_ids_are_told_apart():
    model = attention.start(np.ones(4000))
    texts = [np.array([0, rare, 5]) for rare in (2000, 3000)]
    logs = attention.log_probabilities(model, texts, model["table"].sum(axis=0))[0]
    assert logs[1] != logs[3]


def test_empty_table(docs):
    none = docs.limit(0)
    for made in (repeats.remove_repeats(none), suffixes.remove_repeated_strings(none), simhash.link_near_duplicates(none), quality.judge_quality(none)):
        assert made.count() == 0
    assert secrets.scan_secrets(none).count() == licenses.scan_licenses(none).count() == scoring.score_documents(none).count() == 0

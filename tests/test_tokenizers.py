"""Tokenizers and the corpus line split against plain-Python versions.

Strings are drawn from the characters that matter: every delimiter, the
vertical tab and no-break space (not delimiters), the punctuation the
profiles rewrite, and letters whose lowercase mapping is special.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wordloom.functions.text import profile_tokens
from wordloom.operators.corpus import parse_corpus

ALPHABET = [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", ",", "-", ".", '"', "'", "a", "B", "İ", "Σ", "1", "é"]
TOKEN = re.compile(r"[^ \t\n\r\f]+")


def py_tokens(s: str) -> list[str]:
    return TOKEN.findall(s)


def py_stripped(s: str) -> list[str]:
    return py_tokens(s.replace(",", "").replace(".", "").replace('"', "").replace("-", " ").lower())


def py_terms(s: str) -> list[str]:
    return py_tokens(s.replace(",", " ").replace("-", " ").replace(".", " ").lower())


def py_raw(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_corpus(s: str):
    m = re.match(r"[ \t\n\r\f]*([^ \t\n\r\f]+)([ \t\n\r\f]?)", s)
    if not m:
        return None
    return m.group(1), s[m.end():]


texts = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=30), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_profiles_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    cols = [profile_tokens("s", p).alias(p) for p in ("whitespace", "stripped", "terms", "raw")]
    got = {r.i: r for r in df.select("i", *cols).collect()}
    for i, v in enumerate(values):
        assert got[i].whitespace == py_tokens(v)
        assert got[i].stripped == py_stripped(v)
        assert got[i].terms == py_terms(v)
        assert got[i].raw == py_raw(v)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_corpus_split_matches_python(spark, values):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, line string")
    got = {r.line_no: (r.doc_id, r.text) for r in parse_corpus(lines).collect()}
    want = {i: py_corpus(v) for i, v in enumerate(values) if py_corpus(v) is not None}
    assert got == want

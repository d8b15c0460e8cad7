"""Find and mask secrets in text.

Plain patterns find what looks like a secret by its form.  What they miss,
compression finds: a string that stands near a word such as "key" or
"bearer" is reported if it adds almost its own length to the compressed
size of the text around it, where the compressor already knows common
identifiers.  Names and paths compress well there, random strings don't.
What directly follows such a string, like the next line of a key, stands near
the word too, and a private key between its BEGIN and END marks is one find.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import ship_package

#: Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: One of these is part of each assignment, so a text without any needs no search.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(
    r"key|auth|bearer|credential|private|passw|passphrase|pwd|secret|token|signature|salt|cookie|session", re.IGNORECASE
)
BEFORE, AROUND = 48, 256

#: A private key with its marks.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----((?:[^-]|-(?!----))*+)-----END \1-----")

#: Stands before every measured text, as the letters of a short one alone are too few to compress any string well.
USUAL = """Most settings are kept in one place, where each of them has a name and a value. A job reads them once, checks
what it has found, and writes down why it stops if anything is missing; 24 of 30 runs between 2016 and 2019 went well.
Quick fixes, by contrast, often just move the question to another week, so we prefer to explain every unusual number.
Travellers who crossed the valley in July of 1987 found bridges of rope, jars of honey and seven kinds of apple at the
farms; by evening, thick fog would hide both the village and its lamps. "Why hurry?" asked an old fisherman, who mended
nets below the quay: grey herons, he knew, always come back, and a dozen big waves never sank anyone with good oars."""

#: Bytes that the compressor spends on any new string, random or not.
OVERHEAD = 8

#: From so many further bytes a character a candidate counts as random.  Of made-up names of 20 and more characters, 1 to
#: 6 in a hundred have more; of random strings of 20 to 64 letters and digits, one in a hundred has less.
LEAST_NOVELTY = 0.52

#: What the compressor knows beforehand: words of code, configuration and addresses.
IDENTIFIERS = """
abstract account action address admin alias allow api app application archive args array assert async attribute
auth backend backup base64 batch begin binary block body boolean branch browser bucket buffer build button bytes cache
callback catalog certificate char check class client cluster code collection column command comment common component
condition config configuration connection const constructor container content context controller cookie copy count
create credential current custom data database date debug default delete deploy description development device dict
directory disable display document domain download driver element email enable encoding endpoint environment error
event example except execute export expression factory false field file filter final float folder format framework
from function gateway generate get github global group handler hash header height hidden host html http https icon id
image import index info init input insert install instance int integer interface internal invalid item java javascript
json key label language length level library license limit link list listener load local localhost location lock log
login main manager map master match memory message meta method migration mobile model module monitor name namespace
network next node null number object offset open operation option order output package page parameter parent parse
password path pattern payload permission pipeline platform plugin point policy port position prefix private process
production profile project property protocol provider proxy public python query queue random range read record redirect
reference region register release remote remove render replace report repository request require reset resource
response result return role root route rule runtime schema scope screen script search secret section security select
self send server service session set settings signature size source stack stage start state static status storage
stream string struct style submit subscription success suffix switch system table tag target task template temp test
text thread time timeout timestamp title token trace transaction transform true type undefined update upload url user
username utils valid value variable vendor version view visible void web widget width window worker write www xml yaml
"""


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


def novelty(candidate: str, around: str) -> float:
    """Bytes beyond OVERHEAD that ``candidate`` adds to the compressed ``around``, per character."""
    compress, around = _compressor().compress, USUAL + around
    return (len(compress((around + candidate).encode())) - len(compress(around.encode())) - OVERHEAD) / len(candidate)


def kinds_between(found: list[tuple[str, int, int]]) -> Callable[[int, int], list[str]]:
    """A function that names the kinds of ``found`` with a find in (start, end), for places asked from left to right.

    Finds of one kind don't overlap, so those that end before a place are
    passed once and for all.
    """
    ahead: dict[str, deque[tuple[int, int]]] = {}
    for kind, start, end in sorted(found, key=lambda x: x[1]):
        ahead.setdefault(kind, deque()).append((start, end))

    def between(start: int, end: int) -> list[str]:
        for spans in ahead.values():
            while spans and spans[0][1] <= start:
                spans.popleft()
        return [kind for kind, spans in ahead.items() if spans and spans[0][0] < end]

    return between


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind; none for a null text."""
    found: list[tuple[str, int, int]] = []
    if not text:
        return found
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    # All other finds are runs of 20 and more characters without white space.
    if max(map(len, text.split()), default=0) >= 20:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        if "PRIVATE KEY" in text:
            found += [("novel", *m.span()) for m in KEY_BLOCK.finditer(text) if CANDIDATE.search(m[2])]
        taken = kinds_between(found)
        sensitive, last = False, 0
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            over = taken(start, end)
            follows = sensitive and start - last <= BEFORE and not any(map(str.isalnum, text[last:start]))
            sensitive = follows or "assign" in over or bool(SENSITIVE.search(text, max(0, start - BEFORE), start))
            last = end
            if over or not sensitive:
                continue
            value = m[0]
            if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
                continue
            if novelty(value, text[max(0, start - AROUND) : start] + text[end : end + AROUND]) >= LEAST_NOVELTY:
                found.append(("novel", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    """An array of struct<kind, start, end> for each text, as ``find_secrets`` lists them."""

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)

    return spans(text)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, the array of findings of each whole text (null or empty text: an empty array).

    Each row is scanned for itself: no shuffle, repeated rows get the same
    findings, and a column already named ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("secrets", secret_spans(F.col(text)))


MASK = "[secret]"


def mask(text: str | None) -> str | None:
    """``text`` with each finding replaced by MASK; findings that overlap become one."""
    if not text or not (found := find_secrets(text)):
        return text
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` masked; texts without one, null ones included, stay as they are."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return docs.withColumn(text, masked(F.col(text)))

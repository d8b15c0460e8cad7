"""Keep or reject documents by a table of thresholds.

The table is compiled into one projection of built-in functions: all
measures of a document come from its words and lines inside the row, so the
job is a single scan without a shuffle, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import SPACES, free_prefix, words

SYMBOLS = "#*$%&|<>"

#: Words that running text of these languages can hardly do without.
STOP_WORDS = {
    "en": "the of and to in is that it for was on with as by this",
    "fr": "le la les de des et un une du en que qui dans sur pas",
    "de": "der die das und ein eine zu den von mit ist nicht auf für sich",
    "es": "el los las un una y que por con para es del se al su",
}

WINDOW = 8


class Rule(NamedTuple):
    """A document fails where ``measure`` lies outside ``least`` to ``most`` (None: no bound)."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Without these a text is not worth reading.
BASE_RULES = (Rule("n_words", least=20), Rule("repeat_word_percent", most=30))

#: Marks of menus, shouted adverts, generated filler and broken extraction.
RULES = (
    Rule("mean_word_chars", least=2, most=25),
    Rule("symbols_per_word", most=0.25),
    Rule("exclamations_per_word", most=0.25),
    Rule("dup_line_share", most=0.5),
    Rule("stop_word_share", least=0.01),
)


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash is in ``hashes`` at least twice.

    Windows are sorted by hash, so equal ones are neighbours; the start
    positions of those are then swept once, counting each word once.
    """
    positions = F.sequence(F.lit(0), F.size(hashes) - 1)
    ordered = F.sort_array(F.arrays_zip(hashes.alias("h"), positions.alias("at")))
    marked = F.transform(
        F.array(ordered),
        lambda rows: F.filter(
            F.transform(
                rows,
                lambda row, i: F.when(
                    F.coalesce(row["h"] == F.get(rows, i - 1)["h"], F.lit(False))
                    | F.coalesce(row["h"] == F.get(rows, i + 1)["h"], F.lit(False)),
                    row["at"],
                ),
            ),
            lambda at: at.isNotNull(),
        ),
    )
    swept = F.aggregate(
        F.sort_array(F.get(marked, F.lit(0))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda seen, at: F.struct(
            (at + WINDOW).alias("end"),
            (seen["covered"] + WINDOW - F.greatest(F.lit(0), seen["end"] - at)).alias("covered"),
        ),
    )
    return swept["covered"]


def measure_text(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the struct column ``measures``: counts and ratios of each text.

    Words are runs of characters other than ASCII white space.  A null or
    empty text has no words, and its ratios are 0.  Lines repeat if they are
    equal to an earlier line of the text and have a word.  The share of stop
    words is null where the column ``lang``, if there is one, names a
    language that STOP_WORDS doesn't have.
    """
    free = free_prefix(docs)
    given = [F.col(f"`{c}`") for c in docs.columns]
    stop_words = sorted({w for group in STOP_WORDS.values() for w in group.split()})
    body = F.coalesce(F.col(text), F.lit(""))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    split = docs.select("*", words(F.col(text)).alias(f"{free}words"))
    hashed = split.select(
        "*",
        F.transform(f"{free}words", lambda w: F.xxhash64(w)).alias(f"{free}hashes"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias(f"{free}lines"),
    )
    # Hashes of one word, then of 2, 4 and 8 consecutive ones, each from two of the step before.
    windowed = hashed
    for have, name, made in ((1, f"{free}hashes", f"{free}pairs"), (2, f"{free}pairs", f"{free}fours"), (4, f"{free}fours", f"{free}windows")):
        left = F.slice(name, F.lit(1), F.greatest(F.size(name) - have, F.lit(0)))
        right = F.slice(name, F.lit(have + 1), F.size(name))
        windowed = windowed.select("*", F.zip_with(left, right, lambda x, y: F.xxhash64(x, y)).alias(made))
    counted = windowed.select(
        *given,
        F.size(f"{free}words").cast("long").alias(f"{free}n_words"),
        F.length(F.concat_ws("", f"{free}words")).cast("long").alias(f"{free}word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias(f"{free}n_symbols"),
        (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).alias(f"{free}exclamations"),
        F.size(f"{free}lines").alias(f"{free}n_lines"),
        (F.size(f"{free}lines") - F.size(F.array_distinct(f"{free}lines"))).cast("long").alias(f"{free}n_dup_lines"),
        F.size(F.filter(f"{free}words", lambda w: w.isin(stop_words))).alias(f"{free}stops"),
        F.when(F.size(F.array_distinct(f"{free}windows")) < F.size(f"{free}windows"), _repeated_words(F.col(f"{free}windows")))
        .otherwise(F.lit(0))
        .cast("long")
        .alias(f"{free}n_repeat_words"),
    )
    n = F.col(f"{free}n_words")
    has_list = F.lit(True)
    if lang in docs.columns:
        has_list = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{lang}`"), "^[A-Za-z]+", 0)).isin(list(STOP_WORDS)), F.lit(True))
    measures = F.struct(
        n.alias("n_words"),
        F.col(f"{free}word_chars").alias("word_chars"),
        F.col(f"{free}n_symbols").alias("n_symbols"),
        F.col(f"{free}n_dup_lines").alias("n_dup_lines"),
        F.col(f"{free}n_repeat_words").alias("n_repeat_words"),
        share(100 * F.col(f"{free}n_repeat_words"), n).alias("repeat_word_percent"),
        share(F.col(f"{free}word_chars"), n).alias("mean_word_chars"),
        share(F.col(f"{free}n_symbols"), n).alias("symbols_per_word"),
        share(F.col(f"{free}exclamations"), n).alias("exclamations_per_word"),
        share(F.col(f"{free}n_dup_lines"), F.col(f"{free}n_lines")).alias("dup_line_share"),
        F.when(has_list, share(F.col(f"{free}stops"), n)).alias("stop_word_share"),
    )
    # A filter on what a generator gives stays above it.  Pushed down, it would hold all of these expressions, nested.
    return counted.select(*given, F.explode(F.array(measures)).alias("measures"))


def failed(rules: Sequence[Rule], measures: str = "measures") -> Column:
    """True where any of ``rules`` fails; the table becomes one boolean expression.  A null measure doesn't fail."""
    out = F.lit(False)
    for rule in rules:
        value = F.col(f"{measures}.{rule.measure}")
        if rule.least is not None:
            out = out | F.coalesce(value < rule.least, F.lit(False))
        if rule.most is not None:
            out = out | F.coalesce(value > rule.most, F.lit(False))
    return out


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    A document is kept if it passes ``BASE_RULES`` and ``rules``.  A null or
    empty text fails.  Repeated rows are judged alike; other columns pass
    through (``measures``, ``base_failed`` and ``kept`` are replaced).
    """
    made = {"measures", "base_failed", "kept"}
    rest = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in made])
    return measure_text(rest, text).select(
        "*", failed(BASE_RULES).alias("base_failed"), (~failed([*BASE_RULES, *rules])).alias("kept")
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns as they are."""
    judged = [c for c in ("text", "lang") if c in docs.columns]
    return judge_quality(docs.select(F.struct("*").alias("row"), *judged), rules).where("kept").select("row.*")

"""Corpus parsing, tokenization and totals.

A corpus is a table of lines ``(line_no, line)``.  A line's first token is
its document id; the rest is the document text.  Several lines may share an
id, and they then belong to the same document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    CORPUS_PREFIX_PATTERN,
    DELIMITER_CLASS,
    TERM_PATTERN,
    TOKEN_PATTERN,
    profile_tokens,
    raw_terms,
    stripped_text,
)


def parse_corpus(lines: DataFrame) -> DataFrame:
    """Split corpus lines into ``line_no, doc_id, text``.

    ``doc_id`` is the first maximal run of non-delimiter characters, kept
    verbatim; ``text`` is the rest of the line after at most one delimiter.
    Lines without any token (empty or whitespace only) carry no id and give
    no row.  Only the short prefix (leading delimiters, id, one delimiter)
    is matched by a regular expression; the text is cut after it, so a line
    of twenty thousand words is scanned once, not once per column.
    """
    prefix = lines.where(F.col("line").isNotNull()).select(
        "line_no", "line", F.regexp_extract("line", CORPUS_PREFIX_PATTERN, 0).alias("_prefix")
    )
    doc_id = F.regexp_replace("_prefix", DELIMITER_CLASS, "")
    text = F.col("line").substr(F.length("_prefix") + 1, F.lit(2147483647))
    return prefix.where(F.col("_prefix") != "").select("line_no", doc_id.alias("doc_id"), text.alias("text"))


def tokenize(docs: DataFrame, profile: str = "terms", column: str = "text", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``position``, ``token``.

    ``position`` is the 0-based index of the token within its row.  The
    profile decides how text becomes tokens (see ``wordloom.functions.text``).
    """
    exploded = F.posexplode(profile_tokens(column, profile)).alias("position", "token")
    return docs.select(*keep, exploded).withColumn("position", F.col("position").cast("bigint"))


def term_occurrences(docs: DataFrame) -> DataFrame:
    """Normalised term occurrences: ``line_no, doc_id, position, term``.

    Terms are cut from the text as it is and lowercased after the explode,
    as an ordinary projection inside the generated code.
    """
    exploded = docs.select("line_no", "doc_id", F.posexplode(raw_terms("text")).alias("position", "raw"))
    return exploded.select(
        "line_no", "doc_id", F.col("position").cast("bigint").alias("position"), F.lower("raw").alias("term")
    )


def token_total(docs: DataFrame, profile: str = "whitespace") -> DataFrame:
    """One row, ``total``: the number of tokens in all texts.

    Tokens are counted with ``regexp_count`` per row and summed, so no row
    per token is ever materialised.  An empty corpus gives 0.
    """
    if profile == "whitespace":
        text = F.col("text")
    elif profile == "stripped":
        text = stripped_text("text")
    elif profile == "terms":
        return docs.agg(
            F.coalesce(F.sum(F.regexp_count("text", F.lit(TERM_PATTERN)).cast("bigint")), F.lit(0)).cast("bigint").alias("total")
        )
    else:
        raise ValueError(f"token totals are defined for whitespace, stripped and terms, not {profile!r}")
    per_row = F.regexp_count(text, F.lit(TOKEN_PATTERN)).cast("bigint")
    return docs.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("total"))


def document_token_counts(docs: DataFrame) -> DataFrame:
    """Per document id: lines, whitespace tokens, terms and distinct terms.

    One pass over the text: each line is exploded into its terms with
    ``posexplode_outer`` (a line without terms keeps one row with a null
    term), and the line's own numbers (one line, its whitespace tokens) ride
    on its first row only.  Counting per ``(doc_id, term)`` with map-side
    partial aggregation, then per ``doc_id``, yields all four numbers from
    two shuffles and no join.
    """
    lines = docs.select(
        "doc_id",
        F.regexp_count("text", F.lit(TOKEN_PATTERN)).cast("bigint").alias("line_tokens"),
        raw_terms("text").alias("terms"),
    )
    exploded = lines.select(
        "doc_id", "line_tokens", F.posexplode_outer("terms").alias("position", "raw")
    ).select("doc_id", "line_tokens", "position", F.lower("raw").alias("term"))
    first = F.coalesce(F.col("position"), F.lit(0)) == 0
    per_term = exploded.groupBy("doc_id", "term").agg(
        F.count("term").alias("n"),
        F.sum(F.when(first, F.lit(1)).otherwise(F.lit(0))).alias("lines"),
        F.sum(F.when(first, F.col("line_tokens")).otherwise(F.lit(0))).alias("tokens"),
    )
    return per_term.groupBy("doc_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("n").cast("bigint").alias("terms"),
        F.count("term").cast("bigint").alias("distinct_terms"),
    )

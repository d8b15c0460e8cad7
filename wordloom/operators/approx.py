"""Estimates: distinct counts, frequent terms and quantiles.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
whose sketches merge map-side, so only one small sketch per task and group
is shuffled.  Quantiles are in ``commands.duration_quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import raw_terms

# Relative standard deviation of the HyperLogLog++ sketches; results must
# stay within 5% of the exact value, which is five standard deviations.
DEFAULT_RSD = 0.01


def vocabulary_size(docs: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: estimated distinct ``terms`` and distinct ``documents``.

    A single pass: each document row is exploded with ``explode_outer`` so
    documents without terms still count toward ``documents``; null terms
    are ignored by the term sketch.  An empty corpus gives 0 and 0.
    """
    exploded = docs.select("doc_id", F.explode_outer(raw_terms("text")).alias("raw")).select(
        "doc_id", F.lower("raw").alias("term")
    )
    return exploded.agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("terms"),
        F.approx_count_distinct("doc_id", rsd).cast("double").alias("documents"),
    )


# Items a frequent-items sketch tracks.  Its count error is at most about
# 3.5 / (tracked map size) of all occurrences, under 0.05% at this size.
DEFAULT_TRACKED_ITEMS = 10_000


def frequent_terms(terms: DataFrame, k: int = 20, tracked: int = DEFAULT_TRACKED_ITEMS) -> DataFrame:
    """``term, count_estimate`` for about the ``k`` most frequent terms.

    Uses Spark's ``approx_top_k`` aggregate, a mergeable frequent-items
    sketch: every task builds a sketch of at most ``tracked`` items, only the
    sketches are shuffled and merged, and the top ``k`` come out of the
    merged sketch.  Memory and shuffle volume stay bounded however large the
    vocabulary grows; each estimate is within the sketch's error bound.
    """
    top = terms.agg(F.call_function("approx_top_k", F.col("term"), F.lit(int(k)), F.lit(int(tracked))).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("count_estimate")
    )

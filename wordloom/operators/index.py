"""Term statistics and the inverted index.

Everything starts from term occurrences ``(doc_id, term)``.  Counting per
``(term, doc_id)`` first (with map-side partial aggregation) collapses the
repeated terms of a document before anything is shuffled; a hot term such as
``the`` therefore costs one row per document, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def term_doc_counts(terms: DataFrame) -> DataFrame:
    """``term, doc_id, tf``: occurrences of each term in each document id."""
    return terms.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def term_counts(terms: DataFrame) -> DataFrame:
    """``term, count``: occurrences of each term over the whole corpus."""
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def postings(tdc: DataFrame, buckets: int | None = None) -> DataFrame:
    """``term, postings``: per term, its ``(doc_id, tf)`` pairs sorted by doc_id.

    doc_ids are unique within a term, so sorting the structs sorts by doc_id
    in binary order.  The posting list of one term is one row.  For corpora
    where a single term's list outgrows a row, ``buckets=n`` returns
    ``term, bucket, postings`` instead: each list split into ``n`` rows by a
    hash of the doc_id, every row sorted, so no row holds more than about
    ``1/n`` of the list and the hot term is spread over ``n`` tasks.
    """
    pair = F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    if not buckets or buckets <= 1:
        return tdc.groupBy("term").agg(pair)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(int(buckets))).alias("bucket")
    return tdc.groupBy("term", bucket).agg(pair)


def render_postings(index: DataFrame) -> DataFrame:
    """``term, line``: each posting as ``doc_id,tf`` plus a space, concatenated."""
    line = F.array_join(
        F.transform("postings", lambda p: F.concat(p["doc_id"], F.lit(","), p["tf"].cast("string"), F.lit(" "))),
        "",
    )
    return index.select("term", line.alias("line"))


def document_frequency(tdc: DataFrame) -> DataFrame:
    """``term, documents``: distinct document ids containing each term."""
    return tdc.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))


def tf_idf(tdc: DataFrame, docs: DataFrame) -> DataFrame:
    """``term, doc_id, tf, documents, count, tf_idf`` with ``tf * ln(N / documents)``.

    ``documents`` is the term's document frequency, ``count`` its occurrences
    in the corpus, and ``N`` the number of distinct document ids in ``docs``.
    Both per-term numbers come from one aggregation of the term-document
    counts, keyed by term, so Spark computes those counts once and the join
    back is co-partitioned.  ``N`` is a scalar subquery over the parsed
    documents (no tokenizing), computed once and inlined as a value.
    """
    per_term = tdc.groupBy("term").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("tf").cast("bigint").alias("count")
    )
    n = docs.select("doc_id").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    return tdc.join(per_term, "term").select(
        "term",
        "doc_id",
        "tf",
        "documents",
        "count",
        (F.col("tf") * F.log(n / F.col("documents"))).alias("tf_idf"),
    )


def group_vocabulary(tdc: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``group, term, tf, documents, lift`` from the groups that each doc_id belongs to.

    ``lift`` is the term's share of all term occurrences in the group's
    documents over its share in the whole corpus.  A document counts fully in
    each of its groups.  The corpus is counted in the same pass, as a null
    group that every document is in.
    """
    known = groups.where(F.col(group).isNotNull()).groupBy("doc_id").agg(F.collect_list(group).alias("_groups"))
    with_corpus = F.concat(F.array(F.lit(None)), F.coalesce("_groups", F.array()))
    used = tdc.join(known, "doc_id", "left").select("term", "tf", F.explode(with_corpus).alias(group)).groupBy(group, "term").agg(
        F.sum("tf").cast("bigint").alias("tf"), F.count(F.lit(1)).alias("documents")
    )
    sizes = used.groupBy(group).agg(F.sum("tf").alias("size"))
    total = tdc.agg(F.sum("tf")).scalar()
    in_corpus = F.when(F.col(group).isNull() & F.col("term").isNotNull(), F.col("tf"))
    counted = used.withColumn("count", F.max(in_corpus).over(Window.partitionBy("term"))).where(F.col("count").isNotNull())
    lift = (F.col("tf") / F.col("size")) / (F.col("count") / total)
    return counted.join(sizes, group).select(group, "term", "tf", "documents", lift.alias("lift"))


def lookup_terms(tdc: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Index rows whose term is one of ``terms``, matched exactly.

    The filter is on the grouping key, so Catalyst applies it before the
    aggregation: only occurrences of the wanted terms are counted.
    """
    wanted = sorted(set(terms))
    return postings(tdc.where(F.col("term").isin(wanted)))


def all_terms(tdc: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``doc_id, total_tf``: documents containing every one of ``terms``."""
    wanted = sorted(set(terms))
    if not wanted:
        return tdc.where(F.lit(False)).select("doc_id", F.col("tf").alias("total_tf"))
    return (
        tdc.where(F.col("term").isin(wanted))
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("matched"), F.sum("tf").cast("bigint").alias("total_tf"))
        .where(F.col("matched") == len(wanted))
        .select("doc_id", "total_tf")
    )


# Shards of a stored term index: files are partitioned by a hash of the term,
# so a lookup of a few terms reads only their shard folders.
INDEX_SHARDS = 256


def term_shard(term, shards: int = INDEX_SHARDS):
    """Shard number of a term (a column or a literal string)."""
    col = F.lit(term) if isinstance(term, str) else term
    return F.pmod(F.xxhash64(col), F.lit(int(shards)))


def write_term_index(tdc: DataFrame, path: str, shards: int = INDEX_SHARDS) -> None:
    """Store ``term, doc_id, tf`` partitioned by term shard, replacing ``path``.

    Rows are brought together by shard, so each task makes few files.
    Adaptive execution joins small shards and splits large ones by their real
    size, so a very frequent term is spread over several tasks.
    """
    stored = tdc.withColumn("shard", term_shard(F.col("term"), shards))
    stored.hint("rebalance", "shard").sortWithinPartitions("shard", "term", "doc_id").write.mode("overwrite").partitionBy("shard").parquet(path)


def read_term_index(spark, path: str, terms: Sequence[str], shards: int = INDEX_SHARDS) -> DataFrame:
    """``term, doc_id, tf`` rows of ``terms`` from a stored index.

    The shard of each literal term folds to a constant, so the filter prunes
    partitions: only the folders of the wanted shards are listed and read.
    Null matches nothing.
    """
    wanted = sorted({t for t in terms if t is not None})
    stored = spark.read.parquet(path)
    if not wanted:
        return stored.where(F.lit(False)).select("term", "doc_id", "tf")
    shard_filter = F.col("shard").isin([term_shard(t, shards) for t in wanted])
    return stored.where(shard_filter & F.col("term").isin(wanted)).select("term", "doc_id", "tf")


def remove_stopwords(terms: DataFrame, stop: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` equals an entry of ``stop`` code point for code point.

    A plain anti-join: Spark broadcasts the stop list while its size in bytes
    is below the broadcast threshold, and shuffles both sides otherwise.
    """
    return terms.join(stop.select("term").distinct(), "term", "left_anti")

"""The text operators applied to whole tables, one function per job, taking (spark, folder).

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has
page_id, url and html; ``labels`` has doc_id, quality and toxic (0 or 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import byte_pairs, contamination, hosts, licenses, merkle, mixing, quality, repeats, scoring, secrets, simhash, suffixes, whitening
from wordloom.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of each document, and whether it is worth keeping."""
    judged = quality.judge_quality(read(spark, folder, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rules and host reputation.

    A page's text is the document of the same number; labelled documents of
    good quality that aren't toxic are the good outcomes.
    """
    outcomes = read(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    return hosts.judge_urls(read(spark, folder, "pages"), outcomes)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated and shuffled so that every source gives the same share of the text."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document has, and where."""
    found = secrets.scan_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names."""
    found = licenses.scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints of three-word shingles, two bits apart at most."""
    return simhash.link_near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages that an earlier place has too, and a digest of the rest."""
    kept = repeats.remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document are in strings that an earlier document has too, and a digest of the rest."""
    kept = suffixes.remove_repeated_strings(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, one row for each of their items."""
    found = contamination.find_leaks(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document under word counts and under a language model, a fifth of the documents held out."""
    return scoring.score_documents(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its token ids and of the text that they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_dir)
    text = F.coalesce("text", F.lit(""))
    encoded = read(spark, folder, "documents").select("doc_id", byte_pairs.token_ids(spark, text, ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.token_bytes(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in a manifest of all, and whether a later copy still leads to its root.

    In the later copy, one document in seven, by its id, has 1 added to n_chars.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = [F.try_add("n_chars", F.lit(1)) if c == "n_chars" else F.col(c) for c in fields]
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = read(spark, folder, "documents").select(
        "doc_id",
        "lang",
        merkle.record_digest([F.col(c) for c in fields]).alias("original"),
        F.when(is_changed, merkle.record_digest(changed)).alias("changed"),
    )
    manifest = merkle.build_manifest(docs, F.col("lang"), [F.col("doc_id")], F.col("original"))
    later = F.coalesce("row.changed", "leaf")
    return manifest.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle.as_hex(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded_root(later, F.col("proof"), F.col("place")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in their four main directions, each with variance one."""
    whitened = whitening.whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("embedding"))
    return whitened.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")

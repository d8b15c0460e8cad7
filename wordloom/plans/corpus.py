"""Corpus jobs over the plot-summary lines (``plot_lines``) and the stop list.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected.  ``write_*`` functions
render a result to its text form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import raw_words
from wordloom.functions.text import terms as text_terms
from wordloom.operators import approx, corpus, index, ranking
from wordloom.operators.relational import movie_genres, movie_titles
from wordloom.functions.numbers import parse_int64
from wordloom.session import new_work_dir
from wordloom.sources.sinks import read_parts, write_kv_text, write_report, write_total
from wordloom.sources.stoplist import stop_list as load_stop_list
from wordloom.sources.tables import read_table, spread
from wordloom.sources.text import read_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "plot_lines"))


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.parse_corpus(_lines(spark, folder))


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.term_occurrences(_docs(spark, folder))


def corpus_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, doc_id, text`` from a plain text corpus file (or folder).

    ``line_no`` is an order column of the scan (file, split, position), so
    lines keep their file order without a global numbering pass.
    """
    return corpus.parse_corpus(read_lines(spark, path, ordered=True))


def _stop(spark: SparkSession, folder: str) -> DataFrame:
    return load_stop_list(read_table(spark, folder, "stop_terms"))


def stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct verbatim stop-list entries."""
    return _stop(spark, folder)


def corpus_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, doc_id, text`` of every corpus line that carries an id."""
    return _docs(spark, folder)


def tokens_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace tokens of every document text: ``line_no, position, token``."""
    return corpus.tokenize(_docs(spark, folder), "whitespace")


def tokens_stripped(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped, lowercased words of every document text."""
    return corpus.tokenize(_docs(spark, folder), "stripped")


def tokens_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised terms: ``line_no, doc_id, position, term``."""
    return _terms(spark, folder)


def tokens_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw single-space words of every corpus line, ids included."""
    return corpus.tokenize(_lines(spark, folder), "raw", column="line")


def corpus_token_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``total``: whitespace tokens in all document texts."""
    return corpus.token_total(_docs(spark, folder), "whitespace")


def corpus_word_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``total``: stripped words in all document texts."""
    return corpus.token_total(_docs(spark, folder), "stripped")


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``term, count`` over all document texts."""
    return index.term_counts(_terms(spark, folder))


def terms_without_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Term occurrences whose term is not a stop-list entry."""
    return index.remove_stopwords(_terms(spark, folder), _stop(spark, folder)).select(
        "line_no", "doc_id", "position", "term"
    )


def word_frequency_without_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """``term, count`` after removing stop-list entries before counting."""
    return index.term_counts(index.remove_stopwords(_terms(spark, folder), _stop(spark, folder)))


def term_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``term, doc_id, tf``: lines sharing an id merge."""
    return index.term_doc_counts(_terms(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """``term, postings``: every document containing the term, with its count."""
    return index.postings(index.term_doc_counts(_terms(spark, folder)))


# Rows per term in the bucketed index; a term's postings are split among them.
INDEX_BUCKETS = 16


def bucketed_inverted_index(spark: SparkSession, folder: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """``term, bucket, postings``: the inverted index with each term's postings
    split into ``buckets`` rows by a hash of doc_id, each sorted by doc_id.

    The form for corpora where a term found in most documents would not fit
    in one row: the hot term is spread over ``buckets`` tasks and rows.
    """
    return index.postings(index.term_doc_counts(_terms(spark, folder)), buckets=buckets)


def inverted_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``term, line``: the rendered postings line of every term."""
    return index.render_postings(inverted_index(spark, folder))


def stopword_free_index(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index without stop-list terms (removed before counting)."""
    terms = index.remove_stopwords(_terms(spark, folder), _stop(spark, folder))
    return index.postings(index.term_doc_counts(terms))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``term, documents``: distinct document ids per term."""
    return index.document_frequency(index.term_doc_counts(_terms(spark, folder)))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """``term, doc_id, tf, documents, count, tf_idf`` for every term-document pair."""
    docs = _docs(spark, folder)
    return index.tf_idf(index.term_doc_counts(corpus.term_occurrences(docs)), docs)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document id: lines, tokens, terms and distinct terms."""
    return corpus.document_token_counts(_docs(spark, folder))


def raw_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count`` of raw single-space words, ids included."""
    words = _lines(spark, folder).select(F.explode(raw_words("line")).alias("word"))
    return ranking.count_by(words, "word")


def top_raw_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw words, ties by word."""
    return ranking.top_k(raw_word_frequency(spark, folder), k, ranking.by_count_desc("count", "word"))


def nth_ranked_word(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """``position, term, count`` at rank ``n`` of the word frequency table."""
    ranked = ranking.nth_row(word_frequency(spark, folder), ranking.by_count_desc("count", "term"), n)
    return ranked.select("position", "term", "count")


# Terms looked up when no list is given: two frequent function words, an
# accented term and one absent from any corpus, to cover hits and misses.
DEFAULT_LOOKUP_TERMS = ("the", "his", "straße", "no-such-term")


def index_term_lookup(spark: SparkSession, folder: str, terms: Sequence[str] = DEFAULT_LOOKUP_TERMS) -> DataFrame:
    """Inverted-index rows of the given terms, matched exactly."""
    return index.lookup_terms(index.term_doc_counts(_terms(spark, folder)), terms)


def _with_titles(spark: SparkSession, folder: str, found: DataFrame) -> DataFrame:
    """``found``, few documents with a doc_id, with the titles of their movies."""
    movies = movie_titles(read_table(spark, folder, "movie_tsv")).select("key", "title")
    joined = found.withColumn("key", parse_int64("doc_id")).join(movies, "key", "left")
    return joined.groupBy(*found.columns).agg(F.sort_array(F.collect_list("title")).alias("titles"))


def term_search_titles(spark: SparkSession, folder: str, term: str = "his") -> DataFrame:
    """``doc_id, tf, titles``: documents holding ``term`` with their movie titles.

    The term's postings are few, so they are joined to the movie rows first
    and only the matching titles are grouped.
    """
    hits = index.term_doc_counts(_terms(spark, folder).where(F.col("term") == term))
    return _with_titles(spark, folder, hits.select("doc_id", "tf"))


DEFAULT_SEARCH_TERMS = ("the", "his", "her")


def all_terms_search(spark: SparkSession, folder: str, terms: Sequence[str] = DEFAULT_SEARCH_TERMS) -> DataFrame:
    """``doc_id, total_tf``: documents containing every one of ``terms``."""
    return index.all_terms(index.term_doc_counts(_terms(spark, folder)), terms)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct terms and document ids."""
    return approx.vocabulary_size(_docs(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``term, count_estimate`` of the ``k`` most frequent terms."""
    return approx.frequent_terms(_terms(spark, folder), k)


def build_term_index(spark: SparkSession, folder: str, path: str, shards: int = index.INDEX_SHARDS) -> None:
    """Store the corpus's term-document counts at ``path``, sharded by term.

    Lookups against the stored index read only the shards of the wanted
    terms instead of tokenizing the whole corpus again.
    """
    index.write_term_index(index.term_doc_counts(_terms(spark, folder)), path, shards)


def lookup_stored_index(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """Inverted-index rows of ``terms`` from a stored index (see ``build_term_index``)."""
    return index.postings(index.read_term_index(spark, path, terms))


def stored_index_lookup(spark: SparkSession, folder: str, terms: Sequence[str] = ("his", "love")) -> DataFrame:
    """Inverted-index rows of ``terms``, after the index of the whole corpus has been stored.

    Jobs that look terms up again keep the index: see ``build_term_index``
    and ``lookup_stored_index``.
    """
    path = f"{new_work_dir(spark, 'term_index')}/index"
    build_term_index(spark, folder, path)
    return lookup_stored_index(spark, path, terms)


DEFAULT_QUERY = "Well-known café"


def ranked_movie_search(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """``doc_id, matched, score, titles`` of the documents that hold a term of the free text ``query``.

    ``matched`` counts the query's distinct terms in the document, ``score``
    adds up their tf-idf weights.
    """
    wanted = spark.range(1).select(text_terms(F.lit(query))).first()[0] or []
    docs = _docs(spark, folder)
    hits = index.term_doc_counts(corpus.term_occurrences(docs).where(F.col("term").isin(sorted(set(wanted)))))
    scored = index.tf_idf(hits, docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("tf_idf").alias("score")
    )
    return _with_titles(spark, folder, scored)


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``genre, term, tf, documents, lift``: how much more often a genre's plots use a term than all plots do."""
    genres = movie_genres(read_table(spark, folder, "movie_tsv"))
    docs = _docs(spark, folder).select("doc_id").distinct().withColumn("key", parse_int64("doc_id"))
    return index.group_vocabulary(index.term_doc_counts(_terms(spark, folder)), docs.join(genres, "key").select("doc_id", "genre"), "genre")


def stored_index_all_terms(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """``doc_id, total_tf`` of documents holding every one of ``terms``, from a stored index."""
    return index.all_terms(index.read_term_index(spark, path, terms), terms)


def write_word_frequency(df: DataFrame, path: str, parts: int | None = None) -> None:
    """``term<TAB>count`` lines, count descending, ties by term bytes."""
    write_kv_text(df, path, ["term", "count"], order_by=ranking.by_count_desc("count", "term"), parts=parts)


def write_inverted_index(index_lines: DataFrame, path: str, parts: int | None = None) -> None:
    """``term<TAB>postings`` lines ordered by term bytes."""
    write_kv_text(index_lines, path, ["term", "line"], order_by=[F.col("term")], parts=parts)


def write_corpus_files(spark: SparkSession, folder: str, path: str, parts: int = 1) -> dict[str, str]:
    """Write word frequencies with and without stop words and the inverted index, ``parts`` files each.

    Returns the folder of each job, below ``path``; an earlier run's output there is replaced.
    """
    out = {job: f"{path}/{job}" for job in ("word_frequency", "word_frequency_without_stopwords", "inverted_index")}
    write_word_frequency(word_frequency(spark, folder), out["word_frequency"], parts)
    write_word_frequency(word_frequency_without_stopwords(spark, folder), out["word_frequency_without_stopwords"], parts)
    write_inverted_index(inverted_index_lines(spark, folder), out["inverted_index"], parts)
    return out


def corpus_job_files(spark: SparkSession, folder: str, parts: int = 8) -> DataFrame:
    """``job, part, position, line`` of every line that ``write_corpus_files`` writes, read back from the files."""
    written = None
    for job, path in write_corpus_files(spark, folder, new_work_dir(spark, "corpus_files"), parts).items():
        lines = read_parts(spark, path).select(F.lit(job).alias("job"), "part", "position", "line")
        written = lines if written is None else written.union(lines)
    return written


def write_top_words(df: DataFrame, path: str) -> None:
    """A ranked ``word<TAB>count`` report."""
    write_report(df, path, ["word", "count"], ranking.by_count_desc("count", "word"))


def write_corpus_total(df: DataFrame, path: str) -> None:
    """The total as one text line."""
    write_total(df, path)

"""Movie and cast jobs over the headerless TSV tables ``movie_tsv`` and ``character_tsv``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import relational as rel
from wordloom.operators.separation import separation
from wordloom.sources.sinks import write_kv_text
from wordloom.sources.tables import read_table


def _movies(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return rel.movie_titles(read_table(spark, folder, "movie_tsv"), on_error)


def _cast(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return rel.cast_names(read_table(spark, folder, "character_tsv"), on_error)


def movie_titles(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``line_no, key, title`` of every valid movie line."""
    return _movies(spark, folder, on_error)


def movie_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, reason`` of movie lines that were set aside."""
    return rel.movie_rejects(read_table(spark, folder, "movie_tsv"))


def cast_names(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """``line_no, key, name`` of every valid cast line."""
    return _cast(spark, folder, on_error)


def cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, reason`` of cast lines that were set aside."""
    return rel.cast_rejects(read_table(spark, folder, "character_tsv"))


def movie_cast_join(spark: SparkSession, folder: str) -> DataFrame:
    """``key, titles, names`` for every key on either side."""
    return rel.join_collect(_movies(spark, folder), _cast(spark, folder))


def movie_cast_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``key, line``: the rendered join line of every key."""
    return rel.render_join(movie_cast_join(spark, folder))


def cast_size_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """``key, cast_rows, has_movie`` for every key of the join."""
    return rel.cast_size(_movies(spark, folder), _cast(spark, folder))


def movies_without_cast(spark: SparkSession, folder: str) -> DataFrame:
    """``key, titles`` of movies with no cast row."""
    return rel.parents_without_children(_movies(spark, folder), _cast(spark, folder))


def cast_without_movie(spark: SparkSession, folder: str) -> DataFrame:
    """``key, names`` of cast keys with no movie row."""
    return rel.children_without_parent(_movies(spark, folder), _cast(spark, folder))


def actor_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``name, movies, cast_rows`` per non-empty actor name."""
    return rel.actor_counts(_cast(spark, folder))


# Keys fetched when none are given: a large cast, a short one and a prefix
# that matches several keys when prefix matching is on.
DEFAULT_LOOKUP_KEYS = ("4730", "10656", "107")


def join_key_lookup(
    spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_LOOKUP_KEYS, prefix: bool = False
) -> DataFrame:
    """Joined rows whose decimal key equals (or starts with) one of ``keys``."""
    return rel.lookup_keys(_movies(spark, folder), _cast(spark, folder), keys, prefix)


def cast_list_diff(spark: SparkSession, folder: str) -> DataFrame:
    """``key, item, side, copies``: where the rendered line changes the cast list."""
    return rel.rendered_cast_diff(_movies(spark, folder), _cast(spark, folder))


def approx_distinct_actors(spark: SparkSession, folder: str) -> DataFrame:
    """``key, actors``: estimated distinct names per key, and overall (null key)."""
    return rel.distinct_actor_estimates(_cast(spark, folder))


def actor_separation(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """``name, steps``: shared casts that lead from one actor, by default the busiest, to every other."""
    return separation(_cast(spark, folder), start)


def write_movie_cast_lines(lines: DataFrame, path: str, parts: int | None = None) -> None:
    """``key<TAB>line`` text ordered by key numerically, replacing ``path``."""
    write_kv_text(lines, path, ["key", "line"], order_by=[F.col("key")], parts=parts)

"""Parent/child joins: movies and their cast, keyed by an integer.

The join gives one row per key with every parent value and every child
value.  Each side is grouped by key first, so the full outer join matches
one row against one row; both aggregations hash-partition on the key, and
the sort-merge join reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.setops import flatten, multiset_difference
from wordloom.sources.text import parse_keyed_tsv, rejected_rows, valid_rows

MOVIE_TITLE_FIELD, MOVIE_MIN_FIELDS, MOVIE_GENRES_FIELD = 2, 3, 8
CAST_NAME_FIELD, CAST_MIN_FIELDS = 8, 9


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def movie_titles(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``line_no, key, title`` of each valid movie metadata line."""
    parsed = parse_keyed_tsv(lines, MOVIE_TITLE_FIELD, MOVIE_MIN_FIELDS, "title")
    return valid_rows(parsed, "title", on_error)


def movie_genres(lines: DataFrame) -> DataFrame:
    """``key, genre``: the distinct genres of each movie key with valid lines.

    The genres field is a JSON object; its string values are the genres, as
    they are.  A field that isn't one, or has a key twice, gives none.
    """
    parsed = valid_rows(parse_keyed_tsv(lines, MOVIE_GENRES_FIELD, MOVIE_MIN_FIELDS, "genres"), "genres")
    # The parser stops after the object; as an array's only entry, nothing can follow it.
    whole = F.json_array_length(F.concat(F.lit("["), "genres", F.lit("]"))) == 1
    entries = F.map_values(F.try_variant_get(F.try_parse_json(F.when(whole, F.col("genres"))), "$", "map<string,variant>"))
    names = F.transform(F.filter(entries, lambda v: F.schema_of_variant(v) == "STRING"), lambda v: v.cast("string"))
    return parsed.select("key", F.explode(names).alias("genre")).distinct()


def movie_rejects(lines: DataFrame) -> DataFrame:
    """``line_no, reason`` of movie metadata lines that give no row."""
    return rejected_rows(parse_keyed_tsv(lines, MOVIE_TITLE_FIELD, MOVIE_MIN_FIELDS, "title"))


def cast_names(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``line_no, key, name`` of each valid cast line; names verbatim."""
    parsed = parse_keyed_tsv(lines, CAST_NAME_FIELD, CAST_MIN_FIELDS, "name")
    return valid_rows(parsed, "name", on_error)


def cast_rejects(lines: DataFrame) -> DataFrame:
    """``line_no, reason`` of cast lines that give no row."""
    return rejected_rows(parse_keyed_tsv(lines, CAST_NAME_FIELD, CAST_MIN_FIELDS, "name"))


def collect_by_key(df: DataFrame, value: str, name: str) -> DataFrame:
    """``key, name``: every ``value`` of a key, duplicates kept, sorted binary."""
    return df.groupBy("key").agg(F.sort_array(F.collect_list(value)).alias(name))


def join_collect(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """``key, titles, names``: full outer join of grouped parents and children.

    A key with no movie gets an empty ``titles`` array, one with no cast an
    empty ``names`` array.
    """
    titles = collect_by_key(movies, "title", "titles")
    names = collect_by_key(cast, "name", "names")
    return titles.join(names, "key", "full_outer").select(
        "key",
        F.coalesce("titles", _empty_strings()).alias("titles"),
        F.coalesce("names", _empty_strings()).alias("names"),
    )


def rendered_line(titles: Column | str = "titles", names: Column | str = "names") -> Column:
    """Titles concatenated without separator, then ``,`` plus each name."""
    t = F.col(titles) if isinstance(titles, str) else titles
    n = F.col(names) if isinstance(names, str) else names
    return F.concat(F.array_join(t, ""), F.array_join(F.transform(n, lambda x: F.concat(F.lit(","), x)), ""))


def render_join(joined: DataFrame) -> DataFrame:
    """``key, line``: the text form of each joined row."""
    return joined.select("key", rendered_line().alias("line"))


def cast_size(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """``key, cast_rows, has_movie`` for every key of the join."""
    sizes = cast.groupBy("key").agg(F.count(F.lit(1)).alias("cast_rows"))
    present = movies.groupBy("key").agg(F.lit(True).alias("has_movie"))
    return present.join(sizes, "key", "full_outer").select(
        "key",
        F.coalesce("cast_rows", F.lit(0)).cast("bigint").alias("cast_rows"),
        F.coalesce("has_movie", F.lit(False)).alias("has_movie"),
    )


def parents_without_children(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """``key, titles`` of keys with a movie row and no cast row.

    The anti-join runs on raw rows before grouping, so keys that do have
    cast (including any very large one) are never collected.
    """
    return collect_by_key(movies.join(cast.select("key"), "key", "left_anti"), "title", "titles")


def children_without_parent(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """``key, names`` of keys with cast rows and no movie row.

    As above, unmatched rows are found first and only they are grouped.
    """
    return collect_by_key(cast.join(movies.select("key"), "key", "left_anti"), "name", "names")


def actor_counts(cast: DataFrame) -> DataFrame:
    """``name, movies, cast_rows`` per non-empty actor name, compared verbatim.

    Counting per ``(name, key)`` first gives both numbers from one shuffle:
    the rows per pair sum to ``cast_rows`` and the pairs per name are the
    distinct movies.
    """
    pairs = cast.where(F.col("name") != "").groupBy("name", "key").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("n").cast("bigint").alias("cast_rows")
    )


def key_matches(keys: Sequence[str], prefix: bool = False) -> Column:
    """Predicate on ``key``: its decimal form equals (or starts with) a given string."""
    wanted = sorted(set(keys))
    text = F.col("key").cast("string")
    if not wanted:
        return F.lit(False)
    if not prefix:
        return text.isin(wanted)
    test = None
    for k in wanted:
        cond = text.startswith(k)
        test = cond if test is None else (test | cond)
    return test


def lookup_keys(movies: DataFrame, cast: DataFrame, keys: Sequence[str], prefix: bool = False) -> DataFrame:
    """Joined rows whose key matches ``keys``; the predicate is applied to both
    inputs before grouping, so only matching rows are shuffled."""
    cond = key_matches(keys, prefix)
    return join_collect(movies.where(cond), cast.where(cond))


def keys_with_commas(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """Distinct keys with a comma in some title or name: the only keys whose
    rendered line can disagree with their cast list."""
    hit_movies = movies.where(F.col("title").contains(",")).select("key")
    hit_cast = cast.where(F.col("name").contains(",")).select("key")
    return hit_movies.unionByName(hit_cast).distinct()


def rendered_cast_diff(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """``rendered_name_diff`` of the join, grouping only keys that can differ.

    The keys with a comma are found from the raw rows and both sides are
    semi-joined to them before their lists are collected, so the bulk of the
    cast, and any hot key without commas, is never grouped.
    """
    keys = keys_with_commas(movies, cast)
    return rendered_name_diff(
        join_collect(movies.join(keys, "key", "left_semi"), cast.join(keys, "key", "left_semi"))
    )


def rendered_name_diff(joined: DataFrame) -> DataFrame:
    """``key, item, side, copies``: where the rendered line loses the cast list.

    Splitting a rendered line at commas recovers the names only if no title
    or name holds a comma, so only such rows are examined; all others have
    equal multisets by construction.  For the examined rows the joined names
    and the recovered pieces are compared as multisets per key.
    """
    has_comma = F.exists("titles", lambda t: t.contains(",")) | F.exists("names", lambda n: n.contains(","))
    suspect = joined.where(has_comma).select("key", "names", rendered_line().alias("line"))
    pieces = F.split("line", ",", -1)
    recovered = suspect.select("key", F.slice(pieces, 2, F.size(pieces)).alias("pieces"))
    return multiset_difference(
        flatten(suspect, ["key"], "names"),
        flatten(recovered, ["key"], "pieces"),
        ["key", "item"],
        sides=("joined", "rendered"),
    )


def distinct_actor_estimates(cast: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``key, actors``: distinct non-empty names per key, plus a row with a null
    key for the whole table.

    A movie's cast is small, so it is counted exactly; a sketch for each
    movie would be larger than the cast.  Only the overall number is a
    HyperLogLog++ estimate with relative deviation ``rsd``.
    """
    named = cast.where(F.col("name") != "").select("key", "name")
    per_key = named.distinct().groupBy("key").agg(F.count(F.lit(1)).cast("double").alias("actors"))
    no_key = F.lit(None).cast(cast.schema["key"].dataType).alias("key")
    overall = named.groupBy(no_key).agg(F.approx_count_distinct("name", rsd).cast("double").alias("actors"))
    return per_key.unionByName(overall)

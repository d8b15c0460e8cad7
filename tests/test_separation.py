"""Steps between actors: hand-worked chains, and a plain search over the smallest tables."""

from __future__ import annotations

from collections import defaultdict

from wordloom.operators.relational import cast_names
from wordloom.operators.separation import separation
from wordloom.plans import movies
from wordloom.sources.tables import read_table


def _steps(df):
    rows = df.collect()
    assert len({r.name for r in rows}) == len(rows)
    return {r.name: r.steps for r in rows}


def _searched(pairs, start):
    names_of, keys_of = defaultdict(set), defaultdict(set)
    for name, key in pairs:
        names_of[key].add(name)
        keys_of[name].add(key)
    steps = dict.fromkeys(keys_of)
    front, at = {start} & keys_of.keys(), 0
    while front:
        steps.update(dict.fromkeys(front, at))
        front = {n for name in front for key in keys_of[name] for n in names_of[key] if steps[n] is None}
        at += 1
    return steps


def test_a_long_chain_and_names_apart(spark):
    chain = [(f"n{i + j}", i) for i in range(12) for j in (0, 1)]
    rows = [*chain, *chain[:5], ("n3", 100), (" n3", 200), ("N3", 200), ("", 5), ("", 200), (None, 5), ("alone", None), ("solo", 300)]
    cast = spark.createDataFrame(rows, "name string, key long")
    expected = {f"n{i}": i for i in range(13)} | {" n3": None, "N3": None, "solo": None}
    assert _steps(separation(cast, "n0")) == expected
    # n3 has three keys, more than any other name.
    assert _steps(separation(cast)) == {n: None if s is None else abs(s - 3) for n, s in expected.items()}
    assert set(_steps(separation(cast, "nobody")).values()) == {None}
    assert _steps(separation(cast.where("key < 0"))) == {}


def test_same_as_a_plain_search(spark, small):
    pairs = {(r.name, r.key) for r in cast_names(read_table(spark, small, "character_tsv")).collect() if r.name}
    keys_of = defaultdict(set)
    for name, key in pairs:
        keys_of[name].add(key)
    start = min(keys_of, key=lambda name: (-len(keys_of[name]), name.encode()))
    assert _steps(movies.actor_separation(spark, small)) == _searched(pairs, start)


def test_no_join_pairs_up_a_cast(spark):
    """A cast of 3,000 gives each round 3,000 rows, so it ends in seconds."""
    cast = spark.range(3000).selectExpr("cast(id as string) name", "7L key")
    steps = list(_steps(separation(cast, "0")).values())
    assert steps.count(1) == 2999 and steps.count(0) == 1

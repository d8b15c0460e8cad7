"""Merkle manifests against plain Python, in trees of two and of five."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from wordloom.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, changed: bool = False) -> str:
    values = [row[0], row[1], row[2], row[3] + 1 if changed and row[3] is not None else row[3], row[4]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each leaf what stands before and after its digest on each level."""
    level, at, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + arity] for i in range(0, len(level), arity)]
        for path, i in zip(steps, at):
            run, slot = runs[i // arity], i % arity
            path.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        level, at = [digest(*run) for run in runs], [i // arity for i in at]
    return (level[0] if level else ""), steps


def expected(rows, arity: int, is_changed=lambda doc_id: False):
    """doc_id, leaf, subroot, root, digest of the proof and folded root of each row."""
    key = lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    groups = [
        sorted((r for r in rows if r[2] == lang), key=key)
        for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    ]
    trees = [tree([leaf_of(r) for r in group], arity) for group in groups]
    root, above = tree([top for top, _ in trees], arity)
    out = []
    for group, (subroot, steps), upper in zip(groups, trees, above):
        for row, path in zip(group, steps):
            folded = leaf_of(row, is_changed(row[0]))
            for before, after in path + upper:
                folded = digest(before, folded, after)
            proof = digest(*(a + b for a, b in path + upper))
            out.append((row[0], leaf_of(row), subroot, root, proof, folded))
    return sorted(out, key=str)


def made_up_rows(n: int):
    rows = [(i, f"s{i % 3}", ("en", "en", "dé", None)[i % 4], i if i % 5 else None, f"text {i}") for i in range(n)]
    # Repeated rows, rows without id or text, and a group of one.
    return [*rows, *rows[:3], (None, None, "en", None, None), (None, None, "en", None, ""), (7, "s", "zz", 1, "é" * 5000)]


@pytest.mark.parametrize(("arity", "n"), [(2, 37), (5, 61), (2, 130)])
def test_manifest_equals_plain_python(spark, arity, n):
    rows = made_up_rows(n)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("digest", "index", "proof", "position")})
    leaf = merkle.record_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    manifest = merkle.build_manifest(docs, F.col("lang"), [F.col("doc_id")], leaf, arity)
    got = manifest.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle.as_hex(F.col("proof")), 256),
        merkle.folded_root(F.col("leaf"), F.col("proof"), F.col("place"), arity),
    )
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, arity)
    assert {r.row.digest + r.row.position for r in manifest.collect()} == {"ownown"}


def test_changed_documents_do_not_verify(spark, scratch):
    import zlib

    rows = made_up_rows(60)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = queries.verified_documents(spark, scratch).collect()
    is_changed = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
    assert sorted((tuple(r)[:6] for r in got), key=str) == expected(rows, 2, is_changed)
    changed = {r[0] for r in rows if is_changed(r[0]) and r[3] is not None}
    assert changed and {r.doc_id for r in got if not r.verified} == changed


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    build = lambda df: merkle.build_manifest(df, F.col("lang"), [F.col("doc_id")], merkle.record_digest([F.col("doc_id")])).collect()
    assert build(one.where("doc_id = 2")) == []
    (row,) = build(one)
    assert row.leaf == row.subroot == row.root == digest("1:1") and row.proof == b""


@pytest.mark.parametrize("arity", [2, 3])
def test_trees_of_many_blocks(spark, monkeypatch, arity):
    monkeypatch.setattr(merkle, "BLOCK", 4)
    rows = made_up_rows(75)
    leaf = merkle.record_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), F.col("lang"), [F.col("doc_id")], leaf, arity)
    folded = merkle.folded_root(F.col("leaf"), F.col("proof"), F.col("place"), arity)
    got = manifest.select("row.doc_id", "leaf", "subroot", "root", F.sha2(merkle.as_hex(F.col("proof")), 256), folded)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, arity)


def test_deep_trees_take_few_jobs(spark):
    """Each job leaves plans and generated code in the driver's memory, so a level mustn't need jobs of its own."""

    def jobs(n: int) -> int:
        context = spark.sparkContext
        context.setJobGroup(f"manifest of {n}", "")
        try:
            rows = spark.range(n).select("id", F.lit("a").alias("lang"))
            merkle.build_manifest(rows, F.col("lang"), [F.col("id")], merkle.record_digest([F.col("id")])).collect()
            return len(context.statusTracker().getJobIdsForGroup(f"manifest of {n}"))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(1000) <= jobs(4) + 2

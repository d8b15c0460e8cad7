"""Link documents whose SimHash fingerprints differ in few bits.

Equal fingerprints are one node from the start, so a group of copies costs
one row, however large.  Fingerprints at most ``distance`` bits apart agree
on at least two of ``distance + 2`` blocks of bits; they are dealt out by
each pair of blocks and meet in at least one partition.  There they are
sorted by Gray rank, which puts similar ones side by side; groups of
neighbours share a pattern on the bits where they agree, and a fingerprint
that differs from the pattern in too many bits skips the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import as_batch, whole_runs
from wordloom.llm.columns import free_prefix
from wordloom.llm.components import connect
from wordloom.session import checkpoint_root, ship_package

BITS = 64
SEED = 42

#: Fingerprints in a group, and groups in an upper group.
FAN_OUT = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is 1 if it is 1 in over half of the XXH64 hashes of the text's shingles; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: n - 1]])
    stops = ends[-n:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 15):
        part = hashes[at : at + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _shared(patterns: np.ndarray, masks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``size`` nodes, the bits on which all agree, and a pattern that has them."""
    at = np.arange(0, len(patterns), size)
    first = np.repeat(patterns[at], np.diff(np.append(at, len(patterns))))
    return patterns[at], np.bitwise_and.reduceat(masks & ~(patterns ^ first), at)


def near_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``codes`` (distinct, by Gray rank) at most ``distance`` bits apart, each pair once.

    Two levels of groups are searched from the top.  A group's mask holds its
    parent's, so on the way down only the bits that it adds are counted.
    """
    every = np.full(len(codes), np.uint64(2**64 - 1))
    low, low_mask = _shared(codes, every, FAN_OUT)
    high, high_mask = _shared(low, low_mask, FAN_OUT)
    found_left, found_right = [], []

    def children(of: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """Which row of ``of`` each child belongs to, and the child's number."""
        begin = of * FAN_OUT
        n = np.minimum(begin + FAN_OUT, total) - begin
        row = np.repeat(np.arange(len(of)), n)
        return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begin[row]

    # As many at a time as keep the first comparison within some MB.
    step = max(1, (1 << 20) // len(high))
    for begin in range(0, len(codes), step):
        asked = np.arange(begin, min(begin + step, len(codes)))
        differ = np.bitwise_count((codes[asked, None] ^ high[None, :]) & high_mask[None, :])
        q, node = np.nonzero(differ <= distance)
        so_far, q = differ[q, node], asked[q]
        row, child = children(node, len(low))
        added = low_mask[child] & ~high_mask[node[row]]
        so_far = so_far[row] + np.bitwise_count((codes[q[row]] ^ low[child]) & added)
        q, node = q[row][so_far <= distance], child[so_far <= distance]
        for part in range(0, len(q), 1 << 17):
            row, other = children(node[part : part + (1 << 17)], len(codes))
            one = q[part : part + (1 << 17)][row]
            near = (one < other) & (np.bitwise_count(codes[one] ^ codes[other]) <= distance)
            found_left.append(one[near])
            found_right.append(other[near])
    if not found_left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_left), np.concatenate(found_right)


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` reaches over the links."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _linker(distance: int):
    """Turns a partition of (key, code), sorted by key, into links that connect the near codes of each key."""

    def stars(keys: np.ndarray, codes: np.ndarray) -> tuple[list, list]:
        cut = np.flatnonzero(np.diff(keys)) + 1
        begins, ends = np.append(0, cut), np.append(cut, len(keys))
        left, right = [], []
        for a, b in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist()):
            run = codes[a:b]
            run = run[np.argsort(gray_rank(run))]
            root = _roots(len(run), *near_links(run, distance))
            moved = root != np.arange(len(run))
            left.append(run[root[moved]])
            right.append(run[moved])
        return left, right

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "key"):
            left, right = stars(rows["key"], rows["code"].view(np.uint64))
            if left:
                yield as_batch(a=np.concatenate(left).view(np.int64), b=np.concatenate(right).view(np.int64))

    return link


def near_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values at most ``distance`` bits apart, not each pair of them."""
    blocks = distance + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])
    dealt = codes.select("code", F.explode(keys).alias("key")).repartition("key").sortWithinPartitions("key")
    return dealt.select("key", "code").mapInArrow(_linker(distance), "a bigint, b bigint").distinct()


def _coded(docs: DataFrame, shingle: int, *more: Column) -> DataFrame:
    """doc_id, the fingerprint ``code`` and ``more`` of each row, computed once."""
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", code("text").alias("code"), *more).checkpoint()


def _rooted(groups: DataFrame, distance: int) -> DataFrame:
    """``groups``, one row per code, with the ``root`` that all codes linked to one another share."""
    linked = connect(near_fingerprints(groups, distance)).select(F.col("node").alias("code"), "root")
    return groups.join(linked, "code", "left").select(*groups.columns, F.coalesce("root", "code").alias("root"))


def link_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links lead to, the
    document's own included (null if all of them are null).  A text without
    words, null ones included, has the fingerprint 0 and is linked like any
    other.  Repeated rows are linked and stay.
    """
    coded = _coded(docs, shingle)
    rooted = _rooted(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), distance)
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.join(firsts, "root").select("code", "component_id")
    return coded.join(labelled, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document of each group of linked ones, that of the smallest doc_id.

    Of repeated rows one stays; without any doc_id in a group, one row stays.
    Rows in different groups all stay, also under the same doc_id or none.
    """
    text_key = F.xxhash64("text")
    # The smallest doc_id comes first, a null one last; equal ones are told apart by their text.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    rooted = _rooted(_coded(docs, shingle, text_key.alias("text_key")).groupBy("code").agg(first), distance)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_first"), F.col("first.text_key").alias("_first_key")
    )
    key = f"{free_prefix(docs)}text_key"
    keyed = docs.withColumn(key, text_key)
    same = keyed["doc_id"].eqNullSafe(firsts["_first"]) & (keyed[key] == firsts["_first_key"])
    return keyed.join(firsts, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)

"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

The rows of each group are the leaves of a tree, in order; runs of ``arity``
neighbours become the digest of their digests until one, the subroot, is
left.  The subroots are the leaves of a last tree, whose top is the root.

Trees are built in rounds.  Each row of a round is a block: neighbouring
nodes that fill a subtree of up to BLOCK nodes, with the proofs inside it and
the digest on top, which is a node of the next round.  On the way back down,
each block gets the proof that its top has in the round above and appends it
to those of its nodes.  So few rounds reach the root of a tree of any size,
and neither way gathers a group in one place: it may hold any share of the
rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.numbering import number_rows
from wordloom.session import new_work_dir

#: Bytes of a digest.
DIGEST = 32

#: Nodes that one row holds at most while the levels above them are made.
BLOCK = 1024


def record_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 digest, as lowercase hex, of a row's values in the given order.

    A value counts as the number of its bytes, ``:`` and itself as text, a
    null one as ``-``, so moving text from one column to the next changes it.
    """
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def as_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joint(digests: Column) -> Column:
    """The digest of digests that stand one after another, taken as hex text."""
    return F.unhex(F.sha2(as_hex(digests), 256))


def _share(number: Column, arity: int) -> Column:
    """``number`` divided by ``arity``, rounded down."""
    return ((number - number % arity) / arity).cast("long")


def _depth(size: Column, arity: int) -> Column:
    """How many levels stand above the leaves of a tree of ``size`` leaves."""
    powers = [arity**k for k in range(63) if arity**k < 1 << 63]
    return F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < size))


def _levels_at_once(arity: int) -> int:
    """The levels that a block has above its nodes."""
    levels = 1
    while arity ** (levels + 1) <= BLOCK:
        levels += 1
    return levels


def _subtree(digests: Column, depth: Column, arity: int) -> Column:
    """The ``proofs`` of a block's nodes and the digest on its ``top``, all as hex, ``depth`` levels above them."""

    def grown(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(below), F.lit(arity))
        return F.concat(levels, F.array(F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(below, at, arity), ""), 256))))

    def proof(levels: Column, index: Column) -> Column:
        def more(so_far: Column, level: Column) -> Column:
            slot = so_far["index"] % arity
            first = so_far["index"] - slot + 1
            left, right = F.slice(level, first, slot), F.slice(level, first + slot + 1, arity - 1 - slot)
            return F.struct(
                _share(so_far["index"], arity).cast("int").alias("index"),
                F.concat(so_far["proof"], F.array_join(left, ""), F.array_join(right, "")).alias("proof"),
            )

        start = F.struct(index.alias("index"), F.lit("").alias("proof"))
        return F.aggregate(F.slice(levels, 1, F.size(levels) - 1), start, more, lambda end: end["proof"])

    steps = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    # The levels are an element of an array, so they are made once for a block and not for each node.
    made = F.transform(
        F.array(F.aggregate(steps, F.array(digests), grown)),
        lambda levels: F.struct(
            F.transform(F.element_at(levels, 1), lambda _, index: proof(levels, index)).alias("proofs"),
            F.element_at(F.element_at(levels, -1), 1).alias("top"),
        ),
    )
    return F.element_at(made, 1)


def _grow(leaves: DataFrame, arity: int, folder: str) -> list[DataFrame]:
    """All rounds of blocks (base, size, block, made) of the trees over ``leaves`` (base, size, index, digest as hex).

    ``base`` names a tree and ``size`` is its number of nodes in that round.
    Each round is written below ``folder``.
    """
    spark, levels = leaves.sparkSession, _levels_at_once(arity)
    width = arity**levels
    rounds: list[DataFrame] = []
    nodes = leaves
    while True:
        path = f"{folder}/round_{len(rounds)}"
        blocks = nodes.groupBy("base", "size", _share(F.col("index"), width).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("index", "digest"))).alias("nodes")
        )
        depth = F.least(F.lit(levels), _depth(F.col("size"), arity))
        blocks.select("base", "size", "block", _subtree(F.col("nodes.digest"), depth, arity).alias("made")).write.parquet(path)
        rounds.append(spark.read.parquet(path))
        unfinished = rounds[-1].where(F.col("size") > width)
        if unfinished.isEmpty():
            return rounds
        size = _share(F.col("size") + (width - 1), width)
        nodes = unfinished.select("base", size.alias("size"), F.col("block").alias("index"), F.col("made.top").alias("digest"))


def _tops(rounds: list[DataFrame], arity: int) -> DataFrame:
    """The last node of every tree (base, digest)."""
    width = arity ** _levels_at_once(arity)
    return reduce(DataFrame.union, [r.where(F.col("size") <= width).select("base", F.col("made.top").alias("digest")) for r in rounds])


def _descend(rounds: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Each leaf (base, index) with its ``proof`` as hex, lowest level first, up to the top of its tree.

    Each also gets what ``tops`` has for its tree besides ``base``.
    """
    width = arity ** _levels_at_once(arity)
    given = [c for c in tops.columns if c != "base"]
    above = None
    for k in reversed(range(len(rounds))):
        blocks = rounds[k].select("base", "block", "made.proofs")
        if above is None:
            blocks = blocks.withColumn("above", F.lit(""))
        else:
            above = above.select("base", F.col("index").alias("block"), F.col("proof").alias("above"))
            # Trees that end in this round have nothing above.
            blocks = blocks.join(above, ["base", "block"], "left").withColumn("above", F.coalesce("above", F.lit("")))
        kept = [] if k else given
        if not k:
            # Joined by tree without the proofs, which would bring all of a large tree's to one place.
            blocks = blocks.join(rounds[k].select("base", "block").join(tops, "base"), ["base", "block"])
        each = blocks.select("base", "block", "above", *kept, F.posexplode("proofs").alias("slot", "proof"))
        above = each.select("base", (F.col("block") * width + F.col("slot")).alias("index"), F.concat("proof", "above").alias("proof"), *kept)
    return above


def build_manifest(rows: DataFrame, group: Column, order: Sequence[Column], leaf: Column, arity: int = 2) -> DataFrame:
    """One row for each of ``rows``: row, leaf, subroot, root, proof, place.

    ``row`` is a struct of all given columns, so none can clash.  ``leaf`` is
    the row's digest as hex (see ``record_digest``); rows of a group stand by
    ``order`` and then by leaf, null first.  Groups stand in ascending order,
    the null one first.  ``proof`` holds the digests that lead from the leaf
    through the subroot to the root, 32 bytes each, lowest level first and
    from left to right; ``place`` tells ``folded_root`` where they go.  Equal
    rows are separate leaves.  No rows give no manifest.
    """
    folder = new_work_dir(rows.sparkSession, "merkle")
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        group.alias("group"),
        F.struct(*[o.alias(f"by_{i}") for i, o in enumerate(order)]).alias("order"),
        F.unhex(leaf).alias("digest"),
    )
    numbered = number_rows(placed, [F.col(c).asc_nulls_first() for c in ("group", "order", "digest")]).drop("order")
    trees = numbered.groupBy(F.col("group").alias("tree")).agg(F.min("position").alias("base"), F.count(F.lit(1)).alias("size"))
    leaves = numbered.join(trees, F.col("group").eqNullSafe(F.col("tree"))).select(
        "row", "base", "size", (F.col("position") - F.col("base")).alias("index"), "digest"
    )
    digests = leaves.select("base", "size", "index", as_hex(F.col("digest")).alias("digest"))
    rounds = _grow(digests, arity, f"{folder}/groups")

    # The subroots are the leaves of one more tree.
    subroots = number_rows(_tops(rounds, arity), [F.col("base")]).select(
        F.col("base").alias("tree"), (F.col("position") - 1).alias("index"), F.col("digest").alias("subroot")
    )
    n = F.lit(subroots.count()).cast("long")
    one = F.lit(0).cast("long").alias("base")
    top_rounds = _grow(subroots.select(one, n.alias("size"), "index", F.col("subroot").alias("digest")), arity, f"{folder}/subroots")
    root = _tops(top_rounds, arity).withColumnRenamed("digest", "root")
    place = lambda size: F.struct("index", size.alias("size"), _depth(size, arity).alias("depth"))
    tops = _descend(top_rounds, root, arity).join(subroots, "index").select(
        F.col("tree").alias("base"), "subroot", "root", F.col("proof").alias("end"), place(n).alias("above_place")
    )
    proven = _descend(rounds, tops, arity)
    return leaves.join(proven, ["base", "index"]).select(
        "row",
        as_hex(F.col("digest")).alias("leaf"),
        "subroot",
        "root",
        F.unhex(F.concat("proof", "end")).alias("proof"),
        F.struct(place(F.col("size")).alias("within"), F.col("above_place").alias("above")).alias("place"),
    )


def _climb(start: Column, proof: Column, place: Column, arity: int) -> Column:
    """The digest and the bytes of ``proof`` used (done) at the top of a tree, from those at ``place``."""
    state = F.struct(
        start["digest"].alias("digest"), start["done"].alias("done"), place["index"].alias("index"), place["size"].alias("size")
    )

    def step(at: Column, _: Column) -> Column:
        slot = at["index"] % arity
        others = F.least(F.lit(arity), at["size"] - at["index"] + slot) - 1
        left = F.substr(proof, (at["done"] + 1).cast("int"), (slot * DIGEST).cast("int"))
        right = F.substr(proof, (at["done"] + 1 + slot * DIGEST).cast("int"), ((others - slot) * DIGEST).cast("int"))
        return F.struct(
            _joint(F.concat(left, at["digest"], right)).alias("digest"),
            (at["done"] + others * DIGEST).alias("done"),
            _share(at["index"], arity).alias("index"),
            _share(at["size"] + (arity - 1), arity).alias("size"),
        )

    levels = F.when(place["depth"] > 0, F.sequence(F.lit(1), place["depth"])).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, state, step)


def folded_root(leaf: Column, proof: Column, place: Column, arity: int = 2) -> Column:
    """The root, as hex, that ``leaf`` (hex) leads to by a row's ``proof`` and ``place``.

    It equals the manifest's root only if the leaf is the one that was proven.
    """
    start = F.struct(F.unhex(leaf).alias("digest"), F.lit(0).cast("long").alias("done"))
    return as_hex(_climb(_climb(start, proof, place["within"], arity), proof, place["above"], arity)["digest"])

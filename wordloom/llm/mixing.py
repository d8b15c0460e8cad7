"""Repeat documents at random so that sources reach target weights.

A document of source s is to appear on average r(s) times, r(s) being the
text wanted from the source over the text it has.  Its number of copies is
the Poisson quantile, with mean r(s), of a uniform number hashed from the
document and a seed: no random state, so a task that runs again after an
executor is lost makes the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import free_prefix

#: A higher mean is dealt over several draws; the sum of Poisson numbers is again one.
MEAN_PER_DRAW = 16.0

#: Copies that one draw can make; more have a probability below 1e-40.
DRAW_COPIES = 100

#: Up to so many sources the table of rates, under 1 kB a source, is broadcast; beyond, Spark plans the join by itself.
MOST_BROADCAST_SOURCES = 10_000


def _uniform(*of: Column) -> Column:
    """A number strictly between 0 and 1, hashed from ``of``."""
    return (F.shiftrightunsigned(F.xxhash64(*of), 12).cast("double") + 0.5) / float(1 << 52)


def _poisson_table(mean: Column) -> Column:
    """P(X <= k) for k from 0 to DRAW_COPIES - 1 of a Poisson variable with ``mean``."""
    steps = F.sequence(F.lit(1), F.lit(DRAW_COPIES - 1))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    return F.aggregate(
        steps,
        start,
        lambda seen, k: F.struct(
            (seen["p"] * mean / k).alias("p"),
            F.concat(seen["upto"], F.array(F.element_at(seen["upto"], -1) + seen["p"] * mean / k)).alias("upto"),
        ),
    )["upto"]


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total_chars: float | None = None) -> DataFrame:
    """One row per source: source, rate, draws and the Poisson table of one draw.

    ``weights`` are the wanted shares of text by source, in any unit; a source
    that they don't name gets none.  None: the same share for every source, a
    null one included.  ``total_chars`` is the amount of text wanted (None:
    as much as the weighted sources have).
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("chars"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        wanted = [(name, float(weight)) for name, weight in weights.items()]
        shares = docs.sparkSession.createDataFrame(wanted, "name string, weight double")
        weighted = sizes.join(shares, F.col("source").eqNullSafe(F.col("name")))
    weighted = weighted.where("chars > 0 and weight > 0").select("source", "chars", "weight")
    totals = weighted.agg(F.sum("weight").alias("weight"), F.sum("chars").alias("chars"), F.count("*").alias("n")).first()
    wanted_chars = totals["chars"] if total_chars is None else total_chars
    rate = F.col("weight") / (totals["weight"] or 1.0) * (wanted_chars or 0.0) / F.col("chars")
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_PER_DRAW)).cast("long")
    rates = (
        weighted.select("source", rate.alias("rate"))
        .withColumn("draws", draws)
        .withColumn("upto", _poisson_table(F.col("rate") / F.col("draws")))
    )
    return F.broadcast(rates) if totals["n"] <= MOST_BROADCAST_SOURCES else rates


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, total_chars: float | None = None, seed: int = 0
) -> DataFrame:
    """``docs`` with each row repeated at its source's rate, in a random order over the whole result.

    ``copy_no`` tells the copies of a row apart.  Equal rows are drawn alike.
    A source without text, or without a weight, gives no rows; a null or
    empty text of another source is repeated like the rest.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy_no"]
    free = free_prefix(docs)
    rates = repetition_rates(docs, weights, total_chars).select(
        F.col("source").alias(f"{free}source"), F.col("draws").alias(f"{free}draws"), F.col("upto").alias(f"{free}upto")
    )
    drawn = docs.join(rates, docs["source"].eqNullSafe(rates[f"{free}source"])).select(
        *columns,
        f"{free}upto",
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias(f"{free}key"),
        F.explode(F.sequence(F.lit(1).cast("long"), f"{free}draws")).alias(f"{free}draw"),
    )
    uniform = _uniform(F.col(f"{free}key"), F.col(f"{free}draw"))
    quantile = F.size(F.filter(f"{free}upto", lambda p: p <= uniform)).alias(f"{free}n")
    first = (F.col(f"{free}draw") - 1) * DRAW_COPIES
    copies = drawn.select("*", quantile).where(F.col(f"{free}n") > 0).select(
        *columns, f"{free}key", F.explode(F.sequence(first, first + F.col(f"{free}n") - 1)).alias("copy_no")
    )
    # Partition and place within it both come from hashes, so any order is equally likely.
    place = F.xxhash64(F.lit(seed), f"{free}key", "copy_no").alias(f"{free}place")
    return (
        copies.select("*", place)
        .repartition(f"{free}place")
        .sortWithinPartitions(F.xxhash64(f"{free}place"), f"{free}place")
        .drop(f"{free}key", f"{free}place")
    )

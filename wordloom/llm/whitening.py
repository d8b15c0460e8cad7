"""Whiten embeddings: turn them to their main directions, each with variance one.

The mean and the covariance come from all distinct vectors, so copies of a
vector have no say in them.  Each task adds up the products of its own
centred vectors; only these sums, whose size depends on the number of
dimensions alone, are brought together.  The leading directions are worked
out once from the covariance and sent to all tasks, which project every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.eigen import leading_pairs
from wordloom.session import new_work_dir, ship_package

#: A direction with less than this part of the whole variance has none but rounding errors.
LEAST_SHARE = 1e-13


def usable(vector: Column) -> Column:
    """True for a vector whose entries are all there and finite; a null one isn't usable."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, lambda c: finite(c.cast("double"))), F.lit(False))


def on_grid(vector: Column, steps: int) -> Column:
    """Each entry as the number of whole ``steps``-ths in it, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of equal length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of rows of ``x``, an array<long>, and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += batch.num_rows
            total += _rows(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width)), pa.array(np.append(n, total))], ["dimension", "total"])

    added = vectors.select("x").mapInArrow(run, "dimension bigint, total bigint").groupBy("dimension").agg(F.sum("total").alias("total"))
    found = {r["dimension"]: r["total"] for r in added.collect()}
    return found.get(-1, 0), [found.get(i, 0) for i in range(width)]


class Projection(NamedTuple):
    """``mean`` is taken off a vector before it is multiplied by ``directions``, one a column."""

    mean: np.ndarray
    directions: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.directions


def _covariance(vectors: DataFrame, width: int, n: int, project: Projection) -> np.ndarray:
    """The mean product of every two dimensions of the projected vectors ``x``, whose mean is zero."""
    size = project.directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = project(_rows(batch.column(0), width).astype(np.float64))
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], ["dimension", "products"])

    def add(part: pa.Table) -> pa.Table:
        total = _rows(part.column("products").combine_chunks(), size).sum(axis=0)
        return pa.table({"dimension": part.column("dimension").slice(0, 1), "products": pa.array([total])})

    # A group has one row from each task.
    schema = "dimension bigint, products array<double>"
    added = vectors.select("x").mapInArrow(products, schema).groupBy("dimension").applyInArrow(add, schema)
    out = np.zeros((size, size))
    for row in added.toLocalIterator():
        out[row["dimension"]] = row["products"]
    return out / max(1, n)


def whiten(rows: DataFrame, vector: Column, components: int = 4, steps: int = 256) -> DataFrame:
    """One row for each usable vector and component: row, component, n, deviation, whitened, explained, identity_error.

    ``row`` is a struct of all given columns, so none can clash.  Vectors are
    taken on a grid of ``steps`` to one (see ``on_grid``), which makes equal
    ones, their number ``n`` and their sums exact.  ``deviation`` is the
    squared distance from the mean times n squared, null beyond 64 bits.
    ``whitened`` is the vector's part in the direction of the component, over
    that direction's standard deviation, and ``explained`` the direction's
    share of the variance.  ``identity_error`` tells how far the whitened
    vectors' covariance, measured over all distinct ones, is from the
    identity matrix.

    Null vectors and those with null or infinite entries give no rows, nor do
    vectors of another length than most have (of equally frequent lengths the
    greater counts).  A direction without variance, as in a single vector,
    has null for ``whitened``.  Vectors with fewer dimensions than
    ``components`` have one component a dimension.
    """
    spark = rows.sparkSession
    ship_package(spark)
    given = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), vector.alias("vector"))
    taken = given.where(usable(F.col("vector"))).select("row", on_grid(F.col("vector"), steps).alias("x"))
    usual = taken.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    taken = taken.where(F.size("x") == width)

    folder = new_work_dir(spark, "whitening")
    taken.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n, sums = _sums(distinct, width)
    mean = np.array(sums, np.float64) / max(1, n)
    covariance = _covariance(distinct, width, n, Projection(mean, np.eye(width)))
    values, directions = leading_pairs(covariance, min(components, width))
    variance = float(np.trace(covariance))
    varied = values > LEAST_SHARE * variance
    project = Projection(mean, directions[varied].T / np.sqrt(values[varied]))
    found = _covariance(distinct, width, n, project)
    error = float(np.abs(found - np.eye(len(found))).max(initial=0))

    @F.arrow_udf("array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        out = np.full((len(vectors), len(varied)), np.nan)
        out[:, varied] = project(_rows(vectors, width).astype(np.float64))
        return pa.array(list(out), pa.list_(pa.float64()))

    off = F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.lit([float(v / variance) if variance else 0.0 for v in values]).cast("array<double>")
    each = taken.select("row", deviation.alias("deviation"), F.posexplode(projected("x")).alias("number", "whitened"))
    return each.select(
        "row",
        (F.col("number") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
        F.get(shares, F.col("number")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

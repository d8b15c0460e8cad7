"""Steps between names that share a key, as actors who share a movie.

A breadth-first search goes from names to their keys and from those to the
names that it hasn't met, one step a round.  The pairs of names that share a
key are never built: a key with a million names costs a million rows, not
their square.  Each round writes only the names that are new in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import new_work_dir

REACHED = "name string, steps bigint"


def most_linked(links: DataFrame) -> str | None:
    """The name with the most keys, the first one in binary order among equals; null without names."""
    first = links.groupBy("name").count().orderBy(F.desc("count"), "name").first()
    return first["name"] if first else None


def separation(rows: DataFrame, start: str | None = None) -> DataFrame:
    """``name, steps`` for every name of ``rows`` (name, key).

    ``steps`` is the least number of shared keys that lead from ``start`` to
    the name, or null where none do.  Without ``start`` the search begins at
    the name with the most keys.  Repeated rows change nothing; null and
    empty names and null keys are left out.  There are as many rounds as the
    longest of the shortest chains has steps.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "separation")
    named = rows.where(F.col("name") != "").where(F.col("key").isNotNull())
    named.select("name", "key").distinct().write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    names = links.select("name").distinct()

    def keep(new: DataFrame, steps: int) -> bool:
        """Write the names first met after ``steps``; false if there are none."""
        path = f"{work}/reached/steps={steps}"
        new.select("name").write.parquet(path)
        return not spark.read.schema("name string").parquet(path).isEmpty()

    reached = lambda: spark.read.schema(REACHED).parquet(f"{work}/reached")
    steps = 0
    start = most_linked(links) if start is None else start
    found = keep(names.where(F.col("name") == F.lit(start)), steps)
    while found:
        keys = reached().where(F.col("steps") == steps).join(links, "name").select("key").distinct()
        near = keys.join(links, "key").select("name").distinct()
        steps += 1
        found = keep(near.join(reached(), "name", "left_anti"), steps)
    return names.join(reached(), "name", "left").select("name", "steps")

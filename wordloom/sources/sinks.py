"""Text sinks: tab-separated lines, ordered reports and single totals.

Results stay typed until they reach a sink; only here are they rendered as
text.  Every sink replaces its output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.numbering import number_rows
from wordloom.sources.text import read_lines


def _render(columns: Sequence[str | Column]) -> Column:
    """Columns joined by tabs; a null value is an empty field, so every line
    keeps all its separators."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]).alias("value")


def write_kv_text(
    df: DataFrame,
    path: str,
    columns: Sequence[str | Column],
    order_by: Sequence[Column | str] | None = None,
    parts: int | None = None,
) -> None:
    """Write ``columns`` joined by tabs, one line per row, replacing ``path``.

    With ``order_by`` the lines are globally sorted: part files hold
    consecutive ranges, each sorted, so concatenating the parts in name order
    gives the full order.  ``parts`` fixes the number of part files, which
    then hold equally many lines; some are empty if there are fewer lines.
    Otherwise Spark's range exchange (and adaptive coalescing) decides.
    """
    missing = 0
    if parts:
        # Any order will do without ``order_by``, but a fixed one deals out the same lines if a task is repeated.
        numbered = number_rows(df, [F.col(c) if isinstance(c, str) else c for c in order_by or columns], name="_place")
        lines = numbered.count()
        part = F.floor((F.col("_place") - 1) * parts / max(1, lines)).cast("int")
        df = numbered.repartitionById(parts, part).sortWithinPartitions("_place")
        missing = parts - min(parts, max(1, lines))
    elif order_by:
        df = df.orderBy(*order_by)
    rendered = df.select(_render(columns))
    rendered.write.mode("overwrite").text(path)
    # Spark writes no file for an empty partition, but one for a table without rows.
    for _ in range(missing):
        df.sparkSession.createDataFrame([], rendered.schema).write.mode("append").text(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder written by ``write_kv_text``: part (from 0), position over all parts (from 1) and line."""
    lines = read_lines(spark, path, ordered=True, line_sep="\n")
    part = F.regexp_extract("line_no.file", r"part-(\d+)-[^/]*$", 1).cast("int")
    return number_rows(lines, [F.col("line_no")]).select(part.alias("part"), "position", "line")


def write_report(df: DataFrame, path: str, columns: Sequence[str | Column], order_by: Sequence[Column | str]) -> None:
    """Write a small, already aggregated result as one ordered text file.

    One task sorts and writes all lines, so their order is certain.  Use it
    only for aggregated results, never for per-row data.
    """
    df.repartition(1).sortWithinPartitions(*order_by).select(_render(columns)).write.mode("overwrite").text(path)


def write_total(df: DataFrame, path: str, column: str = "total") -> None:
    """Write a one-row result as a single text line."""
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.mode("overwrite").text(path)


def read_text_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by these sinks back as ``line`` rows (unordered)."""
    return spark.read.text(path).withColumnRenamed("value", "line")

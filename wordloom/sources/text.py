"""Plain text files read as lines, and headerless TSV split by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.numbers import parse_int64

ON_ERROR = ("drop", "fail")


def ordered_place() -> Column:
    """Where a line of a text scan stands: file, start of the split and a number that increases within it."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )


def read_lines(spark: SparkSession, path: str, ordered: bool = False, line_sep: str | None = None) -> DataFrame:
    """Scan a text file (or folder of files) as one row per line.

    LF, CR and CRLF end a line, or only ``line_sep`` if given.

    With ``ordered=True`` a ``line_no`` column is added that orders lines as
    they appear: the file path, the start of the file split and a
    per-partition increasing id, compared in that order.  The id alone is
    not enough because Spark packs several splits into one partition.  The
    column is a struct, so it sorts correctly without any shuffle to number
    lines.
    """
    df = spark.read.text(path, lineSep=line_sep).withColumnRenamed("value", "line")
    if not ordered:
        return df
    return df.select(ordered_place().alias("line_no"), "line")


def tsv_fields(line: Column | str) -> Column:
    """Split a line at every tab, keeping empty fields; no quoting."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def read_tsv(spark: SparkSession, path: str, columns: dict[str, int], ordered: bool = False) -> DataFrame:
    """Scan a headerless, unquoted TSV file and pick fields by position.

    ``columns`` maps output names to 0-based field positions.  Fields are
    split at every tab and empty fields stay empty strings; a field past the
    end of a short row is null.  With ``ordered`` a ``line_no`` order column
    is kept (see ``read_lines``).
    """
    lines = read_lines(spark, path, ordered)
    fields = tsv_fields("line")
    picked = [F.get(fields, pos).alias(name) for name, pos in columns.items()]
    return lines.select(*(["line_no"] if ordered else []), *picked)


def parse_keyed_tsv(
    lines: DataFrame,
    value_field: int,
    min_fields: int,
    value_name: str,
    key_field: int = 0,
) -> DataFrame:
    """Pick an integer key and one string field from headerless TSV lines.

    Returns every input line with ``line_no``, ``key``, ``value_name`` and a
    ``reason`` that is null for a valid line, ``short_row`` when it has fewer
    than ``min_fields`` fields, or ``bad_key`` when the key field is not an
    integer literal within 64 bits.  Use ``valid_rows`` / ``rejected_rows``
    to split the result.
    """
    fields = tsv_fields("line")
    n = F.size(fields)
    key_text = F.get(fields, key_field)
    key = parse_int64(key_text)
    reason = (
        F.when(n < min_fields, F.lit("short_row"))
        .when(key.isNull(), F.lit("bad_key"))
        .otherwise(F.lit(None).cast("string"))
    )
    return lines.select(
        "line_no",
        key.alias("key"),
        F.when(n >= min_fields, F.get(fields, value_field)).alias(value_name),
        reason.alias("reason"),
    )


def valid_rows(parsed: DataFrame, value_name: str, on_error: str = "drop") -> DataFrame:
    """The valid rows of ``parse_keyed_tsv``: ``line_no, key, value_name``.

    ``on_error='drop'`` sets invalid lines aside (see ``rejected_rows``);
    ``on_error='fail'`` makes the task fail on the first invalid line.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    if on_error == "fail":
        check = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(F.lit("invalid line "), F.col("line_no").cast("string"), F.lit(": "), F.col("reason"))
            )
        )
    else:
        check = F.col("reason").isNull()
    return parsed.where(check).select("line_no", "key", value_name)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Lines ``parse_keyed_tsv`` could not use: ``line_no, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "reason")

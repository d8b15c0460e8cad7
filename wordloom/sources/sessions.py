"""Producer sessions stored as files: one text file per session.

Files live under ``<root>/producer=<name>/``; each file is what one producer
connection sent, one line per message.  Reading a file whole keeps its line
order without any global numbering: ``seq`` is the line's index in its file.
The result has the columns of the ``session_lines`` table, so every session
job and the message-log stream accept it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ``producer`` is the partition column of the folder names, read as text ("007" stays).
FILES = "value string, producer string"

# Line terminators a line reader accepts: CR LF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def _lines_of_files(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    body = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))
    per_file = files.select(
        F.xxhash64(path).alias("session_id"),
        path.alias("_path"),
        "producer",
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(lines).alias("seq", "line"),
    )
    return per_file.select(
        F.xxhash64("_path", "seq").alias("msg_id"),
        "session_id",
        "producer",
        F.col("seq").cast("bigint").alias("seq"),
        "line",
        "arrived_at",
    )


def read_session_files(spark: SparkSession, root: str) -> DataFrame:
    """Session lines of every file under ``root`` (batch).

    A file is read whole, so it must fit in a task's memory; one session is
    one connection's file.  Empty files give no rows; a final line break
    does not add an empty line.
    """
    files = spark.read.schema(FILES).text(root, wholetext=True)
    return _lines_of_files(files)


def stream_session_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Session lines of files as they appear under ``root`` (stream)."""
    reader = spark.readStream.schema(FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of_files(reader.text(root, wholetext=True))

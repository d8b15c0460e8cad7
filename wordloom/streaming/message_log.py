"""A durable, append-only message log fed by many producers.

Producers' session lines arrive as a stream, possibly late and possibly
twice.  They are released in order (see ``wordloom.streaming.ordering``), so
a row is judged by its session's cut whatever its arrival order.
``start_ingest`` appends released rows, stamped with ``ingest_ts``, to a
Parquet log with exactly-once file sink semantics.  Subscribers read the log
as a stream, each with its own checkpoint, so a new subscriber replays the
whole history and a restarted one resumes where it stopped.  All of them get
the rows in one order, and each row with its position in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators.numbering import number_rows
from wordloom.operators.sessions import SENTINEL, tag
from wordloom.session import rocksdb_state, ship_package
from wordloom.streaming.ordering import OrderedSessions

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("producer", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("ingest_ts", T.TimestampType())])

#: The order of the log; rows that are equal in all of these are copies.
LOG_ORDER = ("ingest_ts", "session_id", "seq", "msg_id")


class ReleasedMessages(OrderedSessions):
    """Gives each message as soon as nothing before it in its session is missing."""

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        at = self.figures()
        for row in rows:
            for seq, msg_id, producer, message, _ in self.take(at, row):
                yield Row(msg_id=msg_id, session_id=key[0], seq=seq, producer=producer, message=message)
        self.progress.update(tuple(at.values()))


def cut_sessions(lines: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Release the messages of streaming session lines that precede their session's sentinel.

    A session keeps a few numbers in state for good, and the rows that wait
    for an earlier line.  Nothing is dropped after some time: a session whose
    missing line arrives late is released as a whole.
    """
    ship_package(lines.sparkSession)
    messages = lines.select(
        "session_id",
        "msg_id",
        "seq",
        "producer",
        tag().alias("message"),
        F.lit(False).alias("last"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
    )
    return messages.groupBy("session_id").transformWithState(ReleasedMessages(sentinel), MESSAGE_SCHEMA, "append", "none")


def start_ingest(
    lines: DataFrame,
    log_path: str,
    checkpoint: str,
    sentinel: str = SENTINEL,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the released messages of streaming ``lines`` to the log at ``log_path``.

    ``ingest_ts`` is the micro-batch time, identical for every row of a
    batch, so ordering by ``ingest_ts, session_id, seq`` gives every reader
    the same order.  The file sink records committed files in its metadata
    log, so a restart with the same ``checkpoint`` neither loses nor repeats
    rows.
    """
    released = cut_sessions(lines, sentinel).withColumn("ingest_ts", F.current_timestamp())
    writer = (
        released.writeStream.format("parquet")
        .outputMode("append")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with rocksdb_state(lines.sparkSession):
        return writer.start()


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log as a batch table (committed files only)."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def stream_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log as a stream: committed files only, in commit order.

    There is no limit on files per micro-batch: it could split one ingest
    batch over two deliveries, whose rows would then be out of order.
    """
    return spark.readStream.schema(LOG_SCHEMA).parquet(log_path)


def start_subscriber(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint: str,
    text_path: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Deliver the whole log history, then each new message, to one subscriber.

    Each micro-batch is written in the order of the log to
    ``out_path/batch_id=N`` (and, with ``text_path``, as ``producer:line``
    text lines).  ``position`` numbers the delivered rows from 1 on; as every
    subscriber gets whole ingest batches in the order they were committed, a
    row has the same position for all.  A replayed batch overwrites its own
    folder, so delivery is exactly once.  A new ``checkpoint`` replays from
    the start of the log.
    """

    def last_position(batch_id: int) -> str:
        # Spark leaves out folders with an underscore when it reads ``out_path``.
        return f"{out_path}/_last_positions/batch_id={batch_id}"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema("position bigint").parquet(last_position(batch_id - 1)).first()[0] if batch_id else 0
        ordered = number_rows(batch, [F.col(c) for c in LOG_ORDER]).withColumn("position", F.col("position") + before)
        ordered.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        if text_path:
            ordered.select("message").write.mode("overwrite").text(f"{text_path}/batch_id={batch_id}")
        last = ordered.agg(F.coalesce(F.max("position"), F.lit(before)).cast("bigint").alias("position"))
        last.write.mode("overwrite").parquet(last_position(batch_id))

    writer = (
        stream_log(spark, log_path)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def delivered(spark: SparkSession, out_path: str) -> DataFrame:
    """Everything a subscriber has received, with its ``position`` and ``batch_id``."""
    return spark.read.parquet(out_path)

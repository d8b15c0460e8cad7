"""Editor command logs: typed events and the statistics built on them.

The log is a table of lines ``(line_no, log_name, line)``; ``line_no``
orders lines within a log.  ``command_events`` parses every line once into
typed columns, and every statistic below is an aggregation of that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.logattrs import attribute_after_last, int_attribute_after_last, trim_leading

# Tumbling bucket width for command counts: 15 minutes in milliseconds.
QUARTER_HOUR_MS = 900_000

# Lines per chunk when folding durations in order: each chunk's durations
# are sorted inside one task, then chunk summaries are combined in order.
FOLD_CHUNK_LINES = 65_536


def command_events(log: DataFrame) -> DataFrame:
    """One typed row per log line, non-command lines included.

    ``is_command`` is a case-insensitive prefix test for ``<COMMAND`` after
    leading characters up to U+0020, ``is_command_exact`` the case-sensitive
    ``<Command``; both accept ``<Commands>``.  ``ts`` needs `` TIMESTAMP=``
    somewhere on the upper-cased line and reads the last ``TIMESTAMP="``
    value; ``ts2`` the last ``TIMESTAMP2="`` value.  Missing or non-integer
    values are null.

    The trimmed and upper-cased line are computed once, in projections of
    their own that Catalyst keeps separate because they are referenced
    several times; the attribute expressions then read those columns instead
    of re-deriving them from the raw line.
    """
    trimmed = log.select("line_no", "log_name", "line", trim_leading("line").alias("_t"))
    upper = trimmed.select("line_no", "log_name", "line", "_t", F.upper("_t").alias("_u"))
    u = F.col("_u")
    has_ts = F.instr(u, " TIMESTAMP=") > 0
    return upper.select(
        "line_no",
        "log_name",
        u.startswith("<COMMAND").alias("is_command"),
        F.col("_t").startswith("<Command").alias("is_command_exact"),
        F.when(has_ts, int_attribute_after_last(u, 'TIMESTAMP="')).alias("ts"),
        int_attribute_after_last(u, 'TIMESTAMP2="').alias("ts2"),
        attribute_after_last("line", ' _type="').alias("type"),
        attribute_after_last("line", 'commandID="').alias("command_id"),
        (F.instr(u, "TIMESTAMP2") > 0).alias("mentions_ts2"),
        has_ts.alias("has_ts"),
    )


def parsed_once(events: DataFrame) -> DataFrame:
    """``events`` behind a generator, so later filters stay above the parse.

    Catalyst pushes a filter below the projections that compute it by
    inlining their expressions; for a filter on timestamps that means the
    whole line is parsed in the filter and again in the projection.  A
    filter on the output of a generator cannot be pushed below it, so the
    parse runs once per line.  Cheap tests on the raw line (such as the
    case-sensitive command prefix) are better left without this barrier,
    where their pushdown skips parsing lines that do not match.
    """
    return events.select(F.inline(F.array(F.struct(*events.columns))))


EVENT_COLUMNS = ("line_no", "log_name", "is_command", "is_command_exact", "ts", "ts2", "type", "command_id")


def command_lines(log: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """The log lines that are commands, verbatim."""
    trimmed = trim_leading("line")
    test = trimmed.startswith("<Command") if case_sensitive else F.upper(trimmed).startswith("<COMMAND")
    return log.where(test).select("line_no", "log_name", "line")


def durations(events: DataFrame) -> DataFrame:
    """``line_no, log_name, type, duration``: ``ts2 - ts`` of commands carrying both.

    Negative durations are kept.
    """
    dur = F.try_subtract("ts2", "ts")
    return parsed_once(events).where(
        F.col("is_command") & F.col("mentions_ts2") & F.col("ts").isNotNull() & F.col("ts2").isNotNull()
    ).select("line_no", "log_name", "type", dur.alias("duration")).where(F.col("duration").isNotNull())


def average_time(events: DataFrame) -> DataFrame:
    """``log_name, last_ts, commands, avg_time`` per log.

    ``last_ts`` is the ``ts`` of the last line in line order that has one,
    command or not, which need not be the largest; taking the maximum of
    ``(line_no, ts)`` structs finds it with an ordinary partial aggregate.
    """
    last = F.max(F.when(F.col("ts").isNotNull(), F.struct("line_no", "ts")))
    agg = events.groupBy("log_name").agg(
        last.getField("ts").alias("last_ts"),
        F.count_if("is_command").alias("commands"),
    )
    return agg.select(
        "log_name",
        "last_ts",
        "commands",
        F.try_divide(F.col("last_ts").cast("double"), F.col("commands").cast("double")).alias("avg_time"),
    ).withColumn("avg_time", F.when(F.col("commands") > 0, F.col("avg_time")))


def quarter_hour_counts(events: DataFrame, width_ms: int = QUARTER_HOUR_MS) -> DataFrame:
    """``log_name, bucket, count``: command lines per tumbling bucket of ``ts``.

    ``bucket`` is ``ts`` divided by the width, truncated toward zero, and
    null for a command without ``ts``.  Non-command lines are grouped into
    bucket 0 and counted as 0, which yields the row ``(log, 0, 0)`` exactly
    when a log has non-command lines and no command in bucket 0.
    """
    bucket = F.when(F.col("is_command"), F.expr(f"ts div {int(width_ms)}")).otherwise(F.lit(0).cast("bigint"))
    return events.groupBy("log_name", bucket.alias("bucket")).agg(F.count_if("is_command").alias("count"))


def command_key() -> Column:
    """Frequency key: the type, with ``EclipseCommand`` split by command id."""
    return (
        F.when(
            F.col("type") == "EclipseCommand",
            F.when(F.col("command_id").isNotNull(), F.concat(F.lit("EclipseCommand:"), F.col("command_id"))),
        )
        .otherwise(F.col("type"))
        .alias("key")
    )


def command_frequency(events: DataFrame, per_log: bool = False) -> DataFrame:
    """``[log_name,] key, count`` over case-sensitive command lines; null is a key."""
    keys = ["log_name", command_key()] if per_log else [command_key()]
    return events.where(F.col("is_command_exact")).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def mean_duration(durs: DataFrame) -> DataFrame:
    """``log_name, durations, mean`` per log with at least one duration."""
    return durs.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("durations"), F.avg(F.col("duration").cast("double")).alias("mean")
    )


def duration_by_type(durs: DataFrame) -> DataFrame:
    """``type, durations, mean, min_duration, max_duration``; null type is one group."""
    return durs.groupBy("type").agg(
        F.count(F.lit(1)).alias("durations"),
        F.avg(F.col("duration").cast("double")).alias("mean"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def duration_quantiles(durs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``type, durations, p50, p95`` with Greenwald-Khanna approximate percentiles.

    The rank error is at most ``durations / accuracy`` positions.
    """
    q = F.percentile_approx("duration", [0.5, 0.95], accuracy)
    return durs.groupBy("type").agg(F.count(F.lit(1)).alias("durations"), q.alias("q")).select(
        "type", "durations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def quarantine(events: DataFrame) -> DataFrame:
    """``line_no, log_name, reason`` for command lines the jobs cannot use."""
    reason = (
        F.when(F.col("type").isNull(), F.lit("no_type"))
        .when(~F.col("has_ts"), F.lit("no_timestamp"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
    )
    return (
        parsed_once(events)
        .where(F.col("is_command"))
        .select("line_no", "log_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _fold_chunk(items: Column) -> Column:
    """Summary ``(m, h, f)`` of durations already sorted by line.

    With ``acc = (acc + d) / 2``, folding ``m`` values from a seed ``a``
    gives ``a * 2**-m + h``, where ``h`` is the fold seeded with 0; ``f`` is
    the fold seeded with the first value (null when ``m`` is 0), which is
    how the log jobs define the result.
    """
    m = F.size(items)
    h = F.aggregate(items, F.lit(0.0), lambda acc, x: (acc + x["d"]) / 2)
    f = F.aggregate(F.slice(items, 2, F.greatest(m, F.lit(1))), F.get(items, 0)["d"], lambda acc, x: (acc + x["d"]) / 2)
    return F.struct(m.cast("bigint").alias("m"), h.alias("h"), f.alias("f"))


def _combine_summaries(summaries: Column) -> Column:
    """Compose ordered ``(m, h, f)`` summaries into one, exactly as folding
    their values one after another would (up to floating-point rounding)."""
    start = F.struct(
        F.lit(0).cast("bigint").alias("m"), F.lit(0.0).alias("h"), F.lit(None).cast("double").alias("f")
    )

    def step(acc, s):
        scale = F.pow(F.lit(2.0), -s["m"].cast("double"))
        f = F.when(s["m"] == 0, acc["f"]).when(acc["f"].isNull(), s["f"]).otherwise(acc["f"] * scale + s["h"])
        return F.struct((acc["m"] + s["m"]).alias("m"), (acc["h"] * scale + s["h"]).alias("h"), f.alias("f"))

    return F.aggregate(summaries, start, step)


def _fold_keys(events: DataFrame, width: int) -> tuple[Column, Column]:
    """Two levels of grouping of a log's lines that keep their order: chunks, and blocks of chunks.

    Numbered lines go ``width`` to a chunk, and so do chunks to a block.
    Lines of text files have no numbers, but the file, the start of the split
    and a place that increases within it: chunks divide up a split, and a
    split is a block.
    """
    if isinstance(events.schema["line_no"].dataType, T.StructType):
        split = F.struct("line_no.file", "line_no.block")
        return F.struct(split.alias("split"), F.expr(f"line_no.pos div {width}").alias("number")), F.col("chunk.split")
    return F.expr(f"line_no div {width}"), F.expr(f"chunk div {width}")


def smoothed_duration(
    events: DataFrame,
    chunk_lines: int = FOLD_CHUNK_LINES,
    seed: float | None = None,
    logs: DataFrame | None = None,
) -> DataFrame:
    """``log_name, durations, smoothed``: durations folded in line order with
    ``acc = (acc + d) / 2``, seeded with the first duration.

    The fold is not a mean and not commutative, but it is affine: a run of
    ``m`` durations maps a seed ``a`` to ``a * 2**-m + h``.  So each chunk
    of ``chunk_lines`` consecutive line numbers is folded inside one task
    (at most ``chunk_lines`` values), chunk summaries are composed in order
    per super-chunk of ``chunk_lines`` chunks, and those per log.  No array
    holds more than ``chunk_lines`` elements below the log level, and a log
    of any size is never sorted in one task.  Every log appears; one without
    durations has ``durations`` 0 and a null ``smoothed``.

    With ``seed`` the fold starts from that value instead of the first
    duration, so every duration is averaged in (``seed=-1.0`` gives the value
    of a fold whose accumulator starts at -1); a log without durations then
    gives the seed.

    ``logs`` (one ``log_name`` column) lists the logs to report.  When it is
    given, only duration lines enter the array aggregations and the logs
    without durations are added by a join; a distinct scan of the log-name
    column alone is far cheaper than carrying every line through them.
    Without it, every line is grouped so that each log appears.
    """
    is_dur = (
        F.col("is_command") & F.col("mentions_ts2") & F.col("ts").isNotNull() & F.col("ts2").isNotNull()
    )
    dur = F.try_subtract("ts2", "ts")
    item = F.when(is_dur & dur.isNotNull(), F.struct(F.col("line_no").alias("n"), dur.cast("double").alias("d")))
    width = int(chunk_lines)
    chunk, block = _fold_keys(events, width)
    source = events if logs is None else parsed_once(events).where(is_dur & dur.isNotNull())
    chunks = source.groupBy("log_name", chunk.alias("chunk")).agg(
        F.sort_array(F.collect_list(item)).alias("items")
    )
    level1 = chunks.select("log_name", "chunk", _fold_chunk(F.col("items")).alias("s"))
    level2 = (
        level1.groupBy("log_name", block.alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "s"))).alias("parts"))
        .select("log_name", "block", _combine_summaries(F.transform("parts", lambda p: p["s"])).alias("s"))
    )
    per_log = level2.groupBy("log_name").agg(F.sort_array(F.collect_list(F.struct("block", "s"))).alias("parts"))
    total = _combine_summaries(F.transform("parts", lambda p: p["s"]))
    folded = per_log.select("log_name", total["m"].alias("durations"), total["h"].alias("_h"), total["f"].alias("_f"))
    if logs is not None:
        folded = logs.select("log_name").distinct().join(folded, "log_name", "left")
    count = F.coalesce(F.col("durations"), F.lit(0)).cast("bigint")
    if seed is None:
        smoothed = F.col("_f")
    else:
        smoothed = F.lit(float(seed)) * F.pow(F.lit(2.0), -count.cast("double")) + F.coalesce(F.col("_h"), F.lit(0.0))
    return folded.select("log_name", count.alias("durations"), smoothed.alias("smoothed"))


def consecutive_pairs(
    rows: DataFrame, group: str, order: str, value: Column, chunk_lines: int = FOLD_CHUNK_LINES
) -> DataFrame:
    """``group, prev_order, next_order, prev, next`` for consecutive rows of a group.

    "Consecutive" is ``order`` within ``group`` (a log and its line
    numbers).  Pairs inside a chunk of ``chunk_lines`` order values come
    from that chunk's sorted array (at most ``chunk_lines`` entries, one
    task); the pair across two chunks joins the last row of one non-empty
    chunk to the first of the next, found by a window over chunk summaries,
    which hold one small row per chunk.  No group is ever sorted in one task.
    """
    width = int(chunk_lines)
    chunks = rows.groupBy(group, F.expr(f"{order} div {width}").alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), value.alias("v")))).alias("_items")
    )
    n = F.size("_items")
    inner = chunks.select(
        group,
        F.explode(
            F.zip_with(
                F.slice("_items", 1, F.greatest(n - 1, F.lit(1))),
                F.slice("_items", 2, F.greatest(n - 1, F.lit(1))),
                lambda a, b: F.struct(a.alias("a"), b.alias("b")),
            )
        ).alias("p"),
    ).where(F.col("p.b").isNotNull())
    summaries = chunks.select(group, "_chunk", F.get("_items", 0).alias("first"), F.get("_items", n - 1).alias("last"))
    previous_last = F.lag("last").over(Window.partitionBy(group).orderBy("_chunk"))
    across = summaries.select(group, F.struct(previous_last.alias("a"), F.col("first").alias("b")).alias("p")).where(
        F.col("p.a").isNotNull()
    )
    return inner.unionByName(across).select(
        group,
        F.col("p.a.o").alias("prev_order"),
        F.col("p.b.o").alias("next_order"),
        F.col("p.a.v").alias("prev"),
        F.col("p.b.v").alias("next"),
    )


# Idle gaps worth reporting: ten minutes without a command.
IDLE_GAP_MS = 600_000


def idle_gaps(events: DataFrame, min_gap_ms: int = IDLE_GAP_MS, chunk_lines: int = FOLD_CHUNK_LINES) -> DataFrame:
    """``log_name, from_line, to_line, gap_ms`` for consecutive timestamped
    commands of a log whose timestamps are at least ``min_gap_ms`` apart.

    "Consecutive" is line order among command lines that have a ``ts``; the
    pairs come from ``consecutive_pairs``.  A gap beyond 64 bits is given as
    the largest 64-bit number.
    """
    stamped = parsed_once(events).where(F.col("is_command") & F.col("ts").isNotNull())
    pairs = consecutive_pairs(stamped, "log_name", "line_no", F.col("ts"), chunk_lines)
    beyond = F.when(F.col("next") > F.col("prev"), F.lit(2**63 - 1))
    return pairs.select(
        "log_name",
        F.col("prev_order").alias("from_line"),
        F.col("next_order").alias("to_line"),
        F.coalesce(F.try_subtract("next", "prev"), beyond).alias("gap_ms"),
    ).where(F.col("gap_ms") >= int(min_gap_ms))


def command_transitions(events: DataFrame, chunk_lines: int = FOLD_CHUNK_LINES) -> DataFrame:
    """``from_key, to_key, count``: how often one command key follows another.

    Keys and counted lines are those of ``command_frequency`` (case-sensitive
    command lines, ``EclipseCommand`` split by command id, null a key);
    "follows" is the next such line of the same log.  The pair counts are a
    partial aggregation over ``consecutive_pairs``.
    """
    exact = events.where(F.col("is_command_exact")).select("log_name", "line_no", command_key())
    pairs = consecutive_pairs(exact, "log_name", "line_no", F.col("key"), chunk_lines)
    return pairs.groupBy(F.col("prev").alias("from_key"), F.col("next").alias("to_key")).agg(
        F.count(F.lit(1)).alias("count")
    )

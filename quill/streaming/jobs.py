"""Structured Streaming jobs over message streams.

Every job takes a streaming DataFrame of messages (see ``sources``), output and
checkpoint folders and a trigger, and returns the started query. A matching
``*_result`` function reads the job's output as a batch DataFrame.

Counting jobs that must not lose late messages aggregate each micro-batch
into partial results (``write_batch``) and merge the partials when read:
nothing waits in state for a watermark, a late message simply lands in a later
partial, and a replayed micro-batch overwrites its own partial. With a
``message_key``, the deliveries of one message count once (see ``deliveries``);
without one every row does. Jobs whose
point is to emit a window once, when the watermark passes it, use Spark's
stateful windowed aggregation in append mode instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quill.functions.encoding import is_utf8, utf8_bytes, utf8_text
from quill.functions.json_events import EVENT_SCHEMA, check_event_payload, finite_or_null
from quill.functions.text import UNICODE_WORD, is_blank, tokens
from quill.operators.merged_table import merge_changes, read_merged
from quill.operators.sinks import logged
from quill.sources.topic_log import publish, publish_stream, published
from quill.streaming.deliveries import per_message_batch
from quill.streaming.runner import batch_folder, read_batches, write_batch

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _split_utf8(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = batch.where(is_utf8("data")).withColumn("text", utf8_text("data"))
    bad = batch.where(~is_utf8("data") & (F.col("change") > 0)).select(
        "message_id", "topic", "publish_time", "received_at", "data", F.lit("not_utf8").alias("reason")
    )
    return good, bad


def _changes(*values: Column) -> Column:
    """Sum of the product of ``change`` and ``values``."""
    product = F.col("change")
    for value in values:
        product = product * value
    return F.coalesce(F.sum(product), F.lit(0)).cast("long")


# --- plain streams written to a folder -------------------------------------------------


def assign_windows(stream: DataFrame, window: str = "15 seconds") -> DataFrame:
    """(message_id, topic, publish_time, window_start, window_end) per message."""
    w = F.window("publish_time", window)
    return stream.select("message_id", "topic", "publish_time", w.start.alias("window_start"), w.end.alias("window_end"))


# --- windowed word counts from merged partials ------------------------------------------

WORD_COUNT_PARTIAL = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def windowed_word_counts(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = "15 seconds",
    message_key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """Partial word and message counts per (topic, window) of each micro-batch; bad UTF-8 to ``out/quarantine``."""

    def body(batch: DataFrame, batch_id: int) -> None:
        good, bad = _split_utf8(batch)
        write_batch(bad, f"{out}/quarantine", batch_id)
        w = F.window("publish_time", window)
        words = good.select("topic", w.alias("w"), F.explode(tokens("text", UNICODE_WORD)).alias("word"), "change")
        counts = words.groupBy("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word")
        write_batch(counts.agg(_changes().alias("n")), f"{out}/partials", batch_id)
        messages = good.groupBy("topic", w.start.alias("window_start")).agg(
            _changes().alias("messages"), _changes(is_blank("text").cast("int")).alias("blank_messages")
        )
        write_batch(messages, f"{out}/window_messages", batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def windowed_word_counts_result(spark: SparkSession, out: str, by_topic: bool = True) -> DataFrame:
    """(topic?, window_start, window_end, word, n) merged over all micro-batches."""
    keys = (["topic"] if by_topic else []) + ["window_start", "window_end", "word"]
    parts = read_batches(spark, f"{out}/partials", WORD_COUNT_PARTIAL)
    return parts.groupBy(*keys).agg(F.sum("n").cast("long").alias("n")).where("n > 0")


SLIDING_ROWS = 1_000_000  # sliding counts that one task adds up in memory


def sliding_from_tumbling(counts: DataFrame, length_seconds: int = 60, slide_seconds: int = 15) -> DataFrame:
    """(window_start, window_end, word, n) of windows ``length`` long starting every ``slide``,
    from counts over tumbling windows ``slide`` wide.

    A sliding window is the union of ``length / slide`` consecutive tumbling
    windows, so each tumbling count adds to the sliding windows that start at its
    own start and at the ``length / slide - 1`` slides before it. ``counts`` may be
    partial and should be stored, as its rows are counted first: the number of tasks
    follows them. Rows travel by word and span of time, and are expanded only there.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    slide, steps = slide_seconds * 1_000_000, length_seconds // slide_seconds

    def span(start: Column) -> Column:
        return start - F.pmod(start, F.lit(16 * steps * slide))

    start = F.unix_micros("window_start")
    spans = F.array_distinct(F.array(span(start - F.lit((steps - 1) * slide)), span(start)))
    sc = counts.sparkSession.sparkContext
    tasks = max(sc.defaultParallelism, steps * counts.count() // SLIDING_ROWS + 1)
    near = counts.select(F.explode(spans).alias("span"), start.alias("at"), "word", "n").repartition(tasks, "span", "word")
    starts = F.array(*[F.col("at") - F.lit(k * slide) for k in range(steps)])
    shifted = near.select("span", F.explode(starts).alias("start"), "word", "n").where(span(F.col("start")) == F.col("span"))
    summed = shifted.groupBy("span", "start", "word").agg(F.sum("n").cast("long").alias("n")).where("n > 0")
    window_start = F.timestamp_micros("start")
    return summed.select(
        window_start.alias("window_start"),
        (window_start + F.make_dt_interval(secs=F.lit(length_seconds))).alias("window_end"),
        "word",
        "n",
    )


def top_words_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """(window_start, rank, word, n): the ``k`` most frequent words of each window.

    The rank filter lets Spark cut each window's candidates to ``k`` before the
    final sort (window group limit), so no window is fully sorted.
    """
    order = Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("window_start", "rank", "word", "n")


# --- per-window message and word metrics ------------------------------------------------

WINDOW_MESSAGES_PARTIAL = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("blank_messages", T.LongType()),
    ]
)


def windowed_word_metrics_result(spark: SparkSession, out: str) -> DataFrame:
    """Message and word metrics per (topic, window), from what ``windowed_word_counts`` wrote."""
    keys = ["topic", "window_start"]
    messages = read_batches(spark, f"{out}/window_messages", WINDOW_MESSAGES_PARTIAL).groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("messages", "blank_messages")]
    )
    length = F.length("word").cast("long")
    words = windowed_word_counts_result(spark, out).groupBy(*keys).agg(
        F.sum("n").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum(F.col("n") * length).alias("word_lengths"),
        F.max(length).alias("max_length"),
    )
    same = messages["topic"].eqNullSafe(words["topic"]) & (messages["window_start"] == words["window_start"])
    counters = [F.coalesce(words[c], F.lit(0)).cast("long").alias(c) for c in ("words", "distinct_words", "word_lengths")]
    return messages.where("messages > 0").join(words, same, "left").select(
        messages["topic"], messages["window_start"], "messages", "blank_messages", *counters, "max_length"
    )


# --- hourly volume over several streams -------------------------------------------------

VOLUME_PARTIAL = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("empty_payloads", T.LongType()),
    ]
)


def hourly_volume(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, message_key: tuple[str, ...] | None = None
) -> StreamingQuery:
    """Partial (topic, hour) message, byte and empty-payload counts per micro-batch."""

    def body(batch: DataFrame, batch_id: int) -> None:
        volume = batch.groupBy("topic", F.window("publish_time", "1 hour").start.alias("hour_start")).agg(
            _changes().alias("messages"),
            _changes(F.octet_length("data")).alias("payload_bytes"),
            _changes((F.octet_length("data") == 0).cast("int")).alias("empty_payloads"),
        )
        write_batch(volume, f"{out}/partials", batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def hourly_volume_result(spark: SparkSession, out: str) -> DataFrame:
    """Sum the hourly partials."""
    return read_batches(spark, f"{out}/partials", VOLUME_PARTIAL).groupBy("topic", "hour_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("messages", "payload_bytes", "empty_payloads")]
    ).where("messages > 0")


# --- approximate distinct words per hour (mergeable sketches) ---------------------------

SKETCH_PARTIAL = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("messages", T.LongType()),
    ]
)


def distinct_words_per_hour(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    lg_k: int = 14,
    message_key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """A HyperLogLog sketch of the words per (topic, hour) for each micro-batch.

    With ``lg_k`` 14 the relative standard error is under 1%; sketches of later
    micro-batches merge into earlier ones when read. A sketch can't forget: words of a
    payload that no longer counts stay in the estimate, though not in the message count.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        good, _ = _split_utf8(batch)
        words = good.select(
            "topic",
            F.window("publish_time", "1 hour").start.alias("hour_start"),
            F.posexplode(tokens("text", UNICODE_WORD)).alias("pos", "word"),
            "change",
        )
        sketches = words.groupBy("topic", "hour_start").agg(
            F.hll_sketch_agg(F.when(F.col("change") > 0, F.col("word")), lg_k).alias("sketch"),
            _changes((F.col("pos") == 0).cast("int")).alias("messages"),
        )
        write_batch(sketches, f"{out}/partials", batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def distinct_words_per_hour_result(spark: SparkSession, out: str) -> DataFrame:
    """Union the sketches of each (topic, hour) and estimate distinct words."""
    parts = read_batches(spark, f"{out}/partials", SKETCH_PARTIAL)
    return parts.groupBy("topic", "hour_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("distinct_estimate"),
        F.sum("messages").cast("long").alias("messages"),
    ).where("messages > 0")


# --- word lengths of any range of hours, from one summary per hour -----------------------

LENGTHS_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("words", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)
SKETCH_SIZE = 1000  # entries at a level; keeps rank errors below half a percent


def hourly_word_lengths(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, message_key: tuple[str, ...] | None = None
) -> StreamingQuery:
    """Keep one summary of bounded size per hour at ``out/hours``: its words and a quantile sketch
    of their lengths. Late messages are added to the summary of their hour; bad UTF-8 goes to
    ``out/quarantine``. Words of a payload that no longer counts stay in the sketch."""

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        sketch = F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
        return old.unionByName(new).groupBy("hour").agg(F.sum("words").alias("words"), sketch)

    def body(batch: DataFrame, batch_id: int) -> None:
        good, bad = _split_utf8(batch)
        write_batch(bad, f"{out}/quarantine", batch_id)
        hour = F.window("publish_time", "1 hour").start.alias("hour")
        words = good.select(hour, "change", F.explode(tokens("text", UNICODE_WORD)).alias("word"))
        length = F.when(F.col("change") > 0, F.length("word").cast("bigint"))
        summaries = words.groupBy("hour").agg(_changes().alias("words"), F.kll_sketch_agg_bigint(length, SKETCH_SIZE).alias("sketch"))
        write_batch(summaries, f"{out}/changes", batch_id)
        changes = batch.sparkSession.read.schema(LENGTHS_SCHEMA).parquet(batch_folder(f"{out}/changes", batch_id))
        merge_changes(changes, f"{out}/hours", LENGTHS_SCHEMA, ["hour"], merge, batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def word_length_quantiles(
    spark: SparkSession, out: str, ranges: list[tuple] | None = None, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """(range_start, range_end, q, words, length) for ranges of hours, from the stored summaries alone.

    ``ranges`` are (start, end) pairs of UTC instants, the end not included. By default each date
    with words, and the whole span if it has several dates.
    """
    hours = read_merged(spark, f"{out}/hours", LENGTHS_SCHEMA).where("words > 0")
    if ranges is None:
        day = F.date_trunc("day", "hour")
        dates = hours.agg(F.min(day).alias("first"), F.max(day).alias("last"))
        next_day = F.make_dt_interval(days=F.lit(1))
        spans = hours.select(day.alias("range_start"), (day + next_day).alias("range_end")).distinct()
        whole = dates.where("first < last").select("first", F.col("last") + next_day)
        spans = spans.union(whole)
    else:
        spans = spark.createDataFrame(ranges, "range_start timestamp, range_end timestamp").distinct()
    within = (F.col("hour") >= F.col("range_start")) & (F.col("hour") < F.col("range_end"))
    merged = hours.join(F.broadcast(spans), within).groupBy("range_start", "range_end").agg(
        F.sum("words").alias("words"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    answers = [
        F.struct(F.lit(q).alias("q"), "words", F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("length"))
        for q in map(float, quantiles)
    ]
    return merged.select("range_start", "range_end", F.inline(F.array(*answers)))


def trending(hourly: DataFrame, min_count: int = 5, min_growth: float = 2) -> DataFrame:
    """(topic, hour, word, n, before, growth): words of a topic that make up a larger share of an
    hour's words than of the day before.

    ``hourly`` holds (topic, window_start, word, n). Words with ``n`` of at least ``min_count``
    are listed if that share grew ``min_growth`` times or more, or if they are new.
    """
    hour = F.unix_seconds("window_start")

    def day_before(*keys: str) -> Column:
        earlier = Window.partitionBy("topic", *keys).orderBy(hour).rangeBetween(-24 * 3600, -3600)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    totals = hourly.groupBy("topic", "window_start").agg(F.sum("n").alias("n"))
    totals = totals.select(F.struct("topic", "window_start").alias("at"), F.col("n").alias("all"), day_before().alias("all_before"))
    words = hourly.select(F.struct("topic", "window_start").alias("at"), "word", "n", day_before("word").alias("before"))
    share, share_before = [F.col(a).cast("decimal(19,0)") * F.col(b) for a, b in (("n", "all_before"), ("before", "all"))]
    growth = F.when(F.col("before") > 0, share.cast("double") / share_before.cast("double"))
    grown = (F.col("before") == 0) | (share >= share_before * F.lit(Decimal(str(min_growth))))
    return words.where(F.col("n") >= min_count).join(totals.where("all_before > 0"), "at").where(grown).select(
        "at.topic", F.col("at.window_start").alias("hour"), "word", "n", "before", growth.alias("growth")
    )


# --- JSON events -----------------------------------------------------------------------

ACTION_PARTIAL = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("value_sum", T.DoubleType()),
    ]
)
ACTION_USERS_PARTIAL = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def _checked(batch: DataFrame) -> DataFrame:
    return batch.withColumn("_chk", check_event_payload("data"))


def action_counts_per_minute(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = "1 minute",
    message_key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """Per micro-batch: accepted events and values per (minute, action), users seen, and rejects."""

    def body(batch: DataFrame, batch_id: int) -> None:
        checked = _checked(batch).persist()
        try:
            events = checked.where(F.col("_chk.reason").isNull()).select(
                F.window("publish_time", window).start.alias("window_start"),
                F.col("_chk.event.action").alias("action"),
                F.col("_chk.event.user_id").alias("user_id"),
                F.col("_chk.event.value").alias("value"),
                "change",
            )
            counts = events.groupBy("window_start", "action").agg(
                _changes().alias("events"), F.sum(F.col("change") * finite_or_null("value")).alias("value_sum")
            )
            write_batch(counts, f"{out}/partials", batch_id)
            users = events.where(F.col("user_id").isNotNull()).groupBy("window_start", "action", "user_id")
            write_batch(users.agg(_changes().alias("n")), f"{out}/users", batch_id)
            write_batch(
                checked.where((F.col("change") > 0) & F.col("_chk.reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()[:-1], F.col("_chk.reason").alias("reason")),
                f"{out}/quarantine",
                batch_id,
            )
        finally:
            checked.unpersist()

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def action_counts_per_minute_result(spark: SparkSession, out: str) -> DataFrame:
    """Merge the event partials with the distinct users of each (minute, action)."""
    counts = read_batches(spark, f"{out}/partials", ACTION_PARTIAL).groupBy("window_start", "action").agg(
        F.sum("events").cast("long").alias("events"), F.sum("value_sum").alias("value_sum")
    ).where("events > 0")
    users = (
        read_batches(spark, f"{out}/users", ACTION_USERS_PARTIAL)
        .groupBy("window_start", "action", "user_id").agg(F.sum("n").alias("n")).where("n > 0")
        .groupBy("window_start", "action").agg(F.count(F.lit(1)).alias("users"))
    )
    joined = counts.join(users, counts["window_start"].eqNullSafe(users["window_start"]) & counts["action"].eqNullSafe(users["action"]), "left")
    return joined.select(
        counts["window_start"], counts["action"], "events",
        F.coalesce(users["users"], F.lit(0)).cast("long").alias("users"), "value_sum",
    )


LOAD_INTERVAL = {"processingTime": "10 seconds"}


def json_to_table(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    location: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    message_key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """Append accepted events to ``table`` (created at ``location`` if absent) every ten
    seconds, and rejected messages with their reason to ``quarantine``.

    Rows that were loaded are never changed: with a ``message_key``, the earliest delivery
    of the micro-batch in which a message first comes is the one loaded.

    The table is partitioned by ``load_id``, which belongs to the checkpoint, and
    ``load_batch``. Each micro-batch overwrites only its own partition: a batch replayed
    after a restart writes no row twice, and a load from another checkpoint adds to the
    table. Without a ``trigger`` the query runs on until it is stopped.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, load_id STRING, load_batch BIGINT) USING parquet "
        f"PARTITIONED BY (load_id, load_batch) LOCATION '{location}'"
    )

    def body(batch: DataFrame, batch_id: int) -> None:
        checked = _checked(batch.where(~F.col("revised"))).persist()
        try:
            accepted = checked.where(F.col("_chk.reason").isNull()).select(
                *[F.col("_chk.event")[f.name].alias(f.name) for f in EVENT_SCHEMA.fields]
            )
            load_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            view = f"_load_{load_id.replace('-', '_')}_{int(batch_id)}"
            accepted.createOrReplaceTempView(view)
            batch.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = '{load_id}', "
                f"load_batch = {int(batch_id)}) SELECT * FROM {view}"
            )
            batch.sparkSession.catalog.dropTempView(view)
            rejected = checked.where(F.col("_chk.reason").isNotNull()).select(
                *QUARANTINE_SCHEMA.fieldNames()[:-1], F.col("_chk.reason").alias("reason")
            )
            write_batch(rejected, f"{quarantine}/load_id={load_id}", batch_id)
        finally:
            checked.unpersist()

    return per_message_batch(stream, body, quarantine, checkpoint, trigger or LOAD_INTERVAL, message_key)


# --- running totals and a monitor -------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("last_publish_time", T.TimestampType()),
    ]
)


def running_word_totals(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, message_key: tuple[str, ...] | None = None
) -> StreamingQuery:
    """Keep the table of (word, n, last_publish_time) at ``out/totals`` up to date; payloads that
    are not UTF-8 go to ``out/quarantine``.

    Each micro-batch rewrites only the buckets of the table that hold its words, and one that
    is replayed after a stop starts from the totals before it. The publish time of a delivery
    that no longer counts may stay a word's last one.
    """

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy("word").agg(
            F.sum("n").cast("long").alias("n"), F.max("last_publish_time").alias("last_publish_time")
        )

    def body(batch: DataFrame, batch_id: int) -> None:
        good, bad = _split_utf8(batch)
        write_batch(bad, f"{out}/quarantine", batch_id)
        words = good.select("publish_time", "change", F.explode(tokens("text", UNICODE_WORD)).alias("word"))
        last = F.max(F.when(F.col("change") > 0, F.col("publish_time"))).alias("last_publish_time")
        write_batch(words.groupBy("word").agg(_changes().alias("n"), last), f"{out}/changes", batch_id)
        changed = batch.sparkSession.read.schema(TOTALS_SCHEMA).parquet(batch_folder(f"{out}/changes", batch_id))
        merge_changes(changed, f"{out}/totals", TOTALS_SCHEMA, ["word"], merge, batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def running_word_totals_result(spark: SparkSession, out: str) -> DataFrame:
    """The totals table as it is now."""
    return read_merged(spark, f"{out}/totals", TOTALS_SCHEMA).where("n > 0")


MONITOR_PARTIAL = T.StructType([T.StructField("length", T.IntegerType()), T.StructField("n", T.LongType())])


def word_monitor(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    log_words: bool = True,
    message_key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """Blank messages, unchanged, to ``out/empty``; how many words of each length the others have,
    as partial rows per micro-batch; every word logged where it is processed."""

    def body(batch: DataFrame, batch_id: int) -> None:
        good, bad = _split_utf8(batch)
        write_batch(bad, f"{out}/quarantine", batch_id)
        blank = is_blank("text")
        write_batch(good.where(blank & (F.col("change") > 0)).drop("change", "revised"), f"{out}/empty", batch_id)
        # A blank message keeps one row with no word, so one aggregate counts both.
        toks = F.when(blank, F.array().cast("array<string>")).otherwise(tokens("text", UNICODE_WORD))
        words = good.where(blank | (F.size(toks) > 0)).select("change", F.explode_outer(toks).alias("word"))
        if log_words:
            words = logged(words, "word", "word: ")
        write_batch(words.groupBy(F.length("word").alias("length")).agg(_changes().alias("n")), f"{out}/lengths", batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def word_monitor_result(spark: SparkSession, out: str, max_short: int = 3) -> DataFrame:
    """Merge the lengths of all micro-batches into the word-length summary."""
    lengths = read_batches(spark, f"{out}/lengths", MONITOR_PARTIAL).groupBy("length").agg(F.sum("n").cast("long").alias("n"))
    length, n = F.col("length").cast("long"), F.col("n")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    count, length_sum = total(F.when(length >= 0, n)), total(length * n)
    return lengths.where("n > 0").agg(
        total(F.when(length <= max_short, n)).alias("short_words_count"),
        total(F.when(length > max_short, n)).alias("long_words_count"),
        count.alias("length_count"),
        length_sum.alias("length_sum"),
        F.min(length).alias("length_min"),
        F.max(length).alias("length_max"),
        F.try_divide(length_sum.cast("double"), F.nullif(count, F.lit(0))).alias("length_mean"),
        total(F.when(length.isNull(), n)).alias("empty_messages"),
    )


# --- publishing ---------------------------------------------------------------------


def publish_messages(
    payloads: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    data: str = "payload",
    topic: str = "published",
) -> StreamingQuery:
    """Publish each binary ``data`` value as one message of ``topic`` to a topic folder.

    The rows have the columns of every message stream, each with a new message_id, so
    any subscriber can read them. Neither a failed task nor a restart publishes anything twice.
    """
    now = F.current_timestamp()
    messages = payloads.select(
        F.expr("uuid()").alias("message_id"),
        F.lit(topic).alias("topic"),
        now.alias("publish_time"),
        now.alias("received_at"),
        F.col(data).alias("data"),
    )
    return publish_stream(messages, folder, checkpoint, trigger)


def publish_counts(counts: DataFrame, folder: str, topic: str) -> None:
    """Publish each count (window_start, word, n) as a message ``word: n`` of ``topic``.

    A count that the topic has already is not published again; one that has changed since is
    published as a correction. Message ids are ``<window>/<word>``, with ``/<number>`` for
    corrections, so the newest message of a window and word holds what counts.
    """
    now = F.current_timestamp()
    place = F.concat_ws("/", F.unix_seconds("window_start").cast("string"), "word").alias("place")
    due = counts.select(place, utf8_bytes(F.concat("word", F.lit(": "), F.col("n").cast("string"))).alias("data"))
    parts = F.split("message_id", "/")
    earlier = published(due.sparkSession, folder).where(F.col("topic") == topic).select(
        F.concat_ws("/", parts[0], parts[1]).alias("place"),
        F.coalesce(F.try_element_at(parts, F.lit(3)).cast("int"), F.lit(0)).alias("number"),
        F.col("data").alias("last"),
    )
    earlier = earlier.groupBy("place").agg(F.max_by("last", "number").alias("last"), F.max("number").alias("number"))
    gone = F.encode(F.concat(F.split("place", "/")[1], F.lit(": 0")), "UTF-8")  # the word no longer occurs
    due = due.join(earlier, "place", "full").withColumn("data", F.coalesce("data", gone))
    due = due.where(F.col("last").isNull() | (F.col("last") != F.col("data")))
    number = F.coalesce(F.col("number") + 1, F.lit(0))
    messages = due.select(
        F.when(number > 0, F.concat_ws("/", "place", number.cast("string"))).otherwise(F.col("place")).alias("message_id"),
        F.lit(topic).alias("topic"),
        now.alias("publish_time"),
        now.alias("received_at"),
        "data",
    )
    publish(messages, folder)


def encode_messages(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``payload`` = the UTF-8 bytes of ``text``."""
    return df.withColumn("payload", utf8_bytes(text))


# --- windows emitted once, when they close ------------------------------------------------

CLOSED_SCHEMA = T.StructType([T.StructField("closed_until", T.TimestampType())])
WINDOW_SCHEMA = T.StructType([*WORD_COUNT_PARTIAL.fields[1:], T.StructField("final", T.BooleanType())])


def closed_window_counts(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str,
    trigger: dict | None = None,
    window: str = "15 seconds",
    message_key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """Count words per window; a window's counts are final, and emitted once, when it closes.

    After each micro-batch, windows close that end ``lateness`` or more before the newest publish
    time so far. Every message is either counted or set aside in ``out/set_aside``, with the reason
    ``late`` if its window had closed, or ``not_utf8``. With a ``message_key`` only the first
    delivery of a message is looked at. Read the counts with :func:`closed_window_counts_result`.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = F.col("batch_id") == batch_id - 1
        last = read_batches(spark, f"{out}/closed", CLOSED_SCHEMA).where(before).first() if batch_id else None
        closed = F.lit(last and last["closed_until"]).cast("timestamp")
        newest = F.max("publish_time") - F.expr(f"INTERVAL {lateness}")
        until = batch.agg(F.greatest(newest, closed).alias("closed_until")).first()
        until = F.lit(until["closed_until"]).cast("timestamp")
        write_batch(spark.range(0, 1, 1, 1).select(until.alias("closed_until")), f"{out}/closed", batch_id)

        w = F.window("publish_time", window)
        flagged = batch.where(~F.col("revised")).select("*", w.start.alias("window_start"), w.end.alias("window_end"))
        reason = F.when(~is_utf8("data"), "not_utf8").when(F.col("window_end") <= closed, "late")
        flagged = flagged.withColumn("reason", reason)
        write_batch(flagged.where("reason IS NOT NULL").drop("change", "revised"), f"{out}/set_aside", batch_id)
        words = F.explode(tokens(utf8_text("data"), UNICODE_WORD)).alias("word")
        counts = flagged.where("reason IS NULL").select("window_start", "window_end", words)
        counts = counts.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("n"))
        # Only the windows still open after the last micro-batch are read again.
        still_open = read_batches(spark, f"{out}/windows", WINDOW_SCHEMA).where(before & ~F.col("final"))
        waiting = still_open.select(*counts.columns).unionByName(counts) if batch_id else counts
        waiting = waiting.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))
        final = F.coalesce(F.col("window_end") <= until, F.lit(False))
        write_batch(waiting.withColumn("final", final), f"{out}/windows", batch_id)

    return per_message_batch(stream, body, out, checkpoint, trigger, message_key)


def closed_window_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """The counts of all windows closed so far."""
    return read_batches(spark, f"{out}/windows", WINDOW_SCHEMA).where("final").select("window_start", "window_end", "word", "n")

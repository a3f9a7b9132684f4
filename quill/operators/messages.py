"""Batch jobs over delivered messages (message_id, topic, publish_time, received_at, data).

A topic can carry most of the traffic, so no job here sorts or collects a whole
topic in one task. Per-topic orderings are reduced first to fixed-width time
buckets (a combinable aggregation), and only the bucket summaries, whose count
is bounded by the time span rather than by the data, are ordered per topic.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quill.functions.encoding import is_utf8, utf8_text
from quill.functions.text import UNICODE_WORD, is_blank, tokens
from quill.operators.udfs import fold_groups

# Deliveries of a message in order of preference: the smallest of these columns, in turn.
DELIVERY_ORDER = ("received_at", "data", "publish_time", "topic")
MESSAGE_COLUMNS = ["message_id", "topic", "publish_time", "received_at", "data"]


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def first_deliveries(
    df: DataFrame, key: tuple[str, ...] = ("message_id",), order: tuple[str, ...] = DELIVERY_ORDER
) -> DataFrame:
    """One row per message: the earliest received delivery, ties by smallest data bytes,
    then by publish time and topic.

    The whole row is one ordered struct, so a payload travels once. Jobs that do not need
    the payload select it away first and pass an ``order`` without ``data``.
    """
    others = [c for c in df.columns if c not in key]
    first = [c for c in order if c in others]
    chosen = F.min(F.struct(*first, *[c for c in others if c not in first]))
    return df.groupBy(*key).agg(chosen.alias("_m")).select(*key, *[F.col("_m")[c].alias(c) for c in others])


def chosen_deliveries(df: DataFrame) -> DataFrame:
    """:func:`first_deliveries` with ``payloads``, how many different payloads a message has.

    Equal payloads are merged first, so that no task counts distinct values in memory.
    """
    per_payload = first_deliveries(df, ("message_id", "data"))
    return per_payload.groupBy("message_id").agg(
        F.min(F.struct(*DELIVERY_ORDER)).alias("_m"), F.count(F.lit(1)).alias("payloads")
    ).select("message_id", *[F.col("_m")[c].alias(c) for c in MESSAGE_COLUMNS[1:]], "payloads")


def _served(minutes: Iterator[dict]) -> Iterator[dict]:
    """One topic's minutes in order, with what the subscriber does in each."""
    waiting, last = 0, None
    for row in minutes:
        capacity = row["capacity"]
        if last is not None:  # it works off what waits while nothing arrives
            waiting = max(0, waiting - capacity * (row["m"] - last - 1))
        load = waiting + row["arrived"]
        processed = min(load, capacity)
        lost = max(0, load - processed - row["buffer"])
        yield row | {"carried": waiting, "processed": processed, "waiting": load - processed - lost, "lost": lost}
        waiting, last = load - processed - lost, row["m"]


def subscriber_load(df: DataFrame, capacity: int | None = None, buffer: int | None = None) -> DataFrame:
    """(topic, minute, capacity, carried, arrived, processed, waiting, lost) for minutes with messages.

    A subscriber handles ``capacity`` messages a minute (default: the topic's mean rate, rounded
    up), keeps at most ``buffer`` waiting (default: five minutes' capacity) and loses the others.
    ``carried`` + ``arrived`` = ``processed`` + ``waiting`` + ``lost``. Messages are summed per
    minute first, so the rows of a busy topic depend on the time span, not on the traffic.
    """
    minute = 60_000_000
    published = df.groupBy("topic", "message_id").agg(F.min(_micros("publish_time")).alias("published"))
    per_minute = published.groupBy("topic", F.floor(F.col("published") / F.lit(minute)).alias("m")).agg(
        F.count(F.lit(1)).alias("arrived")
    )
    span = F.max("m") - F.min("m") + 1
    rates = per_minute.groupBy("topic").agg(F.ceil(F.sum("arrived") / span).alias("rate"))
    chosen = F.lit(capacity).cast("bigint") if capacity is not None else F.col("rate")
    limits = rates.select("topic", chosen.alias("capacity")).withColumn(
        "buffer", F.lit(buffer).cast("bigint") if buffer is not None else 5 * F.col("capacity")
    )
    schema = "topic string, m bigint, capacity bigint, carried bigint, arrived bigint, processed bigint, waiting bigint, lost bigint"
    served = fold_groups(per_minute.join(limits, "topic"), ["topic"], ["m"], _served, schema)
    return served.withColumn("m", F.timestamp_micros(F.col("m") * minute)).withColumnRenamed("m", "minute")


def waiting_per_minute(df: DataFrame) -> DataFrame:
    """(topic, minute, waiting, oldest_seconds): messages published but not yet received at
    each whole minute, where there are any.

    Messages that wait over the same minutes are summed before those minutes are listed, so
    the rows listed depend on the time span, not on the traffic.
    """
    minute = 60_000_000
    per_message = df.groupBy("topic", "message_id").agg(
        F.min(_micros("publish_time")).alias("published"), F.min(_micros("received_at")).alias("received")
    )
    first = F.ceil(F.col("published") / F.lit(minute)).alias("first")
    last = (F.ceil(F.col("received") / F.lit(minute)) - 1).alias("last")
    spans = (
        per_message.select("topic", "published", first, last)
        .where(F.col("first") <= F.col("last"))
        .groupBy("topic", "first", "last")
        .agg(F.count(F.lit(1)).alias("n"), F.min("published").alias("oldest"))
    )
    return (
        spans.select("topic", F.explode(F.sequence("first", "last")).alias("m"), "n", "oldest")
        .groupBy("topic", "m")
        .agg(F.sum("n").cast("long").alias("waiting"), F.min("oldest").alias("oldest"))
        .select(
            "topic",
            F.timestamp_micros(F.col("m") * minute).alias("minute"),
            "waiting",
            ((F.col("m") * minute - F.col("oldest")) / F.lit(1e6)).alias("oldest_seconds"),
        )
    )


def dedupe_deliveries(df: DataFrame) -> DataFrame:
    """(message_id, topic, publish_time, data, first_received_at, deliveries) per message id."""
    return df.groupBy("message_id").agg(
        F.min(F.struct(*DELIVERY_ORDER)).alias("_m"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "message_id",
        F.col("_m.topic").alias("topic"),
        F.col("_m.publish_time").alias("publish_time"),
        F.col("_m.data").alias("data"),
        "first_received_at",
        "deliveries",
    )


def decode_payloads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded, quarantine): ``text`` of valid UTF-8 payloads; the other rows unchanged."""
    flagged = df.withColumn("_ok", is_utf8("data"))
    decoded = flagged.where("_ok").withColumn("text", utf8_text("data")).drop("_ok")
    quarantine = flagged.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("not_utf8"))
    return decoded, quarantine


def latency_stats(df: DataFrame) -> DataFrame:
    """Per topic: messages, deliveries, redeliveries and publish-to-first-receipt delays."""
    per_message = df.groupBy("topic", "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first"),
        F.min_by("publish_time", F.struct("received_at", "publish_time")).alias("publish_time"),
    )
    delay = (_micros("first") - _micros("publish_time")) / F.lit(1e6)
    return per_message.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("long").alias("redeliveries"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        F.avg(delay).alias("mean_delay"),
        F.count_if(delay > 60).cast("long").alias("over_60s"),
    )


def redelivery_gaps(df: DataFrame) -> DataFrame:
    """Per topic: messages delivered more than once and the seconds between their first and
    last receipt (largest and mean), to size how long a stream must remember message ids."""
    per_message = df.groupBy("topic", "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        ((_micros(F.max("received_at")) - _micros(F.min("received_at"))) / F.lit(1e6)).alias("gap"),
    )
    return (
        per_message.where(F.col("deliveries") > 1)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("redelivered_messages"),
            F.max("gap").alias("max_gap_seconds"),
            F.avg("gap").alias("mean_gap_seconds"),
        )
    )


def late_arrivals(df: DataFrame, max_lag_seconds: float = 60.0) -> DataFrame:
    """Messages received after a message of the same topic published more than
    ``max_lag_seconds`` later.

    What a message is compared with, the greatest publish time received before it, depends
    on its topic and time of receipt alone. So it is worked out on one row per time of
    receipt: from the earlier ones of its second, the earlier seconds of its minute and the
    earlier minutes of its topic. A second has at most a million of them, in microseconds,
    however busy the topic is.
    """
    firsts = first_deliveries(
        df.select("message_id", "topic", "publish_time", "received_at"),
        order=("received_at", "publish_time", "topic"),
    )
    rows = firsts.select(
        "*",
        F.struct("topic").alias("feed"),  # unlike a bare NULL, it equals itself in joins
        _micros("received_at").alias("rx"),
        _micros("publish_time").alias("px"),
    ).where("rx IS NOT NULL")

    def newest_before(within: list[str], at: str) -> Column:
        order = Window.partitionBy(*within).orderBy(at)
        return F.max("px").over(order.rowsBetween(Window.unboundedPreceding, -1))

    newest = F.max("px").alias("px")
    second = F.floor(F.col("rx") / F.lit(1_000_000))
    times = rows.groupBy("feed", F.floor(second / F.lit(60)).alias("minute"), second.alias("second"), "rx").agg(newest)
    seconds = times.groupBy("feed", "minute", "second").agg(newest)
    minutes = seconds.groupBy("feed", "minute").agg(newest)
    times = times.select("feed", "minute", "second", "rx", newest_before(["feed", "minute", "second"], "rx").alias("a"))
    seconds = seconds.select("feed", "minute", "second", newest_before(["feed", "minute"], "second").alias("b"))
    minutes = minutes.select("feed", "minute", newest_before(["feed"], "minute").alias("c"))
    before = times.join(seconds.join(minutes, ["feed", "minute"]), ["feed", "minute", "second"])
    before = before.select("feed", "rx", F.greatest("a", "b", "c").alias("newest"))
    lag = (F.col("newest") - F.col("px")) / F.lit(1e6)
    return rows.join(before, ["feed", "rx"]).where(lag > max_lag_seconds).select(
        "message_id", "topic", "publish_time", "received_at", lag.alias("lateness_seconds")
    )


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    extra_aggs: dict[str, tuple[Column, callable]] | None = None,
) -> DataFrame:
    """(key, session_start, session_end, n, extras...) for gap-separated sessions.

    A new session starts where a timestamp exceeds the previous one of its key by
    more than the gap. Events inside one gap-wide bucket are never more than a gap
    apart, so each bucket lies within one session: buckets are summarised with a
    combinable aggregation, and only the bucket summaries of a key (at most its
    time span divided by the gap) are ordered to find session breaks.

    ``extra_aggs`` maps an output name to (bucket aggregate, session merge).
    """
    width = int(gap_seconds * 1_000_000)
    extra_aggs = extra_aggs or {}
    t = _micros(ts)
    per_bucket = df.groupBy(F.col(key), F.floor(t / width).alias("_bucket")).agg(
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[agg.alias(name) for name, (agg, _) in extra_aggs.items()],
    )
    order = Window.partitionBy(key).orderBy("_bucket")
    breaks = per_bucket.withColumn(
        "_new",
        F.when(
            (F.lag("_last").over(order).isNull()) | (F.col("_first") - F.lag("_last").over(order) > width), 1
        ).otherwise(0),
    ).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return breaks.groupBy(key, "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last") + width).alias("session_end"),
        F.sum("_n").cast("long").alias("n"),
        *[merge(name).alias(name) for name, (_, merge) in extra_aggs.items()],
    ).drop("_session")


def blank_and_words(df: DataFrame, text: str = "text", pattern: str = UNICODE_WORD) -> DataFrame:
    """(message_id, output, position, value): a blank text once under ``empty``, unchanged;
    otherwise each word under ``words`` with its 1-based position."""
    empty = F.array(
        F.struct(
            F.lit("empty").alias("output"),
            F.lit(None).cast("long").alias("position"),
            F.col(text).alias("value"),
        )
    )
    words = F.transform(
        tokens(text, pattern),
        lambda w, i: F.struct(
            F.lit("words").alias("output"), (i + 1).cast("long").alias("position"), w.alias("value")
        ),
    )
    return df.select("message_id", F.inline(F.when(is_blank(text), empty).otherwise(words)))

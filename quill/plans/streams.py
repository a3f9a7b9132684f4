"""Streaming jobs run over the message tables of a folder.

Each job reads ``text_messages.parquet`` or ``json_messages.parquet`` of the
folder as a file stream, runs until the available input is processed
(``availableNow``), and returns its output read back as a batch DataFrame.
Outputs and checkpoints go to the folder ``output``. Called again with the same
``output``, a job goes on where it stopped: it reads the new messages only, and its
result covers all. Without ``output`` it gets a fresh folder under the session's
checkpoint folder. The ``quill.streaming.jobs`` functions behind them take a trigger;
with ``{"processingTime": "10 seconds"}`` they run continuously instead.

A message may be delivered several times with different payloads. Each counts once, by
its earliest delivery, so that no result depends on the order in which files were read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.encoding import utf8_bytes
from quill.operators.messages import chosen_deliveries, first_deliveries
from quill.session import work_dir
from quill.sources.tables import MESSAGE_SCHEMA
from quill.sources.topic_log import subscribe
from quill.streaming import jobs as J
from quill.streaming.runner import append_to_folder, read_batches
from quill.streaming.sources import message_stream, subscription_stream, topic_from

TEXT_TOPIC = "projects/proj-alpha-17/topics/text-feed"
MONITOR_SUBSCRIPTION = "projects/proj-alpha-17/subscriptions/text-feed-monitor"
COUNTER_SUBSCRIPTION = "projects/proj-alpha-17/subscriptions/text-feed-counter"
LOADER_SUBSCRIPTION = "projects/proj-alpha-17/subscriptions/app-telemetry-loader"
COUNTS_TOPIC = "projects/proj-alpha-17/topics/word-counts"
JOB_START = "2026-03-05T00:00:00Z"


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return message_stream(spark, folder, "text_messages")


def _json(spark: SparkSession, folder: str) -> DataFrame:
    return message_stream(spark, folder, "json_messages")


def _landed(stream: DataFrame, base: str) -> DataFrame:
    """All deliveries of the stream so far, kept in ``base``; a restart goes on where it stopped."""
    append_to_folder(stream.select(*MESSAGE_SCHEMA.names), f"{base}/deliveries", f"{base}/deliveries-checkpoint")
    return stream.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(f"{base}/deliveries")


def _output(spark: SparkSession, job: str, output: str | None) -> str:
    return output.rstrip("/") if output else work_dir(spark, job)


def stream_dedupe_choice(
    spark: SparkSession, folder: str, source: str = "text_messages", output: str | None = None
) -> DataFrame:
    """One delivery per message id, the same in every run, and how many payloads the id came with."""
    if source not in ("text_messages", "json_messages"):
        raise ValueError(f"unknown message table {source!r}")
    stream = message_stream(spark, folder, source)
    return chosen_deliveries(_landed(stream, _output(spark, "stream_dedupe_choice", output)))


STREAM_DEDUPE_CHOICE_SQL = """
SELECT message_id, d.topic AS topic, d.publish_time AS publish_time, d.received_at AS received_at, d.data AS data, payloads
FROM (SELECT message_id, min({'received_at': received_at, 'data': data, 'publish_time': publish_time, 'topic': topic}) AS d,
             CAST(count(DISTINCT data) AS BIGINT) AS payloads
      FROM text_messages GROUP BY message_id)
"""


def read_subscription_backlog(
    spark: SparkSession, folder: str, subscription: str = MONITOR_SUBSCRIPTION, output: str | None = None
) -> DataFrame:
    """Every delivery of the subscription's messages, backlog included."""
    base = _output(spark, "read_subscription_backlog", output)
    received = subscription_stream(spark, folder, subscription, _text(spark, folder))
    append_to_folder(received.select("message_id", "publish_time", "data"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


READ_SUBSCRIPTION_BACKLOG_SQL = """
SELECT m.message_id, m.publish_time, m.data FROM text_messages m JOIN subscriptions s ON m.topic = s.topic
WHERE s.subscription = 'projects/proj-alpha-17/subscriptions/text-feed-monitor' AND m.publish_time >= s.created_at
"""


def read_topic_from_start(
    spark: SparkSession, folder: str, topic: str = TEXT_TOPIC, start: str = JOB_START, output: str | None = None
) -> DataFrame:
    """Each message of ``topic`` published from ``start`` on, once.

    The stream keeps every delivery; the earliest received one is chosen on reading, so
    the result does not depend on the order in which files were read.
    """
    landed = _landed(topic_from(_text(spark, folder), topic, start), _output(spark, "read_topic_from_start", output))
    return first_deliveries(landed).select("message_id", "publish_time", "data")


def assign_message_windows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each message once, by its earliest delivery, with the 15-second window of its publish time."""
    landed = _landed(_text(spark, folder), _output(spark, "assign_message_windows", output))
    return J.assign_windows(first_deliveries(landed))


ASSIGN_MESSAGE_WINDOWS_SQL = """
SELECT message_id, arg_min(topic, (received_at, data)) AS topic, arg_min(publish_time, (received_at, data)) AS publish_time,
       to_timestamp(floor(epoch_us(arg_min(publish_time, (received_at, data))) / 15000000) * 15) AS window_start,
       to_timestamp(floor(epoch_us(arg_min(publish_time, (received_at, data))) / 15000000) * 15 + 15) AS window_end
FROM text_messages GROUP BY message_id
"""


MESSAGE = ("message_id",)


def _word_counts_run(spark: SparkSession, folder: str, output: str | None) -> str:
    base = _output(spark, "windowed_word_counts", output)
    J.windowed_word_counts(_text(spark, folder), base, f"{base}/checkpoint", message_key=MESSAGE)
    return base


def windowed_word_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(topic, window_start, window_end, word, n) over 15-second publish-time windows.

    What the stream writes, payloads set aside included, goes to ``output``.
    """
    return J.windowed_word_counts_result(spark, _word_counts_run(spark, folder, output), by_topic=True)


_UNIQUE_TEXT = """(SELECT message_id, arg_min(topic, (received_at, data)) AS topic,
       arg_min(publish_time, (received_at, data)) AS publish_time, arg_min(data, (received_at, data)) AS data
       FROM text_messages GROUP BY message_id)"""

WINDOWED_WORD_COUNTS_SQL = f"""
SELECT topic, to_timestamp(w * 15) AS window_start, to_timestamp(w * 15 + 15) AS window_end, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT topic, floor(epoch_us(publish_time) / 15000000) AS w,
             unnest(regexp_extract_all(decode(data), '[\\p{{L}}\\p{{N}}_'']+')) AS word
      FROM {_UNIQUE_TEXT} WHERE try(decode(data)) IS NOT NULL)
GROUP BY ALL
"""


def sliding_window_word_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(window_start, window_end, word, n) over 60-second windows sliding by 15 seconds.

    The stream writes 15-second tumbling partials; each sliding window sums four of them.
    """
    partials = read_batches(spark, f"{_word_counts_run(spark, folder, output)}/partials", J.WORD_COUNT_PARTIAL)
    return J.sliding_from_tumbling(partials, 60, 15)


def windowed_top_words(spark: SparkSession, folder: str, k: int = 3, output: str | None = None) -> DataFrame:
    """(window_start, rank, word, n): the top ``k`` words of each 15-second window."""
    counts = J.windowed_word_counts_result(spark, _word_counts_run(spark, folder, output), by_topic=False)
    return J.top_words_per_window(counts, k)


def windowed_word_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(topic, window) message, blank-message and word metrics over 15-second windows."""
    return J.windowed_word_metrics_result(spark, _word_counts_run(spark, folder, output))


def trending_words(
    spark: SparkSession, folder: str, min_count: int = 5, min_growth: float = 2, output: str | None = None
) -> DataFrame:
    """(topic, hour, word, n, before, growth): words used far more in an hour than in the day before."""
    base = _output(spark, "trending_words", output)
    J.windowed_word_counts(_text(spark, folder), base, f"{base}/checkpoint", window="1 hour", message_key=MESSAGE)
    return J.trending(J.windowed_word_counts_result(spark, base), min_count, min_growth)


TRENDING_WORDS_SQL = r"""
WITH w AS (SELECT topic, date_trunc('hour', publish_time) AS hour, unnest(regexp_extract_all(decode(data), '[\p{L}\p{N}_'']+')) AS word
           FROM (SELECT arg_min(topic, (received_at, data)) AS topic, arg_min(publish_time, (received_at, data)) AS publish_time,
                        arg_min(data, (received_at, data)) AS data FROM text_messages GROUP BY message_id) WHERE try(decode(data)) IS NOT NULL),
     c AS (SELECT topic, hour, word, count(*) AS n FROM w GROUP BY ALL),
     t AS (SELECT topic, hour, sum(n) AS total FROM c GROUP BY ALL),
     s AS (SELECT a.topic, a.hour, any_value(a.total) AS total, sum(b.total) AS total_before FROM t a JOIN t b
           ON a.topic = b.topic AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR GROUP BY a.topic, a.hour),
     r AS (SELECT a.topic, a.hour, a.word, any_value(a.n) AS n, coalesce(sum(b.n), 0) AS before FROM c a LEFT JOIN c b
           ON a.topic = b.topic AND a.word = b.word AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
           WHERE a.n >= 5 GROUP BY a.topic, a.hour, a.word)
SELECT r.topic, r.hour, word, CAST(n AS BIGINT) AS n, CAST(before AS BIGINT) AS before,
       CASE WHEN before > 0 THEN CAST(n * total_before AS DOUBLE) / (before * total) END AS growth
FROM r JOIN s ON r.topic = s.topic AND r.hour = s.hour WHERE before = 0 OR n * total_before >= 2 * before * total
"""


def word_length_quantiles_by_range(
    spark: SparkSession, folder: str, ranges: list[tuple] | None = None, output: str | None = None
) -> DataFrame:
    """(range_start, range_end, q, words, length): word length quantiles of any ranges of hours.

    They are answered from one small summary per hour, kept in ``<output>/hours``.
    """
    base = _output(spark, "word_length_quantiles_by_range", output)
    J.hourly_word_lengths(_text(spark, folder), base, f"{base}/checkpoint", message_key=MESSAGE)
    return J.word_length_quantiles(spark, base, ranges)


def running_word_totals(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The running (word, n, last_publish_time) table after the whole stream.

    Payloads that are not UTF-8 go to ``<output>/quarantine``.
    """
    base = _output(spark, "running_word_totals", output)
    J.running_word_totals(_text(spark, folder), base, f"{base}/checkpoint", message_key=MESSAGE)
    return J.running_word_totals_result(spark, base)


def hourly_message_volume(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Messages, payload bytes and empty payloads per topic and UTC hour over both streams."""
    base = _output(spark, "hourly_message_volume", output)
    both = _text(spark, folder).unionByName(_json(spark, folder))
    J.hourly_volume(both, base, f"{base}/checkpoint", message_key=("topic", "message_id"))
    return J.hourly_volume_result(spark, base)


def approx_distinct_words_per_hour(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct words per topic and hour, with exact message counts."""
    base = _output(spark, "approx_distinct_words_per_hour", output)
    J.distinct_words_per_hour(_text(spark, folder), base, f"{base}/checkpoint", message_key=MESSAGE)
    return J.distinct_words_per_hour_result(spark, base)


def json_action_counts_per_minute(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accepted events, distinct users and finite value totals per action and minute."""
    base = _output(spark, "json_action_counts_per_minute", output)
    J.action_counts_per_minute(_json(spark, folder), base, f"{base}/checkpoint", message_key=MESSAGE)
    return J.action_counts_per_minute_result(spark, base)


def stream_json_to_table(
    spark: SparkSession,
    folder: str,
    subscription: str = LOADER_SUBSCRIPTION,
    trigger: dict | None = None,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Accepted events of the subscription appended to ``table``; rejected ones quarantined.

    The table is created under ``output`` if it does not exist. Without ``table`` it gets a
    name of its own. Without ``trigger`` events are loaded every 10 seconds until there are no more.
    """
    base = _output(spark, "stream_json_to_table", output)
    table = table or f"app_events_{uuid.uuid4().hex[:8]}"
    stream = subscription_stream(spark, folder, subscription, _json(spark, folder))
    query = J.json_to_table(
        spark, stream, table, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", trigger, message_key=MESSAGE
    )
    if query.isActive:  # a bounded run: load what there is, then stop
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return spark.table(table).drop("load_id", "load_batch")


def _publish_counts(spark: SparkSession, stream: DataFrame, output: str, topic: str) -> DataFrame:
    """Count the stream's words per 15-second window and publish each count to ``<output>/topic``.

    Returns the counts (window_start, window_end, word, n, payload). Undecodable messages
    are kept in ``<output>/quarantine`` and word metrics in ``<output>/metrics``.
    Called again with the same ``output`` after a stop, it counts the new messages and
    publishes the counts that are new or have changed.
    """
    J.windowed_word_counts(stream, output, f"{output}/checkpoint", message_key=MESSAGE)
    counts = J.windowed_word_counts_result(spark, output, by_topic=False)
    J.publish_counts(counts, f"{output}/topic", topic)
    J.windowed_word_metrics_result(spark, output).agg(
        *[F.sum(c).alias(name) for c, name in (("words", "words"), ("word_lengths", "word_lengths"), ("blank_messages", "empty_messages"))]
    ).write.mode("overwrite").json(f"{output}/metrics")
    return counts.withColumn("payload", utf8_bytes(F.concat("word", F.lit(": "), F.col("n").cast("string"))))


def streaming_wordcount(
    spark: SparkSession, folder: str, subscription: str = COUNTER_SUBSCRIPTION, output: str | None = None
) -> DataFrame:
    """Count a subscription's words per 15-second window and publish each count as a message.

    Every message counts, however late it came. See :func:`publish_word_counts` for the
    published messages themselves.
    """
    stream = subscription_stream(spark, folder, subscription, _text(spark, folder))
    return _publish_counts(spark, stream, _output(spark, "streaming_wordcount", output), COUNTS_TOPIC)


STREAMING_WORDCOUNT_SQL = f"""
SELECT to_timestamp(w * 15) AS window_start, to_timestamp(w * 15 + 15) AS window_end, word, CAST(count(*) AS BIGINT) AS n,
       encode(word || ': ' || count(*)) AS payload
FROM (SELECT floor(epoch_us(publish_time) / 15000000) AS w, unnest(regexp_extract_all(decode(data), '[\\p{{L}}\\p{{N}}_'']+')) AS word
      FROM (SELECT message_id, arg_min(publish_time, (received_at, data)) AS publish_time, arg_min(data, (received_at, data)) AS data
            FROM text_messages m JOIN subscriptions s ON m.topic = s.topic AND m.publish_time >= s.created_at
            WHERE s.subscription = 'projects/proj-alpha-17/subscriptions/text-feed-counter' GROUP BY message_id)
      WHERE try(decode(data)) IS NOT NULL)
GROUP BY w, word
"""


def publish_word_counts(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    subscription: str | None = None,
    start: str = JOB_START,
    output_topic: str = COUNTS_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Publish a topic's or a subscription's word counts; returns what a new subscriber reads.

    A topic is read from ``start`` on, a subscription from its creation. Without either the
    text topic is read.
    """
    if topic and subscription:
        raise ValueError("give a topic or a subscription, not both")
    output = _output(spark, "publish_word_counts", output)
    if subscription:
        stream = subscription_stream(spark, folder, subscription, _text(spark, folder))
    else:
        stream = topic_from(_text(spark, folder), topic or TEXT_TOPIC, start)
    _publish_counts(spark, stream, output, output_topic)
    received = topic_from(subscribe(spark, f"{output}/topic"), output_topic)
    return _landed(received, work_dir(spark, "word_counts_subscriber"))


def late_message_drop(
    spark: SparkSession, messages: str, lateness: str = "10 minutes", output: str | None = None
) -> DataFrame:
    """(window_start, window_end, word, n) of the message files in ``messages``, read one by one.

    A 15-second window is emitted once, after a message published ``lateness`` after its end
    has come. Messages for it that come later are not counted, but listed in ``<output>/set_aside``.
    Windows still open at the end of the input are not emitted.
    """
    base = _output(spark, "late_message_drop", output)
    stream = message_stream(spark, messages, max_files_per_trigger=1)
    J.closed_window_counts(stream, base, f"{base}/checkpoint", lateness, message_key=MESSAGE)
    return J.closed_window_counts_result(spark, base)


def stream_word_monitor(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Word-length metrics of non-blank messages; blank ones routed to an ``empty`` output."""
    base = _output(spark, "stream_word_monitor", output)
    J.word_monitor(_text(spark, folder), base, f"{base}/checkpoint", message_key=MESSAGE)
    return J.word_monitor_result(spark, base)


# DuckDB statements of the stream results, over the tables read whole (each
# message id once, its earliest delivery).

_UNICODE_SQL = r"'[\p{L}\p{N}_'']+'"
_BLANK_SQL = r"'^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*$'"
_DECODED_TEXT = f"(SELECT *, decode(data) AS text FROM {_UNIQUE_TEXT} WHERE try(decode(data)) IS NOT NULL)"

READ_TOPIC_FROM_START_SQL = f"""
SELECT message_id, publish_time, data FROM {_UNIQUE_TEXT}
WHERE topic = 'projects/proj-alpha-17/topics/text-feed' AND publish_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

HOURLY_MESSAGE_VOLUME_SQL = """
SELECT topic, to_timestamp(floor(epoch_us(publish_time) / 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS messages, CAST(sum(octet_length(data)) AS BIGINT) AS payload_bytes,
       CAST(count(*) FILTER (WHERE octet_length(data) = 0) AS BIGINT) AS empty_payloads
FROM (SELECT topic, message_id, arg_min(publish_time, (received_at, data)) AS publish_time,
             arg_min(data, (received_at, data)) AS data
      FROM (SELECT * FROM text_messages UNION ALL SELECT * FROM json_messages) GROUP BY topic, message_id)
GROUP BY 1, 2
"""

SLIDING_WINDOW_WORD_COUNTS_SQL = f"""
SELECT to_timestamp((w - k) * 15) AS window_start, to_timestamp((w - k) * 15 + 60) AS window_end, word,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT floor(epoch_us(publish_time) / 15000000) AS w, unnest(regexp_extract_all(text, {_UNICODE_SQL})) AS word
      FROM {_DECODED_TEXT}), (SELECT unnest([0, 1, 2, 3]) AS k)
GROUP BY ALL
"""

WINDOWED_TOP_WORDS_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT window_start, word, n, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank
  FROM (SELECT to_timestamp(floor(epoch_us(publish_time) / 15000000) * 15) AS window_start, word, CAST(count(*) AS BIGINT) AS n
        FROM (SELECT publish_time, unnest(regexp_extract_all(text, {_UNICODE_SQL})) AS word FROM {_DECODED_TEXT})
        GROUP BY ALL))
WHERE rank <= 3
"""

RUNNING_WORD_TOTALS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n, max(publish_time) AS last_publish_time
FROM (SELECT publish_time, unnest(regexp_extract_all(text, {_UNICODE_SQL})) AS word FROM {_DECODED_TEXT})
GROUP BY word
"""

WINDOWED_WORD_METRICS_SQL = f"""
WITH m AS (SELECT topic, to_timestamp(floor(epoch_us(publish_time) / 15000000) * 15) AS window_start, text,
                  regexp_extract_all(text, {_UNICODE_SQL}) AS t FROM {_DECODED_TEXT}),
     a AS (SELECT topic, window_start, CAST(count(*) AS BIGINT) AS messages,
                  CAST(count(*) FILTER (WHERE regexp_matches(text, {_BLANK_SQL})) AS BIGINT) AS blank_messages,
                  CAST(sum(len(t)) AS BIGINT) AS words,
                  CAST(sum(list_sum(list_transform(t, lambda x: length(x)))) AS BIGINT) AS word_lengths,
                  CAST(max(list_max(list_transform(t, lambda x: length(x)))) AS BIGINT) AS max_length
           FROM m GROUP BY 1, 2),
     d AS (SELECT topic, window_start, CAST(count(DISTINCT w) AS BIGINT) AS distinct_words
           FROM (SELECT topic, window_start, unnest(t) AS w FROM m) GROUP BY 1, 2)
SELECT a.topic, a.window_start, messages, blank_messages, words, coalesce(distinct_words, 0) AS distinct_words,
       coalesce(word_lengths, 0) AS word_lengths, max_length
FROM a LEFT JOIN d ON a.topic = d.topic AND a.window_start = d.window_start
"""

STREAM_WORD_MONITOR_SQL = f"""
WITH m AS (SELECT text, regexp_matches(text, {_BLANK_SQL}) AS blank FROM {_DECODED_TEXT}),
     w AS (SELECT length(unnest(regexp_extract_all(text, {_UNICODE_SQL}))) AS len FROM m WHERE NOT blank)
SELECT CAST((SELECT count(*) FILTER (WHERE len <= 3) FROM w) AS BIGINT) AS short_words_count,
       CAST((SELECT count(*) FILTER (WHERE len > 3) FROM w) AS BIGINT) AS long_words_count,
       CAST((SELECT count(*) FROM w) AS BIGINT) AS length_count,
       CAST((SELECT coalesce(sum(len), 0) FROM w) AS BIGINT) AS length_sum,
       CAST((SELECT min(len) FROM w) AS BIGINT) AS length_min,
       CAST((SELECT max(len) FROM w) AS BIGINT) AS length_max,
       (SELECT sum(len) / count(*) FROM w) AS length_mean,
       CAST((SELECT count(*) FILTER (WHERE blank) FROM m) AS BIGINT) AS empty_messages
"""

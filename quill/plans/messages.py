"""Batch jobs over the delivered message tables ``text_messages`` and ``json_messages``.

Each job takes ``(spark, folder)`` and reads the named tables of the folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.encoding import is_utf8, utf8_text
from quill.functions.json_discovery import recovered_events
from quill.functions.json_values import payload_values
from quill.operators import events as E
from quill.operators import messages as M
from quill.operators.batching import in_batches
from quill.operators.sinks import write_by_status, write_side_output
from quill.operators.udfs import TEXT_OUTPUTS, emit_to_outputs, text_values
from quill.session import checkpoint_root, work_dir
from quill.sources.tables import MESSAGE_SCHEMA, read_table

_COLS = [f.name for f in MESSAGE_SCHEMA.fields]


def text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered text messages, one row per delivery."""
    return read_table(spark, folder, "text_messages", _COLS)


def json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered JSON event messages, one row per delivery."""
    return read_table(spark, folder, "json_messages", _COLS)


def both_message_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of both message tables together."""
    return text_messages(spark, folder).unionByName(json_messages(spark, folder))


def decode_text_payloads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(message_id, received_at, text) of every delivery whose payload is valid UTF-8; the
    others are set aside, with their message_id, in ``<output>/status=not_utf8``."""
    ok = is_utf8("data")
    rows = text_messages(spark, folder).select(
        "message_id",
        "received_at",
        utf8_text("data").alias("text"),
        F.when(~ok, F.col("data")).alias("data"),
        F.when(ok, F.lit("decoded")).otherwise(F.lit("not_utf8")).alias("status"),
    )
    written = write_by_status(rows, output or work_dir(spark, "decode_text_payloads"))
    return written.where(F.col("status") == "decoded").select("message_id", "received_at", "text")


def dedupe_redelivered_messages(
    spark: SparkSession, folder: str, source: str = "text_messages", output: str | None = None
) -> DataFrame:
    """One row per message id with its first receipt and delivery count, written as a table."""
    if source not in ("text_messages", "json_messages"):
        raise ValueError(f"unknown message table {source!r}")
    target = output or f"{work_dir(spark, 'dedupe_redelivered_messages')}/{source}_deduped"
    M.dedupe_deliveries(read_table(spark, folder, source, _COLS)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT message_id, arg_min(topic, (received_at, data)) AS topic, arg_min(publish_time, (received_at, data)) AS publish_time,
       arg_min(data, (received_at, data)) AS data, min(received_at) AS first_received_at, CAST(count(*) AS BIGINT) AS deliveries
FROM text_messages GROUP BY message_id
"""


def message_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic over both tables: messages, deliveries, redeliveries and first-receipt delays."""
    return M.latency_stats(both_message_tables(spark, folder).drop("data"))


MESSAGE_LATENCY_STATS_SQL = """
WITH m AS (
  SELECT topic, message_id, count(*) AS deliveries,
         (epoch_us(min(received_at)) - epoch_us(arg_min(publish_time, (received_at, data)))) / 1e6 AS delay
  FROM (SELECT * FROM text_messages UNION ALL SELECT * FROM json_messages) GROUP BY topic, message_id)
SELECT topic, CAST(count(*) AS BIGINT) AS messages, CAST(sum(deliveries) AS BIGINT) AS deliveries,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS redeliveries, min(delay) AS min_delay, max(delay) AS max_delay,
       avg(delay) AS mean_delay, CAST(count(*) FILTER (WHERE delay > 60) AS BIGINT) AS over_60s
FROM m GROUP BY topic
"""


def redelivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic over both tables: redelivered messages and their first-to-last receipt gaps."""
    return M.redelivery_gaps(both_message_tables(spark, folder).drop("data"))


REDELIVERY_GAPS_SQL = """
SELECT topic, CAST(count(*) AS BIGINT) AS redelivered_messages, max(gap) AS max_gap_seconds, avg(gap) AS mean_gap_seconds
FROM (SELECT topic, message_id, (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS gap
      FROM (SELECT * FROM text_messages UNION ALL SELECT * FROM json_messages)
      GROUP BY topic, message_id HAVING count(*) > 1)
GROUP BY topic
"""


def late_arrivals(spark: SparkSession, folder: str, max_lag_seconds: float = 60.0) -> DataFrame:
    """Text messages received after a same-topic message published more than a minute later."""
    return M.late_arrivals(text_messages(spark, folder), max_lag_seconds)


LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT message_id, arg_min(topic, (received_at, data)) AS topic, arg_min(publish_time, (received_at, data)) AS publish_time,
         min(received_at) AS received_at FROM text_messages GROUP BY message_id),
p AS (
  SELECT *, max(epoch_us(publish_time)) OVER (PARTITION BY topic ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax FROM f)
SELECT message_id, topic, publish_time, received_at, (pmax - epoch_us(publish_time)) / 1e6 AS lateness_seconds
FROM p WHERE pmax - epoch_us(publish_time) > 60000000
"""


def topic_activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = 5) -> DataFrame:
    """Per topic, sessions of messages separated by more than ``gap_minutes`` of publish time."""
    firsts = M.first_deliveries(
        both_message_tables(spark, folder).select("topic", "message_id", "publish_time", "received_at"),
        order=("received_at", "publish_time", "topic"),
    )
    sessions = M.gap_sessions(firsts, key="topic", ts="publish_time", gap_seconds=gap_minutes * 60)
    return sessions.select("topic", "session_start", "session_end", F.col("n").alias("messages"))


def _sessions_sql(key: str, source: str, gap_us: int, extra: str = "", extra_final: str = "") -> str:
    return f"""
WITH s AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY {key} ORDER BY t) IS NULL
                          OR t - lag(t) OVER (PARTITION BY {key} ORDER BY t) > {gap_us} THEN 1 ELSE 0 END AS brk
           FROM {source}),
g AS (SELECT *, sum(brk) OVER (PARTITION BY {key} ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT {key}, to_timestamp(0) + to_microseconds(min(t)) AS session_start,
       to_timestamp(0) + to_microseconds(max(t) + {gap_us}) AS session_end,
       CAST(count(*) AS BIGINT) AS {extra or 'messages'}{extra_final}
FROM g GROUP BY {key}, sid
"""


TOPIC_ACTIVITY_SESSIONS_SQL = _sessions_sql(
    "topic",
    "(SELECT arg_min(topic, (received_at, publish_time, topic)) AS topic, message_id, "
    "epoch_us(arg_min(publish_time, (received_at, publish_time, topic))) AS t FROM "
    "(SELECT * FROM text_messages UNION ALL SELECT * FROM json_messages) GROUP BY message_id)",
    300_000_000,
)


def route_blank_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Blank messages under ``empty`` unchanged, the words of the others under ``words``;
    undecodable payloads are set aside in ``<output>/status=not_utf8``."""
    ok = is_utf8("data")
    rows = M.first_deliveries(text_messages(spark, folder)).select(
        "message_id",
        utf8_text("data").alias("text"),
        F.when(~ok, F.col("data")).alias("data"),
        F.when(ok, F.lit("decoded")).otherwise(F.lit("not_utf8")).alias("status"),
    )
    written = write_by_status(rows, output or work_dir(spark, "route_blank_messages"))
    return M.blank_and_words(written.where(F.col("status") == "decoded"))


def _accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = E.parse_events(M.first_deliveries(json_messages(spark, folder)))
    return accepted


def parse_json_payloads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed event records of the accepted JSON messages, one per message id; rejected
    messages are set aside by their reason in ``<output>/status=<reason>``."""
    checked = E.checked_events(M.first_deliveries(json_messages(spark, folder)))
    reason = F.col("_chk.reason")
    rows = checked.select(
        "message_id",
        "publish_time",
        *[F.col("_chk.event")[c].alias(c) for c in E.EVENT_COLUMNS],
        "topic",
        "received_at",
        F.when(reason.isNotNull(), F.col("data")).alias("data"),
        F.coalesce(reason, F.lit("accepted")).alias("status"),
    )
    written = write_by_status(rows, output or work_dir(spark, "parse_json_payloads"))
    return written.where(F.col("status") == "accepted").select("message_id", "publish_time", *E.EVENT_COLUMNS)


def json_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """(reason, messages) of rejected JSON messages by first failing rule, each message id once."""
    return E.reject_reasons(M.first_deliveries(json_messages(spark, folder)))


def json_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(key, messages, in_schema) of top-level keys over JSON-object payloads, to spot schema drift."""
    return E.key_profile(M.first_deliveries(json_messages(spark, folder)))


def user_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user id (NULL included): events, distinct actions, finite value total, first and last publish time."""
    return E.user_counts(_accepted_events(spark, folder))


def user_event_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of accepted events separated by more than ``gap_minutes`` of publish time."""
    return E.user_sessions(_accepted_events(spark, folder), gap_minutes)


def message_backlog_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and minute, the messages still waiting to be received and the age of the oldest."""
    return M.waiting_per_minute(both_message_tables(spark, folder).drop("data"))


MESSAGE_BACKLOG_BY_MINUTE_SQL = """
SELECT topic, to_timestamp(m * 60) AS minute, CAST(count(*) AS BIGINT) AS waiting, max(m * 60 - p / 1e6) AS oldest_seconds
FROM (SELECT topic, p, unnest(range(CAST(ceil(p / 6e7) AS BIGINT), CAST(ceil(r / 6e7) AS BIGINT))) AS m
      FROM (SELECT topic, message_id, epoch_us(min(publish_time)) AS p, epoch_us(min(received_at)) AS r
            FROM (SELECT * FROM text_messages UNION ALL SELECT * FROM json_messages) GROUP BY topic, message_id))
GROUP BY topic, m
"""


def subscriber_overload(
    spark: SparkSession, folder: str, capacity: int | None = None, buffer: int | None = None
) -> DataFrame:
    """Per topic and minute, what a subscriber of given speed and buffer processes, keeps waiting and loses.

    By default it handles the topic's mean rate and buffers five minutes of it, which shows
    how far bursts exceed the mean.
    """
    return M.subscriber_load(both_message_tables(spark, folder).drop("data"), capacity, buffer)


def user_retention_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """(first_day, day, users, share): users by the day they were first active, on each later day."""
    return E.retention_by_day(_accepted_events(spark, folder))


def infer_event_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """(path, type, mode, misfits): a nested table schema that fits the JSON payloads."""
    checkpoint_root(spark)
    return E.table_schema(M.first_deliveries(json_messages(spark, folder)))


def recover_rejected_events(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Events found inside JSON messages that :func:`parse_json_payloads` rejects, with their
    place among the message's events. Messages without any go to ``<output>/status=no_event``."""
    found = M.first_deliveries(json_messages(spark, folder)).withColumn("events", recovered_events("data"))
    rows = found.where(F.col("events").isNotNull()).withColumn(
        "status", F.when(F.size("events") > 0, "recovered").otherwise("no_event")
    )
    written = write_by_status(rows, output or work_dir(spark, "recover_rejected_events"))
    events = written.where("status = 'recovered'").select("message_id", "publish_time", F.posexplode("events").alias("at", "e"))
    return events.select(
        "message_id", (F.col("at") + 1).alias("position"), "publish_time", *[F.col("e")[c].alias(c) for c in E.EVENT_COLUMNS]
    )


def batch_messages_for_export(
    spark: SparkSession, folder: str, max_messages: int = 1000, max_bytes: int = 65_536, output: str | None = None
) -> DataFrame:
    """(topic, batch, message_ids, data, bytes): each topic's messages, in order of publish time, as
    requests of at most ``max_messages`` messages and ``max_bytes`` bytes; a larger message goes alone."""
    path = output or f"{work_dir(spark, 'batch_messages_for_export')}/sorted"
    messages = M.first_deliveries(text_messages(spark, folder)).select(
        "topic", "publish_time", "message_id", "data", F.octet_length("data").alias("size")
    )
    rows = in_batches(messages, "topic", ["publish_time", "message_id"], "size", path, max_messages, max_bytes)
    in_order = F.sort_array(F.collect_list(F.struct("place", "message_id", "data"))).alias("m")
    batches = rows.groupBy("topic", "batch").agg(in_order, F.sum("size").cast("bigint").alias("bytes"))
    return batches.select("topic", "batch", F.col("m.message_id").alias("message_ids"), F.col("m.data").alias("data"), "bytes")


def json_payload_values(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(message_id, path, kind, text, number, integer, flag): every single value in the JSON messages.

    Payloads that are not one JSON value are set aside by their reason in ``<output>/status=<reason>``.
    """
    found = M.first_deliveries(json_messages(spark, folder)).withColumn("found", payload_values("data"))
    reason = F.col("found.reason")
    rows = found.select(
        "message_id",
        F.col("found.found").alias("found"),
        F.when(reason.isNotNull(), F.col("data")).alias("data"),
        F.coalesce(reason, F.lit("accepted")).alias("status"),
    )
    written = write_by_status(rows, output or work_dir(spark, "json_payload_values"))
    return written.where(F.col("status") == "accepted").select("message_id", F.inline("found"))


def run_custom_function(
    spark: SparkSession,
    folder: str,
    function=text_values,
    settings: dict | None = None,
    outputs: dict[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """(message_id, topic, output, position, text, integer): what ``function(text, **settings)`` emits
    for each message.

    It yields (output name, value) pairs, each value text or an integer. ``outputs`` gives the
    type of each output, ``string`` or ``bigint``. Each output is also written as a table of its
    own type to ``<output>/<name>``; payloads that are not UTF-8 go to ``<output>/quarantine``.
    """
    base = output or work_dir(spark, "run_custom_function")
    outputs = outputs or TEXT_OUTPUTS
    decoded, bad = M.decode_payloads(M.first_deliveries(text_messages(spark, folder)))
    write_side_output(bad, f"{base}/quarantine")
    emitted = emit_to_outputs(decoded.select("message_id", "topic", "text"), "text", function, outputs, settings)
    emitted.select("message_id", "topic", "output", "position", "value_text", "value_integer").write.mode("overwrite").partitionBy(
        "output"
    ).parquet(f"{base}/emitted")
    schema = "message_id string, topic string, position bigint, value_text string, value_integer bigint, output string"
    rows = spark.read.schema(schema).parquet(f"{base}/emitted")
    for name, kind in outputs.items():
        value = F.col("value_integer" if kind == "bigint" else "value_text").alias("value")
        write_side_output(rows.where(F.col("output") == name).select("message_id", "topic", "position", value), f"{base}/{name}")
    text, integer = F.col("value_text").alias("text"), F.col("value_integer").alias("integer")
    return rows.select("message_id", "topic", "output", "position", text, integer)


def user_action_funnel(
    spark: SparkSession, folder: str, steps: Sequence[str] = ("open", "view", "click", "purchase"), output: str | None = None
) -> DataFrame:
    """(step, action, users, share): users who take the first ``step`` actions of ``steps``, one after the other."""
    path = output or f"{work_dir(spark, 'user_action_funnel')}/events"
    _accepted_events(spark, folder).select("user_id", "action", "publish_time").write.mode("overwrite").parquet(path)
    return E.action_funnel(spark.read.parquet(path), steps)

"""Message streams: a folder of Parquet message files read as a Structured Stream.

A topic is a folder that publishers append message files to; a subscription is
a topic plus a creation instant and a checkpoint that remembers which files
were read. Connectors for brokers (``format("kafka")`` and the like) produce the
same columns and can stand in for ``message_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.sources.paths import is_directory
from quill.sources.tables import MESSAGE_SCHEMA, subscription_of


# Largest input of one micro-batch when no file count is given: a backlog is
# worked off in bounded micro-batches rather than one batch holding all of it.
MAX_BYTES_PER_TRIGGER = 8 << 30
# By default the file source passes over files a week older than the newest one. A
# publisher may deliver older files late, so every file counts, whatever its age.
MAX_FILE_AGE = "36500d"


def message_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the message files of ``folder``; with ``table`` only the table ``<table>.parquet``.

    A table written by Spark is a directory of part files and is streamed as
    such; a table kept as one Parquet file is streamed from its folder with a
    file-name filter (a file stream source needs a directory). Each micro-batch
    reads at most ``max_files_per_trigger`` files, or else about
    ``max_bytes_per_trigger`` bytes.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if table:
        path = f"{folder.rstrip('/')}/{table}.parquet"
        if is_directory(path):
            return reader.parquet(path)
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    return reader.parquet(folder)


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Messages from Kafka topics, in the same columns as ``message_stream``.

    ``message_id`` is ``topic/partition/offset`` (stable across redeliveries of a
    record), ``publish_time`` the record timestamp, ``received_at`` the time the
    micro-batch reads it. ``starting_offsets="latest"`` reads from the job's start
    on; ``"earliest"`` with a kept checkpoint reads the backlog and resumes. It
    needs the Kafka connector on the classpath, which this package does not ship.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    records = reader.load()
    return records.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("topic"),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("data"),
    )


def topic_from(stream: DataFrame, topic: str, start=None) -> DataFrame:
    """Messages of ``topic`` published at or after ``start`` (all of them without one)."""
    cond = F.col("topic") == topic
    if start is not None:
        cond = cond & (F.col("publish_time") >= F.lit(start).cast("timestamp"))
    return stream.where(cond)


def subscription_stream(
    spark: SparkSession, tables_folder: str, subscription: str, stream: DataFrame
) -> DataFrame:
    """The messages a subscription receives: its topic, published at or after its creation."""
    topic, created_at = subscription_of(spark, tables_folder, subscription)
    return topic_from(stream, topic, created_at)


def unique_messages(stream: DataFrame, keys: tuple[str, ...] = ("message_id",), horizon: str | None = None) -> DataFrame:
    """Each message once, whatever its redeliveries.

    Without ``horizon`` the ids seen are kept in the state store for the life of
    the query, which makes the result exact however late a redelivery comes.
    With ``horizon`` (for example ``"2 hours"``) ids are forgotten once the
    receipt-time watermark passes them, which bounds the state.
    """
    if horizon:
        return stream.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(list(keys))
    return stream.dropDuplicates(list(keys))

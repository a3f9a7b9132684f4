"""Topics as a Spark data source: published exactly once, read on from any position.

A topic is a folder on storage that all machines share. Publishing tasks write files of messages
under ``data``. Only when all tasks are done does a file under ``commits``, numbered in order,
make theirs part of the topic. So a task that fails, or runs twice, publishes nothing twice. A
reader's position is the number of commits it has taken; Spark keeps it in the checkpoint.

One job at a time may publish to a topic's folder. Any number may read it.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

from quill.sources.paths import open_filesystem
from quill.sources.tables import MESSAGE_SCHEMA
from quill.streaming.runner import start

FORMAT = "topic_log"


@dataclass
class Written(WriterCommitMessage):
    """The file a task wrote, if it had any messages."""

    name: str | None


@dataclass
class MessageFile(InputPartition):
    """A file of messages to read."""

    name: str


class Log:
    """The files and commits of a topic's folder."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"].rstrip("/")
        self.publisher = options.get("publisher") or uuid.uuid4().hex
        self.from_start = options.get("position", "earliest") == "earliest"

    def commits(self) -> list[str]:
        """Names of the commits, ``<number>.<publisher>.<batch>``, in order."""
        store, path = open_filesystem(self.path)
        found = store.get_file_info(fs.FileSelector(f"{path}/commits", allow_not_found=True))
        return sorted(f.base_name for f in found if not f.base_name.startswith("."))

    def files(self, commits: list[str]) -> list[MessageFile]:
        store, path = open_filesystem(self.path)
        names = []
        for commit in commits:
            with store.open_input_stream(f"{path}/commits/{commit}") as file:
                names += json.loads(file.read())
        return [MessageFile(name) for name in names]

    def read(self, partition: MessageFile) -> Iterator[pa.RecordBatch]:
        store, path = open_filesystem(self.path)
        with store.open_input_file(f"{path}/data/{partition.name}") as file:
            yield from pq.ParquetFile(file).iter_batches()

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_filesystem(self.path)
        name, writer, file = f"{uuid.uuid4().hex}.parquet", None, None
        try:
            for batch in batches:
                if writer is None:
                    store.create_dir(f"{path}/data", recursive=True)
                    file = store.open_output_stream(f"{path}/data/{name}")
                    writer = pq.ParquetWriter(file, batch.schema)
                writer.write_batch(batch)
        finally:
            if writer:
                writer.close()
                file.close()
        return Written(name if writer else None)

    def publish(self, written: list[Written | None], batch: int) -> None:
        """Make the written files part of the topic, unless this publisher's batch already is."""
        commits = self.commits()
        done = [int(c.split(".")[2]) for c in commits if c.split(".")[1] == self.publisher]
        if done and batch <= max(done):
            self.discard(written)
            return
        store, path = open_filesystem(self.path)
        number = int(commits[-1].split(".")[0]) + 1 if commits else 1
        names = [w.name for w in written if w and w.name]
        store.create_dir(f"{path}/commits", recursive=True)
        hidden = f"{path}/commits/.{uuid.uuid4().hex}"
        with store.open_output_stream(hidden) as file:
            file.write(json.dumps(names).encode())
        store.move(hidden, f"{path}/commits/{number:019d}.{self.publisher}.{batch}")

    def discard(self, written: list[Written | None]) -> None:
        """Delete files that this run wrote and no commit names."""
        store, path = open_filesystem(self.path)
        for name in [w.name for w in written if w and w.name]:
            store.delete_file(f"{path}/data/{name}")


class TopicReader(Log, DataSourceReader):
    """All messages published so far."""

    def partitions(self) -> list[MessageFile]:
        return self.files(self.commits()) or [MessageFile("")]

    def read(self, partition: MessageFile) -> Iterator[pa.RecordBatch]:
        return super().read(partition) if partition.name else iter(())


class TopicStreamReader(Log, DataSourceStreamReader):
    """Messages from a position on; the position is the number of commits taken."""

    def initialOffset(self) -> dict:
        return {"commits": 0 if self.from_start else len(self.commits())}

    def latestOffset(self) -> dict:
        return {"commits": len(self.commits())}

    def partitions(self, start: dict, end: dict) -> list[MessageFile]:
        return self.files(self.commits()[start["commits"] : end["commits"]])


class TopicWriter(Log, DataSourceArrowWriter):
    """Publishes a frame as one commit."""

    def commit(self, messages: list[Written | None]) -> None:
        self.publish(messages, 0)

    def abort(self, messages: list[Written | None]) -> None:
        self.discard(messages)


class TopicStreamWriter(Log, DataSourceStreamArrowWriter):
    """Publishes each micro-batch as one commit, and a replayed one not again."""

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self.publish(messages, batchId)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        self.discard(messages)


class TopicLog(DataSource):
    """Spark's entry to the readers and writers above."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return MESSAGE_SCHEMA

    def reader(self, schema):
        return TopicReader(self.options)

    def streamReader(self, schema):
        return TopicStreamReader(self.options)

    def writer(self, schema, overwrite: bool):
        return TopicWriter(self.options)

    def streamWriter(self, schema, overwrite: bool):
        return TopicStreamWriter(self.options)


def published(spark: SparkSession, topic: str) -> DataFrame:
    """All messages published to the topic folder so far."""
    spark.dataSource.register(TopicLog)
    return spark.read.format(FORMAT).load(topic)


def subscribe(spark: SparkSession, topic: str, position: str = "earliest") -> DataFrame:
    """The topic's messages as a stream: all of them, or with ``position`` "latest" those published
    after the first start. A restarted query goes on where its checkpoint says."""
    spark.dataSource.register(TopicLog)
    return spark.readStream.format(FORMAT).option("position", position).load(topic)


def publish(messages: DataFrame, topic: str) -> None:
    """Publish rows with the message columns to the topic folder, all or none."""
    messages.sparkSession.dataSource.register(TopicLog)
    messages.select(*MESSAGE_SCHEMA.names).write.format(FORMAT).mode("append").save(topic)


def publish_stream(
    messages: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish a stream of messages; restarted from its ``checkpoint``, it repeats none."""
    messages.sparkSession.dataSource.register(TopicLog)
    publisher = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:32]
    writer = messages.select(*MESSAGE_SCHEMA.names).writeStream.format(FORMAT).option("publisher", publisher)
    return start(writer.option("checkpointLocation", checkpoint), trigger, topic)

"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import contamination, near_copies, packing, passages, toxicity
from quill.session import work_dir
from quill.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with texts that a stage has cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, scores below a half."""
    model = toxicity.learned_from(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return docs.where(toxicity.toxicity_of(model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return _counted(passages.cut_repeated_text(docs))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark text; those it covers for the most part go."""
    items = read_table(spark, folder, "benchmark", ["item_id", "text"])
    return _counted(contamination.remove_contamination(docs, items))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: the documents' token ids at their places."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", cut_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

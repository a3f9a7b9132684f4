"""Documents in blocks of bounded size, and questions that blocks put to the whole corpus.

A block is a few megabytes of documents that one task handles together. To learn
something about the rest of the corpus, each block sends its distinct keys, packed
by key range ("part"), to the task that owns the range; the answers come back
packed by block. Packing keeps one row per block and part instead of one per key,
and a key shared by a third of all documents is still sent once per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 8 << 20
PACKED = "part int, block int, data binary"
LAST_ID = np.iinfo(np.int64).max  # stands for a missing doc_id: after all others


def block_count(docs: DataFrame, text: str = "text", size: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``size`` bytes the texts of ``docs`` fill."""
    row = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    return max(1, math.ceil(((row[0] or 0) + 64 * row[1]) / size))


def in_blocks(docs: DataFrame, blocks: int = 1, **more: Column) -> DataFrame:
    """``docs`` as columns c0, c1, ... plus ``id``, ``body`` (bytes), ``block`` and ``more``.

    Positions replace the names, so extra columns can't clash with the ones added
    here. The block depends on the row's id and text alone: a task that is run
    again after a lost executor rebuilds the same blocks.
    """
    rest = [c for c in docs.columns if c != "text"]
    return docs.select(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)],
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(LAST_ID))).alias("id"),
        F.col("text").cast("binary").alias("body"),
        *[value.alias(name) for name, value in more.items()],
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) if blocks > 1 else F.lit(0))
        .cast("int")
        .alias("block"),
    )


def outer_schema(docs: DataFrame, added: str) -> tuple[list[str], T.StructType]:
    """Names of the columns kept as c0, c1, ... and the schema of a task's output."""
    rest = [c for c in docs.columns if c != "text"]
    fields = [T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(rest)]
    fields += T._parse_datatype_string(added).fields
    return rest, T.StructType(fields)


def named(df: DataFrame, rest: list[str], added: list[str]) -> DataFrame:
    """Undo :func:`in_blocks`: original names back, added columns winning over old ones."""
    keep = [F.col(f"c{i}").alias(c) for i, c in enumerate(rest) if c not in added]
    return df.select(*keep, *[F.col(c) for c in added])


def kept_columns(docs: pa.Table) -> dict[str, pa.ChunkedArray]:
    """The untouched columns c0, c1, ... of a block."""
    return {n: docs.column(n) for n in docs.column_names if n[0] == "c" and n[1:].isdigit()}


def ordered(docs: pa.Table) -> pa.Table:
    """A block's documents by id and text, so that every pass numbers them alike."""
    return docs.sort_by([("id", "ascending"), ("body", "ascending")]).combine_chunks()


def packed_table(part: list[int], block: list[int], data: list[bytes]) -> pa.Table:
    """Rows of the PACKED schema."""
    return pa.table(
        {
            "part": pa.array(part, pa.int32()),
            "block": pa.array(block, pa.int32()),
            "data": pa.array(data, pa.binary()),
        }
    )


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def apart(numbers: np.ndarray, width: int = 4) -> bytes:
    """Numbers of ``width`` bytes with their first bytes first, then the second ones, and so on.

    Most counts are small, so compression drops the high bytes when they stand together.
    """
    return numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def together(data: bytes, width: int = 4) -> np.ndarray:
    """Undo :func:`apart`."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def pack_keys(keys: np.ndarray, counts: np.ndarray, parts: int):
    """Split sorted-unique ``keys`` by part; 48 bits a key (besides its part), 32 a count.

    Returns (part, data) for the parts that have keys, and the order that sorts the
    keys by part, in which the answers come back. Keys are stored as steps from one
    to the next, byte by byte, so that the shuffle's compression drops the high bytes.
    """
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    at = np.searchsorted(part[order], np.arange(parts + 1))
    short = keys[order] >> np.uint64(16)
    step = np.diff(short, prepend=np.uint64(0))
    step[at[:-1][np.diff(at) > 0]] = short[at[:-1][np.diff(at) > 0]]
    step = step.view(np.uint8).reshape(-1, 8)[:, :6]
    counts = counts[order]
    rows = [
        (p, step[a:b].T.tobytes() + apart(counts[a:b]))
        for p, (a, b) in enumerate(zip(at[:-1], at[1:]))
        if b > a
    ]
    return rows, order


def unpack_keys(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that :func:`pack_keys` packed."""
    n = len(data) // 10
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8, 6 * n).reshape(6, n).T
    return np.cumsum(wide.view(np.uint64).ravel()), together(data[6 * n :])


def total_counts(asked: pa.Table) -> pa.Table:
    """Answer a part's questions: each key's count summed over all blocks."""
    block, data = asked.column("block").to_pylist(), asked.column("data").to_pylist()
    unpacked = [unpack_keys(x) for x in data]
    _, back = np.unique(np.concatenate([k for k, _ in unpacked]), return_inverse=True)
    counts = np.concatenate([c for _, c in unpacked])
    totals = np.bincount(back, weights=counts)[back]  # exact up to 2 ** 53
    at = np.cumsum([0] + [len(k) for k, _ in unpacked])
    part = asked.column("part").to_pylist()
    return packed_table(part, block, [apart(totals[a:b], 8) for a, b in zip(at[:-1], at[1:])])


def answers_in_order(answers: pa.Table, order: np.ndarray) -> np.ndarray:
    """The totals for the keys of one block, in the keys' own order."""
    pairs = sorted(zip(answers.column("part").to_pylist(), answers.column("data").to_pylist()))
    out = np.zeros(len(order), np.int64)
    if pairs:
        out[order] = np.concatenate([together(data, 8) for _, data in pairs])
    return out


def corpus_counts(blocked: DataFrame, ask) -> DataFrame:
    """Each block's keys counted over all blocks; ``ask`` maps a block to PACKED rows."""
    questions = blocked.groupBy("block").applyInArrow(ask, PACKED)
    return questions.groupBy("part").applyInArrow(total_counts, PACKED)

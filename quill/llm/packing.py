"""Pack tokenised documents into training sequences of one length.

The plan is made over the histogram of lengths, which has at most one entry per
possible length however many documents there are. Documents then take the planned
places by their rank among the documents of equal length, and their token ids move
there, so that the pieces of each sequence stand together in order.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.llm.blocks import apart, together
from quill.llm.wordpieces import TextEncoder, ids_and_texts, texts_by_size
from quill.session import work_dir
from quill.sources.tables import read_table

SEQUENCE = 2048
END_ID = 0
RANKED_AT_ONCE = 500_000  # pieces of one length that one task numbers
UNPACKED_AT_ONCE = 1000  # pieces whose ids a task holds unpacked


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each piece goes to the fullest sequence it still fits. Sequences filled alike
    are kept as one group, so the work depends on the number of lengths alone.
    Rows: length, first rank, pieces per sequence, first sequence, first offset.
    """
    room: dict[int, list[list[int]]] = {}  # free tokens -> [first sequence, sequences]
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = capacity // length
                group = [opened, -(-left // each)]
                opened += group[1]
                free = capacity
            else:
                group = room[free].pop()
                if not room[free]:
                    del room[free]
                each = free // length
            full = min(group[1], left // each)
            some = left - full * each if full < group[1] else 0
            for sequences, pieces in ((full, each), (int(some > 0), some)):
                if sequences:
                    plan.append((length, rank, pieces, group[0], capacity - free))
                    room.setdefault(free - pieces * length, []).append([group[0], sequences])
                    rank += sequences * pieces
                    left -= sequences * pieces
                    group = [group[0] + sequences, group[1] - sequences]
            if group[1]:
                room.setdefault(free, []).append(group)
    return np.array(plan, np.int64).reshape(-1, 5)


def packed_ids(ids: np.ndarray) -> bytes:
    """32-bit ids compressed for the way to their sequence; the first byte says how wide they are."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + pa.compress(apart(ids, width), codec="zstd", asbytes=True)


def unpacked_ids(data: bytes, length: int) -> bytes:
    """Undo :func:`packed_ids` for ``length`` ids."""
    width = data[0]
    ids = together(pa.decompress(data[1:], width * length, codec="zstd", asbytes=True), width)
    return ids.astype("<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Each document's packed ids and a closing id 0, cut only where longer than ``capacity``."""
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"

    def encode(batches):
        encoder = TextEncoder(tokenizer)
        for doc, texts in texts_by_size(batches):
            rows = []
            for doc_id, ids in zip(doc, encoder.ids(texts)):
                ids = np.append(ids, np.uint32(END_ID))
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc_id, piece, at, len(part), zlib.crc32(part), packed_ids(part)))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return ids_and_texts(docs).mapInArrow(encode, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE,
    keep_ids: bool = True,
) -> DataFrame:
    """The training sequences, one row per piece: its ids and where in which sequence they stand.

    ``docs`` has ``doc_id`` and ``text``; a missing text is an empty one, which is
    the closing id alone. Rows that share a doc_id are packed each on their own.
    ``tokenizer`` is a ``tokenizers`` file (default: word_bpe_49k.json in the folder
    named by TOKENIZER_DIR). ``ids`` are little-endian 32-bit bytes and ``ids_crc32``
    is their checksum, taken at their place. The ids always move there; without
    ``keep_ids`` only the result leaves them out.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(docs.sparkSession, "pieces")
    whole = token_pieces(docs, tokenizer, capacity).withColumn("key", F.monotonically_increasing_id())
    whole.write.parquet(path)
    whole = docs.sparkSession.read.parquet(path)
    pieces = whole.select("key", "doc_id", "piece", "length", "ids_crc32")
    most = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    plan = best_fit({r["length"]: r["count"] for r in most}, capacity)
    deals = max([1, *(-(-r["count"] // RANKED_AT_ONCE) for r in most)])

    # Rank within length without one task per length: number each deal, then add
    # what the length's earlier deals hold.
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(deals)))
    held = dealt.groupBy("length", "deal").count()
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(held, ["length", "deal"])
    ranked = ranked.select("key", "length", (F.col("rank") + F.col("before")).alias("rank"))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("key", "sequence_id", "offset")])
    step = max(r["count"] for r in most) + 1 if most else 1

    def place(batches):
        first = plan[:, 0] * step + plan[:, 1]
        by_rank = np.argsort(first)
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            row = plan[by_rank[np.searchsorted(first[by_rank], length * step + rank, "right") - 1]]
            nth = rank - row[:, 1]
            sequence = row[:, 3] + nth // row[:, 2]
            offset = row[:, 4] + nth % row[:, 2] * length
            columns = [batch.column("key"), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def unpack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, UNPACKED_AT_ONCE):
                some = batch.slice(at, UNPACKED_AT_ONCE)
                ids = list(map(unpacked_ids, some.column("ids").to_pylist(), some.column("length").to_pylist()))
                columns = dict(zip(some.schema.names, some.columns))
                columns |= {"ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()), "ids": pa.array(ids, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    sequences = (
        whole.join(ranked.mapInArrow(place, schema), "key")
        .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
    )
    placed = sequences.mapInArrow(unpack, sequences.schema)
    return placed if keep_ids else placed.drop("ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training sequences; every piece's place in them and the checksum of the ids there."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), keep_ids=False)

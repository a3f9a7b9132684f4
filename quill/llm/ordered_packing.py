"""Cut documents, in the order in which they are stored, into training sequences.

The token ids of neighbouring documents form one stream. Dynamic programming chooses where it is
cut: at the ends of documents, at the ends of sentences or, at a price, elsewhere. It minimises the
padding of the sequences plus a penalty for each document that a cut goes through. A monotone queue
holds the earlier cuts that can still be the best start of a sequence, so the work grows in step
with the number of places for cuts.

Neighbours stay in the task that reads them, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quill.llm.wordpieces import TextEncoder, ids_and_texts, texts_by_size
from quill.sources.tables import read_table

SEQUENCE = 4096
END_ID = 2
SHORTEST = 64  # the shortest sequence that may go without padding, but for the last ones of a stream
SENTENCE_CUT = 4  # penalties, in tokens of padding
OTHER_CUT = 32
LONG_SENTENCE = 256  # tokens; a longer one may be cut at every such distance
STREAM = 1 << 20  # tokens that are cut at once; a longer document is one of its own
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def ends_sentence(token: str) -> bool:
    """Whether a sentence may end with a token: signs only, a full stop or the like among them."""
    word = token.removesuffix("</w>")
    return token != word and not any(map(str.isalnum, word)) and any(sign in word for sign in ".!?")


def places(ends: np.ndarray, doc_ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, in order, and the penalty of each place.

    ``ends`` tells for each token whether a sentence ends with it.
    """
    total = int(doc_ends[-1])
    price = np.full(total + 1, -1, np.int16)  # -1: no place for a cut
    stops = np.flatnonzero(ends) + 1
    known = np.union1d(stops, doc_ends)
    starts = np.concatenate([[0], known])
    most = min(LONG_SENTENCE, capacity)
    for gap in np.flatnonzero(np.diff(starts) > most):
        price[starts[gap] + most : starts[gap + 1] : most] = OTHER_CUT
    price[max(0, total - capacity) : total] = OTHER_CUT  # so that little of the last sequence is padding
    price[stops] = SENTENCE_CUT
    price[doc_ends] = price[0] = 0
    at = np.flatnonzero(price >= 0)
    return at, price[at]


def best_cuts(at: np.ndarray, price: np.ndarray, capacity: int) -> list[int]:
    """The cuts among the places ``at`` with the least padding and penalties, the last place included.

    A sequence is padded to ``capacity``, except where its length is a power of two.
    """
    nth = np.full(int(at[-1]) + 1, -1, np.int64)
    nth[at] = np.arange(len(at))
    unpadded: dict[int, list[int]] = {}
    for k in range(capacity.bit_length()):
        length = 1 << k
        earliest = 0 if length >= SHORTEST else max(0, at[-1] - capacity)
        later = np.flatnonzero(at >= earliest + length)
        start = nth[at[later] - length]
        for end, i in zip(later[start >= 0].tolist(), start[start >= 0].tolist()):
            unpadded.setdefault(end, []).append(i)
    at, price = at.tolist(), price.tolist()
    cost, came = [0] * len(at), [0] * len(at)
    # Places by their cost if a sequence starts there: the best first, each later than the one before.
    queue, worth, head = [0], [0], 0
    for end in range(1, len(at)):
        here = at[end]
        while at[queue[head]] < here - capacity:
            head += 1
        start = queue[head]
        least = worth[head] + capacity - here
        for i in unpadded.get(end, ()):
            if cost[i] < least:
                least, start = cost[i], i
        cost[end] = least = least + price[end]
        came[end] = start
        least += here
        while len(queue) > head and worth[-1] >= least:
            queue.pop()
            worth.pop()
        queue.append(end)
        worth.append(least)
    cuts, end = [], len(at) - 1
    while end:
        cuts.append(at[end])
        end = came[end]
    return cuts[::-1]


def cut_stream(docs: list, ids: list[np.ndarray], ends: np.ndarray, capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of consecutive documents, and the number of the next sequence."""
    stream = np.concatenate(ids)
    doc_ends = np.cumsum([len(i) for i in ids])
    cuts = np.array(best_cuts(*places(ends[stream], doc_ends, capacity), capacity))
    stops = np.union1d(doc_ends, cuts)
    starts = np.concatenate([[0], stops[:-1]])
    doc = np.searchsorted(doc_ends, starts, "right")
    sequence = np.searchsorted(cuts, starts, "right")
    doc_starts, sequence_starts = np.concatenate([[0], doc_ends]), np.concatenate([[0], cuts])
    data = [stream[a:b].astype("<u4").tobytes() for a, b in zip(starts, stops)]
    columns = {
        "doc_id": pa.array([docs[n] for n in doc], pa.int64()),
        "start": starts - doc_starts[doc],
        "length": stops - starts,
        "ids_crc32": pa.array(map(zlib.crc32, data), pa.int64()),
        "doc_tokens": np.diff(doc_starts)[doc],
        "sequence_id": first + sequence,
        "offset": starts - sequence_starts[sequence],
        "ids": pa.array(data, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns), first + len(cuts)


def pack_in_order(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """The sequences of at most ``capacity`` tokens, one row per piece of a document.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. A missing text is an empty
    one, which is the closing id alone. Rows that share a doc_id are packed each on their own.
    ``tokenizer`` is a ``tokenizers`` file (default: word_bpe_49k.json in the folder named by
    TOKENIZER_DIR). A piece has its place in the document (``start``, ``length``) and in its
    sequence (``offset``), and its ``ids`` as little-endian 32-bit bytes. Documents follow each
    other as the table stores them. Read them from a table: a frame whose rows are shuffled
    first could come in another order if a task runs again.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches):
        encoder = TextEncoder(tokenizer)
        ends = encoder.marked(ends_sentence)
        number = TaskContext.get().partitionId() << 40
        waiting, ids, tokens = [], [], 0
        for some, texts in texts_by_size(batches):
            for doc, own in zip(some, encoder.ids(texts)):
                waiting.append(doc)
                ids.append(np.append(own, np.uint32(END_ID)))
                tokens += len(ids[-1])
                if tokens >= STREAM:
                    pieces, number = cut_stream(waiting, ids, ends, capacity, number)
                    yield pieces
                    waiting, ids, tokens = [], [], 0
        if waiting:
            yield cut_stream(waiting, ids, ends, capacity, number)[0]

    return ids_and_texts(docs).mapInArrow(pack, PIECES)


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the ``documents`` table into training sequences; every piece's place and checksum."""
    return pack_in_order(read_table(spark, folder, "documents", ["doc_id", "text"])).drop("ids")

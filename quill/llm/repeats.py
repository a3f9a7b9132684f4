"""Find text that repeats across a corpus, with work that grows in step with it.

A window is a fixed number of consecutive units (words or bytes). Every window is
filed under its anchor: the smallest hash among the short grams inside it, which
equal windows share wherever they occur. Three passes over blocks of documents:

1. Count each anchor over the corpus. Windows under an anchor seen once are unique.
2. Send the runs of windows under repeated anchors to the shard that owns the
   anchor, identical runs once per block. The shard finds which windows occur
   earlier, by the index structure the caller chooses.
3. Bring the covered spans back to their documents.

An anchor that more than ``HOT`` places share could fill a task with different
surroundings of one passage. Its windows travel one by one instead, as two hashes (128
bits, so that different windows stay apart in a corpus of any size) that
spread over all shards, so no window is left out and no task grows with a passage.

Text that repeats itself over and over can make one run of millions of windows. Long
runs are cut into pieces, which are then mostly equal, and an index takes each once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quill.llm import blocks as B

HOT = 20_000
SHARD_BYTES = 1 << 20  # run text indexed at once; an index takes about 90 times its text
RUNS = "part int, block int, runs binary, texts binary, done binary"
SPANS = "block int, spans binary"
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Windows:
    """What repeats are made of, and how a shard tells which windows come later.

    ``units`` splits a body; ``hashes`` gives a 64-bit value per unit; ``text``
    rebuilds the bytes of a slice of units; ``later`` maps runs in document order
    (texts, ids) to one boolean array per run: True where a window occurs earlier.
    ``same_document`` says whether an earlier place in the same document counts.
    ``piece`` is the most windows that one run holds.
    """

    size: int
    gram: int
    units: Callable
    hashes: Callable
    text: Callable
    later: Callable
    same_document: bool
    piece: int = 2520  # any period up to 10 divides it


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up = np.full(len(values), _BASE, np.uint64)
    up[0] = 1
    np.cumprod(up, out=up)
    down = np.full(n, _UNBASE, np.uint64)
    down[0] = 1
    np.cumprod(down, out=down)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return B.mixed((sums[size:] - sums[:-size]) * down)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every ``span`` consecutive values."""
    done = 1
    while done < span:
        more = min(done, span - done)
        values = np.minimum(values[:-more], values[more:])
        done += more
    return values


def _anchored_runs(values: np.ndarray, rule: Windows):
    """Runs of windows with one anchor: (anchors, first windows, ends, times seen)."""
    if len(values) < rule.size:
        return None
    grams = gram_hashes(values, rule.gram)
    span = rule.size - rule.gram + 1
    anchor = _smallest(grams, span)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.append(start[1:], len(anchor))
    keys = anchor[start]
    times = np.ones(len(start), np.int64)
    if rule.same_document:  # an anchor that stands twice in its run may hold equal windows
        ahead = np.arange(span)
        left = start + (grams[start[:, None] + ahead] == keys[:, None]).argmax(1)
        last = end - 1 + span - 1
        right = last - (grams[last[:, None] - ahead] == keys[:, None]).argmax(1)
        times += left != right
    if (end - start).max() > rule.piece:  # only where an anchor comes again and again
        pieces = -(-(end - start) // rule.piece)
        run = np.repeat(np.arange(len(start)), pieces)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        keys, start, times = keys[run], start[run] + nth * rule.piece, np.where(nth, 0, times[run])
        end = np.minimum(start + rule.piece, end[run])
    return keys, start, end, times


class _Block:
    """One block's documents, their runs and their distinct anchors."""

    def __init__(self, docs: pa.Table, rule: Windows) -> None:
        docs = B.ordered(docs)
        self.ids = docs.column("id").to_numpy()
        self.bodies = [body or b"" for body in docs.column("body").to_pylist()]
        found = []
        for i, body in enumerate(self.bodies):
            runs = _anchored_runs(rule.hashes(rule.units(body)), rule)
            if runs:
                found.append((np.full(len(runs[0]), i), *runs))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int)] * 5
        self.doc, self.key, self.start, self.end, times = columns
        self.key = self.key.astype(np.uint64)
        if not rule.same_document:  # count documents, not places
            order = np.argsort(self.key, kind="stable")
            doc = self.ids[self.doc[order]]
            again = (self.key[order][1:] == self.key[order][:-1]) & (doc[1:] == doc[:-1])
            times[order[1:][again]] = 0
        self.anchors, self.back = np.unique(self.key, return_inverse=True)
        self.times = np.bincount(self.back, weights=times, minlength=len(self.anchors))


def later_spans(blocked: DataFrame, blocks: int, rule: Windows, hot: int = HOT) -> DataFrame:
    """SPANS of units (document number in its block, from, to) that repeat earlier text."""

    def ask(docs: pa.Table) -> pa.Table:
        one = _Block(docs, rule)
        rows, _ = B.pack_keys(one.anchors, one.times, blocks)
        block = docs.column("block")[0].as_py()
        return B.packed_table([p for p, _ in rows], [block] * len(rows), [d for _, d in rows])

    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        one = _Block(docs, rule)
        _, order = B.pack_keys(one.anchors, one.times, blocks)
        total = B.answers_in_order(answers, order)[one.back]
        return _sent_runs(one, total, docs.column("block")[0].as_py(), blocks, rule, hot)

    def find(sent: pa.Table) -> pa.Table:
        return _found_spans(sent, rule)

    counted = B.corpus_counts(blocked, ask)
    runs = blocked.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(send, RUNS)
    return runs.groupBy("part").applyInArrow(find, SPANS)


def _sent_runs(one, total, block: int, parts: int, rule: Windows, hot: int) -> pa.Table:
    """What a block sends to the shards, with the spans it can tell by itself.

    Of equal runs in a block only the first is sent; the others repeat it.
    """
    sent, texts, done = [], [], [np.zeros((0, 3), np.int64)]
    first: dict[bytes, int] = {}
    units, at = None, -1
    for r in np.flatnonzero((total >= 2) & (total < hot)).tolist():
        doc, start, end = int(one.doc[r]), int(one.start[r]), int(one.end[r])
        if doc != at:
            units, at = rule.units(one.bodies[doc]), doc
        text = rule.text(units, start, end + rule.size - 1)
        seen = first.setdefault(text, r)
        if seen != r and (rule.same_document or one.ids[one.doc[seen]] < one.ids[doc]):
            done.append([[doc, start, end + rule.size - 1]])
        else:
            sent.append((r, len(text)))
            texts.append(text)
    r, size = np.array(sent, np.int64).reshape(-1, 2).T
    key, doc = one.key[r].view(np.int64), one.doc[r].astype(np.int64)
    meta = np.stack([key, doc, one.ids[doc], one.start[r], one.end[r] - one.start[r], size], 1)
    single, more = _single_windows(one, np.flatnonzero(total >= hot), rule)
    done = np.concatenate([*done, more]).astype(np.int64)
    meta = np.concatenate([meta, single])
    texts += [b""] * len(single)
    part = (meta[:, 0].view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cut = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.union1d(np.flatnonzero(np.diff(cut)), [block % parts]).tolist()
    groups = [order[cut[p] : cut[p + 1]] for p in used]
    return pa.table(
        {
            "part": pa.array(used, pa.int32()),
            "block": pa.array([block] * len(used), pa.int32()),
            "runs": pa.array([meta[g].tobytes() for g in groups], pa.binary()),
            "texts": pa.array([b"".join(texts[i] for i in g.tolist()) for g in groups], pa.binary()),
            "done": pa.array(
                [done.tobytes() if p == block % parts else b"" for p in used], pa.binary()
            ),
        }
    )


def _single_windows(one: _Block, runs: np.ndarray, rule: Windows):
    """Windows under very common anchors, each by two hashes: those to send, spans known now."""
    key, also, doc, start = ([np.zeros(0, np.int64)] for _ in range(4))
    at = -1
    for r in runs.tolist():
        if one.doc[r] != at:
            at = one.doc[r]
            values = rule.hashes(rule.units(one.bodies[at]))
            hashes, others = (gram_hashes(v, rule.size).view(np.int64) for v in (values, B.mixed(values)))
        key.append(hashes[one.start[r] : one.end[r]])
        also.append(others[one.start[r] : one.end[r]])
        doc.append(np.full(len(key[-1]), at, np.int64))
        start.append(np.arange(one.start[r], one.end[r]))
    key, also, doc, start = map(np.concatenate, (key, also, doc, start))
    _, first, back = np.unique(key, return_index=True, return_inverse=True)
    seen = first[back]
    later = (seen != np.arange(len(key))) & (also == also[seen])
    if not rule.same_document:
        later &= one.ids[doc[seen]] < one.ids[doc]
    known = np.stack([doc[later], start[later], start[later] + rule.size], 1)
    key, also, doc, start = key[~later], also[~later], doc[~later], start[~later]
    return np.stack([key, doc, one.ids[doc], start, also, np.zeros(len(key), np.int64)], 1), known


def _found_spans(sent: pa.Table, rule: Windows) -> pa.Table:
    """In one shard, the spans whose windows occur earlier; by block."""
    blocks = sent.column("block").to_pylist()
    metas = [np.frombuffer(x, np.int64).reshape(-1, 6) for x in sent.column("runs").to_pylist()]
    texts: list[bytes] = []
    for meta, joined in zip(metas, sent.column("texts").to_pylist()):
        cut = np.concatenate([[0], np.cumsum(meta[:, 5])]).tolist()
        texts += [joined[a:b] for a, b in zip(cut[:-1], cut[1:])]
    block = np.repeat(np.array(blocks, np.int64), [len(m) for m in metas])
    meta = np.concatenate(metas)
    found = [
        np.insert(np.frombuffer(x, np.int64).reshape(-1, 3), 0, b, axis=1)
        for b, x in zip(blocks, sent.column("done").to_pylist())
    ]

    alone = np.flatnonzero(meta[:, 5] == 0)
    alone = alone[np.lexsort((meta[alone, 3], meta[alone, 2], meta[alone, 4], meta[alone, 0]))]
    if len(alone):
        key, ids = meta[alone][:, [0, 4]], meta[alone, 2]
        new = np.concatenate([[True], (key[1:] != key[:-1]).any(1)])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = ~new if rule.same_document else ids > ids[first]
        hit = alone[later]
        found.append(np.stack([block[hit], meta[hit, 1], meta[hit, 3], meta[hit, 3] + rule.size], 1))

    rows = np.flatnonzero(meta[:, 5])
    rows = rows[np.argsort(meta[rows, 0], kind="stable")]
    before = np.cumsum(meta[rows, 5]) - meta[rows, 5]
    new = np.concatenate([[True], np.diff(meta[rows, 0]) != 0])[: len(rows)]
    index = before[np.flatnonzero(new)][np.cumsum(new) - 1] // SHARD_BYTES  # whole anchors
    for some in np.split(rows, np.flatnonzero(np.diff(index)) + 1):
        if len(some):
            found.append(_indexed(some, meta, block, texts, rule))

    found = np.concatenate(found)
    found = found[np.argsort(found[:, 0], kind="stable")]
    owner, cut = np.unique(found[:, 0], return_index=True)
    pieces = np.split(found[:, 1:], cut[1:]) if len(owner) else []
    return pa.table(
        {
            "block": pa.array(owner, pa.int32()),
            "spans": pa.array([np.ascontiguousarray(x).tobytes() for x in pieces], pa.binary()),
        }
    )


def _indexed(rows, meta, block, texts, rule: Windows) -> np.ndarray:
    """Spans of the given runs whose windows occur in an earlier one of them."""
    rows = rows[np.lexsort((meta[rows, 3], meta[rows, 2]))]
    first: dict[bytes, int] = {}
    whole = np.zeros(len(rows), bool)
    for i, r in enumerate(rows.tolist()):
        seen = first.setdefault(texts[r], i)
        if seen != i:
            whole[i] = rule.same_document or meta[rows[seen], 2] < meta[r, 2]
    hit = rows[whole]
    end = meta[hit, 3] + meta[hit, 4] + rule.size - 1
    repeated = np.stack([block[hit], meta[hit, 1], meta[hit, 3], end], 1)
    rows = rows[~whole]
    if not rule.same_document:  # a run without a different one under its anchor matches none
        _, back, times = np.unique(meta[rows, 0], return_inverse=True, return_counts=True)
        rows = rows[times[back] > 1]
    if not len(rows):
        return repeated
    later = rule.later([texts[r] for r in rows.tolist()], meta[rows, 2])
    run = np.repeat(np.arange(len(rows)), meta[rows, 4])
    place = np.arange(len(run)) - np.repeat(np.cumsum(meta[rows, 4]) - meta[rows, 4], meta[rows, 4])
    at = np.flatnonzero(later)
    opens = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(run[at]) != 0)])[: len(at)]
    a = at[opens]
    b = at[np.append(opens[1:], True)[: len(at)]]
    r = rows[run[a]]
    spans = np.stack(
        [block[r], meta[r, 1], meta[r, 3] + place[a], meta[r, 3] + place[b] + rule.size], 1
    )
    return np.concatenate([repeated, spans])


def without_repeats(
    docs: DataFrame, rule: Windows, hot: int = HOT, block_bytes: int = B.BLOCK_BYTES
) -> DataFrame:
    """``docs`` with repeated spans cut out of ``text`` (as bytes).

    Adds ``n_units``, ``n_removed`` and ``n_spans``; all other columns stay.
    """
    blocks = B.block_count(docs, size=block_bytes)
    blocked = B.in_blocks(docs, blocks)
    added = "text binary, n_units bigint, n_removed bigint, n_spans bigint"
    rest, schema = B.outer_schema(docs, added)

    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        docs = B.ordered(docs)
        bodies = docs.column("body").to_pylist()
        spans = [np.frombuffer(x, np.int64) for x in found.column("spans").to_pylist()]
        spans = np.concatenate([np.zeros(0, np.int64), *spans]).reshape(-1, 3)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        at = np.searchsorted(spans[:, 0], np.arange(len(bodies) + 1)).tolist()
        out = []
        for i, body in enumerate(bodies):
            units = rule.units(body or b"")
            n = len(units)
            if at[i] == at[i + 1]:
                out.append((None if body is None else rule.text(units, 0, n), n, 0, 0))
                continue
            own = spans[at[i] : at[i + 1]]
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, own[:, 1], 1)
            np.add.at(edge, own[:, 2], -1)
            gone = np.cumsum(edge)[:n] > 0
            turn = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            kept = [rule.text(units, a, b) for a, b in turn.reshape(-1, 2).tolist()]
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((rule.text(kept, None, None), n, int(gone.sum()), runs))
        text, n_units, n_removed, n_spans = zip(*out)
        return pa.table(
            B.kept_columns(docs)
            | {
                "text": pa.array(text, pa.binary()),
                "n_units": pa.array(n_units, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()),
            }
        )

    found = later_spans(blocked, blocks, rule, hot)  # one shuffle of the texts serves all passes
    both = blocked.groupBy("block").cogroup(found.groupBy("block"))
    return B.named(both.applyInArrow(cut, schema), rest, ["text", "n_units", "n_removed", "n_spans"])

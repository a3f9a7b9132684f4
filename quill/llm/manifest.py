"""A Merkle manifest of a dataset: digests of all rows under one root, with a proof for each row.

Rows are the leaves of one tree per group, in order; the roots of these trees are the leaves of
the tree that has the dataset's root. Digests travel by time-forward processing. Every node has a
label that is larger than those of its children. A sweep over the labels keeps what it sends to
parents in a priority queue, which hands each parent its children's digests when its turn comes.
The reversed sweep hands each node the proof of its parent, until the leaves have theirs.

A tree of any size is swept in spans of 729 nodes. What one span sends to the next lies in
shuffled, written tables, so each task holds one span, and a lost one is computed again.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.session import work_dir

FAN = 3  # children of a node
STEPS = 6  # levels that one task climbs
SPAN = FAN**STEPS
NODES = "tree string, position bigint, total bigint, digest string"
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def digest_of(digests: list[str]) -> str:
    """The digest of a node with these children."""
    return sha256("".join(digests).encode()).hexdigest()


def height(nodes: int) -> int:
    """How many levels above ``nodes`` nodes their root stands."""
    levels = 0
    while nodes > 1:
        nodes = -(-nodes // FAN)
        levels += 1
    return levels


def label(level: int, place: int, leaves: int) -> tuple[int, int]:
    """The last leaf below a node, then its level: children always come before their parent."""
    return min((place + 1) * FAN**level, leaves) - 1, level


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest ``levels`` above the leaves, and the children of each node by its label."""
    if not levels:
        return digests[0], []
    queue: list[tuple] = []  # (parent's label, child's place, child's digest)
    children = []
    for leaf, digest in enumerate(digests):
        heappush(queue, (label(1, leaf // FAN, len(digests)), leaf, digest))
        while queue and queue[0][0][0] == leaf:
            turn, place, digest = heappop(queue)
            run = [digest]
            while queue and queue[0][0] == turn:
                run.append(heappop(queue)[2])
            children.append(run)
            digest, level, place = digest_of(run), turn[1], place // FAN
            if level < levels:
                heappush(queue, (label(level + 1, place // FAN, len(digests)), place, digest))
    return digest, children


def sweep_down(children: list[list[str]], leaves: int, levels: int, proof: list[tuple[str, str]]) -> list[list]:
    """The proof of each leaf, from that of the node ``levels`` above them.

    A proof lists, level by level, the digests before and after the node within its run.
    """
    proofs: list[list] = [[]] * leaves
    last, level = label(levels, 0, leaves)
    queue = [(-last, -level, 0, proof)]
    while queue:
        last, level, place, proof = heappop(queue)
        if not level:
            proofs[-last] = proof
            continue
        run = children.pop()
        for n, _ in enumerate(run):
            child = place * FAN + n
            turn = label(-level - 1, child, leaves)
            around = ("".join(run[:n]), "".join(run[n + 1 :]))
            heappush(queue, (-turn[0], -turn[1], child, [around, *proof]))
    return proofs


def numbered(nodes: DataFrame, path: str) -> DataFrame:
    """Add each node's ``position`` in its tree, by ``place``, and the ``total`` of the tree.

    Nodes are sorted over all tasks. A task's rows of a tree then start where those of the
    tasks before it end, so no tree passes through one task.
    """
    spark = nodes.sparkSession
    ordered = nodes.repartitionByRange("tree", "place", "digest").sortWithinPartitions("tree", "place", "digest")
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("task", F.shiftright("row", 33))
    held = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    held = held.select("tree", "task", shift.alias("shift"), F.sum("n").over(tree).alias("total"))
    position = (F.col("row") + F.col("shift")).alias("position")
    return ordered.join(held, ["tree", "task"]).select(*[c for c in nodes.columns if c != "place"], position, "total")


def span() -> Column:
    """The span of its tree that a node belongs to."""
    return F.floor(F.col("position") / SPAN).alias("span")


def in_order(nodes: pa.Table) -> tuple[pa.Table, list[str], int]:
    """A span's nodes in order, their digests and how many levels to climb from them."""
    nodes = nodes.sort_by("position")
    return nodes, nodes.column("digest").to_pylist(), min(STEPS, height(nodes.column("total")[0].as_py()))


def climbed(nodes: DataFrame, path: str) -> list[DataFrame]:
    """``nodes``, then what stands above each span of them, and so on up to the roots."""

    def top(key: tuple, nodes: pa.Table) -> pa.Table:
        nodes, digests, levels = in_order(nodes)
        total = -(-nodes.column("total")[0].as_py() // SPAN)
        row = [key[0], key[1], pa.scalar(total), pa.scalar(sweep_up(digests, levels)[0])]
        return pa.table([pa.array([value.as_py()]) for value in row], names=["tree", "position", "total", "digest"])

    stages = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while len(stages) == 1 or most > 1:
        above = stages[-1].select("tree", "position", "total", "digest").groupBy("tree", span()).applyInArrow(top, NODES)
        above.write.parquet(f"{path}/{len(stages)}")
        stages.append(nodes.sparkSession.read.parquet(f"{path}/{len(stages)}"))
        most = -(-most // SPAN)
    return stages


def delivered(stages: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The lowest nodes with their ``proof`` and the digest of their tree's root as ``top``.

    ``proofs`` holds the proof of each tree's root: tree, position 0, top, proof.
    """

    def hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        if not nodes.num_rows:
            return nodes.append_column("top", pa.array([], pa.string())).append_column("proof", pa.array([], kind))
        nodes, digests, levels = in_order(nodes)
        proof = [(x["before"], x["after"]) for x in above.column("proof")[0].as_py()]
        found = sweep_down(sweep_up(digests, levels)[1], len(digests), levels, proof)
        before, after = zip(*chain.from_iterable(found)) if any(found) else ((), ())
        ends = np.cumsum([0, *map(len, found)])
        around = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        top = pa.repeat(above.column("top")[0], nodes.num_rows)
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), around)
        return nodes.append_column("top", top).append_column("proof", proof)

    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for nodes in reversed(stages[:-1]):
        schema = T.StructType([*nodes.schema.fields, *T._parse_datatype_string(f"top string, proof {PROOF}").fields])
        below = nodes.groupBy("tree", span())
        proofs = below.cogroup(proofs.groupBy("tree", F.col("position").alias("span"))).applyInArrow(hand_down, schema)
    return proofs


def with_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their digest in ``leaf``.

    Leaves are grouped by ``group``, where a missing value is a group of its own and the first,
    and ordered by ``order``, missing ones first, then by digest. A proof lists, from the leaf up
    to the root, the digests that stand before and after it among the children of its parent.
    Other columns are kept as they are, whatever their names, but columns named like the
    added ones are replaced. An empty table gives an empty result.
    """
    spark, path = leaves.sparkSession, work_dir(leaves.sparkSession, "manifest")
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(f"`{group}`").cast("string")), F.lit(""))
    columns = [F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(kept)]
    plain = leaves.select(*columns, tree.alias("tree"), F.col(f"`{order}`").alias("place"), F.col(f"`{leaf}`").alias("digest"))
    plain.write.parquet(f"{path}/leaves")
    rows = climbed(numbered(spark.read.parquet(f"{path}/leaves"), f"{path}/ordered"), f"{path}/rows")
    groups = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("group"))
    groups = climbed(numbered(groups, f"{path}/groups"), f"{path}/roots")
    top = groups[-1].select("tree", "position", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
    root = next((row["top"] for row in top.take(1)), None)
    start = F.lit(0).cast("bigint").alias("position")
    subroots = delivered(groups, top).select(F.col("group").alias("tree"), start, F.col("digest").alias("top"), "proof")
    names = [F.col(f"c{n}").alias(c) for n, c in enumerate(kept)]
    return delivered(rows, subroots).select(*names, F.col("top").alias("subroot"), F.lit(root).alias("root"), "proof")


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a digest leads to under a proof; equal to the root if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf), lambda digest, around: F.sha2(F.concat(around["before"], digest, around["after"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of a proof's digests, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda around: F.concat(around["before"], around["after"])), ""), 256)

"""Group near copies of documents by SimHash fingerprints and BK-trees.

A fingerprint keeps, per bit, the majority over the hashes of a text's shingles, so
near copies differ in few bits. Documents link at ``radius`` differing bits or
fewer, and every chain of links is one group.

Fingerprints that close agree in at least one of ``radius + 1`` blocks of bits, so
each is filed under all its blocks and a search never leaves its shard. A shard that
is still large is filed again by blocks of the remaining bits. In each shard the
fingerprints form a BK-tree, searched along the edges within the radius only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.session import checkpoint_root
from quill.sources.tables import read_table

SHINGLE = 4
RADIUS = 4
SHARD_ROWS = 5_000  # fingerprints one BK-tree takes before its shard is split
SEED = 42


def fingerprint(body: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if over half of the shingle hashes have it."""
    words = body.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])],
        np.dtype(">u8"),
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint_of(text: str = "text", shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column: the 64 bits as a signed number."""

    @F.arrow_udf("bigint")
    def of(bodies: pa.Array) -> pa.Array:
        codes = [fingerprint(body or b"", shingle) for body in bodies.to_pylist()]
        return pa.array(np.array(codes, np.uint64).view(np.int64))

    return of(F.col(text).cast("binary"))


class BKTree:
    """64-bit codes as a tree: a child hangs from its parent by their differing bits."""

    def __init__(self) -> None:
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, code: int) -> None:
        self.children.setdefault(code, {})
        if self.root is None:
            self.root = code
        at = self.root
        while at != code:
            at = self.children[at].setdefault((at ^ code).bit_count(), code)

    def within(self, code: int, radius: int):
        """Codes at ``radius`` differing bits or fewer."""
        todo = [] if self.root is None else [self.root]
        while todo:
            at = todo.pop()
            apart = (at ^ code).bit_count()
            if apart <= radius:
                yield at
            for edge, child in self.children[at].items():
                if apart - radius <= edge <= apart + radius:
                    todo.append(child)


def tree_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all ``codes`` within the radius: each to its group's smallest code.

    There are fewer links than codes, however dense a group is.
    """
    tree, above = BKTree(), {}

    def top(code: int) -> int:
        while above[code] != code:
            above[code] = code = above[above[code]]
        return code

    for code in codes:
        above[code] = code
        for near in tree.within(code, radius):
            a, b = sorted((top(code), top(near)))
            above[b] = a
        tree.add(code)
    return [(code, top(code)) for code in codes if top(code) != code]


def _masks(free: int, radius: int) -> list[int]:
    """The set bits of ``free`` in ``radius + 1`` blocks."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[i :: radius + 1]) for i in range(radius + 1)]


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def close_links(codes: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (code, near) between distinct values of ``codes.fingerprint``.

    Following them reaches whatever a chain of codes within ``radius`` bits reaches.
    """
    every = (1 << 64) - 1
    filed = codes.select(
        "fingerprint", F.array().cast("array<bigint>").alias("shard"), F.lit(-1).cast("bigint").alias("free")
    )
    ready, free = [], {every}
    while True:
        blocks = {bits: _masks(bits, radius) for bits in free}
        table = F.create_map(
            *[F.lit(x) for bits, masks in blocks.items() for x in (_signed(bits), list(map(_signed, masks)))]
        )
        filed = filed.withColumn("mask", F.explode(table[F.col("free")])).select(
            "fingerprint",
            F.concat("shard", F.array("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))).alias("shard"),
            F.col("free").bitwiseAND(F.bitwise_not("mask")).alias("free"),
        )
        free = {bits & ~mask for bits, masks in blocks.items() for mask in masks}
        large = filed.groupBy("shard").count().where(F.col("count") > shard_rows).checkpoint()
        if len(ready) == 2 or large.isEmpty():
            ready.append(filed)
            break
        ready.append(filed.join(large, "shard", "left_anti"))
        filed = filed.join(large, "shard", "left_semi").select("fingerprint", "shard", "free")

    def search(shard: pa.Table) -> pa.Table:
        codes = shard.column("fingerprint").to_numpy().view(np.uint64)
        found = np.array(tree_links(np.sort(codes).tolist(), radius), np.uint64).reshape(-1, 2)
        return pa.table({"code": found[:, 0].view(np.int64), "near": found[:, 1].view(np.int64)})

    schema = "code bigint, near bigint"
    found = [x.select("shard", "fingerprint").groupBy("shard").applyInArrow(search, schema) for x in ready]
    return reduce(DataFrame.union, found).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(code, near) with ``near`` the smallest code that ``code`` reaches over ``links``.

    Each round points every code at the smallest of its neighbours, first for larger
    and then for smaller ones, until all links of a group meet in one code.
    """
    old = None
    links = links.checkpoint()
    while True:
        both = links.union(links.select(F.col("near").alias("code"), F.col("code").alias("near")))
        least = both.groupBy("code").agg(F.min("near").alias("least"))
        larger = (
            both.join(least, "code")
            .where("near > code")
            .select(F.col("near").alias("code"), F.least("code", "least").alias("near"))
            .distinct()
        )
        least = larger.groupBy("code").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "code").where("near > least").select(F.col("near").alias("code"), F.col("least").alias("near"))
        links = smaller.union(least.toDF("code", "near")).distinct().checkpoint()
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("code", "near").cast("decimal(38,0)"))).first()
        if new == old:
            return links
        old = new


def group_ids(rows: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(fingerprint, component_id) for rows (doc_id, fingerprint): the group's smallest doc_id."""
    codes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    links = connected(close_links(codes, radius, shard_rows)).withColumnRenamed("code", "fingerprint")
    groups = codes.join(links, "fingerprint", "left").withColumn("near", F.coalesce("near", "fingerprint"))
    smallest = groups.groupBy("near").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "near").select("fingerprint", "component_id")


def near_copy_groups(
    docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    A-Z count as lower case; words are runs of anything but ASCII white space. Texts
    of fewer words than a shingle have one shingle; texts without words, missing ones
    included, share fingerprint 0 and link like any other. ``component_id`` is the
    smallest doc_id of the group, missing ids aside; rows may repeat a doc_id.
    """
    checkpoint_root(docs.sparkSession)
    code = fingerprint_of("text", shingle).alias("fingerprint")
    rows = docs.select(F.col("doc_id").cast("bigint"), code).checkpoint()
    return rows.join(group_ids(rows, radius, shard_rows), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest doc_id.

    Among rows that share this id, and in groups without ids, the one with the
    smallest text checksum stays.
    """
    checkpoint_root(docs.sparkSession)
    doc, text = [f"c{docs.columns.index(c)}" for c in ("doc_id", "text")]
    last = F.lit((1 << 63) - 1)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]).withColumn(
        "first_row", F.struct(F.coalesce(doc, last).alias("id"), F.xxhash64(text).alias("text"))
    )
    code = fingerprint_of(text, shingle).alias("fingerprint")
    rows = plain.select(F.col("first_row").alias("doc_id"), code).checkpoint()
    first = group_ids(rows, radius).select(F.col("component_id").alias("first_row")).distinct()
    return plain.join(first, "first_row").dropDuplicates(["first_row"]).drop("first_row").toDF(*docs.columns)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near copies."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = near_copy_groups(docs)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

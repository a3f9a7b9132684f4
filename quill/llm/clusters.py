"""Cluster vectors of small integers by k-means, with distances read from tables.

A component takes few different values, so a round works out the squared difference of each
dimension, value that occurs and centroid once. The distance of a vector is then a sum of table
entries. Vectors are kept in blocks that hold, for each dimension, the values that occur and the
vectors' places among them. All sums are exact integers, so the result does not depend on how
the vectors are dealt over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.session import work_dir
from quill.sources.tables import read_table

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
LARGEST = 1 << 27  # larger components count as this, so that distances fit 64 bits
BLOCK = 8192  # vectors; their places among the values of a dimension fit 16 bits
BLOCK_SCHEMA = "vec_id array<bigint>, places binary, kinds array<int>, kind_values array<int>"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, component): the complete, finite vectors, times ``scale`` and rounded down."""

    def whole(x):
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))).cast("int")

    kept = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("x")).where(
        (F.size("x") == components) & F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    return kept.select("vec_id", F.transform("x", whole).alias("component"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors whose ids have the smallest hashes; ties go to the smaller vector."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(place, "component").limit(clusters).collect()
    return np.array([row["component"] for row in first], np.int64)


def in_blocks(batches):
    """Vectors as blocks of BLOCK_SCHEMA."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            some = batch.slice(at, BLOCK)
            values = some.column("component").flatten().to_numpy().reshape(some.num_rows, -1)
            kinds, places = zip(*(np.unique(column, return_inverse=True) for column in values.T))
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": [some.column("vec_id").to_pylist()],
                    "places": [np.concatenate(places).astype(np.uint16).tobytes()],
                    "kinds": pa.array([[len(k) for k in kinds]], pa.list_(pa.int32())),
                    "kind_values": pa.array([np.concatenate(kinds)], pa.list_(pa.int32())),
                }
            )


def dimensions(block: dict):
    """For each dimension of a block the values that occur and the vectors' places among them."""
    places = np.frombuffer(block["places"], np.uint16).reshape(len(block["kinds"]), -1)
    values = np.array(block["kind_values"], np.int64)
    return zip(np.split(values, np.cumsum(block["kinds"])[:-1]), places)


def nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equal ones, and its squared distance."""
    distance = np.zeros((len(block["vec_id"]), len(centroids)), np.int64)
    for (values, places), centre in zip(dimensions(block), centroids.T):
        distance += ((values[:, None] - centre) ** 2)[places]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(cluster)), cluster]


def measured(blocks: DataFrame, centroids: np.ndarray) -> tuple[list[int], list[int], list[list[int]]]:
    """Per cluster its number of vectors, the sum of their distances and their component sums.

    Each task sends one row for each cluster and component, whatever it read.
    """
    clusters, components = centroids.shape

    def add_up(batches):
        total = np.zeros((clusters, components + 2), np.int64)
        for block in (row for batch in batches for row in batch.to_pylist()):
            cluster, distance = nearest(block, centroids)
            total[:, 0] += np.bincount(cluster, minlength=clusters)
            np.add.at(total[:, 1], cluster, distance)
            for n, (values, places) in enumerate(dimensions(block)):
                both = np.bincount(cluster * len(values) + places, minlength=clusters * len(values))
                total[:, n + 2] += both.reshape(clusters, -1) @ values
        cluster, column = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "part": column.ravel(), "total": total.ravel()})

    sums = blocks.mapInArrow(add_up, "cluster bigint, part bigint, total bigint")
    out = np.zeros((clusters, components + 2), object)  # exact integers of any size
    for row in sums.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        out[row["cluster"], row["part"]] = int(row["total"])
    return out[:, 0].tolist(), out[:, 1].tolist(), out[:, 2:].tolist()


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance``, with the ``centroid`` (whole numbers),
    the ``cluster_inertia`` and the ``inertia`` of all.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out. Vectors with
    another number of components, or with one that is missing or not finite, are left out too.
    Rows that share a vec_id count each on their own. Without any vector the result is empty;
    with fewer than ``clusters``, each starts a cluster. A cluster that loses all its vectors
    keeps its centroid.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, components, scale)
    centroids = first_centroids(whole, clusters, seed).reshape(-1, components)
    path = work_dir(spark, "vector_blocks")
    whole.mapInArrow(in_blocks, BLOCK_SCHEMA).write.parquet(path)
    blocks = spark.read.parquet(path)
    distances = []
    if len(centroids):
        for _ in range(rounds):
            counts, _, sums = measured(blocks, centroids)
            moved = [[s // n for s in row] if n else old for n, row, old in zip(counts, sums, centroids.tolist())]
            centroids = np.array(moved, np.int64)
        _, distances, _ = measured(blocks, centroids)

    def assign(batches):
        for block in (row for batch in batches for row in batch.to_pylist()):
            cluster, distance = nearest(block, centroids)
            columns = [pa.array(block["vec_id"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    rows = [(n, c, int(d), int(sum(distances))) for n, (c, d) in enumerate(zip(centroids.tolist(), distances))]
    about = spark.createDataFrame(
        rows, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
    )
    assigned = blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the ``embeddings`` table; centroids are given by the checksum of their components."""
    found = cluster_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")

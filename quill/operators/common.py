"""A helper shared by operators: parallelism for narrow inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields too few tasks.

    A small file stored as one Parquet row group is read by a single task; the
    per-row work after it (tokenizing, parsing) would then run on one core. Large
    inputs already split into many scan tasks and are returned unchanged, so no
    shuffle is added where the scan is parallel. Only for frames straight from a
    scan: after a shuffle Spark has spread the rows already.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()  # of a plain scan, so nothing runs for it
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan's layout
        return df
    if partitions >= max(2, target // 2):
        return df
    return df.repartition(target)

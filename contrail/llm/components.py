"""Connected components of links between ids, for grouping near duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest linked index of each of ``size`` nodes, within one task's links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def _checkpointed(links: DataFrame) -> tuple[DataFrame, tuple]:
    saved = links.checkpoint()
    state = saved.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first()
    return saved, tuple(state)


def _to_minimum(links: DataFrame) -> DataFrame:
    """Links every node's neighbours to the smallest node among them and itself."""
    least = links.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, parent), component being its smallest member.

    Alternates two star operations until the links no longer change: larger
    neighbours attach to the smallest neighbour, then smaller ones do.  Each
    step is an aggregation and a join, its result is written to the checkpoint
    folder, and the number of steps grows with the logarithm of the longest
    chain.  An empty input gives no rows.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("node != parent").select(
        F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent")).distinct()
    links, state = _checkpointed(links)
    while state[0]:
        both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        large = _to_minimum(both).where("parent > node").select(F.col("parent").alias("node"),
                                                                 F.col("least").alias("parent"))
        small = _to_minimum(large.distinct())
        joined = small.select(F.col("parent").alias("node"), F.col("least").alias("parent")).union(
            small.select("node", F.col("least").alias("parent")))
        links, after = _checkpointed(joined.where("node != parent").distinct())
        if after == state:
            break
        state = after
    roots = links.select(F.col("parent").alias("node")).distinct()
    return links.select("node", F.col("parent").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))

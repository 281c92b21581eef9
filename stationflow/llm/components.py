"""Connected components of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import stored


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a[i] - b[i]`` and the smallest node each reaches.

    Tasks use it to send on one link per node instead of all they found.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        if np.array_equal(root[x], root[y]):
            return nodes, nodes[root]
        for end in (x, y):
            np.minimum.at(root, root[end], low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node next to each node: the larger ones, or the others."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    joined = both.join(low, F.col("a") == F.col("centre"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node, by alternating stars.

    ``links`` has integer columns ``a`` and ``b``, in any order, with repeats
    and self-links allowed.  Each round links every node's larger neighbours
    to its smallest one, then all its smaller neighbours, until nothing
    changes; the number of rounds grows with the logarithm of the longest
    chain.  Groups are only ever reduced by partial minima and joins, so a
    component may hold most of the nodes.  Returns ``node`` and
    ``component``; nodes that link only with themselves, and null ends, are
    left out.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        links = stored(_stars(_stars(links, True), False), "links")

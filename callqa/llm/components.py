"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.staging import staged


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes (numbers below ``size``) that links join to a smaller node, and the smallest node each reaches."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(size))
            return moved, label[moved]
        label = new


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node reaches, as ``(node, component)``; nodes without links are left out.

    Nodes move towards the smallest node of their neighbourhood, first from
    their larger and then from their smaller neighbours, until all point at the
    root of their component.  The number of steps grows with the logarithm of
    the longest chain.  Each step is written to the shared folder.
    """
    pairs = staged(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).where("node <> root").distinct()
    )
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select("node", F.col("root").alias("component"))
        seen = state
        both = pairs.union(pairs.select("root", "node"))
        nearest = staged(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("nearest")))
        larger = staged(
            both.join(nearest, "node").where("root > node").select(F.col("root").alias("node"), F.col("nearest").alias("root")).distinct()
        )
        nearest = staged(larger.groupBy("node").agg(F.min("root").alias("nearest")))
        moved = larger.join(nearest, "node").where("root <> nearest").select(F.col("root").alias("node"), F.col("nearest").alias("root"))
        pairs = staged(moved.union(nearest).distinct())

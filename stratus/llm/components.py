"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stratus.sources.storage import saved


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a - b`` reduced to one link from each linked node to the smallest
    node it reaches through them, so that a dense group leaves a star, not all pairs."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(at, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``, not null)
    that is not itself the smallest of its component.

    Each round links every node's larger neighbours to its smallest one, then every
    node and its smaller neighbours to the smallest; the table then holds stars only.
    Minima are aggregated before they are joined back, so a node with very many
    links never has to fit in one task. Rounds grow with the logarithm of the
    longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a != b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        state = Observation()
        edges = saved(
            after.observe(state, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")),
            "components",
        )
        if state.get == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state.get

"""Connected components of a graph too large for one machine, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    smallest = edges.groupBy("node").agg(F.min("near").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    linked = edges.join(smallest, "node")
    if larger_only:
        linked = linked.where("near > node")
        return linked.select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
    own = smallest.select("node", F.col("least").alias("near"))
    linked = linked.select(F.col("near").alias("node"), F.col("least").alias("near"))
    return linked.unionByName(own).where("node != near").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, near); the component is its smallest node.

    Each round links all larger neighbours, then all smaller ones, to the smallest
    node in sight, until every node hangs on the smallest of its component. The
    number of edges never grows, and a node with very many neighbours needs only
    their minimum, which is reduced before the shuffle. Loops count as no edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    pairs = pairs.where("node != near").distinct().checkpoint()
    before = None
    while (state := _fingerprint(pairs)) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_smallest(both, larger_only=True)
        pairs = _to_smallest(large, larger_only=False).checkpoint()
    roots = pairs.select(F.col("near").alias("node")).distinct()
    return pairs.select("node", F.col("near").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))

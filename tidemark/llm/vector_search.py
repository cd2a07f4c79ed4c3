"""Nearest neighbours by largest inner product with a hash-prefix forest.

Vectors are dealt into blocks of bounded size. For each block, every tree of the
forest hashes the vectors to long bit strings (signs of random projections) and
keeps them in a sorted array. A query descends to its longest matching prefix in
each array; then all trees give up bits in step, so that ever longer stretches of
the arrays match, until the stretches hold enough candidates. Candidates are
scored exactly. Each block sees all queries, so recall does not fall as the
table grows; the work is that of the query set against all rows, block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    """``reach``: how many candidates the matching stretches hold, as a share of the block, repeats included."""

    trees: int = 32
    bits: int = 32
    reach: float = 1.0
    seed: int = 11
    block_rows: int = 16_384


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, forest: Forest):
        rng = np.random.default_rng([forest.seed, vectors.shape[1]])
        self.vectors, self.forest = vectors, forest
        self.planes = rng.standard_normal((vectors.shape[1], forest.trees * forest.bits))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as one number: (trees, vectors)."""
        signs = (vectors @ self.planes > 0).reshape(len(vectors), self.forest.trees, self.forest.bits)
        return (signs @ (1 << np.arange(self.forest.bits - 1, -1, -1, dtype=np.int64))).T

    def stretches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the candidates of each query begin and end in each sorted array."""
        strings = self.strings(queries)
        begin, end = np.zeros_like(strings), np.full_like(strings, len(self.vectors))
        searching = np.arange(len(queries))
        for dropped in range(self.forest.bits):
            low = strings[:, searching] >> dropped << dropped
            first = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, low)])
            last = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, low + (1 << dropped))])
            enough = (last - first).sum(axis=0) >= self.forest.reach * len(self.vectors)
            begin[:, searching[enough]], end[:, searching[enough]] = first[:, enough], last[:, enough]
            searching = searching[~enough]
            if not len(searching):
                break
        return begin, end

    def nearest(self, queries: np.ndarray, firsts: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the k best candidates and their scores; equal scores go by ``firsts``."""
        begin, end = self.stretches(queries)
        found = []
        for query, starts, stops in zip(queries, begin.T, end.T):
            met = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, starts, stops):
                met[order[a:b]] = True
            candidates = np.flatnonzero(met)
            scores = self.vectors[candidates] @ query
            if len(scores) > k:
                best = scores >= np.partition(scores, -k)[-k]
                candidates, scores = candidates[best], scores[best]
            best = np.lexsort((firsts[candidates], -scores))[:k]
            found.append((candidates[best], scores[best]))
        return found


def _usable(vector: str) -> str:
    return (f"{vector} IS NOT NULL AND exists({vector}, x -> x != 0) AND "
            f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, forest: Forest = Forest(),
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest other rows of every row for which ``is_query``, an SQL condition on ``id``, holds.

    Returns (query_id, rank, vec_id, score): rank from 1, the largest inner product
    first, ties to the smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id; only vectors of
    the same length are compared, and a repeated row counts once. Equal vectors are
    searched as one, of which the k + 1 smallest ids can appear in a result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where("id IS NOT NULL").where(_usable("vector")).distinct()
    by_id = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.withColumn("place", by_id).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    queries = rows.where(is_query)
    searches = queries.groupBy("vector").agg(F.min("id").alias("search"))
    blocks = max(1, -(-distinct.count() // forest.block_rows))
    parts = max(1, -(-searches.count() // forest.block_rows))

    def dealt(df: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        # New names keep the two sides of the cogroup apart, which come from the same rows.
        return df.select(F.col(key).alias(f"{own}_{key}"), F.col("vector").alias(f"{own}_vector"),
                         F.size("vector").alias("dims"), F.pmod(F.xxhash64(key), F.lit(count)).alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")).alias(other))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"search": [], "ids": [], "score": []})
        index = PrefixForest(np.stack(block["block_vector"]).astype(float), forest)
        ids = block["block_ids"].to_numpy()
        found = index.nearest(np.stack(asked["part_vector"]).astype(float), np.array([i[0] for i in ids]), k + 1)
        return pd.DataFrame({"search": np.repeat(asked["part_search"].to_numpy(), [len(rows) for rows, _ in found]),
                             "ids": ids[np.concatenate([rows for rows, _ in found])],
                             "score": np.concatenate([scores for _, scores in found])})

    key = ["dims", "block", "part"]
    found = dealt(distinct, "ids", "block", blocks, "part", parts).groupBy(*key).cogroup(
        dealt(searches, "search", "part", parts, "block", blocks).groupBy(*key)).applyInPandas(
        search, "search bigint, ids array<bigint>, score double")
    best = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), F.col("ids")[0]))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1)
    near = found.select("search", "score", F.explode("ids").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    near = near.withColumn("place", best).where(F.col("place") <= k + 1).drop("place")
    asked = queries.join(searches, "vector").select(F.col("id").alias("query_id"), "search")
    rank = F.row_number().over(Window.partitionBy("query_id", "search").orderBy(F.desc("score"), "vec_id"))
    return asked.join(near, "search").where("vec_id != query_id").withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

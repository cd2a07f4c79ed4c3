"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves.

Conversations are sorted by their turns over range shards, so all that begin alike
are neighbours. A block of neighbours becomes a padded matrix of turn ids. Where a
column, or one before it, differs from the row above, a node starts. All
figures of a node are sums over its rows of what each row knows from the one above it,
so nodes that reach over several blocks or shards are recombined by adding up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import join_crowded
from tidemark.session import ensure_checkpoint_dir

#: Most cells of a matrix of turn ids.
_CELLS = 1 << 21

_NODES = """node struct<a: bigint, b: bigint>, parent struct<a: bigint, b: bigint>, depth bigint, conv_id bigint,
    n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ended string"""

#: Stands for a turn that a conversation doesn't have; it sorts before all ids.
_NO_TURN = np.iinfo(np.int64).min


def gather_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation of a table (conv_id, turn, role, text) in one row.

    Turns are in the order of ``turn``, null first, then of role and text; a null role
    or text becomes empty. Repeated rows are repeated turns. Rows without ``conv_id`` are left out.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _coded(conversations: DataFrame) -> DataFrame:
    """(ids, conv_id, words): two hashes and the number of words of every turn."""
    lowest = F.lit(_NO_TURN + 1)
    ids = F.flatten(F.transform("turns", lambda t: F.array(
        F.greatest(F.xxhash64(t["role"], t["text"]), lowest), F.greatest(F.xxhash64(t["text"], F.lit(1), t["role"]), lowest))))
    words = F.transform("turns", lambda t: F.size(F.array_remove(F.split(t["text"], r"[ \t-\r]+"), "")))
    return conversations.where("conv_id IS NOT NULL").select(
        ids.alias("ids"), F.col("conv_id").cast("bigint").alias("conv_id"), words.alias("words"))


def _padded(values: pa.ListArray, width: int, pad: int) -> np.ndarray:
    lengths = np.diff(np.asarray(values.offsets))
    matrix = np.full((len(values), width), pad, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(values.flatten())
    return matrix


def _mixed(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Keys of beginnings that are one turn longer."""
    mixed = (keys ^ ids.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def block_nodes(block: pa.RecordBatch, above: np.ndarray | None) -> Iterator[dict[str, np.ndarray]]:
    """For each depth, the nodes of a block of neighbours and their part of each figure.

    ``above`` holds the turn ids of the conversation before the block, if there is one.
    """
    turns = np.diff(np.asarray(block.column("ids").offsets)) // 2
    depths = int(turns.max())
    width = 2 * max(depths, 0 if above is None else len(above) // 2)
    ids, words = _padded(block.column("ids"), width, _NO_TURN), _padded(block.column("words"), width // 2, 0)
    convs = np.asarray(block.column("conv_id"))
    order = np.lexsort([convs, *ids.T[::-1]])
    ids, words, convs, turns = ids[order], words[order], convs[order], turns[order]
    first = np.full((1, width), _NO_TURN) if above is None else np.pad(above, (0, width - len(above)), constant_values=_NO_TURN)[None]
    before = np.concatenate([first, ids[:-1]])
    changed = np.logical_or.accumulate((ids != before).reshape(len(ids), -1, 2).any(axis=2), axis=1)
    valid = np.arange(width // 2) < turns[:, None]
    starts = np.pad(changed & valid, ((0, 0), (0, 1)))
    common = (valid & ~changed).sum(axis=1)
    # The conversation above is no leaf if this one goes on from it or equals it.
    extends = common == (before[:, ::2] != _NO_TURN).sum(axis=1)
    if above is None:
        extends[0] = False
    shared = np.pad(np.cumsum(np.where(starts[:, :-1], 0, words)[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))
    keys, parents = np.zeros((len(ids), 2), np.uint64), np.zeros((len(ids), 2), np.uint64)
    for depth in range(depths + 1):
        rows = np.flatnonzero(turns >= depth)
        if depth:
            parents, keys = keys, _mixed(keys, ids[:, 2 * depth - 2:2 * depth])
        begins = starts[rows, depth - 1].copy() if depth else np.zeros(len(rows), bool)
        begins[0] = True
        begins = np.flatnonzero(begins)
        ended = np.full(len(begins), None, object)
        last = np.flatnonzero(turns[rows] == depth)
        for node, members in groupby(zip((np.searchsorted(begins, last, "right") - 1).tolist(), convs[rows[last]].tolist()),
                                     lambda pair: pair[0]):
            ended[node] = ",".join(str(conv) for _, conv in members)
        yield {"node": keys[rows[begins]], "parent": parents[rows[begins]], "depth": np.full(len(begins), depth),
               "conv_id": np.minimum.reduceat(convs[rows], begins),
               "n_convs": np.diff(begins, append=len(rows)),
               "n_children": np.add.reduceat(starts[rows, depth].astype(np.int64), begins),
               "n_leaves": np.add.reduceat(1 - (extends & (common >= depth))[rows].astype(np.int64), begins),
               "saved_tokens": np.add.reduceat(shared[rows, max(depth - 1, 0)], begins), "ended": ended}


def _as_batch(nodes: dict[str, np.ndarray]) -> pa.RecordBatch:
    pairs = {c: pa.StructArray.from_arrays([pa.array(nodes[c][:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])
             for c in ("node", "parent")}
    ended = {"ended": pa.array(nodes["ended"], pa.string())}
    return pa.RecordBatch.from_pydict({c: (pairs | ended).get(c, v) for c, v in nodes.items()})


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, cut where a padded matrix would grow too large."""
    begin = longest = 0
    for row, turns in enumerate(np.diff(np.asarray(batch.column("ids").offsets)).tolist()):
        longest = max(longest, turns)
        if row > begin and longest * (row + 1 - begin) > _CELLS:
            yield batch.slice(begin, row - begin)
            begin, longest = row, turns
    if batch.num_rows:
        yield batch.slice(begin)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    above = None
    for batch in batches:
        for block in _blocks(batch):
            yield from map(_as_batch, block_nodes(block, above))
            above = np.asarray(block.column("ids")[-1].values, np.int64)


def _border_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the last conversation of the shard before changes in the figures of a shard's first one."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            above = np.asarray(row.column("above")[0].values, np.int64)
            for alone, after in zip(block_nodes(row, None), block_nodes(row, above)):
                changed = {c: after[c] - alone[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
                yield _as_batch(after | changed | {"ended": np.array([None], object)})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, from parts of its list in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, part in zip(batch.column("node").to_pylist(), batch.column("ended").to_pylist()):
            if key != node:
                if node:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.schema.field("node").type),
                                          pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([node], batch.schema.field("node").type),
                                          pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (``conv_id``, ``turns``), the empty one included.

    ``turns`` is an array of (role, text). A node is named by its depth and
    ``conv_id``, the smallest conversation that begins so; ``parent_conv_id`` is that of
    the beginning one turn shorter. ``n_convs`` counts conversations, ``n_children``
    the ways to go on, ``n_leaves`` the nodes below (or itself) where nothing
    goes on, and ``saved_tokens`` the words that need no second reading if the node
    and all below it are stored once. ``ends_sha256`` digests the ids of the
    conversations that end here, in ascending order with commas between them.

    Conversations without turns belong to the empty beginning alone. Rows without
    ``conv_id`` are left out; a repeated row is one more conversation. No rows give no nodes.
    The digest of a node is read in one go, so one task handles the id list of a
    node, in parts and constant memory.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _coded(conversations).repartitionByRange(shards, "ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    rows = rows.select("*", F.spark_partition_id().alias("shard")).checkpoint()
    parts = rows.select("ids", "conv_id", "words").mapInArrow(_shard_nodes, _NODES).checkpoint()
    borders = rows.groupBy("shard").agg(F.min(F.struct("ids", "conv_id", "words")).alias("first"), F.max("ids").alias("last"))
    borders = borders.select("first.*", F.lag("last").over(Window.orderBy("shard")).alias("above")).where("above IS NOT NULL")
    parts = parts.unionByName(borders.mapInArrow(_border_changes, _NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                      F.min("conv_id").alias("conv_id"), *sums)
    ends = parts.where("ended IS NOT NULL").select("node", "ended", F.substring_index("ended", ",", 1).cast("bigint").alias("least"))
    ends = ends.repartition("node").sortWithinPartitions("node", "least").select("node", "ended")
    ends = ends.mapInArrow(_digests, "node struct<a: bigint, b: bigint>, ends_sha256 string")
    nodes = nodes.join(ends, "node", "left").checkpoint()
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("times"))
    named = join_crowded(nodes.where("depth > 0"), parents, "parent", "times").drop("times")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return named.unionByName(root).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

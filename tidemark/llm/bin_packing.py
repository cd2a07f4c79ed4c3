"""Documents packed into training sequences by a grouping genetic algorithm.

A *piece* is a stretch of a document's tokens that fits one sequence. Pieces
are dealt into blocks of bounded size; each block is packed by several islands,
each with a population of packings of its own. In a crossover, well-filled
sequences of one parent enter a copy of the other, the sequences that hold the
same pieces are dissolved, and what they held besides is placed by best fit.
Between epochs the best packing of every island moves on to the next island.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import TextEncoder
from tidemark.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Evolution:
    """How long and how widely packings evolve."""

    block_pieces: int = 4096
    islands: int = 2
    population: int = 3
    epochs: int = 2
    crossovers: int = 6
    seed: int = 5


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whole texts as token pieces of at most ``capacity``, each document closed by ``end_id``.

    Only longer documents are cut; their first piece takes what is left over, so
    that all others fill a sequence. A null text counts as empty. Returns
    (doc_id, piece, start, length, ids_crc32), the checksum over the ids as
    unsigned little-endian 32-bit numbers.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            out = []
            for row, ids in enumerate(encoder.batch(batch.column("text")).texts()):
                data = np.append(ids, end_id).astype("<u4")
                ends = range((len(data) - 1) % capacity + 1, len(data) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    out.append((row, piece, start, end - start, zlib.crc32(data[start:end].tobytes())))
                    start = end
            row, *columns = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class OpenSequences:
    """Sequences by free space, to find the fullest one that still takes a piece."""

    def __init__(self, capacity: int):
        self.capacity, self.by_space, self.spaces, self.count = capacity, {}, 0, 0

    def offer(self, sequence: int, space: int) -> None:
        if space:
            self.by_space.setdefault(space, []).append(sequence)
            self.spaces |= 1 << space

    def place(self, length: int) -> int:
        """The sequence that now holds a piece of this length; a new one if none has room."""
        fitting = self.spaces >> length
        if not fitting:
            sequence, space = self.count, self.capacity
            self.count += 1
        else:
            space = length + (fitting & -fitting).bit_length() - 1
            same = self.by_space[space]
            sequence = same.pop()
            if not same:
                self.spaces ^= 1 << space
        self.offer(sequence, space - length)
        return sequence


def best_fit(lengths: np.ndarray, packing: np.ndarray, loose: np.ndarray, capacity: int) -> np.ndarray:
    """Place the ``loose`` pieces, longest first, beside those already packed; sequences are numbered anew."""
    held = np.setdiff1d(np.arange(len(lengths)), loose)
    packing = packing.copy()
    names, packing[held] = np.unique(packing[held], return_inverse=True)
    fill = np.bincount(packing[held], lengths[held], len(names)).astype(int)
    target = OpenSequences(capacity)
    target.count = len(names)
    for sequence, space in enumerate((capacity - fill).tolist()):
        target.offer(sequence, space)
    loose = loose[np.argsort(-lengths[loose], kind="stable")]
    packing[loose] = [target.place(length) for length in lengths[loose].tolist()]
    return packing


def fitness(lengths: np.ndarray, packing: np.ndarray, capacity: int) -> float:
    """Mean squared filling: fewer and fuller sequences score higher."""
    return float(np.mean((np.bincount(packing, lengths) / capacity) ** 2))


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """A copy of ``taker`` that takes over a random half of the giver's well-filled sequences."""
    fill = np.bincount(giver, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[giver]
    dissolved = np.isin(taker, taker[injected])
    child = np.where(injected, giver + taker.max() + 1, taker)
    return best_fit(lengths, child, np.flatnonzero(dissolved & ~injected), capacity)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, plan: Evolution,
           rng: np.random.Generator) -> list[np.ndarray]:
    """One epoch of an island, best packing first; a missing population is made first."""
    population = list(population)
    while len(population) < plan.population:
        # The first packing is plain best fit; in the others, random pieces open the first sequences.
        opening = rng.permutation(len(lengths))[: len(lengths) // 4 if population else 0]
        packing = np.full(len(lengths), -1)
        packing[opening] = np.arange(len(opening))
        population.append(best_fit(lengths, packing, np.flatnonzero(packing < 0), capacity))
    ranked = sorted(population, key=lambda p: -fitness(lengths, p, capacity))
    for _ in range(plan.crossovers if len(ranked) > 1 else 0):
        giver, taker = rng.choice(len(ranked), 2, replace=False)
        child = crossover(lengths, ranked[giver], ranked[taker], capacity, rng)
        ranked = sorted([*ranked, child], key=lambda p: -fitness(lengths, p, capacity))[: plan.population]
    return ranked


_ISLANDS = "block bigint, island int, rows array<bigint>, lengths array<int>, packings array<array<int>>, score double"


def _epoch(islands: DataFrame, capacity: int, plan: Evolution, epoch: int) -> DataFrame:
    """Evolve every island by one epoch; each row holds a whole island, bounded by the block size."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packings, scores = [], []
            for block, island, held, before in zip(frame["block"], frame["island"], frame["lengths"], frame["packings"]):
                lengths = np.asarray(held)
                rng = np.random.default_rng([plan.seed, epoch, block, island])
                after = evolve(lengths, [np.asarray(p) for p in before], capacity, plan, rng)
                packings.append([p.tolist() for p in after])
                scores.append(fitness(lengths, after[0], capacity))
            yield frame.assign(packings=packings, score=scores)

    return islands.mapInPandas(run, _ISLANDS)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, plan: Evolution = Evolution()) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens in as few sequences as the search finds.

    Expects a column ``length`` (1 to ``capacity``) and adds ``sequence_id`` and
    ``offset``; offsets are gapless from 0 in each sequence. Input columns of
    these names are replaced. Repeated rows are placed one by one, and an empty
    table gives no rows.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # The checkpoint fixes the row numbers, which a recomputed input could deal out differently.
    rows = pieces.select(F.struct(*kept).alias("piece"), F.col("length").alias("size"),
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    full = rows.where(F.col("size") >= capacity)
    partial = rows.where(F.col("size") < capacity)
    blocks = -(-partial.count() // plan.block_pieces)
    alone = full.select("piece.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    if not blocks:
        return alone
    dealt = partial.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("row", F.col("size").cast("int").alias("size")))).alias("held"))
    islands = dealt.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(plan.islands - 1))).alias("island"),
        F.col("held.row").alias("rows"), F.col("held.size").alias("lengths"),
        F.expr("CAST(array() AS array<array<int>>)").alias("packings"), F.lit(0.0).alias("score"))
    islands = islands.repartition(F.col("block"), F.col("island"))
    for epoch in range(plan.epochs):
        evolved = _epoch(islands, capacity, plan, epoch).checkpoint()
        elites = evolved.select("block", F.pmod(F.col("island") + 1, F.lit(plan.islands)).alias("island"),
                                F.col("packings")[0].alias("elite"))
        islands = evolved.join(elites, ["block", "island"]).withColumn(
            "packings", F.concat(F.array("elite"), F.slice("packings", 1, max(plan.population - 1, 1)))).drop("elite")
    best = evolved.groupBy("block").agg(F.max_by(F.struct("rows", "lengths", F.col("packings")[0].alias("packing")),
                                                 F.struct("score", "island")).alias("best"))

    def lay_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, best in zip(frame["block"], frame["best"]):
                placed = pd.DataFrame({"row": best["rows"], "length": best["lengths"], "sequence": best["packing"]}).astype("int64")
                ends = placed.groupby("sequence")["length"].cumsum()
                yield pd.DataFrame({"row": placed["row"], "sequence_id": (block << 32) + placed["sequence"],
                                    "offset": ends - placed["length"]})

    places = best.mapInPandas(lay_out, "row bigint, sequence_id bigint, offset bigint")
    return partial.join(places, "row").select("piece.*", "sequence_id", "offset").unionByName(alone)

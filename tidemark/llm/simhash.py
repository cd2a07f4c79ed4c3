"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints at most r bits apart have a value half-way between them that
lies within r/2 bits of both. If every fingerprint emits all values within half
the radius, the two meet in one. A ball of radius 2 around 64 bits has 2,081
values, so it is emitted in two steps. The bits fall into three blocks; for each
block left out in turn, a fingerprint first emits the other blocks with at most
one bit flipped. Differences can always be split so that half of them, rounded
up, lie in both halves of the way, so no link is lost. Only where several
fingerprints share such a value are the left-out bits varied too, which
completes the values of the ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import ensure_checkpoint_dir

#: First bit and width of the three blocks of a fingerprint.
BLOCKS = ((0, 21), (21, 21), (42, 22))
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """The majority bits of the hashed word shingles of a whole text, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, bits): the 64-bit fingerprint of each whole text as a signed number."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([text_fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits bigint")


def _parts(bits: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits outside a block, packed together, and those inside it."""
    first, width = BLOCKS[block]
    low = bits & np.uint64((1 << first) - 1)
    inside = (bits >> np.uint64(first)) & np.uint64((1 << width) - 1)
    high = bits >> np.uint64(first + width) if first + width < 64 else np.zeros_like(bits)
    return low | (high << np.uint64(first)), inside


def _flips(width: int, most: int) -> np.ndarray:
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(width), n)],
                    np.uint64)


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and left-out block, the other bits with at most one flipped."""
    for batch in batches:
        every = np.asarray(batch.column("bits")).view(np.uint64)
        for k in range(0, len(every), 1 << 14):
            bits = every[k:k + (1 << 14)]
            for block, (_, width) in enumerate(BLOCKS):
                flips = _flips(64 - width, 1)
                values = (_parts(bits, block)[0][:, None] ^ flips).ravel() | np.uint64(block << 43)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(np.repeat(bits, len(flips)).view(np.int64))],
                    ["value", "bits"])


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as the links a-b, with one link for each node but the roots."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        after = root.copy()
        np.minimum.at(after, root[x], least)
        np.minimum.at(after, root[y], least)
        after = after[after]
        if (after == root).all():
            return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]
        root = after


def ball_links(values: np.ndarray, bits: np.ndarray, at_once: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a value of their balls of radius 2.

    Rows are sorted by ``value``, a left-out block with the other bits. Members
    of the same value are completed with every choice of left-out bits that their
    radius still allows; equal results prove a distance of at most 4. ``at_once``
    bounds the memory: the left-out bits are gone through in as many slices as needed.
    """
    same = values[1:] == values[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    values, bits = values[shared], bits[shared]
    group = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else values
    found_a, found_b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for block, (_, width) in enumerate(BLOCKS):
        here = np.flatnonzero(values >> np.uint64(43) == block)
        outside, inside = _parts(bits[here], block)
        used = outside != values[here] & np.uint64((1 << 43) - 1)
        step = max(1, at_once // 254)
        cuts = [0]
        while cuts[-1] < len(here):
            # A cut falls between groups, unless one group alone is larger than a step.
            end = np.searchsorted(group[here], group[here[min(cuts[-1] + step, len(here)) - 1]], "left")
            end = end if end > cuts[-1] else np.searchsorted(group[here], group[here[cuts[-1]]], "right")
            cuts.append(len(here) if cuts[-1] + step >= len(here) else int(end))
        for a, b in zip(cuts, cuts[1:]):
            slices = 1 << max(0, int(np.ceil(np.log2((b - a) / step))))
            for part in range(slices):
                keys, members = [], []
                for spent in (False, True):
                    rows = a + np.flatnonzero(used[a:b] == spent)
                    for flips in np.array_split(_flips(width, 1 if spent else 2), slices):
                        completed = inside[rows][:, None] ^ flips
                        chosen = completed & np.uint64(slices - 1) == part
                        keys.append(((group[here[rows]].astype(np.uint64) << np.uint64(22))[:, None] | completed)[chosen])
                        members.append(np.broadcast_to(rows[:, None], completed.shape)[chosen])
                keys, members = np.concatenate(keys), np.concatenate(members)
                order = np.argsort(keys, kind="stable")
                keys, members = keys[order], bits[here[members[order]]]
                meet = keys[1:] == keys[:-1]
                if meet.any():
                    x, y = _roots(members[1:][meet], members[:-1][meet])
                    found_a.append(x)
                    found_b.append(y)
    return np.concatenate(found_a), np.concatenate(found_b)


def _meet(batches: Iterator[pa.RecordBatch], at_once: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by value, taken many at a time; the last value waits for the next rows."""
    waiting = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]

    def links(values: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        a, b = ball_links(values, bits)
        a, b = _roots(a, b) if len(a) else (a, b)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["node", "near"])

    def joined() -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.concatenate(arrays) for arrays in zip(*waiting))

    for batch in batches:
        waiting.append(tuple(np.asarray(batch.column(i)).view(np.uint64) for i in (0, 1)))
        if sum(len(values) for values, _ in waiting) < at_once:
            continue
        values, bits = joined()
        end = int(np.argmax(values == values[-1]))
        if end:
            yield links(values[:end], bits[:end])
        waiting = [(values[end:], bits[end:])]
    yield links(*joined())


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """(node, near): links that connect all distinct fingerprints (``bits``) at most 4 bits apart."""
    emitted = distinct.select("bits").mapInArrow(_emit, "value bigint, bits bigint")
    return emitted.repartition("value").sortWithinPartitions("value").mapInArrow(_meet, "node bigint, near bigint")


def simhash_components(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most 4 bits, and the
    component is the smallest id that links lead to. Null and empty texts share
    fingerprint 0, a repeated row gets the same answer each time, and a null id
    is never a component's name unless it has no other. Equal fingerprints are
    joined before any search, so copies cost no more than one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(near_fingerprints(distinct)).select(F.col("node").alias("bits"), "component")
    rooted = distinct.join(linked, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

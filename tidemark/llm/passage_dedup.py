"""Passages that occur more than once in a corpus, found with compressed full-text indexes.

A passage is a fixed number of successive words. Each one belongs to the shard that
its rarest-looking group of words names: the group with the smallest hash. So equal
passages meet in one shard wherever they stand, and neighbouring ones mostly travel
together as a stretch of text. Only stretches whose group occurs again are sent, and
copies of a stretch only once. A shard indexes its stretches and reads them
against the index, which tells what occurs at least twice, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import join_crowded
from tidemark.llm.word_index import WordIndex, repeated_passages
from tidemark.session import work_path

#: Words in the groups that name a passage's shard.
GROUP = 8

#: A group is crowded if it names more different stretches than this, and more than one in ``MOST_CROWDED`` of all.
CROWDED = 2_000

#: No more groups than this can be crowded, so all tasks can know them.
MOST_CROWDED = 4_000_000

#: Words that share an index, unless one group alone has more.
_INDEXED = 1 << 19

_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
_PLACES = np.multiply.accumulate(np.full(4096, np.uint64(0xD6E8FEB86659FD93)))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends; ASCII white space parts them."""
    gaps = _LETTERS[np.frombuffer(text, np.uint8)] == 0 if len(text) <= _BYTES else np.concatenate(
        [_LETTERS[np.frombuffer(text, np.uint8, min(_BYTES, len(text) - i), i)] == 0 for i in range(0, len(text), _BYTES)])
    changes = np.flatnonzero(np.diff(gaps.view(np.int8), prepend=1, append=1))
    return changes[::2], changes[1::2]


def _word_hashes(text: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, a million bytes at a time."""
    hashes, first = [np.empty(0, np.uint64)], 0
    while first < len(begins):
        last = max(int(np.searchsorted(ends, begins[first] + _BYTES)), first + 1)
        start = begins[first]
        letters = _LETTERS[np.frombuffer(text, np.uint8, ends[last - 1] - start, start)]
        spans = np.diff(begins[first:last], append=ends[last - 1])
        inside = np.arange(len(letters)) - np.repeat(begins[first:last] - start, spans)
        hashes.append(_mixed(np.add.reduceat(letters * _PLACES[inside & 4095], begins[first:last] - start)))
        first = last
    return np.concatenate(hashes)


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` successive values."""
    width = 1
    while 2 * width <= count:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (count - width)], values[count - width:])


def text_stretches(text: bytes, length: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(shard, code, start, passages, groups) of the stretches of a text: successive passages of the same shard.

    ``groups`` counts how often the group that names the shard occurs in the stretch.

    With ``crowded`` groups given, only their passages are returned, each as a stretch of its own
    in a shard of its own, so that no shard holds more of them than there are copies.
    """
    begins, ends = word_bounds(text)
    passages = len(begins) - length + 1
    if passages < 1:
        return (np.empty(0, np.int64),) * 5
    words = _word_hashes(text, begins, ends)
    group = min(GROUP, length)
    groups = words[:len(words) - group + 1].copy()
    for k in range(1, group):
        groups = groups * _FACTOR + words[k:len(words) - group + 1 + k]
    groups = _mixed(groups)
    shards = _smallest(groups, length - group + 1)
    # Hashes of all beginnings of the text give those of any stretch.
    factors = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), _FACTOR)]))
    inverse = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), np.uint64(pow(int(_FACTOR), -1, 1 << 64)))]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * factors[:-1])])
    if crowded is None:
        place = np.arange(passages)
        changed = np.concatenate([[True], shards[1:] != shards[:-1]])
        run = np.maximum.accumulate(np.where(changed, place, 0))
        start = np.flatnonzero((place - run) % length == 0)
        count = np.diff(start, append=passages)
        codes = _mixed((sums[start + count + length - 1] - sums[start]) * inverse[start])
        held = count + length - group
        first = np.cumsum(held) - held
        places = np.arange(held.sum()) - np.repeat(first - start, held)
        named = np.add.reduceat((groups[places] == np.repeat(shards[start], held)).astype(np.int64), first)
        return shards[start].view(np.int64), codes.view(np.int64), start, count, named
    start = np.flatnonzero(np.isin(shards.view(np.int64), crowded))
    codes = _mixed((sums[start + length] - sums[start]) * inverse[start])
    one = np.ones(len(start), np.int64)
    return codes.view(np.int64), shards[start].view(np.int64), start, one, one


def _stretches(docs: DataFrame, length: int, crowded: np.ndarray | None = None) -> DataFrame:
    """(doc, shard, code, start, passages, groups) of all documents (``doc``, ``text``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_stretches(text.as_py() or b"", length, crowded) for text in batch.column("text").cast(pa.binary())]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate(column) for column in zip(*found)] if found else [rows] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows)), *map(pa.array, columns)],
                                             ["doc", "shard", "code", "start", "passages", "groups"])

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc {doc}, shard bigint, code bigint, start bigint, passages bigint, groups bigint")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """A table written to the shared work folder, which takes less room there than a checkpoint."""
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _meeting(stretches: DataFrame) -> DataFrame:
    """The stretches whose shard is named more than once, and that may thus hold repeated passages."""
    shards = stretches.groupBy("shard").agg(F.sum("groups").alias("named"), F.count(F.lit(1)).alias("times"))
    shards = shards.where("named > 1").select("shard", "times").checkpoint()
    return join_crowded(stretches.drop("groups"), shards, "shard", "times").drop("times")


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of the stretches that are asked for."""
        fields = ("shard", "code", "times")
        for batch in batches:
            found, words, size = [], [], 0
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                text, asked = text.as_py(), batch.column("asked")[row].values
                begins, ends = word_bounds(text)
                first = np.asarray(asked.field("start"))
                last = first + np.asarray(asked.field("passages")) + length - 2
                found.append(asked)
                words += [text[a:b] for a, b in zip(begins[first].tolist(), ends[last].tolist())]
                size += len(text)
                if size > 8 * _BYTES or row == batch.num_rows - 1:
                    columns = [pa.concat_arrays([a.field(c) for a in found]) for c in fields]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], [*fields, "words"])
                    found, words, size = [], [], 0

    return cut


def _search(length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated passages of each stretch, from rows sorted by shard and code; whole shards are indexed together."""
        waiting, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                size += batch.column("words").nbytes
            if not waiting or batch is not None and size < 6 * _INDEXED:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches(max_chunksize=None)
            rows = rows[0] if rows else waiting[0]
            shards = np.asarray(rows.column("shard"))
            # The last shard may go on in the next batch.
            end = len(shards) if batch is None else int(np.searchsorted(shards, shards[-1]))
            ready, waiting = rows.slice(0, end), [rows.slice(end)]
            size = waiting[0].column("words").nbytes
            yield from _indexed(ready, length)

    return search


def _indexed(rows: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """(shard, code, times, covered) of the stretches that hold repeated passages."""
    begin, shards, codes = 0, np.asarray(rows.column("shard")), np.asarray(rows.column("code"))
    texts = [text.split() for text in rows.column("words").to_pylist()]
    sizes = np.cumsum([len(t) + 1 for t in texts])
    while begin < len(texts):
        end = int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + _INDEXED, "right"))
        end = len(texts) if end >= len(texts) else int(np.searchsorted(shards, shards[end]))
        end = end if end > begin else int(np.searchsorted(shards, shards[begin], "right"))
        # Rows repeated with their ids ask for the same stretch several times.
        chosen = begin + np.flatnonzero(np.concatenate([[True], (shards[begin + 1:end] != shards[begin:end - 1])
                                                        | (codes[begin + 1:end] != codes[begin:end - 1])]))
        times = np.asarray(rows.column("times"))[chosen]
        words = pa.array(chain.from_iterable(texts[i] for i in chosen.tolist()), pa.binary()).dictionary_encode()
        lengths = np.array([len(texts[i]) for i in chosen.tolist()])
        sequence = np.insert(np.asarray(words.indices, np.int64) + 1, np.cumsum(lengths), 0)
        first = np.cumsum(lengths + 1) - lengths - 1
        # What occurs several times is indexed twice: more copies say nothing new.
        again = np.repeat(times > 1, lengths + 1)
        index = WordIndex(np.concatenate([sequence, sequence[again]]), 2 * length)
        text, a, b = repeated_passages(index, sequence, first, first + lengths - length, length)
        order = np.argsort(text, kind="stable")
        text, a, b = text[order], (a - first[text])[order], (b - first[text])[order]
        hit, offsets = np.unique(text, return_index=True)
        covered = pa.ListArray.from_arrays(pa.array(np.append(offsets, len(text)), pa.int32()),
                                           pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["begin", "end"]))
        yield pa.RecordBatch.from_arrays(
            [pa.StructArray.from_arrays([pa.array(shards[chosen[hit]]), pa.array(codes[chosen[hit]])], ["shard", "code"]),
             pa.array(times[hit]), covered], ["stretch", "times", "covered"])
        begin = end


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's words outside its repeated passages."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, repeated in zip(batch.column("text").cast(pa.binary()), batch.column("repeated")):
            words = (text.as_py() or b"").split()
            covered = np.zeros(len(words) + 1, np.int64)
            if repeated.is_valid:
                np.add.at(covered, np.asarray(repeated.values.field("begin")), 1)
                np.add.at(covered, np.asarray(repeated.values.field("end")), -1)
            fresh = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
            counts.append(len(words))
            removed.append(len(words) - len(fresh))
            kept.append(b" ".join(words if len(fresh) == len(words) else [words[i] for i in fresh.tolist()]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, length: int = 35, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every document without the passages that occur more than once.

    A passage is ``length`` successive words. Each word goes that a passage covers
    which also begins anywhere else, in the same document or in another; all
    copies go, the first one too. ``kept`` holds the words left, with a space between them.
    Null and empty texts, and those shorter than a passage, lose nothing.
    Repeated rows are copies of each other. Ids can be null or repeated.
    """
    spark = docs.sparkSession
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    texts = docs.select(doc.alias("doc"), F.col(text_column).alias("text"))
    stretches = _stored(_stretches(texts, length), "stretches")
    limit = max(CROWDED, stretches.count() // MOST_CROWDED)
    stretches = _stored(_meeting(stretches), "meeting-stretches")
    different = stretches.select("shard", "code").distinct().groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    crowded = different.where(F.col("n") > limit).select("shard").toPandas()["shard"].to_numpy(np.int64)
    if len(crowded):
        listed = spark.createDataFrame([(int(s),) for s in crowded], "shard bigint")
        alone = _meeting(_stored(_stretches(texts, length, crowded), "single-passages"))
        stretches = _stored(stretches.join(F.broadcast(listed), "shard", "left_anti").unionByName(alone), "meeting-stretches")
    asked = stretches.groupBy("shard", "code").agg(F.count(F.lit(1)).alias("times"),
                                                   F.min(F.struct("doc", "start", "passages")).alias("place"))
    asked = asked.groupBy("place.doc").agg(F.collect_list(
        F.struct("place.start", "place.passages", "shard", "code", "times")).alias("asked"))
    sent = texts.join(asked, "doc").select("text", "asked").mapInArrow(
        _cut(length), "shard bigint, code bigint, times bigint, words binary")
    found = sent.repartition("shard").sortWithinPartitions("shard", "code").mapInArrow(
        _search(length), "stretch struct<shard: bigint, code: bigint>, times bigint, covered array<struct<begin: bigint, end: bigint>>"
    ).checkpoint()
    places = stretches.select("doc", F.struct("shard", "code").alias("stretch"), "start")
    covered = join_crowded(places, found, "stretch", "times").select(
        "doc", F.explode(F.expr("transform(covered, c -> struct(start + c.begin AS begin, start + c.end AS end))")).alias("c"))
    repeated = covered.groupBy("doc").agg(F.collect_list("c").alias("repeated"))
    key = texts.schema["doc"].dataType["id"].dataType.simpleString()
    return texts.join(repeated, "doc", "left").select(F.col("doc.id").alias("doc_id"), "text", "repeated").mapInArrow(
        _kept, f"doc_id {key}, n_words bigint, n_removed bigint, kept string")

"""Draw the documents that look most like a target collection, by hashed word runs.

The runs of words of a text fall into buckets by checksum. How much more often a
bucket occurs in the target than in the corpus is its gain; a document weighs
the sum of its gains, and noise on top of the weights makes the highest scores a
random draw in which likelier documents come first.

Texts are read with an Aho-Corasick dictionary of the distinct words of a few
megabytes of text. Each word stands between delimiters and carries its length and its
checksum, so one scan yields both for every word. The checksum of a run of words
follows from those of its parts, without looking at the text again.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import row_positions
from tidemark.session import ensure_checkpoint_dir

#: Bytes to letters and digits in lower case, all else in ASCII to the delimiter; other characters stay.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))

#: Most bytes of text that share a dictionary.
_AT_ONCE = 1 << 22

#: Words of more bytes are looked up by a short name.
_LONG_WORD = 200


def _zero_bytes() -> np.ndarray:
    """[k][j][b]: what 2^k zero bytes make of a checksum whose only nonzero byte is b, at place j."""
    byte = np.arange(256, dtype=np.uint32)
    single = byte.copy()
    for _ in range(8):
        single = np.where(single & 1, (single >> 1) ^ np.uint32(0xEDB88320), single >> 1)
    tables = [np.stack([single, *(byte << np.uint32(8 * j) >> np.uint32(8) for j in (1, 2, 3))])]
    for _ in range(31):
        tables.append(_advanced(tables[-1], tables[-1]))
    return np.stack(tables)


def _advanced(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


_ZEROS = _zero_bytes()


def joined_checksum(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from the CRC-32 of each and the length of the second."""
    for k in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> k & 1, _advanced(_ZEROS[k], first), first)
    return first ^ second


def _dictionary(texts: list[bytes]) -> tuple[ahocorasick.Automaton, list[bytes]]:
    """All distinct words of the texts, each between delimiters, with length and checksum in one number.

    Also returns the texts to scan, in which a capital letter and a number stand for each very long
    word: a dictionary entry costs memory for each of its letters, and no word has capitals any more.
    """
    words = ahocorasick.Automaton()
    distinct = set().union(*(text.split() for text in texts))
    names = {word: b"L%d" % i for i, word in enumerate(w for w in distinct if len(w) > _LONG_WORD)}
    if names:
        texts = [re.sub(rb"(?<= )[^ ]{%d,}" % (_LONG_WORD + 1), lambda m: names[m[0]], text) for text in texts]
    for word in distinct:
        words.add_word(f" {names.get(word, word).decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    words.make_automaton()
    return words, texts


def _stretches(texts: pa.Array) -> Iterator[list[tuple[int, bytes]]]:
    """Texts with their row numbers, a few megabytes at a time; longer texts come in parts that end between words."""
    waiting, size = [], 0
    for row, text in enumerate(pc.fill_null(texts, "").cast(pa.binary())):
        text = text.as_py().translate(_PLAIN)
        begin = 0
        while begin < len(text):
            end = len(text) if len(text) - begin <= _AT_ONCE else text.rfind(b" ", begin, begin + _AT_ONCE)
            # A single word may be longer than a stretch.
            end = end if end > begin else (text.find(b" ", begin + 1) + 1 or len(text) + 1) - 1
            waiting.append((row, b" " + text[begin:end] + b" "))
            size += end - begin
            begin = end
            if size >= _AT_ONCE:
                yield waiting
                waiting, size = [], 0
    yield waiting


def run_buckets(texts: pa.Array, runs: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every run of words of the texts, and how many words each text has."""
    rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for stretch in _stretches(texts):
        if not stretch:
            continue
        dictionary, scanned = _dictionary([text for _, text in stretch])
        for (row, _), text in zip(stretch, scanned):
            if dictionary.kind != ahocorasick.EMPTY:
                found.append(np.fromiter((word for _, word in dictionary.iter(text.decode("latin-1"))), np.int64))
                rows.append(np.full(len(found[-1]), row))
    rows, found = np.concatenate(rows), np.concatenate(found)
    words = np.bincount(rows, minlength=len(texts))
    sums, lengths = (found & 0xFFFFFFFF).astype(np.uint32), found >> 32
    places, members, run = [], [], sums
    for n in range(1, runs[1] + 1):
        if n > 1:
            spaced = joined_checksum(run[:-1], np.uint32(zlib.crc32(b" ")), np.ones(max(len(run) - 1, 0), np.int64))
            run = joined_checksum(spaced, sums[n - 1:], lengths[n - 1:])
        if n >= runs[0]:
            whole = rows[:len(run)] == rows[n - 1:]
            members.append(rows[:len(run)][whole])
            places.append(run[whole] % buckets)
    return np.concatenate(members), np.concatenate(places).astype(np.int64), words


def bucket_counts(texts: DataFrame, runs: tuple[int, int], buckets: int, text_column: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(run_buckets(batch.column(0), runs, buckets)[1], minlength=buckets)
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept])], ["bucket", "n"])

    counted = texts.select(F.col(text_column)).mapInArrow(count, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, one added to each count."""
    s, t, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(seed: int, key: Column) -> Column:
    """Thousandths of a Gumbel-distributed number that the seed and the key decide."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     runs: tuple[int, int] = (1, 1), buckets: int = 10_000, seed: int = 2024,
                     id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn; ``rank`` counts them from 1,
    the smaller id first among equal scores, and is null for all others. Features
    are all runs of ``runs[0]`` to ``runs[1]`` words. Null, empty and wordless
    texts have none and weigh 0. Repeated rows are drawn one by one, in any order;
    a null id counts as an empty one and comes first among equal scores. An empty target has
    no say: all buckets then gain by their rarity alone.

    Only the counts of the buckets pass through the driver, whatever the size of the tables.
    """
    gains = bucket_gains(bucket_counts(docs, runs, buckets, text_column),
                         bucket_counts(target, runs, buckets, target_text_column))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, places, words = run_buckets(batch.column("text"), runs, buckets)
            weights = np.zeros(batch.num_rows, np.int64)
            np.add.at(weights, members, gains[places])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(np.bincount(members, minlength=batch.num_rows)),
                 pa.array(weights)], ["doc_id", "words", "n_features", "weight"])

    key = rows.schema["doc_id"].dataType.simpleString()
    ensure_checkpoint_dir(docs.sparkSession)
    weighed = rows.mapInArrow(weigh, f"doc_id {key}, words bigint, n_features bigint, weight bigint").checkpoint()
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed, F.col("doc_id"))).withColumn(
        "open", F.col("words") >= min_words)
    ranked = row_positions(scored, [], [F.desc("open"), F.desc("score"), F.asc("doc_id")], name="rank")
    drawn = F.col("open") & (F.col("rank") <= ranked.where("open").count() * percent // 100)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))

"""Document quality from a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_network import ByteNetwork

#: From this score on, a document counts as good.
THRESHOLD = 0.7


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality_network(docs: DataFrame, labels: DataFrame, sample: int = 6000, id_column: str = "doc_id",
                          text_column: str = "text", label_column: str = "quality") -> ByteNetwork:
    """Fit the network on whole texts of at most ``sample`` labelled documents that aren't held out.

    The sample is the labelled documents with the smallest hashed ids, so it is the
    same for every run and its size doesn't grow with the corpus. Labels other than
    0 and 1 are ignored. Without labelled documents of both kinds the
    network stays untrained and scores every text 1, so nothing is rejected.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    known = known.where("label IN (0, 1)").where(~held_out("id"))
    chosen = known.distinct().orderBy(F.xxhash64(F.lit(3), "id"), "id", "label").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").limit(2 * sample).collect()
    rows.sort(key=lambda r: (r["id"], r["text"] or "", r["label"]))
    network = ByteNetwork()
    if len({r["label"] for r in rows}) < 2:
        network.scale, network.shift = 0.0, np.inf
        return network
    return network.fit([r["text"] for r in rows], [r["label"] for r in rows], least_steps=600)


def with_quality(docs: DataFrame, network: ByteNetwork, text_column: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a whole text is good; a null text is scored like an empty one.

    An input column called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    rows = docs.select(*kept, F.lit(0.0).alias(name))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.scores(text.as_py() for text in batch.column(text_column))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*kept, name])

    return rows.mapInArrow(score, rows.schema)

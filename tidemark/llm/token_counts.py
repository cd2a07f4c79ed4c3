"""Token totals of a corpus for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import TextEncoder
from tidemark.operators.ordering import running_totals
from tidemark.session import ensure_checkpoint_dir


def token_lengths(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The number of tokens of each whole text: (id, tokens). A null text has none."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            lengths = pa.array(encoder.batch(batch.column("text")).lengths())
            yield pa.RecordBatch.from_arrays([batch.column("id"), lengths], ["id", "tokens"])

    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means for the corpus.

    Expects a column ``tokens``; rows without a length are left out, and an empty
    input gives no rows. Everything follows from the histogram's sums over
    the longer lengths:

    * ``documents``: documents of exactly this length; ``documents_longer``: of a greater one
    * ``total_tokens``: tokens of the documents that fit the limit whole
    * ``truncated_tokens``: tokens left when every document is cut at the limit
    * ``quantile``: share of documents no longer than the limit
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    histogram = lengths.where("tokens IS NOT NULL").groupBy("tokens").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    longer = running_totals(histogram, [], [F.col("tokens").desc()], {
        "documents_longer": F.col("documents"), "tokens_longer": F.col("documents") * F.col("tokens")})
    totals = histogram.agg(F.sum("documents").alias("all_documents"),
                           F.sum(F.col("documents") * F.col("tokens")).alias("all_tokens"))
    fitting = F.col("all_tokens") - F.col("tokens_longer")
    return longer.join(F.broadcast(totals)).select(
        "tokens", "documents", "documents_longer", fitting.alias("total_tokens"),
        (fitting + F.col("documents_longer") * F.col("tokens")).alias("truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile"))

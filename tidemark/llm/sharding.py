"""Shards that each hold the corpus mixture: proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import row_positions


def interleaved_shards(docs: DataFrame, shards: int, stratum_column: str = "source", id_column: str = "doc_id",
                       seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    Rows are shuffled within their stratum by a seeded hash of the id, and the
    row of rank r among n gets the fractional rank (r - 1/2) / n. Sorted by it,
    every stretch of the corpus holds the strata in proportion, so equal cuts
    give shards of the same mixture whose row counts differ by one at most.

    Nulls form a stratum of their own. Repeated rows are placed one by one; those
    equal in every column may swap places between runs. Input columns named
    ``shard`` or ``slot`` are replaced. An empty table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    rows = docs.select(F.struct(*kept).alias("row"), order.alias("shuffled"), F.xxhash64(*kept).alias("tie"),
                       F.xxhash64(F.col(stratum_column).isNull(), F.col(stratum_column)).alias("stratum"))
    ranked = row_positions(rows, ["stratum"], [F.col("shuffled"), F.col("tie")], name="rank")
    sizes = ranked.groupBy("stratum").agg(F.max("rank").alias("size"))
    mixed = ranked.join(sizes, "stratum").select("row", "shuffled", "tie",
                                                 ((F.col("rank") - 0.5) / F.col("size")).alias("fraction"))
    placed = row_positions(mixed, [], [F.col("fraction"), F.col("shuffled"), F.col("tie")], name="place")
    total = ranked.count()
    numbered = placed.select("row", (F.col("place") - 1).alias("place"))
    numbered = numbered.select("row", "place", F.expr(f"place * {shards} DIV {max(total, 1)}").alias("shard"))
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")
    return numbered.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))

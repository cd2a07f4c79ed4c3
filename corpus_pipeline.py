"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a table, which is written
and read again before the next one starts, so that a lost executor costs
one stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bin_packing, decontamination, line_dedup, quality, simhash
from tidemark.llm.jobs import read_table
from tidemark.llm.tokenizing import default_vocabulary
from tidemark.session import work_path

#: Column that tells the rows of a stage apart.
ROW = "_row_number"


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network doesn't reject."""
    network = quality.train_quality_network(docs, read_table(spark, data_dir, "labels"))
    scored = quality.with_quality(docs, network, name="quality_score")
    return scored.where(F.col("quality_score") >= quality.THRESHOLD).select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occurred earlier; those with nothing else are gone."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a number each, written first so that it stays theirs: ids can be missing or repeated."""
    path = work_path(spark, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered rows whose number isn't listed, without the number."""
    return rows.join(dropped.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has an id."""
    rows = _numbered(spark, docs)
    ordered = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place"), "text")
    groups = simhash.simhash_components(ordered, id_column="place")
    return _without(rows, groups.where("doc_id != component_id").select(f"doc_id.{ROW}"))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _numbered(spark, docs)
    matches = decontamination.benchmark_matches(rows, read_table(spark, data_dir, "benchmark"), id_column=ROW)
    return _without(rows, matches.withColumnRenamed("doc_id", ROW))


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return bin_packing.pack_pieces(bin_packing.token_pieces(docs, default_vocabulary()))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("sequence packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them lie in the shared work folder."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

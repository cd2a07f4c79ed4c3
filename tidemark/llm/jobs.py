"""Corpus jobs over stored tables: each takes (spark, data_dir) and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bin_packing,
    decontamination,
    importance_sampling,
    line_dedup,
    passage_dedup,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    vector_search,
)
from tidemark.llm.tokenizing import default_vocabulary


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line, exactly or nearly."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2,048 tokens."""
    pieces = bin_packing.token_pieces(read_table(spark, data_dir, "documents"), default_vocabulary())
    return bin_packing.pack_pieces(pieces)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other names and numbers."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards with the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.simhash_components(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "id % 20 = 0")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good."""
    docs = read_table(spark, data_dir, "documents")
    network = quality.train_quality_network(docs, read_table(spark, data_dir, "labels"))
    return quality.with_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", quality.held_out().alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a checksum of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[secret_scan.counted("base", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.listed("base").cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed("found").alias("spans"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every context limit means for the corpus, from the exact histogram of document lengths."""
    lengths = token_counts.token_lengths(read_table(spark, data_dir, "documents"), default_vocabulary())
    return token_counts.length_histogram(lengths)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that they resemble the benchmark texts; all others unranked."""
    return importance_sampling.draw_like_target(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 35 words that occur again, and a checksum of the rest."""
    rest = passage_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Explicit schemas and readers for the stored input tables.

Every table is read with its declared schema rather than an inferred one, so a
producer that drifts (a renamed or retyped column) fails at the scan instead of
silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_DOWNLOADS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("Ticker", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

FETCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

SIGNAL_SCORES_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_VERSIONS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("test_share", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("notes", T.StringType()),
])

#: Tables with a fixed schema. ``wide_quotes`` is absent on purpose: its
#: columns depend on the tickers of the sheet and are discovered at read time.
SCHEMAS = {
    "price_downloads": PRICE_DOWNLOADS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "fetch_requests": FETCH_REQUESTS_SCHEMA,
    "signal_scores": SIGNAL_SCORES_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; tables with a declared schema are read with it."""
    schema = SCHEMAS.get(name)
    stored = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return stored
    # Parquet would fill a missing column with NULL, so the file's own names are compared first.
    missing = [c for c in schema.names if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} lacks the columns {missing}; it has {stored.columns}")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def price_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_downloads")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests")


def signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_scores")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def wide_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_quotes")

"""Readers, sinks, the versioned store, resumable ingest and the streaming upsert."""

import datetime as dt
import os

import pytest
from tidemark.operators.panel import canonical_price_panel, canonical_with_lineage
from tidemark.sources import tables, wide


def test_wide_and_long_layouts_agree(spark):
    sheet = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1.0, float("nan"), 10, None, "n"), (dt.date(2020, 1, 2), 2.0, 3.0, 20, 5, None)],
        "date date, adj_close__A double, adj_close__B double, volume__A bigint, volume__B bigint, note string")
    long = wide.wide_to_long(sheet, fields=("adj_close", "volume")).orderBy("ticker", "date").collect()
    assert [tuple(r) for r in long] == [("A", dt.date(2020, 1, 1), 1.0, 10), ("A", dt.date(2020, 1, 2), 2.0, 20),
                                        ("B", dt.date(2020, 1, 1), None, None), ("B", dt.date(2020, 1, 2), 3.0, 5)]
    assert wide.numeric_columns(sheet).columns == ["date", "adj_close__A", "adj_close__B", "volume__A", "volume__B"]


def test_single_series_needs_both_columns(spark):
    flat = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0)], "date date, adj_close double")
    with pytest.raises(ValueError):
        wide.single_series_input(flat)
    ok = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0, 5)], "date date, `Adj Close` double, Volume bigint")
    assert wide.single_series_input(ok).first()["ticker"] == "SINGLE_TICKER"


def _downloads(spark, small_dir):
    return tables.price_downloads(spark, small_dir)


def _bar(run, ticker, day, price, volume=5):
    return (run, dt.datetime(2024, 3, run), ticker, dt.date(2024, 2, 1) + dt.timedelta(days=day), price, volume)


_BARS = "batch_id long, fetched_at timestamp, ticker string, date date, adj_close double, volume long"

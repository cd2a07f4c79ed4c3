"""Whole-workload runs and audits: failure modes, no look-ahead, stream equals batch, parsing cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import panel_rows
from tidemark.operators import audit as A
from tidemark.operators import backtest as B
from tidemark.operators import panel as P
from tidemark.operators.features import feature_table, labelled_features
from tidemark.sources import tables


def test_quarantine_reasons_in_order(spark):
    sat = dt.date(2024, 1, 6)
    mon = dt.date(2024, 1, 8)
    at = dt.datetime(2024, 1, 9, 21)
    rows = [(1, at, None, mon, 10.0, 5), (1, at, "A", sat, None, None), (1, at, "A", mon, None, 5),
            (1, at, "B", mon, float("nan"), 5), (1, at, "C", mon, float("inf"), 5), (1, at, "D", mon, 0.0, 5),
            (1, at, "E", mon, 10.0, None), (1, at, "F", mon, 10.0, -1), (1, at, "G", mon, 10.0, 0),
            (1, at, "G", mon, 10.0, 0)]
    df = spark.createDataFrame(rows, "batch_id long, fetched_at timestamp, ticker string, date date, "
                                     "adj_close double, volume long")
    got = [r["reason"] for r in P.quarantined_rows(df).orderBy("ticker").collect()]
    assert sorted(got) == sorted(["null_ticker", "weekend_date", "missing_price", "not_finite", "not_finite",
                                  "non_positive_price", "missing_volume", "negative_volume"])


def test_latest_delivery_wins_and_invalid_prices_become_null(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 21), dt.datetime(2024, 2, 2, 21)
    d = dt.date(2024, 1, 2)
    rows = [(1, t1, "A", d, 10.0, 100), (1, t1, "A", d, 10.0, 100), (2, t2, "A", d, 9.5, 120),
            (3, t2, "A", d, float("nan"), 130), (4, t1, "B", d, 0.0, 1), (4, t1, "B", d, float("nan"), 2)]
    df = spark.createDataFrame(rows, "batch_id long, fetched_at timestamp, ticker string, date date, "
                                     "adj_close double, volume long")
    out = {r["ticker"]: r for r in P.canonical_with_lineage(df).collect()}
    assert out["A"]["batch_id"] == 3 and out["A"]["adj_close"] is None and out["A"]["volume"] == 130
    assert out["B"]["adj_close"] is None and out["B"]["volume"] == 1


def test_request_dates_parse_strictly(spark):
    # made-up request rows for the test
    rows = [(1, " 2024-01-05", "2024-01-10"), (2, "2024/01/05", "2024-01-10"), (3, "2024-02-30", "2024-03-01"),
            (4, "2024-01-10", "2024-01-05"), (5, "2024-01-05", None), (6, "05.01.2024", "2024-01-10")]
    df = spark.createDataFrame(rows, "batch_id long, start_date string, end_date string")
    out = {r["batch_id"]: r for r in A.coerce_dates(df).collect()}
    assert out[1]["start_date"] == dt.date(2024, 1, 5) and out[1]["valid"]
    assert out[2]["start_date"] is None and not out[2]["valid"]
    assert out[3]["start_date"] is None
    assert not out[4]["valid"] and not out[5]["valid"] and out[6]["start_date"] is None


def test_request_coverage_counts(spark):
    at = dt.datetime(2024, 1, 2, 21)
    req = spark.createDataFrame([(1, at, ["A", "B", None, "A"], "2024-01-01", "2024-01-03", "ok", None),
                                 (2, at, ["A"], "2024-01-01", "2024-01-03", "failed", "boom")],
                                tables.FETCH_REQUESTS_SCHEMA)
    got = spark.createDataFrame([(1, at, "A", dt.date(2024, 1, 2), 1.0, 1), (1, at, "C", dt.date(2024, 1, 2), 1.0, 1),
                                 (1, at, None, dt.date(2024, 1, 2), 1.0, 1), (1, at, "A", dt.date(2024, 1, 2), 1.0, 1)],
                                "batch_id long, fetched_at timestamp, ticker string, date date, adj_close double, "
                                "volume long")
    out = {r["batch_id"]: tuple(r)[2:] for r in A.request_coverage(req, got).collect()}
    assert out == {1: (2, 2, 1, 1, 4), 2: (1, 0, 1, 0, 0)}


def _random_panel(spark, tickers=4, days=200, seed=9):
    rng = np.random.default_rng(seed)
    series = {f"T{i}": list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, days)))) for i in range(tickers)}
    return panel_rows(spark, series)


def test_missing_or_renamed_columns_fail_at_the_scan(spark, small_dir, tmp_path):
    watch = tables.watchlist(spark, small_dir)
    watch.withColumnRenamed("Ticker", "ticker").write.parquet(str(tmp_path / "watchlist.parquet"))
    tables.price_downloads(spark, small_dir).withColumnRenamed("adj_close", "adjusted").write.parquet(
        str(tmp_path / "price_downloads.parquet"))
    with pytest.raises(ValueError, match="Ticker"):
        tables.watchlist(spark, str(tmp_path))
    with pytest.raises(ValueError, match="adj_close"):
        tables.price_downloads(spark, str(tmp_path))

"""Tolerance laws of the approximate queries, checked against exact answers computed here."""

import math

import numpy as np

from tidemark.operators import audit as A
from tidemark.operators import risk as R
from tidemark.operators.indicators import daily_returns
from tidemark.operators.panel import canonical_price_panel
from tidemark.sources import tables


def test_return_quantiles_within_rank_tolerance(spark, small_dir):
    panel = canonical_price_panel(tables.price_downloads(spark, small_dir))
    exact = {}
    for r in daily_returns(panel).where("daily_return IS NOT NULL").collect():
        exact.setdefault(r["ticker"], []).append(r["daily_return"])
    got = {r["ticker"]: r for r in R.return_quantiles_approx(panel).collect()}
    assert set(got) == set(exact)
    for ticker, values in exact.items():
        values = np.sort(values)
        n = len(values)
        row = got[ticker]
        assert row["returns"] == n
        assert row["q05"] <= row["q50"] <= row["q95"]
        for p, q in ((0.05, row["q05"]), (0.5, row["q50"]), (0.95, row["q95"])):
            target = math.ceil(p * n)
            ranks = np.nonzero(values == q)[0] + 1
            assert ranks.size > 0
            assert min(abs(ranks - target)) <= max(1, 0.01 * n)


def test_approx_ticker_count_within_five_percent(spark, small_dir):
    downloads = tables.price_downloads(spark, small_dir)
    scores = tables.signal_scores(spark, small_dir)
    got = {r["source"]: r for r in A.approx_ticker_count({"price_downloads": downloads, "signal_scores": scores}).collect()}
    for name, df in (("price_downloads", downloads), ("signal_scores", scores)):
        exact = df.where("ticker IS NOT NULL").select("ticker").distinct().count()
        assert abs(got[name]["tickers_approx"] - exact) <= 0.05 * exact
        assert got[name]["rows"] == df.count()

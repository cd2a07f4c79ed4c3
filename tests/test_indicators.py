"""Small exact cases for the indicators, the label and the feature table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import panel_rows
from tidemark.functions.ewm import block_size, with_ewm_means
from tidemark.functions.ratios import sharpe, sortino
from tidemark.functions.trailing import with_trailing_moments
from tidemark.operators import features as FT
from tidemark.operators import indicators as I
from tidemark.operators import labels as L
from tidemark.operators import panel as P
from tidemark.operators import risk as R

SAW = [100 + (7 * t) % 11 for t in range(100)]
CASES = [
    # name, prices, t, sharpe, sortino, rsi, volatility, feature rows, positives
    ("flat", [100] * 60, 20, 0.0, 1e9, None, 0.0, 0, 0),
    ("rising", [100 + t for t in range(60)], 20, 300.454464, 1e9, 100.0, 0.007881, 10, 10),
    ("falling", [200 - t for t in range(60)], 20, -523.871674, -523.871674, 0.0, 0.002593, 10, 0),
    ("saw_part", SAW, 20, 1.580884, 121.185500, 53.766503, 0.848329, 50, 0),
    ("saw_full", SAW, 65, 0.499191, 36.956483, 49.225444, 0.824619, 50, 0),
]


def _approx(got, want):
    if want is None:
        return got is None
    return got is not None and math.isclose(got, want, rel_tol=1e-6, abs_tol=5e-7)


@pytest.mark.parametrize("name,prices,t,shp,srt,rsi,vol,n_rows,n_pos", CASES, ids=[c[0] for c in CASES])
def test_indicator_cases(spark, name, prices, t, shp, srt, rsi, vol, n_rows, n_pos):
    panel = panel_rows(spark, {"A": prices})
    row = I.with_indicators(panel).where(F.col("t") == t).first()
    assert _approx(row["sharpe_ratio"], shp)
    assert _approx(row["sortino_ratio"], srt)
    assert _approx(row["rsi"], rsi)
    assert _approx(row["volatility"], vol)
    table = FT.feature_table_own_calendar(panel).collect()
    assert len(table) == n_rows
    assert sum(r["target"] for r in table) == n_pos


def test_whole_series_ratio_checks(spark):
    df = spark.createDataFrame([(x,) for x in [0.01, -0.02, 0.03, -0.01]], "r double")
    r = F.col("r")
    row = df.agg(sharpe(r).alias("s"), sharpe(r, 0.05).alias("s_rf"), sortino(r).alias("so"),
                 sortino(r, target_return=0.015).alias("so_t")).first()
    assert math.isclose(row["s"], 2.066685, rel_tol=1e-6)
    assert math.isclose(row["s_rf"], 1.902662, rel_tol=1e-6)
    assert math.isclose(row["so"], 7.937254, rel_tol=1e-6)
    assert math.isclose(row["so_t"], 3.181981, rel_tol=1e-6)
    two = spark.createDataFrame([(0.01,), (-0.5,)], "r double").agg(sortino(F.col("r"))).first()[0]
    assert two == 1e9


def test_ratio_guards(spark):
    empty = spark.createDataFrame([(None,)], "r double")
    one = spark.createDataFrame([(0.01,)], "r double")
    r = F.col("r")
    assert empty.agg(sharpe(r), sortino(r)).first() == (0.0, 0.0)
    assert one.agg(sharpe(r)).first()[0] is None


def test_gap_handling(spark):
    panel = panel_rows(spark, {"A": [100, None, 110]})
    rows = I.with_indicators(panel).orderBy("date").collect()
    assert [r["daily_return"] for r in rows][0] is None
    assert rows[1]["daily_return"] == 0.0
    assert math.isclose(rows[2]["daily_return"], 0.1)
    assert all(r["gain"] == 0.0 and r["loss"] == 0.0 for r in rows)


def test_label_threshold_in_doubles(spark):
    prices = [100.0] + [101.0] * 29 + [102.0]
    labels = L.threshold_label(panel_rows(spark, {"A": prices})).collect()
    assert len(labels) == 1 and labels[0]["target"] == 1


def test_fifty_and_fifty_one_rising_prices(spark):
    assert FT.feature_table_own_calendar(panel_rows(spark, {"A": [100 + t for t in range(50)]})).count() == 0
    assert FT.feature_table_own_calendar(panel_rows(spark, {"A": [100 + t for t in range(51)]})).count() == 1


def test_labels_match_on_ticker_and_date(spark):
    panel = panel_rows(spark, {"R": [100 + t for t in range(60)], "F": [200 - t for t in range(60)]})
    rows = FT.feature_table(panel).collect()
    assert len(rows) == 20
    assert {r["ticker"]: r["target"] for r in rows} == {"R": 1, "F": 0}


def test_ticker_without_volume_is_dropped(spark):
    rising = [100 + t for t in range(60)]
    good = panel_rows(spark, {"A": rising})
    silent = spark.createDataFrame([("B", r["date"], r["adj_close"], None) for r in good.collect()],
                                   good.schema)
    both = good.unionByName(silent)
    assert P.usable_tickers(both).select("ticker").distinct().collect() == [("A",)]
    assert sorted(FT.feature_table_own_calendar(both).collect()) == sorted(FT.feature_table_own_calendar(good).collect())


def test_rsi_bounds_and_flat(spark):
    rng = np.random.default_rng(7)
    prices = list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, 400))))
    out = I.rsi(panel_rows(spark, {"A": prices, "FLAT": [50] * 400})).collect()
    values = [r["rsi"] for r in out if r["ticker"] == "A" and r["rsi"] is not None]
    assert values and all(0 <= v <= 100 for v in values)
    assert all(r["rsi"] is None for r in out if r["ticker"] == "FLAT")


def test_future_price_changes_no_earlier_feature(spark):
    rng = np.random.default_rng(3)
    prices = list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, 120))))
    changed = prices[:100] + [p * 1.5 for p in prices[100:]]
    cols = ["date"] + FT.FEATURE_COLUMNS
    a = FT.combine_features(panel_rows(spark, {"A": prices})).where("date < '2020-04-10'").select(cols).collect()
    b = FT.combine_features(panel_rows(spark, {"A": changed})).where("date < '2020-04-10'").select(cols).collect()
    assert sorted(a) == sorted(b)


def test_one_ticker_never_affects_another_on_a_fixed_calendar(spark):
    rng = np.random.default_rng(5)
    a = list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, 150))))
    b = list(50 * np.exp(np.cumsum(rng.normal(0, 0.03, 150))))
    alone = FT.feature_table(panel_rows(spark, {"A": a})).collect()
    together = FT.feature_table(panel_rows(spark, {"A": a, "B": b})).where("ticker = 'A'").collect()
    assert sorted(alone) == sorted(together)


def test_partition_count_changes_nothing(spark):
    rng = np.random.default_rng(11)
    series = {f"T{i}": list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, 90)))) for i in range(5)}
    panel = panel_rows(spark, series)
    one = sorted(FT.feature_table(panel.coalesce(1)).collect())
    many = sorted(FT.feature_table(panel.repartition(7)).collect())
    assert one == many


def _ewm_recursive(x, window):
    """Brute force: weighted sum and weight total updated row by row."""
    q = 1 - 1 / window
    num = den = 0.0
    out = []
    for v in x:
        num = v + q * num
        den = 1 + q * den
        out.append(num / den)
    return out


def test_ewm_matches_recursion_across_blocks(spark):
    window = 3
    size = block_size(window)
    rng = np.random.default_rng(1)
    x = rng.random(size * 3 + 17).tolist()
    df = spark.createDataFrame([("A", t, v) for t, v in enumerate(x)], "ticker string, t long, x double")
    got = [r["m"] for r in with_ewm_means(df, {"m": "x"}, window).orderBy("t").collect()]
    want = _ewm_recursive(x, window)
    assert got[:window - 1] == [None] * (window - 1)
    assert all(math.isclose(g, w, rel_tol=1e-12) for g, w in zip(got[window - 1:], want[window - 1:]))


def test_risk_summary_of_flat_and_short_tickers(spark):
    panel = panel_rows(spark, {"FLAT": [10] * 30, "ONE": [10, 11]})
    rows = {r["ticker"]: r for r in R.ticker_risk_summary(panel).collect()}
    assert rows["FLAT"]["sharpe_ratio"] == 0.0 and rows["FLAT"]["sortino_ratio"] == 1e9
    assert rows["ONE"]["returns"] == 1 and rows["ONE"]["sharpe_ratio"] is None
    assert rows["ONE"]["volatility"] is None


def test_work_by_ticker_gets_more_tasks_with_more_rows(spark, monkeypatch):
    panel = panel_rows(spark, {f"T{i}": SAW for i in range(60)})
    monkeypatch.setattr(P, "ROWS_PER_TASK", 200)
    dealt = I.daily_returns(P.dealt_by_ticker(panel, panel.count())).select("ticker", F.spark_partition_id().alias("task")).distinct()
    tasks = [r.task for r in dealt.collect()]
    assert len(tasks) == 60 and len(set(tasks)) > 12


@pytest.mark.parametrize("size", [1, 10, 60])
def test_trailing_moments_equal_a_sliding_frame(spark, size):
    """Gaps, a constant stretch and a huge value; a second key shorter than a block."""
    values = [None if t % 7 == 3 else 0.1 if 40 <= t < 75 else 1e9 if t == 90 else math.sin(t) for t in range(150)]
    rows = spark.createDataFrame([(k, t, v) for k, n in (("A", 150), ("B", 5)) for t, v in enumerate(values[:n])],
                                 "ticker string, date int, v double")
    got = with_trailing_moments(rows, {"m": F.col("v")}, size).collect()
    assert len(got) == 155
    for r in got:
        held = [v for v in values[max(0, r.date - size + 1):r.date + 1] if v is not None]
        assert r.m.n == len(held)
        if held:
            assert (r.m.lo, r.m.hi) == (min(held), max(held))
            assert math.isclose(r.m.mean, np.mean(held), rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r.m.variance, np.var(held), rel_tol=1e-9, abs_tol=1e-15)


def test_ratios_need_no_sliding_frame(spark):
    """A frame that slides is read anew for each row, which dominated the time of the feature rows."""
    plan = I.with_indicators(panel_rows(spark, {"A": SAW}))._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -19, currentrow" in plan and "RowFrame, -59, currentrow" not in plan

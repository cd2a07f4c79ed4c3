"""Split sizes and laws, and checks of the forest."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators import split as S


def _rows(spark, labels):
    base = dt.date(2020, 1, 1)
    data = [(f"T{i % 7}", base + dt.timedelta(days=i), int(y)) for i, y in enumerate(labels)]
    return spark.createDataFrame(data, "ticker string, date date, target int")


def test_quotas_and_test_size():
    assert S.test_size(15, 0.2) == 3 and S.test_size(48307, 0.2) == 9662
    assert S.train_quotas({0: 9, 1: 1}, 8) == {0: 7, 1: 1}
    seats = S.train_quotas({0: 35388, 1: 12919}, 48307 - 9662)
    assert sum(seats.values()) == 38645


def test_stratified_split_sizes_and_laws(spark):
    labels = [1] * 130 + [0] * 370
    df = _rows(spark, labels)
    split = S.stratified_split(df)
    counts = {(r["split"], r["target"]): r["count"] for r in split.groupBy("split", "target").count().collect()}
    assert counts[("test", 0)] + counts[("test", 1)] == 100
    assert counts[("train", 1)] == 104 and counts[("train", 0)] == 296
    again = S.stratified_split(df.repartition(3).orderBy(F.rand(1)))
    assert sorted(split.collect()) == sorted(again.collect())
    assert split.count() == 500 and split.select("ticker", "date").distinct().count() == 500


def test_fallback_to_random_split(spark):
    split = S.stratified_split(_rows(spark, [0] * 9 + [1]))
    sides = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sides == {"train": 8, "test": 2}


def test_empty_split_raises(spark):
    with pytest.raises(ValueError):
        S.stratified_split(_rows(spark, []).limit(0))


def _separable(spark, n=400):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 7))
    y = (x[:, 2] > 0).astype(int)
    base = dt.date(2020, 1, 1)
    rows = [(base + dt.timedelta(days=i), *map(float, x[i, :6]), int(abs(x[i, 6]) * 1000), f"T{i % 5}", int(y[i]))
            for i in range(n)]
    return spark.createDataFrame(rows, "date date, sharpe_ratio double, sortino_ratio double, rsi double, "
                                       "volatility double, lag_returns_1d double, lag_returns_5d double, "
                                       "volume bigint, ticker string, target int")

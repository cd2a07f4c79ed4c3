"""Laws tying the input layouts together: wide vs long, single series vs one-ticker panel, union of series."""

import numpy as np
from pyspark.sql import functions as F

from helpers import panel_rows
from tidemark.operators import features as FT
from tidemark.sources import wide


def _random_prices(seed, n):
    rng = np.random.default_rng(seed)
    return list(np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.02, n))), 2))


def test_feature_matrix_takes_extra_numeric_columns_but_never_the_date(spark):
    features = FT.feature_table_own_calendar(panel_rows(spark, {"A": [100 + t for t in range(60)]}))
    plain = FT.feature_matrix(features).first()
    assert len(plain["features"]) == 7 and plain["label"] == 1.0
    extra = FT.feature_matrix(features.withColumn("spread", F.lit(2.5)).withColumn("note", F.lit("x"))).first()
    assert len(extra["features"]) == 8 and extra["features"][-1] == 2.5


def test_wide_sheet_equals_long_layout(spark):
    a, b = _random_prices(1, 90), _random_prices(2, 90)
    b[10] = None
    long = panel_rows(spark, {"AA": a, "BB": b})
    sheet = (long.groupBy("date").pivot("ticker", ["AA", "BB"])
             .agg(F.first("adj_close").alias("adj_close"), F.first("volume").alias("volume")))
    renamed = sheet.select("date", *[F.col(f"{t}_{f}").alias(f"{f}__{t}") for t in ("AA", "BB")
                                     for f in ("adj_close", "volume")])
    from_sheet = FT.labelled_features(wide.wide_to_long(renamed, fields=("adj_close", "volume")))
    assert sorted(from_sheet.collect()) == sorted(FT.feature_table(long).collect())


def test_single_series_equals_one_ticker_panel(spark):
    prices = _random_prices(3, 80)
    panel = panel_rows(spark, {"SINGLE_TICKER": prices})
    flat = panel.select("date", F.col("adj_close").alias("Adj Close"), F.col("volume").alias("Volume"))
    got = FT.labelled_features(wide.single_series_input(flat))
    assert sorted(got.collect()) == sorted(FT.feature_table(panel).collect())

"""Trend indicators of priced rows: MACD and Bollinger Bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ewm import with_ewm_means
from tidemark.operators.indicators import ticker_window, with_row_number

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
BAND_ROWS, BAND_DEVIATIONS = 20, 2
#: Differences below this share of the price are rounding noise and count as 0.
NOISE = 1e-9


def _centre(span: int) -> float:
    """The mean's window with the same decay as a span: 1 - 1 / window = 1 - 2 / (span + 1)."""
    return (span + 1) / 2


def trend_indicators(panel: DataFrame) -> DataFrame:
    """MACD, its signal line and histogram, and the Bollinger Bands of every priced row.

    Rows before an indicator's warm-up hold NULL. All windows share the ticker partitioning.
    """
    rows = with_row_number(panel.where(F.col("adj_close").isNotNull()).select("ticker", "date", "adj_close"))
    means = with_ewm_means(with_ewm_means(rows, {"fast": "adj_close"}, _centre(FAST_SPAN)), {"slow": "adj_close"},
                           _centre(SLOW_SPAN))

    def quiet(value):
        return F.when(F.abs(value) < NOISE * F.col("adj_close"), 0.0).otherwise(value)

    # The signal line's history starts with the first MACD; rows before it add nothing.
    late = F.col("t") - (SLOW_SPAN - 1)
    started = means.select("ticker", "date", "adj_close", late.alias("t"),
                           F.when(late >= 0, quiet(F.col("fast") - F.col("slow"))).alias("macd"))
    started = started.select("*", F.coalesce("macd", F.lit(0.0)).alias("added"))
    lines = with_ewm_means(started, {"mean": "added"}, _centre(SIGNAL_SPAN))
    lines = lines.select("*", F.when(F.col("t") >= SIGNAL_SPAN - 1, quiet(F.col("mean"))).alias("macd_signal"))
    last_rows = ticker_window().rowsBetween(1 - BAND_ROWS, 0)
    full = F.count("adj_close").over(last_rows) == BAND_ROWS
    banded = lines.select("*", F.when(full, F.avg("adj_close").over(last_rows)).alias("bollinger_middle"),
                          (BAND_DEVIATIONS * F.stddev_pop("adj_close").over(last_rows)).alias("width"))
    return banded.select(
        "ticker", "date", "macd", "macd_signal", quiet(F.col("macd") - F.col("macd_signal")).alias("macd_histogram"),
        "bollinger_middle", (F.col("bollinger_middle") + F.col("width")).alias("bollinger_upper"),
        (F.col("bollinger_middle") - F.col("width")).alias("bollinger_lower"))

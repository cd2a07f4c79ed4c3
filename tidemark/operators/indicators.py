"""Per-ticker indicators over the long panel, as window functions.

Every indicator is computed over ``Window.partitionBy("ticker").orderBy("date")``,
so one hash exchange on ``ticker`` serves all of them, and row frames count
rows (not calendar days), as the original feature code did. A ticker's panel
holds at most one row per market date, so each window partition is bounded by
the calendar, however many tickers or download rows there are.

Missing prices are handled three ways, on purpose:

* returns forward-fill the last known price (a gap row has return 0 and the
  next priced row carries the whole move);
* gains and losses use unfilled prices (a gap and the row after it lose the move);
* forward returns skip gaps (see ``tidemark.operators.labels``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ewm import with_ewm_means
from tidemark.functions.ratios import annualised_volatility, sharpe, sharpe_of, sortino, sortino_of
from tidemark.functions.trailing import with_trailing_moments


@dataclass(frozen=True)
class IndicatorParams:
    """Window lengths of the feature set; the defaults are the workload's."""

    ratio_window: int = 60
    ratio_min_returns: int = 20
    rsi_window: int = 14
    volatility_window: int = 20
    short_lag: int = 1
    long_lag: int = 5


DEFAULT_PARAMS = IndicatorParams()


def ticker_window(order: str = "date"):
    return Window.partitionBy("ticker").orderBy(order)


def with_row_number(rows: DataFrame) -> DataFrame:
    """Add ``t``, the zero-based row number of each row within its ticker, by date."""
    return rows.select("*", (F.row_number().over(ticker_window()) - 1).alias("t"))


def with_daily_returns(rows: DataFrame) -> DataFrame:
    """Add ``daily_return``: simple return of the forward-filled adjusted close.

    ``f`` is the latest non-NULL price at or before the row; the return is
    ``f(t) / f(t-1) - 1``, NULL at a ticker's first row or before its first price.
    """
    w = ticker_window()
    f_now = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    f_prev = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    staged = rows.select("*", f_now.alias("_f_now"), f_prev.alias("_f_prev"))
    return staged.select("*", (F.try_divide("_f_now", "_f_prev") - 1).alias("daily_return")) \
        .drop("_f_now", "_f_prev")


def with_gain_loss(rows: DataFrame) -> DataFrame:
    """Add ``gain`` and ``loss``: the non-negative parts of the unfilled price change.

    Where the change is undefined (first row, or either price missing) both are 0.
    """
    d = F.col("adj_close") - F.lag("adj_close").over(ticker_window())
    staged = rows.select("*", d.alias("_delta"))
    delta = F.col("_delta")
    return staged.select(
        "*",
        F.when(delta > 0, delta).otherwise(F.lit(0.0)).alias("gain"),
        F.when(delta < 0, -delta).otherwise(F.lit(0.0)).alias("loss"),
    ).drop("_delta")


def rsi_from_means(avg_gain="avg_gain", avg_loss="avg_loss"):
    """RSI from the average gain G and loss L.

    ``100 - 100 / (1 + G / L)``; only L = 0 gives 100, only G = 0 gives 0 and
    both zero give NULL (a flat price has no strength either way).
    """
    g, lo = F.col(avg_gain), F.col(avg_loss)
    return (F.when(g.isNull() | lo.isNull(), F.lit(None).cast("double"))
            .when((g == 0) & (lo == 0), F.lit(None).cast("double"))
            .when(lo == 0, F.lit(100.0))
            .when(g == 0, F.lit(0.0))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)))


def with_indicators(rows: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """All per-row indicators on rows of (ticker, date, adj_close, volume, ...).

    Adds t, daily_return, gain, loss, avg_gain, avg_loss, rsi, sharpe_ratio,
    sortino_ratio, volatility, lag_returns_1d and lag_returns_5d.
    """
    staged = with_window_indicators(with_gain_loss(with_daily_returns(with_row_number(rows))), params)
    means = with_ewm_means(staged, {"avg_gain": "gain", "avg_loss": "loss"}, params.rsi_window)
    return means.select("*", rsi_from_means().alias("rsi"))


def with_window_indicators(staged: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """The indicators that look back a bounded number of rows, from daily returns: all but RSI."""
    p = params
    w = ticker_window()
    vol_frame = w.rowsBetween(-(p.volatility_window - 1), 0)
    r = F.col("daily_return")
    full_vol = F.count(r).over(vol_frame) == p.volatility_window
    looked_back = staged.select(
        "*",
        F.when(full_vol, annualised_volatility(r, window=vol_frame)).alias("volatility"),
        F.lag(r, p.short_lag).over(w).alias("lag_returns_1d"),
        F.lag(r, p.long_lag).over(w).alias("lag_returns_5d"),
    )
    rated = with_trailing_moments(looked_back, {"_returns": r, "_losses": F.when(r < 0, r)}, p.ratio_window)
    every, losses = F.col("_returns"), F.col("_losses")
    enough = r.isNotNull() & (every["n"] >= p.ratio_min_returns)
    sharpe_ratio = sharpe_of(every["n"], every["mean"], F.sqrt(every["variance"]), every["lo"], every["hi"])
    sortino_ratio = sortino_of(every["n"], every["mean"], losses["n"], F.sqrt(losses["variance"]), losses["lo"], losses["hi"])
    return rated.select("*", F.when(enough, sharpe_ratio).alias("sharpe_ratio"),
                        F.when(enough, sortino_ratio).alias("sortino_ratio")).drop("_returns", "_losses")


def daily_returns(panel: DataFrame) -> DataFrame:
    return with_daily_returns(panel).select("ticker", "date", "adj_close", "daily_return")


def gain_loss(panel: DataFrame) -> DataFrame:
    return with_gain_loss(panel).select("ticker", "date", "gain", "loss")


def ewm_mean(panel: DataFrame, window: int = 14) -> DataFrame:
    """Exponentially weighted average gain and loss over each ticker's whole history."""
    staged = with_gain_loss(with_row_number(panel))
    staged = with_ewm_means(staged, {"avg_gain": "gain", "avg_loss": "loss"}, window)
    return staged.select("ticker", "date", "avg_gain", "avg_loss")


def rsi(panel: DataFrame, window: int = 14) -> DataFrame:
    staged = with_gain_loss(with_row_number(panel))
    staged = with_ewm_means(staged, {"avg_gain": "gain", "avg_loss": "loss"}, window)
    return staged.select("ticker", "date", rsi_from_means().alias("rsi"))


def rolling_sharpe(panel: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    staged = with_daily_returns(panel)
    frame = ticker_window().rowsBetween(-(params.ratio_window - 1), 0)
    r = F.col("daily_return")
    enough = F.count(r).over(frame) >= params.ratio_min_returns
    return staged.select("ticker", "date",
                         F.when(r.isNotNull() & enough, sharpe(r, window=frame)).alias("sharpe_ratio"))


def rolling_sortino(panel: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    staged = with_daily_returns(panel)
    frame = ticker_window().rowsBetween(-(params.ratio_window - 1), 0)
    r = F.col("daily_return")
    enough = F.count(r).over(frame) >= params.ratio_min_returns
    return staged.select("ticker", "date",
                         F.when(r.isNotNull() & enough, sortino(r, window=frame)).alias("sortino_ratio"))


def rolling_volatility(panel: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    staged = with_daily_returns(panel)
    frame = ticker_window().rowsBetween(-(params.volatility_window - 1), 0)
    r = F.col("daily_return")
    full = F.count(r).over(frame) == params.volatility_window
    return staged.select("ticker", "date",
                         F.when(full, annualised_volatility(r, window=frame)).alias("volatility"))


def lagged_returns(panel: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    staged = with_daily_returns(panel)
    w = ticker_window()
    r = F.col("daily_return")
    return staged.select("ticker", "date",
                         F.lag(r, params.short_lag).over(w).alias("lag_returns_1d"),
                         F.lag(r, params.long_lag).over(w).alias("lag_returns_5d"))

"""Whole-series and per-period risk ratios of each ticker's daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ratios import annualised_volatility, sharpe, sortino
from tidemark.operators.indicators import with_daily_returns


def sharpe_ratio(panel: DataFrame, risk_free_rate: float = 0.0) -> DataFrame:
    """Annualised Sharpe ratio of each panel ticker's whole return series."""
    r = F.col("daily_return")
    return with_daily_returns(panel).groupBy("ticker").agg(sharpe(r, risk_free_rate).alias("sharpe_ratio"))


def sortino_ratio(panel: DataFrame, risk_free_rate: float = 0.0, target_return: float = 0.0) -> DataFrame:
    """Annualised Sortino ratio of each panel ticker's whole return series."""
    r = F.col("daily_return")
    return with_daily_returns(panel).groupBy("ticker").agg(
        sortino(r, risk_free_rate, target_return).alias("sortino_ratio"))


def ticker_risk_summary(panel: DataFrame) -> DataFrame:
    """One risk profile per ticker: bars, span, return count, Sharpe, Sortino, volatility."""
    r = F.col("daily_return")
    return with_daily_returns(panel).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count("adj_close").alias("priced_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(r).alias("returns"),
        sharpe(r).alias("sharpe_ratio"),
        sortino(r).alias("sortino_ratio"),
        annualised_volatility(r).alias("volatility"),
    )


def yearly_risk_ratios(panel: DataFrame) -> DataFrame:
    """Sharpe and Sortino ratios per ticker and calendar year, returns taken over the whole history."""
    r = F.col("daily_return")
    return (with_daily_returns(panel)
            .groupBy("ticker", F.year("date").alias("year"))
            .agg(F.count(r).alias("returns"), sharpe(r).alias("sharpe_ratio"), sortino(r).alias("sortino_ratio")))


def return_quantiles_approx(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns.

    ``percentile_approx`` merges per-partition sketches, so no ticker's returns
    are gathered in one place; its rank error is at most ``n / accuracy``.
    """
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.05, 0.5, 0.95], accuracy)
    out = (with_daily_returns(panel).where(r.isNotNull())
           .groupBy("ticker").agg(F.count(r).alias("returns"), q.alias("_q")))
    return out.select("ticker", "returns", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q95"))

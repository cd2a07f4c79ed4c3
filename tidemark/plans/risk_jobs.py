"""Jobs reporting whole-series and yearly risk ratios per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import risk as R
from tidemark.plans.panel_jobs import load_panel
from tidemark.plans.sql_parts import INDICATOR_CTES, PANEL_CTE, rows_from, with_ctes

_IND = (PANEL_CTE, rows_from("panel"), INDICATOR_CTES)


def _sharpe_sql(x: str = "daily_return") -> str:
    return (f"CASE WHEN count({x}) = 0 THEN CAST(0 AS DOUBLE) WHEN count({x}) = 1 THEN NULL "
            f"WHEN min({x}) = max({x}) THEN CAST(0 AS DOUBLE) "
            f"ELSE avg({x}) / stddev_pop({x}) * sqrt(252) END")


def _sortino_sql(x: str = "daily_return") -> str:
    loss = f"CASE WHEN {x} < 0 THEN {x} END"
    return (f"CASE WHEN count({x}) = 0 THEN CAST(0 AS DOUBLE) "
            f"WHEN count({loss}) = 0 OR min({loss}) = max({loss}) THEN CAST(1e9 AS DOUBLE) "
            f"ELSE avg({x}) / stddev_pop({loss}) * sqrt(252) END")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of each ticker's whole daily return series (risk-free rate 0)."""
    return R.sharpe_ratio(load_panel(spark, data_dir))


SHARPE_RATIO_SQL = with_ctes(*_IND, body=f"SELECT ticker, {_sharpe_sql()} AS sharpe_ratio FROM indicators GROUP BY ticker")


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sortino ratio of each ticker's whole daily return series (target 0)."""
    return R.sortino_ratio(load_panel(spark, data_dir))


SORTINO_RATIO_SQL = with_ctes(*_IND, body=f"SELECT ticker, {_sortino_sql()} AS sortino_ratio FROM indicators GROUP BY ticker")


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk profile per ticker over its whole history."""
    return R.ticker_risk_summary(load_panel(spark, data_dir))


TICKER_RISK_SUMMARY_SQL = with_ctes(*_IND, body=f"""
SELECT ticker, count(*) AS bars, count(adj_close) AS priced_bars, min(date) AS first_date, max(date) AS last_date,
       count(daily_return) AS returns, {_sharpe_sql()} AS sharpe_ratio, {_sortino_sql()} AS sortino_ratio,
       stddev_samp(daily_return) * sqrt(252) AS volatility
FROM indicators GROUP BY ticker""")


def yearly_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe and Sortino ratio per ticker and calendar year."""
    return R.yearly_risk_ratios(load_panel(spark, data_dir))


YEARLY_RISK_RATIOS_SQL = with_ctes(*_IND, body=f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(daily_return) AS returns,
       {_sharpe_sql()} AS sharpe_ratio, {_sortino_sql()} AS sortino_ratio
FROM indicators GROUP BY ticker, year(date)""")


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns."""
    return R.return_quantiles_approx(load_panel(spark, data_dir))

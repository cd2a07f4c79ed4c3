"""Jobs that derive indicators, labels and the labelled feature table from the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import features as FT
from tidemark.operators import indicators as I
from tidemark.operators import labels as L
from tidemark.operators import trend as TD
from tidemark.plans.panel_jobs import load_panel, load_panel_by_ticker
from tidemark.plans.sql_parts import (
    CALENDAR_CTE, FEATURE_CTE, INDICATOR_CTES, LABEL_CTE, PANEL_CTE, rows_from, with_ctes)

_OWN = (PANEL_CTE, rows_from("panel"), INDICATOR_CTES, LABEL_CTE, FEATURE_CTE)
_ALIGNED = (PANEL_CTE, CALENDAR_CTE, rows_from("aligned"), INDICATOR_CTES, LABEL_CTE, FEATURE_CTE)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple daily return per ticker on forward-filled adjusted closes."""
    return I.daily_returns(load_panel(spark, data_dir))


DAILY_RETURNS_SQL = with_ctes(*_OWN, body="SELECT ticker, date, adj_close, daily_return FROM indicators")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative gain and loss of each day's unfilled price change."""
    return I.gain_loss(load_panel(spark, data_dir))


GAIN_LOSS_SQL = with_ctes(*_OWN, body="SELECT ticker, date, gain, loss FROM indicators")


def ewm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted average gain and loss (window 14) over each ticker's history."""
    return I.ewm_mean(load_panel(spark, data_dir))


EWM_MEAN_SQL = with_ctes(*_OWN, body="SELECT ticker, date, avg_gain, avg_loss FROM indicators")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative Strength Index, window 14."""
    return I.rsi(load_panel(spark, data_dir))


RSI_SQL = with_ctes(*_OWN, body="SELECT ticker, date, rsi FROM indicators")


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe ratio over the last 60 daily returns, given at least 20."""
    return I.rolling_sharpe(load_panel(spark, data_dir))


ROLLING_SHARPE_SQL = with_ctes(*_OWN, body="SELECT ticker, date, sharpe_ratio FROM indicators")


def rolling_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sortino ratio over the last 60 daily returns, given at least 20."""
    return I.rolling_sortino(load_panel(spark, data_dir))


ROLLING_SORTINO_SQL = with_ctes(*_OWN, body="SELECT ticker, date, sortino_ratio FROM indicators")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised sample deviation of the last 20 daily returns."""
    return I.rolling_volatility(load_panel(spark, data_dir))


ROLLING_VOLATILITY_SQL = with_ctes(*_OWN, body="SELECT ticker, date, volatility FROM indicators")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-day return one and five rows earlier."""
    return I.lagged_returns(load_panel(spark, data_dir))


LAGGED_RETURNS_SQL = with_ctes(*_OWN, body="SELECT ticker, date, lag_returns_1d, lag_returns_5d FROM indicators")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return from each priced row to the ticker's 30th next priced row."""
    return L.forward_return(load_panel(spark, data_dir))


FORWARD_RETURN_SQL = with_ctes(PANEL_CTE, body="""
SELECT ticker, date, adj_close,
       lead(adj_close, 30) OVER (PARTITION BY ticker ORDER BY date) / adj_close - 1 AS forward_return
FROM panel WHERE adj_close IS NOT NULL""")


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 1 when the 30-bar forward return exceeds 2%; rows without a horizon dropped."""
    return L.threshold_label(load_panel(spark, data_dir))


THRESHOLD_LABEL_SQL = with_ctes(*_OWN, body="SELECT ticker, date, forward_return, target FROM labels")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its own (ticker, date) label, NULL where none exists."""
    panel = load_panel(spark, data_dir)
    return L.attach_labels(panel, L.threshold_label(panel))


ATTACH_LABELS_SQL = with_ctes(*_OWN, body="""
SELECT p.ticker, p.date, p.adj_close, l.target
FROM panel p LEFT JOIN labels l ON l.ticker = p.ticker AND l.date = p.date""")


def combine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features of every panel row side by side."""
    return FT.combine_features(load_panel_by_ticker(spark, data_dir))


_COMBINED = ("SELECT ticker, date, sharpe_ratio, sortino_ratio, rsi, volatility, lag_returns_1d, "
             "lag_returns_5d, volume FROM indicators")
COMBINE_FEATURES_SQL = with_ctes(*_OWN, body=_COMBINED)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined feature rows with no missing feature."""
    return FT.drop_incomplete_rows(FT.combine_features(load_panel_by_ticker(spark, data_dir)))


DROP_INCOMPLETE_ROWS_SQL = with_ctes(*_OWN, body=_COMBINED + """
WHERE sharpe_ratio IS NOT NULL AND sortino_ratio IS NOT NULL AND rsi IS NOT NULL AND volatility IS NOT NULL
  AND lag_returns_1d IS NOT NULL AND lag_returns_5d IS NOT NULL AND volume IS NOT NULL""")


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_table(load_panel_by_ticker(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows on the shared market calendar."""
    return load_feature_table(spark, data_dir)


FEATURE_TABLE_SQL = with_ctes(*_ALIGNED, body="SELECT * FROM features")


def feature_table_own_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with each ticker on its own calendar."""
    return FT.feature_table_own_calendar(load_panel_by_ticker(spark, data_dir))


FEATURE_TABLE_OWN_CALENDAR_SQL = with_ctes(*_OWN, body="SELECT * FROM features")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, features, tickers, classes and positives of the labelled feature table."""
    return FT.dataset_summary(load_feature_table(spark, data_dir))


DATASET_SUMMARY_SQL = with_ctes(*_ALIGNED, body="""
SELECT count(*) AS rows, CAST(7 AS INTEGER) AS feature_columns, count(DISTINCT ticker) AS tickers,
       count(DISTINCT target) AS classes, count(*) FILTER (WHERE target = 1) AS positives
FROM features""")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five labelled feature rows by ticker, then date."""
    return FT.preview_rows(load_feature_table(spark, data_dir))


PREVIEW_ROWS_SQL = with_ctes(*_ALIGNED, body="""
SELECT ticker, date, sharpe_ratio, sortino_ratio, rsi, volatility, lag_returns_1d, lag_returns_5d, volume, target
FROM features ORDER BY ticker, date LIMIT 5""")


def label_balance_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per ticker and the share labelled 1."""
    return FT.label_balance_by_ticker(load_feature_table(spark, data_dir))


LABEL_BALANCE_BY_TICKER_SQL = with_ctes(*_ALIGNED, body="""
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       count(*) FILTER (WHERE target = 1) / count(*) AS share
FROM features GROUP BY ticker""")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as one array of doubles beside the label, for training and scoring."""
    return FT.feature_matrix(load_feature_table(spark, data_dir))


FEATURE_MATRIX_SQL = with_ctes(*_ALIGNED, body="""
SELECT ticker, date,
       [sharpe_ratio, sortino_ratio, rsi, volatility, lag_returns_1d, lag_returns_5d,
        CAST(volume AS DOUBLE)] AS features,
       CAST(target AS DOUBLE) AS label
FROM features""")


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD and Bollinger Bands of every priced row."""
    return TD.trend_indicators(load_panel_by_ticker(spark, data_dir))


def _span_mean(column: str, span: int, t: str = "t") -> str:
    q = f"CAST({1 - 2 / (span + 1)!r} AS DOUBLE)"
    return (f"pow({q}, {t}) * sum({column} * pow({q}, -{t})) OVER (PARTITION BY ticker ORDER BY date)"
            f" * (1 - {q}) / (1 - pow({q}, {t} + 1))")


TREND_INDICATORS_SQL = with_ctes(PANEL_CTE, f"""
priced AS (
    SELECT ticker, date, adj_close AS p, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS t
    FROM panel WHERE adj_close IS NOT NULL
),
bands AS (
    SELECT *, {_span_mean("p", 12)} - {_span_mean("p", 26)} AS m, avg(p) OVER w AS middle, stddev_pop(p) OVER w AS sd
    FROM priced WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
lines AS (SELECT ticker, date, {_span_mean("m", 9, "(t - 25)")} AS s FROM bands WHERE t >= 25),
drawn AS (
    SELECT b.*, CASE WHEN t >= 25 THEN m END AS macd, CASE WHEN t >= 33 THEN s END AS signal
    FROM bands b LEFT JOIN lines l ON l.ticker = b.ticker AND l.date = b.date
)""", body="""
SELECT ticker, date, CASE WHEN abs(macd) < 1e-9 * p THEN 0 ELSE macd END AS macd,
       CASE WHEN abs(signal) < 1e-9 * p THEN 0 ELSE signal END AS macd_signal,
       CASE WHEN abs(macd - signal) < 1e-9 * p THEN 0 ELSE macd - signal END AS macd_histogram,
       CASE WHEN t >= 19 THEN middle END AS bollinger_middle, CASE WHEN t >= 19 THEN middle + 2 * sd END AS bollinger_upper,
       CASE WHEN t >= 19 THEN middle - 2 * sd END AS bollinger_lower
FROM drawn""")

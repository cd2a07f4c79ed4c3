"""Jobs backtesting the stored model scores against the 30-bar label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import backtest as B
from tidemark.operators import labels as L
from tidemark.operators import metrics as M
from tidemark.plans.panel_jobs import load_panel
from tidemark.plans.sql_parts import LABEL_CTE, PANEL_CTE, SCORE_CTES, rows_from, with_ctes
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources import tables

_SCORES = (PANEL_CTE, rows_from("panel"), LABEL_CTE, SCORE_CTES)


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored scores joined to the label of their (ticker, date)."""
    labels = L.threshold_label(load_panel(spark, data_dir))
    latest = B.latest_signal_scores(tables.signal_scores(spark, data_dir))
    return B.scored_rows(latest, labels)


def load_backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.backtest_rows(load_scored(spark, data_dir))


def latest_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current score per model, ticker and day."""
    return B.latest_signal_scores(tables.signal_scores(spark, data_dir))


LATEST_SIGNAL_SCORES_SQL = with_ctes(*_SCORES, body="SELECT model_id, ticker, date, probability, prediction, scored_at FROM latest")


def threshold_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 buy signal at probability 0.5 or more, beside the actual outcome."""
    return load_backtest_rows(spark, data_dir).select(
        "model_id", "date", "ticker", "predicted_opportunity", "actual_outcome", "probability_of_opportunity")


THRESHOLD_SIGNAL_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, date, ticker, predicted_opportunity, actual_outcome, probability_of_opportunity FROM bt""")


def strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed 2% on each true positive signal, nothing otherwise."""
    return load_backtest_rows(spark, data_dir).select(
        "model_id", "date", "ticker", "predicted_opportunity", "actual_outcome", "daily_strategy_return")


STRATEGY_RETURN_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, date, ticker, predicted_opportunity, actual_outcome, daily_strategy_return FROM bt""")


def daily_portfolio_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed strategy returns of all tickers per model and date."""
    return B.daily_portfolio_return(load_backtest_rows(spark, data_dir))


DAILY_PORTFOLIO_RETURN_SQL = with_ctes(*_SCORES, body="SELECT model_id, date, portfolio_return, hits, rows FROM daily")


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's compounded daily portfolio returns, with log growth."""
    return B.cumulative_return(load_backtest_rows(spark, data_dir))


CUMULATIVE_RETURN_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, date, portfolio_return, log_growth, cumulative_strategy_return FROM curve""")


def attach_cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every backtest row with its date's portfolio-wide cumulative return."""
    rows = load_backtest_rows(spark, data_dir)
    out = B.attach_cumulative_return(rows, B.cumulative_return(rows))
    return out.select("model_id", "date", "ticker", "daily_strategy_return", "log_growth",
                      "cumulative_strategy_return")


ATTACH_CUMULATIVE_RETURN_SQL = with_ctes(*_SCORES, body="""
SELECT b.model_id, b.date, b.ticker, b.daily_strategy_return, c.log_growth, c.cumulative_strategy_return
FROM bt b JOIN curve c ON c.model_id = b.model_id AND c.date = b.date""")


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's cumulative return and log growth on its last backtest date."""
    return B.total_return(B.cumulative_return(load_backtest_rows(spark, data_dir)))


TOTAL_RETURN_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, date AS last_date, log_growth, cumulative_strategy_return
FROM curve WHERE (model_id, date) IN (SELECT model_id, max(date) FROM curve GROUP BY model_id)""")


def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's backtest rows in (date, ticker) order with their position."""
    return B.chronological_sort(load_backtest_rows(spark, data_dir))


CHRONOLOGICAL_SORT_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, date, ticker, row_number() OVER (PARTITION BY model_id ORDER BY date, ticker) AS position
FROM bt ORDER BY model_id, position""")


def signal_backtest(spark: SparkSession, data_dir: str, model_ids=None) -> DataFrame:
    """Signals, outcomes, payoffs and the compounded curve of the stored scores (all models by default)."""
    B.require_dates(tables.signal_scores(spark, data_dir))
    rows = load_backtest_rows(spark, data_dir)
    if model_ids is not None:
        rows = rows.where(F.col("model_id").isin(list(model_ids)))
    return B.signal_backtest(rows)


SIGNAL_BACKTEST_SQL = with_ctes(*_SCORES, body="""
SELECT b.model_id, b.date, b.ticker, b.predicted_opportunity, b.actual_outcome, b.probability_of_opportunity,
       b.daily_strategy_return, c.cumulative_strategy_return, c.log_growth
FROM bt b JOIN curve c ON c.model_id = b.model_id AND c.date = b.date""")


def per_ticker_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and ticker: signals fired, signals that paid, and the payoff."""
    return B.per_ticker_hit_rate(load_backtest_rows(spark, data_dir))


PER_TICKER_HIT_RATE_SQL = with_ctes(*_SCORES, body="""
SELECT model_id, ticker, count(*) AS rows, count(*) FILTER (WHERE predicted_opportunity = 1) AS signals,
       count(*) FILTER (WHERE predicted_opportunity = 1 AND actual_outcome = 1) AS hits,
       CASE WHEN count(*) FILTER (WHERE predicted_opportunity = 1) > 0
            THEN count(*) FILTER (WHERE predicted_opportunity = 1 AND actual_outcome = 1)
                 / count(*) FILTER (WHERE predicted_opportunity = 1) END AS hit_rate,
       sum(daily_strategy_return) AS payoff
FROM bt GROUP BY model_id, ticker""")


def signal_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy, precision, recall and F1 of the 0.5-threshold signals, ROC area of the
    probabilities, and the total return of the backtest."""
    ensure_checkpoint_dir(spark)
    rows = load_backtest_rows(spark, data_dir).checkpoint()
    judged = rows.select("model_id", F.col("actual_outcome").alias("actual"),
                         F.col("predicted_opportunity").alias("predicted"),
                         F.col("probability_of_opportunity").alias("score"))
    counts = M.confusion_counts(judged)
    acc = M.accuracy(counts).select("model_id", "rows", "accuracy")
    prf = M.precision_recall_f1(counts).select("model_id", "precision", "recall", "f1")
    auc = M.roc_auc(judged).select("model_id", "roc_auc")
    total = B.total_return(B.cumulative_return(rows))
    return acc.join(prf, "model_id").join(auc, "model_id").join(total, "model_id")


SIGNAL_BACKTEST_METRICS_SQL = with_ctes(*_SCORES, body="""
, sc AS (
    SELECT model_id, count(*) AS rows,
           count(*) FILTER (WHERE actual_outcome = 0 AND predicted_opportunity = 0) AS tn,
           count(*) FILTER (WHERE actual_outcome = 0 AND predicted_opportunity = 1) AS fp,
           count(*) FILTER (WHERE actual_outcome = 1 AND predicted_opportunity = 0) AS fn,
           count(*) FILTER (WHERE actual_outcome = 1 AND predicted_opportunity = 1) AS tp
    FROM bt GROUP BY model_id
),
last_curve AS (
    SELECT model_id, date AS last_date, log_growth, cumulative_strategy_return FROM curve
    WHERE (model_id, date) IN (SELECT model_id, max(date) FROM curve GROUP BY model_id)
)
SELECT sc.model_id, sc.rows, CASE WHEN sc.rows = 0 THEN 0.0 ELSE (sc.tn + sc.tp) / sc.rows END AS accuracy,
       CASE WHEN sc.tp + sc.fp = 0 THEN 0.0 ELSE sc.tp / (sc.tp + sc.fp) END AS precision,
       CASE WHEN sc.tp + sc.fn = 0 THEN 0.0 ELSE sc.tp / (sc.tp + sc.fn) END AS recall,
       CASE WHEN 2 * sc.tp + sc.fp + sc.fn = 0 THEN 0.0 ELSE 2 * sc.tp / (2 * sc.tp + sc.fp + sc.fn) END AS f1,
       a.roc_auc, l.last_date, l.log_growth, l.cumulative_strategy_return
FROM sc JOIN auc a ON a.model_id = sc.model_id JOIN last_curve l ON l.model_id = sc.model_id""")


def signal_dry_spell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the longest run of backtest dates on which no signal paid."""
    return B.dry_spells(daily_portfolio_return(spark, data_dir))


SIGNAL_DRY_SPELL_REPORT_SQL = with_ctes(*_SCORES, body="""
, numbered AS (
    SELECT model_id, date, hits, row_number() OVER (PARTITION BY model_id ORDER BY date)
           - row_number() OVER (PARTITION BY model_id, hits = 0 ORDER BY date) AS island
    FROM daily
),
spells AS (
    SELECT model_id, count(*) AS length, min(date) AS first, max(date) AS last,
           row_number() OVER (PARTITION BY model_id ORDER BY count(*) DESC, min(date)) AS place
    FROM numbered WHERE hits = 0 GROUP BY model_id, island
)
SELECT d.model_id, d.dates, d.dry_dates, coalesce(s.length, 0) AS longest_spell, s.first AS spell_start,
       s.last AS spell_end
FROM (SELECT model_id, count(*) AS dates, count(*) FILTER (WHERE hits = 0) AS dry_dates FROM daily GROUP BY model_id) d
LEFT JOIN spells s ON s.model_id = d.model_id AND s.place = 1""")


def current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched companies that each model currently signals, best first."""
    return B.current_opportunities(tables.signal_scores(spark, data_dir), tables.watchlist(spark, data_dir))


CURRENT_OPPORTUNITIES_SQL = with_ctes(*_SCORES, body="""
, current AS (
    SELECT model_id, ticker, date, coalesce(probability, CAST(prediction AS DOUBLE)) AS p FROM latest
    WHERE (model_id, date) IN (SELECT model_id, max(date) FROM latest GROUP BY model_id)
),
entries AS (
    SELECT Ticker AS ticker, company, sector,
           row_number() OVER (PARTITION BY Ticker ORDER BY added_on DESC NULLS LAST, company NULLS LAST,
                              sector NULLS LAST) AS place
    FROM watchlist
)
SELECT c.model_id, rank() OVER (PARTITION BY c.model_id ORDER BY c.p DESC) AS rank, c.ticker, c.date,
       c.p AS probability_of_opportunity, e.company, e.sector
FROM current c JOIN entries e ON e.ticker = c.ticker AND e.place = 1 WHERE c.p >= 0.5""")

"""Backtest of stored model scores: signals, payoffs and the compounded return curve.

The payoff rule is the workload's, and it is *not* a profit measure: a true
positive signal earns a fixed 2%, a wrong or absent signal earns nothing (so
the curve can never fall), the 30-bar outcome is credited on the signal date,
and the payoffs of all tickers on a date are summed, not averaged. The curve
is returned as log growth beside the raw cumulative return, because summed
daily payoffs compound past the double range on large universes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import row_positions

SIGNAL_THRESHOLD = 0.5
PAYOFF = 0.02
#: Largest log growth whose exponential is still a finite double.
MAX_LOG_GROWTH = math.log(1.7976931348623157e308)


@dataclass(frozen=True)
class BacktestParams:
    signal_threshold: float = SIGNAL_THRESHOLD
    payoff: float = PAYOFF


DEFAULT_BACKTEST = BacktestParams()


def latest_signal_scores(scores: DataFrame) -> DataFrame:
    """One score per (model_id, ticker, date): latest scored_at, then larger probability, then prediction."""
    rank = F.struct("scored_at", "probability", "prediction")
    win = scores.groupBy("model_id", "ticker", "date").agg(F.max(rank).alias("w"))
    return win.select("model_id", "ticker", "date", F.col("w.probability").alias("probability"),
                      F.col("w.prediction").alias("prediction"), F.col("w.scored_at").alias("scored_at"))


def scored_rows(latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest scores with their actual label; rows without a label are left out.

    Columns: model_id, ticker, date, actual, predicted (the stored class),
    score (probability, or the class where the model gives none).
    """
    joined = latest.join(labels.select("ticker", "date", "target"), ["ticker", "date"])
    return joined.select("model_id", "ticker", "date", F.col("target").alias("actual"),
                         F.col("prediction").alias("predicted"),
                         F.coalesce(F.col("probability"), F.col("prediction").cast("double")).alias("score"))


def backtest_rows(scored: DataFrame, params: BacktestParams = DEFAULT_BACKTEST, keys=("model_id",)) -> DataFrame:
    """Signal, outcome, probability and payoff of every scored row.

    A probability of exactly the threshold signals 1 here, although a class
    prediction at 0.5 would be 0.
    """
    prob = F.col("score")
    signal = (prob >= F.lit(params.signal_threshold)).cast("int")
    staged = scored.select(*keys, "date", "ticker", signal.alias("predicted_opportunity"),
                           F.col("actual").cast("int").alias("actual_outcome"),
                           prob.alias("probability_of_opportunity"))
    pay = F.when((F.col("predicted_opportunity") == 1) & (F.col("actual_outcome") == 1),
                 F.lit(params.payoff)).otherwise(F.lit(0.0))
    return staged.select("*", pay.alias("daily_strategy_return"))


def daily_portfolio_return(rows: DataFrame, keys=("model_id",)) -> DataFrame:
    """Per key and date: summed payoffs, hits and rows."""
    return rows.groupBy(*keys, "date").agg(
        F.coalesce(F.sum("daily_strategy_return"), F.lit(0.0)).alias("portfolio_return"),
        F.count(F.when(F.col("daily_strategy_return") > 0, 1)).alias("hits"),
        F.count(F.lit(1)).alias("rows"))


def compound(daily: DataFrame, keys=("model_id",)) -> DataFrame:
    """Running log growth and cumulative return of daily portfolio returns, per key.

    The window sees one row per key and date, so it is bounded by the calendar.
    ``cumulative_strategy_return`` is NULL once the growth leaves the double range.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    lg = F.sum(F.log(F.lit(1.0) + F.col("portfolio_return"))).over(w)
    staged = daily.select(*keys, "date", "portfolio_return", lg.alias("log_growth"))
    g = F.col("log_growth")
    cum = F.when(g <= F.lit(MAX_LOG_GROWTH), F.exp(g) - F.lit(1.0))
    return staged.select(*keys, "date", "portfolio_return", "log_growth", cum.alias("cumulative_strategy_return"))


def cumulative_return(rows: DataFrame, keys=("model_id",)) -> DataFrame:
    return compound(daily_portfolio_return(rows, keys), keys)


def attach_cumulative_return(rows: DataFrame, curve: DataFrame, keys=("model_id",)) -> DataFrame:
    """Every backtest row with its (key, date)'s log growth and cumulative return.

    The curve has one row per key and date, so adaptive execution broadcasts it
    when it is small and falls back to a shuffle join when it is not.
    """
    return rows.join(curve.select(*keys, "date", "log_growth", "cumulative_strategy_return"), [*keys, "date"])


def total_return(curve: DataFrame, keys=("model_id",)) -> DataFrame:
    """Each key's last date with its log growth and cumulative return."""
    last = F.max_by(F.struct("log_growth", "cumulative_strategy_return"), "date")
    out = curve.groupBy(*keys).agg(F.max("date").alias("last_date"), last.alias("_l"))
    return out.select(*keys, "last_date", F.col("_l.log_growth").alias("log_growth"),
                      F.col("_l.cumulative_strategy_return").alias("cumulative_strategy_return"))


def chronological_sort(rows: DataFrame) -> DataFrame:
    """Backtest rows with their 1-based position per model by (date, ticker), returned in that order."""
    base = rows.select("model_id", "date", "ticker")
    return row_positions(base, ["model_id"], ["date", "ticker"]).orderBy("model_id", "position")


def per_ticker_hit_rate(rows: DataFrame) -> DataFrame:
    """Per model and ticker: rows, signals fired, hits, hit rate and summed payoff."""
    sig = F.col("predicted_opportunity") == 1
    hit = sig & (F.col("actual_outcome") == 1)
    out = rows.groupBy("model_id", "ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(sig, 1)).alias("signals"),
        F.count(F.when(hit, 1)).alias("hits"),
        F.sum("daily_strategy_return").alias("payoff"))
    rate = F.when(F.col("signals") > 0, F.col("hits") / F.col("signals"))
    return out.select("model_id", "ticker", "rows", "signals", "hits", rate.alias("hit_rate"), "payoff")


def signal_backtest(rows: DataFrame, keys=("model_id",)) -> DataFrame:
    """Backtest rows with the compounded curve of their (key, date)."""
    curve = cumulative_return(rows, keys)
    out = attach_cumulative_return(rows, curve, keys)
    return out.select(*keys, "date", "ticker", "predicted_opportunity", "actual_outcome",
                      "probability_of_opportunity", "daily_strategy_return", "cumulative_strategy_return",
                      "log_growth")


def dry_spells(daily: DataFrame) -> DataFrame:
    """Per model, the longest run of backtest dates without a paying signal; the earliest of equal ones.

    The input has one row per model and date, so the window is bounded by the calendar.
    """
    dry = F.col("hits") == 0
    by_date = Window.partitionBy("model_id").orderBy("date")
    marked = daily.select("model_id", "date", F.when(dry, F.col("date")).alias("dry"),
                          F.count(F.when(~dry, 1)).over(by_date).alias("paid_before"))
    spells = marked.groupBy("model_id", "paid_before").agg(
        F.count(F.lit(1)).alias("dates"), F.count("dry").alias("length"), F.min("dry").alias("first"),
        F.max("dry").alias("last"))
    longest = F.max(F.when(F.col("length") > 0, F.struct("length", -F.unix_date("first"), "first", "last")))
    out = spells.groupBy("model_id").agg(F.sum("dates").alias("dates"), F.sum("length").alias("dry_dates"),
                                         longest.alias("s"))
    return out.select("model_id", "dates", "dry_dates", F.coalesce("s.length", F.lit(0).cast("bigint")).alias("longest_spell"),
                      F.col("s.first").alias("spell_start"), F.col("s.last").alias("spell_end"))


def current_opportunities(scores: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched tickers that each model signals on its latest date, ranked by probability; ties share a rank.

    Company and sector come from the ticker's latest watchlist entry. Ranks are
    taken over one date of one model, hence over at most one row per ticker.
    """
    last = scores.groupBy("model_id").agg(F.max("date").alias("date"))
    current = latest_signal_scores(scores.join(last, ["model_id", "date"])).select(
        "model_id", "ticker", "date", F.coalesce("probability", F.col("prediction").cast("double"))
        .alias("probability_of_opportunity")).where(F.col("probability_of_opportunity") >= SIGNAL_THRESHOLD)
    newest = F.struct(F.col("added_on").isNull(), -F.unix_date("added_on"), F.col("company").isNull(), "company",
                      F.col("sector").isNull(), "sector")
    entries = watchlist.groupBy(F.col("Ticker").alias("ticker")).agg(F.min(newest).alias("e"))
    best_first = Window.partitionBy("model_id").orderBy(F.desc("probability_of_opportunity"))
    return current.join(entries, "ticker").select(
        "model_id", F.rank().over(best_first).cast("bigint").alias("rank"), "ticker", "date",
        "probability_of_opportunity", F.col("e.company").alias("company"), F.col("e.sector").alias("sector"))


def require_dates(rows: DataFrame) -> None:
    """Fail when any backtest row lacks a date (a cheap, limited probe)."""
    if rows.where(F.col("date").isNull()).limit(1).count() > 0:
        raise ValueError("backtest rows must all have a date")

"""Trades that follow model signals, and what they earn at real prices after costs.

A trade holds its ticker for a fixed number of priced bars. Per model and
ticker one trade is open at a time, so the signals are walked in date order.
There is at most one signal per market date, which bounds that walk; models and
tickers are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.backtest import SIGNAL_THRESHOLD
from tidemark.operators.labels import LABEL_HORIZON

#: Share of a trade's value lost on entry, and again on exit.
TRADE_COST = 0.001


def priced_bars(panel: DataFrame) -> DataFrame:
    """(ticker, date, adj_close, bar): the priced rows of the panel, numbered from 1 per ticker."""
    number = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return panel.where(F.col("adj_close").isNotNull()).select("ticker", "date", "adj_close", number.alias("bar"))


def trade_ledger(latest: DataFrame, panel: DataFrame, cost: float = TRADE_COST, bars: int = LABEL_HORIZON,
                 threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Every trade of every model, with its returns before and after costs.

    ``latest`` holds one score per model, ticker and date. A signal without a
    price, or with fewer than ``bars`` priced bars after it, opens no trade.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    exits = priced_bars(panel).select(
        "ticker", "date", "bar", "adj_close", F.lead("date", bars).over(by_date).alias("exit_date"),
        F.lead("adj_close", bars).over(by_date).alias("exit_price")).where(F.col("exit_date").isNotNull())
    signals = latest.where(F.coalesce("probability", F.col("prediction").cast("double")) >= threshold)
    signal = F.struct("bar", F.col("date").alias("entry_date"), "exit_date", F.col("adj_close").alias("entry_price"),
                      "exit_price")
    walks = signals.join(exits, ["ticker", "date"]).groupBy("model_id", "ticker").agg(
        F.sort_array(F.collect_list(signal)).alias("signals"))
    taken = F.expr(f"""aggregate(signals, slice(signals, 1, 0), (taken, s) ->
        if(size(taken) = 0 OR s.bar >= element_at(taken, -1).bar + {bars}, array_append(taken, s), taken))""")
    trades = walks.select("model_id", "ticker", F.inline(taken))
    growth = F.col("exit_price") / F.col("entry_price")
    return trades.select("model_id", "ticker", "entry_date", "exit_date", "entry_price", "exit_price",
                         (growth - 1).alias("gross_return"), (growth * (1 - cost) ** 2 - 1).alias("net_return"))


def equity_curve(trades: DataFrame, panel: DataFrame, cost: float = TRADE_COST, bars: int = LABEL_HORIZON) -> DataFrame:
    """Each model's daily mean return over its open trades, compounded, with the drawdown from its peak.

    Every trade meets the ``bars`` priced bars after its entry by an equi-join on ticker and bar number.
    """
    numbered = priced_bars(panel)
    before = F.lag("adj_close").over(Window.partitionBy("ticker").orderBy("date"))
    moves = numbered.select("ticker", "date", "bar", (F.col("adj_close") / before).alias("growth"))
    entries = trades.join(numbered.select("ticker", F.col("date").alias("entry_date"), F.col("bar").alias("entry_bar")),
                          ["ticker", "entry_date"])
    held = entries.select("model_id", "ticker", "entry_bar", F.explode(F.sequence(F.lit(1), F.lit(bars))).alias("day"))
    held = held.select("model_id", "ticker", "day", (F.col("entry_bar") + F.col("day")).alias("bar"))
    charged = (F.when(F.col("day") == 1, 1 - cost).otherwise(1.0)
               * F.when(F.col("day") == bars, 1 - cost).otherwise(1.0))
    daily = held.join(moves, ["ticker", "bar"]).groupBy("model_id", "date").agg(
        F.count(F.lit(1)).alias("positions"), F.avg(F.col("growth") * charged - 1).alias("portfolio_return"))
    so_far = Window.partitionBy("model_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    grown = daily.select("*", F.sum(F.log1p("portfolio_return")).over(so_far).alias("log_growth"))
    peak = F.greatest(F.max("log_growth").over(so_far), F.lit(0.0))
    return grown.select("model_id", "date", "positions", "portfolio_return", "log_growth",
                        F.expm1("log_growth").alias("cumulative_return"), F.expm1(F.col("log_growth") - peak).alias("drawdown"))

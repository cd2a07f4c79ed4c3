"""Keep the stored feature table current by recomputing only the rows that new deliveries can change.

All features but one look back a bounded number of market days. RSI rests on
exponential means over the whole history, whose state is one decayed sum each.
The store therefore keeps, beside the feature rows, each ticker's state at its last
priced bar of every month. After a merge each changed ticker starts from the state
before its first changed bar (far enough back for the other features), and its rows
from the month of the first change on, or of the first label that looks at it, are
replaced. A market date inserted before the calendar's end does so for all tickers.

Everything lies in one table partitioned by month: a commit replaces the months it
touches, names the last run applied and the version of the prices it reflects, and
leaves older months as they are stored.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ewm import decay, mean_of_sum, with_decayed_sums
from tidemark.operators.features import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from tidemark.operators.indicators import (
    DEFAULT_PARAMS, rsi_from_means, ticker_window, with_daily_returns, with_gain_loss, with_window_indicators)
from tidemark.operators.labels import LABEL_HORIZON, forward_return_column, target_column
from tidemark.operators.panel import align_calendar, dealt_by_ticker, stored_to_panel
from tidemark.plans.ingest import PriceStore, pending_batches
from tidemark.plans.store import VersionedTable
from tidemark.sources.files import FEATURE_TABLE_SCHEMA

#: Columns of the feature table with the averages behind its RSI.
TAIL_COLUMNS = FEATURE_TABLE_COLUMNS + ["avg_gain", "avg_loss"]

#: State at a ticker's last priced bar of a month: its number in the calendar, price and decayed sums, and
#: the date of the earliest bar whose label it doesn't settle.
_STATE = {"t": T.LongType(), "price": T.DoubleType(), "gain_sum": T.DoubleType(), "loss_sum": T.DoubleType(),
          "open_from": T.DateType()}

_SCHEMA = T.StructType(FEATURE_TABLE_SCHEMA.fields + [T.StructField(name, kind) for name, kind in {
    "avg_gain": T.DoubleType(), "avg_loss": T.DoubleType(), "complete": T.BooleanType(), **_STATE,
    "month": T.StringType()}.items()])

#: Market days that every feature but RSI needs before its own.
_LOOKBACK = DEFAULT_PARAMS.ratio_window + DEFAULT_PARAMS.long_lag + 1


def _month(date: str = "date") -> Column:
    return F.date_format(date, "yyyy-MM")


def _looked_up(values: dict[str, str | int], month: str) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(month)]


def tail_rows(bars: DataFrame, calendar: DataFrame, starts: DataFrame) -> DataFrame:
    """Feature rows and month states of each ticker from its start on, continued from its earlier state.

    ``starts`` has a row for each ticker: ``context``, the month its rows begin with; ``before``,
    the market days until then; ``since``, the first month to return; and ``seed``, its
    state before ``context``, or null for a ticker without earlier prices.
    """
    window, q = DEFAULT_PARAMS.rsi_window, decay(DEFAULT_PARAMS.rsi_window)
    kept = bars.join(starts.select("ticker", "context"), "ticker").where(_month() >= F.col("context")).drop("context")
    rows = align_calendar(kept, calendar=calendar).join(starts, "ticker").where(_month() >= F.col("context"))
    number = F.row_number().over(ticker_window())
    rows = rows.select("*", (F.col("before") + number - 1).alias("t"), number.alias("u"))
    seeds = starts.where("seed IS NOT NULL").select(
        "*", F.col("seed.date").alias("date"), F.col("seed.price").alias("adj_close"), F.lit(None).cast("bigint").alias("volume"),
        F.col("seed.t").alias("t"), F.lit(0).alias("u"))
    rows = with_gain_loss(with_daily_returns(dealt_by_ticker(rows.unionByName(seeds), bars.count())))
    # A price change counts from one market day to the next only; the state has decayed since its own day.
    seeded, apart = F.col("u") == 0, (F.col("u") == 1) & (F.col("seed.t") < F.col("before") - 1)
    faded = F.pow(F.lit(q), F.col("before") - 1 - F.col("seed.t"))
    for side in ("gain", "loss"):
        rows = rows.withColumn(side, F.when(seeded, F.col(f"seed.{side}_sum") * faded).when(apart, 0.0).otherwise(F.col(side)))
    rows = with_decayed_sums(rows, {"gain_sum": "gain", "loss_sum": "loss"}, window, t="u")
    rows = rows.select("*", *[mean_of_sum(F.col(f"{side}_sum"), window, F.col("t")).alias(f"avg_{side}") for side in ("gain", "loss")])
    priced = Window.partitionBy("ticker").orderBy(F.col("adj_close").isNull(), "date")
    open_from = F.coalesce(F.lag("date", LABEL_HORIZON - 1).over(priced), F.col("seed.open_from"), F.first("date").over(priced))
    rows = with_window_indicators(rows).select("*", rsi_from_means().alias("rsi"), target_column(forward_return_column()).alias("target"), open_from.alias("open_from"))
    rows = rows.where("u > 0").withColumn("month", _month()).where(F.col("month") >= F.col("since"))
    last = F.max(F.when(F.col("adj_close").isNotNull(), F.col("date"))).over(Window.partitionBy("ticker", "month"))
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in (*FEATURE_COLUMNS, "target")))
    rows = rows.select("*", complete.alias("complete"), F.coalesce(F.col("date") == last, F.lit(False)).alias("stateful"),
                       F.col("adj_close").alias("price")).where("complete OR stateful")
    state = [F.when(F.col("stateful"), F.col(c)).cast(kind).alias(c) for c, kind in _STATE.items()]
    return rows.select(*TAIL_COLUMNS, "complete", *state, "month")


class FeatureTailStore:
    """The stored feature table at ``root`` with the averages behind its RSI."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, _SCHEMA, "month")

    def read(self) -> DataFrame:
        return self.table.read().where("complete").select(*TAIL_COLUMNS)

    def markers(self) -> dict:
        """The last run applied, the version of the prices that the features reflect, and the market days of each month."""
        return (self.table.manifest() or {}).get("markers", {})

    def refresh(self, prices: PriceStore, markers: dict) -> None:
        """Replace the rows that price changes since the last refresh can affect."""
        now, progress = prices.table.manifest(), self.markers()
        seen = progress.get("prices_version")
        before = prices.table.manifest(seen) if seen is not None else {"partitions": {}}
        months = [m for m, folder in now["partitions"].items() if before["partitions"].get(m) != folder]
        old, new = (stored_to_panel(prices.table.read(parts=months, manifest=m)) for m in (before, now))
        changed = new.subtract(old).select("ticker", "date").checkpoint()
        counted = new.groupBy(_month().alias("month")).agg(F.countDistinct("date").alias("days")).collect()
        days = dict(sorted({**progress.get("market_days", {}), **{r.month: r.days for r in counted}}.items()))
        markers = {**markers, "prices_version": now["version"], "market_days": days}
        stored = self.table.read().where("t IS NOT NULL").select(
            "ticker", F.struct("date", *_STATE).alias("state"), _month().alias("stored"))
        starts = self._starts(prices, changed, old, before, stored, days).checkpoint()
        first = starts.agg(F.min("context"), F.min("since")).first()
        if first[0] is None:
            self.table.replace_partitions(self.table.read(parts=[]).withColumn("month", F.lit("")), [], markers)
            return
        panel = stored_to_panel(prices.table.read(parts=[m for m in now["partitions"] if m >= first[0]], manifest=now))
        fresh = tail_rows(panel, panel, starts)
        touched = [m for m in now["partitions"] if m >= first[1]]
        kept = self.table.read(parts=touched).withColumn("month", _month()).join(starts.select("ticker", "since"), "ticker", "left")
        kept = kept.where("since IS NULL OR month < since").drop("since")
        self.table.replace_partitions(kept.unionByName(fresh), touched, markers)

    def _starts(self, prices: PriceStore, changed: DataFrame, old: DataFrame, before: dict, stored: DataFrame,
                days: dict[str, int]) -> DataFrame:
        """Where each affected ticker's rows have to begin, as ``tail_rows`` takes it."""
        firsts = changed.groupBy("ticker").agg(F.min("date").alias("first"))
        # Labels of the last bars before the first change may look at it.
        reach = firsts.join(stored, "ticker", "left").groupBy("ticker", "first").agg(
            F.max(F.when(F.col("stored") < _month("first"), F.col("state"))).alias("state"))
        since = reach.select("ticker", _month(F.least("first", "state.open_from")).alias("since"))
        if before["partitions"]:
            last = prices.table.read(parts=[max(before["partitions"])], manifest=before).agg(F.max("date")).first()[0]
            inserted = changed.where(F.col("date") < F.lit(last)).join(old.select("date").distinct(), "date", "left_anti")
            inserted = inserted.agg(_month(F.min("date"))).first()[0]
            if inserted is not None:
                since = since.unionByName(stored.select("ticker", F.lit(inserted).alias("since"))).groupBy("ticker").agg(
                    F.min("since").alias("since"))
        months, ends = list(days), list(accumulate(days.values()))
        begins = {m: end - days[m] for m, end in zip(months, ends)}
        context = {m: max((c for c in months if begins[m] - begins[c] >= _LOOKBACK), default=months[0]) for m in months}
        placed = since.withColumn("context", _looked_up(context, "since")).withColumn("before", _looked_up(begins, "context"))
        return placed.join(stored, "ticker", "left").groupBy("ticker", "since", "context", "before").agg(
            F.max(F.when(F.col("stored") < F.col("context"), F.col("state"))).alias("seed"))


def apply_runs(spark: SparkSession, downloads: DataFrame, root: str, runs_per_refresh: int | None = None,
               max_refreshes: int | None = None) -> FeatureTailStore:
    """Apply every run of ``downloads`` that the feature table at ``root`` doesn't reflect yet, in order.

    The table then equals the one built from scratch on all runs so far, however they are
    grouped. ``max_refreshes`` stops early; the next call goes on from the first run not applied.
    """
    prices, features = PriceStore(spark, f"{root}/prices"), FeatureTailStore(spark, f"{root}/features")
    for rows, markers in pending_batches(downloads, features.markers(), runs_per_refresh, max_refreshes):
        prices.merge(rows, markers)
        features.refresh(prices, markers)
    return features

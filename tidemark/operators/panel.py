"""The canonical price panel and the row-level checks around it.

Downloads arrive as runs of daily bars; one (ticker, date) can be delivered by
many runs (late bars, refetches with restated prices, exact repeats). The
panel keeps one row per (ticker, date): the latest delivery wins. The choice
is an associative, commutative maximum over an ordering struct, so Spark
reduces repeats map-side before the shuffle (a refetched benchmark ticker that
holds a large share of all rows is collapsed early), and merging runs in any
grouping or order gives the same panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.prices import clean_price, is_finite, nan_to_null

PANEL_COLUMNS = ["ticker", "date", "adj_close", "volume"]
LINEAGE_COLUMNS = PANEL_COLUMNS + ["fetched_at", "batch_id"]


def delivery_rank(fetched_at="fetched_at", batch_id="batch_id", adj_close="adj_close",
                  volume="volume") -> Column:
    """Ordering struct of one delivered row: larger wins.

    Latest ``fetched_at``, then larger ``batch_id``, then larger ``adj_close``
    (NULL and NaN lowest), then larger ``volume`` (NULL lowest). Struct
    comparison puts NULL fields first, so a maximum prefers present values.
    """
    return F.struct(
        F.col(fetched_at).alias("fetched_at"),
        F.col(batch_id).alias("batch_id"),
        nan_to_null(F.col(adj_close)).alias("adj_key"),
        F.col(volume).alias("volume"),
        F.col(adj_close).alias("raw_adj_close"),
    )


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per (ticker, date) from delivered rows, raw values kept.

    Output: ticker, date, raw_adj_close, volume, fetched_at, batch_id. Rows with
    a NULL ticker are left out; tickers compare exactly.
    """
    win = (rows.where(F.col("ticker").isNotNull())
           .groupBy("ticker", "date")
           .agg(F.max(delivery_rank()).alias("w")))
    return win.select(
        "ticker", "date",
        F.col("w.raw_adj_close").alias("raw_adj_close"),
        F.col("w.volume").alias("volume"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.batch_id").alias("batch_id"),
    )


def stored_to_panel(stored: DataFrame, lineage: bool = False) -> DataFrame:
    """Turn latest-delivery rows into panel rows: invalid prices become NULL."""
    cols = [F.col("ticker"), F.col("date"), clean_price("raw_adj_close").alias("adj_close"), F.col("volume")]
    if lineage:
        cols += [F.col("fetched_at"), F.col("batch_id")]
    return stored.select(*cols)


def canonical_price_panel(downloads: DataFrame) -> DataFrame:
    """The long price panel: ticker, date, adj_close (NULL when invalid), volume."""
    return stored_to_panel(latest_deliveries(downloads))


def canonical_with_lineage(downloads: DataFrame) -> DataFrame:
    """The panel plus the winning row's ``fetched_at`` and ``batch_id``."""
    return stored_to_panel(latest_deliveries(downloads), lineage=True)


#: Delivered rows for each task; in the work by ticker a row grows to about a kilobyte.
ROWS_PER_TASK = 250_000


def tasks_for(table: DataFrame, rows: int) -> int:
    """As many tasks as ``rows`` delivered rows need, and no fewer than there are cores."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def dealt_deliveries(downloads: DataFrame, rows: int, keys=("ticker", "date")) -> DataFrame:
    """The ``rows`` delivered rows, those of equal ``keys`` in one task, with as many tasks as they need.

    Left to itself, Spark first sorts each input split and then a fixed number of
    partitions, and a task's memory grows with the files and the table.
    """
    return downloads.repartition(tasks_for(downloads, rows), *keys)


def dealt_by_ticker(panel: DataFrame, rows: int) -> DataFrame:
    """The panel with each ticker in one task, and as many tasks as ``rows`` delivered rows need.

    Left to itself, Spark sizes these tasks by the few bytes that a bar has before its
    indicators are computed, and a task's memory grows with the table.
    """
    return panel.repartition(tasks_for(panel, rows), "ticker")


#: Validation reasons, in the order they are checked; a row reports the first that applies.
QUARANTINE_REASONS = [
    "null_ticker",
    "weekend_date",
    "missing_price",
    "not_finite",
    "non_positive_price",
    "missing_volume",
    "negative_volume",
]


def quarantine_reason(ticker="ticker", date="date", adj_close="adj_close", volume="volume") -> Column:
    """The first failed check of a delivered row, or NULL when it passes them all."""
    adj = F.col(adj_close)
    vol = F.col(volume)
    dow = F.dayofweek(F.col(date))
    return (F.when(F.col(ticker).isNull(), "null_ticker")
            .when(dow.isin(1, 7), "weekend_date")
            .when(adj.isNull(), "missing_price")
            .when(~is_finite(adj), "not_finite")
            .when(adj <= 0, "non_positive_price")
            .when(vol.isNull(), "missing_volume")
            .when(vol < 0, "negative_volume"))


def quarantined_rows(downloads: DataFrame) -> DataFrame:
    """Every delivered row failing validation, each repeat reported, with its reason."""
    return (downloads
            .select("batch_id", "fetched_at", "ticker", "date", "adj_close", "volume",
                    quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per quarantine reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def distinct_tickers(downloads: DataFrame) -> DataFrame:
    """Distinct non-NULL tickers of the delivered rows, whatever their prices."""
    return downloads.where(F.col("ticker").isNotNull()).select("ticker").distinct()


def usable_tickers(panel: DataFrame) -> DataFrame:
    """Panel rows of tickers having at least one price and at least one volume."""
    per_ticker = Window.partitionBy("ticker")
    keep = (F.count("adj_close").over(per_ticker) > 0) & (F.count("volume").over(per_ticker) > 0)
    return panel.select(*PANEL_COLUMNS, keep.alias("_keep")).where("_keep").drop("_keep")


def market_calendar(panel: DataFrame) -> DataFrame:
    """Distinct dates over all panel rows."""
    return panel.select("date").distinct()


def indexed_calendar(panel: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Market dates (of ``calendar``, else of the panel) with their zero-based position in date order.

    The calendar holds at most one row per day of the span, so numbering it
    in a single ordered window is bounded whatever the number of tickers.
    """
    cal = market_calendar(calendar if calendar is not None else panel)
    return cal.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("day_index"))


def align_calendar(panel: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Every panel ticker on every market date, NULL where the ticker has no bar.

    No tickers-by-dates grid is built and joined. The calendar (at most one
    row per day of the span) is shipped to every task as one sorted array
    through a scalar subquery, and each bar learns its calendar position from a
    broadcast of the numbered calendar. Then, within the ticker partitioning
    the indicators need anyway, each bar emits the market dates missing since
    the ticker's previous bar (and its last bar the dates after it) as empty
    rows, so the work is spread like the bars themselves.

    ``calendar`` (any frame with a ``date`` column holding every panel date)
    overrides the panel's own dates, e.g. to align a subset of tickers to the
    whole market.
    """
    source = calendar if calendar is not None else panel
    dates = market_calendar(source).agg(F.sort_array(F.collect_list("date")).alias("dates")).scalar()
    positioned = panel.join(F.broadcast(indexed_calendar(panel, calendar)), "date")
    w = Window.partitionBy("ticker").orderBy("day_index")
    i = F.col("day_index")
    prev = F.coalesce(F.lag("day_index").over(w), F.lit(-1))
    is_last = F.lead("day_index").over(w).isNull()
    staged = positioned.select("ticker", "date", "adj_close", "volume", i, prev.alias("_prev"),
                               is_last.alias("_last"))

    gap = F.slice(dates, F.col("_prev") + 2, i - F.col("_prev") - 1)
    tail = F.when(F.col("_last"), F.slice(dates, i + 2, F.size(dates) - i - 1)).otherwise(F.array().cast("array<date>"))
    expanded = staged.select("ticker", F.col("date").alias("_bar"), "adj_close", "volume",
                             F.explode(F.concat(gap, F.array(F.col("date")), tail)).alias("date"))
    own = F.col("date") == F.col("_bar")
    return expanded.select("ticker", "date", F.when(own, F.col("adj_close")).alias("adj_close"),
                           F.when(own, F.col("volume")).alias("volume"))


def missing_bar_report(panel: DataFrame) -> DataFrame:
    """Per ticker, market dates without a bar inside its own first-to-last span."""
    cal = indexed_calendar(panel)
    spans = panel.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count("adj_close").alias("priced_bars"),
    )
    first = cal.select(F.col("date").alias("first_date"), F.col("day_index").alias("first_index"))
    last = cal.select(F.col("date").alias("last_date"), F.col("day_index").alias("last_index"))
    out = spans.join(first, "first_date").join(last, "last_date")
    days = (F.col("last_index") - F.col("first_index") + 1).cast("bigint")
    return out.select(
        "ticker", "first_date", "last_date",
        days.alias("calendar_days"), "bars", "priced_bars",
        (days - F.col("bars")).alias("missing"),
        (days - F.col("priced_bars")).alias("unpriced"),
    )

"""Audits of the download log: restatements, late bars, request coverage, watchlist checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.prices import is_valid_price

_EDGE_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def restated_price_audit(downloads: DataFrame) -> DataFrame:
    """Bars whose valid adjusted close took at least two distinct values across deliveries."""
    valid = downloads.where(F.col("ticker").isNotNull() & is_valid_price("adj_close"))
    first_key = F.struct("fetched_at", "batch_id", "adj_close")
    out = valid.groupBy("ticker", "date").agg(
        F.size(F.collect_set("batch_id")).cast("bigint").alias("runs"),
        F.size(F.collect_set("adj_close")).cast("bigint").alias("distinct_values"),
        F.min("adj_close").alias("min_adj_close"),
        F.max("adj_close").alias("max_adj_close"),
        F.min(first_key).alias("_first"),
        F.max(first_key).alias("_last"),
    )
    return out.where(F.col("distinct_values") >= 2).select(
        "ticker", "date", "runs", "distinct_values", "min_adj_close", "max_adj_close",
        F.col("_first.adj_close").alias("first_adj_close"), F.col("_last.adj_close").alias("last_adj_close"))


def late_bar_report(downloads: DataFrame) -> DataFrame:
    """Per ticker: bars, bars first delivered more than a day late, worst lag, last fetch."""
    bars = (downloads.where(F.col("ticker").isNotNull())
            .groupBy("ticker", "date")
            .agg(F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")))
    # the UTC calendar day of the first arrival, whatever the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("first_at") / F.lit(86_400_000_000)).cast("int"))
    lag = F.datediff(utc_day, F.col("date"))
    return (bars.select("ticker", lag.alias("lag_days"), "last_at")
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_bars"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.max("last_at").alias("last_fetched_at")))


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL (batch_id, ticker) pairs a request asked for."""
    return (requests.select("batch_id", F.explode_outer(F.array_distinct("tickers")).alias("ticker"))
            .where(F.col("ticker").isNotNull()).distinct())


def request_coverage(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Each request against its run's delivery: requested, delivered, missing, unrequested, rows."""
    asked = requested_tickers(requests).select("batch_id", "ticker", F.lit(True).alias("asked"))
    got = downloads.groupBy("batch_id", "ticker").agg(F.count(F.lit(1)).alias("got"))
    both = asked.join(got, ["batch_id", "ticker"], "full")
    a, g = F.col("asked").isNotNull(), F.col("got").isNotNull() & F.col("ticker").isNotNull()
    per_run = both.groupBy("batch_id").agg(
        F.count(F.when(a, 1)).alias("requested"),
        F.count(F.when(g, 1)).alias("delivered"),
        F.count(F.when(a & ~g, 1)).alias("missing"),
        F.count(F.when(g & ~a, 1)).alias("unrequested"),
        F.sum("got").alias("rows"),
    )
    out = requests.select("batch_id", "status").join(per_run, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_id", "status",
        F.coalesce("requested", zero).alias("requested"),
        F.coalesce("delivered", zero).alias("delivered"),
        F.coalesce("missing", zero).alias("missing"),
        F.coalesce("unrequested", zero).alias("unrequested"),
        F.coalesce("rows", zero).alias("rows"),
    )


def parse_iso_date(text) -> F.Column:
    """``YYYY-MM-DD`` after trimming surrounding white space, as a real calendar date; else NULL."""
    s = F.regexp_replace(F.col(text) if isinstance(text, str) else text, _EDGE_SPACE, "")
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def coerce_dates(requests: DataFrame) -> DataFrame:
    """Parsed request ranges; ``valid`` when both ends parse and start is before the exclusive end."""
    out = requests.select("batch_id", parse_iso_date("start_date").alias("start_date"),
                          parse_iso_date("end_date").alias("end_date"))
    valid = F.coalesce(F.col("start_date") < F.col("end_date"), F.lit(False))
    return out.select("batch_id", "start_date", "end_date", valid.alias("valid"))


def price_history_by_request(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel bars of each valid request's tickers inside its [start, end) range.

    Each (request, ticker) pair is expanded to the calendar days of its range,
    as far as the panel has dates,
    and equi-joined to the panel on (ticker, date), so the work follows the
    output size instead of pairing every request with every bar of a ticker.
    """
    ranges = coerce_dates(requests).where("valid")
    pairs = requested_tickers(requests).join(ranges, "batch_id")
    span = panel.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    clipped = pairs.join(F.broadcast(span)).select(
        "batch_id", "ticker", F.greatest("start_date", "first").alias("start"),
        F.least(F.date_sub("end_date", 1), F.col("last")).alias("end")).where("start <= end")
    days = clipped.select("batch_id", "ticker", F.explode(F.sequence("start", "end")).alias("date"))
    return days.join(panel, ["ticker", "date"]).select("batch_id", "ticker", "date", "adj_close", "volume")


def watchlist_resolution(watch: DataFrame, downloads: DataFrame) -> DataFrame:
    """Each distinct watchlist ticker: entries, whether it has bars, how many, and a normalised match."""
    entries = watch.where(F.col("Ticker").isNotNull()).groupBy(F.col("Ticker").alias("ticker")) \
        .agg(F.count(F.lit(1)).alias("entries"))
    known = (downloads.where(F.col("ticker").isNotNull())
             .groupBy("ticker").agg(F.countDistinct("date").alias("_bars")))
    exact = entries.join(known, "ticker", "left")
    norm = F.upper(F.regexp_replace("ticker", r"^[ \t]+|[ \t]+$", ""))
    staged = exact.select("*", norm.alias("_norm"))
    matched = staged.join(known.select(F.col("ticker").alias("_norm"), F.lit(True).alias("_nm")), "_norm", "left")
    return matched.select(
        "ticker", "entries",
        F.col("_bars").isNotNull().alias("has_prices"),
        F.coalesce("_bars", F.lit(0).cast("bigint")).alias("bars"),
        F.coalesce("_nm", F.lit(False)).alias("normalized_match"),
    )


def approx_ticker_count(sources: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers (HyperLogLog++) and exact row count per named source."""
    parts = [df.agg(F.lit(name).alias("source"),
                    F.approx_count_distinct("ticker", rsd).alias("tickers_approx"),
                    F.count(F.lit(1)).alias("rows"))
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Jobs over the download log: the canonical panel and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import panel as P
from tidemark.plans.sql_parts import CALENDAR_CTE, PANEL_CTE, with_ctes
from tidemark.session import work_path
from tidemark.sources import tables


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical panel of the stored download log."""
    downloads = tables.price_downloads(spark, data_dir)
    return P.canonical_price_panel(P.dealt_deliveries(downloads, downloads.count()))


def load_panel_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical panel, dealt to tasks for work on whole tickers."""
    downloads = tables.price_downloads(spark, data_dir)
    rows = downloads.count()
    return P.dealt_by_ticker(P.canonical_price_panel(P.dealt_deliveries(downloads, rows)), rows)


def canonical_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker and trading day from the latest delivery."""
    return load_panel(spark, data_dir)


CANONICAL_PRICE_PANEL_SQL = with_ctes(PANEL_CTE, body="SELECT ticker, date, adj_close, volume FROM panel")


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers present in the download log."""
    return P.distinct_tickers(tables.price_downloads(spark, data_dir))


DISTINCT_TICKERS_SQL = "SELECT DISTINCT ticker FROM price_downloads WHERE ticker IS NOT NULL"


def usable_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of tickers with at least one price and one volume."""
    return P.usable_tickers(load_panel(spark, data_dir))


USABLE_TICKERS_SQL = with_ctes(PANEL_CTE, body="""
SELECT ticker, date, adj_close, volume FROM panel
WHERE ticker IN (SELECT ticker FROM panel GROUP BY ticker
                 HAVING count(adj_close) > 0 AND count(volume) > 0)""")


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel ticker on every market date."""
    return P.align_calendar(load_panel(spark, data_dir))


ALIGN_CALENDAR_SQL = with_ctes(PANEL_CTE, CALENDAR_CTE, body="SELECT ticker, date, adj_close, volume FROM aligned")


def missing_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, market dates without a bar inside its own listed span."""
    return P.missing_bar_report(load_panel(spark, data_dir))


MISSING_BAR_REPORT_SQL = with_ctes(PANEL_CTE, CALENDAR_CTE, body="""
SELECT s.ticker, s.first_date, s.last_date, c.days AS calendar_days, s.bars, s.priced_bars,
       c.days - s.bars AS missing, c.days - s.priced_bars AS unpriced
FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
             count(adj_close) AS priced_bars FROM panel GROUP BY ticker) s,
     LATERAL (SELECT count(*) AS days FROM calendar
              WHERE calendar.date BETWEEN s.first_date AND s.last_date) c""")


def price_download_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every delivered row failing validation to ``folder``, by the first reason it fails, and return them."""
    rows = P.quarantined_rows(tables.price_downloads(spark, data_dir))
    folder = folder or work_path(spark, "price-quarantine")
    rows.write.partitionBy("reason").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


PRICE_DOWNLOAD_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT batch_id, fetched_at, ticker, date, adj_close, volume,
           CASE WHEN ticker IS NULL THEN 'null_ticker'
                WHEN dayofweek(date) IN (0, 6) THEN 'weekend_date'
                WHEN adj_close IS NULL THEN 'missing_price'
                WHEN NOT isfinite(adj_close) THEN 'not_finite'
                WHEN adj_close <= 0 THEN 'non_positive_price'
                WHEN volume IS NULL THEN 'missing_volume'
                WHEN volume < 0 THEN 'negative_volume' END AS reason
    FROM price_downloads) q
WHERE reason IS NOT NULL"""


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows failing validation, counted per first failing reason."""
    return P.quarantine_counts(P.quarantined_rows(tables.price_downloads(spark, data_dir)))


QUARANTINE_COUNTS_SQL = f"""
SELECT reason, count(*) AS rows FROM ({PRICE_DOWNLOAD_QUARANTINE_SQL}) q GROUP BY reason"""

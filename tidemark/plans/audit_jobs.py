"""Jobs auditing the download log and the requests behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audit as A
from tidemark.operators.panel import dealt_deliveries
from tidemark.plans.panel_jobs import load_panel
from tidemark.plans.sql_parts import PANEL_CTE, with_ctes
from tidemark.sources import tables


def restated_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose valid adjusted close changed between deliveries."""
    return A.restated_price_audit(tables.price_downloads(spark, data_dir))


RESTATED_PRICE_AUDIT_SQL = """
SELECT ticker, date, count(DISTINCT batch_id) AS runs, count(DISTINCT adj_close) AS distinct_values,
       min(adj_close) AS min_adj_close, max(adj_close) AS max_adj_close,
       arg_min(adj_close, (fetched_at, batch_id, adj_close)) AS first_adj_close,
       arg_max(adj_close, (fetched_at, batch_id, adj_close)) AS last_adj_close
FROM price_downloads
WHERE ticker IS NOT NULL AND isfinite(adj_close) AND adj_close > 0
GROUP BY ticker, date
HAVING count(DISTINCT adj_close) >= 2"""


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, bars that first arrived more than one day after their trading date."""
    return A.late_bar_report(tables.price_downloads(spark, data_dir))


LATE_BAR_REPORT_SQL = """
SELECT ticker, count(*) AS bars, count(*) FILTER (WHERE lag_days > 1) AS late_bars,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, max(last_at) AS last_fetched_at
FROM (SELECT ticker, date, date_diff('day', date, CAST(min(fetched_at) AS DATE)) AS lag_days,
             max(fetched_at) AS last_at
      FROM price_downloads WHERE ticker IS NOT NULL GROUP BY ticker, date) b
GROUP BY ticker"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each download request against what its run delivered."""
    downloads = tables.price_downloads(spark, data_dir)
    dealt = dealt_deliveries(downloads, downloads.count(), ("batch_id", "ticker"))
    return A.request_coverage(tables.fetch_requests(spark, data_dir), dealt)


REQUEST_COVERAGE_SQL = """
WITH asked AS (
    SELECT DISTINCT batch_id, t AS ticker FROM (SELECT batch_id, unnest(tickers) AS t FROM fetch_requests) x
    WHERE t IS NOT NULL
),
got AS (SELECT DISTINCT batch_id, ticker FROM price_downloads WHERE ticker IS NOT NULL),
both_sides AS (
    SELECT coalesce(a.batch_id, g.batch_id) AS batch_id, a.ticker IS NOT NULL AS a, g.ticker IS NOT NULL AS g
    FROM asked a FULL JOIN got g ON a.batch_id = g.batch_id AND a.ticker = g.ticker
),
per_run AS (
    SELECT batch_id, count(*) FILTER (WHERE a) AS requested, count(*) FILTER (WHERE g) AS delivered,
           count(*) FILTER (WHERE a AND NOT g) AS missing, count(*) FILTER (WHERE g AND NOT a) AS unrequested
    FROM both_sides GROUP BY batch_id
),
delivered_rows AS (SELECT batch_id, count(*) AS rows FROM price_downloads GROUP BY batch_id)
SELECT r.batch_id, r.status, coalesce(p.requested, 0) AS requested, coalesce(p.delivered, 0) AS delivered,
       coalesce(p.missing, 0) AS missing, coalesce(p.unrequested, 0) AS unrequested, coalesce(d.rows, 0) AS rows
FROM fetch_requests r LEFT JOIN per_run p ON p.batch_id = r.batch_id
LEFT JOIN delivered_rows d ON d.batch_id = r.batch_id"""


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed request date ranges; unparseable strings become NULL."""
    return A.coerce_dates(tables.fetch_requests(spark, data_dir))


_PARSE = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g'), "
          "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
          "THEN TRY_CAST(regexp_replace({c}, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') AS DATE) END")

COERCE_DATES_SQL = f"""
SELECT batch_id, start_date, end_date, coalesce(start_date < end_date, false) AS valid
FROM (SELECT batch_id, {_PARSE.format(c='start_date')} AS start_date, {_PARSE.format(c='end_date')} AS end_date
      FROM fetch_requests) p"""


def price_history_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical bars of each valid request's tickers inside its requested range."""
    return A.price_history_by_request(tables.fetch_requests(spark, data_dir), load_panel(spark, data_dir))


PRICE_HISTORY_BY_REQUEST_SQL = with_ctes(PANEL_CTE, body=f"""
, ranges AS ({COERCE_DATES_SQL}),
asked AS (
    SELECT DISTINCT batch_id, t AS ticker FROM (SELECT batch_id, unnest(tickers) AS t FROM fetch_requests) x
    WHERE t IS NOT NULL
)
SELECT a.batch_id, p.ticker, p.date, p.adj_close, p.volume
FROM asked a JOIN ranges r ON r.batch_id = a.batch_id AND r.valid
JOIN panel p ON p.ticker = a.ticker AND p.date >= r.start_date AND p.date < r.end_date""")


def watchlist_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist entry checked against the tickers of the download log."""
    return A.watchlist_resolution(tables.watchlist(spark, data_dir), tables.price_downloads(spark, data_dir))


WATCHLIST_RESOLUTION_SQL = """
WITH entries AS (SELECT Ticker AS ticker, count(*) AS entries FROM watchlist WHERE Ticker IS NOT NULL GROUP BY Ticker),
known AS (SELECT ticker, count(DISTINCT date) AS bars FROM price_downloads WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT e.ticker, e.entries, k.ticker IS NOT NULL AS has_prices, coalesce(k.bars, 0) AS bars,
       upper(regexp_replace(e.ticker, '^[ \\t]+|[ \\t]+$', '', 'g')) IN (SELECT ticker FROM known) AS normalized_match
FROM entries e LEFT JOIN known k ON k.ticker = e.ticker"""


def approx_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers and exact rows of the download and score logs."""
    return A.approx_ticker_count({"price_downloads": tables.price_downloads(spark, data_dir),
                                  "signal_scores": tables.signal_scores(spark, data_dir)})

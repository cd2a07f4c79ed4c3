"""Shared SQL fragments (DuckDB dialect) for the reference statements of the jobs.

``PANEL_CTE`` states the canonical panel; ``INDICATOR_CTES`` states every
per-row indicator on top of a relation named ``rows`` with columns
(ticker, date, adj_close, volume). The statements are written for clarity,
not speed: the exponential mean uses the closed form, which is exact for the
history lengths of the test tables. ``LABEL_CTE`` states the 30-bar label over
``rows`` and ``FEATURE_CTE`` the labelled feature rows (it needs both).
"""

PANEL_CTE = """
panel_winner AS (
    SELECT ticker, date, adj_close AS raw_adj_close, volume, fetched_at, batch_id,
           row_number() OVER (
               PARTITION BY ticker, date
               ORDER BY fetched_at DESC, batch_id DESC,
                        CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END DESC NULLS LAST,
                        volume DESC NULLS LAST) AS rn
    FROM price_downloads
    WHERE ticker IS NOT NULL
),
panel_lineage AS (
    SELECT ticker, date,
           CASE WHEN isfinite(raw_adj_close) AND raw_adj_close > 0 THEN raw_adj_close END AS adj_close,
           volume, fetched_at, batch_id
    FROM panel_winner WHERE rn = 1
),
panel AS (
    SELECT ticker, date, adj_close, volume FROM panel_lineage
)"""

CALENDAR_CTE = """
calendar AS (SELECT DISTINCT date FROM panel),
aligned AS (
    SELECT g.ticker, g.date, p.adj_close, p.volume
    FROM (SELECT t.ticker, c.date FROM (SELECT DISTINCT ticker FROM panel) t, calendar c) g
    LEFT JOIN panel p ON p.ticker = g.ticker AND p.date = g.date
)"""

INDICATOR_CTES = """
ind_base AS (
    SELECT ticker, date, adj_close, volume,
           row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS t,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_now,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f_prev,
           adj_close - lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS delta
    FROM rows
),
ind_ret AS (
    SELECT *, f_now / f_prev - 1 AS r,
           CASE WHEN delta > 0 THEN delta ELSE CAST(0 AS DOUBLE) END AS gain,
           CASE WHEN delta < 0 THEN -delta ELSE CAST(0 AS DOUBLE) END AS loss
    FROM ind_base
),
ind_ewm AS (
    SELECT *,
           CASE WHEN t >= 13 THEN
               pow(0.9285714285714286, t) * sum(gain * pow(0.9285714285714286, -t)) OVER (PARTITION BY ticker ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / ((1 - pow(0.9285714285714286, t + 1)) / (1 - 0.9285714285714286)) END AS avg_gain,
           CASE WHEN t >= 13 THEN
               pow(0.9285714285714286, t) * sum(loss * pow(0.9285714285714286, -t)) OVER (PARTITION BY ticker ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / ((1 - pow(0.9285714285714286, t + 1)) / (1 - 0.9285714285714286)) END AS avg_loss
    FROM ind_ret
),
ind_win AS (
    SELECT *,
           count(r) OVER w60 AS n60, avg(r) OVER w60 AS mean60, stddev_pop(r) OVER w60 AS sd60,
           min(r) OVER w60 AS min60, max(r) OVER w60 AS max60,
           count(CASE WHEN r < 0 THEN r END) OVER w60 AS nloss60,
           stddev_pop(CASE WHEN r < 0 THEN r END) OVER w60 AS sdloss60,
           min(CASE WHEN r < 0 THEN r END) OVER w60 AS minloss60,
           max(CASE WHEN r < 0 THEN r END) OVER w60 AS maxloss60,
           count(r) OVER w20 AS n20, stddev_samp(r) OVER w20 AS sd20,
           lag(r, 1) OVER w AS lag_returns_1d, lag(r, 5) OVER w AS lag_returns_5d
    FROM ind_ewm
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
           w60 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
indicators AS (
    SELECT ticker, date, adj_close, volume, t, r AS daily_return, gain, loss, avg_gain, avg_loss,
           CASE WHEN avg_gain IS NULL OR avg_loss IS NULL THEN NULL
                WHEN avg_gain = 0 AND avg_loss = 0 THEN NULL
                WHEN avg_loss = 0 THEN CAST(100 AS DOUBLE)
                WHEN avg_gain = 0 THEN CAST(0 AS DOUBLE)
                ELSE 100.0::DOUBLE - 100.0::DOUBLE / (1.0::DOUBLE + avg_gain / avg_loss) END AS rsi,
           CASE WHEN r IS NOT NULL AND n60 >= 20 THEN
                CASE WHEN min60 = max60 THEN CAST(0 AS DOUBLE) ELSE mean60 / sd60 * sqrt(252) END END AS sharpe_ratio,
           CASE WHEN r IS NOT NULL AND n60 >= 20 THEN
                CASE WHEN nloss60 = 0 OR minloss60 = maxloss60 THEN 1e9
                     ELSE mean60 / sdloss60 * sqrt(252) END END AS sortino_ratio,
           CASE WHEN n20 = 20 THEN sd20 * sqrt(252) END AS volatility,
           lag_returns_1d, lag_returns_5d
    FROM ind_win
)"""

LABEL_CTE = """
labels AS (
    SELECT ticker, date, fwd AS forward_return, CASE WHEN fwd > CAST(0.02 AS DOUBLE) THEN 1 ELSE 0 END AS target
    FROM (SELECT ticker, date,
                 lead(adj_close, 30) OVER (PARTITION BY ticker ORDER BY date) / adj_close - 1 AS fwd
          FROM rows WHERE adj_close IS NOT NULL) x
    WHERE fwd IS NOT NULL
)"""

FEATURE_CTE = """
features AS (
    SELECT i.date, i.sharpe_ratio, i.sortino_ratio, i.rsi, i.volatility, i.lag_returns_1d, i.lag_returns_5d,
           i.volume, i.ticker, l.target
    FROM indicators i JOIN labels l ON l.ticker = i.ticker AND l.date = i.date
    WHERE i.sharpe_ratio IS NOT NULL AND i.sortino_ratio IS NOT NULL AND i.rsi IS NOT NULL
      AND i.volatility IS NOT NULL AND i.lag_returns_1d IS NOT NULL AND i.lag_returns_5d IS NOT NULL
      AND i.volume IS NOT NULL
)"""



def with_ctes(*parts: str, body: str) -> str:
    """Join CTE fragments into one ``WITH`` statement ending in ``body``."""
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n" + body


def rows_from(name: str) -> str:
    """A CTE naming ``name`` as the ``rows`` relation the indicator fragments read."""
    return f"\nrows AS (SELECT ticker, date, adj_close, volume FROM {name})"

SCORE_CTES = """
latest AS (
    SELECT model_id, ticker, date, probability, prediction, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY model_id, ticker, date
                                     ORDER BY scored_at DESC, probability DESC NULLS LAST, prediction DESC) AS rn
        FROM signal_scores) s
    WHERE rn = 1
),
scored AS (
    SELECT l.model_id, l.ticker, l.date, b.target AS actual, l.prediction AS predicted,
           coalesce(l.probability, CAST(l.prediction AS DOUBLE)) AS score
    FROM latest l JOIN labels b ON b.ticker = l.ticker AND b.date = l.date
),
bt AS (
    SELECT model_id, date, ticker, CAST(score >= 0.5 AS INTEGER) AS predicted_opportunity,
           actual AS actual_outcome, score AS probability_of_opportunity,
           CASE WHEN score >= 0.5 AND actual = 1 THEN CAST(0.02 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END
               AS daily_strategy_return
    FROM scored
),
daily AS (
    SELECT model_id, date, sum(daily_strategy_return) AS portfolio_return,
           count(*) FILTER (WHERE daily_strategy_return > 0) AS hits, count(*) AS rows
    FROM bt GROUP BY model_id, date
),
curve AS (
    SELECT model_id, date, portfolio_return, log_growth,
           CASE WHEN log_growth <= CAST(709.782712893384 AS DOUBLE) THEN exp(log_growth) - 1 END
               AS cumulative_strategy_return
    FROM (SELECT model_id, date, portfolio_return,
                 sum(ln(1 + portfolio_return)) OVER (PARTITION BY model_id ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS log_growth
          FROM daily) c
),
counts AS (
    SELECT model_id,
           count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn,
           count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
           count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
           count(*) AS rows
    FROM scored GROUP BY model_id
),
auc AS (
    SELECT model_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
           CASE WHEN sum(pos) * sum(neg) > 0
                THEN sum(pos * (neg_below + neg / 2.0)) / CAST(sum(pos) * sum(neg) AS DOUBLE) END AS roc_auc
    FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY score
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
          FROM (SELECT model_id, score, count(*) FILTER (WHERE actual = 1) AS pos,
                       count(*) FILTER (WHERE actual = 0) AS neg
                FROM scored GROUP BY model_id, score) p) r
    GROUP BY model_id
)"""

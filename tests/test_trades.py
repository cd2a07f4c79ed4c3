"""Trades, their equity curve, score monitoring and trend indicators on small cases worked out by hand."""

import datetime as dt
import math

from helpers import day, panel_rows
from tidemark.operators import metrics as M
from tidemark.operators import trades as TR
from tidemark.operators.trend import trend_indicators

NOON = dt.datetime(2020, 1, 1, 12)
LATEST = "model_id long, ticker string, date date, probability double, prediction int, scored_at timestamp"


def _scores(spark, rows):
    return spark.createDataFrame([(m, t, day(i), p, c, NOON + dt.timedelta(days=s)) for m, t, i, p, c, s in rows], LATEST)


def test_one_open_trade_per_ticker(spark):
    # Bars of A by day: 0, 1, 3, 4, 5, 6; day 2 has no price.
    panel = panel_rows(spark, {"A": [10, 11, None, 12, 15, 12, 18], "B": [5, 5, 5, 5, 5, 5, 5]})
    latest = _scores(spark, [(1, "A", 0, 0.9, 1, 9), (1, "A", 1, 0.9, 1, 9), (1, "A", 3, None, 1, 9), (1, "A", 6, 0.9, 1, 9),
                             (1, "B", 2, 0.5, 0, 9), (2, "A", 1, 0.7, 1, 9), (2, "B", 1, 0.4, 0, 9)])
    trades = TR.trade_ledger(latest, panel, cost=0.1, bars=2)
    found = {(r.model_id, r.ticker, r.entry_date): r for r in trades.collect()}
    assert {k: r.exit_date for k, r in found.items()} == {
        (1, "A", day(0)): day(3), (1, "A", day(3)): day(5), (1, "B", day(2)): day(4), (2, "A", day(1)): day(4)}
    first = found[(1, "A", day(0))]
    assert math.isclose(first.gross_return, 0.2) and math.isclose(first.net_return, 1.2 * 0.81 - 1)

    curve = [r for r in TR.equity_curve(trades, panel, cost=0.1, bars=2).orderBy("model_id", "date").collect()]
    second = [r for r in curve if r.model_id == 2]
    assert [(r.date, r.positions) for r in second] == [(day(3), 1), (day(4), 1)]
    assert math.isclose(second[-1].cumulative_return, found[(2, "A", day(1))].net_return)
    assert math.isclose(second[0].drawdown, 12 / 11 * 0.9 - 1)
    assert max(r.drawdown for r in curve) <= 0


def test_trend_of_flat_and_rising_prices(spark):
    rows = trend_indicators(panel_rows(spark, {"F": [7.3] * 40, "R": range(1, 41)})).orderBy("ticker", "date").collect()
    flat, rising = rows[:40], rows[40:]
    assert [r.macd for r in flat] == [None] * 25 + [0.0] * 15
    assert [r.macd_signal for r in flat] == [None] * 33 + [0.0] * 7
    assert all(r.bollinger_upper == r.bollinger_lower == r.bollinger_middle for r in flat[19:])
    assert rising[18].bollinger_middle is None and rising[19].bollinger_middle == 10.5 and rising[30].macd > 0


def test_report_per_class(spark):
    counts = spark.createDataFrame([("test", 3, 1, 2, 4, 10)], "evaluation string, tn long, fp long, fn long, tp long, rows long")
    areas = spark.createDataFrame([("test", 0.75)], "evaluation string, roc_auc double")
    negative, positive = M.class_report(counts, areas).orderBy("actual_class").collect()
    assert (negative.support, negative.predicted_0, negative.precision, negative.recall) == (4, 3, 0.6, 0.75)
    assert (positive.support, positive.predicted_1, positive.precision, positive.accuracy) == (6, 4, 0.8, 0.7)
    assert math.isclose(positive.f1, 8 / 11)

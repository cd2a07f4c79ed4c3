"""Small builders of test input."""

import datetime as dt


def day(i: int, start: dt.date = dt.date(2020, 1, 1)) -> dt.date:
    """The i-th consecutive calendar day from ``start``."""
    return start + dt.timedelta(days=i)


def panel_rows(spark, series: dict, volume: int = 1000):
    """A long panel DataFrame from {ticker: [price or None, ...]} on consecutive days."""
    rows = [(t, day(i), None if p is None else float(p), volume) for t, prices in series.items()
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "ticker string, date date, adj_close double, volume bigint")

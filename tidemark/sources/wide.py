"""The wide quote sheet layout: ``date`` then one ``<field>__<ticker>`` column per field and ticker.

The sheet's columns are read from its schema on the driver (the schema is
bounded by the number of fields times tickers, never by rows); the rows are
turned long with one ``inline`` over an array of per-ticker structs, a single
narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tidemark.functions.prices import nan_to_null

#: Quote fields of the sheet and their long-layout types.
QUOTE_FIELDS = {"open": "double", "high": "double", "low": "double", "close": "double",
                "adj_close": "double", "volume": "bigint"}
SEPARATOR = "__"
SINGLE_TICKER = "SINGLE_TICKER"


def sheet_tickers(sheet: DataFrame) -> list[str]:
    """Tickers named by the sheet's ``<field>__<ticker>`` columns, in first-seen order."""
    seen: list[str] = []
    for name in sheet.columns:
        field, sep, ticker = name.partition(SEPARATOR)
        if sep and field in QUOTE_FIELDS and ticker not in seen:
            seen.append(ticker)
    return seen


def _field_value(sheet: DataFrame, field: str, ticker: str, kind: str):
    name = f"{field}{SEPARATOR}{ticker}"
    if name not in sheet.columns:
        return F.lit(None).cast(kind)
    c = F.col(f"`{name}`")
    if isinstance(sheet.schema[name].dataType, (DoubleType, FloatType)):
        c = nan_to_null(c)
    return c.cast(kind)


def wide_to_long(sheet: DataFrame, fields=tuple(QUOTE_FIELDS)) -> DataFrame:
    """One row per (date, ticker) of the sheet, all-NULL rows included; NaN becomes NULL."""
    tickers = sheet_tickers(sheet)
    structs = [F.struct(F.lit(t).alias("ticker"),
                        *[_field_value(sheet, f, t, QUOTE_FIELDS[f]).alias(f) for f in fields])
               for t in tickers]
    long = sheet.select("date", F.inline(F.array(*structs)))
    return long.select("ticker", "date", *fields)


def numeric_columns(sheet: DataFrame) -> DataFrame:
    """The date and every numeric column, in table order, values untouched."""
    keep = [f.name for f in sheet.schema.fields if isinstance(f.dataType, NumericType)]
    return sheet.select("date", *[F.col(f"`{c}`") for c in keep])


def single_series_input(series: DataFrame, ticker: str = SINGLE_TICKER) -> DataFrame:
    """A flat (date, adjusted close, volume) series as a one-ticker panel.

    Accepts ``adj_close``/``volume`` or the download library's ``Adj Close``/``Volume``
    names; a series lacking either is an error.
    """
    cols = set(series.columns)
    adj = next((c for c in ("adj_close", "Adj Close") if c in cols), None)
    vol = next((c for c in ("volume", "Volume") if c in cols), None)
    if adj is None or vol is None:
        raise ValueError(f"a single series needs an adjusted close and a volume column; got {series.columns}")
    return series.select(F.lit(ticker).alias("ticker"), "date",
                         nan_to_null(F.col(f"`{adj}`").cast("double")).alias("adj_close"),
                         F.col(f"`{vol}`").cast("bigint").alias("volume"))

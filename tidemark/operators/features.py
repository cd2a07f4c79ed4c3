"""The labelled feature table: seven features and the 30-bar label per ticker and day.

One lazy plan: (optionally) align every ticker to the market calendar, compute
the indicators over the ticker window, attach the forward label from the same
window partitioning, and keep only complete, labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.operators.indicators import DEFAULT_PARAMS, IndicatorParams, with_indicators
from tidemark.operators.labels import (
    LABEL_HORIZON, LABEL_THRESHOLD, forward_return_column, label_end_column, target_column)
from tidemark.operators.panel import align_calendar

#: The seven model features, in table order.
FEATURE_COLUMNS = ["sharpe_ratio", "sortino_ratio", "rsi", "volatility",
                   "lag_returns_1d", "lag_returns_5d", "volume"]
#: Column order of the feature table (and of its CSV form): date first.
FEATURE_TABLE_COLUMNS = ["date"] + FEATURE_COLUMNS + ["ticker", "target"]
#: Identifier and label columns, never features.
NON_FEATURE_COLUMNS = ["date", "ticker", "target"]


def combine_features(rows: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """The seven features of every row side by side, NULLs kept."""
    ind = with_indicators(rows, params)
    return ind.select("ticker", "date", *FEATURE_COLUMNS)


def drop_incomplete_rows(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Rows whose features are all present (removes each ticker's warm-up)."""
    return features.na.drop(how="any", subset=list(columns))


def labelled_features(rows: DataFrame, params: IndicatorParams = DEFAULT_PARAMS,
                      horizon: int = LABEL_HORIZON, threshold: float = LABEL_THRESHOLD,
                      with_label_end: bool = False) -> DataFrame:
    """Complete, labelled feature rows from (ticker, date, adj_close, volume) rows.

    Indicators count the given rows (aligned or not); the label counts priced
    rows only. Output columns follow ``FEATURE_TABLE_COLUMNS``; with
    ``with_label_end`` a ``label_end`` column gives the date of the bar the
    label looks at, for time-ordered validation without look-ahead.
    """
    ind = with_indicators(rows, params)
    extra = [label_end_column(horizon).alias("label_end")] if with_label_end else []
    labelled = ind.select("*", target_column(forward_return_column(horizon), threshold).alias("target"), *extra)
    complete = drop_incomplete_rows(labelled, FEATURE_COLUMNS + ["target"])
    return complete.select(*FEATURE_TABLE_COLUMNS, *(["label_end"] if with_label_end else []))


def feature_table(panel: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Labelled feature rows on the shared market calendar (missing bars become empty rows)."""
    return labelled_features(align_calendar(panel), params)


def feature_table_own_calendar(panel: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Labelled feature rows with each ticker on its own calendar."""
    return labelled_features(panel, params)


def dataset_summary(features: DataFrame) -> DataFrame:
    """Rows, feature columns, tickers, classes and positives of a labelled feature table."""
    n_features = len([c for c in features.columns if c not in NON_FEATURE_COLUMNS])
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(n_features).cast("int").alias("feature_columns"),
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct("target").alias("classes"),
        F.count(F.when(F.col("target") == 1, 1)).alias("positives"),
    )


def preview_rows(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by (ticker, date); a distributed top-k, not a full sort."""
    cols = ["ticker", "date"] + FEATURE_COLUMNS + ["target"]
    return features.select(*cols).orderBy("ticker", "date").limit(n)


def label_balance_by_ticker(features: DataFrame) -> DataFrame:
    """Labelled rows per ticker and the share labelled 1."""
    agg = features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("target") == 1, 1)).alias("positives"),
    )
    return agg.select("ticker", "rows", "positives", (F.col("positives") / F.col("rows")).alias("share"))


def feature_matrix(features: DataFrame) -> DataFrame:
    """ticker, date, the feature values as an array of doubles (table order), label as double.

    Any extra numeric column joins the features; date, ticker and target never do.
    """
    numeric = [f.name for f in features.schema.fields
               if f.name not in NON_FEATURE_COLUMNS and isinstance(f.dataType, NumericType)]
    arr = F.array(*[F.col(c).cast("double") for c in numeric])
    return features.select("ticker", "date", arr.alias("features"), F.col("target").cast("double").alias("label"))

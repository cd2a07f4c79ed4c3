"""Forward returns and the binary label.

The label of a priced bar looks at the ticker's 30th next *priced* bar, so
gaps are skipped and the horizon counts bars, not days. Ordering each ticker's
rows by ``(adj_close IS NULL, date)`` puts every priced row before every
unpriced one; ``lead`` over that order then reaches the 30th next priced row
without filtering, so the label shares the ticker exchange of the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL_HORIZON = 30
LABEL_THRESHOLD = 0.02


def forward_return_column(horizon: int = LABEL_HORIZON) -> Column:
    """``p(k + horizon) / p(k) - 1`` over priced rows; NULL on unpriced rows and the last ``horizon``."""
    priced_first = Window.partitionBy("ticker").orderBy(F.col("adj_close").isNull(), F.col("date"))
    p = F.col("adj_close")
    return F.when(p.isNotNull(), F.try_divide(F.lead(p, horizon).over(priced_first), p) - 1)


def label_end_column(horizon: int = LABEL_HORIZON) -> Column:
    """Date of the priced bar ``horizon`` priced bars ahead (the bar the label looks at)."""
    priced_first = Window.partitionBy("ticker").orderBy(F.col("adj_close").isNull(), F.col("date"))
    return F.when(F.col("adj_close").isNotNull(), F.lead("date", horizon).over(priced_first))


def target_column(forward: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """1 if the forward return exceeds the threshold, 0 if not, NULL without a horizon."""
    return F.when(forward.isNotNull(), (forward > F.lit(threshold)).cast("int"))


def forward_return(panel: DataFrame, horizon: int = LABEL_HORIZON) -> DataFrame:
    """Forward return of every priced panel row; unpriced rows are not output."""
    out = panel.select("ticker", "date", "adj_close", forward_return_column(horizon).alias("forward_return"))
    return out.where(F.col("adj_close").isNotNull())


def threshold_label(panel: DataFrame, horizon: int = LABEL_HORIZON,
                    threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Labelled priced rows: ticker, date, forward_return, target; rows without a horizon dropped."""
    fwd = forward_return(panel, horizon)
    return fwd.where(F.col("forward_return").isNotNull()).select(
        "ticker", "date", "forward_return", target_column(F.col("forward_return"), threshold).alias("target"))


def attach_labels(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Every panel row with the target of the label row of the same ticker *and* date."""
    return panel.join(labels.select("ticker", "date", "target"), ["ticker", "date"], "left") \
        .select("ticker", "date", "adj_close", "target")

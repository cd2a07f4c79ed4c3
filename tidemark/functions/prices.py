"""Price validity rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(POS_INF)) & (c != F.lit(NEG_INF))


def is_valid_price(c) -> Column:
    """A usable adjusted close: finite and strictly positive."""
    c = _col(c)
    return is_finite(c) & (c > 0)


def clean_price(c) -> Column:
    """The price where it is valid, else NULL (NaN, infinities, zero and negatives)."""
    c = _col(c)
    return F.when(is_valid_price(c), c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)

"""Sharpe and Sortino ratios, written once for both aggregates and windows.

Each builder takes the return column and an optional window. Without a window
the expression is an aggregate for ``groupBy().agg``; with one it is evaluated
over that frame. The formulas keep two deliberate quirks of the original
signal workload:

* Sharpe divides the mean excess return by the *population* deviation.
* Sortino divides by the population deviation of the losing returns around
  their own mean (not the shortfall below the target), and returns the
  sentinel 1e9 when there are no losses or they do not vary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

#: Trading days per year, the annualisation factor of both ratios.
PERIODS_PER_YEAR = 252
#: Returned by the Sortino ratio when the losses have no spread.
NO_DOWNSIDE_SENTINEL = 1e9


def _over(c: Column, window: WindowSpec | None) -> Column:
    return c.over(window) if window is not None else c


def sharpe_of(n: Column, mean_excess: Column, spread: Column, lo: Column, hi: Column,
              periods: int = PERIODS_PER_YEAR) -> Column:
    """Annualised Sharpe ratio from the returns' count, mean excess, population deviation and range."""
    return (F.when(n == 0, F.lit(0.0))
            .when(n == 1, F.lit(None).cast("double"))
            .when(lo == hi, F.lit(0.0))
            .otherwise(mean_excess / spread * F.lit(math.sqrt(periods))))


def sortino_of(n: Column, mean_excess: Column, n_loss: Column, loss_spread: Column, lo: Column, hi: Column,
               periods: int = PERIODS_PER_YEAR) -> Column:
    """Annualised Sortino ratio from the returns' count and mean excess, and the losses' count, deviation and range."""
    return (F.when(n == 0, F.lit(0.0))
            .when((n_loss == 0) | (lo == hi), F.lit(NO_DOWNSIDE_SENTINEL))
            .otherwise(mean_excess / loss_spread * F.lit(math.sqrt(periods))))


def sharpe(returns: Column, risk_free_rate: float = 0.0, window: WindowSpec | None = None,
           periods: int = PERIODS_PER_YEAR) -> Column:
    """Annualised Sharpe ratio of the non-NULL returns.

    No values give 0.0, a single value gives NULL, constant values give 0.0.
    """
    n = _over(F.count(returns), window)
    mean_excess = _over(F.avg(returns - F.lit(risk_free_rate / periods)), window)
    spread = _over(F.stddev_pop(returns), window)
    lo = _over(F.min(returns), window)
    hi = _over(F.max(returns), window)
    return sharpe_of(n, mean_excess, spread, lo, hi, periods)


def sortino(returns: Column, risk_free_rate: float = 0.0, target_return: float = 0.0,
            window: WindowSpec | None = None, periods: int = PERIODS_PER_YEAR) -> Column:
    """Annualised Sortino ratio of the non-NULL returns, with the 1e9 sentinel."""
    losses = F.when(returns < F.lit(target_return), returns)
    n = _over(F.count(returns), window)
    mean_excess = _over(F.avg(returns - F.lit(risk_free_rate / periods)), window)
    n_loss = _over(F.count(losses), window)
    loss_spread = _over(F.stddev_pop(losses), window)
    lo = _over(F.min(losses), window)
    hi = _over(F.max(losses), window)
    return sortino_of(n, mean_excess, n_loss, loss_spread, lo, hi, periods)


def annualised_volatility(returns: Column, window: WindowSpec | None = None,
                          periods: int = PERIODS_PER_YEAR) -> Column:
    """Sample deviation of the returns times the square root of the periods per year."""
    return _over(F.stddev_samp(returns), window) * F.lit(math.sqrt(periods))

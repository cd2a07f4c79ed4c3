"""Exponentially weighted means over a whole per-key history, with window functions.

The mean at row t (t counted from 0 within the key) is

    sum(q^i * x[t-i] for i in 0..t) / sum(q^i for i in 0..t),   q = 1 - 1/window

i.e. every row from the start counts, rather than a recursion seeded by a
simple mean. Spark has no recursive window function, and the closed form
``q^t * running_sum(x * q^-t)`` overflows a double after a few thousand rows.
So the history is cut into blocks of ``B`` rows, each with its own scale:

1. ``local(t) = q^j * running_sum(x * q^-j)`` within the block, ``j = t mod B``;
2. at each block end the carried numerator is ``local + q^B * local_of_previous_block_end``;
3. ``N(t) = local(t) + q^(j+1) * carry`` where carry is the last earlier block end's value.

Terms older than two blocks are dropped; their weight is below ``q^(2B)``,
about 1e-260 for the default block size, so values match the plain
recursion to double precision for histories of any length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest exponent used in the per-block rescaling, kept well inside the double range.
_MAX_SCALE_EXPONENT = 300.0


def decay(window: float) -> float:
    """Weight ratio q of consecutive rows for a centre-of-mass of ``window - 1``."""
    return 1.0 - 1.0 / window


def block_size(window: float) -> int:
    """Rows per rescaling block: as many as keep ``q^-B`` below ``e^300``."""
    q = decay(window)
    if q <= 0.0:
        return 1
    return max(1, int(_MAX_SCALE_EXPONENT / -math.log(q)))


def mean_of_sum(total: Column, window: float, t: Column) -> Column:
    """The mean at row ``t`` from its decayed sum; NULL for the first ``window - 1`` rows of a key."""
    q = decay(window)
    denominator = (F.lit(1.0) - F.pow(F.lit(q), t + 1)) / F.lit(1.0 - q) if q > 0.0 else F.lit(1.0)
    return F.when(t >= F.lit(window - 1), total / denominator)


def with_ewm_means(df: DataFrame, columns: dict[str, str], window: float, key: str = "ticker",
                   t: str = "t") -> DataFrame:
    """Add one exponentially weighted mean per entry of ``columns`` (output name -> input column).

    ``t`` must be the zero-based row number within ``key``. Inputs must be
    non-NULL. The mean is NULL for the first ``window - 1`` rows of a key.
    """
    sums = with_decayed_sums(df, {f"_ewm_sum_{out}": src for out, src in columns.items()}, window, key, t)
    means = [mean_of_sum(F.col(f"_ewm_sum_{out}"), window, F.col(t)).alias(out) for out in columns]
    return sums.select("*", *means).drop(*[f"_ewm_sum_{out}" for out in columns])


def with_decayed_sums(df: DataFrame, columns: dict[str, str], window: float, key: str = "ticker",
                      t: str = "t") -> DataFrame:
    """Add the sum of each input over a key's rows so far, in which a row weighs ``1 - 1 / window`` of the next."""
    q = decay(window)
    tc = F.col(t)
    if q <= 0.0:
        return df.select("*", *[F.col(src).alias(out) for out, src in columns.items()])

    size = block_size(window)
    j = F.pmod(tc, F.lit(size))
    blk = F.floor(tc / F.lit(size))
    by_block = Window.partitionBy(key, "_ewm_block").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    # Blocks follow each other, so both windows share one order of the rows.
    by_key = Window.partitionBy(key).orderBy("_ewm_block", t)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)

    staged = df.select("*", j.alias("_ewm_j"), blk.alias("_ewm_block"))
    jc = F.col("_ewm_j")
    local_cols = []
    for out, src in columns.items():
        scaled = F.col(src) * F.pow(F.lit(q), -jc)
        local_cols.append((F.pow(F.lit(q), jc) * F.sum(scaled).over(by_block)).alias(f"_ewm_local_{out}"))
    staged = staged.select("*", *local_cols)

    end_cols = []
    for out in columns:
        local = F.col(f"_ewm_local_{out}")
        prev_end = F.coalesce(F.lag(local, size).over(by_key), F.lit(0.0))
        end_cols.append(F.when(jc == F.lit(size - 1), local + F.lit(q ** size) * prev_end)
                        .alias(f"_ewm_end_{out}"))
    staged = staged.select("*", *end_cols)

    sum_cols = []
    for out in columns:
        carry = F.coalesce(F.last(F.col(f"_ewm_end_{out}"), ignorenulls=True).over(before), F.lit(0.0))
        sum_cols.append((F.col(f"_ewm_local_{out}") + F.pow(F.lit(q), jc + 1) * carry).alias(out))
    staged = staged.select("*", *sum_cols)
    helpers = ["_ewm_j", "_ewm_block"] + [f"_ewm_{kind}_{out}" for out in columns for kind in ("local", "end")]
    return staged.drop(*helpers)

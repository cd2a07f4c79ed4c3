"""Moments of the last rows of a key, with the same work per row however many rows they cover.

A sliding frame is read anew for each row. Here a key's rows are cut into blocks as long as
the frame. The last rows up to any row are then the end of one block and the start of the
next; both come from running aggregates, and their moments are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(value: Column, key: str, order: Column) -> Column:
    w = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.struct(F.count(value).over(w).alias("n"), F.avg(value).over(w).alias("mean"),
                    F.var_pop(value).over(w).alias("variance"), F.min(value).over(w).alias("lo"),
                    F.max(value).over(w).alias("hi"))


def _combined(a: Column, b: Column) -> Column:
    """Moments of two groups of values together; ``a`` may be NULL, and either may be without values."""
    n = a["n"] + b["n"]
    shift = b["mean"] - a["mean"]
    mean = a["mean"] + shift * b["n"] / n
    variance = (a["n"] * a["variance"] + b["n"] * b["variance"] + shift * shift * a["n"] * b["n"] / n) / n
    lo, hi = F.least(a["lo"], b["lo"]), F.greatest(a["hi"], b["hi"])
    both = F.struct(n.alias("n"), mean.alias("mean"), F.when(lo == hi, 0.0).otherwise(variance).alias("variance"),
                    lo.alias("lo"), hi.alias("hi"))
    return F.when(F.coalesce(a["n"], F.lit(0)) == 0, b).when(b["n"] == 0, a).otherwise(both)


def with_trailing_moments(rows: DataFrame, values: dict[str, Column], size: int, key: str = "ticker",
                          order: str = "date") -> DataFrame:
    """Add, per output name, the moments of a value over the key's last ``size`` rows, the row itself included.

    Each is a struct of ``n``, ``mean``, ``variance`` (of the population), ``lo`` and ``hi``
    of the non-NULL values; all but ``n`` are NULL without any.
    """
    row = F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    staged = rows.select("*", row.alias("_row"), *[v.alias(f"_value_{out}") for out, v in values.items()])
    staged = staged.select("*", F.floor(F.col("_row") / size).alias("_block"))
    for part, direction in (("end", F.desc("_row")), ("start", F.asc("_row"))):
        staged = staged.select("*", *[_running(F.col(f"_value_{out}"), key, direction).alias(f"_{part}_{out}") for out in values])
    # Blocks follow each other, so this is the order that the rows are in already.
    by_key = Window.partitionBy(key).orderBy("_block", "_row")
    # The last row of a block has all its frame in that block.
    split = F.col("_row") % size != size - 1
    staged = staged.select("*", *[F.when(split, F.lag(f"_end_{out}", size - 1).over(by_key)).alias(f"_before_{out}") for out in values])
    return staged.select(*rows.columns, *[_combined(F.col(f"_before_{out}"), F.col(f"_start_{out}")).alias(out) for out in values])

"""Exact positions and running totals within very large groups, without one task per group.

``row_number()`` or a running ``sum`` over ``Window.partitionBy(g)`` sends a
whole group to one task. When a group can be as large as the table (a model's
backtest, a class of the training set), the rows are instead range-partitioned
on (group, order) and the range partitions are frozen with a reliable
checkpoint. Each partition then numbers its own rows, per-partition counts
(a table bounded by groups + partitions) give each partition's offset inside
its group, and a join adds the offset back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _range_frozen(df: DataFrame, groups: Sequence[str], order: Sequence, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mid"))
    return ranged.checkpoint(eager=True)


def row_positions(df: DataFrame, groups: Sequence[str], order: Sequence, name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed order; pass a
    unique key to make positions deterministic. Result rows keep the range
    order of (group, order).
    """
    frozen = _range_frozen(df, groups, order, partitions)
    per_part = frozen.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*groups, "_part", "_first",
                              F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = frozen.join(offsets, [*groups, "_part"])
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return joined.select(*df.columns, pos.cast("bigint").alias(name))


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence, values: dict[str, Column | str],
                   inclusive: bool = False, partitions: int | None = None) -> DataFrame:
    """Add, per output name, the running sum of a value over rows ordered within each group.

    ``inclusive=False`` sums the strictly earlier rows (0 for a group's first
    row). Within a range partition the sum is a window over (group, partition),
    bounded by the partition size; earlier partitions contribute their totals.
    """
    frozen = _range_frozen(df, groups, order, partitions)
    vals = {out: (F.col(v) if isinstance(v, str) else v) for out, v in values.items()}
    staged = frozen.select("*", *[v.alias(f"_v_{out}") for out, v in vals.items()])
    frame_end = 0 if inclusive else -1
    local_w = Window.partitionBy(*groups, "_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, frame_end)
    local = staged.select("*", *[F.coalesce(F.sum(f"_v_{out}").over(local_w), F.lit(0)).alias(f"_l_{out}")
                                 for out in vals])
    per_part = staged.groupBy(*groups, "_part").agg(*[F.sum(f"_v_{out}").alias(f"_t_{out}") for out in vals])
    w = (Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*groups, "_part",
                              *[F.coalesce(F.sum(f"_t_{out}").over(w), F.lit(0)).alias(f"_o_{out}") for out in vals])
    joined = local.join(offsets, [*groups, "_part"])
    return joined.select(*df.columns, *[(F.col(f"_o_{out}") + F.col(f"_l_{out}")).alias(out) for out in vals])

"""Seeded train/test splits of the labelled rows, exact in size and independent of row order.

Each row gets a 64-bit hash of (seed, ticker, date); rows are ranked by it
within their class (stratified) or overall (random), and a class's first
``train seats`` rows go to training. Ranking uses the distributed positions of
``tidemark.operators.ordering``, so a class holding most of the rows is still
numbered by many tasks. Only the per-class counts (one row per class) reach
the driver, to compute the seat quotas.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import row_positions


@dataclass(frozen=True)
class SplitParams:
    test_share: float = 0.2
    seed: int = 42


DEFAULT_SPLIT = SplitParams()


def test_size(n: int, test_share: float) -> int:
    """Rows of the test side: ``ceil(test_share * n)`` in exact decimal arithmetic.

    The share is taken as written (0.2, not its binary approximation), so 15
    rows give 3 test rows rather than the 4 a float product would round up to.
    """
    return int(math.ceil(Decimal(repr(test_share)) * n))


def train_quotas(class_counts: dict[int, int], n_train: int) -> dict[int, int]:
    """Train seats per class in proportion to its size; leftovers go by largest remainder.

    Class c first gets ``floor(n_train * n_c / n)``; remaining seats go one each
    to the classes with the largest fractional parts, equal parts to the
    smaller class label first.
    """
    n = sum(class_counts.values())
    seats = {c: (n_train * k) // n for c, k in class_counts.items()}
    left = n_train - sum(seats.values())
    order = sorted(class_counts, key=lambda c: (-((n_train * class_counts[c]) % n), c))
    for c in order[:left]:
        seats[c] += 1
    return seats


def _hash_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("ticker"), F.col("date"))


def class_counts(rows: DataFrame, label: str = "target") -> dict[int, int]:
    """Rows per class, collected to the driver (one row per class)."""
    return {r[0]: r[1] for r in rows.groupBy(label).count().collect()}


def stratification_possible(counts: dict[int, int], test_share: float) -> bool:
    n = sum(counts.values())
    n_test = test_size(n, test_share)
    k = len(counts)
    return min(counts.values()) >= 2 and n - n_test >= k and n_test >= k


def _assign(rows: DataFrame, groups: list[str], seed: int, quota) -> DataFrame:
    """All input columns plus ``split``: a row is 'train' when its hash rank is within the quota."""
    keyed = rows.select("*", _hash_key(seed).alias("_h"))
    ranked = row_positions(keyed, groups, ["_h", "ticker", "date"], name="_pos")
    return ranked.select(*rows.columns, F.when(F.col("_pos") <= quota, "train").otherwise("test").alias("split"))


def random_split(rows: DataFrame, params: SplitParams = DEFAULT_SPLIT, counts: dict[int, int] | None = None) -> DataFrame:
    """Exactly ``ceil(test_share * n)`` rows to 'test', chosen by the seeded hash, regardless of class.

    Output: every input column plus ``split``.
    """
    counts = counts if counts is not None else class_counts(rows)
    n = sum(counts.values())
    if n == 0:
        raise ValueError("cannot split an empty table")
    n_train = n - test_size(n, params.test_share)
    return _assign(rows, [], params.seed, F.lit(n_train))


def stratified_split(rows: DataFrame, params: SplitParams = DEFAULT_SPLIT,
                     counts: dict[int, int] | None = None) -> DataFrame:
    """Seeded split keeping class shares; falls back to ``random_split`` when stratifying is impossible.

    Output: every input column plus ``split`` ('train' or 'test').
    """
    counts = counts if counts is not None else class_counts(rows)
    n = sum(counts.values())
    if n == 0:
        raise ValueError("cannot split an empty table")
    if not stratification_possible(counts, params.test_share):
        return random_split(rows, params, counts)
    n_train = n - test_size(n, params.test_share)
    seats = train_quotas(counts, n_train)
    quota = F.create_map(*[x for c, s in sorted(seats.items()) for x in (F.lit(c), F.lit(s))])[F.col("target")]
    return _assign(rows, ["target"], params.seed, quota)


def class_distribution(split: DataFrame) -> DataFrame:
    """Rows and share of each class overall ('all') and within 'train' and 'test'."""
    per = split.groupBy("split", "target").agg(F.count(F.lit(1)).alias("rows"))
    overall = split.groupBy("target").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("all").alias("split"), "target", "rows")
    both = per.unionByName(overall)
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("split"))
    return both.select("split", "target", "rows", share.alias("share"))


def balanced_weights(train: DataFrame, label: str = "target") -> DataFrame:
    """Class weights ``n / (k * n_c)`` of the training rows, one row per class present."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return per.select(F.col(label).alias("target"), "rows", (n / (k * F.col("rows"))).alias("weight"))


def with_class_weights(train: DataFrame, weights: DataFrame, label: str = "target") -> DataFrame:
    """Attach each training row's class weight (the weight table has one row per class)."""
    return train.join(F.broadcast(weights.select(F.col("target").alias(label), "weight")), label)

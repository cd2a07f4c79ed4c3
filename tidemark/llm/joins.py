"""Joins for keys that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_crowded(rows: DataFrame, table: DataFrame, key: str, times: str) -> DataFrame:
    """``rows`` joined with the one row of ``table`` for their ``key``; ``times`` says how many rows have it.

    At most 10,000 keys can each hold over a ten-thousandth of all rows. These go to
    every executor, and their rows stay where they are; only the others are shuffled.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    crowded = F.col(times) * 10_000 > total
    here = F.broadcast(table.where(crowded))
    elsewhere = rows.join(F.broadcast(table.where(crowded).select(key)), key, "left_anti")
    return rows.join(here, key).unionByName(elsewhere.join(table.where(~crowded), key))

"""Joining totals of groups back to rows when one group may hold a large part of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_SHARE = 1000  # a group is large if it holds over one row in so many


def join_totals(rows: DataFrame, totals: DataFrame, key: str, count: str) -> DataFrame:
    """rows with the other columns of totals (key, count, ...), which has one row
    for each key of rows and its number of rows; null is a key like any other.

    There can be at most LARGE_SHARE large groups, so their totals are broadcast
    and their rows stay where they are. Only rows of small groups are shuffled."""
    named = totals.withColumnRenamed(key, "_group")
    is_large = F.col(count) * LARGE_SHARE > (named.agg(F.sum(count)).first()[0] or 0)
    same = F.col(key).eqNullSafe(F.col("_group"))
    large = F.broadcast(named.where(is_large))
    rest = rows.join(large, same, "left_anti").join(named.where(~is_large), same)
    return rows.join(large, same).union(rest).drop("_group")

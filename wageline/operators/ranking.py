"""Top-k groups by a summed measure, with ties broken by the smaller key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,2)"


def group_sums(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """``key`` and the exact sum of ``value`` per key (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.sum(value).cast(SUM_TYPE).alias(alias or value))


def top_k(sums: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows of ``sums`` with the largest ``value``, ties to the smaller ``key``.

    Planned as a single TakeOrderedAndProject: each task keeps its own best k,
    so at most k rows per task reach the final merge.
    """
    return sums.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def top_groups(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Keys of the ``k`` groups with the largest summed ``value``; at most k rows."""
    return top_k(group_sums(df, key, value, "_group_total"), key, "_group_total", k).select(key)


def rows_of_top_groups(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Every row of ``df`` whose group is among the top ``k`` by summed ``value``.

    The top-k table has at most k rows, so it is broadcast for the semi-join.
    """
    return df.join(F.broadcast(top_groups(df, key, value, k)), key, "left_semi").select(*df.columns)

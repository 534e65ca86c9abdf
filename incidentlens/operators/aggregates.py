"""Grouped measures over any table.

Every aggregate here is decomposable (count, sum, min, max), so Spark
computes a partial aggregate in each map task before the shuffle: a hot key
costs one row per task in the exchange, not one row per record.  Means are
an exact sum divided once by the count, never a mean of means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.parsing import mean


def group_count(df: DataFrame, keys: Sequence[str], name: str = "incidents") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], column: str, name: str = "total") -> DataFrame:
    """Exact sum of a measure per key (integers as long, decimals as decimal)."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, name: str = "avg") -> DataFrame:
    """Mean of a measure per key: the exact sum over the row count, as a double."""
    return df.groupBy(*keys).agg(mean(F.sum(column), F.count(F.lit(1))).alias(name))


def group_max(df: DataFrame, keys: Sequence[str], column: str, name: str = "max", floor=None) -> DataFrame:
    """Largest value per key, raised to ``floor`` when it lies below it."""
    top = F.max(column)
    if floor is not None:
        top = F.greatest(top, F.lit(floor))
    return df.groupBy(*keys).agg(top.alias(name))


def group_summary(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Several measures over the same rows in one aggregation pass."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def regroup_totals(summary: DataFrame, keys: Sequence[str], column: str, name: str = "total") -> DataFrame:
    """Re-aggregates an already summarised table to a coarser key."""
    return summary.groupBy(*keys).agg(F.sum(column).alias(name))

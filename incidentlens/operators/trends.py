"""Trends across periods: endpoints, series and growth per group.

The input is a per-period count table (one row per group and period), so
each group holds at most one row per observed period and collecting its
series stays small however many records fed the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RISING = "▲"
FALLING = "▼"


def trend_direction(growth: Column) -> Column:
    """``▲`` for growth of zero or more, otherwise ``▼``."""
    return F.when(growth >= 0, F.lit(RISING)).otherwise(F.lit(FALLING))


def period_growth(first: Column, last: Column) -> Column:
    """Percent change from the first to the last value."""
    return (last - first).cast("double") / first * 100


def trend_summary(
    counts: DataFrame,
    keys: Sequence[str],
    period: str = "year",
    value: str = "incidents",
    min_periods: int = 2,
) -> DataFrame:
    """Per group seen in at least ``min_periods`` periods: period range, total,
    endpoint values, growth, direction and the series of observed periods.
    """
    summary = counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_periods"),
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"),
        F.sum(value).alias("incidents"),
        F.min_by(value, period).alias("first_count"),
        F.max_by(value, period).alias("last_count"),
        F.array_sort(F.collect_list(F.struct(F.col(period).alias("year"), F.col(value).alias("incidents")))).alias("yearly"),
    )
    growth = period_growth(F.col("first_count"), F.col("last_count"))
    return (
        summary.filter(F.col("_periods") >= min_periods)
        .withColumn("growth_pct", growth)
        .withColumn("direction", trend_direction(F.col("growth_pct")))
        .select(*keys, "first_year", "last_year", "incidents", "first_count", "last_count", "growth_pct", "direction", "yearly")
    )

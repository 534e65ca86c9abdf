"""As-of joins: each event with the state that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, state_order: str, columns: Sequence[str], period: str = "month"
) -> DataFrame:
    """``events`` with the ``columns`` of the latest of their key's ``states``
    that began at or before ``event_time``; null where none did.

    States that begin together are ordered by ``state_order`` and the last one
    counts.  A null key or time matches nothing.  Events and states are merged
    in time order and the last state is carried forward, within each
    ``period`` first.  Only one state per key and period is carried on to the
    later ones, so the events of a busy key are spread over many tasks.
    """
    state = F.struct(F.col(state_time).alias("_time"), F.col(state_order).alias("_order"), *columns)
    known = states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull()).select(F.col(key).alias("_key"), state.alias("_state"))
    known = known.withColumn("_period", F.date_trunc(period, "_state._time"))
    placed = events.select(F.struct("*").alias("_event"), F.col(key).alias("_key"), F.date_trunc(period, event_time).alias("_period"), F.col(event_time).alias("_at"))
    merged = placed.unionByName(known.withColumn("_at", F.col("_state._time")), allowMissingColumns=True)

    # At one time states come before events.
    order = [F.col("_at"), F.col("_event").isNotNull(), F.col("_state._order")]
    inside = Window.partitionBy("_key", "_period").orderBy(*order)
    merged = merged.withColumn("_inside", F.last("_state", ignorenulls=True).over(inside)).where("_event IS NOT NULL")

    periods = placed.select("_key", "_period").distinct().unionByName(known.groupBy("_key", "_period").agg(F.max("_state").alias("_state")), allowMissingColumns=True)
    latest = periods.groupBy("_key", "_period").agg(F.max("_state").alias("_state"))
    before = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("_key", "_period", F.last("_state", ignorenulls=True).over(before).alias("_carried"))
    found = merged.join(carried, ["_key", "_period"], "left").withColumn("_found", F.coalesce("_inside", "_carried"))
    return found.select("_event.*", *[F.col(f"_found.{c}").alias(c) for c in columns])

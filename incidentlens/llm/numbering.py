"""Positions within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from incidentlens.llm.storage import save

# Rows aimed at in each numbered bucket.
BUCKET_ROWS = 50_000


def position_in_group(df: DataFrame, groups: Sequence[str], key: str, name: str) -> DataFrame:
    """``df`` with ``name``, a gapless position from 0 within each group.

    Each group is cut into buckets by a hash of ``key`` of its own, since the
    groups may themselves come from the plain hash; rows are numbered
    inside their bucket and moved up by the sizes of the buckets before it.
    ``df`` must be a saved table, and ``key`` must tell its rows apart for
    the positions to be the same in every run.
    """
    total = df.count()
    buckets = max(16, -(-total // BUCKET_ROWS))
    marked = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("bucket"), key), F.lit(buckets)))
    sizes = marked.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(key))
    return (
        marked.withColumn("_inside", inside)
        .join(starts, [*groups, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_start")
    )


def position_in_order(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """``df``, saved, with ``name``: the position from 0 of each row in its
    ``group`` (a long, not null) by ``order``.

    Rows are sorted over all tasks, so a group of any size is spread over
    several.  Each task numbers the rows it holds; only groups that continue
    from one task into the next, at most one for each task, are then moved up.
    """
    ordered = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ordered = ordered.withColumn("_task", F.spark_partition_id())
    place = ordered.columns.index(group)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            groups = batch.column(place).to_numpy()
            if not len(groups):
                continue
            first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            at = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
            if groups[0] == last:
                at[: first[1] if len(first) > 1 else len(at)] += seen
            last, seen = groups[-1], int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], names=[*batch.schema.names, "_at"])

    schema = StructType([*ordered.schema.fields, StructField("_at", LongType())])
    numbered = save(ordered.mapInArrow(number, schema), "numbered")
    ends = numbered.groupBy(group).agg(F.min("_task").alias("_first"), F.max("_task").alias("_last")).where("_first != _last")
    parts = numbered.join(F.broadcast(ends.select(group)), group).groupBy(group, "_task").agg((F.max("_at") + 1).alias("_size"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_task", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    moved = numbered.join(F.broadcast(starts), [group, "_task"], "left")
    return moved.withColumn(name, F.col("_at") + F.coalesce("_start", F.lit(0))).drop("_task", "_at", "_start")

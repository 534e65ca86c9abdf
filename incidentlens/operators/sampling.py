"""Exact-size, seeded, uniform stratified sampling without a per-stratum sort.

Each row gets a pseudo-random 64-bit key from a hash of the seed and its id.
A stratum of n rows must keep the k(n) rows with the smallest keys.  Rather
than sorting a whole stratum (one task for a hot stratum), rows are counted
per (stratum, key prefix) - a partial aggregate - which locates, per
stratum, the prefix bucket holding the k-th key.  Rows in lower buckets are
taken outright; only the rows of that one boundary bucket are ranked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.joins import lookup_join


def stratified_sample(
    df: DataFrame,
    stratum: str,
    row_id: str,
    size_of: Callable[[Column], Column],
    seed: int,
    prefix_bits: int = 20,
) -> DataFrame:
    """Rows of ``df`` forming, per stratum of n rows, a uniform random subset
    of exactly ``size_of(n)`` rows; the same seed gives the same subset."""
    keyed = df.withColumn("_u", F.xxhash64(F.lit(seed), F.col(row_id))).withColumn(
        "_bucket", F.shiftright(F.col("_u"), 64 - prefix_bits)
    )
    buckets = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_bucket")
    cum = buckets.withColumn("_through", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(stratum))
    )
    want = size_of(F.col("_n"))
    boundary = cum.filter((F.col("_through") >= want) & (F.col("_through") - F.col("_c") < want)).select(
        stratum, F.col("_bucket").alias("_edge"), (want - (F.col("_through") - F.col("_c"))).alias("_need")
    )
    marked = lookup_join(keyed, boundary, [stratum]).filter(F.col("_bucket") <= F.col("_edge"))
    inner = marked.filter(F.col("_bucket") < F.col("_edge"))
    edge_rows = marked.filter(F.col("_bucket") == F.col("_edge"))
    ranked = edge_rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_u", row_id))
    ).filter(F.col("_rank") <= F.col("_need")).drop("_rank")
    return inner.unionByName(ranked).drop("_u", "_bucket", "_edge", "_need")

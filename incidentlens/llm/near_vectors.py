"""Near-duplicate vectors by cosine, compared tile by tile within each label.

A tile holds at most two blocks of vectors.  It turns them to their principal
axes, so that the first few dimensions carry most of every product, and the
norms of what is left bound the rest: pairs that can't reach the threshold
are dropped before the remaining dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.components import connected_components
from incidentlens.llm.storage import save

# Vectors in a block; a tile compares two blocks in one task.
BLOCK_ROWS = 2048
# Leading dimensions read before the first pairs are dropped, as a share of all.
LEADING = 0.25


def principal_axes(x: np.ndarray) -> np.ndarray:
    """Orthonormal axes of the rows of ``x``, those with most weight first."""
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors with a product of at least
    ``threshold``, which decides on the vectors as given."""
    axes = principal_axes(np.concatenate([x, y]))
    lead = max(1, int(LEADING * x.shape[1]))
    px, py = x @ axes, y @ axes
    rest = np.outer(np.linalg.norm(px[:, lead:], axis=1), np.linalg.norm(py[:, lead:], axis=1))
    # The margin covers rounding in the turned vectors.
    i, j = np.nonzero(px[:, :lead] @ py[:, :lead].T + rest >= threshold - 1e-9)
    keep = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        keep[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
    return i[keep], j[keep]


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that it is connected to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    def compare(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        low, high = key[2], key[3]
        tile = tile.sort_values("node", ignore_index=True)
        x = np.stack(tile["vector"].to_numpy()).astype(np.float64)
        # Scaling by the largest part first keeps the squares in range.
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        first = np.flatnonzero(tile["block"] == low)
        second = np.flatnonzero(tile["block"] == high)
        i, j = near_pairs(x[first], x[second], threshold)
        i, j = first[i], second[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, i, copies[j])
        np.add.at(n_links, j, copies[i])
        nodes = tile["node"].to_numpy()
        found = pd.DataFrame({"node": nodes, "root": nodes[_roots(len(tile), i, j)], "n_links": n_links})
        return found[found["n_links"] > 0]

    return compare


def linked_vectors(
    vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links vectors of equal label and length whose cosine is at least ``threshold``.

    Returns ``id_col, n_links, component_id, kept`` for every row: how many
    others it is linked with, the smallest id reachable by links, and whether
    that is the row itself.  Vectors that are null, empty or zero or hold a
    null or non-finite part, and those without a label, link with nothing.
    Rows that repeat an id share their links.  Other columns are ignored.

    Equal vectors are compared once, and a tile returns one row per vector,
    not its pairs, so a large group of copies costs no more than its rows.
    """
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col(label_col).isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(vector, lambda v: v != 0)
    rows = save(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.when(usable, vector).alias("vector")), "vectors"
    )
    distinct = save(
        rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct"
    )
    parts = distinct.groupBy("label", F.size("vector").alias("length")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = (
        distinct.withColumn("length", F.size("vector"))
        .join(save(parts, "parts"), ["label", "length"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector"
    )
    found = save(
        tiles.groupBy("label", "length", "low", "high").applyInPandas(_compare(threshold), "node long, root long, n_links long"), "tiles"
    )
    # Copies of one vector are linked with each other too.
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings linked with others of their label at a cosine of 0.93 or more."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.93)

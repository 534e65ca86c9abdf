"""Per-group selection: arg-max, arg-min and top-k.

All of them are a ``row_number`` window filtered to the first rows.  Spark
plans such a filter as a ``WindowGroupLimit`` on both sides of the shuffle,
so each map task forwards at most ``k`` rows per group and a hot group does
not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``order`` must end in a tie-break that makes it total, so the result
    does not depend on how rows were partitioned.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def argmax_per_group(df: DataFrame, keys: Sequence[str], score: str | Column, tiebreak: Sequence[Column]) -> DataFrame:
    """The row with the highest score per group; ties go to the first in ``tiebreak``."""
    score_col = F.col(score) if isinstance(score, str) else score
    return top_k_per_group(df, keys, [score_col.desc(), *tiebreak], 1, "_pick").drop("_pick")


def argmin_per_group(df: DataFrame, keys: Sequence[str], score: str | Column, tiebreak: Sequence[Column]) -> DataFrame:
    """The row with the lowest score per group; ties go to the first in ``tiebreak``."""
    score_col = F.col(score) if isinstance(score, str) else score
    return top_k_per_group(df, keys, [score_col.asc(), *tiebreak], 1, "_pick").drop("_pick")


def top_k_distinct_scores(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    k: int,
    pick: Sequence[Column],
    rank_name: str = "rank",
) -> DataFrame:
    """One row for each of the ``k`` highest distinct scores per group.

    Among rows sharing a score, the first in ``pick`` order represents it.
    """
    one_per_score = top_k_per_group(df, [*keys, score], pick, 1, "_pick").drop("_pick")
    return top_k_per_group(one_per_score, keys, [F.col(score).desc()], k, rank_name)


def competition_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1 + the number of rows in the group strictly before the row; equal rows share a rank."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending, code-point order on the keys, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])

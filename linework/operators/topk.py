"""Top-k over a whole table and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Each task keeps only its own first ``k`` before the merge, so at most
    ``k`` rows per task move.  The final numbering runs over those ``k``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with their rank inside it.

    Spark applies the rank limit inside each map task before the shuffle,
    so a hot group sends at most ``k`` rows per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= k))

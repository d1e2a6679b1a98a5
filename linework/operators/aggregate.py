"""Keyed sums and averages.

All of these are built-in aggregates, so Spark computes partial results in
each map task and only those cross the shuffle.  Sums of 32-bit values are
taken in 64 bits and never wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: list[str], value: str, total_col: str = "total",
           count_col: str | None = None) -> DataFrame:
    """Per key: sum of ``value`` as a 64-bit integer, optionally the row count."""
    aggs = [F.sum(F.col(value).cast("long")).alias(total_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def average(df: DataFrame, value: str, avg_col: str = "avg") -> DataFrame:
    """Unrounded mean of ``value`` over all rows; no row at all for no input."""
    return (df.agg(F.avg(F.col(value).cast("long")).alias(avg_col),
                   F.count(F.lit(1)).alias("_rows"))
              .where(F.col("_rows") > 0)
              .select(avg_col))


def average_by(df: DataFrame, keys: list[str], value: str, avg_col: str = "avg",
               count_col: str | None = None) -> DataFrame:
    """Per key: unrounded mean of ``value``, optionally the row count."""
    aggs = [F.avg(F.col(value).cast("long")).alias(avg_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)

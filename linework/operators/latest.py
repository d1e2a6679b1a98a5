"""Latest row per key: current tables from restated records.

``max_by`` over a struct of ordering columns is a built-in aggregate with a
partial phase, so each map task keeps only its latest candidate per key and
a hot key never gathers its rows in one place.  Repeated copies of a row are
harmless (the maximum of equal rows is that row), so no deduplication pass
is needed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order_cols: list[str],
              value_cols: list[str]) -> DataFrame:
    """One row per key: ``value_cols`` of the row greatest in ``order_cols``."""
    values = [c for c in value_cols if c not in keys]
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values]))

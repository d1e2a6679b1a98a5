"""One-pass estimates with bounded memory.

* distinct counts: HyperLogLog sketches, merged across tasks;
* frequent items: Misra-Gries summaries kept per task, summed afterwards;
* quantiles: Spark's approximate percentile summaries.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, col: str, lg_config_k: int = 16,
                    out_col: str = "distinct_est") -> DataFrame:
    """Estimated number of distinct values of ``col`` (one row).

    With 2^16 registers the relative standard error is about 0.4%.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))
                  .cast("double").alias(out_col))


def misra_gries(df: DataFrame, col: str, capacity: int, count_col: str = "count"
                ) -> DataFrame:
    """Per-task Misra-Gries summaries of ``col``, at most ``capacity`` rows each.

    Every summarised count undercounts by at most (task total) /
    (capacity + 1); after summing the summaries of all tasks the error is
    at most T / (capacity + 1) for T values in all.  A row with a null item
    carries each task's total.
    """
    schema = T.StructType([T.StructField(col, T.StringType()),
                           T.StructField(count_col, T.LongType())])

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[col].dropna()
            total += len(values)
            summary = summary.add(values.value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({col: summary.index.astype(object),
                            count_col: summary.to_numpy(dtype="int64")})
        yield pd.concat([out, pd.DataFrame({col: [None], count_col: [total]})],
                        ignore_index=True)

    return df.select(col).mapInPandas(summarise, schema)


def frequent_items(df: DataFrame, col: str, k: int, capacity: int,
                   est_col: str = "count_est") -> DataFrame:
    """Up to ``k`` most frequent values with lower-bound count estimates.

    Estimates lie in [c - T/(capacity+1), c]; ties in the estimate are
    broken by the value in ascending order.
    """
    summaries = misra_gries(df, col, capacity, "_count").where(F.col(col).isNotNull())
    merged = summaries.groupBy(col).agg(F.sum("_count").alias(est_col))
    return merged.orderBy(F.desc(est_col), F.asc(col)).limit(k)


def approx_quantile(col: str, q, accuracy: int = 10000):
    """Approximate quantile(s) of ``col``; rank error at most n / accuracy."""
    return F.percentile_approx(col, q, accuracy)

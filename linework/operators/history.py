"""Values over time: periods from restatements, and lookups as of a time.

* :func:`value_periods` - restated rows become periods without gaps;
* :func:`as_of_join` - each row takes the values that held at its own time;
* :func:`split_periods` - periods are cut where a second history changes.

A time is compared only with versions of its key and month, so neither a hot key
nor a key with many versions is joined all against all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.operators.combine import fits_broadcast
from linework.operators.latest import latest_by


def value_periods(df: DataFrame, keys: list[str], time_col: str, order_cols: list[str],
                  value_cols: list[str]) -> DataFrame:
    """Longest periods over which the values of a key stay the same.

    At any time a key has the values of its row with the latest ``time_col`` up
    to then, the greatest in ``order_cols`` among equals.  Returns the values,
    ``valid_from`` and ``valid_to`` (exclusive; null for the last period).  Rows
    are reduced to one per key and time before they are shuffled.
    """
    stated = latest_by(df, [*keys, time_col], order_cols, value_cols)
    in_time = Window.partitionBy(*keys).orderBy(time_col)
    values = F.struct(*value_cols)
    changes = (stated.withColumn("_before", F.lag(values).over(in_time))
               .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before"))))
    return changes.select(*keys, *value_cols, F.col(time_col).alias("valid_from"),
                          F.lead(time_col).over(in_time).alias("valid_to"))


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def as_of_join(df: DataFrame, versions: DataFrame, key: str, time: Column | str,
               since: str, value_cols: list[str]) -> DataFrame:
    """Every row of ``df`` with the version of its key that held at ``time``.

    ``versions`` has one row per ``key`` and ``since``, the time from which it
    holds.  Adds ``since`` and ``value_cols``, null where no version holds yet.
    """
    last = versions.agg(F.max(_month(F.col(since)))).first()[0]
    until = F.lit(last).cast("date")
    by_time = Window.partitionBy(key).orderBy(since)
    spans = versions.select(key, since, *value_cols, F.lead(since).over(by_time).alias("_next"))
    months = spans.select("*", F.explode(F.sequence(
        _month(F.col(since)), F.coalesce(_month(F.col("_next")), until),
        F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    asked = df.withColumn("_time", F.col(time) if isinstance(time, str) else time)
    asked = asked.withColumn("_month", F.least(_month(F.col("_time")), until))
    side = months.select(F.col(key).alias("_key"), F.col("_month").alias("_in"), since, "_next",
                         *value_cols)
    match = ((F.col(key) == F.col("_key")) & (F.col("_month") == F.col("_in"))
             & (F.col(since) <= F.col("_time"))
             & (F.col("_next").isNull() | (F.col("_time") < F.col("_next"))))
    side = F.broadcast(side) if fits_broadcast(side) else side.hint("merge")
    return asked.join(side, match, "left").select(*df.columns, since, *value_cols)


def split_periods(periods: DataFrame, others: DataFrame, key: str, value_col: str) -> DataFrame:
    """Cut ``periods`` where ``value_col`` of their ``key`` changes.

    Both have ``valid_from`` and ``valid_to``; ``others`` has no gaps within a
    key.  Before its first period, and for keys it lacks, the value is null.
    The changes of a key are numbered.  Two lookups find the numbers in force
    when a period starts and ends, and the numbers between are joined as keys.
    """
    in_time = Window.partitionBy(key).orderBy("valid_from")
    numbered = others.select(key, value_col, F.col("valid_from").alias("_since"),
                             F.col("valid_to").alias("_until"),
                             F.row_number().over(in_time).alias("_number"))
    before = numbered.where("_number = 1").select(
        key, F.lit(None).cast(T.StringType()).alias(value_col),
        F.lit(None).cast(T.TimestampNTZType()).alias("_since"), F.col("_since").alias("_until"),
        F.lit(0).alias("_number"))
    far = F.lit("9999-12-31").cast(T.TimestampNTZType())
    last_moment = F.coalesce(F.col("valid_to") - F.expr("INTERVAL 0.000001 SECOND"), far)
    versions = numbered.select(key, "_since", "_number")
    at_start = as_of_join(periods, versions, key, "valid_from", "_since", ["_number"]
                          ).withColumnRenamed("_number", "_first").drop("_since")
    at_end = as_of_join(at_start, versions, key, last_moment, "_since", ["_number"]).drop("_since")
    pieces = at_end.select(*periods.columns, F.explode(F.sequence(
        F.coalesce("_first", F.lit(0)), F.coalesce("_number", F.lit(0)))).alias("_number"))
    names = numbered.unionByName(before)
    names = F.broadcast(names) if fits_broadcast(names) else names.hint("merge")
    kept = [c for c in periods.columns if c not in ("valid_from", "valid_to")]
    return pieces.join(names, [key, "_number"], "left").select(
        *kept, value_col, F.greatest("valid_from", "_since").alias("valid_from"),
        F.least("valid_to", "_until").alias("valid_to"))

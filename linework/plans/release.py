"""Release of staff data for outside analysis, in groups that hide individuals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.plans.staff import staff_current_upsert
from linework.session import shared_dir


def _cuts(cells: DataFrame, axis: str, k: int) -> DataFrame:
    """The most even cut of each group by a limit on ``axis``, if one leaves at least
    ``k`` people on either side."""
    keys = ["department_id", "path"]
    sums = cells.groupBy(*keys, axis).agg(F.sum("n").alias("n"))
    below = F.sum("n").over(Window.partitionBy(*keys).orderBy(axis))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return (sums.select(*keys, F.col(axis).cast("long").alias("limit"), below.alias("below"),
                        total.alias("total"))
            .where((F.col("below") >= k) & (F.col("total") - F.col("below") >= k))
            .select(*keys, F.struct(F.abs(2 * F.col("below") - F.col("total")).alias("uneven"),
                                    F.lit(axis).alias("axis"), "limit").alias("cut")))


def staff_pay_release(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ages and salaries of current employees in groups of at least ``k``.

    Each department is cut in two by an age or a salary limit, and so are the parts,
    until no part can be cut without leaving fewer than ``k`` people on one side.  All
    parts are cut at once, so the number of rounds follows the depth of the cuts, not
    the number of groups.  People of equal department, age and salary count as one
    row, so a large department never meets in one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shared_dir(spark)
    cells = staff_current_upsert(spark, data_dir).groupBy("department_id", "age", "salary").agg(
        F.count(F.lit(1)).alias("n")).withColumn("path", F.lit("")).checkpoint()
    done = []
    while cells.head(1):
        cuts = (_cuts(cells, "age", k).unionByName(_cuts(cells, "salary", k))
                .groupBy("department_id", "path").agg(F.min("cut").alias("cut")))
        value = F.when(F.col("cut.axis") == "age", F.col("age")).otherwise(F.col("salary"))
        side = F.when(value > F.col("cut.limit"), "1").otherwise("0")
        parted = cells.join(cuts, ["department_id", "path"], "left").select(
            "department_id", "age", "salary", "n", F.col("cut").isNotNull().alias("open"),
            F.when(F.col("cut").isNotNull(), F.concat("path", side)).otherwise(F.col("path"))
            .alias("path")).checkpoint()
        done.append(parted.where("NOT open").drop("open"))
        cells = parted.where("open").drop("open")
    whole = reduce(DataFrame.unionByName, done, cells)
    groups = whole.groupBy("department_id", "path").agg(
        F.min("age").alias("age_from"), F.max("age").alias("age_to"),
        F.min("salary").alias("salary_from"), F.max("salary").alias("salary_to"),
        F.sum("n").alias("employees"),
        F.sum(F.col("n") * F.col("salary")).alias("total_salary"))
    return groups.where(F.col("employees") >= k).drop("path")

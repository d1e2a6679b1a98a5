"""Sorted outputs of employee lines.

* by age, partial: equal ages share one of ``n`` parts, each part ascending
  (or descending); placement by Spark's hash or by the classic masked-hash
  placement for consumers that expect those files;
* by age, total: ``n`` key ranges so the parts read in order are sorted;
* by department then age: grouped ranking, or a secondary sort over ``n``
  parts with Spark's or the classic ``|id * 127| % n`` placement.

Every result carries where each row is written (``part``, ``pos``), and ties
are broken by (source_file, byte_offset) so reruns lay rows out the same.
``n`` defaults to the session's shuffle partitions, but to 4 in the classic
layouts, whose readers expect a fixed number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.functions.placement import masked_hash_part, times127_part
from linework.operators.sort import partial_sort, secondary_sort, sorted_groups, total_sort
from linework.plans.inputs import AGE_FIELD_SQL, EMPLOYEE_RECORDS_SQL, employees
from linework.plans.staff import ages
from linework.session import default_parts, shared_dir
from linework.sources.kv_text import write_kv_text

TIEBREAK = ("source_file", "byte_offset")
AGE_COLUMNS = ("source_file", "byte_offset", "age", "line")
DEPT_COLUMNS = ("source_file", "byte_offset", "department_id", "age", "line")


def _aged(spark: SparkSession, data_dir: str, on_error: str) -> DataFrame:
    return ages(spark, data_dir, on_error, AGE_COLUMNS)


def sort_by_age_hash(spark: SparkSession, data_dir: str, n: int | None = None,
                     on_error: str = "drop") -> DataFrame:
    """Partial sort by ascending age over ``n`` hash-placed parts."""
    n = n or default_parts(spark)
    laid = partial_sort(_aged(spark, data_dir, on_error), ["age"], n, tiebreak=TIEBREAK)
    return laid.select(*AGE_COLUMNS, "part", "pos")


def sort_by_age_desc(spark: SparkSession, data_dir: str, n: int | None = None,
                     on_error: str = "drop") -> DataFrame:
    """Partial sort by descending age over ``n`` hash-placed parts."""
    n = n or default_parts(spark)
    laid = partial_sort(_aged(spark, data_dir, on_error), ["age"], n, ascending=False,
                        tiebreak=TIEBREAK)
    return laid.select(*AGE_COLUMNS, "part", "pos")


def sort_by_age_classic_layout(spark: SparkSession, data_dir: str, n: int = 4,
                               on_error: str = "drop") -> DataFrame:
    """Partial sort by age with part = (age & 0x7FFFFFFF) % n."""
    laid = partial_sort(_aged(spark, data_dir, on_error), ["age"], n, tiebreak=TIEBREAK,
                        partition_id=masked_hash_part("age", n))
    return laid.select(*AGE_COLUMNS, "part", "pos")


def sort_by_age_total(spark: SparkSession, data_dir: str, n: int | None = None,
                      on_error: str = "drop") -> DataFrame:
    """Total sort by age over ``n`` ordered parts, with the global position."""
    n = n or default_parts(spark)
    shared_dir(spark)
    laid = total_sort(_aged(spark, data_dir, on_error), ["age"], n, tiebreak=TIEBREAK)
    return laid.select(*AGE_COLUMNS, "part", "pos", "global_pos")


def sort_by_dept_age_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee lines ranked by age inside each department."""
    parsed = employees(spark, data_dir, "keep", DEPT_COLUMNS)
    shared_dir(spark)
    return sorted_groups(parsed, ["department_id"], ["age", *TIEBREAK]).select(
        *DEPT_COLUMNS, "rank")


def sort_by_dept_age_secondary(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Secondary sort: hash-placed on department, sorted on department and age."""
    n = n or default_parts(spark)
    parsed = employees(spark, data_dir, "keep", DEPT_COLUMNS)
    laid = secondary_sort(parsed, ["department_id"], ["age", *TIEBREAK], n)
    return laid.select(*DEPT_COLUMNS, "part", "pos", "rank")


def sort_by_dept_age_classic_layout(spark: SparkSession, data_dir: str, n: int = 4
                                    ) -> DataFrame:
    """Secondary sort with part = |department_id * 127| % n in int arithmetic."""
    parsed = employees(spark, data_dir, "keep", DEPT_COLUMNS)
    laid = secondary_sort(parsed, ["department_id"], ["age", *TIEBREAK], n,
                          partition_id=times127_part("department_id", n))
    return laid.select(*DEPT_COLUMNS, "part", "pos", "rank")


def write_parts(spark: SparkSession, laid: DataFrame, path: str, key: str, value: str,
                n: int, mode: str = "error") -> str:
    """Write a laid-out sort as ``key<TAB>value`` part files, one per part,
    and add an empty part file for every part that received no row."""
    folder = write_kv_text(laid, path, key, value, mode=mode)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    present = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("part-"):
            present.add(int(name.split("-")[1]))
    for part in range(n):
        if part not in present:
            fs.create(jvm.org.apache.hadoop.fs.Path(root, f"part-{part:05d}-empty.txt"),
                      False).close()
    return folder


# --- DuckDB statements of the same results --------------------------------

SORT_BY_AGE_CLASSIC_LAYOUT_SQL = f"""
SELECT source_file, byte_offset, age, line, part,
       row_number() OVER (PARTITION BY part ORDER BY age, source_file, byte_offset) AS pos
FROM (SELECT *, CAST((CAST(age AS BIGINT) & 2147483647) % 4 AS INTEGER) AS part
      FROM ({AGE_FIELD_SQL}) WHERE age IS NOT NULL)
"""

SORT_BY_DEPT_AGE_GROUPED_SQL = f"""
SELECT source_file, byte_offset, department_id, age, line,
       row_number() OVER (PARTITION BY department_id
                          ORDER BY age, source_file, byte_offset) AS rank
FROM ({EMPLOYEE_RECORDS_SQL})
"""

SORT_BY_DEPT_AGE_CLASSIC_LAYOUT_SQL = f"""
SELECT source_file, byte_offset, department_id, age, line, part,
       row_number() OVER (PARTITION BY part
                          ORDER BY department_id, age, source_file, byte_offset) AS pos,
       row_number() OVER (PARTITION BY department_id
                          ORDER BY age, source_file, byte_offset) AS rank
FROM (SELECT *,
        CAST(abs(((CAST(department_id AS BIGINT) * 127 + 2147483648) % 4294967296
                  + 4294967296) % 4294967296 - 2147483648) % 4 AS INTEGER) AS part
      FROM ({EMPLOYEE_RECORDS_SQL}))
"""

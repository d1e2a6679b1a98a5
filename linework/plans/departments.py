"""Department jobs and department-level views of the current employees.

Department lines read ``department_id,department_name``.  The current
department list keeps, per id, the name of its latest valid line by file
time and then byte offset; later files restate earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.combine import lookup_join
from linework.operators.latest import latest_by
from linework.plans.inputs import (CURRENT_DEPARTMENTS_SQL, CURRENT_EMPLOYEES_SQL,
                                   DEPARTMENT_RECORDS_SQL, departments)
from linework.plans.staff import staff_current_upsert

# Order that decides which department line is current.
DEPARTMENT_ORDER = ["file_time", "byte_offset", "source_file"]


def department_ingest(spark: SparkSession, data_dir: str, on_error: str = "keep"
                      ) -> DataFrame:
    """Department lines as a typed table with a validity flag."""
    return departments(spark, data_dir, on_error, (
        "source_file", "byte_offset", "department_id", "department_name", "is_valid", "line"))


def current_departments(valid_lines: DataFrame) -> DataFrame:
    """Per department id, its latest valid line."""
    return latest_by(valid_lines, ["department_id"], DEPARTMENT_ORDER,
                     ["department_name", "source_file", "byte_offset", "file_time"])


def department_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current department list: the last valid name of every id."""
    valid = departments(spark, data_dir, "drop", (
        "department_id", "department_name", "source_file", "byte_offset", "file_time"))
    return current_departments(valid)


def duplicate_department_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department ids stated by two or more valid lines, with their names."""
    valid = departments(spark, data_dir, "drop", (
        "department_id", "department_name", "source_file", "byte_offset", "file_time"))
    order = F.struct(*DEPARTMENT_ORDER)
    return (valid.groupBy("department_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.array_sort(F.collect_set("department_name")).alias("names"),
                      F.max_by("department_name", order).alias("current_name"))
                 .where(F.col("lines") >= 2))


def _staff_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return (staff_current_upsert(spark, data_dir).groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.min("age").alias("min_age"),
                 F.max("age").alias("max_age"),
                 F.avg(F.col("age").cast("long")).alias("avg_age"),
                 F.sum(F.col("salary").cast("long")).alias("total_salary"),
                 F.avg(F.col("salary").cast("long")).alias("avg_salary")))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current head count of every current department, zero included."""
    names = department_current(spark, data_dir).select("department_id", "department_name")
    counts = _staff_per_department(spark, data_dir).select("department_id", "employees")
    joined = names.join(counts, "department_id", "left")
    return joined.select("department_id", "department_name",
                         F.coalesce("employees", F.lit(0)).cast("long").alias("employees"))


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and salary statistics of current employees per department."""
    names = department_current(spark, data_dir).select("department_id", "department_name")
    stats = _staff_per_department(spark, data_dir)
    return lookup_join(stats, names, "department_id", "left").select(
        "department_id", "department_name", "employees", "min_age", "max_age", "avg_age",
        "total_salary", "avg_salary")


def average_age_by_department_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of current employees per known department, with its name."""
    names = department_current(spark, data_dir).select("department_id", "department_name")
    stats = _staff_per_department(spark, data_dir).select("department_id", "employees",
                                                          "avg_age")
    return lookup_join(stats, names, "department_id", "inner").select(
        "department_id", "department_name", "employees", "avg_age")


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees whose department id is not a current department."""
    names = department_current(spark, data_dir).select("department_id")
    current = staff_current_upsert(spark, data_dir).select(
        "employee_id", "department_id", "source_file", "byte_offset")
    return lookup_join(current, names, "department_id", "left_anti").select(
        "employee_id", "department_id", "source_file", "byte_offset")


def departments_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current departments no current employee belongs to."""
    names = department_current(spark, data_dir).select("department_id", "department_name")
    staffed = staff_current_upsert(spark, data_dir).select("department_id").distinct()
    return names.join(staffed, "department_id", "left_anti")


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and payroll by department and age band, with all subtotals.

    Employees are first summed up per department and band; the subtotals are made
    from these sums.  ``level`` tells a subtotal from a row with an unknown key.
    """
    band = (F.floor(F.col("age") / 10) * 10).alias("age_band")
    cells = staff_current_upsert(spark, data_dir).groupBy("department_id", band).agg(
        F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("total_salary"))
    levels = F.when(F.grouping_id() == 0, "department_band").when(
        F.grouping_id() == 1, "department").when(F.grouping_id() == 2, "band").otherwise("total")
    sums = cells.cube("department_id", "age_band").agg(
        levels.alias("level"), F.sum("employees").alias("employees"),
        F.sum("total_salary").alias("total_salary"))
    names = department_current(spark, data_dir).select("department_id", "department_name")
    return lookup_join(sums, names, "department_id").select(
        "level", "department_id", "department_name", "age_band", "employees", "total_salary",
        (F.col("total_salary") / F.col("employees")).alias("avg_salary"))


# --- DuckDB statements of the same results --------------------------------

DEPARTMENT_INGEST_SQL = f"""
SELECT source_file, byte_offset, department_id, department_name, is_valid, line
FROM ({DEPARTMENT_RECORDS_SQL})
"""

DEPARTMENT_CURRENT_SQL = CURRENT_DEPARTMENTS_SQL

DUPLICATE_DEPARTMENT_IDS_SQL = f"""
SELECT d.department_id, d.lines, d.names, c.department_name AS current_name
FROM (SELECT department_id, count(*) AS lines,
             list_sort(list(DISTINCT department_name)) AS names
      FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid
      GROUP BY department_id HAVING count(*) >= 2) d
JOIN ({CURRENT_DEPARTMENTS_SQL}) c USING (department_id)
"""

_STAFF_PER_DEPARTMENT_SQL = f"""
SELECT department_id, count(*) AS employees, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS avg_age, CAST(sum(salary) AS BIGINT) AS total_salary,
       avg(salary) AS avg_salary
FROM ({CURRENT_EMPLOYEES_SQL})
GROUP BY department_id
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT c.department_id, c.department_name, coalesce(s.employees, 0) AS employees
FROM ({CURRENT_DEPARTMENTS_SQL}) c
LEFT JOIN ({_STAFF_PER_DEPARTMENT_SQL}) s USING (department_id)
"""

DEPARTMENT_PROFILE_SQL = f"""
SELECT s.department_id, c.department_name, s.employees, s.min_age, s.max_age, s.avg_age,
       s.total_salary, s.avg_salary
FROM ({_STAFF_PER_DEPARTMENT_SQL}) s
LEFT JOIN ({CURRENT_DEPARTMENTS_SQL}) c USING (department_id)
"""

AVERAGE_AGE_BY_DEPARTMENT_NAME_SQL = f"""
SELECT s.department_id, c.department_name, s.employees, s.avg_age
FROM ({_STAFF_PER_DEPARTMENT_SQL}) s
JOIN ({CURRENT_DEPARTMENTS_SQL}) c USING (department_id)
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = f"""
SELECT employee_id, department_id, source_file, byte_offset
FROM ({CURRENT_EMPLOYEES_SQL}) e
WHERE department_id NOT IN (SELECT department_id FROM ({CURRENT_DEPARTMENTS_SQL}))
"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = f"""
SELECT department_id, department_name FROM ({CURRENT_DEPARTMENTS_SQL})
WHERE department_id NOT IN (SELECT department_id FROM ({CURRENT_EMPLOYEES_SQL}))
"""

PAYROLL_ROLLUP_SQL = f"""
WITH e AS (SELECT department_id, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, salary
           FROM ({CURRENT_EMPLOYEES_SQL})),
r AS (SELECT CASE grouping(department_id, age_band) WHEN 0 THEN 'department_band'
               WHEN 1 THEN 'department' WHEN 2 THEN 'band' ELSE 'total' END AS level,
             department_id, age_band, count(*) AS employees,
             CAST(sum(salary) AS BIGINT) AS total_salary, avg(salary) AS avg_salary
      FROM e GROUP BY CUBE (department_id, age_band) HAVING count(*) > 0)
SELECT level, department_id, department_name, age_band, employees, total_salary, avg_salary
FROM r LEFT JOIN ({CURRENT_DEPARTMENTS_SQL}) USING (department_id)
"""

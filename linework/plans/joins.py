"""Attaching department names to employee lines, and keyed merges.

Three join strategies give three results on awkward data:

* shuffle join - a true inner join of inputs of any size;
* bucketed join - the same rows, from tables stored bucketed and sorted by
  department id so the join itself moves nothing;
* lookup join - a left outer join against the current department list,
  replicated to every task once its size is checked.

Invalid department lines never supply a name.  ``on_bad_department``
decides whether one stops the job (``fail``) or is skipped (``drop``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.fields import int_field
from linework.operators.combine import (bucket_of_file, bucketed_join, hash_join,
                                        lookup_join, merge_by_key, salted_join,
                                        shuffle_join, write_bucketed)
from linework.plans.departments import current_departments
from linework.plans.inputs import (DEPARTMENT_RECORDS_SQL, EMPLOYEE_RECORDS_SQL,
                                   PAIRS, departments, employees)
from linework.session import default_parts, scratch_path
from linework.sources.kv_text import split_kv
from linework.sources.landed import read_landed

JOIN_COLUMNS = ("department_id", "department_name", "source_file", "byte_offset", "line",
                "dept_source_file", "dept_byte_offset")


def _employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return employees(spark, data_dir, "keep",
                     ("source_file", "byte_offset", "department_id", "line"))


def _valid_departments(spark: SparkSession, data_dir: str, on_bad_department: str
                       ) -> DataFrame:
    if on_bad_department not in ("fail", "drop"):
        raise ValueError("on_bad_department must be 'fail' or 'drop'")
    parsed = departments(spark, data_dir, on_bad_department,
                         ("source_file", "byte_offset", "department_id",
                          "department_name", "is_valid"))
    return parsed.where("is_valid").select(
        "department_id", "department_name",
        F.col("source_file").alias("dept_source_file"),
        F.col("byte_offset").alias("dept_byte_offset"))


def join_dept_name_shuffle(spark: SparkSession, data_dir: str,
                           on_bad_department: str = "drop", salts: int | None = None
                           ) -> DataFrame:
    """Inner join of employee lines and valid department lines by id,
    shuffling both sides; text is ``name,line``.

    A hot department is split by adaptive skew handling, or explicitly over
    ``salts`` tasks when given.
    """
    staff = _employee_lines(spark, data_dir)
    depts = _valid_departments(spark, data_dir, on_bad_department)
    if salts:
        joined = salted_join(staff, depts, "department_id", salts)
    else:
        joined = shuffle_join(staff, depts, "department_id")
    return joined.select(*JOIN_COLUMNS, F.concat_ws(",", "department_name", "line")
                         .alias("text"))


def store_bucketed(spark: SparkSession, data_dir: str, n: int | None = None,
                   folder: str | None = None, on_bad_department: str = "drop",
                   names: tuple[str, str] | None = None) -> tuple[str, str]:
    """Store employee lines and valid department lines as two tables with
    ``n`` buckets on department_id, each bucket sorted by it, and register
    them as ``names``, or under fresh names.  Returns the two table names, for
    :func:`join_stored`.  ``n`` defaults to the session's shuffle partitions."""
    n = n or default_parts(spark)
    folder = folder or scratch_path(spark, "bucketed")
    suffix = uuid.uuid4().hex[:12]
    staff_table, dept_table = names or (f"staff_by_department_{suffix}", f"dept_by_id_{suffix}")
    write_bucketed(_employee_lines(spark, data_dir), staff_table, "department_id", n,
                   f"{folder}/staff")
    write_bucketed(_valid_departments(spark, data_dir, on_bad_department), dept_table,
                   "department_id", n, f"{folder}/departments")
    return staff_table, dept_table


def write_bucketed_by_department(spark: SparkSession, data_dir: str, n: int | None = None,
                                 folder: str | None = None) -> DataFrame:
    """Store both tables bucketed by department id; return the stored employee
    table with the bucket each row was written to."""
    staff_table, _ = store_bucketed(spark, data_dir, n, folder)
    return spark.table(staff_table).select(
        "source_file", "byte_offset", "department_id", "line",
        bucket_of_file().alias("bucket"))


def join_stored(spark: SparkSession, staff_table: str, dept_table: str) -> DataFrame:
    """The inner join of two tables stored by :func:`store_bucketed`; moves no rows."""
    joined = bucketed_join(spark, staff_table, dept_table, "department_id")
    return joined.select(*JOIN_COLUMNS, F.format_string("[%s,%s]", "department_name", "line")
                         .alias("text"))


def join_dept_name_bucketed(spark: SparkSession, data_dir: str, n: int | None = None,
                            on_bad_department: str = "drop",
                            folder: str | None = None) -> DataFrame:
    """The inner join run over bucketed tables; text is ``[name,line]``."""
    return join_stored(spark, *store_bucketed(spark, data_dir, n, folder, on_bad_department))


def department_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup list: per id, the name of its last valid line."""
    valid = departments(spark, data_dir, "drop", (
        "department_id", "department_name", "source_file", "byte_offset", "file_time"))
    return current_departments(valid).select("department_id", "department_name")


def join_dept_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee line with its department's current name (left outer);
    text is ``name,line`` with ``null`` for a missing name."""
    joined = lookup_join(_employee_lines(spark, data_dir), department_lookup(spark, data_dir),
                         "department_id", "left")
    return joined.select(
        "department_id", "department_name", "source_file", "byte_offset", "line",
        F.concat(F.coalesce("department_name", F.lit("null")), F.lit(","), "line")
        .alias("text"))


def join_sorted_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of employee and department key/value exports on integer keys.

    The department side is replicated (after a size check) or both sides are
    hashed on the key; neither input is re-sorted.
    """
    pairs = split_kv(read_landed(spark, data_dir, PAIRS)
                     .select("source_file", "byte_offset", "line"))
    keyed = pairs.withColumn("department_id", int_field("key")).where(
        F.col("department_id").isNotNull())
    staff = keyed.where(F.col("source_file").startswith("export/employee/")).select(
        "department_id", F.col("value").alias("employee_value"), "source_file",
        "byte_offset")
    depts = keyed.where(F.col("source_file").startswith("export/department/")).select(
        "department_id", F.col("value").alias("department_name"),
        F.col("source_file").alias("dept_source_file"),
        F.col("byte_offset").alias("dept_byte_offset"))
    return hash_join(staff, depts, "department_id").select(
        "department_id", "department_name", "employee_value", "source_file", "byte_offset",
        "dept_source_file", "dept_byte_offset")


def _tagged_sources(spark: SparkSession, data_dir: str, on_bad_department: str | None
                    ) -> tuple[DataFrame, DataFrame]:
    staff = _employee_lines(spark, data_dir).select(
        "source_file", "byte_offset", F.lit("employee").alias("origin"), "department_id",
        F.col("line").alias("value"))
    depts = departments(spark, data_dir, on_bad_department or "keep", (
        "source_file", "byte_offset", "department_id", "department_name", "is_valid"))
    if on_bad_department == "drop":
        depts = depts.where("is_valid")
    depts = depts.select("source_file", "byte_offset", F.lit("department").alias("origin"),
                         "department_id", F.col("department_name").alias("value"))
    return staff, depts


def multi_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and department lines in one dataset keyed by department id,
    tagged by source; invalid lines kept as parsed."""
    staff, depts = _tagged_sources(spark, data_dir, None)
    return staff.unionByName(depts)


def merge_by_department(spark: SparkSession, data_dir: str, on_bad_department: str = "drop",
                        n: int | None = None) -> DataFrame:
    """UNION ALL of employee lines and department names, clustered by
    department id as the output files are: read in part order, each
    department is one run, and a large one spans several parts."""
    if on_bad_department not in ("fail", "drop"):
        raise ValueError("on_bad_department must be 'fail' or 'drop'")
    staff, depts = _tagged_sources(spark, data_dir, on_bad_department)
    merged = merge_by_key([staff, depts], "department_id", n,
                          spread=("source_file", "byte_offset"))
    return merged.select("source_file", "byte_offset", "department_id", "origin", "value")


# --- DuckDB statements of the same results --------------------------------

_VALID_DEPARTMENTS_SQL = f"""
SELECT department_id, department_name, source_file AS dept_source_file,
       byte_offset AS dept_byte_offset
FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid
"""

JOIN_DEPT_NAME_SHUFFLE_SQL = f"""
SELECT e.department_id, d.department_name, e.source_file, e.byte_offset, e.line,
       d.dept_source_file, d.dept_byte_offset, d.department_name || ',' || e.line AS text
FROM ({EMPLOYEE_RECORDS_SQL}) e JOIN ({_VALID_DEPARTMENTS_SQL}) d USING (department_id)
"""

JOIN_DEPT_NAME_BUCKETED_SQL = f"""
SELECT e.department_id, d.department_name, e.source_file, e.byte_offset, e.line,
       d.dept_source_file, d.dept_byte_offset,
       '[' || d.department_name || ',' || e.line || ']' AS text
FROM ({EMPLOYEE_RECORDS_SQL}) e JOIN ({_VALID_DEPARTMENTS_SQL}) d USING (department_id)
"""

JOIN_DEPT_NAME_LOOKUP_SQL = f"""
SELECT e.department_id, d.department_name, e.source_file, e.byte_offset, e.line,
       coalesce(d.department_name, 'null') || ',' || e.line AS text
FROM ({EMPLOYEE_RECORDS_SQL}) e
LEFT JOIN (SELECT department_id, department_name
           FROM (SELECT *, row_number() OVER (PARTITION BY department_id
                        ORDER BY file_time DESC, byte_offset DESC, source_file DESC) AS rn
                 FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid)
           WHERE rn = 1) d USING (department_id)
"""

_KEYED_PAIRS_SQL = """
SELECT source_file, byte_offset, k, v,
       CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS INTEGER) END AS key_id
FROM (SELECT source_file, byte_offset,
             CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1)
                  ELSE line END AS k,
             CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1)
                  ELSE '' END AS v
      FROM (SELECT DISTINCT source_file, byte_offset, line FROM pair_lines))
"""

JOIN_SORTED_EXPORTS_SQL = f"""
SELECT e.key_id AS department_id, d.v AS department_name, e.v AS employee_value,
       e.source_file, e.byte_offset, d.source_file AS dept_source_file,
       d.byte_offset AS dept_byte_offset
FROM ({_KEYED_PAIRS_SQL}) e JOIN ({_KEYED_PAIRS_SQL}) d ON e.key_id = d.key_id
WHERE e.source_file LIKE 'export/employee/%' AND d.source_file LIKE 'export/department/%'
"""

MULTI_SOURCE_SCAN_SQL = f"""
SELECT source_file, byte_offset, 'employee' AS origin, department_id, line AS value
FROM ({EMPLOYEE_RECORDS_SQL})
UNION ALL
SELECT source_file, byte_offset, 'department' AS origin, department_id,
       department_name AS value
FROM ({DEPARTMENT_RECORDS_SQL})
"""

MERGE_BY_DEPARTMENT_SQL = f"""
SELECT source_file, byte_offset, department_id, 'employee' AS origin, line AS value
FROM ({EMPLOYEE_RECORDS_SQL})
UNION ALL
SELECT source_file, byte_offset, department_id, 'department' AS origin,
       department_name AS value
FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid
"""

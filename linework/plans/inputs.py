"""Loading the landed tables the jobs start from.

Every loader selects only the columns its job uses before deduplicating
line copies, so the deduplicating shuffle carries nothing else.  The SQL
constants state the same inputs for DuckDB and are used as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.sources.landed import distinct_lines, read_landed
from linework.sources.records import parse_departments, parse_employees

STAFF = "staff_lines"
DEPARTMENTS = "dept_lines"
TEXT = "text_lines"
PAIRS = "pair_lines"

EMPLOYEE_COLUMNS = ("employee_id", "employee_name", "age", "salary", "department_id")


def lines(spark: SparkSession, data_dir: str, table: str,
          columns: tuple[str, ...] = ("source_file", "byte_offset", "line")) -> DataFrame:
    """Distinct lines of a landed table, with ``columns`` only."""
    return distinct_lines(read_landed(spark, data_dir, table).select(*columns))


def employees(spark: SparkSession, data_dir: str, on_error: str = "keep",
              columns: tuple[str, ...] | None = None, dedupe: bool = True) -> DataFrame:
    """Parsed employee lines; one row per distinct line when ``dedupe``.

    ``columns`` picks the output columns (source_file and byte_offset are
    always kept for deduplication and dropped afterwards if not asked for).
    """
    raw = read_landed(spark, data_dir, STAFF)
    parsed = parse_employees(raw, on_error=on_error)
    if columns is None:
        columns = tuple(parsed.columns)
    wanted = list(dict.fromkeys(("source_file", "byte_offset", *columns)))
    out = parsed.select(*wanted)
    if dedupe:
        out = distinct_lines(out)
    return out.select(*columns)


def departments(spark: SparkSession, data_dir: str, on_error: str = "keep",
                columns: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed department lines, one row per distinct line."""
    raw = read_landed(spark, data_dir, DEPARTMENTS)
    parsed = parse_departments(raw, on_error=on_error)
    if columns is None:
        columns = tuple(parsed.columns)
    wanted = list(dict.fromkeys(("source_file", "byte_offset", *columns)))
    return distinct_lines(parsed.select(*wanted)).select(*columns)


# --- DuckDB statements of the same inputs ---------------------------------

DISTINCT_TEXT_LINES_SQL = """
SELECT DISTINCT source_file, byte_offset, line, file_time, landed_at FROM text_lines
"""

# Employee lines parsed leniently: field count five, integer fields 1, 3, 4, 5
# taken left to right until the first failure.
EMPLOYEE_RECORDS_SQL = """
WITH l AS (SELECT DISTINCT source_file, byte_offset, line, file_time, landed_at
           FROM staff_lines),
s AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
v AS (SELECT *, len(f) = 5 AS n_ok,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS v1,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS v3,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS v4,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS v5
      FROM s),
o AS (SELECT *, coalesce(n_ok AND v1 IS NOT NULL, false) AS ok1,
        coalesce(n_ok AND v1 IS NOT NULL AND v3 IS NOT NULL, false) AS ok3,
        coalesce(n_ok AND v1 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL, false) AS ok4,
        coalesce(n_ok AND v1 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL
                 AND v5 IS NOT NULL, false) AS ok5
      FROM v)
SELECT source_file, byte_offset, line, file_time, landed_at,
       CASE WHEN ok1 THEN v1 ELSE 0 END AS employee_id,
       CASE WHEN ok1 THEN f[2] END AS employee_name,
       CASE WHEN ok3 THEN v3 ELSE 0 END AS age,
       CASE WHEN ok4 THEN v4 ELSE 0 END AS salary,
       CASE WHEN ok5 THEN v5 ELSE 0 END AS department_id,
       ok5 AS is_valid,
       n_ok, v1, v3, v4, v5, f
FROM o
"""

# Department lines: two fields, the first a strict integer.
DEPARTMENT_RECORDS_SQL = """
WITH l AS (SELECT DISTINCT source_file, byte_offset, line, file_time, landed_at
           FROM dept_lines),
s AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
v AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
                     THEN TRY_CAST(f[1] AS INTEGER) END AS v1 FROM s)
SELECT source_file, byte_offset, line, file_time, landed_at,
       CASE WHEN len(f) = 2 AND v1 IS NOT NULL THEN v1 ELSE 0 END AS department_id,
       CASE WHEN len(f) = 2 AND v1 IS NOT NULL THEN f[2] END AS department_name,
       coalesce(len(f) = 2 AND v1 IS NOT NULL, false) AS is_valid
FROM v
"""

# The age as a strict integer third field, null where there is none.
AGE_FIELD_SQL = """
WITH l AS (SELECT DISTINCT source_file, byte_offset, line FROM staff_lines),
s AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l)
SELECT source_file, byte_offset, line,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
FROM s
"""

# Latest valid line per employee id, ordered by file_time, landed_at,
# source_file, byte_offset.
CURRENT_EMPLOYEES_SQL = f"""
SELECT employee_id, employee_name, age, salary, department_id,
       source_file, byte_offset, file_time
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
             ORDER BY file_time DESC, landed_at DESC, source_file DESC, byte_offset DESC) AS rn
      FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid)
WHERE rn = 1
"""

# Latest valid line per department id, ordered by file_time, byte_offset.
CURRENT_DEPARTMENTS_SQL = f"""
SELECT department_id, department_name, source_file, byte_offset, file_time
FROM (SELECT *, row_number() OVER (PARTITION BY department_id
             ORDER BY file_time DESC, byte_offset DESC, source_file DESC) AS rn
      FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid)
WHERE rn = 1
"""

"""Employee jobs: ingest, validation, averages, sums and the current table.

Employee lines read ``employee_id,employee_name,age,salary,department_id``.
Lines are parsed leniently (see :mod:`linework.sources.records`); jobs that
count lines take each ``(source_file, byte_offset)`` once, while jobs that
pick a latest or extreme row need no deduplication at all.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.functions.fields import field, int_field, split_fields
from linework.operators.aggregate import average, average_by, sum_by
from linework.operators.latest import latest_by
from linework.operators.topk import top_k_per_group
from linework.plans.inputs import (AGE_FIELD_SQL, CURRENT_EMPLOYEES_SQL,
                                   EMPLOYEE_COLUMNS, EMPLOYEE_RECORDS_SQL, STAFF,
                                   TEXT, employees, lines)
from linework.sources.kv_text import write_kv_text
from linework.sources.landed import distinct_lines, read_landed
from linework.sources.records import apply_on_error, parse_employees

# Order that decides which restatement of an employee is current.
RESTATEMENT_ORDER = ["file_time", "landed_at", "source_file", "byte_offset"]

QUARANTINE_REASONS = ("blank", "field_count", "employee_id", "age", "salary",
                      "department_id")


def age_field(line: Column | str = "line") -> Column:
    """The third comma field as a strict integer, null when absent or not one."""
    return int_field(field(split_fields(line), 2))


def employee_ingest(spark: SparkSession, data_dir: str, on_error: str = "keep"
                    ) -> DataFrame:
    """Employee lines as a typed table with a validity flag."""
    return employees(spark, data_dir, on_error, (
        "source_file", "byte_offset", *EMPLOYEE_COLUMNS, "is_valid", "line"))


def quarantine_reason(line: Column | str = "line") -> Column:
    """The first rule an employee line breaks, null for a valid line."""
    line = F.col(line) if isinstance(line, str) else line
    fields = split_fields(line)
    return (F.when(line.rlike(r"\A[ \t]*\z"), F.lit("blank"))
             .when(F.size(fields) != 5, F.lit("field_count"))
             .when(int_field(field(fields, 0)).isNull(), F.lit("employee_id"))
             .when(int_field(field(fields, 2)).isNull(), F.lit("age"))
             .when(int_field(field(fields, 3)).isNull(), F.lit("salary"))
             .when(int_field(field(fields, 4)).isNull(), F.lit("department_id")))


def employee_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid employee lines with the first rule each breaks."""
    raw = read_landed(spark, data_dir, STAFF).select("source_file", "byte_offset", "line")
    reasons = raw.select("source_file", "byte_offset", "line",
                         quarantine_reason("line").alias("reason"))
    flagged = reasons.withColumn("_bad", F.col("reason").isNotNull())
    return distinct_lines(apply_on_error(flagged, "_bad", "drop", "employee").drop("_bad"))


def write_employee_tables(spark: SparkSession, data_dir: str, employee_path: str,
                          quarantine_path: str) -> None:
    """Write valid employees as a Parquet table and invalid lines, with their
    reason, to a quarantine folder.  Both come from one parse of the lines."""
    raw = read_landed(spark, data_dir, STAFF)
    parsed = distinct_lines(parse_employees(raw).withColumn("reason",
                                                            quarantine_reason("line")))
    # Kept in memory and on local disk between the two writes; lost blocks are
    # recomputed from the lines.
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (parsed.where("is_valid").select("source_file", "byte_offset", *EMPLOYEE_COLUMNS,
                                         "file_time", "landed_at")
               .write.mode("errorifexists").parquet(employee_path))
        (parsed.where(~F.col("is_valid"))
               .select("source_file", "byte_offset", "line", "reason")
               .write.mode("errorifexists").parquet(quarantine_path))
    finally:
        parsed.unpersist()


def staff_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee file: valid and invalid line counts and the first bad line."""
    parsed = employees(spark, data_dir, "keep", (
        "source_file", "byte_offset", "file_time", "landed_at", "is_valid"))
    return parsed.groupBy("source_file").agg(
        F.max("file_time").alias("file_time"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("is_valid").cast("long")).alias("valid_lines"),
        F.sum((~F.col("is_valid")).cast("long")).alias("invalid_lines"),
        F.min(F.when(~F.col("is_valid"), F.col("byte_offset"))).alias("first_invalid_offset"))


def extract_age_field(spark: SparkSession, data_dir: str, on_error: str = "null"
                      ) -> DataFrame:
    """The age pulled out of each raw line, without a full parse."""
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    text = lines(spark, data_dir, STAFF)
    aged = text.select("source_file", "byte_offset", age_field("line").alias("age"), "line")
    if on_error == "fail":
        aged = apply_on_error(aged.withColumn("_ok", F.col("age").isNotNull()),
                              "_ok", "fail", "employee").drop("_ok")
    return aged


def ages(spark: SparkSession, data_dir: str, on_error: str = "fail",
         columns: tuple[str, ...] = ("age",)) -> DataFrame:
    """Distinct employee lines with the age of their third field.

    ``fail`` stops the job at the first line without one (blank lines too);
    ``drop`` skips such lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    raw = read_landed(spark, data_dir, STAFF)
    wanted = list(dict.fromkeys(("source_file", "byte_offset", *columns)))
    aged = raw.select("source_file", "byte_offset", "line", age_field("line").alias("age"))
    checked = apply_on_error(aged.withColumn("_ok", F.col("age").isNotNull()),
                             "_ok", on_error, "employee")
    return distinct_lines(checked.select(*wanted)).select(*columns)


def average_age(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Mean age of all employee lines read from the third field."""
    return average(ages(spark, data_dir, on_error), "age", "avg_age")


def write_average_age(spark: SparkSession, data_dir: str, output_path: str,
                      on_error: str = "fail", mode: str = "error") -> str:
    """Write the mean age as a single text line."""
    result = average_age(spark, data_dir, on_error).coalesce(1)
    return write_kv_text(result, output_path, None, "avg_age", mode=mode)


def average_age_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per department over every line as the lenient parse leaves it."""
    parsed = employees(spark, data_dir, "keep", ("department_id", "age"))
    return average_by(parsed, ["department_id"], "age", "avg_age")


def average_age_valid_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and line count per department over valid lines only."""
    parsed = employees(spark, data_dir, "drop", ("department_id", "age"))
    return average_by(parsed, ["department_id"], "age", "avg_age", "lines")


def salary_sum_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit salary total and line count per department over valid lines."""
    parsed = employees(spark, data_dir, "drop", ("department_id", "salary"))
    return sum_by(parsed, ["department_id"], "salary", "total_salary", "lines")


def valid_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employee lines with their place and times; copies not removed."""
    return employees(spark, data_dir, "drop", (
        *EMPLOYEE_COLUMNS, "source_file", "byte_offset", "file_time", "landed_at"),
        dedupe=False)


def current_employees(rows: DataFrame) -> DataFrame:
    """One row per employee id: its latest valid line by file time, landing
    time, file and offset."""
    return latest_by(rows, ["employee_id"], RESTATEMENT_ORDER,
                     ["employee_name", "age", "salary", "department_id",
                      "source_file", "byte_offset", "file_time"])


def staff_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current employee table: the latest line of every employee id."""
    return current_employees(valid_employee_rows(spark, data_dir))


def staff_as_of(spark: SparkSession, data_dir: str,
                as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """The employee table as it stood at ``as_of`` (by the files' data time)."""
    rows = valid_employee_rows(spark, data_dir).where(
        F.col("file_time") <= F.lit(as_of).cast(T.TimestampNTZType()))
    return current_employees(rows).select(
        "employee_id", "employee_name", "age", "salary", "department_id", "file_time")


def staff_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees stated with two or more different versions."""
    parsed = employees(spark, data_dir, "drop", (*EMPLOYEE_COLUMNS, "file_time"))
    version = F.struct("employee_name", "age", "salary", "department_id")
    return (parsed.groupBy("employee_id")
                  .agg(F.count_distinct(version).alias("versions"),
                       F.count(F.lit(1)).alias("lines"),
                       F.min("file_time").alias("first_file_time"),
                       F.max("file_time").alias("last_file_time"))
                  .where(F.col("versions") >= 2))


def staff_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee line texts found at two or more places."""
    text = lines(spark, data_dir, STAFF)
    return (text.groupBy("line")
                .agg(F.count(F.lit(1)).alias("places"),
                     F.countDistinct("source_file").alias("files"))
                .where(F.col("places") >= 2))


def current_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee file: its valid lines, how many are still the current line
    of their employee and how many later lines superseded.

    Each employee's lines are ranked newest first in one window over the
    employee id (groups are one employee's restatements), then counted per
    file with partial aggregation.
    """
    valid = employees(spark, data_dir, "drop", (
        "employee_id", "source_file", "byte_offset", "file_time", "landed_at"))
    newest_first = Window.partitionBy("employee_id").orderBy(
        *[F.col(c).desc() for c in RESTATEMENT_ORDER])
    ranked = valid.withColumn("_current", F.row_number().over(newest_first) == 1)
    return ranked.groupBy("source_file").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("valid_lines"),
        F.sum(F.col("_current").cast("long")).alias("current_lines"),
        F.sum((~F.col("_current")).cast("long")).alias("superseded_lines"))


def salary_quartiles_by_department(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Head count and approximate salary quartiles of the current employees of
    each department; each quartile's rank error is at most employees / accuracy."""
    quartiles = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    stats = (staff_current_upsert(spark, data_dir).groupBy("department_id")
             .agg(F.count(F.lit(1)).alias("employees"), quartiles.alias("_q")))
    return stats.select("department_id", "employees",
                        F.col("_q")[0].cast("int").alias("salary_q1"),
                        F.col("_q")[1].cast("int").alias("salary_median"),
                        F.col("_q")[2].cast("int").alias("salary_q3"))


def _with_total(df: DataFrame, count_col: str, total_col: str) -> DataFrame:
    """Attach the column total of ``count_col`` (a one-row aggregate that is
    broadcast, so ``df`` is not moved)."""
    total = df.agg(F.sum(count_col).alias(total_col)).withColumn("_one", F.lit(1))
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(total), "_one").drop("_one"))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of current employees at each age."""
    per_age = (staff_current_upsert(spark, data_dir)
               .groupBy("age").agg(F.count(F.lit(1)).alias("employees")))
    with_total = _with_total(per_age, "employees", "_all")
    return with_total.select("age", "employees",
                             (F.col("employees") / F.col("_all")).alias("share"))


def oldest_per_department(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` oldest current employees of every department."""
    ranked = top_k_per_group(staff_current_upsert(spark, data_dir), ["department_id"],
                             [F.desc("age"), F.asc("employee_id")], k)
    return ranked.select("department_id", F.col("rank").cast("int"), "employee_id",
                         "employee_name", "age")


def approx_median_age_by_department(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Head count and approximate median age per department (rank error
    at most employees / accuracy)."""
    return (staff_current_upsert(spark, data_dir).groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age_est")))


def age_range_boundaries(spark: SparkSession, data_dir: str, n: int = 4,
                         accuracy: int = 10000) -> DataFrame:
    """``n - 1`` ages splitting the employee lines into ``n`` near-equal ranges."""
    if n < 2:
        raise ValueError("n must be at least 2")
    fractions = [i / n for i in range(1, n)]
    bounds = ages(spark, data_dir, "drop").agg(
        F.percentile_approx("age", fractions, accuracy).alias("b"))
    return bounds.select(F.posexplode("b").alias("i", "boundary_age")).select(
        (F.col("i") + 1).cast("int").alias("idx"), F.col("boundary_age").cast("int"))


def late_files(spark: SparkSession, data_dir: str, limit_seconds: int = 2 * 86400
               ) -> DataFrame:
    """Files that landed more than ``limit_seconds`` after their data time.

    Rows of late files are kept first (lateness is the same on every row of
    a file), copies dropped, then counted per file with partial aggregation,
    so even the largest file sends one partial count per task.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("file_time"), F.col("landed_at"))
    parts = []
    for table, origin in ((STAFF, "staff"), (TEXT, "text")):
        rows = (read_landed(spark, data_dir, table)
                .select("source_file", "byte_offset", "file_time", "landed_at")
                .where(delay > F.lit(limit_seconds * 1_000_000)))
        parts.append(rows.withColumn("origin", F.lit(origin)))
    late = distinct_lines(parts[0].unionByName(parts[1]))
    return (late.groupBy("source_file", "origin")
                .agg(F.max("file_time").alias("file_time"),
                     F.max("landed_at").alias("landed_at"),
                     F.count(F.lit(1)).alias("lines"))
                .select("source_file", "origin", "file_time", "landed_at",
                        F.floor(F.timestamp_diff("MICROSECOND", F.col("file_time"),
                                                 F.col("landed_at")) / 1_000_000)
                        .cast("long").alias("delay_seconds"),
                        "lines"))


def dedupe_landed_lines(spark: SparkSession, data_dir: str, table: str = TEXT
                        ) -> DataFrame:
    """One row per physical line of a landed table."""
    return distinct_lines(read_landed(spark, data_dir, table))


def write_deduplicated(spark: SparkSession, data_dir: str, output_path: str,
                       table: str = TEXT) -> None:
    """Write the deduplicated line table as Parquet to a new folder."""
    dedupe_landed_lines(spark, data_dir, table).write.mode("errorifexists").parquet(
        output_path)


# --- DuckDB statements of the same results --------------------------------

EMPLOYEE_INGEST_SQL = f"""
SELECT source_file, byte_offset, employee_id, employee_name, age, salary, department_id,
       is_valid, line
FROM ({EMPLOYEE_RECORDS_SQL})
"""

EMPLOYEE_QUARANTINE_SQL = f"""
SELECT source_file, byte_offset, line,
       CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
            WHEN NOT n_ok THEN 'field_count'
            WHEN v1 IS NULL THEN 'employee_id'
            WHEN v3 IS NULL THEN 'age'
            WHEN v4 IS NULL THEN 'salary'
            ELSE 'department_id' END AS reason
FROM ({EMPLOYEE_RECORDS_SQL})
WHERE NOT is_valid
"""

STAFF_FILE_VALIDATION_SQL = f"""
SELECT source_file, max(file_time) AS file_time, max(landed_at) AS landed_at,
       count(*) AS lines,
       CAST(sum(CASE WHEN is_valid THEN 1 ELSE 0 END) AS BIGINT) AS valid_lines,
       CAST(sum(CASE WHEN is_valid THEN 0 ELSE 1 END) AS BIGINT) AS invalid_lines,
       min(CASE WHEN NOT is_valid THEN byte_offset END) AS first_invalid_offset
FROM ({EMPLOYEE_RECORDS_SQL})
GROUP BY source_file
"""

EXTRACT_AGE_FIELD_SQL = f"""
SELECT source_file, byte_offset, age, line FROM ({AGE_FIELD_SQL})
"""

AVERAGE_AGE_SQL = f"""
SELECT avg(age) AS avg_age FROM ({AGE_FIELD_SQL}) WHERE age IS NOT NULL
HAVING count(*) > 0
"""

AVERAGE_AGE_BY_DEPARTMENT_SQL = f"""
SELECT department_id, avg(age) AS avg_age FROM ({EMPLOYEE_RECORDS_SQL})
GROUP BY department_id
"""

AVERAGE_AGE_VALID_BY_DEPARTMENT_SQL = f"""
SELECT department_id, avg(age) AS avg_age, count(*) AS lines
FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid
GROUP BY department_id
"""

SALARY_SUM_BY_DEPARTMENT_SQL = f"""
SELECT department_id, CAST(sum(salary) AS BIGINT) AS total_salary, count(*) AS lines
FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid
GROUP BY department_id
"""

STAFF_CURRENT_UPSERT_SQL = CURRENT_EMPLOYEES_SQL

STAFF_AS_OF_SQL = f"""
SELECT employee_id, employee_name, age, salary, department_id, file_time
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
             ORDER BY file_time DESC, landed_at DESC, source_file DESC, byte_offset DESC) AS rn
      FROM ({EMPLOYEE_RECORDS_SQL})
      WHERE is_valid AND file_time <= TIMESTAMP '2026-07-01 00:00:00')
WHERE rn = 1
"""

STAFF_RESTATEMENTS_SQL = f"""
SELECT employee_id,
       count(DISTINCT (employee_name, age, salary, department_id)) AS versions,
       count(*) AS lines, min(file_time) AS first_file_time, max(file_time) AS last_file_time
FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid
GROUP BY employee_id
HAVING count(DISTINCT (employee_name, age, salary, department_id)) >= 2
"""

STAFF_DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS places, count(DISTINCT source_file) AS files
FROM (SELECT DISTINCT source_file, byte_offset, line FROM staff_lines)
GROUP BY line HAVING count(*) >= 2
"""

AGE_HISTOGRAM_SQL = f"""
SELECT age, count(*) AS employees,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CURRENT_EMPLOYEES_SQL})
GROUP BY age
"""

OLDEST_PER_DEPARTMENT_SQL = f"""
SELECT department_id, CAST(rank AS INTEGER) AS rank, employee_id, employee_name, age
FROM (SELECT *, row_number() OVER (PARTITION BY department_id
             ORDER BY age DESC, employee_id) AS rank
      FROM ({CURRENT_EMPLOYEES_SQL}))
WHERE rank <= 3
"""

LATE_FILES_SQL = """
SELECT source_file, origin, max(file_time) AS file_time, max(landed_at) AS landed_at,
       CAST(floor(date_diff('microsecond', max(file_time), max(landed_at)) / 1000000)
            AS BIGINT) AS delay_seconds,
       count(DISTINCT byte_offset) AS lines
FROM (SELECT source_file, byte_offset, file_time, landed_at, 'staff' AS origin FROM staff_lines
      UNION ALL
      SELECT source_file, byte_offset, file_time, landed_at, 'text' AS origin FROM text_lines)
WHERE date_diff('microsecond', file_time, landed_at) > CAST(172800000000 AS BIGINT)
GROUP BY source_file, origin
"""

DEDUPE_LANDED_LINES_SQL = """
SELECT DISTINCT source_file, byte_offset, line, file_time, landed_at FROM text_lines
"""

CURRENT_LINES_BY_FILE_SQL = f"""
SELECT source_file, max(file_time) AS file_time, count(*) AS valid_lines,
       CAST(sum(CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS current_lines,
       CAST(sum(CASE WHEN rn = 1 THEN 0 ELSE 1 END) AS BIGINT) AS superseded_lines
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
             ORDER BY file_time DESC, landed_at DESC, source_file DESC, byte_offset DESC) AS rn
      FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid)
GROUP BY source_file
"""

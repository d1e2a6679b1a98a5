"""Files in and out: key/value text, plain text folders, SequenceFiles and
per-department exports, each checked by reading back what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.plans.inputs import (AGE_FIELD_SQL, EMPLOYEE_RECORDS_SQL, PAIRS, TEXT,
                                   employees, lines)
from linework.plans.staff import ages
from linework.session import default_parts, scratch_path
from linework.sources.kv_text import split_kv, write_kv_text
from linework.sources.landed import file_name, read_landed
from linework.sources.sequence_file import read_sequence_file, write_sequence_file
from linework.sources.text_files import read_files_by_key, write_files_by_key


def kv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value lines split at the first tab (no tab: empty value)."""
    pairs = read_landed(spark, data_dir, PAIRS).select("source_file", "byte_offset", "line")
    return split_kv(pairs).select("source_file", "byte_offset", "key", "value")


def count_lines(df: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct (keys, line)."""
    return df.groupBy(*keys, line_col).agg(F.count(F.lit(1)).alias("n"))


def kv_text_write(spark: SparkSession, data_dir: str, mode: str = "replace",
                  folder: str | None = None) -> DataFrame:
    """Write the scanned pairs as ``key<TAB>value`` text, read the folder
    back and count every distinct line."""
    target = folder or scratch_path(spark, "kv_text")
    written = write_kv_text(kv_text_scan(spark, data_dir), target, "key", "value", mode=mode)
    back = spark.read.text(written).select(F.col("value").alias("line"))
    return count_lines(back, [])


def text_line_scan(spark: SparkSession, data_dir: str, folder: str | None = None
                   ) -> DataFrame:
    """Write every text file back as CRLF text (lines in offset order), read
    the folder as lines and count each (file, line)."""
    target = folder or scratch_path(spark, "text_files")
    text = lines(spark, data_dir, TEXT).where(~file_name("source_file").rlike(r"\A[_.]"))
    write_files_by_key(text, target, "source_file", "line", ["byte_offset"])
    back = read_files_by_key(spark, target, "source_file")
    return count_lines(back, ["source_file"])


def sequence_file_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None
                             ) -> DataFrame:
    """Write (age, line) pairs as an int/text SequenceFile, read it back and
    count every distinct pair."""
    target = folder or scratch_path(spark, "sequence_file")
    pairs = ages(spark, data_dir, "drop", ("age", "line"))
    write_sequence_file(pairs, target, "age", "line")
    back = read_sequence_file(spark, target, "age", "line")
    return count_lines(back, ["age"])


def write_staff_by_department(spark: SparkSession, data_dir: str, parts: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """Export valid employee lines into one sub-folder per department id and
    count what reading the folder back gives per (department_id, line).

    Rows are range-partitioned on (department_id, source_file, byte_offset),
    so a large department is spread over several tasks and files while small
    ones share a task.  ``parts`` defaults to the session's shuffle partitions,
    32 at least; a given number keeps adaptive execution from merging ranges.
    """
    parts = parts or max(32, default_parts(spark))
    target = folder or scratch_path(spark, "staff_by_department")
    valid = employees(spark, data_dir, "drop",
                      ("department_id", "source_file", "byte_offset", "line"))
    order = ("department_id", "source_file", "byte_offset")
    (valid.repartitionByRange(parts, *order).select("department_id", "line")
          .write.mode("errorifexists").partitionBy("department_id").text(target))
    back = read_files_by_key(spark, target, "department_id", key_type=T.IntegerType())
    return count_lines(back, ["department_id"])


# --- DuckDB statements of the same results --------------------------------

KV_TEXT_SCAN_SQL = """
SELECT source_file, byte_offset,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1)
            ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1)
            ELSE '' END AS value
FROM (SELECT DISTINCT source_file, byte_offset, line FROM pair_lines)
"""

KV_TEXT_WRITE_SQL = f"""
SELECT CASE WHEN key IS NULL THEN value ELSE key || chr(9) || value END AS line,
       count(*) AS n
FROM ({KV_TEXT_SCAN_SQL})
GROUP BY 1
"""

TEXT_LINE_SCAN_SQL = """
SELECT source_file, line, count(*) AS n
FROM (SELECT DISTINCT source_file, byte_offset, line FROM text_lines)
WHERE NOT regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[_.]')
GROUP BY source_file, line
"""

SEQUENCE_FILE_ROUND_TRIP_SQL = f"""
SELECT age, line, count(*) AS n FROM ({AGE_FIELD_SQL}) WHERE age IS NOT NULL
GROUP BY age, line
"""

WRITE_STAFF_BY_DEPARTMENT_SQL = f"""
SELECT department_id, line, count(*) AS n FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid
GROUP BY department_id, line
"""


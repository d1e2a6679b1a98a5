"""Landed line tables.

A landed line table holds one row per line of every file that arrived in a
landing folder: ``source_file``, ``byte_offset``, ``line``, ``file_time`` and
``landed_at``.  A line is identified by ``(source_file, byte_offset)``; a
file listed twice shows up as repeated identical rows, so jobs that count
lines deduplicate on that identity first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_ID = ("source_file", "byte_offset")

LANDED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_time", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``; columns are pruned by the plan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed line table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(data_dir, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line.

    Copies of a line agree on every column, and so does anything derived
    from them row by row, so whole-row ``distinct`` is exact.  It is planned
    as a hash aggregate (a sort-free partial dedup in each map task, then
    one shuffle); keeping one row per key with ``first`` over string columns
    would force a sort on both sides of the shuffle.  Select only the
    columns a job needs, ``source_file`` and ``byte_offset`` among them,
    before calling this: the shuffle then carries nothing else.
    """
    missing = [c for c in LINE_ID if c not in lines.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line identity columns {missing}")
    return lines.distinct()


def file_name(path_col: Column | str) -> Column:
    """The last path element of a ``source_file`` column."""
    return F.regexp_extract(path_col, r"([^/]*)\z", 1)

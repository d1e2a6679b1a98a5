"""Plain text folders: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: On a local disk, Hadoop starts processes to set the permissions of every new file, and
#: more of them if a checksum file stands beside it.  Other stores aren't affected.
WITHOUT_CHECKSUMS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                     "fs.file.impl.disable.cache": "true"}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of every file under ``path`` as ``source_file, line``.

    LF, CR and CRLF all end a line and a missing final line end is fine.
    Files whose names start with ``_`` or ``.`` are skipped, as Hadoop-style
    readers do, and a UTF-8 byte-order mark at the start of a file is dropped
    by the line reader (landed tables keep it as part of the line).
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def write_files_by_key(df: DataFrame, folder: str, file_col: str, line_col: str,
                       order_cols: list[str], line_sep: str = "\r\n") -> None:
    """Write one text file per distinct ``file_col`` value, lines in order.

    Each file lands in the sub-folder ``<file_col>=<value>`` so that reading
    the folder back recovers ``file_col``.  All lines of one file are written
    by one task, which is what a single ordered file requires.  On a local disk
    no checksum files are written, since small files take much longer with them.
    """
    (df.select(file_col, line_col, *[c for c in order_cols if c not in (file_col, line_col)])
       .repartition(F.col(file_col))
       .sortWithinPartitions(file_col, *order_cols)
       .select(file_col, line_col)
       .write.mode("errorifexists").partitionBy(file_col).option("lineSep", line_sep)
       .options(**WITHOUT_CHECKSUMS).text(folder))


def read_files_by_key(spark: SparkSession, folder: str, file_col: str,
                      line_col: str = "line",
                      key_type: T.DataType = T.StringType()) -> DataFrame:
    """Read a folder written by :func:`write_files_by_key` back as lines.

    Spark lists every sub-folder in a task of its own, up to thousands of tasks.
    Here a few tasks per core share them.
    """
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField(file_col, key_type)])
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        back = spark.read.schema(schema).text(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return back.select(file_col, F.col("value").alias(line_col))

"""Landing folders as streams, and exactly-once changelog tables.

A landing folder receives Parquet files of landed lines (the columns of
:data:`linework.sources.landed.LANDED_SCHEMA`, possibly under ``key=value``
sub-folders).  The file stream source hands them to a query oldest first,
a bounded number per micro-batch, and records in the checkpoint which
files it has taken, so a restarted query never takes a file twice.

Aggregating streams write their changed rows after every micro-batch to a
*changelog table*: ``batch_id=<n>/attempt=<id>`` folders.  An attempt is
complete once Spark's ``_SUCCESS`` marker exists in it.  A replayed batch
that finds a complete attempt skips the write; otherwise it writes a new
attempt beside any partial one, so nothing is ever overwritten or deleted.
The current table is the latest row per key over the complete attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.operators.latest import latest_by
from linework.sources.landed import LANDED_SCHEMA

BATCH_COL = "batch_id"
# Files far older than the newest are still taken (the source would skip
# them after seven days by default).
MAX_FILE_AGE = "36500d"


def read_landing(spark: SparkSession, folder: str, files_per_batch: int = 1,
                 schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """A stream of landed lines from every file under ``folder``, oldest
    files first, at most ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(folder))


def distinct_stream_lines(lines: DataFrame) -> DataFrame:
    """Drop copies of a line that arrive again, in the same or a later batch.

    No watermark forgets lines: a file counts in full however late it is
    presented.  The state therefore holds the identity of every line taken;
    queries keep it on disk (see ``STATE_STORE`` in the jobs module).
    """
    return lines.dropDuplicates(["source_file", "byte_offset"])


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the complete attempt folders under one batch or a whole table."""
    root, fs = _file_system(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        path = status.getPath()
        name = path.getName()
        if not status.isDirectory():
            continue
        if name.startswith("attempt="):
            if fs.exists(path.suffix("/_SUCCESS")):
                found.append(path.toString())
        elif name.startswith(f"{BATCH_COL}="):
            found.extend(complete_attempts(spark, path.toString()))
    return found


def changelog_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to ``table``
    exactly once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table}/{BATCH_COL}={batch_id:012d}"
        if complete_attempts(batch.sparkSession, target):
            return
        batch.write.mode("errorifexists").parquet(f"{target}/attempt={uuid.uuid4().hex}")

    return write


def read_changelog(spark: SparkSession, table: str, keys: list[str],
                   value_cols: list[str]) -> DataFrame:
    """The current rows of a changelog table: per key, its latest batch."""
    paths = complete_attempts(spark, table)
    if not paths:
        raise FileNotFoundError(f"no complete batch under {table}")
    changes = spark.read.option("basePath", table).parquet(*paths)
    return latest_by(changes, keys, [BATCH_COL], value_cols)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def day_end(ts_col: str) -> F.Column:
    """The end of the calendar day holding ``ts_col`` (next midnight)."""
    return F.date_trunc("day", F.col(ts_col)) + F.expr("INTERVAL 1 DAY")

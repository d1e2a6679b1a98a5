"""Key/value text: ``key<TAB>value`` lines as written by classic batch jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.fields import split_pair

# Folder modes of the writers: replace earlier output, refuse to touch an
# existing folder, or write next to it under a start-time suffix.
FOLDER_MODES = ("replace", "error", "timestamped")
TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"

# Folders written by this process; only these may be replaced.
_WRITTEN: set[str] = set()


def split_kv(df: DataFrame, line_col: str = "line", key_col: str = "key",
             value_col: str = "value") -> DataFrame:
    """Add ``key`` (before the first tab) and ``value`` (after it, '' if none)."""
    key, value = split_pair(F.col(line_col))
    return df.withColumns({key_col: key, value_col: value})


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``key<TAB>value`` files into ``source_file, key, value``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    return split_kv(lines).drop("line")


def kv_line(key: Column | str | None, value: Column | str) -> Column:
    """The text line for one pair: ``key<TAB>value``, or only one side when
    the other is null."""
    value = F.col(value) if isinstance(value, str) else value
    if key is None:
        return value.cast("string")
    key = F.col(key) if isinstance(key, str) else key
    key_s, value_s = key.cast("string"), value.cast("string")
    return (F.when(key_s.isNull(), value_s)
            .when(value_s.isNull(), key_s)
            .otherwise(F.concat(key_s, F.lit("\t"), value_s)))


def resolve_folder(path: str, mode: str, started: _dt.datetime | None = None
                   ) -> tuple[str, str]:
    """The folder to write and the Spark save mode for a folder mode.

    ``replace`` overwrites only a folder this process wrote itself; output
    left by anything else is never deleted, and writing over it fails as in
    ``error`` mode (use ``timestamped`` to keep both).
    """
    if mode not in FOLDER_MODES:
        raise ValueError(f"mode must be one of {FOLDER_MODES}, not {mode!r}")
    if mode == "replace":
        return path, "overwrite" if path.rstrip("/") in _WRITTEN else "errorifexists"
    if mode == "timestamped":
        stamp = (started or _dt.datetime.now()).strftime(TIMESTAMP_FORMAT)
        return f"{path.rstrip('/')}_{stamp}", "errorifexists"
    return path, "errorifexists"


def write_kv_text(df: DataFrame, path: str, key: Column | str | None,
                  value: Column | str, mode: str = "error",
                  line_sep: str = "\n") -> str:
    """Write one ``key<TAB>value`` line per row, one part file per partition.

    Partitions are written as they are, so a sorted or clustered DataFrame
    gives sorted or clustered part files.  Returns the folder written.
    """
    folder, save_mode = resolve_folder(path, mode)
    (df.select(kv_line(key, value).alias("value"))
       .write.mode(save_mode).option("lineSep", line_sep).text(folder))
    _WRITTEN.add(folder.rstrip("/"))
    return folder

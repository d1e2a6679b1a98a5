"""Scheduled incremental batch jobs with an atomic run log.

A state folder holds one sub-folder per run, ``run=<n>``.  A run reads the
files no committed run has processed, merges their contribution into the
stored table, writes what changed, the list of files it processed and (for
keyed tables) a quarantine of invalid lines into its own folder, and commits
by writing a ``_COMMITTED`` marker last.  A run that stops midway leaves no
marker; later runs ignore its folder and take a fresh number, so a failed
run never changes the stored result and nothing is deleted.

Stored tables are split into hash buckets of their key (``bucket=<b>``
sub-folders).  A run rewrites only the buckets its new lines touch; the
current table takes every bucket from the latest committed run that wrote
it.  A run therefore costs the size of its new data and of the buckets it
touches, not of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.combine import lookup_join
from linework.operators.latest import latest_by
from linework.operators.text import word_count
from linework.sources.landed import distinct_lines
from linework.sources.records import apply_on_error, parse_departments, parse_employees

COMMIT_MARKER = "_COMMITTED"
RUN_PREFIX = "run="
BUCKET_COL = "bucket"
# Hash buckets of a stored table.  The first run of a state folder records
# the count and later runs keep it.  Unless given, it follows the session's
# shuffle partitions, which are sized to the data and cluster; a bucket should
# stay a comfortable task (a few hundred MB).
LAYOUT_DIR = "_layout"

# Order that decides which restatement of an employee is current.
RESTATEMENT_ORDER = ["file_time", "landed_at", "source_file", "byte_offset"]
EMPLOYEE_TABLE_COLUMNS = ["employee_id", "employee_name", "age", "salary", "department_id",
                          "source_file", "byte_offset", "file_time", "landed_at"]
# Order that decides which department line is current, and the stored columns.
DEPARTMENT_ORDER = ["file_time", "byte_offset", "source_file"]
DEPARTMENT_TABLE_COLUMNS = ["department_id", "department_name", "source_file", "byte_offset",
                            "file_time"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_runs(spark: SparkSession, state_dir: str) -> tuple[list[int], int]:
    """Committed run numbers in order, and the highest run number ever used."""
    _, root, fs = _fs(spark, state_dir)
    if not fs.exists(root):
        return [], 0
    committed, highest = [], 0
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(RUN_PREFIX):
            continue
        number = int(name[len(RUN_PREFIX):])
        highest = max(highest, number)
        if fs.exists(status.getPath().suffix(f"/{COMMIT_MARKER}")):
            committed.append(number)
    return sorted(committed), highest


def _run_dir(state_dir: str, number: int) -> str:
    return f"{state_dir.rstrip('/')}/{RUN_PREFIX}{number:06d}"


def _commit(spark: SparkSession, run_dir: str) -> None:
    jvm, root, fs = _fs(spark, run_dir)
    fs.create(jvm.org.apache.hadoop.fs.Path(root, COMMIT_MARKER), False).close()


def bucket_of(key: str, buckets: int) -> F.Column:
    """The stored bucket of a key value."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, state_dir: str, requested: int | None = None) -> int:
    """The bucket count of a state folder, recorded on first use."""
    jvm, root, fs = _fs(spark, f"{state_dir.rstrip('/')}/{LAYOUT_DIR}")
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("buckets="):
                return int(name[len("buckets="):])
    count = requested or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(root, f"buckets={count}"))
    return count


def current_buckets(spark: SparkSession, state_dir: str, table: str,
                    runs: list[int]) -> dict[int, str]:
    """Per bucket, the folder of the latest committed run that wrote it."""
    found: dict[int, str] = {}
    for run in runs:
        _, root, fs = _fs(spark, f"{_run_dir(state_dir, run)}/{table}")
        if not fs.exists(root):
            continue
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{BUCKET_COL}="):
                found[int(name[len(BUCKET_COL) + 1:])] = status.getPath().toString()
    return found


def read_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The current stored table: every bucket from its latest committed run."""
    committed, _ = list_runs(spark, state_dir)
    paths = list(current_buckets(spark, state_dir, table, committed).values())
    if not paths:
        raise FileNotFoundError(f"no committed {table} under {state_dir}")
    return spark.read.parquet(*paths)


def merge_into_buckets(spark: SparkSession, state_dir: str, runs: list[int], table: str,
                       changes: DataFrame, key: str,
                       merge: Callable[[DataFrame], DataFrame], run_dir: str,
                       buckets: int) -> None:
    """Merge ``changes`` into the buckets they touch and write those buckets.

    ``merge`` reduces the union of stored and new rows (with ``bucket``) to
    the new stored rows of those buckets, keeping ``bucket``.  The touched
    bucket numbers (at most ``buckets``) are read back to pick the stored
    folders to merge with; the new rows are kept for that second pass.  Rows
    are clustered by bucket once, which also serves the merge, so every
    bucket is written as one file by one task.
    """
    keyed = changes.withColumn(BUCKET_COL, bucket_of(key, buckets)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {r[0] for r in keyed.select(BUCKET_COL).distinct().collect()}
        stored = current_buckets(spark, state_dir, table, runs)
        previous = [stored[b] for b in sorted(touched) if b in stored]
        rows = keyed
        if previous:
            old = spark.read.parquet(*previous).withColumn(BUCKET_COL,
                                                           bucket_of(key, buckets))
            rows = old.unionByName(keyed)
        merged = merge(rows.repartition(BUCKET_COL))
        merged.write.mode("errorifexists").partitionBy(BUCKET_COL).parquet(
            f"{run_dir}/{table}")
    finally:
        keyed.unpersist()


def processed_files(spark: SparkSession, state_dir: str, runs: list[int]) -> DataFrame | None:
    """Source files recorded by the given committed runs."""
    if not runs:
        return None
    return spark.read.parquet(*[f"{_run_dir(state_dir, r)}/files" for r in runs])


def new_lines(spark: SparkSession, lines: DataFrame, state_dir: str, runs: list[int],
              until=None) -> DataFrame:
    """Lines of files not processed by a committed run (landed by ``until``).

    New files are found from their names and landing times alone.  All lines of
    a file share one landing time, so the earliest of these bounds the scan of
    the lines: older row groups aren't read.  The processed-file list is one row
    per file; it is replicated to the tasks when its measured size allows.
    """
    fresh = lines if until is None else lines.where(
        F.col("landed_at") <= F.lit(until.isoformat(" ")).cast("timestamp_ntz"))
    done = processed_files(spark, state_dir, runs)
    if done is None:
        return fresh
    files = lookup_join(fresh.select("source_file", "landed_at"), done, "source_file",
                        "left_anti")
    since = files.agg(F.min("landed_at")).first()[0]
    if since is None:
        return fresh.where(F.lit(False))
    since = F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    return lookup_join(fresh.where(F.col("landed_at") >= since), done, "source_file", "left_anti")


def _record_files(fresh: DataFrame, run_dir: str) -> None:
    fresh.select("source_file").distinct().write.mode("errorifexists").parquet(
        f"{run_dir}/files")


def word_count_run(spark: SparkSession, lines: DataFrame, state_dir: str, until=None,
                   buckets: int | None = None) -> int:
    """One incremental word-count run; returns its run number."""
    buckets = bucket_count(spark, state_dir, buckets)
    committed, highest = list_runs(spark, state_dir)
    number = highest + 1
    run_dir = _run_dir(state_dir, number)
    fresh = new_lines(spark, lines, state_dir, committed, until)
    counts = word_count(distinct_lines(fresh.select("source_file", "byte_offset", "line")))

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word", BUCKET_COL).agg(F.sum("word_count").alias("word_count"))

    merge_into_buckets(spark, state_dir, committed, "totals", counts, "word", add, run_dir,
                       buckets)
    _record_files(fresh, run_dir)
    _commit(spark, run_dir)
    return number


def word_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored word totals."""
    return read_table(spark, state_dir, "totals").select("word", "word_count")


def upsert_run(spark: SparkSession, lines: DataFrame, state_dir: str, parse, key: str,
               order: list[str], columns: list[str], table_name: str, until=None,
               buckets: int | None = None) -> int:
    """One incremental run of a keyed current table; returns its run number.

    ``parse`` turns landed lines into records with ``is_valid``.  Valid
    records of the new files are merged by ``key`` into the stored table; a
    row is replaced only by a record later in ``order``.  Invalid lines of
    the run go to its quarantine folder.
    """
    buckets = bucket_count(spark, state_dir, buckets)
    committed, highest = list_runs(spark, state_dir)
    number = highest + 1
    run_dir = _run_dir(state_dir, number)
    fresh = new_lines(spark, lines, state_dir, committed, until)
    parsed = parse(fresh)
    candidates = apply_on_error(parsed, "is_valid", "drop", "record").select(*columns)
    values = [c for c in columns if c != key]

    def latest(rows: DataFrame) -> DataFrame:
        return latest_by(rows, [key, BUCKET_COL], order, values)

    merge_into_buckets(spark, state_dir, committed, table_name, candidates, key, latest,
                       run_dir, buckets)
    (distinct_lines(parsed.where(~F.col("is_valid"))
                    .select("source_file", "byte_offset", "line"))
        .write.mode("errorifexists").parquet(f"{run_dir}/quarantine"))
    _record_files(fresh, run_dir)
    _commit(spark, run_dir)
    return number


def staff_upsert_run(spark: SparkSession, lines: DataFrame, state_dir: str, until=None,
                     buckets: int | None = None) -> int:
    """One incremental run of the current employee table (latest by file
    time, landing time, file, offset)."""
    return upsert_run(spark, lines, state_dir, parse_employees, "employee_id",
                      RESTATEMENT_ORDER, EMPLOYEE_TABLE_COLUMNS, "employees", until, buckets)


def department_upsert_run(spark: SparkSession, lines: DataFrame, state_dir: str,
                          until=None, buckets: int | None = None) -> int:
    """One incremental run of the current department table (latest by file
    time, then offset)."""
    return upsert_run(spark, lines, state_dir, parse_departments, "department_id",
                      DEPARTMENT_ORDER, DEPARTMENT_TABLE_COLUMNS, "departments", until,
                      buckets)


def department_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored department table."""
    return read_table(spark, state_dir, "departments").select(*DEPARTMENT_TABLE_COLUMNS)


def staff_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored employee table."""
    return read_table(spark, state_dir, "employees").select(*EMPLOYEE_TABLE_COLUMNS[:-1])


def landing_cutoffs(lines: DataFrame, runs: int) -> list:
    """``runs - 1`` landing times splitting the input into runs of similar
    time span; the last run takes everything (``None``)."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    span = lines.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if span["lo"] is None or runs == 1:
        return [None]
    step = (span["hi"] - span["lo"]) / runs
    return [span["lo"] + step * i for i in range(1, runs)] + [None]

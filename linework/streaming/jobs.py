"""Structured Streaming jobs over landing folders.

Every job takes a stream of landed lines (see :func:`read_landing`), keeps
its progress and state in ``checkpoint`` and writes an output table that a
restart continues exactly once.  ``start_*`` functions return the running
query; the ``*_table`` readers return the current result.

* word totals and department age sums are stateful aggregations; their
  changed rows go to a changelog table after every batch;
* staff enrichment is a stream-static join appended to a Parquet table;
* daily word counts go to a changelog table, too; a day is shown once the
  newest landing time rules out that admissible lines are yet to land;
* the join of two streams keeps both sides in its state, so either may land first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.tokens import tokens
from linework.operators.combine import fits_broadcast
from linework.operators.text import tokenize
from linework.streaming.landing import (changelog_writer, day_end, distinct_stream_lines,
                                        read_changelog)
from linework.sources.records import parse_departments, parse_employees

# Lines count for a day only if they land at most this long after the day ends.
ALLOWED_LATENESS = "INTERVAL 2 DAYS"
# State lives on the executors' disks, not in their memory, and in the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(df: DataFrame, checkpoint: str, mode: str, trigger_once: bool,
                 sink: str | None = None, path: str | None = None, batch_fn=None,
                 state_partitions: int | None = None):
    """Start a query whose stateful operators keep ``state_partitions`` state
    partitions (default: one per core of the cluster).

    Every micro-batch visits every state partition, so the count should
    follow the size of the state, not a batch default.  It is fixed by the
    first run and recorded in the checkpoint; the setting applies only to
    the session copy the query takes when it starts.
    """
    spark = df.sparkSession
    parts = state_partitions or spark.sparkContext.defaultParallelism
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(sink).option("path", path)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(
        processingTime="10 seconds")
    settings = {"spark.sql.shuffle.partitions": str(parts),
                "spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def start_word_totals(lines: DataFrame, table: str, checkpoint: str,
                      trigger_once: bool = True, state_partitions: int | None = None):
    """Running word totals of a text-line stream into a changelog table."""
    distinct = distinct_stream_lines(lines.select("source_file", "byte_offset", "line",
                                                  "landed_at"))
    counts = tokenize(distinct, "line", "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("word_count"))
    return start_stream(counts, checkpoint, "update", trigger_once,
                        batch_fn=changelog_writer(table), state_partitions=state_partitions)


def word_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """Current word totals written by :func:`start_word_totals`."""
    return read_changelog(spark, table, ["word"], ["word_count"])


def start_department_ages(lines: DataFrame, table: str, checkpoint: str,
                          trigger_once: bool = True, state_partitions: int | None = None):
    """Running age sums and line counts per department (lenient parse, every
    line counted once) into a changelog table."""
    distinct = distinct_stream_lines(lines.select("source_file", "byte_offset", "line",
                                                  "landed_at"))
    parsed = parse_employees(distinct, keep=())
    sums = parsed.groupBy("department_id").agg(
        F.sum(F.col("age").cast("long")).alias("age_sum"),
        F.count(F.lit(1)).alias("lines"))
    return start_stream(sums, checkpoint, "update", trigger_once,
                        batch_fn=changelog_writer(table), state_partitions=state_partitions)


def department_ages_table(spark: SparkSession, table: str) -> DataFrame:
    """Current mean age per department from :func:`start_department_ages`."""
    current = read_changelog(spark, table, ["department_id"], ["age_sum", "lines"])
    return current.select("department_id",
                          (F.col("age_sum") / F.col("lines")).alias("avg_age"))


def start_staff_enrichment(lines: DataFrame, lookup: DataFrame, path: str,
                           checkpoint: str, trigger_once: bool = True,
                           state_partitions: int | None = None):
    """Append every new employee line with its department name (null when
    unknown) to a Parquet table; ``lookup`` is the static department list.

    The list is broadcast when its measured size allows, else joined by
    shuffle; the stream side is never collected.
    """
    distinct = distinct_stream_lines(lines.select("source_file", "byte_offset", "line",
                                                  "landed_at"))
    parsed = parse_employees(distinct, keep=("source_file", "byte_offset", "line"))
    side = F.broadcast(lookup) if fits_broadcast(lookup) else lookup
    enriched = parsed.join(side, "department_id", "left").select(
        "department_id", "department_name", "source_file", "byte_offset", "line")
    return start_stream(enriched, checkpoint, "append", trigger_once, sink="parquet",
                        path=path, state_partitions=state_partitions)


def enriched_staff_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended by :func:`start_staff_enrichment` (committed files only)."""
    return spark.read.parquet(path)


def start_department_join(staff: DataFrame, departments: DataFrame, path: str, checkpoint: str,
                          trigger_once: bool = True, state_partitions: int | None = None,
                          salts: int = 8):
    """Append each pair of an employee line and a valid department line with the
    same id to a Parquet table, whichever of the two lands first.

    Nothing is forgotten, so no match is lost for coming late.  A department's
    employee lines are spread over ``salts`` keys, and its name is sent to each,
    so a large department doesn't fill one state partition.
    """
    lines = parse_employees(distinct_stream_lines(staff), keep=(
        "source_file", "byte_offset", "line")).select(
        "department_id", "source_file", "byte_offset", "line",
        F.pmod(F.xxhash64("source_file", "byte_offset"), F.lit(salts)).alias("_salt"))
    names = parse_departments(distinct_stream_lines(departments), on_error="drop", keep=(
        "source_file", "byte_offset")).select(
        "department_id", "department_name", F.col("source_file").alias("dept_source_file"),
        F.col("byte_offset").alias("dept_byte_offset"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_salt"))
    joined = lines.join(names, ["department_id", "_salt"]).select(
        "department_id", "department_name", "source_file", "byte_offset", "line",
        "dept_source_file", "dept_byte_offset",
        F.concat_ws(",", "department_name", "line").alias("text"))
    return start_stream(joined, checkpoint, "append", trigger_once, sink="parquet", path=path,
                        state_partitions=state_partitions)


def start_landing_day_word_counts(lines: DataFrame, table: str, checkpoint: str,
                                  trigger_once: bool = True, state_partitions: int | None = None):
    """Running word counts per calendar day of ``landed_at`` into a changelog table.

    The day of landing is known on arrival, so no line is late for it.
    """
    distinct = distinct_stream_lines(lines.select("source_file", "byte_offset", "line",
                                                  "landed_at"))
    day = F.date_trunc("day", "landed_at").cast("timestamp_ntz").alias("window_start")
    words = distinct.select(day, F.explode(tokens("line")).alias("word"))
    counts = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("word_count"))
    return start_stream(counts, checkpoint, "update", trigger_once,
                        batch_fn=changelog_writer(table), state_partitions=state_partitions)


def landing_day_word_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """Current counts of :func:`start_landing_day_word_counts`."""
    current = read_changelog(spark, table, ["window_start", "word"], ["word_count"])
    return current.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY"))
                          .alias("window_end"), "word", "word_count")


def start_daily_word_counts(lines: DataFrame, table: str, checkpoint: str,
                            trigger_once: bool = True, state_partitions: int | None = None):
    """Running word counts per calendar day of ``file_time`` into a changelog table.

    A line counts for its day only if it lands at most two days after the day
    ends; later lines are dropped by that rule, whatever the batch.  One more
    row, without day and word, keeps the newest landing time.  It alone closes
    days, so a file with a wrong data time can't.
    """
    distinct = distinct_stream_lines(lines.select("source_file", "byte_offset", "line",
                                                  "file_time", "landed_at"))
    admitted = F.col("landed_at") <= day_end("file_time") + F.expr(ALLOWED_LATENESS)
    clock = F.array(F.lit(None).cast("string"))
    words = distinct.select(
        F.date_trunc("day", "file_time").cast("timestamp_ntz").alias("day"), "landed_at",
        F.explode(F.when(admitted, F.concat(tokens("line"), clock)).otherwise(clock))
        .alias("word"))
    counts = words.groupBy(F.when(F.col("word").isNotNull(), F.col("day")).alias("window_start"),
                           "word").agg(F.count(F.lit(1)).alias("word_count"),
                                       F.max("landed_at").alias("newest"))
    return start_stream(counts, checkpoint, "update", trigger_once,
                        batch_fn=changelog_writer(table), state_partitions=state_partitions)


def daily_word_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """Counts of the closed days: those whose end is over two days before the
    newest landing time.  A file presented out of landing order still adds its
    admitted lines to a closed day."""
    current = read_changelog(spark, table, ["window_start", "word"], ["word_count", "newest"])
    clock = current.where("word is null").select(F.col("newest").alias("now"))
    window_end = F.col("window_start") + F.expr("INTERVAL 1 DAY")
    return (current.where("word is not null").crossJoin(F.broadcast(clock))
            .where(window_end + F.expr(ALLOWED_LATENESS) < F.col("now"))
            .select("window_start", window_end.alias("window_end"), "word", "word_count"))


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """The same daily counts over a bounded table of lines, as one batch job."""
    distinct = lines.dropDuplicates(["source_file", "byte_offset"])
    admitted = distinct.where(
        F.col("landed_at") <= day_end("file_time") + F.expr(ALLOWED_LATENESS))
    words = tokenize(admitted, "line", "word", keep=("file_time",))
    counts = words.groupBy(F.window("file_time", "1 day"), "word").agg(
        F.count(F.lit(1)).alias("word_count"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "word", "word_count")

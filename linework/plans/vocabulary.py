"""What the texts say, where and when: neighbours, weights and rising words.

Tokens and line copies are treated as in :mod:`linework.plans.words`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions.tokens import TOKEN_PATTERN, tokens
from linework.operators.combine import lookup_join
from linework.operators.text import tokenize, word_count as count_words
from linework.operators.topk import top_k_per_group
from linework.plans.inputs import DISTINCT_TEXT_LINES_SQL, TEXT, lines
from linework.plans.words import TEXT_TOKENS_SQL, WORD_COUNT_BY_FILE_SQL, word_count_by_file
from linework.session import scratch_path
from linework.sources.landed import read_landed

# Registers of a daily sketch, as a power of two: a standard error of about 0.3%.
SKETCH_BITS = 17


def next_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, which words follow it in a line, how often and with what share.

    Pairs are counted inside map tasks first.  A common word's followers are joined
    with its total by a merge join, which adaptive execution splits over tasks.
    """
    words = lines(spark, data_dir, TEXT).select(tokens("line").alias("w")).where("size(w) > 1")
    pairs = words.select(F.explode(F.arrays_zip(
        F.expr("slice(w, 1, size(w) - 1)").alias("word"), F.expr("slice(w, 2, size(w) - 1)")
        .alias("next_word"))).alias("pair")).select("pair.*")
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("pair_count"))
    totals = counts.groupBy("word").agg(F.sum("pair_count").alias("total"))
    return counts.join(totals.hint("merge"), "word").select(
        "word", "next_word", "pair_count", (F.col("pair_count") / F.col("total")).alias("share"))


def word_weights_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each word sets its file apart: count * ln(files / files with it).

    The counts stay where they were made: the vocabulary with its file counts is
    stored and sent to every task if its measured size allows it.
    """
    counts = word_count_by_file(spark, data_dir)
    path = scratch_path(spark, "word_files")
    counts.groupBy("word").agg(F.count(F.lit(1)).alias("file_count")).write.parquet(path)
    files = (read_landed(spark, data_dir, TEXT).where(F.col("line").rlike(TOKEN_PATTERN))
             .agg(F.countDistinct("source_file").alias("_files")))
    weight = F.col("word_count") * F.log(F.col("_files") / F.col("file_count"))
    return lookup_join(counts, spark.read.parquet(path), "word", "inner").crossJoin(
        F.broadcast(files)).select(
        "source_file", "word", "word_count", "file_count", weight.alias("weight"))


def rising_words_by_month(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` words of each month whose use rose most clearly on the month before.

    The score is the log-likelihood ratio of the word's two shares.  Every count is
    also handed on to the next month, so one aggregation meets both.
    """
    text = lines(spark, data_dir, TEXT, ("source_file", "byte_offset", "line", "file_time"))
    monthly = count_words(text.withColumn("month", F.trunc("file_time", "month")), by=("month",))
    both = monthly.select("word", F.expr("""inline(array(
        struct(month, word_count AS a, 0L AS b),
        struct(CAST(add_months(month, 1) AS date) AS month, 0L AS a, word_count AS b)))"""))
    words = both.groupBy("month", "word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = words.groupBy(F.col("month").alias("_month")).agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b")).where("all_a > 0 AND all_b > 0")
    rate = (F.col("a") + F.col("b")) / (F.col("all_a") + F.col("all_b"))

    def part(count: str, total: str):
        return F.when(F.col(count) > 0, F.col(count) * F.log(
            F.col(count) / (F.col(total) * rate))).otherwise(0.0)

    risen = words.join(F.broadcast(totals), F.col("month") == F.col("_month")).where(
        "CAST(a AS decimal(19,0)) * all_b > CAST(b AS decimal(19,0)) * all_a").select(
        "month", "word", F.col("a").alias("word_count"), F.col("b").alias("previous_count"),
        (2 * (part("a", "all_a") + part("b", "all_b"))).alias("score"))
    return top_k_per_group(risen, ["month"], [F.desc("score"), F.asc("word")], k).select(
        "month", F.col("rank").cast("int").alias("rank"), "word", "word_count",
        "previous_count", "score")


def write_daily_vocabulary(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store a summary of each landing day: its tokens and a sketch of its words."""
    text = lines(spark, data_dir, TEXT, ("source_file", "byte_offset", "line", "landed_at"))
    words = text.select(F.to_date("landed_at").alias("day"),
                        F.explode_outer(tokens("line")).alias("word"))
    words.groupBy("day").agg(
        F.count("word").alias("tokens"), F.hll_sketch_agg("word", SKETCH_BITS).alias("words")
    ).write.mode("errorifexists").parquet(path)


def words_in_periods(spark: SparkSession, path: str,
                     periods: list[tuple] | None = None) -> DataFrame:
    """Tokens and estimated distinct words of each period, from stored summaries.

    ``periods`` are pairs of first and last day, which may overlap.  By default
    they are all calendar months from the first landing to the last, and the
    time from the first month to the last as a whole.
    """
    days = spark.read.parquet(path)
    if periods is None:
        months = days.agg(F.trunc(F.min("day"), "month").alias("first"),
                          F.last_day(F.max("day")).alias("last")).where("first IS NOT NULL")
        asked = months.select(F.explode(F.expr("""array_append(
            transform(sequence(first, last, INTERVAL 1 MONTH),
                      m -> struct(m AS first_day, last_day(m) AS last_day)),
            struct(first AS first_day, last AS last_day))""")).alias("p")).select("p.*")
    else:
        asked = spark.createDataFrame(
            [(str(first), str(last)) for first, last in periods], "first_day string, last_day string"
        ).select(*[F.col(c).cast("date").alias(c) for c in ("first_day", "last_day")])
    # An empty sketch keeps periods without any word at 0.
    of_days = asked.distinct().select("*", F.explode_outer(F.expr(
        "CASE WHEN first_day <= last_day THEN sequence(first_day, last_day) END")).alias("day"))
    merged = of_days.join(days, "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("total_tokens"),
        F.hll_union_agg("words").alias("words"))
    return merged.select("first_day", "last_day", "total_tokens", F.when(
        F.col("total_tokens") > 0, F.hll_sketch_estimate("words")).otherwise(0).cast("double")
        .alias("distinct_words_est"))


def distinct_words_by_period(spark: SparkSession, data_dir: str, periods: list[tuple] | None = None,
                             folder: str | None = None) -> DataFrame:
    """Vocabulary size of the texts that landed in each period."""
    path = folder or scratch_path(spark, "daily_vocabulary")
    write_daily_vocabulary(spark, data_dir, path)
    return words_in_periods(spark, path, periods)


# --- DuckDB statements of the same results --------------------------------

NEXT_WORD_SHARES_SQL = f"""
WITH l AS (SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS w
           FROM ({DISTINCT_TEXT_LINES_SQL})),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM l WHERE len(w) > 1)
SELECT p[1] AS word, p[2] AS next_word, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY p[1]) AS share
FROM p GROUP BY p[1], p[2]
"""

WORD_WEIGHTS_BY_FILE_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
n AS (SELECT *, count(*) OVER (PARTITION BY word) AS file_count FROM c)
SELECT source_file, word, word_count, file_count,
       word_count * ln((SELECT count(DISTINCT source_file) FROM c) / file_count) AS weight
FROM n
"""

RISING_WORDS_BY_MONTH_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('month', file_time) AS DATE) AS month, word, count(*) AS n
           FROM ({TEXT_TOKENS_SQL}) JOIN ({DISTINCT_TEXT_LINES_SQL})
             USING (source_file, byte_offset) GROUP BY ALL),
m AS (SELECT month, sum(n) AS total FROM w GROUP BY month),
r AS (SELECT w.month, w.word, w.n AS a, coalesce(p.n, 0) AS b, m.total AS x, q.total AS y,
             (a + b) / (x + y) AS rate
      FROM w JOIN m ON m.month = w.month JOIN m q ON q.month = w.month - INTERVAL 1 MONTH
           LEFT JOIN w p ON p.word = w.word AND p.month = w.month - INTERVAL 1 MONTH
      WHERE w.n * q.total > coalesce(p.n, 0) * m.total),
s AS (SELECT *, 2 * (a * ln(a / (x * rate))
             + CASE WHEN b > 0 THEN b * ln(b / (y * rate)) ELSE 0 END) AS score FROM r)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY score DESC, word) AS INTEGER)
         AS rank, word, a AS word_count, b AS previous_count, score
FROM s QUALIFY rank <= 50
"""

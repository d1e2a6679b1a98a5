"""Word jobs over the free-text line table.

Tokens are maximal runs of characters other than space, tab, LF, CR and FF;
nothing is normalised except in :func:`word_count_folded`.  Each line is
counted once however often it was listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.tokens import fold_text, tokens
from linework.operators.approx import frequent_items
from linework.operators.sort import total_sort
from linework.operators.text import tokenize, word_count as count_words
from linework.operators.topk import top_k
from linework.plans.inputs import DISTINCT_TEXT_LINES_SQL, TEXT, lines
from linework.session import default_parts, shared_dir
from linework.sources.kv_text import write_kv_text
from linework.sources.landed import distinct_lines, read_landed
from linework.sources.text_files import read_lines

# Text that one task counts by file, and the length from which a file is spread
# over several tasks.
PART_BYTES = LONG_FILE = 8 << 20


def _text(spark: SparkSession, data_dir: str,
          columns: tuple[str, ...] = ("source_file", "byte_offset", "line")) -> DataFrame:
    return lines(spark, data_dir, TEXT, columns)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all text lines."""
    return count_words(_text(spark, data_dir))


def count_words_in_folder(spark: SparkSession, input_path: str, output_path: str,
                          mode: str = "replace") -> str:
    """Word count of every file under ``input_path``, written as
    ``word<TAB>count`` part files to ``output_path``.  ``replace`` replaces
    earlier output there.  Returns the folder written."""
    counts = count_words(read_lines(spark, input_path))
    return write_kv_text(counts, output_path, "word", "word_count", mode=mode)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in every file.

    The lines of a file meet in one task, so its counts are complete there and
    move no further.  Files of ``LONG_FILE`` bytes or more are spread over all
    tasks line by line, and their counts are added up.  The number of tasks
    follows the size of the text, so that each holds a bounded part of it.
    """
    text = read_landed(spark, data_dir, TEXT).select("source_file", "byte_offset", "line")
    parts = text_parts(spark, data_dir)
    long = F.broadcast(text.where(F.col("byte_offset") >= LONG_FILE)
                       .select("source_file").distinct())
    whole = text.join(long, "source_file", "left_anti").repartition(parts, "source_file")
    spread = text.join(long, "source_file", "left_semi").repartition(
        parts, "source_file", "byte_offset")
    return count_words(distinct_lines(whole), by=("source_file",)).unionByName(
        count_words(distinct_lines(spread), by=("source_file",)))


def text_parts(spark: SparkSession, data_dir: str) -> int:
    """Tasks for a job over all text lines, each with ``PART_BYTES`` of text or so."""
    size = read_landed(spark, data_dir, TEXT).agg(F.sum(F.octet_length("line"))).first()[0]
    return 1 + (size or 0) // PART_BYTES


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, token occurrences and distinct lines, as one row.

    Both branches start from the same deduplicated lines, so Spark runs that
    shuffle once and reuses it: one branch counts lines and tokens per line,
    the other counts distinct words.
    """
    text = _text(spark, data_dir)
    vocabulary = count_words(text).agg(F.count(F.lit(1)).alias("distinct_words"))
    line_total = text.agg(F.count(F.lit(1)).alias("lines"),
                          F.sum(F.size(tokens("line")).cast("long")).alias("total_tokens"))
    both = vocabulary.unionByName(line_total, allowMissingColumns=True)
    return both.agg(F.coalesce(F.max("distinct_words"), F.lit(0)).cast("long")
                    .alias("distinct_words"),
                    F.coalesce(F.max("total_tokens"), F.lit(0)).cast("long")
                    .alias("total_tokens"),
                    F.coalesce(F.max("lines"), F.lit(0)).cast("long").alias("lines"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return tokenize(_text(spark, data_dir), "line", "token", index_col="token_index",
                    keep=("source_file", "byte_offset"))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    ranked = top_k(word_count(spark, data_dir), [F.desc("word_count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "word_count")


def words_sorted_by_count(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """All words globally sorted by count (descending), then word, in ``n``
    ordered parts, with their global 1-based position."""
    shared_dir(spark)
    laid = total_sort(word_count(spark, data_dir), [F.desc("word_count"), F.asc("word")],
                      n or default_parts(spark))
    return laid.select("word", "word_count", F.col("part").cast("int"), "global_pos")


def write_words_by_count(spark: SparkSession, data_dir: str, output_path: str,
                         n: int | None = None, mode: str = "error") -> str:
    """Write ``count<TAB>word`` part files whose concatenation is sorted."""
    laid = total_sort(word_count(spark, data_dir), [F.desc("word_count"), F.asc("word")],
                      n or default_parts(spark), global_col=None)
    return write_kv_text(laid, output_path, "word_count", "word", mode=mode)


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts after NFKC normalisation and Unicode lower-casing.

    Folding a line equals folding each of its raw tokens: the delimiters
    neither compose nor decompose with their neighbours, and a token's edges
    see the same case context either way.  So the raw words are counted in
    the JVM first and only the distinct words pass through the Python fold;
    a folded word may split again (no-break and ideographic spaces become
    spaces), and the pieces' counts are summed.
    """
    raw = count_words(_text(spark, data_dir))
    folded = raw.select(fold_text("word").alias("folded"), "word_count")
    pieces = folded.select(F.explode(tokens("folded")).alias("word"), "word_count")
    return pieces.groupBy("word").agg(F.sum("word_count").alias("word_count"))


def line_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file: lines, blank lines, tokens, UTF-8 bytes, largest offset."""
    text = _text(spark, data_dir,
                 ("source_file", "byte_offset", "line", "file_time", "landed_at"))
    per_line = text.select("source_file", "byte_offset", "file_time", "landed_at",
                           F.size(tokens("line")).alias("n_tokens"),
                           F.octet_length("line").alias("n_bytes"))
    return per_line.groupBy("source_file").agg(
        F.max("file_time").alias("file_time"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("n_tokens") == 0).cast("long")).alias("blank_lines"),
        F.sum(F.col("n_tokens").cast("long")).alias("tokens"),
        F.sum(F.col("n_bytes").cast("long")).alias("text_bytes"),
        F.max("byte_offset").alias("max_offset"))


def repeated_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts with at least one token found at two or more places."""
    text = _text(spark, data_dir).where(F.size(tokens("line")) > 0)
    return (text.groupBy("line")
                .agg(F.count(F.lit(1)).alias("places"),
                     F.countDistinct("source_file").alias("files"))
                .where(F.col("places") >= 2))


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: all occurrences, number of files and the sorted file list.

    As file lists don't shrink in map tasks, the counts are dealt by word first,
    over as many tasks as the text asks for.
    """
    per_file = word_count_by_file(spark, data_dir).repartition(
        text_parts(spark, data_dir), "word")
    return per_file.groupBy("word").agg(
        F.sum("word_count").alias("word_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.array_sort(F.collect_list("source_file")).alias("files"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size and exact token occurrences.

    A HyperLogLog sketch with 2^18 registers (relative standard error about
    0.2%) is built in each task and merged; memory stays fixed whatever the
    vocabulary.
    """
    words = tokenize(_text(spark, data_dir), "line", "word")
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", 18)).cast("double")
        .alias("distinct_words_est"),
        F.count(F.lit(1)).alias("total_tokens"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100,
                     capacity: int = 4000) -> DataFrame:
    """Up to ``k`` frequent words with counts within T/(capacity+1) of exact."""
    words = tokenize(_text(spark, data_dir), "line", "word")
    return frequent_items(words, "word", k, capacity, "word_count_est")


# --- DuckDB statements of the same results --------------------------------

TEXT_TOKENS_SQL = f"""
SELECT source_file, byte_offset, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word
FROM ({DISTINCT_TEXT_LINES_SQL})
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS word_count FROM ({TEXT_TOKENS_SQL}) GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT source_file, word, count(*) AS word_count FROM ({TEXT_TOKENS_SQL})
GROUP BY source_file, word
"""

DISTINCT_WORDS_SQL = f"""
SELECT (SELECT count(DISTINCT word) FROM ({TEXT_TOKENS_SQL})) AS distinct_words,
       (SELECT count(*) FROM ({TEXT_TOKENS_SQL})) AS total_tokens,
       (SELECT count(*) FROM ({DISTINCT_TEXT_LINES_SQL})) AS lines
"""

TOKENIZED_LINES_SQL = f"""
SELECT source_file, byte_offset, CAST(i AS INTEGER) AS token_index, t[i] AS token
FROM (SELECT source_file, byte_offset, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t
      FROM ({DISTINCT_TEXT_LINES_SQL})),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank,
       word, word_count
FROM ({WORD_COUNT_SQL})
QUALIFY rank <= 100
"""

LINE_STATS_BY_FILE_SQL = f"""
SELECT source_file, max(file_time) AS file_time, max(landed_at) AS landed_at,
       count(*) AS lines,
       CAST(sum(CASE WHEN len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) = 0
                     THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))) AS BIGINT) AS tokens,
       CAST(sum(strlen(line)) AS BIGINT) AS text_bytes,
       max(byte_offset) AS max_offset
FROM ({DISTINCT_TEXT_LINES_SQL})
GROUP BY source_file
"""

REPEATED_TEXT_LINES_SQL = f"""
SELECT line, count(*) AS places, count(DISTINCT source_file) AS files
FROM ({DISTINCT_TEXT_LINES_SQL})
WHERE len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) > 0
GROUP BY line HAVING count(*) >= 2
"""

WORD_FILE_INDEX_SQL = f"""
SELECT word, CAST(sum(word_count) AS BIGINT) AS word_count, count(*) AS file_count,
       list_sort(list(source_file)) AS files
FROM ({WORD_COUNT_BY_FILE_SQL})
GROUP BY word
"""

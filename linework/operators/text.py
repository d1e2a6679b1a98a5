"""Tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.tokens import tokens


def tokenize(df: DataFrame, text_col: str = "line", token_col: str = "token",
             index_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, with the 1-based position when
    ``index_col`` is given.  Blank lines give no row."""
    if index_col is None:
        return df.select(*keep, F.explode(tokens(text_col)).alias(token_col))
    exploded = df.select(*keep, F.posexplode(tokens(text_col)).alias("_pos", token_col))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(index_col), token_col)


def word_count(df: DataFrame, text_col: str = "line", word_col: str = "word",
               count_col: str = "word_count", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct token, optionally per ``by`` columns.

    Tokens are produced and pre-counted inside each map task; the shuffle
    carries one partial count per (key, word) and task.
    """
    words = tokenize(df, text_col, word_col, keep=by)
    return words.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias(count_col))

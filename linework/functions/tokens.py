"""Whitespace tokens and case/compatibility folding.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Vertical tab, no-break space and ideographic
space are token characters; case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five delimiter characters: U+0020, U+0009, U+000A, U+000D, U+000C.
DELIMITER_CLASS = r"[ \t\n\r\f]"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for a blank line."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of tokens in ``text``."""
    return F.size(tokens(text))


@F.pandas_udf(T.StringType())
def fold_text(text: pd.Series) -> pd.Series:
    """NFKC form, then Unicode default lower case (vectorised over a batch)."""
    return text.map(
        lambda s: None if s is None else unicodedata.normalize("NFKC", s).lower())

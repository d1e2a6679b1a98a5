"""Comma-separated fields and strict integer fields as column expressions.

The record format is not CSV: a line is cut at every comma with no quoting,
escaping or trimming, and trailing empty fields are dropped (``6,a,40,100,1,,``
has five fields).  An integer field is an optional sign followed by ASCII
digits that fits a 32-bit signed int; ``+42`` and ``007`` pass, `` 48``,
``27.0`` and full-width digits do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match of a signed run of ASCII digits (Java regex syntax).
INT_FIELD_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Array of the fields of ``line``; trailing empty fields are dropped."""
    quoted = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    return F.split(F.rtrim(_col(line), F.lit(sep)), quoted)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a field array, null when out of range."""
    return F.get(fields, index)


def int_field(text: Column | str) -> Column:
    """``text`` as a 32-bit int when it is a strict integer field, else null."""
    text = _col(text)
    return F.when(text.rlike(INT_FIELD_PATTERN), text.try_cast("int"))


def split_pair(line: Column | str) -> tuple[Column, Column]:
    """Key and value of a ``key<TAB>value`` line.

    The key is the text before the first tab and the value everything after
    it; a line with no tab is all key with an empty value.
    """
    parts = F.split(_col(line), "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))

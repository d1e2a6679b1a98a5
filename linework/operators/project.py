"""Projections: typed positional fields and keyed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.functions.fields import field, int_field, split_fields
from linework.sources.records import apply_on_error


def extract_field(df: DataFrame, index: int, name: str, dtype: T.DataType = T.IntegerType(),
                  line_col: str = "line", sep: str = ",", on_error: str = "null"
                  ) -> DataFrame:
    """Add field ``index`` (0-based) of ``line_col`` as column ``name``.

    The line is not otherwise parsed or checked.  An int field must be a
    strict integer; with ``on_error='null'`` a missing or malformed field is
    null, ``'drop'`` removes such rows and ``'fail'`` stops the job.
    """
    raw = field(split_fields(line_col, sep), index)
    if isinstance(dtype, T.IntegerType):
        value = int_field(raw)
    elif isinstance(dtype, T.StringType):
        value = raw
    else:
        raise TypeError(f"unsupported field type {dtype}")
    out = df.withColumn(name, value)
    if on_error == "null":
        return out
    flagged = out.withColumn("_has_field", F.col(name).isNotNull())
    return apply_on_error(flagged, "_has_field", on_error, "record").drop("_has_field")


def key_by(df: DataFrame, keys: list[str | Column], value: str | Column,
           key_col: str | None = None, value_col: str = "value") -> DataFrame:
    """Records of a key and a payload.

    One key column keeps its name; several are kept side by side, or packed
    into one struct column when ``key_col`` is given.  ``value`` may be a
    field or the whole line.
    """
    key_exprs = [F.col(k) if isinstance(k, str) else k for k in keys]
    payload = (F.col(value) if isinstance(value, str) else value).alias(value_col)
    if key_col:
        return df.select(F.struct(*key_exprs).alias(key_col), payload)
    return df.select(*key_exprs, payload)

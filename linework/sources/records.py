"""Positional records: typed tables from comma-separated lines.

A record type is a declared positional schema of int and string fields.
Parsing is lenient in the manner of a field-by-field record parser:

* the line must have exactly as many fields as the schema;
* fields are taken left to right until the first int field that is not a
  strict integer; that field and every later int field become 0, and a
  string field is set only if every int field before it parsed;
* with the wrong field count every int field is 0 and every string null.

``is_valid`` is true when the count matches and every int field parsed.
``on_error`` chooses what happens to the rest: ``keep`` returns them as
parsed, ``drop`` removes them, ``fail`` stops the job at the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.functions.fields import field, int_field, split_fields

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("employee_id", T.IntegerType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
])

DEPARTMENT_SCHEMA = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
])

ON_ERROR = ("keep", "drop", "fail")


def record_columns(line: Column, schema: T.StructType, sep: str = ","
                   ) -> tuple[list[Column], Column]:
    """Typed field columns and the validity column for one record layout,
    as single expressions over ``line``."""
    fields = split_fields(line, sep)
    ok = F.coalesce(F.size(fields) == F.lit(len(schema)), F.lit(False))
    columns = []
    for index, spec in enumerate(schema.fields):
        raw = field(fields, index)
        if isinstance(spec.dataType, T.IntegerType):
            value = int_field(raw)
            ok = ok & value.isNotNull()
            columns.append(F.when(ok, value).otherwise(F.lit(0)).alias(spec.name))
        elif isinstance(spec.dataType, T.StringType):
            columns.append(F.when(ok, raw).alias(spec.name))
        else:
            raise TypeError(f"unsupported field type {spec.dataType} for {spec.name}")
    return columns, ok


def _staged_parse(lines: DataFrame, schema: T.StructType, line_col: str, sep: str,
                  carried: list[str], valid_col: str) -> DataFrame:
    """Parse in three projections - fields, integer values, typed columns -
    so the split and each integer check run once per line."""
    for spec in schema.fields:
        if not isinstance(spec.dataType, (T.IntegerType, T.StringType)):
            raise TypeError(f"unsupported field type {spec.dataType} for {spec.name}")
    split = lines.select(*carried, split_fields(F.col(line_col), sep).alias("_fields"))
    raw = [field(F.col("_fields"), i) for i in range(len(schema))]
    values = split.select(
        *carried, F.size("_fields").alias("_n"),
        *[(int_field(raw[i]) if isinstance(spec.dataType, T.IntegerType) else raw[i])
          .alias(f"_v{i}") for i, spec in enumerate(schema.fields)])
    ok = F.coalesce(F.col("_n") == F.lit(len(schema)), F.lit(False))
    columns = []
    for i, spec in enumerate(schema.fields):
        value = F.col(f"_v{i}")
        if isinstance(spec.dataType, T.IntegerType):
            ok = ok & value.isNotNull()
            columns.append(F.when(ok, value).otherwise(F.lit(0)).alias(spec.name))
        else:
            columns.append(F.when(ok, value).alias(spec.name))
    return values.select(*carried, *columns, ok.alias(valid_col))


def fail_on(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Stop the job when any row satisfies ``bad``.

    The check sits in a filter so that column pruning can never drop it.
    """
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _where_from(df: DataFrame) -> Column:
    if "source_file" in df.columns and "byte_offset" in df.columns:
        return F.concat(F.col("source_file"), F.lit(" at byte "),
                        F.col("byte_offset").cast("string"))
    return F.lit("input")


def apply_on_error(df: DataFrame, valid_col: str, on_error: str, what: str) -> DataFrame:
    """Keep, drop or fail on the rows whose ``valid_col`` is false.

    ``drop`` and ``fail`` emit each row through a generator over a one-row
    array that is null for an invalid row (or raises, for ``fail``).  A plain
    filter would be pushed below the projections that compute validity and
    parse every line a second time; a generator stays where it is, and its
    error check cannot be pruned away.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    if on_error == "keep":
        return df
    row = F.array(F.struct(*[F.col(c) for c in df.columns]))
    if on_error == "drop":
        kept = F.when(F.col(valid_col), row)
    else:
        message = F.concat(F.lit(f"invalid {what} line in "), _where_from(df))
        kept = F.when(F.col(valid_col), row).otherwise(F.raise_error(message))
    return df.select(F.inline(kept))


def parse_records(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                  sep: str = ",", on_error: str = "keep", valid_col: str = "is_valid",
                  keep: tuple[str, ...] | None = None, what: str = "record") -> DataFrame:
    """Parse ``line_col`` of every row into the fields of ``schema``.

    ``keep`` lists the input columns to carry along (all of them by default).
    """
    carried = list(lines.columns if keep is None else keep)
    if line_col not in carried:
        lines = lines.select(*carried, line_col)
    parsed = _staged_parse(lines, schema, line_col, sep, carried, valid_col)
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    if on_error == "keep":
        return parsed
    # Only the parsed fields go through the generator; carried columns pass
    # by, so later filters on them still reach the scan.
    produced = [*schema.fieldNames(), valid_col]
    row = F.array(F.struct(*[F.col(c) for c in produced]))
    if on_error == "drop":
        kept = F.when(F.col(valid_col), row)
    else:
        message = F.concat(F.lit(f"invalid {what} line in "), _where_from(parsed))
        kept = F.when(F.col(valid_col), row).otherwise(F.raise_error(message))
    return parsed.select(*carried, F.inline(kept))


def parse_employees(lines: DataFrame, on_error: str = "keep", line_col: str = "line",
                    keep: tuple[str, ...] | None = None) -> DataFrame:
    """Employee records ``employee_id,employee_name,age,salary,department_id``."""
    return parse_records(lines, EMPLOYEE_SCHEMA, line_col=line_col, on_error=on_error,
                         keep=keep, what="employee")


def parse_departments(lines: DataFrame, on_error: str = "keep", line_col: str = "line",
                      keep: tuple[str, ...] | None = None) -> DataFrame:
    """Department records ``department_id,department_name``."""
    return parse_records(lines, DEPARTMENT_SCHEMA, line_col=line_col, on_error=on_error,
                         keep=keep, what="department")


def read_records(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                 on_error: str = "keep") -> DataFrame:
    """Read a folder of delimited text files with a declared positional schema.

    Returns ``source_file`` (full path), ``line``, the schema's fields and
    ``is_valid``.  The line reader drops a byte-order mark at the start of a
    file, so such a first line parses as if the mark were absent.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("value").alias("line")))
    return parse_records(lines, schema, sep=sep, on_error=on_error)

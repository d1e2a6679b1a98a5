"""Joins and keyed merges.

* :func:`shuffle_join` - both sides shuffled on the key and merged; for two
  inputs of any size.  A hot key is split by adaptive skew handling.
* :func:`lookup_join` - the small side is shipped to every task, but only
  after its measured size is under a bound; beyond it the join shuffles.
* :func:`write_bucketed` / :func:`bucketed_join` - both sides stored once,
  bucketed and sorted on the key, after which joins move no rows.
* :func:`merge_by_key` - UNION ALL of several keyed inputs, clustered by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.operators.latest import latest_by

# Bounds a side must meet before it is broadcast.
BROADCAST_MAX_ROWS = 5_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def shuffle_join(fact: DataFrame, dim: DataFrame, on: list[str] | str,
                 how: str = "inner") -> DataFrame:
    """Sort-merge equi-join of two inputs of any size."""
    return fact.join(dim.hint("merge"), on, how)


def salted_join(fact: DataFrame, dim: DataFrame, on: str, salts: int,
                how: str = "inner") -> DataFrame:
    """Equi-join that spreads every key over ``salts`` tasks.

    Each fact row takes a salt from a hash of all its columns, so a hot key
    is split ``salts`` ways; each dim row is repeated once per salt, so every
    split still meets all its partners.  Use it when one key holds a large
    share of ``fact`` and adaptive skew splitting is off or does not trigger.
    Only ``inner`` and ``left`` joins keep their meaning.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    if how not in ("inner", "left"):
        raise ValueError("salted joins support 'inner' and 'left' only")
    salted_fact = fact.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, [on, "_salt"], how).drop("_salt")


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of the bytes of ``df`` (one pass)."""
    widths = []
    for spec in df.schema.fields:
        if isinstance(spec.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(spec.name)), F.lit(0)) + 8)
        else:
            widths.append(F.lit(16))
    row_bytes = reduce(lambda a, b: a + b, widths, F.lit(16))
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return int(stats["rows"]), int(stats["bytes"])


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is small enough to replicate to every task."""
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def lookup_join(fact: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS,
                max_bytes: int = BROADCAST_MAX_BYTES,
                order_by: list[str] | None = None) -> DataFrame:
    """Join ``fact`` to a small ``dim`` without shuffling ``fact``.

    With ``order_by``, ``dim`` is first reduced to its last row per key in
    that order, so a key listed twice takes its latest value.  ``dim`` is
    then measured; it is broadcast only within the bounds, and otherwise the
    join falls back to a shuffle join with the same result.
    """
    if order_by:
        keys = [on] if isinstance(on, str) else list(on)
        values = [c for c in dim.columns if c not in keys]
        dim = latest_by(dim, keys, order_by, values).select(
            *keys, *[c for c in values if c not in order_by])
    if fits_broadcast(dim, max_rows, max_bytes):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim.hint("merge"), on, how)


def hash_join(fact: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "inner",
              max_rows: int = BROADCAST_MAX_ROWS,
              max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join without sorting either input: broadcast ``dim`` when it is
    measured small, else hash both sides on the key and build per task."""
    if fits_broadcast(dim, max_rows, max_bytes):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim.hint("shuffle_hash"), on, how)


def write_bucketed(df: DataFrame, table: str, key: str, n: int, path: str,
                   sort_cols: tuple[str, ...] = ()) -> None:
    """Store ``df`` as table ``table`` at ``path`` in ``n`` buckets on ``key``,
    each bucket sorted by ``key`` (then ``sort_cols``).

    The rows are first hash-partitioned exactly like the buckets so each task
    writes one bucket file.
    """
    (df.repartition(n, key)
       .write.bucketBy(n, key).sortBy(key, *sort_cols)
       .option("path", path).mode("errorifexists")
       .saveAsTable(table))


def bucket_of_file() -> F.Column:
    """The bucket number a bucketed table's file name carries."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)(\.c\d+)?\.", 1).cast("int")


def bucketed_join(spark: SparkSession, left_table: str, right_table: str,
                  on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join two tables bucketed alike on ``on``; the plan has no exchange."""
    return spark.table(left_table).join(spark.table(right_table).hint("merge"), on, how)


def merge_by_key(dfs: list[DataFrame], key: str, n: int | None = None,
                 spread: tuple[str, ...] = ()) -> DataFrame:
    """UNION ALL by column name, then cluster rows by ``key``.

    Duplicates and keys present in only one input all stay.  Rows are
    range-partitioned on ``key`` (then ``spread``) and sorted by ``key`` in
    each part, so read in part order every key is one contiguous run.  With
    ``spread`` columns a key holding many rows is split over consecutive
    parts instead of landing in one task.
    """
    merged = reduce(lambda a, b: a.unionByName(b), dfs)
    columns = [key, *spread]
    placed = (merged.repartitionByRange(n, *columns) if n
              else merged.repartitionByRange(*columns))
    return placed.sortWithinPartitions(key)

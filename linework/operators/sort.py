"""Partial, total, grouped and secondary sorts with their physical layout.

Each sort returns its rows with ``part`` (the partition, i.e. the output
file the row is written to) and ``pos`` (1-based place inside that part),
read from where the row actually is after the sort, so the layout that a
writer puts on disk can be checked.  Ties are broken by ``tiebreak`` columns
so that repeated runs lay rows out identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the record number in its low 33 bits.
_RECORD_MASK = (1 << 33) - 1


def _order(cols, ascending: bool = True) -> list[Column]:
    """Sort orders for column names; Column arguments are taken as given."""
    out = []
    for c in cols:
        if isinstance(c, str):
            out.append(F.col(c).asc() if ascending else F.col(c).desc())
        else:
            out.append(c)
    return out


def with_layout(df: DataFrame, part_col: str = "part", pos_col: str = "pos") -> DataFrame:
    """Add the partition number and 1-based position of every row."""
    record = F.monotonically_increasing_id().bitwiseAND(F.lit(_RECORD_MASK))
    return df.select("*", F.spark_partition_id().alias(part_col),
                     (record + 1).alias(pos_col))


def partial_sort(df: DataFrame, keys: list[str], n: int, ascending: bool = True,
                 tiebreak: tuple[str, ...] = (), partition_id: Column | None = None,
                 part_col: str = "part", pos_col: str = "pos") -> DataFrame:
    """Rows with equal keys share one of ``n`` parts; each part is sorted.

    Placement is Spark's hash of the keys unless ``partition_id`` gives the
    part number of every row.  No order holds across parts.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if partition_id is None:
        placed = df.repartition(n, *keys)
    else:
        placed = df.repartitionById(n, partition_id)
    ordered = placed.sortWithinPartitions(*_order(keys, ascending), *_order(tiebreak))
    return with_layout(ordered, part_col, pos_col)


def total_sort(df: DataFrame, keys: list, n: int, tiebreak: tuple[str, ...] = (),
               part_col: str = "part", pos_col: str = "pos",
               global_col: str | None = "global_pos") -> DataFrame:
    """Sort into ``n`` key ranges so the parts read in order are sorted.

    Range bounds come from a sample of the keys; rows with equal keys share
    a part.  ``keys`` may hold sort orders such as ``F.desc("n")``.  With
    ``global_col`` the 1-based position in the whole output is added: the
    laid-out rows are checkpointed to the shared folder so that counting the
    parts and numbering the rows see the same ranges, and the per-part
    offsets (``n`` rows) are broadcast.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    orders = _order(keys)
    laid = with_layout(
        df.repartitionByRange(n, *orders).sortWithinPartitions(*orders, *_order(tiebreak)),
        part_col, pos_col)
    if global_col is None:
        return laid
    laid = laid.checkpoint(eager=True)
    sizes = laid.groupBy(part_col).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part_col, F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    return (laid.join(F.broadcast(offsets), part_col)
                .withColumn(global_col, F.col("_offset") + F.col(pos_col))
                .drop("_offset"))


def sorted_groups(df: DataFrame, keys: list[str], order_by: list, rank_col: str = "rank"
                  ) -> DataFrame:
    """Rank rows inside each key group by ``order_by`` (1-based).

    Rows are range-partitioned on keys and order, so a large group spans
    several tasks.  A row's rank is its place in its part, less where its group
    begins there, plus the group's rows in earlier parts.  The laid-out rows
    are checkpointed to the shared folder, so both readings see the same ranges.
    """
    orders = [*_order(keys), *_order(order_by)]
    laid = with_layout(df.repartitionByRange(*orders).sortWithinPartitions(*orders),
                       "_part", "_pos").checkpoint()
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("_part", *keys)
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select(F.col("_part").alias("_in"), *[F.col(k).alias(f"_of_{k}") for k in keys],
                      (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1)
                      .alias("_shift")))
    same = F.col("_part") == F.col("_in")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    return laid.join(starts, same).select(
        *df.columns, (F.col("_pos") + F.col("_shift")).cast("long").alias(rank_col))


def secondary_sort(df: DataFrame, keys: list[str], order_by: list[str], n: int,
                   partition_id: Column | None = None, part_col: str = "part",
                   pos_col: str = "pos", rank_col: str = "rank") -> DataFrame:
    """Partition on ``keys`` and sort on ``keys`` then ``order_by``.

    Every group is one contiguous run of one part; ``rank`` numbers the rows
    along the run.  Nothing needs a group to fit in memory: the sort spills.
    With hash placement the ranking reuses the sort (no extra exchange or
    sort), and so it does with a given ``partition_id``, kept as a column.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    full_order = [*keys, *order_by]
    if partition_id is None:
        ordered = df.repartition(n, *keys).sortWithinPartitions(*_order(full_order))
        ranked = ordered.withColumn(
            rank_col, F.row_number().over(
                Window.partitionBy(*keys).orderBy(*_order(order_by))).cast("long"))
        return with_layout(ranked, part_col, pos_col)
    placed = df.withColumn("_part", partition_id)
    ranked = (placed.repartitionById(n, F.col("_part"))
              .sortWithinPartitions("_part", *_order(full_order))
              .withColumn(rank_col, F.row_number().over(
                  Window.partitionBy("_part", *keys).orderBy(*_order(order_by))).cast("long"))
              .drop("_part"))
    return with_layout(ranked, part_col, pos_col)

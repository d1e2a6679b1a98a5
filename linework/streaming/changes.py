"""A feed of changes to the current employee table.

The state of an employee holds their lines and when each was taken.  That is enough
to place any further line, so the feed depends only on which lines there are, not on
how files fall into batches.  A file presented out of landing order restates the few
rows that it alters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.sources.records import parse_employees
from linework.streaming.jobs import start_stream
from linework.streaming.landing import changelog_writer, read_changelog

VALUES = ("employee_name", "age", "salary", "department_id")
OLD_VALUES = ("old_name", "old_age", "old_salary", "old_department_id")
# The latest line of an employee is the greatest in this order.
LINE_ORDER = ("file_time", "landed_at", "source_file", "byte_offset")


def leading_lines(lines: Iterable[tuple]) -> list[tuple]:
    """Lines that were the latest when they landed, at most one per landing time.

    Lines are tuples of landing time, file time, source file, offset and values.
    Together with :func:`changes` this gives the feed of one employee in memory.
    """
    leading = []
    for line in sorted(lines, key=lambda x: x[:4]):
        if leading and (line[1], *line[:4]) <= (leading[-1][1], *leading[-1][:4]):
            continue
        if leading and leading[-1][0] == line[0]:
            leading.pop()
        leading.append(line)
    return leading


def changes(leading: list[tuple]) -> dict:
    """New and old values by the landing time at which the values changed."""
    found, before = {}, (None,) * len(VALUES)
    for line in leading:
        if line[4:] != before:
            found[line[0]] = (*line[4:], *before)
            before = line[4:]
    return found


def altered_rows(lines: DataFrame) -> DataFrame:
    """New and altered feed rows of employees with new lines.

    ``lines`` has a row for each of these employees: all their lines so far, of which
    the newest by ``taken`` came with this batch.  ``changed`` is false for rows that lapse.
    """
    each = lines.select("employee_id", F.array_max("lines.taken").alias("now"),
                        F.explode("lines").alias("line")).select("employee_id", "now", "line.*")
    line = F.struct(*LINE_ORDER, F.struct(*VALUES).alias("values"))
    # Lines that landed together share a frame, so only the first of them can show a change.
    landed = Window.partitionBy("employee_id").orderBy("landed_at")
    tops = each.select("employee_id", "landed_at", F.max(line).over(landed)["values"].alias("new"),
                       F.max(F.when(F.col("taken") < F.col("now"), line)).over(landed)["values"]
                       .alias("known"))
    rows = tops.select("*", F.lag("new").over(landed).alias("new_before"),
                       F.lag("known").over(landed).alias("known_before"))
    for name in ("new", "known"):
        value, before = F.col(name), F.col(f"{name}_before")
        rows = rows.withColumn(f"{name}_row", F.when(
            ~value.eqNullSafe(before), F.struct(value.alias("now"), before.alias("old"))))
    return rows.where(~F.col("new_row").eqNullSafe(F.col("known_row"))).select(
        "employee_id", "landed_at", *[F.col(f"new_row.now.{c}").alias(c) for c in VALUES],
        *[F.col(f"new_row.old.{c}").alias(old) for c, old in zip(VALUES, OLD_VALUES)],
        F.col("new_row").isNotNull().alias("changed"))


def start_staff_changes(lines: DataFrame, table: str, checkpoint: str, trigger_once: bool = True,
                        state_partitions: int | None = None):
    """Publish every change of an employee's current values into a changelog table.

    Copies of a line, resent lines and old data that lands late change nothing.
    """
    valid = parse_employees(lines, on_error="drop", keep=(
        "source_file", "byte_offset", "file_time", "landed_at"))
    # The time is that of the batch, also if a stopped batch is done again.
    taken = valid.withColumn("taken", F.current_timestamp())
    known = taken.groupBy("employee_id").agg(
        F.collect_set(F.struct(*LINE_ORDER, *VALUES, "taken")).alias("lines"))
    write = changelog_writer(table)
    return start_stream(known, checkpoint, "update", trigger_once,
                        batch_fn=lambda batch, number: write(altered_rows(batch), number),
                        state_partitions=state_partitions)


def staff_changes_table(spark: SparkSession, table: str) -> DataFrame:
    """The feed so far: one row per employee and landing that changed them."""
    feed = read_changelog(spark, table, ["employee_id", "landed_at"],
                          [*VALUES, *OLD_VALUES, "changed"])
    return feed.where(F.col("changed")).drop("changed")

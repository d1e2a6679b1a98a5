"""The classic batch programs as text-producing jobs.

Each program reads the landed tables and writes its result as
``key<TAB>value`` part files, laid out the way its consumers read them:
sorted parts for the sorts, each department's rows together for the
grouped outputs.  :func:`write_program_outputs` runs them all.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from linework.plans import joins, sorts, staff, words
from linework.plans.inputs import employees
from linework.sources.kv_text import write_kv_text


def write_word_count(spark: SparkSession, data_dir: str, path: str, mode: str = "replace"
                     ) -> str:
    """``word<TAB>count`` lines."""
    return write_kv_text(words.word_count(spark, data_dir), path, "word", "word_count",
                         mode=mode)


def write_average_age_by_department(spark: SparkSession, data_dir: str, path: str,
                                    mode: str = "error") -> str:
    """``department_id<TAB>average`` lines."""
    return write_kv_text(staff.average_age_by_department(spark, data_dir), path,
                         "department_id", "avg_age", mode=mode)


def write_sorted_by_age(spark: SparkSession, data_dir: str, path: str, n: int = 2,
                        layout: str = "hash", mode: str = "error") -> str:
    """``age<TAB>line`` part files: ``hash``, ``desc``, ``classic`` (fixed
    placement, every part written) or ``total`` (parts in order)."""
    jobs = {"hash": sorts.sort_by_age_hash, "desc": sorts.sort_by_age_desc,
            "classic": sorts.sort_by_age_classic_layout, "total": sorts.sort_by_age_total}
    laid = jobs[layout](spark, data_dir, n=n)
    return sorts.write_parts(spark, laid, path, "age", "line", n, mode=mode)


def write_sorted_by_department(spark: SparkSession, data_dir: str, path: str,
                               n: int | None = None, layout: str = "hash",
                               mode: str = "error") -> str:
    """``department_id<TAB>line``, each department's lines together and
    ascending by age.

    Without ``n`` rows are dealt out in this order, so the part files read one
    after another are sorted, and a large department spans several tasks.  With
    ``n`` each department goes to one of ``n`` parts: by Spark's ``hash``, or to
    the fixed ``classic`` part that readers of older outputs expect.  Every part
    file is written then, empty ones included.

    The writer orders rows itself: a ranking window whose rank is not
    written would be pruned away together with its sort.
    """
    jobs = {"hash": sorts.sort_by_dept_age_secondary,
            "classic": sorts.sort_by_dept_age_classic_layout}
    if layout not in jobs:
        raise ValueError("layout must be 'hash' or 'classic'")
    if n is None:
        if layout != "hash":
            raise ValueError("the classic layout needs a number of parts")
        order = ["department_id", "age", *sorts.TIEBREAK]
        parsed = employees(spark, data_dir, "keep", sorts.DEPT_COLUMNS)
        laid = parsed.repartitionByRange(*order).sortWithinPartitions(*order)
        return write_kv_text(laid, path, "department_id", "line", mode=mode)
    laid = jobs[layout](spark, data_dir, n=n)
    return sorts.write_parts(spark, laid, path, "department_id", "line", n, mode=mode)


def write_merged(spark: SparkSession, data_dir: str, path: str,
                 on_bad_department: str = "fail", mode: str = "error") -> str:
    """``department_id<TAB>value`` with each department's rows together."""
    merged = joins.merge_by_department(spark, data_dir, on_bad_department)
    return write_kv_text(merged, path, "department_id", "value", mode=mode)


def write_joined(spark: SparkSession, data_dir: str, path: str, strategy: str = "shuffle",
                 mode: str = "error") -> str:
    """``department_id<TAB>text`` from the shuffle, bucketed or lookup join."""
    if strategy == "shuffle":
        joined = joins.join_dept_name_shuffle(spark, data_dir, "fail")
    elif strategy == "bucketed":
        joined = joins.join_dept_name_bucketed(spark, data_dir, on_bad_department="fail")
    elif strategy == "lookup":
        joined = joins.join_dept_name_lookup(spark, data_dir)
    else:
        raise ValueError("strategy must be 'shuffle', 'bucketed' or 'lookup'")
    return write_kv_text(joined, path, "department_id", "text", mode=mode)


def write_program_outputs(spark: SparkSession, data_dir: str, out_dir: str, n: int = 2
                          ) -> dict[str, str]:
    """Run every program, each into its own sub-folder of ``out_dir``."""
    out = out_dir.rstrip("/")
    return {
        "word_count": write_word_count(spark, data_dir, f"{out}/word_count", "error"),
        "average_age": staff.write_average_age(spark, data_dir, f"{out}/average_age"),
        "average_age_by_department": write_average_age_by_department(
            spark, data_dir, f"{out}/average_age_by_department"),
        "sort_by_age_hash": write_sorted_by_age(spark, data_dir, f"{out}/sort_by_age_hash",
                                                n, "classic"),
        "sort_by_age_total": write_sorted_by_age(spark, data_dir,
                                                 f"{out}/sort_by_age_total", n, "total"),
        "sort_by_dept_age_grouped": write_sorted_by_department(
            spark, data_dir, f"{out}/sort_by_dept_age_grouped"),
        "sort_by_dept_age_secondary": write_sorted_by_department(
            spark, data_dir, f"{out}/sort_by_dept_age_secondary", n),
        "merge_by_department": write_merged(spark, data_dir, f"{out}/merge_by_department"),
        "join_shuffle": write_joined(spark, data_dir, f"{out}/join_shuffle", "shuffle"),
        "join_bucketed": write_joined(spark, data_dir, f"{out}/join_bucketed", "bucketed"),
        "join_lookup": write_joined(spark, data_dir, f"{out}/join_lookup", "lookup"),
    }

"""Scheduled incremental runs over the landed tables.

A scheduler calls a run with the current time; catching up over a whole
table is the same as calling it at a few landing-time cutoffs in turn, and
the stored result does not depend on where the cutoffs fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.plans.inputs import CURRENT_EMPLOYEES_SQL, STAFF, TEXT
from linework.plans.words import WORD_COUNT_SQL
from linework.session import scratch_path
from linework.sources.landed import read_landed
from linework.streaming.incremental import (landing_cutoffs, staff_table, staff_upsert_run,
                                            word_count_run, word_totals)


def incremental_word_count(spark: SparkSession, data_dir: str, runs: int = 3,
                           state_dir: str | None = None) -> DataFrame:
    """Word totals built by ``runs`` incremental runs over the text lines."""
    lines = read_landed(spark, data_dir, TEXT)
    state = state_dir or scratch_path(spark, "word_count_runs")
    for until in landing_cutoffs(lines, runs):
        word_count_run(spark, lines, state, until)
    return word_totals(spark, state)


def incremental_staff_upsert(spark: SparkSession, data_dir: str, runs: int = 3,
                             state_dir: str | None = None) -> DataFrame:
    """The current employee table built by ``runs`` incremental runs."""
    lines = read_landed(spark, data_dir, STAFF)
    state = state_dir or scratch_path(spark, "staff_runs")
    for until in landing_cutoffs(lines, runs):
        staff_upsert_run(spark, lines, state, until)
    return staff_table(spark, state)


# --- DuckDB statements of the same results --------------------------------

INCREMENTAL_WORD_COUNT_SQL = WORD_COUNT_SQL
INCREMENTAL_STAFF_UPSERT_SQL = CURRENT_EMPLOYEES_SQL

"""Streaming and incremental jobs: restarts, exactly-once output, late data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linework.plans import scheduled, staff, words
from linework.plans.joins import department_lookup, join_dept_name_lookup
from linework.sources.landed import LANDED_SCHEMA
from linework.streaming import incremental, jobs
from linework.streaming.landing import read_landing, run_to_end
from landed_helpers import DATA_ROOT, fresh_dir, landed_rows, write_tables

DAY = dt.timedelta(days=1)
BASE = dt.datetime(2026, 4, 1, 8, 0)


def drop_file(spark, landing, name, rows):
    """Land one file: a Parquet file whose modification time is its landing
    time, so the stream takes files in landing order."""
    target = f"{landing}/{name}"
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(target)
    stamp = rows[0][4].replace(tzinfo=dt.timezone.utc).timestamp()
    for file in os.listdir(target):
        os.utime(os.path.join(target, file), (stamp, stamp))


# Made-up corpus: three files, one listed twice, one landing very late.
TEXT_FILES = {
    "f1": landed_rows("corpus/1.txt", ["a b a", "", "c"], BASE),
    "f2": landed_rows("corpus/2.txt", ["b b", "Z z"], BASE + DAY, BASE + DAY + dt.timedelta(hours=2)),
    "f3": landed_rows("corpus/3.txt", ["late a", "a"], BASE, BASE + 10 * DAY),
}


def _batch_words(spark, scratch, files):
    rows = [r for f in files for r in TEXT_FILES[f]]
    data = write_tables(spark, fresh_dir(scratch, "d"), {"text_lines": rows})
    return {r["word"]: r["word_count"] for r in words.word_count(spark, data).collect()}


def test_word_totals_survive_restart(spark, scratch):
    base = fresh_dir(scratch, "stream")
    landing, table, check = f"{base}/landing", f"{base}/totals", f"{base}/ck"
    drop_file(spark, landing, "f1", TEXT_FILES["f1"])
    run_to_end(jobs.start_word_totals(read_landing(spark, landing), table, check))
    first = {r["word"]: r["word_count"] for r in jobs.word_totals_table(spark, table).collect()}
    assert first == {"a": 2, "b": 1, "c": 1}
    drop_file(spark, landing, "f2", TEXT_FILES["f2"])
    drop_file(spark, landing, "f2-again", TEXT_FILES["f2"])
    drop_file(spark, landing, "f3", TEXT_FILES["f3"])
    run_to_end(jobs.start_word_totals(read_landing(spark, landing), table, check))
    run_to_end(jobs.start_word_totals(read_landing(spark, landing), table, check))
    final = {r["word"]: r["word_count"] for r in jobs.word_totals_table(spark, table).collect()}
    assert final == _batch_words(spark, scratch, ["f1", "f2", "f3"])


def test_department_ages_and_enrichment_stream(spark, scratch):
    data = str(DATA_ROOT / "sf0.001")
    base = fresh_dir(scratch, "staff_stream")
    landing = f"{base}/landing"
    all_rows = spark.read.parquet(f"{data}/staff_lines.parquet").collect()
    by_file = {}
    for r in all_rows:
        by_file.setdefault(r["source_file"], []).append(tuple(r))
    for index, (name, rows) in enumerate(sorted(by_file.items(), key=lambda kv: kv[1][0][4])):
        drop_file(spark, landing, f"drop{index:03d}", rows)
    lines = read_landing(spark, landing, files_per_batch=5)
    run_to_end(jobs.start_department_ages(lines, f"{base}/ages", f"{base}/ck1"))
    got = {r["department_id"]: round(r["avg_age"], 9)
           for r in jobs.department_ages_table(spark, f"{base}/ages").collect()}
    want = {r["department_id"]: round(r["avg_age"], 9)
            for r in staff.average_age_by_department(spark, data).collect()}
    assert got == want
    lookup = department_lookup(spark, data)
    for _ in range(2):
        run_to_end(jobs.start_staff_enrichment(read_landing(spark, landing, 5), lookup,
                                               f"{base}/enriched", f"{base}/ck2"))
    enriched = jobs.enriched_staff_table(spark, f"{base}/enriched")
    expected = join_dept_name_lookup(spark, data).drop("text")
    assert enriched.count() == expected.count()
    assert enriched.exceptAll(expected.select(*enriched.columns)).count() == 0


def test_daily_counts_drop_late_lines(spark, scratch):
    base = fresh_dir(scratch, "daily")
    landing = f"{base}/landing"
    for name in ("f1", "f2", "f3"):
        drop_file(spark, landing, name, TEXT_FILES[name])
    end = dt.datetime(2100, 1, 1)
    drop_file(spark, landing, "zz-end", [("end", 0, "", end, end)])
    run_to_end(jobs.start_daily_word_counts(read_landing(spark, landing), f"{base}/out",
                                            f"{base}/ck"))
    got = {(r["window_start"], r["word"]): r["word_count"]
           for r in jobs.daily_word_counts_table(spark, f"{base}/out").collect()}
    day1, day2 = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2)
    assert got == {(day1, "a"): 2, (day1, "b"): 1, (day1, "c"): 1,
                   (day2, "b"): 2, (day2, "Z"): 1, (day2, "z"): 1}
    rows = [r for f in ("f1", "f2", "f3") for r in TEXT_FILES[f]]
    batch = jobs.daily_word_counts(spark.createDataFrame(rows, LANDED_SCHEMA))
    assert {(r["window_start"], r["word"]): r["word_count"] for r in batch.collect()} == got


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_incremental_runs_do_not_change_result(spark, scratch, runs):
    data = str(DATA_ROOT / "sf0.001")
    state = fresh_dir(scratch, "runs")
    got = scheduled.incremental_word_count(spark, data, runs=runs, state_dir=state)
    want = words.word_count(spark, data)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    staff_state = fresh_dir(scratch, "staff_runs")
    table = scheduled.incremental_staff_upsert(spark, data, runs=runs, state_dir=staff_state)
    current = staff.staff_current_upsert(spark, data)
    assert table.exceptAll(current.select(*table.columns)).count() == 0
    assert table.count() == current.count()


def test_failed_run_is_ignored(spark, scratch):
    data = str(DATA_ROOT / "sf0.001")
    state = fresh_dir(scratch, "runs")
    lines = spark.read.parquet(f"{data}/text_lines.parquet")
    cutoff = lines.agg(F.min("landed_at")).first()[0] + 30 * DAY
    incremental.word_count_run(spark, lines, state, cutoff)
    # A run that stopped after writing part of its output has no marker.
    os.makedirs(f"{state}/run=000002/totals")
    assert incremental.list_runs(spark, state) == ([1], 2)
    incremental.word_count_run(spark, lines, state, cutoff)
    incremental.word_count_run(spark, lines, state)
    assert incremental.list_runs(spark, state)[0] == [1, 3, 4]
    got = incremental.word_totals(spark, state)
    assert got.exceptAll(words.word_count(spark, data)).count() == 0
    assert got.count() == words.word_count(spark, data).count()


def test_changelog_ignores_partial_attempts_and_replays(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from linework.streaming.landing import changelog_writer, read_changelog
    table = fresh_dir(scratch, "changelog")
    write = changelog_writer(table)
    schema = "word string, word_count long"
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    # A write that stopped midway: data but no completion marker.
    partial = f"{table}/batch_id=000000000001/attempt=stopped"
    os.makedirs(partial)
    pq.write_table(pa.table({"word": ["a"], "word_count": [99]}), f"{partial}/part-0.parquet")
    write(spark.createDataFrame([("a", 5)], schema), 1)
    write(spark.createDataFrame([("a", 7)], schema), 1)
    got = {r["word"]: r["word_count"]
           for r in read_changelog(spark, table, ["word"], ["word_count"]).collect()}
    assert got == {"a": 5, "b": 2}


def test_department_upsert_runs_equal_current_list(spark, scratch):
    from linework.plans.departments import department_current
    data = str(DATA_ROOT / "sf0.01")
    lines = spark.read.parquet(f"{data}/dept_lines.parquet")
    state = fresh_dir(scratch, "dept_runs")
    for until in incremental.landing_cutoffs(lines, 2):
        incremental.department_upsert_run(spark, lines, state, until)
    got = incremental.department_table(spark, state)
    want = department_current(spark, data)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_small_run_rewrites_only_touched_buckets(spark, scratch):
    import glob
    # Made-up employee files: a full list, then a later fix restating two ids.
    full = landed_rows("staff/full.csv", [f"{i},n{i},30,100,1" for i in range(1, 201)], BASE)
    fix = landed_rows("staff/fix.csv", ["7,n7,31,100,2", "9,n9,30,100,1"], BASE + DAY,
                      BASE + 2 * DAY)
    lines = spark.createDataFrame(full + fix, LANDED_SCHEMA)
    state = fresh_dir(scratch, "bucket_runs")
    incremental.staff_upsert_run(spark, lines, state, BASE + DAY)
    second = incremental.staff_upsert_run(spark, lines, state)
    written = glob.glob(f"{state}/run={second:06d}/employees/bucket=*")
    assert 1 <= len(written) <= 2
    table = {r["employee_id"]: (r["age"], r["department_id"])
             for r in incremental.staff_table(spark, state).collect()}
    assert len(table) == 200 and table[7] == (31, 2) and table[9] == (30, 1)


def test_lines_presented_far_out_of_order_count_in_full(spark, scratch):
    base = fresh_dir(scratch, "late")
    landing = f"{base}/landing"
    start = dt.datetime(2026, 4, 1, 8)
    # Made-up files: the fourth landed 20 days before the others, the second
    # carries a data time years ahead.
    files = [(start, 20), (dt.datetime(2030, 1, 1), 21), (start + 20 * DAY, 22),
             (start - 2 * DAY, 0), (start + 21 * DAY, 23), (start + 22 * DAY, 24)]
    rows = []
    for i, (file_time, landed) in enumerate(files):
        part = landed_rows(f"f{i}", [f"w{i} all"], file_time, start + landed * DAY)
        drop_file(spark, landing, f"f{i}", part)
        rows += part
    lines = read_landing(spark, landing)
    run_to_end(jobs.start_word_totals(lines, f"{base}/totals", f"{base}/ck1"))
    totals = {r["word"]: r["word_count"]
              for r in jobs.word_totals_table(spark, f"{base}/totals").collect()}
    assert totals == {"all": 6, **{f"w{i}": 1 for i in range(6)}}
    run_to_end(jobs.start_daily_word_counts(lines, f"{base}/daily", f"{base}/ck2"))
    closed = {(r["window_start"], r["word"]) for r in
              jobs.daily_word_counts_table(spark, f"{base}/daily").collect()}
    assert closed == {(dt.datetime(2026, 3, 30), "w3"), (dt.datetime(2026, 3, 30), "all"),
                      (dt.datetime(2026, 4, 21), "w2"), (dt.datetime(2026, 4, 21), "all"),
                      (dt.datetime(2026, 4, 22), "w4"), (dt.datetime(2026, 4, 22), "all")}

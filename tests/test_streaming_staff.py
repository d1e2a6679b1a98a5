"""Change feed, stream-to-stream join and landing days: batches, restarts, order."""

import datetime as dt
import random

import pytest

from linework.plans import joins, staff, words
from linework.sources.landed import read_landed
from linework.streaming import changes, jobs
from linework.streaming.landing import read_landing, run_to_end
from landed_helpers import DATA_ROOT, fresh_dir, landed_rows
from test_streaming import drop_file

SF = str(DATA_ROOT / "sf0.001")
BASE = dt.datetime(2026, 5, 1, 8, 0)


def hour(n):
    return BASE + dt.timedelta(hours=n)


def land(spark, landing, files):
    for index, rows in enumerate(files):
        drop_file(spark, landing, f"drop{index:03d}", rows)


def files_of(spark, table):
    """The rows of each source file, in landing order."""
    files = {}
    for row in read_landed(spark, SF, table).collect():
        files.setdefault(row["source_file"], []).append(tuple(row))
    return sorted(files.values(), key=lambda rows: rows[0][4])


def plain_changes(rows):
    """Values after every landing, searched anew from all lines landed by then."""
    found, rows = set(), sorted(set(rows), key=lambda r: r[4])
    before = None
    for landed in sorted({r[4] for r in rows}):
        line = max((r for r in rows if r[4] <= landed), key=lambda r: (r[3], r[4], r[0], r[1]))[2]
        if line != before:
            found.add((landed, line, before))
        before = line
    return found


@pytest.mark.parametrize("seed", range(5))
def test_changes_in_any_order_of_arrival(seed):
    rnd = random.Random(seed)
    rows = [(f"f{i}", rnd.randrange(3), rnd.choice("abc"), hour(rnd.randrange(6)),
             hour(rnd.randrange(8))) for i in range(12)]
    want, leading = plain_changes(rows), []
    rnd.shuffle(rows)
    for start in range(0, 12, 5):
        leading = changes.leading_lines([*leading, *(
            (landed, time, file, at, line, None, None, None)
            for file, at, line, time, landed in rows[start:start + 5])])
    got = {(t, v[0], v[4]) for t, v in changes.changes(leading).items()}
    assert got == want


def test_altered_rows_are_what_new_lines_alter(spark):
    rnd = random.Random(1)
    people, want = [], set()
    for person in range(20):
        rows = {(hour(rnd.randrange(6)), hour(rnd.randrange(8)), f"f{i}", i, rnd.choice("ab"),
                 1, 1, 1, hour(rnd.randrange(2))) for i in range(8)}
        rows.add((hour(9), hour(9), "g", 9, "c", 1, 1, 1, hour(1)))
        people.append((person, list(rows)))
        old, new = (changes.changes(changes.leading_lines(
            (r[1], r[0], *r[2:8]) for r in rows if r[8] <= hour(taken))) for taken in (0, 1))
        want |= {(person, at, *new.get(at, (None,) * 8), at in new)
                 for at in old.keys() | new.keys() if old.get(at) != new.get(at)}
    lines = spark.createDataFrame(people, """employee_id int, lines array<struct<
        file_time: timestamp_ntz, landed_at: timestamp_ntz, source_file: string,
        byte_offset: bigint, employee_name: string, age: int, salary: int, department_id: int,
        taken: timestamp_ntz>>""")
    assert set(map(tuple, changes.altered_rows(lines).collect())) == want


def test_change_feed_does_not_depend_on_batches_or_restarts(spark, scratch):
    files = files_of(spark, "staff_lines")
    results = []
    for batches in (1, 3, 11):
        base = fresh_dir(scratch, "changes")
        size = -(-len(files) // batches)
        land(spark, f"{base}/landing", files[:size])
        run_to_end(changes.start_staff_changes(
            read_landing(spark, f"{base}/landing", size), f"{base}/feed", f"{base}/ck",
            state_partitions=2))
        for index, rows in enumerate(files[size:]):
            drop_file(spark, f"{base}/landing", f"later{index:03d}", rows)
        for _ in range(2):  # goes on where it stopped, then finds nothing new
            run_to_end(changes.start_staff_changes(
                read_landing(spark, f"{base}/landing", size), f"{base}/feed", f"{base}/ck",
            state_partitions=2))
        results.append(changes.staff_changes_table(spark, f"{base}/feed").collect())
    first = set(map(tuple, results[0]))
    assert all(set(map(tuple, rows)) == first and len(rows) == len(first) for rows in results)
    feed = {}
    for row in sorted(results[0], key=lambda r: (r["employee_id"], r["landed_at"])):
        assert tuple(row)[6:] == feed.get(row["employee_id"], (None,) * 4)
        feed[row["employee_id"]] = tuple(row)[2:6]
    current = staff.staff_current_upsert(spark, SF).collect()
    assert feed == {r["employee_id"]: tuple(r)[1:5] for r in current}


def test_file_out_of_landing_order_restates_its_rows(spark, scratch):
    base = fresh_dir(scratch, "disorder")
    one = landed_rows("1.txt", ["1,A,1,1,1"], hour(0), hour(1))
    two = landed_rows("2.txt", ["1,B,1,1,1"], hour(2), hour(3))
    three = landed_rows("3.txt", ["1,B,1,1,1"], hour(4), hour(5))
    for name, rows in (("a", one), ("b", three), ("c", two)):
        drop_file(spark, f"{base}/landing", name, rows)
        run_to_end(changes.start_staff_changes(
            read_landing(spark, f"{base}/landing"), f"{base}/feed", f"{base}/ck",
            state_partitions=2))
    got = changes.staff_changes_table(spark, f"{base}/feed").collect()
    assert {(r["landed_at"], r["employee_name"], r["old_name"]) for r in got} == {
        (hour(1), "A", None), (hour(3), "B", "A")}


@pytest.mark.parametrize("names_first", [True, False])
def test_join_of_two_streams(spark, scratch, names_first):
    base = fresh_dir(scratch, "stream_join")
    staff_files, name_files = files_of(spark, "staff_lines"), files_of(spark, "dept_lines")
    first, later = (staff_files[:4], name_files) if names_first else (staff_files, name_files[:1])
    land(spark, f"{base}/staff", first)
    land(spark, f"{base}/names", later)

    def run():
        run_to_end(jobs.start_department_join(
            read_landing(spark, f"{base}/staff", 3), read_landing(spark, f"{base}/names"),
            f"{base}/joined", f"{base}/ck", state_partitions=2))

    run()
    for index, rows in enumerate(staff_files[len(first):]):
        drop_file(spark, f"{base}/staff", f"later{index}", rows)
    for index, rows in enumerate(name_files[len(later):]):
        drop_file(spark, f"{base}/names", f"later{index}", rows)
    drop_file(spark, f"{base}/staff", "again", staff_files[0])  # a file listed twice
    run()
    got, want = spark.read.parquet(f"{base}/joined"), joins.join_dept_name_shuffle(spark, SF)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_words_by_landing_day(spark, scratch):
    base = fresh_dir(scratch, "landing_days")
    files = files_of(spark, "text_lines")
    for part in (files[:5], files[5:]):
        for rows in part:
            drop_file(spark, f"{base}/landing", rows[0][0].replace("/", "-"), rows)
        run_to_end(jobs.start_landing_day_word_counts(
            read_landing(spark, f"{base}/landing", 9), f"{base}/days", f"{base}/ck",
            state_partitions=2))
    days = jobs.landing_day_word_counts_table(spark, f"{base}/days").collect()
    totals = {}
    for row in days:
        assert row["window_end"] - row["window_start"] == dt.timedelta(days=1)
        totals[row["word"]] = totals.get(row["word"], 0) + row["word_count"]
    assert totals == {r["word"]: r["word_count"] for r in words.word_count(spark, SF).collect()}
    assert {r["window_start"].date() for r in days} <= {rows[0][4].date() for rows in files}

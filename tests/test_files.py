"""Writers and readers: folder modes, text round trips, SequenceFiles."""

import datetime as dt
import glob
import os

import pytest

from linework.plans import exports, words
from linework.sources.kv_text import read_kv_text, resolve_folder, write_kv_text
from linework.sources.sequence_file import read_sequence_file, write_sequence_file
from linework.sources.text_files import read_files_by_key, read_lines, write_files_by_key
from landed_helpers import fresh_dir, landed_rows


def test_kv_write_modes(spark, scratch):
    df = spark.createDataFrame([("a", "1"), (None, "only"), ("b", "x\ty")], "k string, v string")
    folder = fresh_dir(scratch, "kv")
    write_kv_text(df, folder, "k", "v", mode="error")
    with pytest.raises(Exception):
        write_kv_text(df, folder, "k", "v", mode="error")
    write_kv_text(df.limit(1), folder, "k", "v", mode="replace")
    assert sorted(r[0] for r in spark.read.text(folder).collect()) == ["a\t1"]
    foreign = fresh_dir(scratch, "kv_foreign")
    os.makedirs(foreign)
    with open(f"{foreign}/keep.txt", "w") as handle:
        handle.write("written by someone else\n")
    with pytest.raises(Exception):
        write_kv_text(df, foreign, "k", "v", mode="replace")
    assert os.path.exists(f"{foreign}/keep.txt")
    stamped = write_kv_text(df, folder, "k", "v", mode="timestamped")
    assert stamped.startswith(folder + "_") and len(stamped) == len(folder) + 15
    lines = sorted(r[0] for r in spark.read.text(stamped).collect())
    assert lines == ["a\t1", "b\tx\ty", "only"]
    pairs = sorted((r["key"], r["value"]) for r in read_kv_text(spark, stamped).collect())
    assert pairs == [("a", "1"), ("b", "x\ty"), ("only", "")]


def test_timestamped_folder_name():
    folder, mode = resolve_folder("/out/run", "timestamped", dt.datetime(2026, 5, 4, 3, 2, 1))
    assert (folder, mode) == ("/out/run_20260504030201", "errorifexists")
    with pytest.raises(ValueError):
        resolve_folder("/out", "append")


def test_text_files_round_trip_with_crlf(spark, scratch):
    rows = [("b/2.txt", 0, "x"), ("b/2.txt", 3, ""), ("a/1.txt", 10, "second"),
            ("a/1.txt", 0, "first"), ("a/1.txt", 20, "")]
    df = spark.createDataFrame(rows, "source_file string, byte_offset long, line string")
    folder = fresh_dir(scratch, "files")
    write_files_by_key(df, folder, "source_file", "line", ["byte_offset"])
    files = glob.glob(f"{folder}/source_file=*/*.txt")
    assert len(files) == 2
    with open([f for f in files if "a%2F1" in f][0], "rb") as handle:
        assert handle.read() == b"first\r\nsecond\r\n\r\n"
    back = sorted(tuple(r) for r in read_files_by_key(spark, folder, "source_file").collect())
    assert back == sorted((r[0], r[2]) for r in rows)


def test_many_text_files_take_few_listing_tasks(spark, scratch):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    context, before = spark.sparkContext, spark.conf.get(setting)
    most = 4 * context.defaultParallelism
    df = spark.range(most + 40).selectExpr("concat('f', id) as source_file", "id as byte_offset",
                                           "cast(id as string) as line")
    folder = fresh_dir(scratch, "many_files")
    write_files_by_key(df, folder, "source_file", "line", ["byte_offset"])
    assert not glob.glob(f"{folder}/source_file=*/.*.crc")
    context.setJobGroup("listing", "list the files")
    back = read_files_by_key(spark, folder, "source_file")
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup("listing")
             for stage in status.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= most
    assert spark.conf.get(setting) == before
    assert back.where("source_file = concat('f', line)").count() == most + 40


def test_text_line_scan_skips_hidden_names(spark, make_data, scratch):
    # Made-up text files, two with hidden names and one line listed twice.
    text = (landed_rows("corpus/a.txt", ["x y", "", "x y"])
            + landed_rows("corpus/_hidden.txt", ["h"]) + landed_rows("corpus/.dot", ["d"]))
    data = make_data(text_lines=text + text[:1])
    got = sorted(tuple(r) for r in exports.text_line_scan(spark, data).collect())
    assert got == [("corpus/a.txt", "", 1), ("corpus/a.txt", "x y", 2)]


def test_read_lines_of_a_folder(spark, scratch):
    folder = fresh_dir(scratch, "raw")
    os.makedirs(folder)
    with open(f"{folder}/one.txt", "wb") as handle:
        handle.write(b"aaa bbb\r\nccc\rddd\nlast")
    with open(f"{folder}/_skip.txt", "wb") as handle:
        handle.write(b"never")
    lines = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert lines == ["aaa bbb", "ccc", "ddd", "last"]
    out = fresh_dir(scratch, "counts")
    words.count_words_in_folder(spark, folder, out)
    counts = sorted(r[0] for r in spark.read.text(out).collect())
    assert counts == ["aaa\t1", "bbb\t1", "ccc\t1", "ddd\t1", "last\t1"]


def test_sequence_file_round_trip(spark, scratch):
    # Made-up lines with a byte-order mark, emoji and non-ASCII text.
    rows = [(27, "﻿1,佐藤,27,270000,1"), (-5, "x\ty"), (2147483647, "emoji 🙂"), (0, "")]
    df = spark.createDataFrame(rows, "age int, line string")
    folder = fresh_dir(scratch, "seq")
    write_sequence_file(df, folder, "age", "line")
    back = read_sequence_file(spark, folder, "age", "line")
    assert dict(back.dtypes) == {"age": "int", "line": "string"}
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    raw = spark.sparkContext.sequenceFile(folder).first()
    assert isinstance(raw[0], int)


def test_staff_export_spreads_a_large_department(spark, make_data, scratch):
    # Made-up employee lines: one large department, one small, one bad line.
    lines = [f"{i},n{i},30,100,7" for i in range(400)] + ["900,a,40,100,3", "bad"]
    data = make_data(staff_lines=landed_rows("staff/big.csv", lines))
    folder = fresh_dir(scratch, "by_dept")
    rows = exports.write_staff_by_department(spark, data, parts=4, folder=folder).collect()
    assert sum(r["n"] for r in rows) == 401
    assert len(glob.glob(f"{folder}/department_id=7/*.txt")) >= 2
    assert len(glob.glob(f"{folder}/department_id=3/*.txt")) == 1


def test_employee_tables_and_quarantine(spark, scratch):
    from linework.plans import staff
    from landed_helpers import DATA_ROOT
    data = str(DATA_ROOT / "odd")
    out = fresh_dir(scratch, "employee_tables")
    staff.write_employee_tables(spark, data, f"{out}/employees", f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/employees")
    valid = staff.employee_ingest(spark, data, "drop")
    assert stored.count() == valid.count()
    assert stored.select("source_file", "byte_offset").exceptAll(
        valid.select("source_file", "byte_offset")).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    expected = staff.employee_quarantine(spark, data)
    assert quarantined.count() == expected.count()
    assert quarantined.exceptAll(expected.select(*quarantined.columns)).count() == 0
    staff.write_deduplicated(spark, data, f"{out}/lines")
    assert spark.read.parquet(f"{out}/lines").count() == staff.dedupe_landed_lines(
        spark, data).count()
    with pytest.raises(Exception):
        staff.write_deduplicated(spark, data, f"{out}/lines")


def test_read_records_from_a_raw_folder(spark, scratch):
    from linework.sources.records import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, read_records
    folder = fresh_dir(scratch, "raw_records")
    os.makedirs(folder)
    # Made-up employee file with CRLF line ends, a byte-order mark on the first
    # line and one malformed line; the hidden file must be skipped.
    with open(f"{folder}/emp.csv", "wb") as handle:
        handle.write("﻿1,a,30,100,1\r\n2,b,31,200,2\r\n3,c,x,1,1\r\n4,d,33,400,1".encode())
    with open(f"{folder}/.hidden.csv", "wb") as handle:
        handle.write(b"9,z,99,9,9\n")
    rows = read_records(spark, folder, EMPLOYEE_SCHEMA).collect()
    got = sorted((r["employee_id"], r["age"], r["is_valid"]) for r in rows)
    # The line reader drops the byte-order mark at the start of a file.
    assert got == [(1, 30, True), (2, 31, True), (3, 0, False), (4, 33, True)]
    assert all(r["source_file"].endswith("/emp.csv") for r in rows)
    valid = read_records(spark, folder, EMPLOYEE_SCHEMA, on_error="drop")
    assert valid.count() == 3
    depts = fresh_dir(scratch, "raw_depts")
    os.makedirs(depts)
    with open(f"{depts}/d.csv", "w", encoding="utf-8") as handle:
        handle.write("1,Sales\n2,Dev\n3,\n")
    parsed = read_records(spark, depts, DEPARTMENT_SCHEMA).collect()
    assert sorted((r["department_id"], r["department_name"]) for r in parsed) == [
        (0, None), (1, "Sales"), (2, "Dev")]


def test_late_files_limit_and_rounding(spark, make_data):
    import datetime as dt

    from linework.plans import staff
    from landed_helpers import landed_rows
    start = dt.datetime(2026, 5, 1, 12, 0)
    two_days = dt.timedelta(days=2)
    # Made-up files landing exactly at, just over and well over the limit.
    data = make_data(
        staff_lines=landed_rows("staff/on_time.csv", ["1,a,30,1,1"], start, start + two_days)
        + landed_rows("staff/just_late.csv", ["2,b,30,1,1", "3,c,30,1,1"], start,
                      start + two_days + dt.timedelta(microseconds=1)),
        text_lines=landed_rows("corpus/late.txt", ["x", "y", "x"], start,
                               start + two_days + dt.timedelta(seconds=5.9)))
    rows = {r["source_file"]: r for r in staff.late_files(spark, data).collect()}
    assert set(rows) == {"staff/just_late.csv", "corpus/late.txt"}
    assert rows["staff/just_late.csv"]["delay_seconds"] == 172800
    assert rows["staff/just_late.csv"]["lines"] == 2
    assert rows["corpus/late.txt"]["delay_seconds"] == 172805
    assert rows["corpus/late.txt"]["origin"] == "text"

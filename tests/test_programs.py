"""The classic sample programs end to end on their five-employee sample,
plus the generic operators they are built from."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from linework.operators import (average, average_by, extract_field, key_by, lookup_join,
                                secondary_sort, sorted_groups, sum_by, word_count)
from linework.plans import joins, sorts, staff, words
from linework.sources import parse_employees, read_sources
from landed_helpers import landed_rows

# The sample inputs of the classic programs (names are made up).
EMPLOYEES = ["1,佐藤,27,270000,1", "2,田中,30,320000,2", "3,鈴木,27,260000,2",
             "4,加藤,35,400000,2", "5,山田,32,310000,1"]
DEPARTMENTS = ["1,営業", "2,開発"]
TEXT_ONE = ["aaa bbb ccc", "aaa aaa ddd", "bbb ccc aaa"]
TEXT_TWO = ["ddd aaa bbb", "bbb", "ddd"]


@pytest.fixture(scope="module")
def sample(spark, scratch):
    from landed_helpers import fresh_dir, write_tables
    return write_tables(spark, fresh_dir(scratch, "sample"), {
        "staff_lines": landed_rows("Employee/Employee.txt", EMPLOYEES),
        "dept_lines": landed_rows("Department/Department.txt", DEPARTMENTS),
        "text_lines": landed_rows("WordCount/text1.txt", TEXT_ONE)
        + landed_rows("WordCount/text2.txt", TEXT_TWO, dt.datetime(2026, 3, 2))})


def test_word_count(spark, sample):
    got = {r["word"]: r["word_count"] for r in words.word_count(spark, sample).collect()}
    assert got == {"aaa": 5, "bbb": 4, "ccc": 2, "ddd": 3}


def test_averages(spark, sample):
    assert staff.average_age(spark, sample).first()["avg_age"] == pytest.approx(30.2)
    got = {r["department_id"]: r["avg_age"]
           for r in staff.average_age_by_department(spark, sample).collect()}
    assert got == {1: 29.5, 2: 30.666666666666668}


def test_sorts(spark, sample):
    by_age = sorted(sorts.sort_by_age_total(spark, sample, n=2).collect(),
                    key=lambda r: r["global_pos"])
    assert [r["age"] for r in by_age] == [27, 27, 30, 32, 35]
    grouped = sorted(sorts.sort_by_dept_age_grouped(spark, sample).collect(),
                     key=lambda r: (r["department_id"], r["rank"]))
    assert [r["line"][0] for r in grouped] == ["1", "5", "3", "2", "4"]


def test_merge_and_joins(spark, sample):
    merged = joins.merge_by_department(spark, sample, on_bad_department="fail").collect()
    assert sorted((r["department_id"], r["value"]) for r in merged) == sorted(
        [(1, "営業"), (1, EMPLOYEES[0]), (1, EMPLOYEES[4]), (2, "開発"), (2, EMPLOYEES[1]),
         (2, EMPLOYEES[2]), (2, EMPLOYEES[3])])
    expected = sorted((int(line[-1]), ("営業" if line[-1] == "1" else "開発") + "," + line)
                      for line in EMPLOYEES)
    for job in (joins.join_dept_name_shuffle, joins.join_dept_name_lookup):
        rows = job(spark, sample).collect()
        assert sorted((r["department_id"], r["text"]) for r in rows) == expected
    bucketed = joins.join_dept_name_bucketed(spark, sample, n=2, on_bad_department="fail")
    assert sorted((r["department_id"], r["text"]) for r in bucketed.collect()) == [
        (d, f"[{t}]") for d, t in expected]


def test_generic_operators(spark):
    df = spark.createDataFrame([("a", 1, "x,1,2"), ("a", 2, "y,3"), ("b", 2147483647, "z,5,6"),
                                ("b", 2147483647, "")], "k string, v int, line string")
    assert {r["k"]: r["total"] for r in sum_by(df, ["k"], "v").collect()} == {
        "a": 3, "b": 4294967294}
    assert average(df.where("k = 'b'"), "v").first()[0] == 2147483647.0
    assert average(df.where("k = 'none'"), "v").count() == 0
    assert {r["k"]: r["avg"] for r in average_by(df, ["k"], "v").collect()} == {
        "a": 1.5, "b": 2147483647.0}
    third = extract_field(df, 2, "third").orderBy("line").collect()
    assert [r["third"] for r in third] == [None, 2, None, 6]
    assert extract_field(df, 2, "third", on_error="drop").count() == 2
    with pytest.raises(Exception, match="invalid record"):
        extract_field(df, 2, "third", on_error="fail").collect()
    keyed = key_by(df, ["k", "v"], "line", key_col="key")
    assert keyed.schema["key"].dataType.fieldNames() == ["k", "v"]
    wc = word_count(spark.createDataFrame([("a b a",), ("",)], "line string"))
    assert {r["word"]: r["word_count"] for r in wc.collect()} == {"a": 2, "b": 1}


def test_lookup_join_last_duplicate_wins(spark):
    fact = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id int, who string")
    dim = spark.createDataFrame([(1, "A", 1), (1, "B", 2), (2, "C", 1)],
                                "id int, name string, seq int")
    got = lookup_join(fact, dim, "id", order_by=["seq"]).collect()
    assert sorted((r["who"], r["name"]) for r in got) == [("x", "B"), ("y", "C"), ("z", None)]


def test_read_sources_tags_each_input(spark):
    a = spark.createDataFrame([("1,x",)], "line string")
    b = spark.createDataFrame([("7\tname",)], "line string")
    merged = read_sources([
        ("employee", a, lambda d: d.select(F.split("line", ",")[0].alias("key"),
                                           F.col("line").alias("value"))),
        ("department", b, lambda d: d.select(F.split("line", "\t")[0].alias("key"),
                                             F.split("line", "\t")[1].alias("value")))])
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("1", "1,x", "employee"), ("7", "name", "department")]


def test_grouped_and_secondary_sorts_agree(spark):
    df = spark.range(300).select((F.col("id") % 4).cast("int").alias("k"),
                                 ((F.col("id") * 37) % 11).cast("int").alias("v"),
                                 F.col("id"))
    grouped = {(r["id"]): r["rank"] for r in sorted_groups(df, ["k"], ["v", "id"]).collect()}
    secondary = {(r["id"]): r["rank"]
                 for r in secondary_sort(df, ["k"], ["v", "id"], 3).collect()}
    assert grouped == secondary


def _java_like_parse(line):
    """Lenient employee parse written out plainly, as the test's own oracle."""
    import re
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if line == "":
        fields = [""]
    out = [0, None, 0, 0, 0]
    if len(fields) != 5:
        return tuple(out) + (False,)

    def as_int(text):
        if re.fullmatch(r"[+-]?[0-9]+", text) and -2 ** 31 <= int(text) < 2 ** 31:
            return int(text)
        return None

    for position, index in ((0, 0), (2, 2), (3, 3), (4, 4)):
        value = as_int(fields[index])
        if value is None:
            return tuple(out) + (False,)
        out[position] = value
        if position == 0:
            out[1] = fields[1]
    return tuple(out) + (True,)


line_text = st.lists(st.sampled_from(list("0123456789+-, a\tx") + ["2147483648", "99"]),
                     max_size=16).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=40))
def test_parse_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)],
                               "id int, line string")
    got = {r["id"]: tuple(r)[2:] for r in parse_employees(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _java_like_parse(line), line


def _parts(folder):
    import glob
    import os
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*"),
                       key=lambda p: int(os.path.basename(p).split("-")[1])):
        with open(path, encoding="utf-8") as handle:
            out.append(handle.read().splitlines())
    return out


def test_program_outputs(spark, sample, scratch):
    from landed_helpers import fresh_dir
    from linework.plans.programs import write_program_outputs
    folders = write_program_outputs(spark, sample, fresh_dir(scratch, "programs"), n=2)
    flat = {name: [line for part in _parts(folder) for line in part]
            for name, folder in folders.items()}
    assert sorted(flat["word_count"]) == ["aaa\t5", "bbb\t4", "ccc\t2", "ddd\t3"]
    assert flat["average_age"] == ["30.2"]
    assert sorted(flat["average_age_by_department"]) == ["1\t29.5", "2\t30.666666666666668"]
    e = {line[0]: line for line in EMPLOYEES}
    assert _parts(folders["sort_by_age_hash"]) == [
        [f"30\t{e['2']}", f"32\t{e['5']}"],
        [f"27\t{e['1']}", f"27\t{e['3']}", f"35\t{e['4']}"]]
    total = flat["sort_by_age_total"]
    assert [int(line.split("\t")[0]) for line in total] == [27, 27, 30, 32, 35]
    for name in ("sort_by_dept_age_grouped", "sort_by_dept_age_secondary"):
        rows = flat[name]
        assert sorted(rows) == sorted(f"{line[-1]}\t{line}" for line in EMPLOYEES)
        by_dept = {}
        for row in rows:
            by_dept.setdefault(row[0], []).append(row.split("\t")[1][0])
        assert by_dept == {"1": ["1", "5"], "2": ["3", "2", "4"]}
    merged = flat["merge_by_department"]
    keys = [row.split("\t")[0] for row in merged]
    assert keys == sorted(keys) and len(merged) == 7
    joined = sorted(f"{line[-1]}\t{'営業' if line[-1] == '1' else '開発'},{line}"
                    for line in EMPLOYEES)
    assert sorted(flat["join_shuffle"]) == joined
    assert sorted(flat["join_lookup"]) == joined
    assert sorted(flat["join_bucketed"]) == sorted(
        row.replace("\t", "\t[", 1) + "]" for row in joined)


def test_late_restatement_does_not_override_newer_line(spark, make_data):
    from linework.plans import staff
    early, later = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    # Made-up files: a March statement, then a fix that lands last but is
    # dated February, and a fix dated April that wins.
    data = make_data(staff_lines=(
        landed_rows("staff/march.csv", ["1,a,30,100,1", "2,b,40,100,1"], later)
        + landed_rows("staff/emp-fix-old.csv", ["1,a,31,100,1"], early,
                      later + dt.timedelta(days=20))
        + landed_rows("staff/emp-fix-new.csv", ["2,b,41,100,2"],
                      later + dt.timedelta(days=30))))
    current = {r["employee_id"]: (r["age"], r["department_id"], r["source_file"])
               for r in staff.staff_current_upsert(spark, data).collect()}
    assert current == {1: (30, 1, "staff/march.csv"), 2: (41, 2, "staff/emp-fix-new.csv")}
    everything = staff.staff_as_of(spark, data, as_of="2027-01-01 00:00:00").collect()
    assert {r["employee_id"]: r["age"] for r in everything} == {1: 30, 2: 41}
    february = staff.staff_as_of(spark, data, as_of="2026-02-15 00:00:00").collect()
    assert {r["employee_id"]: r["age"] for r in february} == {1: 31}
    restated = {r["employee_id"]: r["versions"]
                for r in staff.staff_restatements(spark, data).collect()}
    assert restated == {1: 2, 2: 2}


def _department_files(spark, folder, scratch, **options):
    from landed_helpers import fresh_dir
    from linework.plans.programs import write_sorted_by_department
    written = write_sorted_by_department(spark, folder, fresh_dir(scratch, "by_dept"), **options)
    return [[line.split("\t", 1) for line in part] for part in _parts(written)]


def test_department_sort_in_fixed_parts(spark, make_data, scratch):
    """|id * 127| mod n in 32-bit arithmetic, with a file for every part."""
    lines = [f"{i},n{i},{60 - i},1,{dept}" for i, dept in enumerate(
        [1, 2, 9, 1, 2, 33818641, -1, 1, 17])]
    data = make_data(staff_lines=landed_rows("e.txt", lines))
    for n in (2, 8):
        parts = _department_files(spark, data, scratch, n=n, layout="classic")
        assert len(parts) == n
        for part, rows in enumerate(parts):
            for dept, _ in rows:
                product = (int(dept) * 127 + 2**31) % 2**32 - 2**31
                assert abs(product) % n == part
            keys = [(int(dept), int(line.split(",")[2])) for dept, line in rows]
            assert keys == sorted(keys)
        assert sorted(line for part in parts for _, line in part) == sorted(lines)
    assert any(not part for part in parts)


def test_large_department_spans_tasks_in_order(spark, make_data, scratch):
    lines = [f"{i},n{i},{(i * 37) % 83},1,{7 if i % 3 else i % 5}" for i in range(3000)]
    data = make_data(staff_lines=landed_rows("e.txt", lines))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = _department_files(spark, data, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    rows = [row for part in parts for row in part]
    keys = [(int(dept), int(line.split(",")[2])) for dept, line in rows]
    assert keys == sorted(keys) and len(keys) == 3000
    assert sum(any(dept == "7" for dept, _ in part) for part in parts) > 2

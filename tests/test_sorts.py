"""Sorted layouts: checked against the rows themselves, not re-ranked."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from linework.operators.sort import partial_sort, secondary_sort, total_sort
from linework.plans import sorts, words
from linework.plans.staff import ages
from landed_helpers import DATA_ROOT, fresh_dir, landed_rows

SF = str(DATA_ROOT / "sf0.001")
# The smallest scale and the copy with odd rows (nulls, repeats, repeated keys).
LAW_DATA = [str(DATA_ROOT / "sf0.001"), str(DATA_ROOT / "odd")]

# The sample employee file of the original batch jobs (names are made up).
SAMPLE = ["1,佐藤,27,270000,1", "2,田中,30,320000,2", "3,鈴木,27,260000,2",
          "4,加藤,35,400000,2", "5,山田,32,310000,1"]


def _by_part(rows):
    parts = {}
    for r in rows:
        parts.setdefault(r["part"], []).append(r)
    for part in parts.values():
        part.sort(key=lambda r: r["pos"])
    return parts


def _check_partial(rows, n, descending=False):
    parts = _by_part(rows)
    seen = {}
    for part, members in parts.items():
        assert 0 <= part < n
        assert [r["pos"] for r in members] == list(range(1, len(members) + 1))
        keys = [r["age"] for r in members]
        assert keys == sorted(keys, reverse=descending)
        for r in members:
            assert seen.setdefault(r["age"], part) == part


@pytest.mark.parametrize("data", LAW_DATA)
@pytest.mark.parametrize("job,descending", [(sorts.sort_by_age_hash, False),
                                            (sorts.sort_by_age_desc, True),
                                            (sorts.sort_by_age_classic_layout, False)])
def test_partial_sorts(spark, job, descending, data):
    rows = job(spark, data, n=3).collect()
    assert len(rows) == ages(spark, data, "drop").count()
    assert len({(r["source_file"], r["byte_offset"]) for r in rows}) == len(rows)
    _check_partial(rows, 3, descending)


def test_classic_layout_places_by_age(spark):
    rows = sorts.sort_by_age_classic_layout(spark, SF, n=5).collect()
    assert all(r["part"] == r["age"] % 5 for r in rows)


@pytest.mark.parametrize("data", LAW_DATA)
def test_total_sort_laws(spark, data):
    rows = sorts.sort_by_age_total(spark, data, n=4).collect()
    ordered = sorted(rows, key=lambda r: r["global_pos"])
    assert [r["global_pos"] for r in ordered] == list(range(1, len(rows) + 1))
    assert [r["age"] for r in ordered] == sorted(r["age"] for r in rows)
    assert [r["part"] for r in ordered] == sorted(r["part"] for r in rows)
    _check_partial(rows, 4)


@pytest.mark.parametrize("data", LAW_DATA)
def test_secondary_sort_laws(spark, data):
    for job in (sorts.sort_by_dept_age_secondary, sorts.sort_by_dept_age_classic_layout):
        rows = job(spark, data, n=3).collect()
        parts = _by_part(rows)
        home = {}
        for part, members in parts.items():
            assert [r["pos"] for r in members] == list(range(1, len(members) + 1))
            keys = [(r["department_id"], r["age"]) for r in members]
            assert keys == sorted(keys)
            rank = {}
            for r in members:
                assert home.setdefault(r["department_id"], part) == part
                rank[r["department_id"]] = rank.get(r["department_id"], 0) + 1
                assert r["rank"] == rank[r["department_id"]]


def test_grouped_sort_ranks(spark):
    rows = sorts.sort_by_dept_age_grouped(spark, SF).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["department_id"], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in members] == list(range(1, len(members) + 1))
        assert [r["age"] for r in members] == sorted(r["age"] for r in members)


def test_sample_placements(spark, make_data):
    data = make_data(staff_lines=landed_rows("staff/emp.csv", SAMPLE))
    o1 = sorts.sort_by_age_classic_layout(spark, data, n=3).collect()
    placed = {p: [r["line"][0] for r in m] for p, m in _by_part(o1).items()}
    assert placed == {0: ["1", "3", "2"], 2: ["5", "4"]}
    o5 = sorts.sort_by_dept_age_classic_layout(spark, data, n=2).collect()
    placed = {p: [r["line"][0] for r in m] for p, m in _by_part(o5).items()}
    assert placed == {0: ["3", "2", "4"], 1: ["1", "5"]}


def test_written_parts_are_ordered(spark, scratch):
    folder = fresh_dir(scratch, "total")
    laid = sorts.sort_by_age_total(spark, SF, n=4)
    sorts.write_parts(spark, laid, folder, "age", "line", 4)
    files = sorted(glob.glob(f"{folder}/part-*"))
    assert len(files) >= 4
    ages_read = []
    for path in files:
        with open(path, encoding="utf-8") as handle:
            ages_read += [int(line.split("\t", 1)[0]) for line in handle.read().splitlines()]
    assert ages_read == sorted(ages_read)
    assert len(ages_read) == laid.count()


def test_classic_layout_writes_every_part(spark, scratch, make_data):
    data = make_data(staff_lines=landed_rows("staff/emp.csv", SAMPLE))
    folder = fresh_dir(scratch, "parts")
    laid = sorts.sort_by_age_classic_layout(spark, data, n=3)
    sorts.write_parts(spark, laid, folder, "age", "line", 3)
    numbers = sorted(int(os.path.basename(p).split("-")[1])
                     for p in glob.glob(f"{folder}/part-*"))
    assert numbers == [0, 1, 2]


@pytest.mark.parametrize("data", LAW_DATA)
def test_words_sorted_by_count(spark, data):
    rows = words.words_sorted_by_count(spark, data, n=3).collect()
    ordered = sorted(rows, key=lambda r: r["global_pos"])
    expected = sorted(words.word_count(spark, data).collect(),
                      key=lambda r: (-r["word_count"], r["word"].encode("utf-8")))
    assert [r["word"] for r in ordered] == [r["word"] for r in expected]
    assert [r["part"] for r in ordered] == sorted(r["part"] for r in rows)


def test_secondary_sort_plan_reuses_the_sort(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    plan = secondary_sort(df, ["k"], ["v"], 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_partial_sort_rejects_bad_n(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        partial_sort(df, ["id"], 0)
    with pytest.raises(ValueError):
        total_sort(df, ["id"], 0)


def test_written_word_parts_read_in_global_order(spark, scratch):
    folder = fresh_dir(scratch, "words_by_count")
    words.write_words_by_count(spark, SF, folder, n=3)
    files = sorted(glob.glob(f"{folder}/part-*"),
                   key=lambda p: int(os.path.basename(p).split("-")[1]))
    read = []
    for path in files:
        with open(path, encoding="utf-8") as handle:
            for line in handle.read().split("\n"):
                if line:
                    count, word = line.split("\t", 1)
                    read.append((int(count), word))
    expected = sorted(((r["word_count"], r["word"]) for r in words.word_count(spark, SF).collect()),
                      key=lambda cw: (-cw[0], cw[1].encode("utf-8")))
    assert read == expected

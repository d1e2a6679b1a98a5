"""Join semantics on orphans and duplicate ids, and the plans behind them."""

import datetime as dt

import pytest

from linework.operators.combine import fits_broadcast, lookup_join, measured_size
from linework.plans import joins
from landed_helpers import DATA_ROOT, landed_rows

EARLY = dt.datetime(2026, 1, 1)
LATE = dt.datetime(2026, 7, 1)

# Made-up department list where id 1 is stated twice, id 2 has no employee and
# one line is malformed; the employees are x (department 1), y (10) and z, w
# (99, unknown).
DEPARTMENT_LINES = (landed_rows("dept/a.csv", ["1,A", "1,B", "2,C", "10,D"], EARLY)
                    + landed_rows("dept/b.csv", ["bad line"], LATE))
EMPLOYEE_LINES = landed_rows("staff/e.csv", ["1,x,30,100,1", "2,y,31,100,10",
                                             "3,z,32,100,99", "4,w,33,100,99"])


@pytest.fixture(scope="module")
def data(spark, scratch):
    from landed_helpers import fresh_dir, write_tables
    return write_tables(spark, fresh_dir(scratch, "joins"),
                        {"staff_lines": EMPLOYEE_LINES, "dept_lines": DEPARTMENT_LINES})


def _pairs(rows):
    return sorted((r["line"].split(",")[1], r["department_name"]) for r in rows)


def test_inner_joins_keep_every_match(spark, data):
    want = [("x", "A"), ("x", "B"), ("y", "D")]
    assert _pairs(joins.join_dept_name_shuffle(spark, data).collect()) == want
    assert _pairs(joins.join_dept_name_bucketed(spark, data, n=3).collect()) == want


def test_bucketed_text_has_brackets(spark, data):
    texts = {r["text"] for r in joins.join_dept_name_bucketed(spark, data, n=2).collect()}
    assert "[D,2,y,31,100,10]" in texts


def test_lookup_join_keeps_misses_and_last_name(spark, data):
    rows = joins.join_dept_name_lookup(spark, data).collect()
    assert _pairs(rows) == [("w", None), ("x", "B"), ("y", "D"), ("z", None)]
    assert {r["text"] for r in rows if r["department_name"] is None} == {
        "null,3,z,32,100,99", "null,4,w,33,100,99"}


def test_bad_department_fails_when_asked(spark, data):
    with pytest.raises(Exception, match="invalid department line"):
        joins.join_dept_name_shuffle(spark, data, on_bad_department="fail").collect()
    with pytest.raises(Exception, match="invalid department line"):
        joins.merge_by_department(spark, data, on_bad_department="fail").collect()


def test_merge_keeps_all_rows(spark, data):
    rows = joins.merge_by_department(spark, data).collect()
    assert len(rows) == 8
    scanned = joins.multi_source_scan(spark, data).collect()
    assert len(scanned) == 9
    assert [r["value"] for r in scanned if r["source_file"] == "dept/b.csv"] == [None]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_join_is_sort_merge(spark, data):
    assert "SortMergeJoin" in _plan(joins.join_dept_name_shuffle(spark, data))


def test_bucketed_join_moves_no_rows(spark, data):
    plan = _plan(joins.join_dept_name_bucketed(spark, data, n=4))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_lookup_join_broadcasts_only_when_small(spark, data):
    plan = _plan(joins.join_dept_name_lookup(spark, data))
    assert "BroadcastHashJoin" in plan
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" not in _plan(lookup_join(fact, dim, "k", max_rows=10))
    assert measured_size(dim)[0] == 50
    assert not fits_broadcast(dim, max_rows=49)


def test_bucketed_tables_share_buckets(spark, data):
    rows = joins.write_bucketed_by_department(spark, data, n=3).collect()
    homes = {}
    for r in rows:
        assert 0 <= r["bucket"] < 3
        assert homes.setdefault(r["department_id"], r["bucket"]) == r["bucket"]
    assert len(rows) == 4


def test_sorted_exports_match_integer_keys(spark, make_data):
    # Made-up exports with a leading zero, a trailing space and an empty key.
    pairs = (landed_rows("export/employee/part-0", ["07\te1", "7 \te2", "\te3", "10\te4"])
             + landed_rows("export/department/part-0", ["7\tSeven", "10\tTen", "10\tTen2",
                                                       "x"]))
    data = make_data(pair_lines=pairs)
    rows = joins.join_sorted_exports(spark, data).collect()
    assert sorted((r["department_id"], r["employee_value"], r["department_name"])
                  for r in rows) == [(7, "e1", "Seven"), (10, "e4", "Ten"), (10, "e4", "Ten2")]
    assert "SortMergeJoin" not in _plan(joins.join_sorted_exports(spark, data))


def test_merge_clusters_each_department_in_part_order(spark):
    from linework.operators.sort import with_layout
    data = str(DATA_ROOT / "sf0.001")
    laid = with_layout(joins.merge_by_department(spark, data, n=5)).collect()
    ordered = [r["department_id"] for r in sorted(laid, key=lambda r: (r["part"], r["pos"]))]
    runs = [d for i, d in enumerate(ordered) if i == 0 or ordered[i - 1] != d]
    assert len(runs) == len(set(runs))


def test_salted_join_equals_plain_join(spark):
    data = str(DATA_ROOT / "sf0.001")
    plain = joins.join_dept_name_shuffle(spark, data)
    salted = joins.join_dept_name_shuffle(spark, data, salts=5)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0


def test_scale_conf_sizes_partitions():
    from linework.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(10, 8)["spark.sql.shuffle.partitions"]) == 16


def test_bucket_files_are_sorted_by_department(spark, scratch):
    import glob

    import pyarrow.parquet as pq
    from landed_helpers import fresh_dir
    folder = fresh_dir(scratch, "buckets")
    joins.write_bucketed_by_department(spark, str(DATA_ROOT / "sf0.001"), n=3,
                                       folder=folder).count()
    for table in ("staff", "departments"):
        files = glob.glob(f"{folder}/{table}/*.parquet")
        assert files
        homes = {}
        for path in files:
            ids = pq.read_table(path, columns=["department_id"])["department_id"].to_pylist()
            assert ids == sorted(ids)
            bucket = path.rsplit("_", 1)[1].split(".")[0]
            for value in set(ids):
                assert homes.setdefault((table, value), bucket) == bucket
        staff_ids = {v for (t, v) in homes if t == "staff"}
        for (t, v), b in homes.items():
            if t == "departments" and v in staff_ids:
                assert homes[("staff", v)] == b


def test_hash_join_falls_back_without_sorting(spark):
    from linework.operators.combine import hash_join
    fact = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(100).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(hash_join(fact, dim, "k"))
    fallback = hash_join(fact, dim, "k", max_rows=10)
    plan = _plan(fallback)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert fallback.count() == 100


def test_scratch_paths_are_fresh_and_shared(spark):
    from linework.session import scratch_path, shared_dir
    base = shared_dir(spark)
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)

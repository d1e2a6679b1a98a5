"""Histories of staff and departments: late files, renamings, ties and their laws."""

import datetime as dt
import random

import pytest

from linework.operators.history import as_of_join
from linework.plans import history, staff
from landed_helpers import DATA_ROOT, landed_rows

BASE = dt.datetime(2026, 1, 10, 8, 0)
SF = str(DATA_ROOT / "sf0.001")


def day(n):
    return BASE + dt.timedelta(days=n)


# Made-up files: number 3 restates without a change, number 4 lands last but is old.
STAFF_FILES = [
    landed_rows("emp/1.txt", ["1,Ann,30,100,7", "2,Bo,40,200,7", "x,bad,1,1,1"], day(0)),
    landed_rows("emp/2.txt", ["1,Ann,30,150,8", "3,Cy,50,300,9"], day(40)),
    landed_rows("emp/3.txt", ["1,Ann,30,150,8"], day(100)),
    landed_rows("emp/4.txt", ["1,Ann,30,120,7", "2,Bo,40,200,7"], day(20), day(120)),
    landed_rows("emp/5.txt", ["3,Cy,50,300,7", "3,Cy,51,300,9"], day(60)),
]
DEPARTMENT_FILES = [
    landed_rows("dept/1.csv", ["7,Sales", "8,Lab", "8,Labs"], day(0)),
    landed_rows("dept/2.csv", ["7,Sales", "8,Research"], day(50)),
    landed_rows("dept/3.csv", ["7,Trade"], day(200)),
]


@pytest.fixture(scope="module")
def company(spark, scratch):
    from landed_helpers import fresh_dir, write_tables
    rows = [r for f in STAFF_FILES for r in f]
    return write_tables(spark, fresh_dir(scratch, "company"), {
        "staff_lines": rows + rows[:4], "dept_lines": [r for f in DEPARTMENT_FILES for r in f]})


def test_history_of_few_employees(spark, company):
    got = {tuple(r) for r in history.staff_history(spark, company).collect()}
    assert got == {
        (1, "Ann", 30, 100, 7, day(0), day(20)),
        (1, "Ann", 30, 120, 7, day(20), day(40)),
        (1, "Ann", 30, 150, 8, day(40), None),
        (2, "Bo", 40, 200, 7, day(0), None),
        (3, "Cy", 50, 300, 9, day(40), day(60)),
        (3, "Cy", 51, 300, 9, day(60), None),
    }


def test_periods_have_no_gaps_and_agree_with_the_table_at_any_time(spark):
    periods = [r.asDict() for r in history.staff_history(spark, SF).collect()]
    people = {}
    for p in sorted(periods, key=lambda p: (p["employee_id"], p["valid_from"])):
        people.setdefault(p["employee_id"], []).append(p)
    for mine in people.values():
        assert [p["valid_to"] for p in mine] == [p["valid_from"] for p in mine[1:]] + [None]
    rnd = random.Random(4)
    starts = sorted({p["valid_from"] for p in periods})
    times = [rnd.choice(starts) for _ in range(3)] + [
        starts[0] + rnd.random() * (starts[-1] - starts[0]) for _ in range(7)]
    for time in times:
        want = {tuple(r)[:5] for r in staff.staff_as_of(spark, SF, str(time)).collect()}
        assert want == {tuple(p.values())[:5] for p in periods if p["valid_from"] <= time
                        and (p["valid_to"] is None or time < p["valid_to"])}


def test_lines_take_the_name_of_their_own_time(spark, company):
    got = {(r["source_file"], r["byte_offset"]): (r["department_id"], r["department_name"],
                                                  r["named_at"])
           for r in history.staff_lines_with_name_then(spark, company).collect()}
    assert len(got) == sum(map(len, STAFF_FILES))
    assert got["emp/1.txt", 0] == (7, "Sales", day(0))
    assert got["emp/2.txt", 0] == (8, "Labs", day(0))  # the later of two lines in one file
    assert got["emp/2.txt", 16] == (9, None, None)
    assert got["emp/3.txt", 0] == (8, "Research", day(50))
    assert got["emp/4.txt", 0] == (7, "Sales", day(0))


@pytest.mark.parametrize("broadcast", [True, False])
def test_as_of_join_against_plain_search(spark, broadcast, monkeypatch):
    monkeypatch.setattr("linework.operators.history.fits_broadcast", lambda df: broadcast)
    rnd = random.Random(8)
    versions = {(rnd.randrange(4), day(rnd.randrange(400))) for _ in range(60)}
    versions = [(k, t, f"v{i}") for i, (k, t) in enumerate(sorted(versions))]
    facts = [(i, rnd.randrange(5), day(rnd.randrange(-30, 500))) for i in range(300)]
    got = as_of_join(spark.createDataFrame(facts, "id int, k int, t timestamp_ntz"),
                     spark.createDataFrame(versions, "k int, since timestamp_ntz, v string"),
                     "k", "t", "since", ["v"]).collect()
    want = set()
    for i, key, time in facts:
        held = max(((t, v) for k, t, v in versions if k == key and t <= time),
                   default=(None, None))
        want.add((i, key, time, *held))
    assert set(map(tuple, got)) == want and len(got) == len(facts)


def test_periods_split_where_departments_are_renamed(spark, company):
    rows = history.staff_periods_by_department_name(spark, company).collect()
    assert {(r[0], r[3], *r[4:]) for r in rows} == {
        (1, 100, 7, "Sales", day(0), day(20)),
        (1, 120, 7, "Sales", day(20), day(40)),
        (1, 150, 8, "Labs", day(40), day(50)),
        (1, 150, 8, "Research", day(50), None),
        (2, 200, 7, "Sales", day(0), day(200)),
        (2, 200, 7, "Trade", day(200), None),
        (3, 300, 9, None, day(40), day(60)),
        (3, 300, 9, None, day(60), None),
    }


def test_monthly_report(spark, company):
    rows = history.monthly_department_report(spark, company).orderBy("month", "department_id")
    jan, feb, mar, apr = (dt.date(2026, m, 1) for m in range(1, 5))
    assert list(map(tuple, rows.collect())) == [
        (jan, 7, "Sales", 2, 320, 2, 0),
        (feb, 7, "Sales", 1, 200, 0, 1),
        (feb, 8, "Labs", 1, 150, 1, 0),
        (feb, 9, None, 1, 300, 1, 0),
        (mar, 7, "Sales", 1, 200, 0, 0),
        (mar, 8, "Research", 1, 150, 0, 0),
        (mar, 9, None, 1, 300, 0, 0),
        (apr, 7, "Sales", 1, 200, 0, 0),
        (apr, 8, "Research", 1, 150, 0, 0),
        (apr, 9, None, 1, 300, 0, 0),
    ]


def test_monthly_report_keeps_its_laws(spark):
    rows = history.monthly_department_report(spark, SF).collect()
    before = {}
    months = sorted({r["month"] for r in rows})
    assert len(months) == (months[-1].year - months[0].year) * 12 + (
        months[-1].month - months[0].month) + 1
    for r in sorted(rows, key=lambda r: r["month"]):
        previous = before.get((r["department_id"], (r["month"] - dt.timedelta(1)).replace(day=1)), 0)
        assert r["employees"] == previous + r["arrived"] - r["departed"]
        assert r["employees"] or previous
        before[r["department_id"], r["month"]] = r["employees"]
    last = sum(r["employees"] for r in rows if r["month"] == months[-1])
    assert last == staff.staff_current_upsert(spark, SF).count()


def test_pay_review(spark, company):
    got = {r["employee_id"]: tuple(r)[1:] for r in history.pay_review(spark, company).collect()}
    assert got == {
        1: (8, 150, 1, 1, 150.0, 1.0, day(40), 120),
        2: (7, 200, 1, 1, 200.0, 1.0, day(0), None),
        3: (9, 300, 1, 1, 300.0, 1.0, day(40), None),
    }


def test_no_lines_no_history(spark, make_data):
    empty = make_data()
    for job in (history.staff_history, history.staff_lines_with_name_then, history.pay_review,
                history.staff_periods_by_department_name, history.monthly_department_report):
        assert job(spark, empty).count() == 0

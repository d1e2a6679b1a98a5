"""Estimates against exact brute-force answers, and folded word counts
against a plain Python fold."""

import unicodedata
from collections import Counter

import duckdb
import pytest

from linework.plans import staff, words
from landed_helpers import DATA_ROOT, landed_rows

SF = str(DATA_ROOT / "sf0.01")


def test_approx_distinct_words_within_two_percent(spark):
    exact = words.distinct_words(spark, SF).first()
    est = words.approx_distinct_words(spark, SF).first()
    assert est["total_tokens"] == exact["total_tokens"]
    assert abs(est["distinct_words_est"] - exact["distinct_words"]) <= 0.02 * exact["distinct_words"]


def test_approx_top_words_bounds(spark):
    counts = {r["word"]: r["word_count"] for r in words.word_count(spark, SF).collect()}
    total = sum(counts.values())
    k = 100
    rows = words.approx_top_words(spark, SF, k=k).collect()
    assert len(rows) <= k
    assert len({r["word"] for r in rows}) == len(rows)
    for r in rows:
        assert counts[r["word"]] - 0.001 * total <= r["word_count_est"] <= counts[r["word"]] + 0.001 * total
    kth = sorted(counts.values(), reverse=True)[k - 1]
    must = {w for w, c in counts.items() if c > kth + 0.002 * total}
    assert must <= {r["word"] for r in rows}


def test_approx_top_words_small_capacity_keeps_bound(spark):
    counts = {r["word"]: r["word_count"] for r in words.word_count(spark, SF).collect()}
    total = sum(counts.values())
    rows = words.approx_top_words(spark, SF, k=10, capacity=200).collect()
    for r in rows:
        assert counts[r["word"]] - total / 201 <= r["word_count_est"] <= counts[r["word"]]


def test_approx_median_age_bounds(spark):
    current = staff.staff_current_upsert(spark, SF).collect()
    by_dept = {}
    for r in current:
        by_dept.setdefault(r["department_id"], []).append(r["age"])
    for r in staff.approx_median_age_by_department(spark, SF).collect():
        members = by_dept[r["department_id"]]
        n = len(members)
        assert r["employees"] == n
        assert r["median_age_est"] in members
        younger = sum(a < r["median_age_est"] for a in members)
        older = sum(a > r["median_age_est"] for a in members)
        assert younger <= n / 2 + 0.01 * n and older <= n / 2 + 0.01 * n


@pytest.mark.parametrize("n", [2, 4, 7])
def test_age_range_boundaries_bounds(spark, n):
    values = [r["age"] for r in staff.ages(spark, SF, "drop").collect()]
    total = len(values)
    rows = sorted(staff.age_range_boundaries(spark, SF, n=n).collect(), key=lambda r: r["idx"])
    assert [r["idx"] for r in rows] == list(range(1, n))
    bounds = [r["boundary_age"] for r in rows]
    assert bounds == sorted(bounds)
    for r in rows:
        below = sum(a < r["boundary_age"] for a in values)
        upto = sum(a <= r["boundary_age"] for a in values)
        assert below - 0.02 * total <= r["idx"] * total / n <= upto + 0.02 * total
        assert r["boundary_age"] in values


def test_word_count_folded_matches_python(spark, make_data):
    # Made-up text: accents in both forms, full-width letters, case and spaces.
    lines = ["Café CAFÉ café", "ＡＢＣ abc Abc", "a\xa0b　c", "Straße STRASSE", "", "ﬁne"]
    data = make_data(text_lines=landed_rows("corpus/t.txt", lines))
    got = {r["word"]: r["word_count"] for r in words.word_count_folded(spark, data).collect()}
    want = Counter()
    for line in lines:
        folded = unicodedata.normalize("NFKC", line).lower()
        want.update(t for t in folded.replace("\t", " ").replace("\f", " ").split(" ") if t)
    assert got == dict(want)
    assert got["café"] == 3 and got["abc"] == 3


def test_word_count_folded_totals(spark):
    data = str(DATA_ROOT / "sf0.001")
    con = duckdb.connect()
    raw = con.execute(f"SELECT DISTINCT source_file, byte_offset, line "
                      f"FROM '{data}/text_lines.parquet'").fetchall()
    want = Counter()
    for _, _, line in raw:
        folded = unicodedata.normalize("NFKC", line).lower()
        for sep in "\t\n\r\f":
            folded = folded.replace(sep, " ")
        want.update(t for t in folded.split(" ") if t)
    got = {r["word"]: r["word_count"] for r in words.word_count_folded(spark, data).collect()}
    assert got == dict(want)


def test_salary_quartiles_bounds(spark):
    current = staff.staff_current_upsert(spark, SF).collect()
    by_dept = {}
    for r in current:
        by_dept.setdefault(r["department_id"], []).append(r["salary"])
    rows = staff.salary_quartiles_by_department(spark, SF).collect()
    assert {r["department_id"] for r in rows} == set(by_dept)
    for r in rows:
        members = by_dept[r["department_id"]]
        n = len(members)
        assert r["employees"] == n
        assert r["salary_q1"] <= r["salary_median"] <= r["salary_q3"]
        for q, value in ((0.25, r["salary_q1"]), (0.5, r["salary_median"]),
                         (0.75, r["salary_q3"])):
            assert value in members
            below = sum(s < value for s in members)
            upto = sum(s <= value for s in members)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n + 1

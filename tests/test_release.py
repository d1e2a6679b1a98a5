"""Groups of released staff data hide individuals and are as fine as that allows."""

import pytest

from linework.plans import release, staff
from landed_helpers import DATA_ROOT, landed_rows


def check_release(groups, people, k):
    """Every law of the release, recounted from the people."""
    by_dept = {}
    for dept, age, salary in people:
        by_dept.setdefault(dept, []).append((age, salary))
    assert {g["department_id"] for g in groups} == {d for d, p in by_dept.items() if len(p) >= k}
    taken = {}
    for g in groups:
        inside = [(a, s) for a, s in by_dept[g["department_id"]]
                  if g["age_from"] <= a <= g["age_to"] and g["salary_from"] <= s <= g["salary_to"]]
        assert len(inside) == g["employees"] >= k
        assert sum(s for _, s in inside) == g["total_salary"]
        taken[g["department_id"]] = taken.get(g["department_id"], 0) + len(inside)
        for axis in (0, 1):
            for limit in {p[axis] for p in inside}:
                low = sum(p[axis] <= limit for p in inside)
                assert low < k or len(inside) - low < k
    assert taken == {d: len(p) for d, p in by_dept.items() if len(p) >= k}


@pytest.mark.parametrize("k", [3, 10])
def test_release_keeps_its_laws(spark, k):
    data = str(DATA_ROOT / "sf0.001")
    people = [(r["department_id"], r["age"], r["salary"])
              for r in staff.staff_current_upsert(spark, data).collect()]
    check_release(release.staff_pay_release(spark, data, k).collect(), people, k)


def test_equal_people_stay_together(spark, make_data):
    lines = [f"{i},n,30,100,7" for i in range(1, 9)] + ["20,n,31,100,7", "21,n,30,100,8"]
    data = make_data(staff_lines=landed_rows("e.txt", lines))
    assert [tuple(r) for r in release.staff_pay_release(spark, data, 2).collect()] == [
        (7, 30, 31, 100, 100, 9, 900)]
    assert release.staff_pay_release(spark, make_data(), 2).count() == 0

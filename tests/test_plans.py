"""Physical-plan properties the jobs rely on at scale."""

import re

from linework.plans import joins, staff, words
from landed_helpers import DATA_ROOT

SF = str(DATA_ROOT / "sf0.001")


def _plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_word_count_plan(spark):
    plan = _plan(words.word_count(spark, SF))
    assert "ReadSchema: struct<source_file:string,byte_offset:bigint,line:string>" in plan
    assert "partial_count" in plan
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_dedupe_is_hash_based(spark):
    for df in (staff.average_age_by_department(spark, SF), staff.employee_ingest(spark, SF)):
        plan = _plan(df)
        assert "SortAggregate" not in plan
        assert "HashAggregate" in plan


def test_filters_on_carried_columns_reach_the_scan(spark):
    plan = _plan(staff.staff_as_of(spark, SF))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(file_time", plan)


def test_drop_parses_each_line_once(spark):
    plan = _plan(staff.salary_sum_by_department(spark, SF))
    assert plan.count("split(rtrim(line") == 1
    assert "Generate inline" in plan


def test_top_k_per_group_limits_inside_map_tasks(spark):
    plan = _plan(staff.oldest_per_department(spark, SF))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_join_does_not_shuffle_the_employee_side_twice(spark):
    plan = _plan(joins.join_dept_name_lookup(spark, SF))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan

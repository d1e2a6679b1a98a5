"""Each job against the DuckDB statement beside it, on the tables with odd
rows (nulls, repeated rows, repeated keys) and on the smallest scale."""

import pytest

from linework.plans import (departments, exports, history, joins, scheduled, sorts, staff,
                            vocabulary, words)
from landed_helpers import DATA_ROOT, duck_for, norm_rows

CASES = {
    "employee_ingest": (staff.employee_ingest, staff.EMPLOYEE_INGEST_SQL),
    "employee_quarantine": (staff.employee_quarantine, staff.EMPLOYEE_QUARANTINE_SQL),
    "staff_file_validation": (staff.staff_file_validation, staff.STAFF_FILE_VALIDATION_SQL),
    "extract_age_field": (staff.extract_age_field, staff.EXTRACT_AGE_FIELD_SQL),
    "average_age": (staff.average_age, staff.AVERAGE_AGE_SQL),
    "average_age_by_department": (staff.average_age_by_department,
                                  staff.AVERAGE_AGE_BY_DEPARTMENT_SQL),
    "average_age_valid_by_department": (staff.average_age_valid_by_department,
                                        staff.AVERAGE_AGE_VALID_BY_DEPARTMENT_SQL),
    "salary_sum_by_department": (staff.salary_sum_by_department,
                                 staff.SALARY_SUM_BY_DEPARTMENT_SQL),
    "staff_current_upsert": (staff.staff_current_upsert, staff.STAFF_CURRENT_UPSERT_SQL),
    "staff_as_of": (staff.staff_as_of, staff.STAFF_AS_OF_SQL),
    "staff_restatements": (staff.staff_restatements, staff.STAFF_RESTATEMENTS_SQL),
    "staff_duplicate_lines": (staff.staff_duplicate_lines, staff.STAFF_DUPLICATE_LINES_SQL),
    "age_histogram": (staff.age_histogram, staff.AGE_HISTOGRAM_SQL),
    "oldest_per_department": (staff.oldest_per_department, staff.OLDEST_PER_DEPARTMENT_SQL),
    "late_files": (staff.late_files, staff.LATE_FILES_SQL),
    "current_lines_by_file": (staff.current_lines_by_file, staff.CURRENT_LINES_BY_FILE_SQL),
    "dedupe_landed_lines": (staff.dedupe_landed_lines, staff.DEDUPE_LANDED_LINES_SQL),
    "department_ingest": (departments.department_ingest, departments.DEPARTMENT_INGEST_SQL),
    "department_current": (departments.department_current,
                           departments.DEPARTMENT_CURRENT_SQL),
    "duplicate_department_ids": (departments.duplicate_department_ids,
                                 departments.DUPLICATE_DEPARTMENT_IDS_SQL),
    "department_headcount": (departments.department_headcount,
                             departments.DEPARTMENT_HEADCOUNT_SQL),
    "department_profile": (departments.department_profile,
                           departments.DEPARTMENT_PROFILE_SQL),
    "average_age_by_department_name": (departments.average_age_by_department_name,
                                       departments.AVERAGE_AGE_BY_DEPARTMENT_NAME_SQL),
    "employees_without_department": (departments.employees_without_department,
                                     departments.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    "departments_without_employees": (departments.departments_without_employees,
                                      departments.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    "payroll_rollup": (departments.payroll_rollup, departments.PAYROLL_ROLLUP_SQL),
    "staff_history": (history.staff_history, history.STAFF_HISTORY_SQL),
    "staff_lines_with_name_then": (history.staff_lines_with_name_then,
                                   history.STAFF_LINES_WITH_NAME_THEN_SQL),
    "staff_periods_by_department_name": (history.staff_periods_by_department_name,
                                         history.STAFF_PERIODS_BY_DEPARTMENT_NAME_SQL),
    "monthly_department_report": (history.monthly_department_report,
                                  history.MONTHLY_DEPARTMENT_REPORT_SQL),
    "pay_review": (history.pay_review, history.PAY_REVIEW_SQL),
    "next_word_shares": (vocabulary.next_word_shares, vocabulary.NEXT_WORD_SHARES_SQL),
    "word_weights_by_file": (vocabulary.word_weights_by_file,
                             vocabulary.WORD_WEIGHTS_BY_FILE_SQL),
    "rising_words_by_month": (vocabulary.rising_words_by_month,
                              vocabulary.RISING_WORDS_BY_MONTH_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_count_by_file": (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    "distinct_words": (words.distinct_words, words.DISTINCT_WORDS_SQL),
    "tokenize_lines": (words.tokenize_lines, words.TOKENIZED_LINES_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "line_stats_by_file": (words.line_stats_by_file, words.LINE_STATS_BY_FILE_SQL),
    "repeated_text_lines": (words.repeated_text_lines, words.REPEATED_TEXT_LINES_SQL),
    "word_file_index": (words.word_file_index, words.WORD_FILE_INDEX_SQL),
    "kv_text_scan": (exports.kv_text_scan, exports.KV_TEXT_SCAN_SQL),
    "kv_text_write": (exports.kv_text_write, exports.KV_TEXT_WRITE_SQL),
    "text_line_scan": (exports.text_line_scan, exports.TEXT_LINE_SCAN_SQL),
    "sequence_file_round_trip": (exports.sequence_file_round_trip,
                                 exports.SEQUENCE_FILE_ROUND_TRIP_SQL),
    "write_staff_by_department": (exports.write_staff_by_department,
                                  exports.WRITE_STAFF_BY_DEPARTMENT_SQL),
    "multi_source_scan": (joins.multi_source_scan, joins.MULTI_SOURCE_SCAN_SQL),
    "merge_by_department": (joins.merge_by_department, joins.MERGE_BY_DEPARTMENT_SQL),
    "join_dept_name_shuffle": (joins.join_dept_name_shuffle,
                               joins.JOIN_DEPT_NAME_SHUFFLE_SQL),
    "join_dept_name_bucketed": (joins.join_dept_name_bucketed,
                                joins.JOIN_DEPT_NAME_BUCKETED_SQL),
    "join_dept_name_lookup": (joins.join_dept_name_lookup, joins.JOIN_DEPT_NAME_LOOKUP_SQL),
    "join_sorted_exports": (joins.join_sorted_exports, joins.JOIN_SORTED_EXPORTS_SQL),
    "sort_by_age_classic_layout": (sorts.sort_by_age_classic_layout,
                                     sorts.SORT_BY_AGE_CLASSIC_LAYOUT_SQL),
    "sort_by_dept_age_grouped": (sorts.sort_by_dept_age_grouped,
                                 sorts.SORT_BY_DEPT_AGE_GROUPED_SQL),
    "sort_by_dept_age_classic_layout": (sorts.sort_by_dept_age_classic_layout,
                                          sorts.SORT_BY_DEPT_AGE_CLASSIC_LAYOUT_SQL),
    "incremental_word_count": (scheduled.incremental_word_count,
                               scheduled.INCREMENTAL_WORD_COUNT_SQL),
    "incremental_staff_upsert": (scheduled.incremental_staff_upsert,
                                 scheduled.INCREMENTAL_STAFF_UPSERT_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request):
    folder = str(DATA_ROOT / request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data, name):
    folder, con = data
    job, sql = CASES[name]
    got = norm_rows(job(spark, folder).collect())
    want = norm_rows(con.execute(sql).fetchall())
    assert got == want

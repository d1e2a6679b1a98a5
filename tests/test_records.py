"""Lenient record parsing, strict integer fields, tokens and key/value splits."""

import pytest
from hypothesis import given, settings, strategies as st

from linework.functions.fields import int_field, split_fields, split_pair
from linework.functions.placement import masked_hash_part, times127_part
from linework.functions.tokens import tokens
from linework.sources.records import parse_departments, parse_employees

# Employee lines made up for the test, most of them deliberately malformed:
# (line, employee_id, employee_name, age, salary, department_id, is_valid).
EMPLOYEE_CASES = [
    ("6,a,40,100,1,,", 6, "a", 40, 100, 1, True),
    ("7,,41,100,2", 7, "", 41, 100, 2, True),
    ("8,b,+42,007,-1", 8, "b", 42, 7, -1, True),
    ("9,c,43,100", 0, None, 0, 0, 0, False),
    ("10,d,44,100,1,x", 0, None, 0, 0, 0, False),
    ("x,e,45,100,1", 0, None, 0, 0, 0, False),
    ("11,f,x,100,1", 11, "f", 0, 0, 0, False),
    ("12,g,46,x,1", 12, "g", 46, 0, 0, False),
    ("13,h,47,100,x", 13, "h", 47, 100, 0, False),
    ("14,i, 48,100,1", 14, "i", 0, 0, 0, False),
    ('15,"j,k",49,100,1', 0, None, 0, 0, 0, False),
    ("16,l,50,2147483648,1", 16, "l", 50, 0, 0, False),
    ("", 0, None, 0, 0, 0, False),
    ("﻿17,m,30,100,1", 0, None, 0, 0, 0, False),
    ("18,n,３０,100,1", 18, "n", 0, 0, 0, False),
    ("19,o,30.0,100,1", 19, "o", 0, 0, 0, False),
    ("-2147483648,p,30,100,2147483647", -2147483648, "p", 30, 100, 2147483647, True),
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)],
                                 "id int, line string")


def test_employee_lines_keep(spark):
    df = parse_employees(_lines(spark, [c[0] for c in EMPLOYEE_CASES]))
    got = {r["line"]: tuple(r)[2:] for r in df.collect()}
    for line, *expected in EMPLOYEE_CASES:
        assert got[line] == tuple(expected), line


def test_employee_lines_drop_and_fail(spark):
    lines = _lines(spark, [c[0] for c in EMPLOYEE_CASES])
    kept = {r["line"] for r in parse_employees(lines, on_error="drop").collect()}
    assert kept == {c[0] for c in EMPLOYEE_CASES if c[-1]}
    with pytest.raises(Exception, match="invalid employee line"):
        parse_employees(lines, on_error="fail").count()
    valid_only = _lines(spark, [c[0] for c in EMPLOYEE_CASES if c[-1]])
    assert parse_employees(valid_only, on_error="fail").count() == 4


def test_department_lines(spark):
    # Department lines made up for the test, several deliberately malformed.
    cases = {"3,": (0, None, False), "x,Ops": (0, None, False), "4,a,b": (0, None, False),
             "+5,x": (5, "x", True), "005,x": (5, "x", True), "6,Sales  ": (6, "Sales  ", True),
             "": (0, None, False), " 7,a": (0, None, False), "8,ｻｰﾋﾞｽ": (8, "ｻｰﾋﾞｽ", True)}
    df = parse_departments(_lines(spark, list(cases)))
    got = {r["line"]: (r["department_id"], r["department_name"], r["is_valid"])
           for r in df.collect()}
    assert got == cases


def test_split_fields_drops_trailing_empties(spark):
    df = _lines(spark, ["a,b,,", "a,,b", ",,,", "a"])
    got = [r[0] for r in df.orderBy("id").select(split_fields("line")).collect()]
    assert got[0] == ["a", "b"]
    assert got[1] == ["a", "", "b"]
    assert got[3] == ["a"]


def test_int_field(spark):
    df = _lines(spark, ["+42", "042", " 48", "27.0", "２７", "2147483647", "2147483648",
                        "-2147483648", "", "+", "1e3"])
    got = [r[0] for r in df.orderBy("id").select(int_field("line")).collect()]
    assert got == [42, 42, None, None, None, 2147483647, None, -2147483648, None, None, None]


def test_token_boundaries(spark):
    df = _lines(spark, [" a\tb\x0bc　d\fe\xa0f  A a.", "", " \t ", "x\r\ny"])
    got = [r[0] for r in df.orderBy("id").select(tokens("line")).collect()]
    assert got[0] == ["a", "b\x0bc　d", "e\xa0f", "A", "a."]
    assert got[1] == [] and got[2] == []
    assert got[3] == ["x", "y"]


def test_split_pair(spark):
    df = _lines(spark, ["1\ta\tb", "x", "\tv", "k\t", "7 \tz"])
    key, value = split_pair("line")
    got = [tuple(r) for r in df.orderBy("id").select(key, value).collect()]
    assert got == [("1", "a\tb"), ("x", ""), ("", "v"), ("k", ""), ("7 ", "z")]


def test_placement_arithmetic(spark):
    df = spark.createDataFrame([(27,), (30,), (35,), (32,), (-1,), (0,)], "k int")
    got = [r[0] for r in df.select(masked_hash_part("k", 3)).collect()]
    assert got == [0, 0, 2, 2, 2147483647 % 3, 0]
    depts = spark.createDataFrame([(1,), (2,), (-1,), (16909320,)], "k int")
    placed = [r[0] for r in depts.select(times127_part("k", 2)).collect()]
    assert placed[:3] == [1, 0, 1]
    # 16909320 * 127 wraps past 2^31 in int arithmetic
    assert placed[3] == abs(((16909320 * 127 + 2 ** 31) % 2 ** 32) - 2 ** 31) % 2


def test_times127_fails_on_min_int(spark):
    df = spark.createDataFrame([(-2147483648,)], "k int")
    with pytest.raises(Exception, match="no partition for key"):
        df.select(times127_part("k", 4)).collect()


# Random text over the five delimiters, look-alike spaces that are token
# characters, combining marks and surrogate-pair emoji.
TEXT_CHARS = list(" \t\n\r\f\x0b\xa0　aZ.,é\U0001F642")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_CHARS), max_size=20).map("".join),
                min_size=1, max_size=30))
def test_tokens_match_plain_python_split(spark, texts):
    import re
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, line string")
    got = {r["id"]: r["t"] for r in df.select("id", tokens("line").alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [t for t in re.split(r"[ \t\n\r\f]+", text) if t], repr(text)

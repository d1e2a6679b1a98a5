"""Neighbouring words, word weights, rising words and vocabulary by period."""

import datetime as dt
import math
import re
from collections import Counter

import pytest

from linework.plans import vocabulary, words
from linework.sources.landed import read_landed
from landed_helpers import DATA_ROOT, landed_rows

BASE = dt.datetime(2026, 1, 20, 8, 0)
SF = str(DATA_ROOT / "sf0.01")
# Made-up texts: a vertical tab and a no-break space belong to words.
FILES = [
    landed_rows("a.txt", ["a a b", "", "  a\tb ", "x\u00a0y b\x0bc"], BASE),
    landed_rows("b.txt", ["b a", "one", "a a a a"], BASE + dt.timedelta(days=30)),
    landed_rows("c.txt", [" ", ""], BASE + dt.timedelta(days=95)),
]


@pytest.fixture
def texts(make_data):
    rows = [r for f in FILES for r in f]
    return make_data(text_lines=rows + rows[:3]), rows


def words_of(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def test_next_word_shares(spark, texts):
    folder, rows = texts
    pairs = Counter(p for r in rows for p in zip(words_of(r[2]), words_of(r[2])[1:]))
    first = Counter()
    for (word, _), n in pairs.items():
        first[word] += n
    got = vocabulary.next_word_shares(spark, folder).collect()
    assert {tuple(r) for r in got} == {(a, b, n, n / first[a]) for (a, b), n in pairs.items()}


def test_word_weights(spark, texts):
    folder, rows = texts
    counts = Counter((r[0], w) for r in rows for w in words_of(r[2]))
    within = Counter(w for _, w in counts)
    got = vocabulary.word_weights_by_file(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        assert r["word_count"] == counts[r["source_file"], r["word"]]
        assert r["file_count"] == within[r["word"]]
        assert r["weight"] == pytest.approx(r["word_count"] * math.log(2 / r["file_count"]))
        assert (r["weight"] == 0) == (r["file_count"] == 2)  # the third file has no word


def test_tasks_of_counts_by_file_follow_the_text(spark, texts, monkeypatch):
    folder, rows = texts
    monkeypatch.setattr(words, "PART_BYTES", 4)
    monkeypatch.setattr(words, "LONG_FILE", 8)
    counts = Counter((r[0], w) for r in rows for w in words_of(r[2]))
    got = words.word_count_by_file(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted((f, w, n) for (f, w), n in counts.items())
    parts = words.text_parts(spark, folder)
    assert parts > 10 and got.rdd.getNumPartitions() >= parts
    index = words.word_file_index(spark, folder)
    assert index.rdd.getNumPartitions() == parts
    assert {r["word"]: r["files"] for r in index.collect()} == {
        word: sorted(f for f, w in counts if w == word) for _, word in counts}


def test_word_weights_move_no_counts(spark, texts):
    plan = vocabulary.word_weights_by_file(spark, texts[0])._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in plan


def test_rising_words(spark, texts):
    rows = vocabulary.rising_words_by_month(spark, texts[0]).collect()
    assert {r["month"] for r in rows} == {dt.date(2026, 2, 1)}  # April follows an empty month
    assert [(r["rank"], r["word"], r["word_count"], r["previous_count"]) for r in rows] == [
        (1, "one", 1, 0), (2, "a", 5, 3)]
    assert rows[0]["score"] == pytest.approx(2 * math.log(2))
    share = 8 / 14
    assert rows[1]["score"] == pytest.approx(
        2 * (5 * math.log(5 / (7 * share)) + 3 * math.log(3 / (7 * share))))


def test_vocabulary_of_any_period(spark, scratch, texts):
    path = f"{scratch}/daily-vocabulary"
    vocabulary.write_daily_vocabulary(spark, SF, path)
    lines = {(r[0], r[1]): (r[2], r[4].date()) for r in read_landed(spark, SF, "text_lines").collect()}
    days = sorted({day for _, day in lines.values()})
    periods = [(days[0], days[-1]), (days[3], days[3]), (days[5], days[40]), (days[30], days[60]),
               (days[-2], days[-1]), (dt.date(2030, 1, 1), dt.date(2030, 1, 9))]
    got = vocabulary.words_in_periods(spark, path, periods + periods[:1]).collect()
    assert len(got) == len(periods)
    for r in got:
        words = [w for line, day in lines.values() if r["first_day"] <= day <= r["last_day"]
                 for w in words_of(line)]
        assert r["total_tokens"] == len(words)
        assert r["distinct_words_est"] == pytest.approx(len(set(words)), rel=0.02)


def test_default_periods_are_months_and_the_whole(spark, texts):
    got = {tuple(map(str, r[:2])): r[2:] for r in
           vocabulary.distinct_words_by_period(spark, texts[0]).collect()}
    assert sorted(got) == [("2026-01-01", "2026-01-31"), ("2026-01-01", "2026-04-30"),
                           ("2026-02-01", "2026-02-28"), ("2026-03-01", "2026-03-31"),
                           ("2026-04-01", "2026-04-30")]
    assert got["2026-03-01", "2026-03-31"] == (0, 0.0)
    assert got["2026-01-01", "2026-04-30"][0] == 14


def test_no_text(spark, make_data):
    empty = make_data()
    for job in (vocabulary.next_word_shares, vocabulary.word_weights_by_file,
                vocabulary.rising_words_by_month, vocabulary.distinct_words_by_period):
        assert job(spark, empty).count() == 0

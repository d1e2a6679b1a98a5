"""Collocations, hard negatives and licence scans against plain Python or DuckDB."""

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linework.llm import collocations, hard_negatives, licenses

SCHEMA = "doc_id long, text string, lang string, part string, words int, n long"


def documents(spark, rows):
    """Documents with more columns, named as the operators name theirs inside."""
    return spark.createDataFrame([(i, t, lang, "x", 1, None) for i, (t, lang) in enumerate(rows)],
                                 SCHEMA).repartition(3)


# --- collocations ---------------------------------------------------------

@pytest.fixture(scope="module")
def prose():
    """Made-up prose with set phrases, odd separators and repeated rows."""
    rnd = random.Random(3)
    phrases = ["New york", "in  spite\tof", "ab cd ef gh", "é ß", "to be"]
    rows = [(None, "en"), ("", None), (" \n.,", "en"), ("one", None)]
    for _ in range(400):
        words = [rnd.choice(phrases + ["a", "b", "of", "city", f"w{rnd.randrange(900)}"])
                 for _ in range(rnd.randrange(1, 40))]
        text = "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in words)
        rows.append((text, rnd.choice(["en", "en", "de", None])))
    return rows + rows[:60]


def test_collocations_match_statement(spark, prose):
    got = sorted(map(tuple, collocations.collocations(documents(spark, prose)).collect()))
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(prose, columns=["text", "lang"]))
    want = sorted(con.execute(collocations.COLLOCATIONS_SQL).fetchall())
    assert len(got) > 10 and got == want
    assert {"und", "en", "de"} == {r[0] for r in got}


def test_small_blocks_and_capacities_lose_no_phrase(spark, prose, monkeypatch):
    want = set(map(tuple, collocations.phrase_counts(documents(spark, prose)).collect()))
    monkeypatch.setattr(collocations, "BLOCK", 50)
    monkeypatch.setattr(collocations, "SLACK", 1)
    assert set(map(tuple, collocations.phrase_counts(documents(spark, prose)).collect())) == want


@pytest.mark.parametrize("capacity", [10, 40, 200])
def test_summary_keeps_every_frequent_item(capacity):
    rng = np.random.default_rng(capacity)
    items = (rng.zipf(1.3, 20_000) % 5000).astype(np.uint64)
    summary = collocations.Summary(capacity)
    for block in np.array_split(items, 17):
        summary.merge(*np.unique(block, return_counts=True))
    assert len(summary.hashes) <= capacity
    assert summary.cut <= len(items) / (capacity + 1)
    least = len(items) // capacity + 1
    frequent = {x for x, n in Counter(items.tolist()).items() if n >= least}
    assert frequent <= set(summary.frequent(least).tolist())


def test_collocations_of_an_empty_table_and_a_long_text(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    long = "red tape " * 600_000  # over 4 MiB in one row
    rows = collocations.phrase_counts(documents(spark, [(long, "en"), (None, "en")])).collect()
    counts = {r["phrase"]: r["n"] for r in rows}
    assert counts["red tape"] == 600_000 and counts["tape red tape red"] == 599_998
    assert counts[""] == 1_200_000


# --- hard negatives -------------------------------------------------------

def plain_negatives(rows, is_anchor, count=5, percent=80):
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
              if label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind)
                        for i, kind, other in usable if i != anchor)
        for top, positive, _ in [s for s in scores if s[2] == label][:count]:
            near = [s for s in scores if s[2] != label and s[0] >= top
                    and 100 * -s[0] >= percent * -top][:count]
            found |= {(anchor, positive, rank, i, -top, -score)
                      for rank, (score, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block", [1 << 17, 40])
def test_hard_negatives(spark, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] / 4 + rng.normal(size=12) / 9).astype("f4").tolist(),
             int(rng.integers(3))) for i in range(400)]
    rows += [(i, rows[5][1], i % 3) for i in range(400, 440)]  # one vector many times: ties
    rows += [(500, None, 1), (501, [None] * 12, 1), (502, [float("nan")] * 12, 1),
             (503, [float("inf")] * 12, 2), (504, rows[0][1], None), (505, rows[0][1][:7], 1),
             (510, [], 2)]
    vectors = spark.createDataFrame(
        [(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, row_block int")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and set(map(tuple, got)) == want and len(got) == len(want)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


# --- licences -------------------------------------------------------------

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def licence_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_licences(text):
    words, named, noticed = licence_words(text), [], defaultdict(set)
    for at in range(len(words)):
        for name, label in licenses.NAMES.items():
            if words[at:at + len(name.split())] == name.split():
                named.append((at, label))
    for start in range(0, len(words), licenses.BLOCK // 2):
        block = set(words[start:start + licenses.BLOCK])
        for notice, label in licenses.NOTICES.items():
            wanted = set(licence_words(notice))
            if 100 * len(wanted & block) >= licenses.CONTAINED * len(wanted):
                noticed[start].add((label, len(wanted & block) / len(wanted)))
    return len(words), named, dict(noticed)


def test_licences(spark):
    rnd, notices = random.Random(9), list(licenses.NOTICES)
    common = [w for n in notices for w in licence_words(n)]
    rows = [(None, "en"), ("", "en"), ("--- !", None), ("MIT", "en"), ("mit\nLICENSE", "en"),
            ("Apache", "en"), ("License", "en"), ("x " * 40 + "CC-BY cc by", "en")]
    for _ in range(300):
        words = rnd.choices(common, k=rnd.randrange(200))
        notice = rnd.choice(notices).split()
        for _ in range(rnd.randrange(5)):
            notice[rnd.randrange(len(notice))] = rnd.choice(common)
        at = rnd.randrange(len(words) + 1)
        rows.append((" ".join(words[:at] + notice + words[at:]), "en"))
    rows += rows[-5:]
    got = {r["doc_id"]: r for r in licenses.find_licences(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    matched = 0
    for i, (text, _) in enumerate(rows):
        n_words, named, noticed = plain_licences(text)
        found = defaultdict(set)
        for r in got[i]["noticed"]:
            assert r["words"] == min(licenses.BLOCK, n_words - r["word"])
            found[r["word"]].add((r["label"], r["share"]))
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["named"]], dict(found)) == (
            n_words, named, noticed)
        matched += len(noticed)
    assert matched > 100


def test_licences_of_an_empty_table_and_a_long_text(spark):
    assert licenses.find_licences(documents(spark, [])).count() == 0
    text = "filler words " * 400_000 + next(iter(licenses.NOTICES))  # over 4 MiB in one row
    row = licenses.find_licences(documents(spark, [(text, "en")])).first()
    assert {r["label"] for r in row["noticed"]} == {"apache"}
    assert [r["word"] for r in row["named"]] == [800_003]

"""Operators with an exact answer, against plain Python on small made-up texts."""

import collections
import itertools
import pathlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linework.llm import (
    ans,
    decontaminate,
    jaccard_join,
    lm_scoring,
    mixing,
    quality_rules,
    repeats,
    sanitise,
    token_files,
)
from linework.llm.attention import AttentionModel
from linework.llm.wordcoder import default_tokenizer, read_tokenizer, word_coder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "A  b", "a b", "é ß x", "aa " * 400, "a" * 1200, "|| $$ ##"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    found = list(ODD)
    for _ in range(25):
        base = [rnd.choice(words) for _ in range(rnd.choice([9, 12, 20, 60, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(copy) // 40)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            found.append(" ".join(copy) + rnd.choice(["", "\n", "\nline\nline"]))
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None][i % 3], i, "x") for i, t in texts]
    # Columns that operators use inside must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long, head string").repartition(4)


def test_similar_documents(docs, texts, monkeypatch):
    sets = {}
    for i, text in texts:
        words = WORD.findall(lower(text))
        sets[i] = ({tuple(words[k:k + 3]) for k in range(len(words) - 2)}
                   or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 90 * max(1, len(sets[a] | sets[b])):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    want = {i: (len(s), group[i]) for i, s in sets.items()}
    for size in (4_000_000, 300):  # all in one task, then pivot block by pivot block
        monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", size)
        got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(docs).collect()}
        assert got == want


def test_repeats_are_removed(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = True
            seen.add(part)
        left = bytes(b for b, g in zip(data, gone) if not g)
        runs = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]]))) if len(gone) else 0
        want[i] = (len(data), int(gone.sum()), runs, left)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert not docs.sparkSession.sql("SHOW TABLES LIKE 'suffixes_*'").count()


def test_ranges_are_merged_within_their_owner():
    owner, start, stop = (np.array(c) for c in zip(
        (1, 5, 9), (0, 0, 4), (0, 2, 3), (0, 4, 6), (0, 8, 9), (1, 0, 2), (1, 9, 12)))
    got = list(zip(*(c.tolist() for c in repeats.merged_ranges(owner, start, stop))))
    assert got == [(0, 0, 6), (0, 8, 9), (1, 0, 2), (1, 5, 12)]
    none = np.zeros(0, np.int64)
    assert [len(c) for c in repeats.merged_ranges(none, none, none)] == [0, 0, 0]


def test_token_files_round_trip(docs, texts):
    tokenizer, start, want = Tokenizer.from_file(default_tokenizer()), 0, {}
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.token_file_digest(docs).collect()} == want


@pytest.mark.parametrize("n", [1, 5, ans.LANES, ans.LANES * 3 + 7])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).pareto(1, n) * 3).astype(np.int64) % 50_000
    table = ans.Table.from_bytes(ans.Table.fit(ids).to_bytes())
    states, stream = ans.encode(ids, table)
    assert (ans.decode(states, stream, n, table, ans.slot_symbols(table)) == ids).all()


def test_mix_meets_targets(docs, texts):
    plan = mixing.plan_mix(docs).select("doc_id", "source", "mix.*").collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts}
    assert {r["doc_id"]: r["size"] for r in plan} == sizes
    targets = {r["source"]: (r["target"], r["source_size"]) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, (target, size) in targets.items():
        taken = sum(len(r["times"]) * r["size"] for r in plan if r["source"] == source)
        assert target <= 2 * size and abs(taken - target) <= 2 * max(sizes.values())
    assert all(0 <= t <= 1 for r in plan for t in r["times"]) and max(
        len(r["times"]) for r in plan) <= 2


def test_quality_statistics(docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in texts:
        words, seen, lines = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) for d in range(3)
                    if windows[tuple(words[k:k + 3])] > 1}
        assert tuple(got[i])[1:6] == (len(words), sum(map(len, words)), len(re.findall(
            r"[#*$%&|<>]", text or "")), lines, len(repeated))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_word_model_scores(docs, texts, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 50)  # so that most counts are joined
    monkeypatch.setattr(lm_scoring, "FIRST_STEPS", 20)
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(counts.values())
    for row in lm_scoring.score_documents(docs, F.col("doc_id") % 4 != 0).collect():
        words = tokens[row["doc_id"]]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base) and -1e9 < row["score"] < 0


def test_chances_of_all_next_words_add_up_to_one():
    # Three subwords and an end (3); a word is any sequence of the subwords.
    chance = np.log10([0.2, 0.2, 0.1, 0.5])
    training = {(0,): 5, (0, 1): 3, (1,): 4, (2, 0, 0): 1, (3,): 6}
    subwords, first, last = np.zeros((3, 4))
    for word, n in training.items():
        np.add.at(subwords, list(word), n)
        first[word[0]] += n
        last[word[-1]] += n
    words = [(3,), *(w for k in range(1, 10) for w in itertools.product(range(3), repeat=k))]
    ids = np.concatenate(words)
    seen = np.array([training.get(w, 0) for w in words])
    found, _, _ = lm_scoring._word_chances(
        chance[ids], ids, np.array([len(w) for w in words]), seen, first,
        lm_scoring._ending(subwords, last, 3), sum(training.values()))
    assert 0.95 < (10 ** found).sum() <= 1 + 1e-9


def test_white_space_between_subwords_changes_the_score(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FIRST_STEPS", 20)
    docs = spark.createDataFrame([(1, "a.b c"), (2, "a . b c")], "doc_id long, text string")
    scores = [r["score"] for r in lm_scoring.score_documents(docs).collect()]
    assert scores[0] != pytest.approx(scores[1])


def test_every_subword_is_trained_on_once():
    rng = np.random.default_rng(3)
    counts = np.array([1, 500, 32, 33, 2000])
    ids = rng.integers(0, 200, counts.sum())
    model = AttentionModel(ids, 201, 200)
    targets = np.concatenate([t.ravel() for _, t in
                              lm_scoring._training_batch(model, ids, counts, rng)])
    assert (np.bincount(targets[targets >= 0]) == np.bincount(model.class_of[ids])).all()


def test_attention_model_learns_from_every_training_text(docs, texts, monkeypatch):
    seen, set_values = [], AttentionModel.set_values
    monkeypatch.setattr(AttentionModel, "set_values", lambda model, found: (
        seen.append((model, found)), set_values(model, found))[1])
    lm_scoring.score_documents(docs, F.col("doc_id") % 4 != 0).collect()
    (model, found), = seen
    coder = word_coder(read_tokenizer(None)).tokenizer
    pairs = collections.Counter()
    for i, text in texts:
        if i % 4:
            ids = coder.encode(lower(text), add_special_tokens=False).ids
            classes = model.class_of[[model.end_id, *ids, model.end_id]].tolist()
            pairs.update(zip(classes, classes[1:]))
    assert {(a, b): found[0, a, b] for a, b in np.argwhere(found[0]).tolist()} == pairs


def test_attention_gives_all_next_classes_a_chance_of_one():
    rng = np.random.default_rng(3)
    counts = np.array([1, 500, 32, 2000])
    ids = rng.integers(0, 200, counts.sum())
    model = AttentionModel(ids, 201, 200)
    found = np.zeros(model.shape, np.int64)
    model.count(ids, counts, found)
    model.set_values(found)
    for inputs, targets in lm_scoring._training_batch(model, ids, counts, rng):
        model.train(inputs, targets)
    model.settle()
    every = np.arange(found.shape[2], dtype=np.int32)
    for inputs, _ in model.contexts(ids[:3], np.array([3])):
        attention, value = model._attend(np.repeat(inputs[:1], len(every), 0), every)
        assert (attention * value).sum() / attention[:, 0].sum() == pytest.approx(1, abs=1e-4)


def test_scores_do_not_depend_on_which_counts_are_joined(docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FIRST_STEPS", 20)
    found = []
    for sent in (1 << 20, 5):
        monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", sent)
        rows = lm_scoring.score_documents(docs, F.col("doc_id") % 4 != 0).collect()
        found.append({r["doc_id"]: r["score"] for r in rows})
    assert found[1] == pytest.approx(found[0], rel=1e-5)


def test_scoring_keeps_few_bytes_a_word(spark, monkeypatch):
    # Made-up texts of mostly rare words; a no-break space is a word without subwords.
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnop", k=7)) for _ in range(20_000)] + ["\xa0"]
    rows = [(i, " ".join(rnd.choices(vocabulary, k=500) + ["\xa0"])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept, saved = [], lm_scoring.saved
    monkeypatch.setattr(lm_scoring, "saved", lambda df: (
        kept.append(df := saved(df)), df)[1])
    monkeypatch.setattr(lm_scoring, "FIRST_STEPS", 20)
    scores = []
    for sent in (1 << 20, 5):
        monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", sent)
        scores.append({r["doc_id"]: r["score"] for r in lm_scoring.score_documents(docs).collect()})
    assert scores[1] == pytest.approx(scores[0], rel=1e-5)
    blocks, _, scored = (df.toArrow().nbytes for df in kept[3:])
    words = sum(len(text.split(" ")) for _, text in rows)
    assert blocks < 5 * words and scored < 13 * words


def test_benchmark_items_are_found_with_edits(spark):
    rnd = random.Random(2)
    item = " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(25))
    edited = item[:40] + "x" + item[41:90] + item[92:]
    rows = [(1, f"Before. {item.upper()} After."), (2, f"é {edited}"), (3, item[:80]), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {tuple(r) for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert got == {(1, 7, 8, 8 + len(item), 0), (2, 7, 2, 2 + len(edited), 3)}
    left = decontaminate.without_benchmark(docs, items)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4]


def test_entities_match_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                r"\+[0-9][\x20().0-9-]+[0-9]")

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1]))
        return (True, all(int(p) < 256 for p in text.split(".")) if kind == 1 else False,
                12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15)[kind]

    rnd = random.Random(1)
    for _ in range(20_000):
        text = "".join(rnd.choices("1234 4.-+@@a.b%(é9", k=rnd.randint(1, 40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns)
                      for m in re.finditer(p, text) if holds(k, m[0]))
        assert sanitise.entity_spans(text) == want


def test_terms_that_give_an_entity_away_are_masked(spark):
    rnd = random.Random(4)
    words = [f"word{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rnd.choices(words, k=30))) for i in range(200)]
    # An invented person whose name appears beside the address, and once alone.
    for i in range(5):
        rows.append((200 + i, f"{rnd.choice(words)} {rnd.choice(words)} Zorblat zed@mail.example.org"
                              f" {' '.join(rnd.choices(words, k=8))}"))
    rows += [(300, "ask zorblat today"), (301, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["clean_text"] for r in sanitise.private_spans(docs, masked=True).collect()}
    assert got[300] == "ask [term] today" and got[301] is None
    assert "[term] [email]" in got[200] and got[0] == rows[0][1]


def test_copies_of_a_document_do_not_hide_a_name(spark):
    rnd = random.Random(6)
    words = [f"word{chr(97 + i)}" for i in range(20)]
    rows = [" ".join(rnd.choices(words, k=30)) for _ in range(200)]
    # An invented person whose name only appears beside the address.
    named = [f"{' '.join(rnd.choices(words, k=8))} Zorblat zed@mail.example.org"
             f" {' '.join(rnd.choices(words, k=8))}" for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(rows + named + named[:1] * 20)),
                                 "doc_id long, text string").repartition(5)
    assert sanitise.disclosing_terms(docs) == ["zorblat"]


def test_large_slice_stays_whole_over_batches(docs, texts, spark, monkeypatch):
    """One slice with more members than are compared, read in many small batches."""
    monkeypatch.setattr(jaccard_join, "SLICE_MEMBERS", 2)
    rows = [(i, [7], i, 40, bytes(256)) for i in range(1, 60)]
    sets = spark.createDataFrame(
        rows, "doc_id long, keys array<long>, node long, n_shingles long, bins binary")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        edges = jaccard_join._possible_links(sets, 90)
        regions = jaccard_join.connected_components(edges).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert {tuple(r) for r in regions} == {(i, 1) for i in range(1, 60)}


def test_similar_documents_store_less_than_the_texts(spark):
    rnd = random.Random(8)
    words = [f"word{i}" for i in range(5000)]
    rows = [(i, " ".join(rnd.choices(words, k=600))) for i in range(200)]
    rows += [(200, rows[0][1] + " end"), (201, rows[1][1]), (201, rows[1][1])]

    def stored():
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(f.stat().st_size for f in pathlib.Path(folder).rglob("*") if f.is_file())

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    jaccard_join.saved(docs.limit(1))  # so that the folder is there
    before = stored()
    got = jaccard_join.similar_documents(docs, width=5, percent=80).collect()
    assert stored() - before < 0.3 * sum(len(text) for _, text in rows)
    assert {(r["doc_id"], r["component_id"]) for r in got if r["doc_id"] != r["component_id"]
            } == {(200, 0), (201, 1)} and len(got) == len(rows)


def test_counts_part_unrelated_large_sets():
    rng = np.random.default_rng(2)
    sizes = np.array([30_000, 33_000, 29_000, 800])
    sets = [np.sort(rng.integers(0, 1 << 53, n).astype(np.uint64)) for n in sizes]
    sets.append(np.sort(np.concatenate([sets[0][:27_500], sets[1][:2_000]])))  # a near copy
    counts = np.array([len(x) for x in sets])
    bins = jaccard_join._same_bins(jaccard_join.bin_counts(np.concatenate(sets), counts)[:3])
    for a, b in ((0, 1), (0, 2), (1, 2)):
        assert np.abs(bins[a] - bins[b]).sum() > min(sizes[a], sizes[b]) * 20 // 80
    every = jaccard_join.bin_counts(np.concatenate(sets), counts)
    near = jaccard_join._same_bins([every[0], every[4]])
    differences = len(np.setxor1d(sets[0], sets[4]))
    assert np.abs(near[0] - near[1]).sum() <= differences


def plain_distance(item, text):
    """Least number of edits between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(last + (char != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_benchmark_items_against_plain_edit_distance(spark):
    rnd = random.Random(6)
    words = ["blue", "harbour", "ninety", "of", "stone", "quartz", "wind", "é"]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(4, 14)))) for i in range(12)]
    items += [(20, "42"), (21, "Yes"), (22, None), (23, " "), (24, "of é")]
    texts = [None, "", "yes, 42.", "yesterday 420 142 x42", "so: 42", "kind of é", "of éé"]
    for _ in range(150):
        text = list(rnd.choice(items[:12])[1])
        for _ in range(rnd.randrange(9)):
            at = rnd.randrange(len(text))
            text[at:at + rnd.randrange(2)] = rnd.choice(["", "x", "Q"])
        texts.append("some words " + "".join(text) + " and more")
    docs = spark.createDataFrame(list(enumerate(texts + texts[2:5])), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in
           decontaminate.benchmark_matches(docs, tests).collect()}
    want = set()
    for i, text in enumerate(texts + texts[2:5]):
        given = lower(text).encode().decode("latin-1")
        for number, item in items:
            wanted = lower(item).encode().decode("latin-1")
            if len(wanted) >= decontaminate.PIECE:
                held = plain_distance(wanted, given) <= len(wanted) // decontaminate.PIECE - 1
            else:
                held = bool(wanted.strip()) and re.search(
                    rf"(?<![a-z0-9\x80-\xff]){re.escape(wanted)}(?![a-z0-9\x80-\xff])", given)
            if held:
                want.add((i, number))
    assert got == want and len(want) > 80
    kept = {r["doc_id"] for r in decontaminate.without_benchmark(docs, tests).collect()}
    assert kept == set(range(len(texts) + 3)) - {i for i, number in want if number < 12}


def test_long_text_of_unknown_words_fails(spark):
    """Ordinary letters and lengths, but none of the language's common words."""
    rnd = random.Random(12)
    usual = [f"{a}{b}" for a in ("ta", "mo", "li", "ser") for b in ("n", "ra", "do", "vi", "k")]
    odd = [f"{a}{b}{c}" for a in "bdfgh" for b in ("aro", "eli", "umi") for c in "nrstl"]

    def text(words, n):
        return " ".join(rnd.choices(words, k=n)) + "."

    rows = [(i, text(usual, rnd.randrange(100, 500)), "xx") for i in range(200)]
    rows += [(900, text(odd, 400), "xx"), (901, text(odd, 400), None), (902, text(odd, 60), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality_rules.language_references(docs.where("doc_id < 900"))
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs, references).collect()
            if r["kept"]}
    assert kept >= set(range(200)) and not kept & {900, 901}
    unknown = docs.withColumn("lang", F.lit("yy"))
    assert all(r["kept"] or r["base_failed"]
               for r in quality_rules.judge_quality(unknown, references).collect())


def test_near_sets_joins_what_a_plain_comparison_joins(monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIVOT_ROWS", 7)
    monkeypatch.setattr(jaccard_join, "OTHER_ROWS", 11)
    rng = np.random.default_rng(3)
    kinds = rng.integers(0, 9, (12, 32)).astype(np.int32)  # made-up counts with few differences
    bins = kinds[rng.integers(0, 12, 90)] + (rng.random((90, 32)) < 0.3)
    sizes = bins.sum(1)

    def groups(links):
        group = list(range(90))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i in range(90) if group[i] == g) for g in group}

    plain = [(a, b) for a in range(90) for b in range(a)
             if 100 * min(sizes[a], sizes[b]) >= 90 * max(sizes[a], sizes[b])
             and abs(bins[a] - bins[b]).sum() <= min(sizes[a], sizes[b]) * 10 // 90]
    assert 1 < len(groups(plain)) < 90
    assert groups(jaccard_join.near_sets(bins, sizes, 90)) == groups(plain)

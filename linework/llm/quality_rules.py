"""Quality rules: word statistics and distance from a language's usual text.

A document fails when it is short or repeats itself, or when its characters or
its common words are spread unlike those of every reference language.  The
distance is the Jensen-Shannon distance between histograms.  References are
counted over all documents of each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.bytetext import IS_SPACE, Texts, mix, shingle_hashes, slices, span_hashes

WORD_BINS = 8192
COMMON_WORDS = 64
MOST_LANGUAGES = 200
MIN_WORDS = 50
#: Texts with fewer letters or words than these are not judged by distance.
GUARD_CHARS, GUARD_WORDS = 200, 50
#: Largest distance, 0 to 1, from the nearest language.
MOST_CHAR_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.5
#: A text of ``FOREIGN_WORDS`` words or more is in no known language if its distance
#: reaches this share of the distance of a text without any common word.
FOREIGN_WORDS, FOREIGN_SHARE = 100, 0.92

# Character classes: lower case, upper case, digits, white space, sentence
# marks, other ASCII marks, letters beyond ASCII (by first byte).
CLASSES = 7
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[IS_SPACE] = 3
_CLASS[list(b".,;:'\"-()")] = 4
_CLASS[192:] = 6
_CLASS[128:192] = CLASSES  # continuation bytes count nothing

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def class_histogram(texts: Texts) -> np.ndarray:
    owner = np.repeat(np.arange(texts.n) * (CLASSES + 1), np.diff(texts.bounds))
    counts = np.bincount(owner + _CLASS[texts.data], minlength=texts.n * (CLASSES + 1))
    return counts.reshape(texts.n, CLASSES + 1)[:, :CLASSES]


def language_references(docs: DataFrame, lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Character-class and hashed word counts of every language, over all rows.

    Rows without a language are left out.  Word counts fall in ``WORD_BINS``
    bins, so what a task keeps and what reaches the driver is bounded; the
    ``MOST_LANGUAGES`` languages with most text are kept; texts in others aren't
    judged by distance.
    """
    width = CLASSES + WORD_BINS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            starts, ends, counts = texts.words()
            bins = span_hashes(texts.running_hash(fold=True), starts, ends) % np.uint64(WORD_BINS)
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            classes, owner = class_histogram(texts), np.repeat(code, counts)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                total = totals.setdefault(lang, np.zeros(width, np.int64))
                total[:CLASSES] += classes[code == i].sum(axis=0)
                total[CLASSES:] += np.bincount(bins[owner == i].astype(np.int64),
                                               minlength=WORD_BINS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                 pa.array(total[used])], names=["lang", "bin", "n"])

    counted = (docs.select("text", F.col(lang_col).alias("lang")).where("lang is not null")
               .mapInArrow(count, "lang string, bin int, n bigint")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    by_lang = counted.groupBy("lang").agg(
        F.sum("n").alias("size"), F.collect_list(F.struct("bin", "n")).alias("bins"))
    found = {}
    for row in by_lang.orderBy(F.desc("size"), "lang").limit(MOST_LANGUAGES).collect():
        found[row["lang"]] = total = np.zeros(width)
        for part in row["bins"]:
            total[part["bin"]] = part["n"]
    return found


def js_distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts from a reference."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.clip(entropy(middle) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _common(reference: np.ndarray) -> np.ndarray:
    """The bins of a language's most common words."""
    words = reference[CLASSES:]
    return np.sort(np.argsort(-words, kind="stable")[:COMMON_WORDS])


def repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text in 3-word windows that the text holds twice or more."""
    long = np.repeat(counts >= 3, counts)
    hashes, counts = hashes[long], np.where(counts >= 3, counts, 0)
    marked = np.zeros(len(hashes) + 2, bool)
    if len(hashes):
        windows, owner = shingle_hashes(hashes, counts, 3)
        keys = mix(windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            places = _window_places(counts)[np.flatnonzero(twice[at] == keys)]
            for step in range(3):
                marked[places + step] = True
    total = np.concatenate([[0], np.cumsum(marked[:len(hashes)])])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _window_places(counts: np.ndarray) -> np.ndarray:
    """Index of the first word of every 3-word window."""
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(int(counts.sum()))
    return np.flatnonzero(left >= 3)


def repeated_lines(texts: Texts, running: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts, ends, counts = texts.runs(texts.data != 10)
    word = np.concatenate([[0], np.cumsum(~IS_SPACE[texts.data])])
    filled = word[ends] > word[starts]
    owner = np.repeat(np.arange(texts.n), counts)[filled]
    lines = span_hashes(running, starts[filled], ends[filled])
    keys = mix(lines + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(owner, minlength=texts.n) - np.bincount(owner[first], minlength=texts.n)


def judge_quality(docs: DataFrame, references: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Word statistics and verdict of every document.

    Needs ``doc_id`` and ``text``, and ``lang`` where no references are given.
    A null or empty text has no words and fails.  Without any reference, or with a
    ``lang`` that has none, only the base rules judge.  Returns one row for each
    input row, repeated ones included.
    """
    if references is None:
        references = language_references(docs)
    models = []
    for reference in references.values():
        common, usual = _common(reference), reference[CLASSES:]
        expected = np.zeros(COMMON_WORDS + 1)
        expected[:len(common)] = usual[common]
        expected[COMMON_WORDS] = usual.sum() - usual[common].sum()
        no_common = np.eye(COMMON_WORDS + 1)[-1:]
        models.append((reference[:CLASSES], common, expected, js_distance(no_common, expected)))
    known = pa.array([None, *references], pa.string())

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            starts, ends, counts = texts.words()
            in_word, first_byte = ~IS_SPACE[texts.data], (texts.data & 0xC0) != 0x80
            exact = texts.running_hash()
            repeated = repeated_words(span_hashes(exact, starts, ends), counts)
            failed = (counts < MIN_WORDS) | (100 * repeated > 50 * counts)
            classes = class_histogram(texts)
            chars, words, foreign = np.ones(texts.n), np.ones(texts.n), np.ones(texts.n)
            bins = (span_hashes(texts.running_hash(fold=True), starts, ends)
                    % np.uint64(WORD_BINS)).astype(np.int64)
            owner = np.repeat(np.arange(texts.n), counts)
            for reference, common, expected, alien in models:
                chars = np.minimum(chars, js_distance(classes, reference))
                slot = np.full(WORD_BINS, COMMON_WORDS)
                slot[common] = np.arange(len(common))
                found = np.bincount(owner * (COMMON_WORDS + 1) + slot[bins],
                                    minlength=texts.n * (COMMON_WORDS + 1))
                distance = js_distance(found.reshape(texts.n, COMMON_WORDS + 1), expected)
                words = np.minimum(words, distance)
                foreign = np.minimum(foreign, distance / np.maximum(alien, 1e-9))
            judged = (classes.sum(axis=1) >= GUARD_CHARS) & (counts >= GUARD_WORDS)
            judged &= pc.is_in(batch.column("lang"), known).to_numpy(zero_copy_only=False)
            odd = judged & ((chars > MOST_CHAR_DISTANCE) | (words > MOST_WORD_DISTANCE)
                            | ((counts >= FOREIGN_WORDS) & (foreign > FOREIGN_SHARE)))
            odd &= bool(models)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (
                    counts, texts.sums(in_word & first_byte), texts.sums(_SYMBOL[texts.data]),
                    repeated_lines(texts, exact), repeated, failed, ~failed & ~odd,
                    chars, words))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", "kept", "char_distance",
                       "word_distance"])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       lang.cast("string").alias("lang")).mapInArrow(
        judge, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
               "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
               "char_distance double, word_distance double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdicts of the whole ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))

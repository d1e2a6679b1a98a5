"""Quality classifier: a factorisation machine over words and structure.

Features are the text's distinct words, hashed to ``WORD_BINS`` bins, its
structure (lengths, repeats, shares of character classes) in steps, and the
stored length of the row.  Every pair of features interacts through low-rank
factors; the sum-of-squares identity scores a text in time linear in its
features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, slices, span_hashes
from linework.llm.language_id import held_out
from linework.llm.quality_rules import class_histogram, repeated_lines, repeated_words

WORD_BINS = 1 << 15
LEVELS = 16
FACTORS = 8
#: Labelled rows to train on at most.
SAMPLE_ROWS = 8000
EPOCHS, BATCH, RATE, DECAY = 6, 64, 0.05, 1e-5


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, values and the row of each, ordered by row."""
    texts = Texts(batch.column("text"))
    starts, ends, counts = texts.words()
    exact = texts.running_hash()
    bins = span_hashes(texts.running_hash(fold=True), starts, ends) % np.uint64(WORD_BINS)
    owner = np.repeat(np.arange(texts.n), counts)
    words = np.unique(owner * WORD_BINS + bins.astype(np.int64))
    distinct = np.bincount(words // WORD_BINS, minlength=texts.n)
    chars = class_histogram(texts)
    size, some = np.maximum(chars.sum(1), 1), np.maximum(counts, 1)
    lines = np.maximum(texts.sums(texts.data == 10) + 1, 1)
    word_chars = np.bincount(owner, ends - starts, texts.n)
    stored = (batch.column("n_chars").fill_null(0).to_numpy(zero_copy_only=False)
              if "n_chars" in batch.schema.names else np.zeros(texts.n))
    shares = [*(chars / size[:, None]).T,
              repeated_words(span_hashes(exact, starts, ends), counts) / some,
              repeated_lines(texts, exact) / lines, distinct / some, word_chars / some / 16]
    levels = [np.sqrt(np.clip(s, 0, 1)) * (LEVELS - 1) for s in shares]
    levels += [np.clip(np.log2(np.maximum(n, 0) + 1), 0, LEVELS - 1)
               for n in (counts / 4, lines, stored / 32)]
    steps = np.stack(levels, 1).astype(np.int64)
    groups = steps.shape[1]
    number = np.concatenate([
        words % WORD_BINS, (WORD_BINS + np.arange(groups) * LEVELS + steps).reshape(-1)])
    row = np.concatenate([words // WORD_BINS, np.repeat(np.arange(texts.n), groups)])
    value = np.concatenate([1 / np.sqrt(np.maximum(distinct, 1))[words // WORD_BINS],
                            np.full(texts.n * groups, groups ** -0.5)]).astype(np.float32)
    order = np.argsort(row, kind="stable")
    return number[order], value[order], row[order]


class FactorisationMachine:
    def __init__(self, size: int = WORD_BINS + 32 * LEVELS, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.linear = np.zeros(size, np.float32)
        self.factors = rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32)

    def _sums(self, number: np.ndarray, value: np.ndarray,
              first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and factor sums of each row; every row has features."""
        parts = self.factors[number] * value[:, None]
        total = np.add.reduceat(parts, first)
        squares = np.add.reduceat((parts * parts).sum(1), first)
        linear = np.add.reduceat(self.linear[number] * value, first)
        return self.bias + linear + ((total * total).sum(1) - squares) / 2, total

    def scores(self, number: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(number, value, first)[0], -30, 30)))

    def train(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
              seed: int = 5) -> None:
        """Logistic loss by AdaGrad over shuffled batches."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen_linear = np.full(len(self.linear), 1e-4, np.float32)
        seen_factors = np.full(self.factors.shape, 1e-4, np.float32)
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), BATCH):
                pick = order[start:start + BATCH]
                sizes = np.array([len(rows[i][0]) for i in pick])
                first = np.cumsum(sizes) - sizes
                number = np.concatenate([rows[i][0] for i in pick])
                value = np.concatenate([rows[i][1] for i in pick])
                raw, total = self._sums(number, value, first)
                error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[pick])
                                  / len(pick), sizes).astype(np.float32)
                used, where = np.unique(number, return_inverse=True)
                pull = error * value
                linear = np.bincount(where, pull, len(used)) + DECAY * self.linear[used]
                change = pull[:, None] * (np.repeat(total, sizes, 0)
                                          - self.factors[number] * value[:, None])
                factors = np.stack([np.bincount(where, change[:, k], len(used))
                                    for k in range(FACTORS)], 1) + DECAY * self.factors[used]
                seen_linear[used] += linear ** 2
                seen_factors[used] += factors ** 2
                self.linear[used] -= RATE * linear / np.sqrt(seen_linear[used])
                self.factors[used] -= RATE * factors / np.sqrt(seen_factors[used])


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        learn_from: Column | None = None) -> FactorisationMachine:
    """Fit on up to ``SAMPLE_ROWS`` labelled documents, first by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are left
    out).  Without any labelled document every score is 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null")
    if learn_from is not None:
        known = known.where(learn_from)
    marks = {r["doc_id"]: r["quality"] for r in known.select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS).collect()}
    model = FactorisationMachine()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            number, value, row = features(batch)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            offsets = pa.array(ends.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(offsets, pa.array(number.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(value))],
                names=["doc_id", "number", "value"])

    if marks:
        sample = (docs.where(F.col("doc_id").isin(list(marks)))
                  .select("doc_id", "text", "n_chars")
                  .mapInArrow(extract, "doc_id bigint, number array<int>, value array<float>")
                  .toPandas().sort_values("doc_id", kind="stable"))
        if len(sample):
            model.train(list(zip(sample["number"], sample["value"])),
                        sample["doc_id"].map(marks).to_numpy(np.float32))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row from its whole text.

    Null texts count as empty and are scored by their structure.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            number, value, row = features(batch)
            first = np.searchsorted(row, np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(shared.value.scores(number, value, first).astype(np.float64))],
                names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.col("n_chars").cast("bigint").alias("n_chars"))
            .mapInArrow(score, "doc_id bigint, score double"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every text of ``documents``, learnt from ``labels``; a
    fifth of the labelled rows stays out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality_model(docs, labels, ~held_out(5))
    return score_quality(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))

"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters of several widths
slide over the embedded bytes, each keeps its strongest response in the
window, and a softmax over these gives the languages' probabilities.  The
network is trained in numpy on a bounded sample of labelled rows and applied
to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, slices
from linework.llm.lineage import saved
from linework.operators.combine import lookup_join

WINDOW = 128
WIDTHS = (2, 3, 4)
PLACES = WINDOW - max(WIDTHS) + 1
FILTERS = 16
EMBED = 8
#: Training rows for each language, windows for each row, and languages at most.
SAMPLE_ROWS, SAMPLE_WINDOWS, MOST_LANGUAGES = 400, 8, 200
STEPS, BATCH, RATE = 1200, 64, 0.01
UNKNOWN = "und"
#: A text is in no known language if its score is so many deviations below that of
#: labelled texts.  More windows make a score surer, up to ``SURE_WINDOWS``.
DEVIATIONS, SURE_WINDOWS = 4, 12
#: Labelled rows that a language's usual score is taken from, at least.
LEAST_ROWS = 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13, 0]] = 32


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, padded with spaces, and the text of each."""
    sizes = np.diff(texts.bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(texts.n), counts)
    first = np.cumsum(counts) - counts
    out = np.full(len(owner) * WINDOW, 32, np.uint8)
    shift = np.repeat(first * WINDOW - texts.bounds[:-1], sizes)
    out[np.arange(len(texts.data)) + shift] = _FOLD[texts.data]
    return out.reshape(-1, WINDOW), owner


class ByteNetwork:
    """Embedding, convolutions, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        pooled = FILTERS * len(WIDTHS)
        self.weights = {
            "embed": rng.normal(0, 0.5, (256, EMBED)),
            **{f"conv{w}": rng.normal(0, (EMBED * w) ** -0.5, (w * EMBED, FILTERS))
               for w in WIDTHS},
            "bias": np.zeros(pooled),
            "out": rng.normal(0, pooled ** -0.5, (pooled, len(labels))),
            "out_bias": np.zeros(len(labels)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def train(self, rows: np.ndarray, targets: np.ndarray, seed: int = 11) -> None:
        """Fit by Adam on random batches; only each filter's strongest place learns."""
        rng = np.random.default_rng(seed)
        w = self.weights
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(rows), BATCH)
            x, y = rows[pick], targets[pick]
            embedded = w["embed"][x]
            pooled, places = [], []
            for width in WIDTHS:
                taps = np.concatenate([embedded[:, i:i + PLACES]
                                       for i in range(width)], axis=2)
                response = taps @ w[f"conv{width}"]
                at = response.argmax(axis=1)
                places.append(at)
                pooled.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, 1) + w["bias"], 0)
            scores = hidden @ w["out"] + w["out_bias"]
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(BATCH), y] -= 1
            error /= BATCH
            grad = {"out": hidden.T @ error, "out_bias": error.sum(0),
                    "embed": np.zeros_like(w["embed"])}
            back = (error @ w["out"].T) * (hidden > 0)
            grad["bias"] = back.sum(0)
            for i, width in enumerate(WIDTHS):
                share = back[:, i * FILTERS:(i + 1) * FILTERS]
                at = places[i][:, :, None] + np.arange(width)
                used = x[np.arange(BATCH)[:, None, None], at]
                taps = w["embed"][used].reshape(BATCH, FILTERS, width * EMBED)
                grad[f"conv{width}"] = np.einsum("bfe,bf->ef", taps, share)
                to_taps = share[:, :, None] * w[f"conv{width}"].T[None]
                np.add.at(grad["embed"], used.reshape(-1), to_taps.reshape(-1, EMBED))
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] -= (RATE * mean[k] / (1 - 0.9 ** step)
                         / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's response to its first and to its last two taps, by
        byte pair.  Two look-ups replace the multiplications at each place."""
        pairs = []
        for taps in ((0, 1), (2, 3)):
            columns = []
            for width in WIDTHS:
                table = np.zeros((256, 256, FILTERS), np.float32)
                for side, tap in enumerate(taps):
                    if tap < width:
                        weights = self.weights[f"conv{width}"][tap * EMBED:(tap + 1) * EMBED]
                        part = self.weights["embed"] @ weights
                        table += part[:, None] if side == 0 else part[None]
                if width > taps[0]:
                    columns.append(table.reshape(1 << 16, FILTERS))
            pairs.append(np.concatenate(columns, 1))
        return pairs[0], pairs[1]

    def probabilities(self, rows: np.ndarray, batch: int = 64) -> np.ndarray:
        w = self.weights
        near, far = self.pair_tables()
        late = near.shape[1] - far.shape[1]
        hidden = np.empty((len(rows), near.shape[1]), np.float32)
        for start in range(0, len(rows), batch):
            part = rows[start:start + batch].astype(np.int64)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            response = near[pairs[:, :-2]]
            response[:, :, late:] += far[pairs[:, 2:]]
            response.max(axis=1, out=hidden[start:start + batch])
        scores = np.maximum(hidden + w["bias"], 0) @ w["out"] + w["out_bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def train_language_network(docs: DataFrame, learn_from: Column | None = None) -> ByteNetwork | None:
    """Train on up to ``SAMPLE_ROWS`` rows of each value of ``lang``.

    The rows are those first by a hash of ``doc_id``, so reruns agree.  Returns
    None when no row has both a text and a language.
    """
    known = docs.where("doc_id is not null and lang is not null and length(text) > 0")
    if learn_from is not None:
        known = known.where(learn_from)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Only about twice the rows wanted of each language are shuffled.
    sizes = saved(known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n")))
    share = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    likely = (lookup_join(known.select("doc_id", "lang"), sizes, "lang")
              .where(share * F.col("n") <= 2 * SAMPLE_ROWS))
    chosen = (likely.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= SAMPLE_ROWS))
    ids = [r["doc_id"] for r in chosen.orderBy("place", "lang")
           .limit(SAMPLE_ROWS * MOST_LANGUAGES).collect()]
    if not ids:
        return None

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, owner = windows(Texts(batch.column("text")))
            counts = np.bincount(owner, minlength=batch.num_rows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            # Evenly spread windows of each text.
            total = counts[owner]
            step = place * SAMPLE_WINDOWS // total != (place - 1) * SAMPLE_WINDOWS // total
            keep = np.flatnonzero(step | (total <= SAMPLE_WINDOWS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[keep])),
                 batch.column("lang").take(pa.array(owner[keep])),
                 pa.array([r.tobytes() for r in rows[keep]], pa.binary())],
                names=["doc_id", "lang", "bytes"])

    sample = (known.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", "text")
              .mapInArrow(cut, "doc_id bigint, lang string, bytes binary")
              .orderBy("doc_id", "lang", "bytes").toPandas())
    labels = sorted(sample["lang"].unique())
    network = ByteNetwork(labels)
    rows = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW)
    network.train(rows, np.searchsorted(labels, sample["lang"]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row from its whole text.

    The score is the mean probability of the language over the text's windows.
    A text that is null or has no letter, and every text when there is no
    network, gets ``und`` with score 0.  Only the text is read.  Columns of
    these two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop("lang_pred", "lang_score")
    names = docs.columns

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in slices(batches, column="text"):
            texts = Texts(batch.column("text"))
            letters = (_FOLD[texts.data] >= 97) & (texts.data <= 122)
            known = texts.sums(letters) > 0
            for i in np.flatnonzero(~known & (texts.sums(texts.data >= 128) > 0)):
                text = texts.data[texts.bounds[i]:texts.bounds[i + 1]].tobytes()
                known[i] = any(map(str.isalpha, text.decode("utf-8", "replace")))
            best = np.full(texts.n, UNKNOWN, object)
            score = np.zeros(texts.n)
            if network is not None and known.any():
                rows, owner = windows(texts)
                chance = network.probabilities(rows)
                counts = np.maximum(np.bincount(owner, minlength=texts.n), 1)
                mean = np.stack([np.bincount(owner, chance[:, k], texts.n) / counts
                                 for k in range(chance.shape[1])], 1)
                best[known] = np.array(network.labels, object)[mean.argmax(1)][known]
                score[known] = np.clip(mean.max(1), 0, 1)[known]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(best, pa.string()),
                 pa.array(score)], names=[*names, "lang_pred", "lang_score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, lang_score double")


def _windows_counted() -> Column:
    return F.least(F.ceil(F.octet_length("text") / WINDOW), F.lit(SURE_WINDOWS))


def usual_scores(docs: DataFrame, network: ByteNetwork | None) -> dict[str, tuple[float, float]]:
    """Mean score of each language's labelled texts, and a single window's deviation.

    ``docs`` should be rows that the network wasn't trained on.  Languages with
    fewer than ``LEAST_ROWS`` rows are left out.
    """
    n, score = _windows_counted(), F.col("lang_score")
    rows = (identify_languages(docs.select("text", "lang").where("lang is not null"), network)
            .where("lang = lang_pred").groupBy("lang")
            .agg(F.count("*").alias("rows"), F.sum(n).alias("n"), F.sum(n * score).alias("sum"),
                 F.sum(n * score * score).alias("squares"))
            .where(F.col("rows") >= LEAST_ROWS).collect())
    return {r["lang"]: (r["sum"] / r["n"],
                        (max(r["squares"] - r["sum"] ** 2 / r["n"], 0) / r["rows"]) ** 0.5)
            for r in rows}


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language that ``docs`` has labels for.

    The network names a learnt language for every text, so texts whose score is
    far below the usual one of that language go too.  A fifth of the labelled
    rows stays out of training to tell what is usual.
    """
    network = train_language_network(docs, ~held_out(5)) or train_language_network(docs)
    usual = usual_scores(docs.where(held_out(5)), network)
    stays = F.col("lang_pred") != UNKNOWN
    for lang, (mean, deviation) in usual.items():
        least = mean - DEVIATIONS * deviation / F.sqrt(_windows_counted())
        stays &= (F.col("lang_pred") != lang) | (F.col("lang_score") >= least)
    return identify_languages(docs, network).where(stays).select(*docs.columns)


def held_out(folds: int, fold: int = 0) -> Column:
    """Rows whose checksum of the id falls in ``fold``; never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of ``documents``; a fifth of the labelled
    rows stays out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = train_language_network(docs, ~held_out(5))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

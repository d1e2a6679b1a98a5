"""Score documents with a language model learnt from the corpus.

Two models read every text.  A word model with add-one smoothing gives a base
score.  A causal self-attention model over subword ids gives the main score.
Both learn from the whole text of all training documents: the attention model
takes its classes and values from counts over them, and every task then fits a
copy's keys and queries to its documents; what the copies learnt is added up.
How often whole words occur, which spelling alone can't tell, comes from counts too.

Texts are encoded once.  They are kept in blocks of some texts, each with its
distinct words, their subwords, and the order in which the words stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.attention import AttentionModel
from linework.llm.bytetext import Texts, slices
from linework.llm.language_id import held_out
from linework.llm.lineage import saved
from linework.llm.wordcoder import in_order, read_tokenizer, word_coder

#: So many first steps back from a subword have counts of their own; those further
#: back share theirs.
FIRST_STEPS = 2
#: Words whose counts are sent to every task; the other words' counts are joined.
FREQUENT_WORDS = 1 << 16
#: Arrays are summed over the tasks in so many pieces.
PIECES = 16
#: Subwords from which one task learns, if there are enough for all tasks.
TASK_IDS = 10_000_000
#: Weights of two of the three estimates of a word; the third has the rest.
BEGUN, SHARE = 0.6, 0.05
#: Text bytes in a block.
PART_BYTES = 1 << 21
_END = np.uint64(0)
_BLOCK = ("doc_id array<bigint>, learn array<boolean>, words array<bigint>, distinct bigint, "
          "hashes binary, which binary, ids binary, sizes binary")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with their lowest bytes first and the highest, mostly
    zeros, last."""
    by_byte = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return pa.compress(by_byte.tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.Buffer, n: int, kind: type[np.unsignedinteger]) -> np.ndarray:
    """The ``n`` numbers of this kind that were packed."""
    width = np.dtype(kind).itemsize
    by_byte = np.frombuffer(pa.decompress(data, width * n, "zstd"), np.uint8)
    return np.ascontiguousarray(by_byte.reshape(width, n).T).view(kind).ravel()


def _with_ends(values: np.ndarray, counts: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """The values with ``end`` after those of each text."""
    out = np.full(len(values) + len(counts), end, values.dtype)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(counts + 1) - 1] = False
    out[inner] = values
    return out


def _blocks(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The texts of ``doc_id, text, learn``, encoded, in blocks."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PART_BYTES, rows=8192):
            hashes, which, ids, sizes, words = word_coder(tokenizer).encode_distinct(
                Texts(batch.column("text")).lower())
            # Hashes are in order, so the steps between them are smaller numbers.
            packed = [_packed(np.diff(hashes, prepend=np.uint64(0))),
                      *(_packed(part.astype(np.uint32)) for part in (which, ids, sizes))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([column.to_pylist()], pa.list_(column.type)) for column in
                 (batch.column("doc_id"), batch.column("learn"), pa.array(words))]
                + [pa.array([len(hashes)])] + [pa.array([part], pa.binary()) for part in packed],
                names=["doc_id", "learn", "words", "distinct", "hashes", "which", "ids", "sizes"])

    return docs.mapInArrow(encode, _BLOCK)


class _Block:
    """Some encoded texts: words per text, distinct words and their order."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def unpacked(name: str, n: int, kind: type[np.unsignedinteger] = np.uint32) -> np.ndarray:
            return _unpacked(batch.column(name)[row].as_buffer(), int(n), kind)

        self.doc_id = batch.column("doc_id")[row].values
        self.learn = batch.column("learn")[row].values.to_numpy(zero_copy_only=False)
        self.words = batch.column("words")[row].values.to_numpy()
        self.hashes = np.cumsum(unpacked("hashes", batch.column("distinct")[row].as_py(),
                                         np.uint64), dtype=np.uint64)
        self.which = unpacked("which", self.words.sum())
        self.sizes = unpacked("sizes", len(self.hashes)).astype(np.int64)
        self.ids = unpacked("ids", self.sizes.sum())

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
        return (cls(batch, row) for batch in batches for row in range(batch.num_rows))

    def learnt_words(self) -> np.ndarray:
        """How often each distinct word stands in the training texts."""
        return np.bincount(self.which[np.repeat(self.learn, self.words)],
                           minlength=len(self.hashes))

    def subwords(self, end_id: int,
                 learn: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with an end after each text, ids per text and ids per word (an end has
        one), of all texts or those to learn from."""
        which, words = self.which, self.words
        if learn:
            which, words = which[np.repeat(self.learn, words)], words[self.learn]
        ids, sizes = in_order(self.ids, self.sizes, which)
        total, last = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(words)
        per_text = total[last] - total[last - words]
        return (_with_ends(ids.astype(np.int64), per_text, end_id), per_text + 1,
                _with_ends(sizes, words, 1))


def _sum_over_tasks(blocks: DataFrame, shape: tuple[int, ...],
                    array_of: Callable[[Iterator[_Block]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``array_of`` makes of each task's blocks."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, part in enumerate(np.array_split(array_of(_Block.of(batches)).ravel(), PIECES)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece]), pa.array([len(part)]),
                 pa.array([pa.compress(part.astype(np.float64).tobytes(), "zstd", asbytes=True)],
                          pa.binary())], names=["piece", "size", "part"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, size, part in zip(batch.column("piece").to_pylist(),
                                         batch.column("size").to_pylist(), batch.column("part")):
                total[piece] = total.get(piece, 0) + np.frombuffer(
                    pa.decompress(part.as_buffer(), 8 * size, "zstd"))
        for piece, part in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece]), pa.array([part.tobytes()], pa.binary())],
                names=["piece", "part"])

    rows = (blocks.mapInArrow(cut, "piece bigint, size bigint, part binary")
            .repartition(PIECES, "piece").mapInArrow(add, "piece bigint, part binary").collect())
    if not rows:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(r["part"]) for r in sorted(rows)]).reshape(shape)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and ends of training texts, block by block, and whether a
    word has subwords."""
    for block in _Block.of(batches):
        n = block.learnt_words()
        spelled = np.append(block.sizes[n > 0] > 0, True)
        keys, n = np.append(block.hashes[n > 0], _END), np.append(n[n > 0], block.learn.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(n), pa.array(spelled)],
            names=["key", "n", "spelled"])


def _count_subwords(blocks: DataFrame, end_id: int) -> np.ndarray:
    """Counts of every subword in the training texts: all, as a word's first and as its last."""
    def count(blocks: Iterator[_Block]) -> np.ndarray:
        found = np.zeros((3, end_id + 1))
        for block in blocks:
            n, used = block.learnt_words(), block.sizes > 0
            ends = np.cumsum(block.sizes)[used]
            found[0] += np.bincount(block.ids, np.repeat(n, block.sizes), end_id + 1)
            found[1] += np.bincount(block.ids[ends - block.sizes[used]], n[used], end_id + 1)
            found[2] += np.bincount(block.ids[ends - 1], n[used], end_id + 1)
            found[:, end_id] += block.learn.sum()
        return found

    return _sum_over_tasks(blocks, (3, end_id + 1), count)


def _training_batch(model: AttentionModel, ids: np.ndarray, counts: np.ndarray,
                    rng: np.random.Generator) -> Iterator[tuple]:
    """Inputs and target classes of parts of the texts in random order, with each id a
    target once."""
    parts = list(model.contexts(ids, counts))
    for i in rng.permutation(len(parts)):
        yield parts[i]


def _learn(blocks: DataFrame, subwords: np.ndarray) -> AttentionModel:
    """The attention model of all training texts, given their counts of subwords."""
    size = len(subwords)
    model = AttentionModel(np.arange(size), size, size - 1, subwords, FIRST_STEPS)
    context = blocks.sparkSession.sparkContext
    # A task's counts are about as large for few texts as for many.
    blocks = blocks.coalesce(max(2 * context.defaultParallelism,
                                 int(subwords.sum()) // TASK_IDS))
    shared = context.broadcast(model)

    def count(blocks: Iterator[_Block]) -> np.ndarray:
        found = np.zeros(shared.value.shape, np.int64)
        for block in blocks:
            shared.value.count(*block.subwords(size - 1, learn=True)[:2], found)
        return found

    model.set_values(_sum_over_tasks(blocks, model.shape, count))
    begun = context.broadcast(model)

    def train(blocks: Iterator[_Block]) -> np.ndarray:
        own, rng = begun.value.copy(), np.random.default_rng(4)
        for block in blocks:
            ids, counts, _ = block.subwords(size - 1, learn=True)
            for inputs, targets in _training_batch(own, ids, counts, rng):
                own.train(inputs, targets)
        return own.fit

    model.fit = _sum_over_tasks(blocks, model.fit.shape, train)
    model.settle()
    return model


def _ending(subwords: np.ndarray, last: np.ndarray, end_id: int) -> np.ndarray:
    """Log10 chances that a word goes on, and that it ends, after every subword."""
    ends = (last + 1.0) / (subwords + 2.0)
    chances = np.log10([1 - ends, ends])
    chances[:, end_id] = -np.inf, 0  # a text's end is a token of its own
    return chances


def _word_chances(each: np.ndarray, ids: np.ndarray, sizes: np.ndarray, seen: np.ndarray,
                  first: np.ndarray, ending: np.ndarray,
                  total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log10 probability of every word, from those of its subwords in their context,
    and the log10 probability and training count of each word's first subword.

    A weighted mean of three: the word spelled out by the attention model; its first
    subword by that model and the rest by the word's share in the training words
    that start so; and its share in all training words.  A word spelled out also
    has to go on after each subword but the last, and to end there.  So the chances
    of all words that can come next add up to 1 at most.
    """
    ends = np.cumsum(sizes)
    closes = np.zeros(len(ids), np.int64)
    closes[ends[sizes > 0] - 1] = 1
    running = np.concatenate([[0], np.cumsum(each + ending[closes, ids], dtype=np.float64)])
    start = np.minimum(ends - sizes, len(ids) - 1)
    spelled = running[ends] - running[ends - sizes]
    begins = first[ids[start]]
    begun = 10.0 ** each[start] * seen / np.maximum(begins, np.maximum(seen, 1))
    known = BEGUN * begun + SHARE * seen / max(total, 1)
    # Spelled chances of long words may be too small for a float on their own.
    return (np.logaddexp((spelled + np.log10(1 - BEGUN - SHARE)) * np.log(10),
                         np.log(np.maximum(known, 1e-300))) / np.log(10), each[start], begins)


def _gain_per_count(chances: np.ndarray, begun: np.ndarray, begins: np.ndarray,
                    total: int) -> np.ndarray:
    """By what share of itself each time that a word stands in the training texts raises
    its chance (log10), for words with subwords that were scored as unseen.

    No such word is there more often than its first subword begins a word, so what
    counts add is in proportion to them.
    """
    return np.log10(BEGUN * 10.0 ** begun / np.maximum(begins, 1) + SHARE / max(total, 1)) - chances


def score_documents(docs: DataFrame, learn_from: Column | None = None,
                    tokenizer: str | None = None) -> DataFrame:
    """Score every text with models learnt from the rows where ``learn_from`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (word model) and
    ``score`` (attention model), both log10 probabilities.  ASCII letters are
    lower-cased for the word model.  A null or empty text is an end alone.
    """
    spark = docs.sparkSession
    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    coder = read_tokenizer(tokenizer)
    end_id = word_coder(coder).tokenizer.get_vocab_size()
    blocks = saved(_blocks(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                                       learn.alias("learn")), coder))
    subwords, first, last = _count_subwords(blocks, end_id)
    model = _learn(blocks, subwords)
    ending = _ending(subwords, last, end_id)
    words = saved(blocks.mapInArrow(_count_words, "key bigint, n bigint, spelled boolean")
                  .groupBy("key").agg(F.sum("n").alias("n"), F.max("spelled").alias("spelled"))
                  .where("n > 0"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The few words without subwords (unusual white space) go first: what their counts
    # add isn't in proportion to them.
    frequent = (words.orderBy("spelled", F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
                .combine_chunks().sort_by("key"))
    keys = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast(
        (model, first, ending, keys[order], frequent.column("n").to_numpy()[order]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, first, ending, known, counts_of = shared.value
        for block in _Block.of(batches):
            counts, texts = block.words, len(block.words)
            owner = np.repeat(np.arange(texts), counts + 1)
            distinct = np.append(block.hashes, _END)
            which = _with_ends(block.which.astype(np.int64), counts, len(block.hashes))
            seen = np.zeros(len(distinct))
            if len(known):
                at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
                hit = known[at] == distinct
                seen[hit] = counts_of[at[hit]]
            seen = seen[which]
            rare = np.flatnonzero(seen == 0)
            bounds = np.searchsorted(owner[rare], np.arange(texts + 1)).astype(np.int32)
            ids, per_text, sizes = block.subwords(end_id)
            chances, begun, begins = _word_chances(
                model.log10_probabilities(ids, per_text), ids, sizes, seen, first, ending,
                total)
            gain = _gain_per_count(chances[rare], begun[rare], begins[rare], total)
            # Arrays of numbers take half the room of an array of structs.
            words = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(part)) for part in
                     (distinct[which[rare]].view(np.int64), gain.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(
                [block.doc_id, pa.array(counts + 1),
                 pa.array(np.bincount(owner, seen > 0, texts).astype(np.int64)),
                 pa.array(np.bincount(owner, np.where(seen > 0, np.log10(seen + 1), 0), texts)),
                 pa.array(np.bincount(owner, chances, texts)), *words],
                names=["doc_id", "n_tokens", "n_known", "base", "score", "key", "gain"])

    scored = saved(blocks.mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, "
               "key array<bigint>, gain array<float>")
                   .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.inline(F.arrays_zip("key", "gain")))
            .join(words.select("key", "n"), "key")
            .groupBy("row").agg(F.count("*").alias("more"),
                                F.sum(F.log10(F.col("n") + 1)).alias("added"),
                                F.sum(F.log10(1 + F.col("n") * F.pow(F.lit(10.0), "gain")))
                                .alias("gained")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("added", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every text of ``documents``; a seventh of the
    rows stays out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, ~held_out(7, 2)).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")

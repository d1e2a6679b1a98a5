"""Benchmark decontamination: find test items in documents, typing errors included.

An item may differ from the text by a number of edits, its error budget.  Cut
into one piece more than that, at least one piece must occur unchanged, so
exact piece hits find every candidate place.  Myers' bit-parallel edit
distance then decides.  Items shorter than a piece are found as whole words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.bytetext import IS_SPACE, Texts, slices, window_hashes
from linework.llm.lineage import without_ids

#: Bytes of a piece.  An item of n bytes has n // PIECE pieces and one edit
#: less in its budget: about 8 edits in 100 bytes.
PIECE = 12
#: Items sent to the tasks at once; more items take more passes.
BLOCK_ITEMS = 20_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[IS_SPACE] = 32
_LETTER = np.zeros(256, bool)
_LETTER[48:58] = _LETTER[97:123] = _LETTER[128:] = True
_FILTER_BITS = 22


def edit_distance(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and the end
    of the first such part (Myers 1999)."""
    size = len(pattern)
    everywhere, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    up, down, score = everywhere, 0, size
    best, end = size, 0
    for i, char in enumerate(text, 1):
        equal = places.get(char, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        plus = (down | ~(level | up)) & everywhere
        minus = up & level
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            if score < best:
                best, end = score, i
        plus, minus = plus << 1 & everywhere, minus << 1 & everywhere
        up = (minus | ~(vertical | plus)) & everywhere
        down = plus & vertical
    return best, end


class ItemPieces:
    """The pieces of a block of items, looked up by hash."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        texts = Texts(pa.array([t for _, t in items], pa.large_string()))
        folded = _FOLD[texts.data]
        self.items = [folded[a:b].tobytes() for a, b in zip(texts.bounds, texts.bounds[1:])]
        sizes = np.diff(texts.bounds)
        counts = sizes // PIECE
        self.budget = np.maximum(counts - 1, 0)
        owner = np.repeat(np.arange(len(items)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        offset = number * sizes[owner] // np.maximum(counts, 1)[owner]
        texts.data = folded
        hashes = (window_hashes(texts.running_hash(), PIECE)[texts.bounds[owner] + offset]
                  if len(owner) else np.zeros(0, np.uint64))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.offset = hashes[order], owner[order], offset[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.short = [(i, item) for i, item in enumerate(self.items)
                      if len(item) < PIECE and item.strip()]

    def candidates(self, texts: Texts) -> np.ndarray:
        """Distinct (text, item, start of the item) from exact piece hits."""
        found = window_hashes(texts.running_hash(), PIECE)
        places = np.flatnonzero(self.filter[found >> np.uint64(64 - _FILTER_BITS)])
        found = found[places]
        low = np.searchsorted(self.hashes, found, "left")
        counts = np.searchsorted(self.hashes, found, "right") - low
        hit = np.repeat(low, counts) + np.arange(int(counts.sum())) - np.repeat(
            np.cumsum(counts) - counts, counts)
        places = np.repeat(places, counts)
        text = np.searchsorted(texts.bounds, places, "right") - 1
        inside = places + PIECE <= texts.bounds[text + 1]
        rows = np.stack([text, self.owner[hit], places - self.offset[hit]], 1)[inside]
        return np.unique(rows, axis=0)


def _short_matches(texts: Texts, pieces: ItemPieces) -> list[tuple[int, int, int, int, int]]:
    """Items under ``PIECE`` bytes where they stand between word ends, unchanged."""
    found = []
    if not pieces.short:
        return found
    running, by_size = texts.running_hash(), {}
    for number, item in pieces.short:
        by_size.setdefault(len(item), []).append(number)
    letter = np.concatenate([[False], _LETTER[texts.data], [False]])
    for size, numbers in by_size.items():
        own = Texts.of_bytes(pa.array([pieces.items[i] for i in numbers], pa.binary()))
        hashes = window_hashes(own.running_hash(), size)[own.bounds[:-1]]
        windows = window_hashes(running, size)
        for number, value in zip(numbers, hashes):
            starts = np.flatnonzero(windows == value)
            text = np.searchsorted(texts.bounds, starts, "right") - 1
            low, high = texts.bounds[text], texts.bounds[text + 1]
            whole = ((starts + size <= high) & ((starts == low) | ~letter[starts])
                     & ((starts + size == high) | ~letter[starts + size + 1]))
            found += [(int(t), number, int(a), int(a) + size, 0)
                      for t, a in zip(text[whole], starts[whole])]
    return found


def _matches(texts: Texts, pieces: ItemPieces) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, distance) of every verified place, in characters."""
    texts.data = _FOLD[texts.data]
    found = _short_matches(texts, pieces)
    covered = (-1, -1, -1)
    for text, item, start in pieces.candidates(texts).tolist():
        if (text, item) == covered[:2] and start < covered[2]:
            continue  # another piece of a place already judged
        low, high = texts.bounds[text], texts.bounds[text + 1]
        budget, pattern = int(pieces.budget[item]), pieces.items[item]
        begin = max(low, start - budget)
        end = min(high, start + len(pattern) + 2 * budget)
        covered = (text, item, start + budget + 1)
        window = texts.data[begin:end].tobytes()
        exact = window.find(pattern)
        if exact >= 0:
            distance, first, last = 0, exact, exact + len(pattern)
        else:
            wanted, given = pattern.decode("latin-1"), window.decode("latin-1")
            distance, last = edit_distance(wanted, given)
            if distance > budget:
                continue
            _, back = edit_distance(wanted[::-1], given[:last][::-1])
            first = last - back
        if found and found[-1][:2] == (text, item) and begin + first < found[-1][3]:
            continue  # overlaps the match before it
        found.append((text, item, begin + first, begin + last, distance))
    if not found:
        return found
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    return [(t, i, int(chars[a] - chars[texts.bounds[t]]), int(chars[b] - chars[texts.bounds[t]]),
             d) for t, i, a, b, d in found]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a test item within its error budget.

    Case and the kind of white space don't count.  Returns ``doc_id``,
    ``item_id``, ``start``, ``end`` (characters, end exclusive) and
    ``distance`` (edits, in bytes).  Items under ``PIECE`` bytes are found where
    they stand unchanged as whole words.  Null texts hold nothing; null and blank
    items are never found.  A repeated row is searched, or found, once for each time it occurs.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, start bigint, end bigint, distance int"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def search(block: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemPieces(block))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = shared.value
            for batch in slices(batches):
                found = _matches(Texts(batch.column("text")), pieces)
                if found:
                    text, item, start, end, distance = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)),
                         pa.array([pieces.ids[i] for i in item], pa.int64()),
                         pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                         pa.array(distance, pa.int32())],
                        names=["doc_id", "item_id", "start", "end", "distance"])

        return rows.mapInArrow(find, schema)

    result, block = None, []
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("bigint"), "text")
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            result = search(block) if result is None else result.unionAll(search(block))
            block = []
    if block or result is None:
        last = search(block)
        result = last if result is None else result.unionAll(last)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item; rows with a null id stay.

    Items under ``PIECE`` bytes don't count here: ordinary text holds them by chance.
    """
    telling = benchmark.where(F.octet_length("text") >= PIECE)
    return without_ids(docs, benchmark_matches(docs, telling))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All places of ``benchmark`` items in the whole ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))

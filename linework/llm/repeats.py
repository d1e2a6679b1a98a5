"""Remove long repeated passages with a family of sparse suffix arrays.

Of the suffixes of a text only those are kept that start at the smallest
``HEAD``-byte hash of some ``LENGTH``-byte string; every such string then
contains a kept suffix, at the same place in every copy.  Batches of documents
enter the index one after another.  A new batch's suffixes are sorted, scanned
against the levels there are, and form a level of their own; levels of equal
size merge.  So with n batches a suffix is rewritten at most log n times.

Suffixes whose heads repeat are then compared with the bytes around them, to
find every string that also starts earlier.  Hashes settle the equal
surroundings; the bytes themselves are fetched only for heads that stand in
different surroundings, once for each of these.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, mix, slices, span_hashes, window_hashes
from linework.llm.lineage import saved
from linework.operators.combine import BROADCAST_MAX_BYTES
from linework.session import scratch_path

LENGTH = 100
HEAD = 24
BATCHES = 4
#: Filters of heads and of places have this many bits at any size of the corpus.
#: A fuller filter lets more suffixes through to the comparison, never fewer.
FILTER_BITS = 28
_SEGMENT_BITS = 19
_NO_ID = -(1 << 63)  # sorts first, as null does


def suffix_places(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Heads of the kept suffixes, and the first and last start of the strings
    that each stands for."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < LENGTH:
        return none.astype(np.uint64), none, none
    heads = window_hashes(texts.running_hash(), HEAD)
    least = (heads & ~np.uint64(0xFFFFFFFF)) | np.arange(len(heads), dtype=np.uint64)
    width, span = LENGTH - HEAD + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    suffix = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(suffix) + 1, np.int32)
    long = np.flatnonzero(np.diff(texts.bounds) >= LENGTH)
    np.add.at(inside, texts.bounds[long], 1)
    np.add.at(inside, texts.bounds[long + 1] - LENGTH + 1, -1)
    suffix[np.cumsum(inside[:-1]) == 0] = -1
    change = np.flatnonzero(np.diff(suffix, prepend=-2, append=-2))
    first, last = change[:-1], change[1:] - 1
    real = suffix[first] >= 0
    first, last = first[real], last[real]
    return heads[suffix[first]], first, last


class SuffixLevels:
    """The index family: sorted tables of heads, each with whether it repeats."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[tuple[int, str]] = []

    def _write(self, rows: DataFrame, size: int) -> None:
        name = f"suffixes_{uuid.uuid4().hex}"
        (rows.select("head", "repeats").write.bucketBy(self.buckets, "head").sortBy("head")
         .saveAsTable(name))
        self.levels.append((size, name))

    def insert(self, docs: DataFrame) -> None:
        """Sort a batch's suffixes and scan them against every level."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, right), (_, left) = self.levels.pop(), self.levels.pop()
            both = self.spark.table(left).join(
                self.spark.table(right).withColumnRenamed("repeats", "again"), "head", "full")
            self._write(both.select("head", (F.coalesce("repeats", F.lit(False))
                                             | F.coalesce("again", F.lit(False)))
                                    .alias("repeats")), 2 * size)
            self._drop(left, right)

        def heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found, _, _ = suffix_places(Texts(batch.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["head"])

        rows = (docs.select("text").mapInArrow(heads, "head bigint").groupBy("head")
                .agg((F.count("*") > 1).alias("repeats")))
        for i, (_, name) in enumerate(self.levels):
            level = self.spark.table(name).select("head", F.lit(True).alias(f"in{i}"))
            rows = rows.join(level, "head", "left").select(
                "head", (F.col("repeats") | F.col(f"in{i}").isNotNull()).alias("repeats"))
        self._write(rows, 1)

    def repeated(self) -> np.ndarray:
        """A filter of all heads that occur twice or more."""
        heads = None
        for _, name in self.levels:
            level = self.spark.table(name).where("repeats").select("head")
            heads = level if heads is None else heads.unionAll(level)
        return hash_filter(heads)

    def drop(self) -> None:
        """Remove the levels, which only this index has written and read."""
        self._drop(*(name for _, name in self.levels))
        self.levels = []

    def _drop(self, *names: str) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """One bit for the leading bits of every hash in the column ``head``."""
    shift = 64 - FILTER_BITS

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = (batch.column("head").to_numpy().view(np.uint64)
                    >> np.uint64(shift)).astype(np.int64)
            for part in np.unique(bits >> _SEGMENT_BITS).tolist():
                own = bits[bits >> _SEGMENT_BITS == part] & ((1 << _SEGMENT_BITS) - 1)
                parts.setdefault(part, np.zeros(1 << _SEGMENT_BITS, bool))[own] = True
        for part, flags in parts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([np.packbits(flags).tobytes()])],
                names=["part", "bits"])

    by_part = hashes.repartition(F.shiftrightunsigned("head", shift + _SEGMENT_BITS))
    flags = np.zeros((1 << (FILTER_BITS - _SEGMENT_BITS), 1 << (_SEGMENT_BITS - 3)), np.uint8)
    for row in by_part.mapInArrow(fill, "part bigint, bits binary").toLocalIterator():
        flags[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return flags.reshape(-1)


def in_filter(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash."""
    bits = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (flags[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1


def _place_hashes(ids: pa.Array, starts: np.ndarray) -> np.ndarray:
    names = ids.fill_null(_NO_ID).to_numpy().view(np.uint64)
    return mix(mix(names) + starts.view(np.uint64))


def merged_ranges(owner: np.ndarray, start: np.ndarray,
                  stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes in as few ranges as possible, by owner and start."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    # Owners lie apart on one line, so that a running maximum stays within each.
    apart = owner * (np.int64(stop.max(initial=0)) + 1)
    reach = np.maximum.accumulate(stop + apart)
    opens = np.ones(len(start), bool)
    opens[1:] = (start[1:] + apart[1:] > reach[:-1]) | (owner[1:] != owner[:-1])
    closes = np.roll(opens, -1)
    return owner[opens], start[opens], (reach - apart)[closes]


def repeated_spans(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id`` and ``spans``: the byte ranges of strings that start earlier.

    A string of ``LENGTH`` bytes counts when it also starts in a document with a
    smaller id, or earlier in its own.  Ranges may overlap; documents without
    any are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    index = SuffixLevels(spark)
    for i in range(batches):
        index.insert(docs.where(F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(batches)) == i))
    repeated = spark.sparkContext.broadcast(index.repeated())
    index.drop()

    def places(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts):
            texts = Texts(batch.column("text"))
            heads, first, last = suffix_places(texts)
            keep = in_filter(repeated.value, heads)
            heads, first, last = heads[keep], first[keep], last[keep]
            owner = np.searchsorted(texts.bounds, first, "right") - 1
            whole = span_hashes(texts.running_hash(), first, last + LENGTH)
            # Equal surroundings in one batch: all but the first are later copies.
            names = batch.column("doc_id").fill_null(_NO_ID).to_numpy()[owner]
            order = np.lexsort((first, names, whole))
            copy = np.zeros(len(first), bool)
            copy[order[1:]] = whole[order[1:]] == whole[order[:-1]]
            first, last = first - texts.bounds[owner], last + LENGTH - texts.bounds[owner]
            of, start, stop = merged_ranges(owner[copy], first[copy], last[copy])
            # Known copies need no partner, so any partition will do for them.
            ids = batch.column("doc_id").take(pa.array(np.concatenate([owner[~copy], of])))
            first, last = np.concatenate([first[~copy], start]), np.concatenate([last[~copy], stop])
            apart = _place_hashes(ids, first)
            apart[:len(first) - len(of)] = heads[~copy]
            yield pa.RecordBatch.from_arrays(
                [pa.array(apart.view(np.int64)),
                 pa.concat_arrays([pa.array(whole[~copy].view(np.int64)),
                                   pa.nulls(len(of), pa.int64())]),
                 ids, pa.array(first), pa.array(last)],
                names=["head", "whole", "doc_id", "start", "stop"])

    alike = Window.partitionBy("head").orderBy("whole", "doc_id", "start")
    path = scratch_path(spark, "repeats")
    (docs.mapInArrow(places, "head bigint, whole bigint, doc_id bigint, start bigint, stop bigint")
     .withColumn("copy", F.col("whole").isNull()
                 | F.coalesce(F.lag("whole").over(alike) == F.col("whole"), F.lit(False)))
     .withColumn("most", F.max("whole").over(Window.partitionBy("head")))
     .withColumn("least", F.min("whole").over(Window.partitionBy("head")))
     .where("copy OR least < most").select("copy", "doc_id", "start", "stop").write.parquet(path))
    found = spark.read.schema("copy boolean, doc_id bigint, start bigint, stop bigint").parquet(path)

    def hashed(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            value = _place_hashes(batch.column("doc_id"), batch.column("start").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64))], names=["head"])

    differing = spark.sparkContext.broadcast(hash_filter(
        found.where("NOT copy").select("doc_id", "start").mapInArrow(hashed, "head bigint")))

    def surroundings(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts):
            texts = Texts(batch.column("text"))
            heads, first, last = suffix_places(texts)
            owner = np.searchsorted(texts.bounds, first, "right") - 1
            ids, start = batch.column("doc_id").take(pa.array(owner)), first - texts.bounds[owner]
            keep = (in_filter(repeated.value, heads)
                    & in_filter(differing.value, _place_hashes(ids, start)))
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(heads[keep].view(np.int64)), ids.filter(pa.array(keep)),
                 pa.array(start[keep]),
                 pa.array([data[a:b] for a, b in zip(first[keep].tolist(),
                                                     (last[keep] + LENGTH).tolist())],
                          pa.binary())],
                names=["head", "doc_id", "start", "bytes"])

    def merged(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            lists = batch.column("spans")
            pairs = lists.flatten()
            owner, start, stop = merged_ranges(
                np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                pairs.field("start").to_numpy(), pairs.field("stop").to_numpy())
            ends = np.searchsorted(owner, np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(ends), pa.StructArray.from_arrays([pa.array(start), pa.array(stop)],
                                                               names=["start", "stop"]))],
                names=["doc_id", "spans"])

    later = (docs.mapInArrow(surroundings,
                             "head bigint, doc_id bigint, start bigint, bytes binary")
             .repartition("head").sortWithinPartitions("head", "doc_id", "start")
             .mapInArrow(_later_copies, "doc_id bigint, start bigint, stop bigint"))
    return (later.unionAll(found.where("copy").drop("copy"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
            .mapInArrow(merged, "doc_id bigint, spans array<struct<start: bigint, stop: bigint>>"))


def _later_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of the strings already seen, from surroundings in order of head,
    document and start.  Equal strings have equal heads."""
    open_head, seen = None, np.zeros(0, np.uint64)
    for batch in slices(batches, column="bytes", rows=1 << 16):
        texts = Texts.of_bytes(batch.column("bytes"))
        heads = batch.column("head").to_numpy()
        counts = np.diff(texts.bounds) - LENGTH + 1
        row = np.repeat(np.arange(texts.n), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = window_hashes(texts.running_hash(), LENGTH)[texts.bounds[row] + offset]
        later = np.ones(len(strings), bool)
        later[np.unique(strings, return_index=True)[1]] = False
        carried = heads[row] == open_head if open_head is not None else np.zeros(len(row), bool)
        later[carried] |= np.isin(strings[carried], seen)
        last = heads[-1]
        own = strings[(heads[row] == last) & ~later]
        seen = np.concatenate([seen, own]) if last == open_head else own
        open_head = last
        place = np.flatnonzero(later)
        if len(place):
            breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(row[place]) != 0))
            first = place[np.concatenate([[0], breaks + 1])]
            final = place[np.concatenate([breaks, [len(place) - 1]])]
            start = batch.column("start").to_numpy()[row[first]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[first])),
                 pa.array(start + offset[first]), pa.array(start + offset[final] + LENGTH)],
                names=["doc_id", "start", "stop"])


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Every document without the bytes of earlier passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept`` (bytes, since a run may end inside a character).  Null texts
    count as empty.  Rows that share an id are one document in two parts: what
    is found in either is removed from both at the same place.
    """
    spans = saved(repeated_spans(docs, batches).withColumnRenamed("doc_id", "of"))
    size = spans.agg(F.sum(F.size("spans") * 40 + 80)).first()[0] or 0  # bytes, at most
    if size <= BROADCAST_MAX_BYTES:
        spans = F.broadcast(spans)

    def cut(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts):
            texts = Texts(batch.column("text"))
            lists = batch.column("spans").fill_null([])
            pairs = lists.flatten()
            owner = np.repeat(np.arange(texts.n), lists.value_lengths().to_numpy())
            size = len(texts.data)
            change = np.zeros(size + 1, np.int64)
            for field, step in (("start", 1), ("stop", -1)):
                at = pairs.field(field).to_numpy() + texts.bounds[owner]
                np.add.at(change, np.minimum(at, texts.bounds[owner + 1]), step)
            gone = np.cumsum(change[:-1]) > 0
            _, _, runs = texts.runs(gone)
            removed = texts.sums(gone)
            left = np.diff(texts.bounds) - removed
            offsets = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
            kept = pa.Array.from_buffers(
                pa.binary(), texts.n, [None, pa.py_buffer(offsets.tobytes()),
                                       pa.py_buffer(texts.data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(removed),
                 pa.array(runs), kept],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("of"))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .join(spans, same, "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                             "kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of ``documents``, as a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))

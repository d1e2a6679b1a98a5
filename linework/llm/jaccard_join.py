"""Exact similarity join of documents as sets of word shingles.

Jaccard distance is a metric, so a distance to a pivot bounds distances
between documents.  Unrelated documents all lie near distance 1 from any
pivot, so pivots can't part a whole corpus.  Regions come first from slices: a
set's shingles are dealt into more classes than two linked sets can have
differences, so linked sets agree on a whole class, a slice.  Sets that share a
slice may still differ by far; counts of their shingles in bins, the more the larger
the set, bound the difference from below and part most of these.  What holds together
after that is a region.  Within a region pivots do the
rest: documents within the link distance join the pivot's group, and the
triangle inequality leaves only a window of documents to compare.  Regions too
large for one task are joined pivot block by pivot block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, mix, shingle_hashes, slices, span_hashes
from linework.llm.components import connected_components
from linework.llm.lineage import saved, without_ids
from linework.operators.combine import fits_broadcast, lookup_join

#: Sizes in one class scheme differ by this factor at most.
SIZE_STEP = 1.5
#: Shingles of a region that one task joins, and of the pivots sent out at once.
REGION_SHINGLES, PIVOT_SHINGLES = 4_000_000, 1_000_000
#: Least bins of a set's counts, and the members of a slice that are compared by
#: them.  A slice with more members is kept whole.
COUNTERS, SLICE_MEMBERS = 256, 60_000
#: Members of a slice that meet in one matrix product.
PIVOT_ROWS, OTHER_ROWS = 512, 2048
_BITS = 53


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in order, and their number per text."""
    starts, ends, counts = texts.words()
    words = span_hashes(texts.running_hash(fold=True), starts, ends)
    found, owner = shingle_hashes(words, counts, width)
    keys = (owner.astype(np.uint64) << np.uint64(_BITS)) | (found >> np.uint64(64 - _BITS))
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    counts = np.bincount((keys >> np.uint64(_BITS)).astype(np.int64), minlength=texts.n)
    return keys & np.uint64((1 << _BITS) - 1), counts


def set_names(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each whole set; sets with the same members share it."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    ends = np.cumsum(counts)
    return mix((total[ends] - total[ends - counts]) ^ counts.astype(np.uint64)).view(np.int64)


def _differences(size: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in only one of two linked sets, the smaller of this size."""
    return size * (100 - percent) // percent


def slice_keys(shingles: np.ndarray, counts: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which linked sets that differ share at least one, and their owners."""
    least = -(-percent // (100 - percent)) if percent < 100 else np.iinfo(np.int64).max
    steps = np.log(np.maximum(counts, 1) / least) / np.log(SIZE_STEP)
    scheme = np.floor(steps + 1e-9).astype(np.int64)
    tops = np.ceil(least * SIZE_STEP ** np.arange(1, 80) - 1e-6).astype(np.int64)
    keys, owners = [], []
    for lower in (0, 1):
        own = scheme - lower
        top = tops[np.clip(own, 0, 78)]
        used = (counts >= least) & (own >= 0)
        if lower:
            used &= counts * percent <= top * 100
        most = _differences(top, percent)
        spare = 1 + most // 32
        classes = np.where(used, most + 1 + spare, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        keep = used[owner]
        owner, part = owner[keep], shingles[keep]
        if not len(part):
            continue
        place = (part * (classes[owner] / float(1 << _BITS))).astype(np.int64)
        change = (np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0)
        first = np.flatnonzero(change)
        owner, place = owner[first], place[first]
        name = mix((own[owner] * (1 << 32) + place).astype(np.uint64))
        keys.append(mix(np.add.reduceat(mix(part), first) ^ name))
        owners.append(owner)
        # Two sets can also agree on empty classes only, if they have more than the spare.
        empty = classes - np.bincount(owner, minlength=len(counts))
        for i in np.flatnonzero(used & (empty > spare)):
            free = np.setdiff1d(np.arange(classes[i]), place[owner == i])
            keys.append(mix(mix((own[i] * (1 << 32) + free).astype(np.uint64))))
            owners.append(np.full(len(free), i))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def bin_counts(shingles: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Each set's shingles counted in bins: a power of two, a quarter of the set or
    more.  With fewer bins, unrelated large sets would all look alike."""
    sizes = np.maximum(COUNTERS, 1 << np.ceil(np.log2(np.maximum(counts, 4) / 4)).astype(np.int64))
    ends = np.cumsum(sizes)
    place = (mix(shingles) & np.repeat(sizes - 1, counts).astype(np.uint64)).astype(np.int64)
    bins = np.bincount(place + np.repeat(ends - sizes, counts), minlength=int(sizes.sum()))
    bins = np.minimum(bins, 255).astype(np.uint8)
    return [bins[end - size:end].tobytes() for end, size in zip(ends, sizes)]


def _same_bins(rows: list[bytes]) -> np.ndarray:
    """Counts of several sets in as many bins as the smallest has."""
    width = min(map(len, rows))
    return np.array([np.frombuffer(row, np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int32)
                     for row in rows])


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the set) and its counts in bins."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, counts = shingle_sets(Texts(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(set_names(shingles, counts)),
                 pa.array(bin_counts(shingles, counts), pa.binary())],
                names=["doc_id", "n_shingles", "node", "bins"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, node bigint, bins binary")


def _slices_of_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``node`` and the slice keys of every document's set.

    The keys can take more room than the texts, so they are worked out where they are
    dealt out instead of being stored with the signatures.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, counts = shingle_sets(Texts(batch.column("text")), width)
            keys, owner = slice_keys(shingles, counts, percent)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(set_names(shingles, counts)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                          pa.array(keys[order].view(np.int64)))],
                names=["doc_id", "node", "keys"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id bigint, node bigint, keys array<bigint>")


def _possible_links(sets: DataFrame, percent: int, cut: DataFrame | None = None) -> DataFrame:
    """Edges that connect all sets which share a slice and may link by their counts.

    ``sets`` has one row for each ``node``.  The slice keys are read from ``cut``, where
    rows may repeat, or else from ``sets``.
    """
    # Most slices belong to one set: all keys are shuffled once, and only shared ones go on.
    same = Window.partitionBy("key")
    shared = saved((cut or sets).select("node", F.explode("keys").alias("key"))
                   .withColumn("before", F.lag("node").over(same.orderBy("node")))
                   .where("before is null or before != node")
                   .select("key", "node", F.count("*").over(same).alias("held"),
                           F.bit_xor(F.xxhash64("node")).over(same).alias("members"))
                   .where("held > 1").drop("held"))
    # Near copies share many slices; each set of members is compared once.
    chosen = shared.groupBy("members").agg(F.min("key").alias("key")).select("key")
    members = (shared.select("key", "node").join(chosen, "key")
               .join(sets.select("node", F.col("n_shingles").alias("n"), "bins"), "node")
               .select("key", "node", "n", "bins")
               .repartition("key").sortWithinPartitions("key", "node"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        hub = None  # (key, node) of a slice with too many members to compare
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            key = table.column("key").to_numpy()
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            open_group = int(first[-1])
            if len(key) - open_group > SLICE_MEMBERS:
                if hub is None or hub[0] != key[-1]:  # else the slice goes on
                    hub = (key[-1], table.column("node")[open_group].as_py())
                open_group = len(key)
            yield _compare_slices(table.slice(0, open_group), hub, percent)
            rest = table.slice(open_group)
        if rest is not None:
            yield _compare_slices(rest, hub, percent)

    return members.mapInArrow(compare, "a bigint, b bigint").distinct()


def _levels(bins: np.ndarray, steps: Iterable[int]) -> np.ndarray:
    """Whether each count reaches each step, side by side, as 0 and 1."""
    return np.concatenate([bins >= step for step in steps], 1).astype(np.float32)


def near_sets(bins: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose sizes and counts allow a link.

    Two counts differ by at least the number of steps that only one of them reaches.
    Matrix products add this up for many pairs at once, and few pairs are left to
    compare by all their counts.
    """
    order = np.argsort(sizes, kind="stable")
    bins, sizes = bins[order], sizes[order]
    reach = np.searchsorted(sizes * percent, sizes * 100, "right")
    middle = max(2, round(float(sizes.mean()) / bins.shape[1]))
    steps = range(middle - 1, middle + 3)
    group, links = np.arange(len(sizes)), []
    for first in range(0, len(sizes) - 1, PIVOT_ROWS):
        last = min(first + PIVOT_ROWS, len(sizes))
        pivots = _levels(bins[first:last], steps)
        held, most = pivots.sum(1), _differences(sizes[first:last], percent)
        for begin in range(first, int(reach[last - 1]), OTHER_ROWS):
            end = min(begin + OTHER_ROWS, int(reach[last - 1]))
            others = pivots if (begin, end) == (first, last) else _levels(bins[begin:end], steps)
            apart = pivots @ others.T
            apart *= -2
            apart += others.sum(1)
            near = apart <= (most - held)[:, None]
            near &= np.arange(begin, end) > np.arange(first, last)[:, None]
            for row in np.flatnonzero(near.any(1)).tolist():
                pivot = first + row
                other = begin + np.flatnonzero(near[row])
                other = other[(group[other] != group[pivot]) & (other < reach[pivot])]
                if len(other):
                    other = other[np.abs(bins[other] - bins[pivot]).sum(1) <= most[row]]
                if len(other):
                    links += [(int(order[pivot]), int(order[n])) for n in other]
                    group[np.isin(group, group[other])] = group[pivot]
    return links


def _compare_slices(table: pa.Table, hub: tuple[int, int] | None,
                    percent: int) -> pa.RecordBatch:
    """Edges within each slice's members; all members of a large slice hang on its hub."""
    key, node, size = (table.column(c).to_numpy() for c in ("key", "node", "n"))
    counted = table.column("bins").to_pylist()
    bounds = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(
        key) else np.zeros(1, np.int64)
    links: list[tuple[int, int]] = []
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        if hub is not None and key[start] == hub[0]:
            links += [(hub[1], int(n)) for n in node[start:stop]]
            continue
        own = node[start:stop]
        links += [(int(own[i]), int(own[j])) for i, j in near_sets(
            _same_bins(counted[start:stop]), size[start:stop], percent)]
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                      names=["a", "b"])


class SetBlock:
    """Sets of shingles side by side, for counting common ones with one set."""

    def __init__(self, rows: list[bytes]):
        self.sizes = np.array([len(r) // 8 for r in rows])
        self.flat = np.frombuffer(b"".join(rows), np.uint64)
        self.ends = np.cumsum(self.sizes)

    def get(self, i: int) -> np.ndarray:
        return self.flat[self.ends[i] - self.sizes[i]:self.ends[i]]

    def common(self, other: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Shingles that each set of ``among`` shares with ``other`` (sorted)."""
        sizes = self.sizes[among]
        first = np.cumsum(sizes) - sizes
        at = np.repeat(self.ends[among] - sizes - first, sizes) + np.arange(int(sizes.sum()))
        values = self.flat[at]
        near = np.minimum(np.searchsorted(other, values), len(other) - 1)
        return np.add.reduceat((other[near] == values).astype(np.int64), first)


def region_links(rows: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a region, found pivot by pivot."""
    block = SetBlock(rows)
    group = np.arange(len(rows))
    reach = 1 - percent / 100 + 1e-9
    distances: list[np.ndarray] = []
    links = []
    for pivot in range(len(rows)):
        near = group != group[pivot]
        near &= (block.sizes * 100 >= block.sizes[pivot] * percent)
        near &= (block.sizes * percent <= block.sizes[pivot] * 100)
        for known in distances:
            near &= np.abs(known - known[pivot]) <= reach
        whole = len(distances) < 4 and near.any()
        among = np.arange(len(rows)) if whole else np.flatnonzero(near)
        if not len(among):
            continue
        common = block.common(block.get(pivot), among)
        union = block.sizes[among] + block.sizes[pivot] - common
        if whole:
            distances.append(1 - common / union)
        for other in among[(100 * common >= percent * union) & near[among]]:
            if group[other] != group[pivot]:
                links.append((pivot, int(other)))
                group[group == group[other]] = group[pivot]
    return links


def _join_small(members: DataFrame, percent: int) -> DataFrame:
    def join(table: pa.Table) -> pa.Table:
        node = table.column("node").to_pylist()
        links = region_links(table.column("shingles").to_pylist(), percent)
        return pa.table({"a": pa.array([node[i] for i, _ in links], pa.int64()),
                         "b": pa.array([node[j] for _, j in links], pa.int64())})

    return members.select("region", "node", "shingles").groupBy("region").applyInArrow(
        join, "a bigint, b bigint")


def _join_large(members: DataFrame, percent: int) -> list[DataFrame]:
    """Join regions of any size: blocks of pivots meet all members.

    After each block the groups found so far are merged.  Documents in a
    region's largest group need not become pivots: every link to them is found
    from the other side.
    """
    spark = members.sparkSession
    members = saved(members)
    links: list[DataFrame] = []
    done = members.select("node").limit(0)
    schema = "a bigint, b bigint"
    while True:
        known = members.select("region", "node", F.col("n").alias("n"))
        if links:
            groups = connected_components(reduce(DataFrame.unionAll, links))
            known = known.join(groups, "node", "left").withColumn(
                "grp", F.coalesce("component", "node"))
        else:
            known = known.withColumn("grp", F.col("node"))
        sizes = known.groupBy("region", "grp").agg(F.count("*").alias("held"))
        largest = sizes.groupBy("region").agg(
            F.max_by("grp", F.struct("held", "grp")).alias("largest"))
        open_nodes = known.join(largest, "region").where(
            (F.col("grp") != F.col("largest"))).join(done, "node", "left_anti")
        running = 0
        pivots = []
        for row in open_nodes.select("node", "n").orderBy(F.xxhash64("node")).limit(
                PIVOT_SHINGLES // 50).toLocalIterator():
            running += row["n"]
            pivots.append(row["node"])
            if running >= PIVOT_SHINGLES:
                break
        if not pivots:
            return links
        chosen = members.where(F.col("node").isin(pivots)).select(
            "region", "node", "shingles").collect()
        shared = spark.sparkContext.broadcast(
            [(r["region"], r["node"], bytes(r["shingles"])) for r in chosen])

        def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, column="shingles"):
                block = SetBlock(batch.column("shingles").to_pylist())
                region, node = (batch.column(c).to_numpy() for c in ("region", "node"))
                found: list[tuple[int, int]] = []
                for home, pivot, packed in shared.value:
                    other = np.frombuffer(packed, np.uint64)
                    among = np.flatnonzero(
                        (region == home) & (node != pivot)
                        & (block.sizes * 100 >= len(other) * percent)
                        & (block.sizes * percent <= len(other) * 100))
                    if len(among):
                        common = block.common(other, among)
                        union = block.sizes[among] + len(other) - common
                        found += [(pivot, int(n)) for n in
                                  node[among[100 * common >= percent * union]]]
                if found:
                    a, b = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()),
                                                      pa.array(b, pa.int64())], names=["a", "b"])

        links.append(saved(members.select("region", "node", "shingles").mapInArrow(meet, schema)))
        shared.destroy()  # the links are stored, so no task needs the pivots again
        done = saved(done.unionAll(members.where(F.col("node").isin(pivots)).select("node")))


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``width``-word shingles, ASCII letters
    lower-cased, have a Jaccard similarity of ``percent`` / 100 or more.
    ``component_id`` is the least ``doc_id`` reachable by links.  A text with
    fewer words is one shingle; null, empty and blank texts have none and link
    with nothing.  Repeated rows are returned as often as they occur.
    """
    signed = saved(_signatures(docs, width)
                   .withColumn("row", F.monotonically_increasing_id()))
    # One document stands for all with the same set.
    sets = saved(signed.groupBy("node").agg(
        F.min("doc_id").alias("of"), F.max("n_shingles").alias("n"), F.count("*").alias("held"),
        F.min("row").alias("first")))
    copied = sets.where("held > 1").select("node", "first", "of")
    distinct = lookup_join(signed, copied, "node").where("first is null or row = first")
    keys = lookup_join(_slices_of_sets(docs, width, percent), copied, "node").where(
        "first is null or doc_id <=> of")
    regions = connected_components(_possible_links(distinct, percent, keys)).withColumnRenamed(
        "component", "region")
    chosen = saved(sets.join(regions, "node"))
    wanted = F.broadcast(chosen) if fits_broadcast(chosen) else chosen

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, counts = shingle_sets(Texts(batch.column("text")), width)
            ends = np.cumsum(counts)
            packed = pa.array([shingles[e - c:e].tobytes() for e, c in zip(ends, counts)],
                              pa.binary())
            # Another text may have the same id.
            same = pa.array(set_names(shingles, counts) == batch.column("node").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("region"), batch.column("node"), batch.column("n"), packed],
                names=["region", "node", "n", "shingles"]).filter(same)

    members = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .join(wanted, F.col("doc_id") == F.col("of")).select("region", "node", "n", "text")
               .mapInArrow(gather, "region bigint, node bigint, n bigint, shingles binary"))
    weights = saved(chosen.groupBy("region").agg(F.sum("n").alias("weight"))
                    .where(F.col("weight") > REGION_SHINGLES).select("region"))
    links = [_join_small(members.join(weights, "region", "left_anti"), percent)]
    if weights.head(1):
        links += _join_large(members.join(weights, "region", "left_semi"), percent)
    groups = connected_components(reduce(DataFrame.unionAll, links))
    # Groups are labelled by their sets, so that copies of one text never meet in one task.
    linked = sets.join(groups, "node", "left")
    least = linked.groupBy("component").agg(F.min("of").alias("least"))
    labels = saved(linked.where("n > 0 and (held > 1 or component is not null)")
                   .join(least.where("component is not null"), "component", "left")
                   .select("node", F.coalesce("least", "of").alias("component_id")))
    return lookup_join(signed.select("doc_id", "n_shingles", "node"), labels, "node").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """The documents with the least id of their group, and all that link with none.

    Rows that share an id are one document: they stay or go together.
    """
    groups = similar_documents(docs, width, percent)
    return without_ids(docs, groups.where("doc_id != component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents in the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Phrases whose words keep company: collocations of each language.

Counting every phrase of a corpus would move far more rows than there is text,
yet most phrases occur once or twice.  So the phrases are first summarised:
their hashes are dealt over hash partitions, and each partition keeps a
Misra-Gries summary.  Its capacity exceeds the partition's occurrences divided
by the least count asked for, so every frequent phrase survives, whatever the
order in which blocks arrive.  A second pass over the texts counts the survivors
exactly, and the exact counts decide.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, mix, slices, span_hashes
from linework.llm.lineage import saved
from linework.operators.topk import top_k_per_group

#: Words of the longest phrase, its least count and the phrases kept a language.
WORDS, LEAST, TOP = 4, 30, 2000
#: A phrase is dropped if a longer one accounts for this percentage of it.
COVERED = 80
#: Counters of a summary for each one that the guarantee needs; more of them make
#: counts sharper, so fewer rare phrases get through to the second pass.
SLACK = 2
#: Phrases summed up before they leave a task, and bytes of text a partition.
BLOCK, PARTITION_BYTES, LEAST_PARTITIONS = 1 << 20, 1 << 23, 128
#: Bytes of text that a task works on at a time.
SLICE = 1 << 20
#: The filter of survivors has so many bits at most; a fuller one lets more rare
#: phrases through to the exact count, never fewer frequent ones.
FILTER_BITS = 28
NO_LANG = "und"
_BREAK, _SPACE = 10, 32

_KIND = np.zeros(256, np.uint8)
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 1
_KIND[list(b" \t")] = 2


class Phrases:
    """Phrases of a batch of texts: lower-cased, one space between words.

    ``of(n)`` gives the hash, first byte, end and text of each phrase of ``n``
    words; equal phrases of one language have equal hashes.
    """

    def __init__(self, batch: pa.RecordBatch):
        texts = Texts(batch.column("text")).lower()
        kind = _KIND[texts.data]
        plain = np.where(kind == 1, _BREAK, np.where(kind == 2, _SPACE, texts.data))
        first = np.zeros(len(plain) + 1, bool)
        first[texts.bounds] = True
        keep = np.ones(len(plain), bool)
        keep[1:] = ~((plain[1:] == _SPACE) & (plain[:-1] == _SPACE)) | first[1:-1]
        texts.bounds = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
        texts.data = plain[keep].astype(np.uint8)
        self.data = texts.data
        self.starts, self.ends, self.counts = texts.runs(texts.data > _SPACE)
        self.owner = np.repeat(np.arange(texts.n), self.counts)
        # The next word belongs to the same piece if just one space parts them.
        self.joined = np.zeros(len(self.starts), bool)
        if len(self.starts) > 1:
            self.joined[:-1] = ((self.starts[1:] == self.ends[:-1] + 1)
                                & (self.data[self.ends[:-1]] == _SPACE)
                                & (self.owner[1:] == self.owner[:-1]))
        self.running = texts.running_hash()
        codes = {lang: zlib.crc32(lang.encode()) for lang in set(batch.column("lang").to_pylist())}
        self.lang = np.array([codes[x] for x in batch.column("lang").to_pylist()], np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        whole = np.ones(max(0, len(self.starts) - n + 1), bool)
        for step in range(n - 1):
            whole &= self.joined[step:step + len(whole)]
        at = np.flatnonzero(whole)
        start, end, owner = self.starts[at], self.ends[at + n - 1], self.owner[at]
        hashes = mix(span_hashes(self.running, start, end) + self.lang[owner])
        return hashes, start, end, owner

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The phrases between these bytes as an Arrow column."""
        sizes = ends - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[places])
        ).cast(pa.string())


def add_counts(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the sum of their counts."""
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    return hashes[first], (np.add.reduceat(counts, first) if len(first) else counts)


class Summary:
    """Misra-Gries counters for items given as hashes.

    Holds at most ``capacity`` of them.  ``cut`` is how much any count may fall
    short of the truth: at most occurrences / (capacity + 1).
    """

    def __init__(self, capacity: int):
        self.capacity, self.cut = capacity, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        hashes, counts = add_counts(np.concatenate([self.hashes, hashes]),
                                    np.concatenate([self.counts, counts]))
        if len(hashes) > self.capacity:
            last = len(hashes) - self.capacity - 1
            less = int(np.partition(counts, last)[last])
            self.cut += less
            left = counts > less
            hashes, counts = hashes[left], counts[left] - less
        self.hashes, self.counts = hashes, counts

    def frequent(self, least: int) -> np.ndarray:
        """Every item that may have occurred ``least`` times."""
        return self.hashes[self.counts + self.cut >= least]


def _pack(values: np.ndarray) -> bytes:
    """Bytes of the values, highest bytes first; the many zeros compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _blocks(texts: DataFrame, partitions: int) -> DataFrame:
    """Phrase hashes with counts, a row for each block and hash partition.

    A row without hashes comes before those of its partition and says how many
    occurrences they hold.
    """
    shift = np.uint64(64 - partitions.bit_length() + 1)

    def emit(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.diff(np.append(first, len(hashes)))
        hashes = hashes[first]
        part = (hashes >> shift).astype(np.int64)
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        rows = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            mass = int(counts[start:end].sum())
            steps = np.diff(hashes[start:end], prepend=np.uint64(0))
            rows += [(part[start], mass, None, None),
                     (part[start], None, _pack(steps), _pack(counts[start:end]))]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.binary())],
            names=["part", "mass", "steps", "counts"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, limit=SLICE):
            phrases = Phrases(batch)
            for n in range(1, WORDS + 1):
                held.append(phrases.of(n)[0])
                size += len(held[-1])
            if size >= BLOCK:
                yield emit(held)
                held, size = [], 0
        if size:
            yield emit(held)

    return texts.mapInArrow(read, "part bigint, mass bigint, steps binary, counts binary")


def _survivors(blocks: DataFrame, partitions: int, bits: int, least: int) -> DataFrame:
    """Each hash partition's piece of the filter of frequent phrases."""
    inside = bits - partitions.bit_length() + 1

    def piece(part: int, summary: Summary) -> pa.RecordBatch:
        flags = np.zeros(1 << inside, np.uint8)
        places = summary.frequent(least) >> np.uint64(64 - bits)
        flags[(places & np.uint64((1 << inside) - 1)).astype(np.int64)] = 1
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([np.packbits(flags).tobytes()], pa.binary())],
            names=["part", "flags"])

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary, held, size = None, 0, None, [], 0

        def flush() -> None:
            if held:
                summary.merge(*(np.concatenate(x) for x in zip(*held)))
                held.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                now, more, steps, counts = (c[row].as_py() for c in batch.columns)
                if now != part:
                    if summary is not None:
                        flush()
                        yield piece(part, summary)
                    part, mass, summary, size = now, 0, None, 0
                if steps is None:
                    mass += more
                    continue
                if summary is None:
                    summary = Summary(SLACK * mass // least + 1)
                held.append((np.cumsum(_unpack(steps), dtype=np.uint64),
                             _unpack(counts).astype(np.int64)))
                size += len(held[-1][0])
                if size > max(summary.capacity, BLOCK):
                    flush()
                    size = 0
        if summary is not None:
            flush()
            yield piece(part, summary)

    dealt = blocks.repartitionById(partitions, F.col("part").cast("int")).sortWithinPartitions(
        "part", F.col("mass").isNull())
    return dealt.mapInArrow(summarise, "part bigint, flags binary")


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times or more in
    its language: ``lang``, ``phrase``, ``words`` and ``n``.  The row of each
    language with 0 words counts all its words.

    Needs ``text`` and ``lang``.  A null text has no words; a null language is
    ``und``.  Repeated rows count each time.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANG)).alias("lang")).where(
        F.length("text") > 0)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 << (max(LEAST_PARTITIONS, size // PARTITION_BYTES) - 1).bit_length()
    # About two phrases for three bytes; eight bits for each that can be frequent.
    bits = min(FILTER_BITS, max(partitions.bit_length() + 3, (8 * size // least).bit_length()))
    pieces = _survivors(_blocks(texts, partitions), partitions, bits, least).collect()
    flags = np.zeros((partitions, (1 << bits) // partitions // 8), np.uint8)
    for part, piece in pieces:
        flags[part] = np.frombuffer(piece, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(flags.ravel())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = sent.value
        for batch in slices(batches, limit=SLICE):
            phrases, langs = Phrases(batch), batch.column("lang")
            totals = pa.table({"lang": langs, "n": pa.array(phrases.counts)}).group_by(
                "lang").aggregate([("n", "sum")]).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [totals["lang"].combine_chunks(), pa.array([""] * len(totals)),
                 pa.array(np.zeros(len(totals), np.int32)), totals["n_sum"].combine_chunks()],
                names=["lang", "phrase", "words", "n"])
            for words in range(1, WORDS + 1):
                hashes, starts, ends, owner = phrases.of(words)
                place = hashes >> np.uint64(64 - bits)
                bit = kept[(place >> np.uint64(3)).astype(np.int64)] >> (
                    np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))
                found = np.flatnonzero(bit & 1)
                _, first, n = np.unique(hashes[found], return_index=True, return_counts=True)
                first = found[first]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(owner[first])), phrases.cut(starts[first], ends[first]),
                     pa.array(np.full(len(first), words, np.int32)), pa.array(n)],
                    names=["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n bigint")
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def _wide(column: str) -> Column:
    """A count that can be multiplied without overflow."""
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP,
                 covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times, keep least company: where floor(2000000 * a / (l + r)), its
    score, is lowest (then at the earliest place).  Phrases that lie mostly
    inside one longer phrase are dropped.  Ties go by count, then by phrase.
    Nulls and repeated rows: see :func:`phrase_counts`; a table without frequent
    phrases gives no row.
    """
    counts = saved(phrase_counts(docs, least))
    found = counts.where("words > 0").select("lang", F.col("phrase").alias("part"),
                                             F.col("n").alias("part_n"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"),
                                               F.split("phrase", " ").alias("w"))
    sides = phrases.select("lang", "phrase", "a", F.expr("""
        inline(flatten(transform(sequence(1, words - 1), k -> array(
            struct(k AS cut, true AS head, array_join(slice(w, 1, k), ' ') AS part),
            struct(k AS cut, false AS head,
                   array_join(slice(w, k + 1, words - k), ' ') AS part)))))"""))
    inner = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), F.expr("""
        explode(array_distinct(flatten(transform(sequence(2, words - 1), k ->
            transform(sequence(1, words - k + 1), i -> array_join(slice(w, i, k), ' ')))))
        ) AS phrase"""))
    rows = sides.join(found, ["lang", "part"]).select(
        "lang", "phrase", "a", "cut", "head", "part_n").unionByName(inner, True)
    cuts = range(1, WORDS)
    best = F.array_min(F.filter(F.array(*[F.struct(
        F.expr(f"(2000000 * CAST(a AS decimal(20,0))) div CAST(l{k} + r{k} AS decimal(20,0))")
        .alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"),
        F.col(f"r{k}").alias("r")) for k in cuts]), lambda cut: cut["score"].isNotNull()))
    judged = (rows.groupBy("lang", "phrase")
              .agg(F.max("a").alias("a"), F.max("longer").alias("longer"), *[
                  F.max(F.when((F.col("cut") == k) & (F.col("head") == head), F.col("part_n")))
                  .alias(f"{side}{k}") for k in cuts for side, head in (("l", True), ("r", False))])
              .where(F.col("longer").isNull() | (100 * _wide("longer") < covered * _wide("a")))
              .select("lang", "phrase", "a", best.alias("best")))
    ranked = top_k_per_group(judged.select("lang", "phrase", "a", "best.*"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


# The same collocations as a DuckDB statement over ``documents``.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents WHERE text IS NOT NULL),
worded AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
totals AS (SELECT lang, CAST(sum(len(w)) AS BIGINT) AS n FROM worded GROUP BY lang),
places AS (SELECT lang, w, size.size AS size, unnest(range(1, len(w) - size.size + 2)) AS i
           FROM worded, (SELECT unnest([1, 2, 3, 4]) AS size) AS size WHERE len(w) >= size.size),
counts AS (SELECT lang, w[i:i + size - 1] AS p, count(*) AS a FROM places
           GROUP BY ALL HAVING count(*) >= 30),
cuts AS (SELECT lang, p, a, unnest(range(1, len(p))) AS k FROM counts WHERE len(p) > 1),
scored AS (
  SELECT c.lang, c.p, c.a, c.k, l.a AS l, r.a AS r,
         CAST((2000000 * c.a::HUGEINT) // (l.a + r.a) AS BIGINT) AS score
  FROM cuts c JOIN counts l ON l.lang = c.lang AND l.p = c.p[1:c.k]
              JOIN counts r ON r.lang = c.lang AND r.p = c.p[c.k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, c.k) = 1),
inner_parts AS (SELECT lang, p, a, size.size AS size, unnest(range(1, len(p) - size.size + 2)) AS i
                FROM counts, (SELECT unnest([2, 3]) AS size) AS size WHERE len(p) > size.size),
longer AS (SELECT lang, p[i:i + size - 1] AS p, max(a) AS longest FROM inner_parts GROUP BY ALL),
kept AS (SELECT s.*, array_to_string(s.p, ' ') AS phrase
         FROM scored s LEFT JOIN longer o ON o.lang = s.lang AND o.p = s.p
         WHERE o.longest IS NULL OR 100 * o.longest::HUGEINT < 80 * s.a::HUGEINT)
SELECT k.lang, row_number() OVER (PARTITION BY k.lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept k JOIN totals t ON t.lang = k.lang
QUALIFY rank <= 2000
"""

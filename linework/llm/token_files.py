"""Token files: the ids of a corpus, entropy coded, in document order.

A token file is a Parquet folder whose rows are shards.  A shard holds whole
documents in order: their ids, their lengths, one frequency table and blocks
of about a million ids, each with its coder states (its checkpoint) and a
checksum.  Shards, and blocks within them, decode independently.  Spark's
file commit keeps the folder whole when executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm import ans
from linework.llm.bytetext import Texts, slices
from linework.llm.wordcoder import read_tokenizer, word_coder
from linework.session import scratch_path

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 4 << 20

SHARDS = ("part int, shard int, tokens_before long, n_tokens long, doc_ids array<bigint>, "
          "doc_tokens array<bigint>, frequencies binary, "
          "blocks array<struct<n: int, checksum: bigint, states: binary, stream: binary>>")
_BLOCK = pa.struct([("n", pa.int32()), ("checksum", pa.int64()),
                    ("states", pa.binary()), ("stream", pa.binary())])
_SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("tokens_before", pa.int64()),
                    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_tokens", pa.list_(pa.int64())), ("frequencies", pa.binary()),
                    ("blocks", pa.list_(_BLOCK))])


def _shard(part: int, shard: int, before: int, docs: list, sizes: np.ndarray,
           ids: np.ndarray) -> pa.RecordBatch:
    table = ans.Table.fit(ids)
    blocks = []
    for start in range(0, len(ids), BLOCK_TOKENS):
        block = ids[start:start + BLOCK_TOKENS]
        states, stream = ans.encode(block, table)
        blocks.append({"n": len(block), "checksum": ans.checksum(block),
                       "states": states, "stream": stream})
    return pa.RecordBatch.from_pylist([{
        "part": part, "shard": shard, "tokens_before": before, "n_tokens": len(ids),
        "doc_ids": docs, "doc_tokens": sizes.tolist(), "frequencies": table.to_bytes(),
        "blocks": blocks}], schema=_SHARD)


def _with_ends(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> np.ndarray:
    """The ids with ``end_id`` after each text."""
    out = np.empty(len(ids) + len(sizes), np.uint32)
    ends = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[ends], out[inner] = end_id, ids
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = 2, order: list[Column] | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts and write them as token files to a new folder.

    Documents are written in the order of ``order`` (default: ascending
    ``id_col``, null first; repeated ids stay separate documents).  Each text's
    ids are followed by ``end_id``; a null or empty text has that id alone.  An
    empty table gives an empty folder.  ``tokenizer`` is the path of a
    tokenizer that never joins text across white space.
    """
    coder_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(coder_json.value)
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        names: list = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        waiting = 0
        for batch in slices(batches, limit=1 << 21):
            ids, counts = coder.encode(Texts(batch.column("text")))
            ids = _with_ends(ids, counts, end_id)
            names += batch.column("id").to_pylist()
            sizes.append(counts + 1)
            parts.append(ids)
            waiting += len(ids)
            if waiting >= SHARD_TOKENS:
                yield _shard(part, shard, before, names, np.concatenate(sizes),
                             np.concatenate(parts))
                shard, before = shard + 1, before + waiting
                names, sizes, parts, waiting = [], [], [], 0
        if names:
            yield _shard(part, shard, before, names, np.concatenate(sizes), np.concatenate(parts))

    keys = order or [F.col(id_col)]
    named = [f"key{i}" for i in range(len(keys))]
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       *[k.alias(n) for k, n in zip(keys, named)])
    (rows.repartitionByRange(*named).sortWithinPartitions(*named, "id")
     .select("id", "text").mapInArrow(encode, SHARDS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian unsigned 32-bit).

    A block whose ids don't match its checksum fails the read.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    offsets = parts.select("part", (F.sum("tokens").over(Window.orderBy("part"))
                                    - F.col("tokens")).alias("part_start"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                table = ans.Table.from_bytes(row["frequencies"])
                slots = ans.slot_symbols(table)
                found = []
                for block in row["blocks"]:
                    ids = ans.decode(block["states"], block["stream"], block["n"], table, slots)
                    if ans.checksum(ids) != block["checksum"]:
                        raise ValueError(f"damaged block in shard {row['part']}/{row['shard']}")
                    found.append(ids)
                ids = np.concatenate(found).astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(sizes), row["part"], np.int32)),
                    pa.array(row["tokens_before"] + ends - sizes),
                    pa.Array.from_buffers(pa.binary(), len(sizes),
                                          [None, offsets, pa.py_buffer(ids.tobytes())]),
                ], names=["doc_id", "part", "before", "ids"])

    decoded = shards.mapInArrow(decode, "doc_id bigint, part int, before bigint, ids binary")
    # One row for each part: few enough to send to every task, so no ids are shuffled.
    return (decoded.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "ids"))


def token_file_digest(docs: DataFrame, order: list[Column] | None = None,
                      tokenizer: str | None = None) -> DataFrame:
    """Write documents as token files in the shared folder, read them back and
    return, per document, its place, length and checksum."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer, order=order)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the whole ``documents`` table through token files."""
    return token_file_digest(spark.read.parquet(f"{data_dir}/documents.parquet"))

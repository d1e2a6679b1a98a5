"""Hard negatives for contrastive training, by a vertical scan of vectors.

For each anchor the most similar rows of its own label are its positives.  A hard
negative has another label and scores nearly as high as a positive, never higher.

Vectors are kept as columns.  An anchor reads them in descending order of its own
magnitudes, so the columns that matter most come first.  After every few columns the
least and greatest that the unread ones can still add bound each row's score; rows
that can't enter a list any more leave the candidates.  What is left has exact scores.

Rows and anchors meet in blocks of bounded size, every anchor with every row once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.lineage import saved
from linework.operators.topk import top_k_per_group

#: Rows, and anchors, that one task holds at most (on average).
BLOCK_ROWS = 1 << 17
#: Columns read between two looks at the bounds.
STEP = 8


class Columns:
    """The vectors of a block as integer columns, with their extremes."""

    def __init__(self, table: pa.Table, scale: int, width: int):
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        vectors = table["embedding"].combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        self.values = np.zeros((width, len(sizes)), np.int64)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.values[place, np.repeat(np.arange(len(sizes)), sizes)] = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * scale)


class Scan:
    """Bounds on the scores of a block's rows for one anchor, column by column."""

    def __init__(self, rows: Columns, extremes: np.ndarray, anchor: np.ndarray,
                 candidates: np.ndarray):
        self.values, self.anchor, self.left = rows.values, anchor, candidates
        self.order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(extremes * anchor, axis=0)[:, self.order]
        self.rest = np.concatenate(
            [np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
        self.score = np.zeros(len(candidates), np.int64)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest score of each row left, until both are exact."""
        for start in range(0, len(self.order), STEP):
            some = self.order[start:start + STEP]
            for column in some:
                self.score += self.values[column, self.left] * self.anchor[column]
            low, high = self.rest[:, start + len(some)]
            yield self.score + low, self.score + high

    def keep(self, wanted: np.ndarray) -> None:
        if not wanted.all():
            self.left, self.score = self.left[wanted], self.score[wanted]


def _kth(values: np.ndarray, k: int) -> int:
    return np.partition(values, len(values) - k)[len(values) - k]


def _first(scan: Scan, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of some rows left: highest score, then smallest id."""
    if len(among) > k:
        among = among[scan.score[among] >= _kth(scan.score[among], k)]
    return among[np.lexsort((ids[scan.left[among]], -scan.score[among]))[:k]]


def nearest(scan: Scan, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows."""
    for low, high in scan:
        if len(low) > k:
            scan.keep(high >= _kth(low, k))
    best = _first(scan, ids, np.arange(len(scan.left)), k)
    return ids[scan.left[best]], scan.score[best]


def below(scan: Scan, ids: np.ndarray, tops: list[int], percent: int, k: int
          ) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each top score, the ``k`` best rows from ``percent`` of it up to it."""
    for low, high in scan:
        wanted = np.zeros(len(low), bool)
        for top in tops:
            inside = (100 * high >= percent * top) & (low <= top)
            sure = low[(100 * low >= percent * top) & (high <= top)]
            if len(sure) >= k:
                inside &= high >= _kth(sure, k)
            wanted |= inside
        scan.keep(wanted)
    found = []
    for top in tops:
        inside = (100 * scan.score >= percent * top) & (scan.score <= top)
        best = _first(scan, ids, np.flatnonzero(inside), k)
        found.append((ids[scan.left[best]], scan.score[best]))
    return found


def _in_blocks(rows: DataFrame, anchors: DataFrame, scale: int, columns: str,
               visit: Callable[[Columns, Callable[..., Scan], Columns, pa.Table], dict]
               ) -> DataFrame:
    """Let ``visit`` see each block of anchors with each block of rows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(cores, -(-rows.count() // BLOCK_ROWS))
    anchor_blocks = -(-max(1, anchors.count()) // BLOCK_ROWS)

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def meet(asking: pa.Table, asked: pa.Table) -> pa.Table:
        if not asking.num_rows or not asked.num_rows:
            return pa.schema(out).empty_table()
        width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (asking, asked))
        questions, block = Columns(asking, scale, width), Columns(asked, scale, width)
        extremes = np.stack([block.values.min(axis=1), block.values.max(axis=1)])

        def scan(number: int, candidates: np.ndarray) -> Scan:
            return Scan(block, extremes, questions.values[:, number], candidates)

        return pa.table(visit(block, scan, questions, asking), schema=pa.schema(out))

    out = [pa.field(name, pa.int64()) for name in columns.split()]
    asking = anchors.select("*", all_of(row_blocks).alias("row_block"),
                            one_of(anchor_blocks).alias("anchor_block"))
    asked = rows.select("*", one_of(row_blocks).alias("row_block"),
                        all_of(anchor_blocks).alias("anchor_block"))
    keys = ["row_block", "anchor_block"]
    return asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        meet, ", ".join(f"{f.name} bigint" for f in out))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts])


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vectors`` has ``vec_id`` (one row each), ``label`` and ``embedding``; the
    rows where ``anchors`` holds ask.  Components become floor(scale * x), so a
    score, the inner product, is an exact integer.  An anchor's positives are
    the ``positives`` best other rows of its label.  A negative has another label
    and a score from ``percent`` of the positive's up to the positive's own.  Of
    equal scores the smaller ``vec_id`` comes first.

    Rows with a null label, a null vector or a component that is null, infinite
    or no number take no part.  Shorter vectors count as filled up with zeros.
    Pairs without a negative, and an empty table, give no row.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    rows = saved(vectors.where(F.col("label").isNotNull() & whole).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint")
        .alias("label"), "embedding", F.coalesce(anchors, F.lit(False)).alias("asks")))
    asking, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    def find_positives(block, scan, questions, _) -> dict:
        owners, ids, scores = [], [], []
        for number, (anchor, label) in enumerate(zip(questions.ids, questions.labels)):
            same = np.flatnonzero((block.labels == label) & (block.ids != anchor))
            found, score = nearest(scan(number, same), block.ids, positives)
            owners.append(np.full(len(found), anchor))
            ids.append(found)
            scores.append(score)
        return {"anchor_id": _joined(owners), "positive_id": _joined(ids),
                "positive_score": _joined(scores)}

    best = top_k_per_group(
        _in_blocks(rows, asking, scale, "anchor_id positive_id positive_score", find_positives),
        ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"),
        F.collect_list("positive_score").alias("positive_scores"))

    def find_negatives(block, scan, questions, asked) -> dict:
        out = {name: [] for name in columns.split()}
        for number, (anchor, label) in enumerate(zip(questions.ids, questions.labels)):
            tops = asked["positive_scores"][number].as_py()
            other = np.flatnonzero(block.labels != label)
            lists = below(scan(number, other), block.ids, tops, percent, negatives)
            for positive, top, (found, score) in zip(
                    asked["positive_ids"][number].as_py(), tops, lists):
                for name, values in zip(out, (np.full(len(found), anchor),
                                              np.full(len(found), positive), found,
                                              np.full(len(found), top), score)):
                    out[name].append(values)
        return {name: _joined(parts) for name, parts in out.items()}

    columns = "anchor_id positive_id negative_id positive_score negative_score"
    found = _in_blocks(rows, saved(asking.join(known, "vec_id")), scale, columns, find_negatives)
    return top_k_per_group(
        found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")],
        negatives).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                          "negative_id", "positive_score", "negative_score")

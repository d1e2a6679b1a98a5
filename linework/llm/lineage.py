"""Cut lineage through the shared checkpoint folder; drop documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.combine import fits_broadcast
from linework.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that neither a
    second use nor a lost executor computes it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` isn't in ``ids``; rows without an id stay.

    The ids are sent to every task if their measured size allows it, so that
    texts aren't shuffled; otherwise the join shuffles.
    """
    ids = saved(ids.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", "left_anti"
                     ).select(*docs.columns)

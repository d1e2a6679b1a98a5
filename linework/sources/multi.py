"""Several inputs, each with its own layout, read as one keyed dataset."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_sources(sources: list[tuple[str, DataFrame, Callable[[DataFrame], DataFrame]]],
                 tag_col: str = "origin") -> DataFrame:
    """UNION ALL of several inputs, each turned into the common columns by its
    own mapper and tagged with its name.

    ``sources`` holds ``(tag, input, mapper)``; every mapper must return the
    same column names (in any order).
    """
    if not sources:
        raise ValueError("at least one source is needed")
    tagged = [mapper(frame).withColumn(tag_col, F.lit(tag)) for tag, frame, mapper in sources]
    return reduce(lambda a, b: a.unionByName(b), tagged)

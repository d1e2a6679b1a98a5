"""Builders and readers of small landed tables, shared by the tests."""

import datetime as dt
import os
from pathlib import Path

import duckdb

from linework.sources.landed import LANDED_SCHEMA

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
LANDED_TABLES = ("staff_lines", "dept_lines", "text_lines", "pair_lines")

_counter = [0]


def fresh_dir(scratch: str, name: str) -> str:
    _counter[0] += 1
    return f"{scratch}/{name}-{_counter[0]}"


T0 = dt.datetime(2026, 3, 1, 9, 0)


def landed_rows(source_file, lines, file_time=T0, landed_at=None, offsets=None):
    """Rows of a landed line table for one file, offsets as UTF-8 with CRLF."""
    landed_at = landed_at or file_time + dt.timedelta(hours=1)
    rows, offset = [], 0
    for index, line in enumerate(lines):
        at = offsets[index] if offsets else offset
        rows.append((source_file, at, line, file_time, landed_at))
        offset += len(line.encode("utf-8")) + 2
    return rows


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write landed tables given as row lists into ``folder``; missing
    landed tables are written empty."""
    for name in LANDED_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def duck_for(data_dir: str):
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def norm_rows(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)

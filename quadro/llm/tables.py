"""Written intermediate tables and joins on keys that a few values may dominate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.session import shared_dir

#: A key value is hot when it holds more than this share of the rows; there can be no more than
#: ``HOT_SHARE`` such values, whatever the size of the table.
HOT_SHARE = 4096


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_key(rows: DataFrame, groups: DataFrame, key: str, count: str, total: int, how: str = "inner") -> DataFrame:
    """Inner or left join of ``rows`` to ``groups`` (one row for each ``key``, ``count`` rows have it).

    Groups with more than ``total / HOT_SHARE`` rows are broadcast, at most ``HOT_SHARE`` of
    them, so that their rows stay where they are; the others meet in a shuffle join, in which no
    key is large.  ``key`` is never null.
    """
    limit = total // HOT_SHARE + 1
    hot = F.broadcast(groups.where(F.col(count) > limit))
    rest = rows.join(F.broadcast(groups.where(F.col(count) > limit).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.where(F.col(count) <= limit), key, how))


def small_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at once, so that a task's results take little memory.

    Workers outlive their tasks, so memory that Arrow keeps for later is given back in the end."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)
    pa.default_memory_pool().release_unused()


def column_name(df: DataFrame, wanted: str, taken: Sequence[str] = ()) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    names = {c.lower() for c in [*df.columns, *taken]}
    while wanted.lower() in names:
        wanted += "_"
    return wanted

"""Shared pieces: white space, pinned intermediate tables, joins that survive hot groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

# White space is space and the five ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(col, _UPPER, _UPPER.lower())


def pin(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not
    a recomputation, and values that depend on scheduling are fixed once.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join by shuffle and merge, however small its files are.

    Spark broadcasts a table whose files are small.  Columns of repeated values
    take little room in a file and hundreds of megabytes in the driver, which
    builds the broadcast.  So tables that grow with the corpus join like this.
    """
    return df.hint("merge")


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to one row per group, also when one group holds most rows.

    Groups with more than a thousandth of the ``total`` rows number at most a
    thousand, so they are broadcast; the rest join by a shuffle in which no
    key is heavy.
    """
    limit = total // 1000 + 1
    hot = F.broadcast(groups.where(F.col(size) > limit))
    cold = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(
        cold.join(shuffled(groups.where(F.col(size) <= limit)), key))


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
                max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        start = held = 0
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)

"""Exact deduplication: a two-pass Bloom filter keeps unique texts out of the shuffle.

Pass one hashes every text to a few bit positions and keeps the positions that
more than one text hits.  Pass two tests each text against that filter.  A
text with any position of its own cannot have a copy and passes straight
through; only the others are grouped by digest, which also removes the
filter's false positives, so the result is exact at any filter size.

Texts are equal when they are identical after replacing each run of white
space by one space.  A null text counts as empty.  Of equal texts the row with
the smallest id stays (null ids come last; of rows equal in id and text, one
stays).  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .common import attach_groups, pin

# Bits per row at which about one unique row in 200 is taken for a repeated one.
BITS_PER_ROW = 16
# Largest filter (32 MB).  Beyond 16 million rows it fills up: more unique rows
# then take part in the shuffle, and results stay the same.
MAX_FILTER_BITS = 1 << 28
PROBES = 3

_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with each white-space run replaced by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE_RUN, " "), 256)


def repeated_filter(hashes: DataFrame, rows: int,
                    max_bits: int = MAX_FILTER_BITS) -> Callable[[Column], Column]:
    """A test for hashes (column ``h``) that may occur more than once.

    It is true for every repeated hash and false for nearly all others.
    """
    bits = 1 << 16
    while bits < min(BITS_PER_ROW * rows, max_bits):
        bits *= 2
    positions = F.array(*[F.expr(f"((h & 4294967295) + {i} * ((h >>> 32) | 1)) & {bits - 1}")
                          for i in range(PROBES)])
    words = (hashes.select(F.explode(F.array_distinct(positions)).alias("bit"))
             .groupBy("bit").count().where("count > 1")
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask"))
             .toPandas())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    shared = hashes.sparkSession.sparkContext.broadcast(table)

    @pandas_udf("boolean")
    def may_repeat(h: pd.Series) -> pd.Series:
        value = h.to_numpy(np.int64).view(np.uint64)
        low, step = value & np.uint64(0xFFFFFFFF), (value >> np.uint64(32)) | np.uint64(1)
        found = np.ones(len(value), bool)
        for i in range(PROBES):
            bit = (low + np.uint64(i) * step) & np.uint64(bits - 1)
            word = shared.value[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64)
            found &= (word >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return pd.Series(found)

    return may_repeat


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per document: id, digest, id of the row that stays, group size and whether it stays."""
    digests = pin(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("h", F.xxhash64("digest")), "digests")
    total = digests.count()
    may_repeat = repeated_filter(digests, total, max_bits)
    tested = digests.withColumn("again", may_repeat("h")).drop("h")
    single = tested.where("not again").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    suspects = tested.where("again").drop("again")
    groups = suspects.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    grouped = attach_groups(suspects, groups, "digest", "group_size", total).select(
        "id", "digest", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"))
    return single.unionByName(grouped).withColumnRenamed("id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The documents without repeats, all columns kept.

    Rows that may repeat are reduced to one per digest inside each task before
    they are shuffled, so a text with any number of copies costs one row a task.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_digest(F.col(text_col))).alias("h"),
                       text_digest(F.col(text_col)).alias("digest"))
    hashes = pin(rows.select("h"), "text-hashes")
    may_repeat = repeated_filter(hashes, hashes.count(), max_bits)
    tested = rows.withColumn("again", may_repeat("h"))
    order = F.struct(F.col(f"doc.{id_col}").isNull().alias("no_id"), F.col(f"doc.{id_col}").alias("id"))
    firsts = tested.where("again").groupBy("digest").agg(F.min_by("doc", order).alias("doc"))
    return tested.where("not again").select("doc.*").unionByName(firsts.select("doc.*"))

"""SimHash near-deduplication through a segment-popcount embedding.

A text's fingerprint has 64 bits; two texts are linked when at most
``max_distance`` bits differ.  To find links without comparing all pairs:

1. Each fingerprint is cut into 32 segments of two bits and mapped to the
   number of set bits in each (0, 1 or 2).  The Manhattan distance of two such
   vectors never exceeds the fingerprints' Hamming distance.
2. The segments form ``bands``.  Within Manhattan distance d at most d bands can
   differ, so a link shares its counts in at least ``bands - d`` of them.  Each
   choice of that many bands is a grid whose cells are joined by equality.
3. Pairs in a cell are checked for Manhattan distance, then for exact bits.

Copies share one fingerprint, which enters the search once.  A dense group of
near copies is first tied together through one pivot per cell; after that only
pairs from parts of a cell not yet connected are compared.

A null text counts as empty.  A text with fewer words than a shingle counts as
one shingle; a text without words has fingerprint zero and links like any
other.  Rows with a null or repeated id get their component like any row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import bound_batches
from .common import attach_groups, pin, shuffled, text_slices
from .components import connected_components

SEED = 42
SEGMENTS = 32
# Bits of information in one two-bit segment's count: -sum(p * log2(p)) over p = 1/4, 1/2, 1/4,
# weighted towards collisions (log2 of 1 / sum(p^2)).
SEGMENT_BITS = 1.415
# Mean number of unrelated fingerprints that may share a grid cell.
CELL_ROWS = 32
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of word shingles, each weighted by how often it occurs."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    stops = ends[width - 1:].tolist()
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    ones, block = np.zeros(64, np.int64), 1 << 15
    for k in range(0, len(stops), block):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED)
                           for a, b in zip(starts[k:k + block], stops[k:k + block], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(stops)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks.view(np.int64))],
                                             ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {id_type}, fingerprint long")


def _bands(rows: int, max_distance: int) -> int:
    """The fewest bands for which a cell is expected to hold ``CELL_ROWS`` unrelated rows at most."""
    for bands in range(max_distance + 2, SEGMENTS + 1):
        shared = (bands - max_distance) * (SEGMENTS // bands)
        if rows <= CELL_ROWS * 2 ** (SEGMENT_BITS * shared) or bands == 2 * max_distance + 4:
            return bands
    return SEGMENTS


def _counts(mark: Column) -> Column:
    """Segment counts in unary, two bits a segment: their Hamming distance is the Manhattan distance."""
    half, low = F.shiftrightunsigned(mark, 1), F.lit(_LOW_BITS)
    some = mark.bitwiseOR(half).bitwiseAND(low)
    both = mark.bitwiseAND(half).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _cells(marks: DataFrame, bands: int, max_distance: int) -> DataFrame:
    """Every mark once for each grid, with its cell's key."""
    edges = [round(i * SEGMENTS / bands) for i in range(bands + 1)]
    masks = [sum(3 << (2 * s) for s in range(edges[i], edges[i + 1])) for i in range(bands)]
    grids = [F.xxhash64(F.lit(k), F.col("counts").bitwiseAND(F.lit(_signed(sum(masks[i] for i in chosen)))))
             for k, chosen in enumerate(combinations(range(bands), bands - max_distance))]
    return marks.withColumn("counts", _counts(F.col("mark"))) \
                .withColumn("cell", F.explode(F.array(*grids))).drop("counts")


def _near(a: str, b: str, max_distance: int) -> Column:
    bound = F.bit_count(_counts(F.col(a)).bitwiseXOR(_counts(F.col(b)))) <= max_distance
    return bound & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance)


def linked_marks(marks: DataFrame, max_distance: int) -> DataFrame:
    """Components of distinct fingerprints: ``marks`` has ``mark`` and ``copies``; adds ``root``."""
    bands = _bands(marks.count(), max_distance)
    cells = _cells(marks, bands, max_distance)
    pivots = (cells.groupBy("cell")
              .agg(F.max(F.struct("copies", "mark")).alias("top"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("cell", F.col("top.mark").alias("pivot")))
    tied = (cells.join(shuffled(pivots), "cell").where(F.col("mark") != F.col("pivot"))
            .where(_near("mark", "pivot", max_distance))
            .select(F.col("mark").alias("a"), F.col("pivot").alias("b")).distinct())
    parts = connected_components(tied)
    rooted = pin(marks.join(shuffled(parts.withColumnRenamed("node", "mark")), "mark", "left")
                 .withColumn("root", F.coalesce("root", "mark")), "tied-fingerprints")

    cells = _cells(rooted, bands, max_distance)
    mixed = (cells.groupBy("cell")
             .agg(F.max(F.struct("copies", "mark", "root")).alias("top"),
                  F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("cell", F.col("top.root").alias("main")))
    inside = cells.join(shuffled(mixed), "cell")
    left = inside.where("root <> main").select("cell", "main", F.col("mark").alias("a"), F.col("root").alias("ra"))
    right = cells.select("cell", F.col("mark").alias("b"), F.col("root").alias("rb"))
    across = (left.join(shuffled(right), "cell")
              .where("ra <> rb and (rb = main or a < b)").where(_near("a", "b", max_distance))
              .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct())
    joined = connected_components(across).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return rooted.join(shuffled(joined), "root", "left").select("mark", F.coalesce("top", "root").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``, the smallest id it is linked to."""
    marked = pin(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    marks = pin(marked.groupBy(F.col("fingerprint").alias("mark"))
                .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = pin(linked_marks(marks.select("mark", "copies"), max_distance), "linked-fingerprints")
    firsts = (marks.join(shuffled(roots), "mark").groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = (marks.join(shuffled(roots), "mark").join(shuffled(firsts), "root")
              .select(F.col("mark").alias("fingerprint"), "copies", "component_id"))
    return attach_groups(marked, groups, "fingerprint", "copies", marked.count()) \
        .select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are
    judged each by itself.  Null ids come last; of rows equal in both, one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("text_hash"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    judged = (near_duplicates(keyed, shingle_words, max_distance, "key", "text")
              .groupBy("key").agg(F.first("component_id").alias("stays"), F.count(F.lit(1)).alias("n")))
    listed = pin(judged.select("key", (F.col("key") != F.col("stays")).alias("gone"), "n")
                 .where("gone or n > 1"), "dropped-or-repeated")
    repeated = rows.join(shuffled(listed.where("not gone").select("key")), "key", "left_semi")
    return (rows.join(shuffled(listed.select("key")), "key", "left_anti").select("doc.*")
            .unionByName(repeated.groupBy("key").agg(F.first("doc").alias("doc")).select("doc.*")))

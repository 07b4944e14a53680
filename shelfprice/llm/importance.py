"""Importance resampling: draw the documents that read most like a target corpus.

Documents and target texts are compared by hashed runs of one to three words.
A bucket's gain is the log of how much likelier it is in the target than in
the corpus, and a document's weight is the sum of the gains of its runs.  One
pass counts the buckets; both counts fit an array of ``BUCKETS`` numbers,
which the second pass uses to weigh every document.  A score adds
Gumbel noise, seeded by the document's id, to the weight, so that the highest
scores are a weighted draw without replacement.

The cutoff is found without sorting the corpus: the scores are written once,
and repeated counts narrow down the value that the wanted number of rows
reaches, first of the score, then of the id among equal scores, then of the
row among repeated ids.  Only the drawn rows are sorted, to number them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.common import number_rows
from ..session import bound_batches
from .common import pin, text_slices

BUCKETS = 10_000
# Words that are hashed together, and spans so few that each is hashed alone.
WORDS, FEW = 100_000, 16
# Spans longer than this are hashed alone from here on.
LONG = 32_767
# Thresholds that one count job tries.
PROBES = 31

# Digits, a-z and every byte of a non-ASCII letter belong to words; A-Z is lower-cased.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _remainders() -> np.ndarray:
    """Change of the CRC-32 register for each low byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_REMAINDERS = _remainders()


def _extended(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 sums carried on over the bytes of one span each: a byte of all spans at a time, longest spans first."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, LONG).astype(np.int16), kind="stable")  # short keys sort by radix
    active = len(order) - np.cumsum(np.bincount(sizes))
    at, held = starts[order], ~sums[order]
    done = 0
    while done < min(len(active), LONG) and active[done] > FEW:
        now = held[:active[done]]
        low = now.astype(np.uint8) ^ data[at[:len(now)] + done]
        now >>= 8
        now ^= _REMAINDERS[low]
        done += 1
    held = ~held
    for k in range(active[done] if done < len(active) else 0):
        held[k] = crc32(data[at[k] + done:ends[order[k]]], int(held[k]))
    out = np.empty_like(held)
    out[order] = held
    return out


def hashed_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksums of all runs of one, two and three words, each with the number of its text.

    The checksum of a run continues that of the run without its last word.
    """
    joined = b" " + b" ".join(texts).translate(_WORD_BYTES) + b" "
    bounds = np.cumsum([1] + [len(text) + 1 for text in texts])
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(data != 0x20)) + 1
    for first in range(0, len(edges) // 2, WORDS):
        back = min(first, 2)
        starts, ends = edges[2 * (first - back):2 * (first + WORDS)].reshape(-1, 2).T
        text = np.searchsorted(bounds, starts, "right") - 1
        sums = _extended(np.zeros(len(starts), np.uint32), data, starts, ends)
        yield text[back:], sums[back:]
        for words in (2, 3):
            sums = _extended(sums[:-1], data, starts[words - 1:] - 1, ends[words - 1:])
            whole = text[words - 1:] == text[:1 - words]
            whole[:max(back - words + 1, 0)] = False
            yield text[words - 1:][whole], sums[whole]


def _utf8(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for part in text_slices(batches, column=0):
            for _, sums in hashed_runs(_utf8(part.column(0))):
                held += np.bincount(sums % buckets, minlength=buckets)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["bucket", "n"])

    rows = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of target to corpus in each bucket, with one added to each count."""
    size = len(corpus)
    of_corpus, of_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` of every document."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            runs, weight = np.zeros((2, part.num_rows), np.int64)
            for text, sums in hashed_runs(_utf8(part.column(1))):
                runs += np.bincount(text, minlength=len(runs))
                # Whole numbers far below 2**53 add up exactly as doubles.
                weight += np.bincount(text, shared.value[sums % len(shared.value)], len(runs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs), pa.array(weight)],
                                             ["id", "n_features", "weight"])

    id_type = rows.schema["id"].dataType.simpleString()
    # One word makes one run, and n words from two on make 3n - 3.
    words = F.when(F.col("n_features") < 2, F.col("n_features")).otherwise(F.expr("n_features div 3 + 1"))
    return (rows.mapInArrow(run, f"id {id_type}, n_features long, weight long")
            .select(F.col("id").alias(id_col), words.alias("n_words"), "n_features", "weight"))


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on the seed and the id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))) * -1000).cast("long")


def nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The n-th smallest value of a whole-number column without nulls, and how many values are below it.

    Each job counts the rows up to ``PROBES`` thresholds between the bounds
    still open and keeps the gap in which the n-th value lies.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        step = -(-(high - low) // (PROBES + 1))
        probes = list(range(low + step - 1, high, step))
        counts = rows.agg(*[F.count_if(F.col(column) <= p) for p in probes]).first()
        for probe, count in zip(probes, counts, strict=True):
            if count >= n:
                high = probe
                break
            low, below = probe + 1, count
    return low, below


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Per document: ``n_words``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down: those with the highest scores, smaller whole-number ids first among
    equal ones, a null id last.  Rows that are not drawn have no rank.  Null
    texts have no words.  Repeated rows count and are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    weighed = weigh(docs.select(id_col, text_col), gains, id_col, text_col)
    scored = pin(weighed.withColumn("score", F.col("weight") + gumbel_noise(id_col, seed))
                 .withColumn("_row", F.monotonically_increasing_id()), "scores")
    able = F.col("n_words") >= min_words
    wanted = scored.where(able).count() * percent // 100
    if not wanted:
        return scored.drop("_row").withColumn("rank", F.lit(None).cast("long"))

    order = {"_by_score": -F.col("score"), "_no_id": F.col(id_col).isNull().cast("int"),
             "_by_id": F.coalesce(F.col(id_col), F.lit(0)).cast("long"), "_row": F.col("_row")}
    keyed = scored.withColumns(order)
    tied, left, drawn = keyed.where(able), wanted, F.lit(False)
    equal = able
    for column in order:
        cut, below = nth_smallest(tied, column, left)
        drawn = drawn | (equal & (F.col(column) < cut))
        equal = equal & (F.col(column) == cut)
        tied, left = tied.where(F.col(column) == cut), left - below
    drawn = drawn | equal
    ranked = number_rows(keyed.where(drawn), [F.col(c) for c in order], "rank", as_type="long")
    rest = keyed.where(~drawn).withColumn("rank", F.lit(None))
    return ranked.unionByName(rest).drop(*order)

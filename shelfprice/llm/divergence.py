"""Audit of how the sources of a language differ in the terms they use.

A term is kept if enough documents of its language hold it.  A first pass over
the texts adds up documents per checksum of language and term, which takes a
bounded number of counters and gives each term at least its own documents.  A
second pass counts the terms that can be kept.  Each task counts a slice of
documents at once, so a term of a slice travels as one row with its uses by
all sources, and everything after that works on one row per kept term.

Shares are whole billionths, worked out exactly while a language has fewer
than 9e13 terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bound_batches
from .common import attach_groups, pin, text_slices

# Letters A-Z in lower case, and a space for each other ASCII character that belongs to no term.
FOLDED = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))
# Bytes of text whose terms are counted together.
SLICE_BYTES = 20_000_000
# Size of the set of terms that the second pass counts (1 MB).  A full set lets more terms through to the count.
BITS = 1 << 23
# Cells of the table of terms by sources that is compared at a time.
CELLS = 2_000_000


def _gathered(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches put together or cut so that each holds about ``max_bytes`` of text (one row at least)."""
    held, size = [], 0
    for part in text_slices(batches, column, max_bytes):
        held.append(part)
        size += part.column(column).nbytes
        if size >= max_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _split(texts: pa.Array) -> pa.Array:
    """The terms of each text, with an empty one where a text starts or ends with none."""
    texts = texts.cast(pa.string())
    _, ends, body = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    folded = bytes(memoryview(body or b"")[ends[0]:ends[-1]]).translate(FOLDED)
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(folded)))


def _count_terms(part: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Per language and term of some documents: how many hold it, and its uses; with a checksum of both.

    ``uses`` lists the number of each source that has the term, followed by its occurrences there.
    """
    words, langs, source = _split(part.column("text")), part.column("lang").dictionary_encode(), part.column("place").to_numpy()
    terms, lang, rows = words.flatten().dictionary_encode(), langs.indices.to_numpy(), part.num_rows
    # Documents are numbered by language and source, so that one sort brings the uses of a term together.
    order = np.lexsort((source, lang))
    number = np.repeat(np.argsort(order), pc.list_value_length(words).to_numpy())
    held, times = np.unique(terms.indices.to_numpy().astype(np.int64) * rows + number, return_counts=True)
    term, doc = np.divmod(held, rows)
    lang, source = lang[order][doc], source[order][doc]
    new = (np.diff(term, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0)
    starts, uses = np.flatnonzero(new), np.flatnonzero(new | (np.diff(source, prepend=-1) != 0))
    pairs = np.column_stack((source[uses], np.add.reduceat(times, uses))).astype(np.int32)
    ends = 2 * np.searchsorted(uses, np.append(starts, len(held)))
    of_term, of_lang = (np.array([crc32(v) for v in values.dictionary.cast(pa.binary()).to_pylist()], np.int64)
                        for values in (terms, langs))
    counted = pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang[starts])), terms.dictionary.take(pa.array(term[starts])),
         pa.array(np.diff(starts, append=len(held))),
         pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pairs.ravel()))], ["lang", "term", "docs", "uses"])
    return counted, of_term[term[starts]] ^ of_lang[lang[starts]]


def _bit_set(bits: DataFrame) -> np.ndarray:
    """The set of all ``bit`` values, as bytes: ``BITS`` bits at most."""
    words = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).toPandas())
    held = np.zeros(-(-BITS // 64), "<i8")
    held[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return held.view(np.uint8)


def _add_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the uses of each term by source."""
    for batch in batches:
        uses = batch.column("uses")
        source, times = uses.flatten().to_numpy().astype(np.int64).reshape(-1, 2).T
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(uses).to_numpy() // 2)
        order = np.lexsort((source, row))
        source, row = source[order], row[order]
        starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
        ends = pa.array(np.searchsorted(row[starts], np.arange(batch.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("term"), pa.ListArray.from_arrays(ends, pa.array(source[starts])),
             pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(times[order], starts)))], ["lang", "term", "places", "counts"])


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per language and term in ``min_docs`` of its documents: the ``places`` of the sources that use it, and their ``counts``.

    ``docs`` has ``lang``, ``text`` and ``place``, the number of the source in its language.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _gathered(batches, 1, SLICE_BYTES):
            counted, checksums = _count_terms(part)
            yield from _slices(pa.RecordBatch.from_arrays([pa.array(checksums % BITS), counted.column("docs")], ["bit", "docs"]))

    able = docs.mapInArrow(find, "bit long, docs long").groupBy("bit").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    shared = docs.sparkSession.sparkContext.broadcast(_bit_set(able))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _gathered(batches, 1, SLICE_BYTES):
            counted, checksums = _count_terms(part)
            bits = checksums % BITS
            found = (shared.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
            yield from _slices(counted.filter(pa.array(found.astype(bool))))

    # Dealt by term first, since a task has few rows of a term to put together.
    return (docs.mapInArrow(count, "lang string, term string, docs long, uses array<int>").where("term <> ''")
            .repartition("lang", "term").groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.flatten(F.collect_list("uses")).alias("uses"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "uses")
            .mapInArrow(_add_uses, "lang string, term string, places array<long>, counts array<long>"))


def _slices(batch: pa.RecordBatch, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _share(n: np.ndarray, size: np.ndarray, terms: int) -> np.ndarray:
    """One more than the share of ``n + 2`` in ``size + 2 * terms``, in whole billionths."""
    whole = size + 2 * terms
    part = (n + 2) * 100_000
    return part // whole * 10_000 + part % whole * 10_000 // whole + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch], top_terms: int, cells: int) -> Iterator[pa.RecordBatch]:
    """Per language and two sources ``a`` and ``b``: the difference of their shares, summed over the terms of a batch.

    Rows with a ``term`` instead of ``b`` have what ``a`` uses more than the
    language does: the ``top_terms`` largest differences of up to ``cells`` cells, and any equal to the last.
    """
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            sizes, terms = np.asarray(rows.column("sizes")[0].values), rows.column("terms")[0].as_py()
            step = max(cells // len(sizes), 1)
            for start in range(0, rows.num_rows, step):
                part = rows.slice(start, step)
                n = np.zeros((part.num_rows, len(sizes)), np.int64)
                at = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("places")).to_numpy())
                n[at, part.column("places").flatten().to_numpy()] = part.column("counts").flatten().to_numpy()
                p, q = _share(n, sizes, terms), _share(n.sum(axis=1, keepdims=True), sizes.sum(), terms)
                for place in range(len(sizes) - 1):
                    sums = _difference(p[:, place:place + 1], p[:, place + 1:]).sum(axis=0)
                    yield _compared(lang, np.full(len(sums), place), sums, b=pa.array(np.arange(place + 1, len(sizes))))
                more = np.where((n > 0) & (p > q), _difference(p, q), -1)
                last = np.sort(more, axis=0)[-top_terms:][0]
                row, place = np.nonzero(more >= np.maximum(last, 0))
                yield _compared(lang, place, more[row, place], term=part.column("term").take(pa.array(row)))


def _compared(lang: pa.Scalar, a: np.ndarray, value: np.ndarray, b: pa.Array | None = None,
              term: pa.Array | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang.as_py()] * len(a), pa.string()), pa.array(a), b or pa.nulls(len(a), pa.int64()),
         term or pa.nulls(len(a), pa.string()), pa.array(value)], ["lang", "a", "b", "term", "value"])


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language and source, in two parts with ``item``, ``value`` and ``rank``.

    ``pair``: every other source of the language and how far the two differ,
    over all terms in at least ``min_docs`` documents of the language.
    ``term``: the ``top_terms`` terms that the source uses more than its
    language does, by that difference.

    Null texts, languages and sources count as empty.  Each row is a document,
    also a repeated one.  A source without terms is compared like any other.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = pin(texts.select("lang", "source").distinct().withColumn("place", place.cast("long")), "sources")
    # Sources are few, since the result has a row for every two of a language.
    numbered = texts.join(F.broadcast(sources), ["lang", "source"]).select("lang", "text", "place")
    kept = pin(kept_terms(numbered, min_docs), "terms")

    sizes = (kept.select("lang", F.inline(F.arrays_zip("places", "counts"))).groupBy("lang", F.col("places").alias("place"))
             .agg(F.sum("counts").alias("size")))
    languages = (sources.join(sizes, ["lang", "place"], "left").groupBy("lang")
                 .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("size", F.lit(0)).alias("size"))))["size"].alias("sizes"))
                 .join(kept.groupBy("lang").agg(F.count("term").alias("terms")), "lang"))
    compared = pin(attach_groups(kept, languages, "lang", "terms", kept.count())
                   .select("lang", "term", "places", "counts", "sizes", "terms")
                   .mapInArrow(lambda batches: _compare(batches, top_terms, CELLS), "lang string, a long, b long, term string, value long"),
                   "compared")

    listed = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    one, other = (sources.select("lang", F.col("place").alias(at), F.col("source").alias(name))
                  for at, name in (("a", "source"), ("b", "item")))
    typical = (compared.where("term is not null").join(one, ["lang", "a"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
               .withColumn("rank", F.row_number().over(listed)).where(F.col("rank") <= top_terms))
    sums = compared.where("term is null").groupBy("lang", F.col("a").alias("low"), F.col("b").alias("high")).agg(F.sum("value").alias("value"))
    pairs = (one.join(other, "lang").where("a <> b")
             .withColumns({"low": F.least("a", "b"), "high": F.greatest("a", "b")})
             .join(sums, ["lang", "low", "high"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(listed)))
    return pairs.unionByName(typical)

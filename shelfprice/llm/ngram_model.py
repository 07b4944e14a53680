"""N-gram language model: a trie in Elias-Fano coded, memory-mapped levels.

Tokens are the words of a text, A-Z lower-cased, and one end.

The trie.  Level one lists the training tokens by hash, with their counts.  A
node of level k stands for k tokens that follow each other in training, be it
once; its parent is the node of the first k - 1.  Each level holds the start of every
parent's range (monotone, so Elias-Fano coded), the children in each range in
ascending order, and probabilities quantised to one byte.  A child is not named
by its token but by its place among the successors of the shorter context,
which is known from the search one level below: small numbers, found by binary
search inside the range.

Probabilities.  Level one adds one to each count.  Above it, a count gives up
``DISCOUNT``, and what a context's children leave is spread by the next shorter
context: p(w | ab) = max(n(abw) - d, 0) / n(ab) + rest(ab) * p(w | b).

Building and use.  Each level is counted over all training texts with the
levels below it, cut into shards by ranges of parents, and written by the
tasks to the shared checkpoint folder.  Tasks map the shards into memory from
there, so there is one copy of the model however many executors use it; only
if the folder is in a store without plain files do executors fetch them.  No
process loads the model, and none passes through the driver.  The model grows
with the corpus.

A null text counts as empty and has one token, the end.  Without training texts
every token has the probability of an unseen one.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bound_batches, work_dir
from . import elias_fano
from .common import text_slices
from .decontaminate import split_words

ORDER = 3
DISCOUNT = 0.75
# Bytes of training text for which a level gets one more shard, which one task builds in memory.
SHARD_BYTES = 16_000_000
SLICE_BYTES = 4_000_000
_STEP = 0.03  # of log10, between neighbouring codes
_TOTAL = 0xFFFFFFFF  # stands for all children of a parent
LONG_WORD = 64  # bytes; words beyond it are hashed one by one
_ODD = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F], np.uint64)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_END = np.uint64(xxhash.xxh64_intdigest(""))


def _quantise(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.clip(np.round(-np.log10(p) / _STEP), 0, 255).astype(np.uint8)


_ARRAYS = ["hash", "child", "p", "rest", "low", "high", "before"]
_COUNTS = "shard int, keys binary, n binary"
_SHARD = "shard int, nodes long, total long, size long, arrays binary"
# So that a shard can be mapped where it stands in its file.
_PLAIN = {"compression": "none", "parquet.enable.dictionary": "false", "maxRecordsPerFile": 1}
_VALUES = 10.0 ** (-_STEP * np.arange(256))


@dataclass
class Level:
    """One level's shards: file of each (None if empty), and the first node in each.

    A file is a path that all executors share, or the name of one that they fetch.
    """

    files: list[str | None]
    first: list[int]
    nodes: int
    width: int = 0  # parents in a shard

    @cached_property
    def shards(self) -> list[dict[str, np.ndarray] | None]:
        return [name and _mapped(name if os.path.isabs(name) else SparkFiles.get(name)) for name in self.files]


def _mapped(path: str) -> dict[str, np.ndarray]:
    """A shard's arrays, mapped where they stand in its Parquet file.

    The file has one row, neither compressed nor coded by a dictionary, so the
    column of arrays ends with the bytes of its value.
    """
    with pq.ParquetFile(path) as file:
        column = file.metadata.row_group(0).column(file.schema_arrow.get_field_index("arrays"))
        start = column.data_page_offset + column.total_compressed_size - file.read(columns=["size"])["size"][0].as_py()
    whole, arrays = np.asarray(np.memmap(path, np.uint8, "r")), {}
    with open(path, "rb") as file:
        file.seek(start)
        for name in _ARRAYS:
            np.lib.format.read_magic(file)
            (length,), _, kind = np.lib.format.read_array_header_1_0(file)
            end = file.tell() + length * kind.itemsize
            arrays[name] = whole[file.tell():end].view(kind)
            file.seek(end)
    return arrays


@dataclass
class NgramModel:
    """The levels, and how many training tokens there are in all and of different kinds."""

    levels: list[Level] = field(default_factory=list)
    tokens: int = 0
    kinds: int = 0


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Slices with about ``SLICE_BYTES`` of text: long batches cut, short ones put together."""
    held, size = [], 0
    for part in text_slices(batches, column, SLICE_BYTES):
        # Each text also has an end.
        more = (pc.sum(pc.binary_length(part.column(column))).as_py() or 0) + 8 * part.num_rows
        if held and size + more > SLICE_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(part)
        size += more
    if held:
        yield pa.concat_batches(held)


def _mixed(hashes: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Hashes with one more block of eight bytes; different blocks never give the same."""
    hashes = (hashes ^ block) * _ODD[0]
    hashes = (hashes ^ hashes >> np.uint64(32)) * _ODD[1]
    return hashes ^ hashes >> np.uint64(29)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed for all words at once, eight bytes at a time."""
    words = words.cast(pa.large_string())
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.concatenate([np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], np.zeros(8, np.uint8)])
    # The eight bytes from every place on.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    at, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    hashes, open_ = sizes.astype(np.uint64) * _ODD[1], np.arange(len(words))
    for start in range(0, LONG_WORD, 8):
        left = sizes[open_] - start
        beyond = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        hashes[open_] = _mixed(hashes[open_], blocks[at[open_] + start] & _ALL >> beyond)
        open_ = open_[left > 8]
        if not len(open_):
            return hashes
    for k in open_:
        hashes[k] = xxhash.xxh64_intdigest(data[at[k]:at[k] + sizes[k]])
    return hashes


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different tokens in ascending order, each token's number among them, and where texts start."""
    words, starts = split_words(texts)
    numbers, hashes = pd.factorize(np.insert(word_hashes(words), starts[1:], _END), sort=True)
    return hashes, numbers, starts[:-1] + np.arange(len(texts))


def _find_words(level: Level, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node and count of each hash, given in ascending order; -1 and 0 where it is not known."""
    nodes, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
    cuts = np.searchsorted(_shard_of(hashes, len(level.files)), np.arange(len(level.files) + 1))
    for k, shard in enumerate(level.shards):
        if not shard or cuts[k] == cuts[k + 1]:
            continue
        own = hashes[cuts[k]:cuts[k + 1]]
        at = np.searchsorted(shard["hash"], own)
        hit = at < len(shard["hash"])
        hit[hit] = shard["hash"][at[hit]] == own[hit]
        own, at = cuts[k] + np.flatnonzero(hit), at[hit]
        nodes[own] = level.first[k] + at
        counts[own] = elias_fano.decode(shard, at + 1) - elias_fano.decode(shard, at)
    return nodes, counts


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _find_children(level: Level, parents: np.ndarray, places: np.ndarray):
    """Node, place in its range, probability and the parent's rest for pairs sorted by parent."""
    nodes, within = np.full(len(parents), -1, np.int64), np.full(len(parents), -1, np.int64)
    p, rest = np.zeros(len(parents)), np.ones(len(parents))
    cuts = np.searchsorted(parents, np.arange(len(level.files) + 1) * level.width)
    for k, shard in enumerate(level.shards):
        own = slice(cuts[k], cuts[k + 1])
        if not shard or cuts[k] == cuts[k + 1]:
            continue
        new = np.diff(parents[own], prepend=-1) > 0
        parent, inverse = parents[own][new] - k * level.width, np.cumsum(new) - 1
        rest[own] = _VALUES[shard["rest"][parent]][inverse]
        start = elias_fano.decode(shard, parent)[inverse]
        low, high = start.copy(), elias_fano.decode(shard, parent + 1)[inverse]
        end, goal = high.copy(), places[own]
        open_ = np.flatnonzero(low < high)
        a, b, wanted = low[open_], high[open_], goal[open_].astype(shard["child"].dtype)
        while len(open_):
            middle = (a + b) >> 1
            less = shard["child"][middle] < wanted
            a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
            low[open_] = a
            more = np.flatnonzero(a < b)
            open_, a, b, wanted = open_[more], a[more], b[more], wanted[more]
        hit = np.flatnonzero(low < end)
        hit = hit[shard["child"][low[hit]] == goal[hit]]
        at = cuts[k] + hit
        nodes[at], within[at] = level.first[k] + low[hit], low[hit] - start[hit]
        p[at] = _VALUES[shard["p"][low[hit]]]
    return nodes, within, p, rest


def _climb(model: NgramModel, nodes: np.ndarray, starts: np.ndarray):
    """Look up ever longer contexts of all tokens, level by level from the second.

    Yields the positions that have a context there, their different pairs of
    parent and place in sorted order, each position's pair, and what was found
    for the pairs: None at the first level not yet built, which ends the climb.
    """
    first = np.zeros(len(nodes), bool)
    first[starts] = True
    places = nodes.copy()
    for order in range(2, ORDER + 1):
        at = np.flatnonzero(~first[1:] & (nodes[:-1] >= 0)) + 1
        goal = np.where(places[at] >= 0, places[at], _TOTAL).astype(np.uint64)
        pairs, inverse = np.unique((nodes[at - 1].astype(np.uint64) << np.uint64(32)) | goal, return_inverse=True)
        if order > len(model.levels):
            yield at, pairs, inverse, None
            return
        found = _find_children(model.levels[order - 1], (pairs >> np.uint64(32)).astype(np.int64),
                               (pairs & np.uint64(_TOTAL)).astype(np.int64))
        yield at, pairs, inverse, found
        if order == ORDER:
            return
        nodes, places = np.full(len(nodes), -1, np.int64), np.full(len(nodes), -1, np.int64)
        nodes[at], places[at] = found[0][inverse], found[1][inverse]


def _counted(shards: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row per shard: the steps between its keys in ascending order, and their counts.

    Packed like this, counts take a fraction of the shuffle that a row per key would.
    """
    order = np.argsort(keys)
    shards, keys, n = shards[order].astype(np.int64), keys[order], n[order].astype(np.uint32)
    first = np.flatnonzero(np.diff(shards, prepend=-1))
    cuts = list(zip(first, np.append(first[1:], len(keys)), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[first].astype(np.int32)),
         pa.array([np.diff(keys[a:b], prepend=np.uint64(0)).tobytes() for a, b in cuts], pa.binary()),
         pa.array([n[a:b].tobytes() for a, b in cuts], pa.binary())], ["shard", "keys", "n"])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order and the sum of their counts."""
    keys = np.concatenate([np.cumsum(np.frombuffer(k.as_buffer(), np.uint64)) for k in table["keys"]])
    n = np.concatenate([np.frombuffer(k.as_buffer(), np.uint32) for k in table["n"]])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first, dtype=np.int64)


def _count_words(shards: int):
    """Count tokens by hash, slice by slice; the shards' builders add up the slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 0):
            hashes, numbers, _ = _tokens(part.column(0))
            n = np.bincount(numbers, minlength=len(hashes))
            yield _counted(_shard_of(hashes, shards), hashes, n)

    return run


def _count_children(model: NgramModel, width: int):
    """Count the children of the next level, and of each parent all that follows it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 0):
            hashes, numbers, starts = _tokens(part.column(0))
            nodes = _find_words(model.levels[0], hashes)[0][numbers]
            for _, pairs, inverse, found in _climb(model, nodes, starts):
                if found is None:
                    n = np.bincount(inverse, minlength=len(pairs))
                    parents, first = np.unique(pairs >> np.uint64(32), return_index=True)
                    totals = np.add.reduceat(n, first) if len(n) else n
                    named = (pairs & np.uint64(_TOTAL)) != _TOTAL
                    keys = np.concatenate([pairs[named], parents << np.uint64(32) | np.uint64(_TOTAL)])
                    yield _counted((keys >> np.uint64(32)) // np.uint64(width), keys, np.concatenate([n[named], totals]))

    return run


def _packed(table: pa.Table, nodes: int, total: int, arrays: dict[str, np.ndarray]) -> pa.Table:
    held = io.BytesIO()
    for name in _ARRAYS:
        np.save(held, arrays.get(name, np.empty(0, np.uint8)))
    return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()), "nodes": [nodes], "total": [total],
                     "size": [held.tell()], "arrays": pa.array([held.getvalue()], pa.binary())})


def _word_shard(table: pa.Table) -> pa.Table:
    hashes, n = _summed(table)
    counts = np.concatenate([[0], np.cumsum(n)])
    return _packed(table, len(hashes), int(counts[-1]), {"hash": hashes, **elias_fano.encode(counts)})


def _child_shard(width: int):
    def run(table: pa.Table) -> pa.Table:
        keys, n = _summed(table)
        parent = (keys >> np.uint64(32)).astype(np.int64) % width
        child = (keys & np.uint64(_TOTAL)).astype(np.uint32)
        whole = child == _TOTAL
        totals = np.ones(width)
        totals[parent[whole]] = n[whole]
        parent, child, n = parent[~whole], child[~whole], n[~whole]
        p = (n - DISCOUNT) / totals[parent]
        rest = 1 - np.bincount(parent, weights=p, minlength=width)
        starts = np.concatenate([[0], np.cumsum(np.bincount(parent, minlength=width))])
        return _packed(table, len(child), int(n.sum()), {"child": child, "p": _quantise(p), "rest": _quantise(rest),
                                           **elias_fano.encode(starts)})

    return run


def _stored(counts: DataFrame, shards: int, build, width: int = 0) -> tuple[Level, int]:
    """Build a level's shards, one file each, in the shared folder; also the sum of its counts."""
    spark = counts.sparkSession
    path = work_dir(spark, "ngram-level")
    counts.groupBy("shard").applyInArrow(build, _SHARD).write.options(**_PLAIN).parquet(path)
    files, sizes, total = [None] * shards, [0] * shards, 0
    for row in (spark.read.schema(_SHARD).parquet(path)
                .select("shard", "nodes", "total", F.input_file_name().alias("file")).collect()):
        files[row["shard"]], sizes[row["shard"]] = _reachable(spark, row["file"]), row["nodes"]
        total += row["total"]
    return Level(files, [sum(sizes[:k]) for k in range(shards)], sum(sizes), width), total


def _reachable(spark: SparkSession, file: str) -> str:
    """The path of a plain file, which all executors share; any other is left for them to fetch, by name."""
    if urlsplit(file).scheme == "file":
        return unquote(urlsplit(file).path)
    spark.sparkContext.addFile(file)
    return os.path.basename(file)


def train(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """Learn a model from all texts of ``docs``."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    words, tokens = _stored(texts.mapInArrow(_count_words(shards), _COUNTS), shards, _word_shard)
    model = NgramModel([words], tokens, words.nodes)
    for _ in range(2, ORDER + 1):
        width = model.levels[-1].nodes // shards + 1
        counts = texts.mapInArrow(_count_children(model, width), _COUNTS)
        model.levels.append(_stored(counts, shards, _child_shard(width), width)[0])
    return model


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known`` (seen in training), and two log10 probabilities.

    ``base_score`` uses token counts plus one alone, ``score`` the whole model.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            hashes, numbers, starts = _tokens(part.column(1))
            nodes, counts = _find_words(model.levels[0], hashes)
            single = ((counts + 1) / (model.tokens + model.kinds + 1))[numbers]
            p = single.copy()
            for at, _, inverse, found in _climb(model, nodes[numbers], starts):
                p[at] = found[2][inverse] + found[3][inverse] * p[at]
            sizes = np.diff(np.append(starts, len(numbers)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array(np.add.reduceat((counts > 0)[numbers].astype(np.int64), starts)),
                 pa.array(np.add.reduceat(np.log10(single), starts)), pa.array(np.add.reduceat(np.log10(p), starts))],
                ["id", "n_tokens", "n_known", "base_score", "score"])

    return rows.mapInArrow(run, f"id {id_type}, n_tokens long, n_known long, base_score double, score double") \
        .withColumnRenamed("id", id_col)

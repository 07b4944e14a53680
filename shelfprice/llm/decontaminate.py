"""Benchmark decontamination: find benchmark items inside documents, edits included.

Texts are compared as sequences of lower-cased (A-Z) words.  A document holds an
item if some stretch of it is within ``max_edits`` word edits per item word.

1. Each item gets a window size a little below its length (``WINDOWS``), and
   all its windows are indexed.  Documents are read in windows of the same
   sizes, one from each word on.  A window in which too few pairs of
   neighbouring words occur in any item is more edited than allowed: skipped.
2. A window is embedded by a random walk over its words (CGK): at each step it
   writes the word it stands on and moves on or stays, as a random bit of that
   word and step says.  Few edits change few written places.
3. Some of the written places are drawn and hashed; windows with equal hashes
   are candidates.  This is repeated with new walks and draws.  The number of
   repeats is measured: copies of the items with as many random edits as
   allowed are searched for until the share ``recall`` of them is found.  Then
   as many repeats are added, for edits that stand worse than random ones.
4. Candidates are verified by exact edit distance (bit-parallel, any start), so
   nothing else is reported.  Copies with fewer edits are found more surely,
   unedited ones always.

The default recall is 0.999 for copies with all allowed edits.

Documents are compared with the benchmark in blocks of items, whose index has a
fixed bound and is sent to every task; documents are never shuffled.

Items with fewer than ``SHORTEST`` words say too little to be looked for.  Null
texts count as empty and hold nothing; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bound_batches
from .common import pin, text_slices

SHORTEST = 5
# Items in one block: their index takes about 30 bytes an item word and repeat.
BLOCK_ITEMS = 10_000
# Window sizes in words; an item takes the largest that leaves it a quarter more words.
WINDOWS = (4, 6, 8, 12, 16, 24, 32, 48, 64)
# Written places that one hash covers.
DRAWN = 4
# Edited copies, for each window size, by which the repeats are measured.
TRIALS = 2000
MOST_REPEATS = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, lower-cased, and where each text's words start (with an end)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(full)), np.concatenate([[0], np.cumsum(full)])[offsets]


def edits_to_find(item: list[int], stretch: list[int]) -> int:
    """Fewest edits that turn ``item`` into any part of ``stretch`` (bit-parallel)."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, edits = full, 0, len(item)
    best = edits
    for word in stretch:
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, edits)
    return best


class _Walk:
    """One random walk with its drawn places, and the hashes of all item windows under it."""

    def __init__(self, size: int, vocabulary: int, rng: np.random.Generator):
        self.moves = rng.integers(0, 2**63, vocabulary + 1, np.int64)
        self.places = np.sort(rng.choice(size, DRAWN, replace=False))

    def hashes(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The hash of the window from each position ``at`` on."""
        keys, here = np.zeros(len(at), np.uint64), at.copy()
        for step in range(self.places[-1] + 1):
            word = text[here]
            if step in self.places:
                keys = (keys ^ (keys >> np.uint64(31))) * _MIX + word.astype(np.uint64)
            here += self.moves[word] >> (step % 63) & 1
        return keys

    def index(self, text: np.ndarray, at: np.ndarray, owner: np.ndarray, offset: np.ndarray) -> None:
        keys = self.hashes(text, at)
        order = np.argsort(keys, kind="stable")
        self.keys, self.items, self.offsets = keys[order], owner[order], offset[order]


def _windows(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, and of all their windows: position, number of the text and offset in it."""
    lengths = np.array([len(t) for t in texts])
    first, counts = np.cumsum(lengths) - lengths, np.maximum(lengths - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.concatenate(texts), first[owner] + offset, owner, offset


def edited(item: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy in which so many words are replaced by an unknown one, removed or followed by one."""
    copy = [[word] for word in item.tolist()]
    for at, kind in zip(rng.choice(len(item), edits, replace=False), rng.integers(0, 3, edits), strict=True):
        copy[at] = ([0], [], [*copy[at], 0])[kind]
    return np.array([word for words in copy for word in words], np.int32)


class BlockIndex:
    """The windows of a block of items under random walks, by window size."""

    def __init__(self, items: list[tuple], max_edits: float, recall: float = 0.999):
        words, starts = split_words(pa.array([t for _, t in items], pa.string()))
        self.vocabulary = pc.unique(words)
        numbers = pc.index_in(words, self.vocabulary).to_numpy().astype(np.int32) + 1
        self.ids = [i for i, _ in items]
        self.items = [numbers[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        self.max_edits = max_edits
        self.pairs = np.zeros(1 << (16 * len(numbers) + 1).bit_length(), bool)
        self.pairs[self._pair_places(numbers)] = True
        sizes: dict[int, list[int]] = {}
        for k, item in enumerate(self.items):
            if len(item) >= SHORTEST:
                sizes.setdefault(max(s for s in WINDOWS if s + s // 4 <= len(item)), []).append(k)
        rng = np.random.default_rng(20)
        self.walks = {size: self._walks(size, np.array(members), recall, rng)
                      for size, members in sorted(sizes.items())}

    def _pair_places(self, text: np.ndarray) -> np.ndarray:
        """Where the table of known pairs keeps each pair of neighbouring words."""
        mixed = text[:-1].astype(np.uint64) * _MIX + text[1:].astype(np.uint64)
        return (mixed * _MIX >> np.uint64(65 - len(self.pairs).bit_length())).astype(np.int64)

    def _walks(self, size: int, members: np.ndarray, recall: float, rng: np.random.Generator) -> list[_Walk]:
        """Twice as many walks as find the share ``recall`` of copies with all allowed edits."""
        text, at, owner, offset = _windows([self.items[k] for k in members], size)
        sources = rng.permutation(np.resize(np.arange(len(members)), TRIALS))
        copies = [self.items[members[k]] for k in sources]
        copies = [edited(item, int(self.max_edits * len(item)), rng) for item in copies]
        copied, copied_at, copy, _ = _windows(copies, size)
        missing, walks = np.ones(TRIALS, bool), []

        def add() -> None:
            walk = _Walk(size, len(self.vocabulary), rng)
            walk.index(text, at, owner, offset)
            left = missing[copy]
            own = walk.hashes(copied, copied_at[left]) * _MIX + sources[copy[left]].astype(np.uint64)
            missing[copy[left][np.isin(own, walk.keys * _MIX + walk.items.astype(np.uint64))]] = False
            walk.items = members[walk.items]
            walks.append(walk)

        while missing.sum() > (1 - recall) * TRIALS:
            if len(walks) == MOST_REPEATS:
                raise ValueError(f"copies with {self.max_edits} edits a word cannot be found with recall {recall}")
            add()
        for _ in range(len(walks)):
            add()
        return walks

    def search(self, texts: pa.Array) -> list[dict[int, int]]:
        """For each text the items found in it, with their edits."""
        words, starts = split_words(texts)
        text = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy().astype(np.int32) + 1
        found: list[dict[int, int]] = [{} for _ in range(len(texts))]
        if len(text) < SHORTEST - 1:
            return found
        known = np.concatenate([[0], np.cumsum(self.pairs[self._pair_places(text)] & (text[:-1] > 0) & (text[1:] > 0))])
        tried = set()
        for size, walks in self.walks.items():
            # An edit changes two pairs at most.
            fewest = size - 1 - 2 * math.ceil(self.max_edits * size)
            at = np.flatnonzero(known[size - 1:] - known[:max(len(known) - size + 1, 0)] >= max(fewest, 1))
            doc = np.searchsorted(starts, at, "right") - 1
            for walk in walks:
                own = walk.hashes(text, at)
                low, high = np.searchsorted(walk.keys, own), np.searchsorted(walk.keys, own, "right")
                for k in np.flatnonzero(high > low):
                    for hit in range(low[k], high[k]):
                        item = int(walk.items[hit])
                        # Starts that lie closer together than the allowed edits are verified at once.
                        part = int(at[k] - walk.offsets[hit]) // (int(self.max_edits * len(self.items[item])) + 1)
                        if (item, part, doc[k]) not in tried:
                            tried.add((item, part, doc[k]))
                            self._verify(text, starts[doc[k]], starts[doc[k] + 1], item, part, found[doc[k]])
        return found

    def _verify(self, text, first, end, k: int, part: int, found: dict[int, int]) -> None:
        item = self.items[k].tolist()
        most = int(self.max_edits * len(item))
        start = part * (most + 1)
        stretch = text[max(first, start - 2 * most):max(first, min(end, start + len(item) + 3 * most + 1))].tolist()
        edits = edits_to_find(item, stretch)
        if edits <= min(most, found.get(k, most)):
            found[k] = edits


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, max_edits: float, recall: float):
    """Broadcast indexes, one for each block of items."""
    bound_batches(benchmark.sparkSession)
    rows = (tuple(r) for r in benchmark.select(item_col, text_col).toLocalIterator())
    while block := list(islice(rows, BLOCK_ITEMS)):
        yield benchmark.sparkSession.sparkContext.broadcast(BlockIndex(block, max_edits, recall))


def find_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.999,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and item that it holds: both ids and the fewest ``edits``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    types = [rows.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"id {types[0]}, item {types[1]}, edits int"
    out = None
    for shared in _blocks(benchmark, item_col, item_text_col, max_edits, recall):
        hits = rows.mapInArrow(_searcher(shared), schema)
        out = hits if out is None else pin(out.unionByName(hits), "benchmark-hits")
    if out is None:
        out = docs.sparkSession.createDataFrame([], schema)
    return out.toDF(id_col, item_col, "edits")


def _searcher(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            index, ids = shared.value, part.column(0)
            hits = [(row, k, edits) for row, held in enumerate(index.search(part.column(1)))
                    for k, edits in sorted(held.items())]
            if hits:
                which, items, edits = zip(*hits, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(which)), pa.array([index.ids[k] for k in items]),
                     pa.array(edits, pa.int32())], ["id", "item", "edits"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.999,
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    rows = docs.select(F.struct("*").alias("doc"))
    for shared in _blocks(benchmark, item_col, item_text_col, max_edits, recall):
        rows = rows.where(~_holds_item(shared)(F.col(f"doc.{text_col}")))
    return rows.select("doc.*")


def _holds_item(shared):
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series([bool(held) for part in text_slices(iter([batch]), 0)
                          for held in shared.value.search(part.column(0))], dtype=bool)

    return holds

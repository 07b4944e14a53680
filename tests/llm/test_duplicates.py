"""Exact, near-duplicate and line operators against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfprice.llm import exact_dedup, line_dedup, simhash
from shelfprice.llm.components import connected_components
from tests.llm.conftest import prose

RUN = re.compile(r"[\x20\x09-\x0D]+")


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("max_bits", [64, exact_dedup.MAX_FILTER_BITS])  # the small filter lets every row through
def test_exact_groups(docs, max_bits):
    rows = docs.collect()
    same = {}
    for r in rows:
        same.setdefault(RUN.sub(" ", r["text"] or ""), []).append(r["doc_id"])
    got = exact_dedup.duplicate_groups(docs, max_bits=max_bits).collect()
    assert len(got) == len(rows)
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in same.items()}
    for r in got:
        ids = digests[r["digest"]]
        first = min(i for i in ids if i is not None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (first, len(ids), r["doc_id"] == first)
    kept = exact_dedup.drop_exact_duplicates(docs, max_bits=max_bits)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in got if r["kept"])


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    marks = {r["doc_id"]: plain_fingerprint(r["text"], 4) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 4]
    root = groups_of(links, marks)
    got = simhash.near_duplicates(docs.where("doc_id is not null")).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == \
        {i: (m, root[i]) for i, m in marks.items()}
    assert simhash.near_duplicates(docs).count() == docs.count()


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_links_of_dense_fingerprints(spark, distance):
    rng = random.Random(distance)
    marks = {rng.getrandbits(64) for _ in range(5)}
    for _ in range(400):
        marks.add(rng.choice(sorted(marks)) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))) % 2**64)
    signed = [m - 2**64 if m >> 63 else m for m in marks]
    links = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= distance]
    root = groups_of(links, signed) if len(links) < 400 else None
    found = {r["mark"]: r["root"] for r in simhash.linked_marks(
        spark.createDataFrame([(m, 1) for m in signed], "mark long, copies long"), distance).collect()}
    assert all(found[a] == found[b] for a, b in links)
    parts = connected_components(spark.createDataFrame(links or [(0, 0)], "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in parts}.items() <= found.items()
    assert root is None or found == root


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_linked_lines(spark, most):
    rng = random.Random(most)
    lines = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(6, 13))) for _ in range(150)})
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    names = {r["h"]: r["line"] for r in rows.withColumn("h", F.xxhash64("line")).collect()}
    found = {frozenset((names[r["a"]], names[r["b"]])) for r in line_dedup.linked_lines(rows, most, 5).collect()}
    assert found == {frozenset(p) for p in itertools.combinations(lines, 2) if edits(*p) <= most}


def test_linked_short_lines(spark):
    rng = random.Random(8)
    lines = sorted({"".join(rng.choice("abcdé") for _ in range(rng.randrange(13))) for _ in range(150)} | {""})
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    names = {r["h"]: r["line"] for r in rows.withColumn("h", F.xxhash64("line")).collect()}
    found = [frozenset((names[r["a"]], names[r["b"]])) for r in line_dedup.linked_lines(rows, 2, 8).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset(p) for p in itertools.combinations(lines, 2) if edits(*p) <= 2}


def test_line_classes(spark):
    line = prose(random.Random(1), 12)
    docs = spark.createDataFrame([(1, f"{line}\nno"), (2, f"{line}s\n"), (3, None), (4, "on")], "doc_id long, text string")
    got = {(r["doc_id"], r["line_no"]): (r["class_id"], r["class_line"], r["links"], r["kept"])
           for r in line_dedup.near_duplicate_lines(docs).collect()}
    assert got == {(1, 0): (1, 0, 1, True), (1, 1): (1, 1, 2, True), (2, 0): (1, 0, 1, False), (2, 1): (1, 1, 2, False),
                   (3, 0): (1, 1, 2, False), (4, 0): (1, 1, 2, False)}


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (exact_dedup.duplicate_groups(none), exact_dedup.drop_exact_duplicates(none),
                   simhash.near_duplicates(none), simhash.drop_near_duplicates(none),
                   line_dedup.near_duplicate_lines(none)):
        assert result.count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    rng = random.Random(3)
    long, other, third = prose(rng, 900), prose(rng, 300), prose(rng, 300)
    rows = [(1, long, "first"), (2, long + " end", "near"), (2, other, "same id, other text"), (None, long, "no id"),
            (None, third, "no id, alone"), (None, third, "no id, again"), (3, None, "null"), (4, "", "empty")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    found = [r["key"] for r in kept.collect()]
    assert len(found) == 4 and {"first", "same id, other text", "null"} < set(found)
    assert len({"no id, alone", "no id, again"} & set(found)) == 1

"""The audit of sources against a plain version, on small documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shelfprice.llm import divergence
from shelfprice.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs):
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []

    def listed(lang, source, part, values, limit=None):
        ordered = sorted(((-v, item.encode()) for item, v in values.items()))[:limit]
        out.extend((lang, source, part, item.decode(), -v, k) for k, (v, item) in enumerate(ordered, 1))

    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(c):
            size = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // size for t in kept}

        p = {source: shares(c) for source, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            listed(lang, s, "pair", {o: sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept) for o in groups if o != s})
            listed(lang, s, "term", {t: (p[s][t] - q[t])**2 // (p[s][t] + q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]}, 10)
    return out


@pytest.mark.parametrize("slice_bytes, cells", [(400, 9), (16_000_000, 2_000_000)])
def test_audit_equals_plain_audit(spark, docs, monkeypatch, slice_bytes, cells):
    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "BITS", cells * 7)
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("stone", "Éa", "river,", "(winter", "http://x.y/") for b in ("", ".", ")", "-Q", " z", "7th")]
    rows = [(" \n".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "fr", "de", None]), f"s{rng.randrange(5)}")
            for _ in range(120)] + [("1 2", "xx", "lone"), (None, "xx", "none"), ("", None, None)] * 2
    rows += [(r["text"], r["lang"], r["source"]) for r in docs.collect()]
    table = spark.createDataFrame([(*r, 1, "c") for r in rows], "text string, lang string, source string, n long, chunk string")
    got = audit_sources(table, min_docs=6)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_audit(rows, 6))


def test_audit_of_nothing(spark, docs):
    assert audit_sources(docs.limit(0)).count() == 0
    # All rows have one language here, and no term has a million documents.
    rows = audit_sources(docs, min_docs=10**6, lang_col="doc").collect()
    assert sorted((r["source"], r["item"], r["value"]) for r in rows) == [
        (a, b, 0) for a in ("", "a", "b") for b in ("", "a", "b") if a != b]


def test_a_term_travels_once_for_all_sources():
    part = pa.RecordBatch.from_pydict({
        "lang": ["en", "fr", "en", "en"], "text": ["Rain, rain", "rain", "7 rain", "rain"],
        "place": pa.array([2, 0, 0, 2], pa.int64())})
    counted, _ = divergence._count_terms(part)
    rows = {(r["lang"], r["term"]): (r["docs"], r["uses"]) for r in counted.to_pylist() if r["term"]}
    assert rows == {("en", "rain"): (3, [0, 1, 2, 3]), ("fr", "rain"): (1, [0, 1])}
    assert counted.filter(pa.array([t != "" for t in counted.column("term").to_pylist()])).num_rows == 2


def test_kept_terms_are_one_row_each(spark):
    docs = spark.createDataFrame([("en", "wet Wet day", 0), ("en", "wet", 1), ("en", "day", 1), ("fr", "wet", 0)],
                                 "lang string, text string, place long")
    assert sorted(map(tuple, divergence.kept_terms(docs, 2).collect())) == [("en", "day", [0, 1], [1, 1]), ("en", "wet", [0, 1], [2, 1])]

"""Importance resampling against a plain version, on small documents made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from shelfprice.llm import importance
from shelfprice.llm.importance import hashed_runs, nth_smallest, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs_of(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [crc32(" ".join(words[i:i + k]).encode()) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("words, few", [(1, 0), (2, 3), (5, 1), (100_000, 16)])
def test_runs_are_hashed_as_joined_text(monkeypatch, words, few):
    monkeypatch.setattr(importance, "WORDS", words)
    monkeypatch.setattr(importance, "FEW", few)
    rng = random.Random(words)
    for _ in range(100):
        texts = ["".join(rng.choice("aB1é , -") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(1, 6))]
        texts.append("x" * 40_000 + " y")
        got = [(int(t), int(h)) for part in hashed_runs([t.encode() for t in texts]) for t, h in zip(*part)]
        assert sorted(got) == sorted((i, h) for i, t in enumerate(texts) for h in runs_of(t))


def plain_draw(docs, target, percent, min_words):
    """Every document's measures and rank, worked out one document at a time."""
    corpus = Counter(h % 10_000 for _, text in docs for h in runs_of(text))
    wanted = Counter(h % 10_000 for text in target for h in runs_of(text))
    size, aim = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        runs = runs_of(text)
        weight = sum(math.floor(1000 * math.log((wanted[h % 10_000] + 1) * size / ((corpus[h % 10_000] + 1) * aim)))
                     for h in runs)
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(runs), weight,
                     weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))))
    able = sorted((-r[3], r[0] is None, r[0] or 0) for r, (_, t) in zip(rows, docs) if (len(runs_of(t)) + 3) // 3 >= min_words)
    ranks = Counter()
    taken = {}
    for place, key in enumerate(able[:percent * len(able) // 100], 1):
        taken.setdefault(key, []).append(place)
    out = []
    for r, (_, text) in zip(rows, docs):
        key = (-r[3], r[0] is None, r[0] or 0)
        at = ranks[key]
        ranks[key] += 1
        out.append((*r, taken.get(key, [])[at] if at < len(taken.get(key, [])) else None))
    return out


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_draw_equals_plain_draw(spark, docs, percent):
    repeated = docs.unionByName(docs.where("doc_id < 9 or doc_id is null"))
    rows = [(r["doc_id"], r["text"]) for r in repeated.select("doc_id", "text").collect()]
    target = spark.createDataFrame([("river of copper",), (None,), ("The lantern, the harbour",)], "text string")
    got = resample(repeated, target, percent, min_words=5).select("doc_id", "n_features", "weight", "score", "rank").collect()
    want = plain_draw(rows, [r["text"] for r in target.collect()], percent, 5)
    assert Counter(map(tuple, got)) == Counter(want)


def test_draw_from_nothing(spark, docs):
    target = docs.select("text")
    assert resample(docs.limit(0), target, 5).count() == 0
    assert all(r["rank"] is None for r in resample(docs.limit(3), target.limit(0), 50, min_words=10**6).collect())


def test_nth_smallest_value(spark):
    rng = random.Random(9)
    values = [rng.choice([-2**62, 5, 5, rng.randrange(-9, 9), rng.randrange(2**40)]) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    for n in (1, 2, 150, 299, 300):
        want = sorted(values)[n - 1]
        assert nth_smallest(rows, "v", n) == (want, sum(v < want for v in values))

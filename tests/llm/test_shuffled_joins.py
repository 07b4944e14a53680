"""Tables that grow with the corpus are joined by shuffles, whatever their files' size."""

import random

import pytest

from shelfprice.llm import components, line_dedup, simhash


@pytest.fixture
def plans(monkeypatch):
    """The plans of all tables that the operators write on their way."""
    seen = []
    for module in (components, line_dedup, simhash):
        def pin(df, label, real=module.pin):
            seen.append(df._jdf.queryExecution().executedPlan().toString())
            return real(df, label)
        monkeypatch.setattr(module, "pin", pin)
    return seen


def test_fingerprints_are_not_broadcast(spark, plans):
    rng = random.Random(5)
    marks = [rng.getrandbits(63) for _ in range(40)]
    rows = spark.createDataFrame([(m ^ flip, 1) for m in marks for flip in (0, 1, 6)], "mark long, copies long").distinct()
    linked = simhash.linked_marks(rows, 4)
    assert linked.groupBy("root").count().count() == 40
    plans.append(linked._jdf.queryExecution().executedPlan().toString())
    assert not [p for p in plans if "BroadcastExchange" in p]


def test_lines_are_not_broadcast(spark, plans):
    rng = random.Random(6)
    texts = [f"{rng.getrandbits(200):060x}" for _ in range(60)]
    lines = spark.createDataFrame([(t + end,) for t in texts for end in ("", "x")], "line string")
    linked = line_dedup.linked_lines(lines.union(lines), 2, 20)
    assert linked.count() == 60
    plans.append(linked._jdf.queryExecution().executedPlan().toString())
    assert not [p for p in plans if "BroadcastExchange" in p]

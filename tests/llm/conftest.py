"""Small made-up documents with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and harbour stone river lantern quiet orchard winter copper ladder meadow signal thread".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Exact copies, near copies, nulls, empty and very long texts, a null id, and clashing extra columns."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n\t", 3), texts[1] + " ", None, "", " ", "\n", "12 34", "é",
              prose(rng, 20_000), "x" * 50_000]
    long = prose(rng, 400)
    texts += [long, long + " end", long.replace("river", "rivers", 1)]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], i, "h", 1.0, "row") for i, t in enumerate(texts)]
    rows.append((None, texts[2], "en", "a", 0, "h", 1.0, "row"))
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, digest string, copies double, doc string")

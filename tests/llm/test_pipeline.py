"""The corpus pipeline over a small made-up folder with repeated and null ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

from .conftest import prose


def test_every_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(8)
    items = [(k, " ".join(f"q{rng.randrange(900)}" for _ in range(30))) for k in range(5)]
    rows = [(i, prose(rng, rng.randrange(80, 200)), "en", "ab"[i % 2], "clean") for i in range(40)]
    long = prose(rng, 900)
    rows += [(50, long, "en", "a", "clean"), (51, long + " end", "en", "a", "near"),
             (52, rows[0][1].replace(" ", "\n "), "en", None, "copy"), (None, rows[1][1], None, "b", "copy"),
             (51, prose(rng, 150), "en", "a", "clean"), (None, prose(rng, 150), "en", None, "clean"),
             (53, f"{prose(rng, 50)} {items[2][1]} {prose(rng, 50)}", "en", "b", "leak"),
             (54, None, "en", "a", "no language"), (55, "12 34", None, "a", "no language"),
             (56, "", "en", "a", "no language")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, doc string")
    folder = str(tmp_path)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*items, (9, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = Counter(r[-1] for r in rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), drops in zip(corpus_pipeline.STAGES[:-1], ["no language", "copy", "near", "leak"], strict=True):
        docs = corpus_pipeline.pin(stage(spark, docs, folder), "stage")
        del left[drops]
        assert docs.columns == documents.columns
        assert Counter(r["doc"] for r in docs.collect()) == left

    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == [*documents.columns, "copy"]
    taken = mix.collect()
    assert {r["doc"] for r in taken} == {"clean"} and max(r["copy"] for r in taken) <= 3
    words = sum(len(r["text"].split()) for r in docs.collect())
    assert abs(sum(len(r["text"].split()) for r in taken) - words) <= 900

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three lower-cased characters per language in
a bounded sample of labelled documents, spread evenly over each language.  The
model is one matrix of log probabilities (features x languages), small enough
to broadcast.  Scoring hashes a whole text's n-grams with numpy and sums their
matrix rows.

A text that is null or has no letter gets ``und`` with score 0, as does every
text when there was nothing to learn from.  Other texts get the most probable
language and its posterior probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bound_batches
from .common import text_slices

UNKNOWN = "und"
ORDERS = 3
FEATURES = 1 << 15
# Labelled documents to learn from, per language: the bound on the training sample.
SAMPLE_PER_LANGUAGE = 3000
_END = " "


@dataclass
class LanguageModel:
    """Languages and log probabilities: one row per feature and a last row of zeros."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts' n-grams, shape (orders, characters), and each text's start.

    N-grams that would run into the next text get the number ``FEATURES``.
    """
    joined = "".join(f"{_END}{t.lower()}{_END}" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(t.lower()) + 2 for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    found = np.full((ORDERS, len(codes)), FEATURES, np.int32)
    mixed = np.zeros(len(codes), np.uint64)
    for k in range(ORDERS):
        mixed[:len(codes) - k] = mixed[:len(codes) - k] * np.uint64(0x9E3779B97F4A7C15) + codes[k:] + np.uint64(1)
        number = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(49)
        np.copyto(found[k], number.astype(np.int32), where=left > k)
    return found, starts


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` documents; rows without a text or a language are left out.

    Each language contributes about ``sample_per_language`` documents, chosen
    by a hash of their id; a language with fewer contributes all.
    """
    bound_batches(labelled.sparkSession)
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(11)), 11).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((FEATURES + 1, 0), np.float32))
    share = F.lit(0)
    for lang, rows in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_per_language / rows)).otherwise(share)
    sample = known.where(F.col("draw") < share * float(1 << 53)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            langs = part.column(0).to_pylist()
            features, starts = ngram_features(part.column(1).to_pylist())
            for lang, cut in zip(langs, np.split(features, starts[1:], axis=1), strict=True):
                held = totals.setdefault(lang, np.zeros(FEATURES + 1, np.int64))
                held += np.bincount(cut.ravel(), minlength=FEATURES + 1)
        for lang, held in totals.items():
            seen = np.flatnonzero(held[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(held[seen])],
                ["lang", "feature", "n"])

    counts = (sample.mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = list(sizes)
    table = np.ones((FEATURES, len(languages)))
    table[counts["feature"].to_numpy(np.int64), counts["lang"].map(languages.index).to_numpy(np.int64)] \
        += counts["n"].to_numpy(np.float64)
    weights = np.zeros((FEATURES + 1, len(languages)), np.float32)
    weights[:-1] = np.log(table / table.sum(axis=0))
    prior = np.log(np.array([sizes[lang] for lang in languages]) / sum(sizes.values()))
    return LanguageModel(languages, prior, weights)


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    rows = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
    if rows:
        features, starts = ngram_features([texts[i] for i in rows])
        sums = np.zeros((len(rows), len(model.languages)))
        for order in features:
            for k in range(len(model.languages)):
                sums[:, k] += np.add.reduceat(model.weights[:, k][order], starts, dtype=np.float64)
        sums += model.prior
        best = sums.argmax(axis=1)
        posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        for i, b, p in zip(rows, best, posterior, strict=True):
            langs[i], scores[i] = model.languages[b], float(p)
    return langs, scores


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` of every document."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=1_000_000):
            langs, scores = classify(part.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"id {id_type}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose language the model can tell, all columns kept."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        held, out, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size > 1_000_000:
                out += classify(held, shared.value)[0]
                held, size = [], 0
        return pd.Series(out + classify(held, shared.value)[0], dtype=object)

    rows = docs.select(F.struct("*").alias("doc"), language(F.col(text_col)).alias("spoken"))
    return rows.where(F.col("spoken") != UNKNOWN).select("doc.*")

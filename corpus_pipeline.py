"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with all their columns; the last one also numbers the copies of each
document in the mix.  Stages are separated by written tables, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.llm.common import pin
from shelfprice.llm.decontaminate import drop_contaminated
from shelfprice.llm.exact_dedup import drop_exact_duplicates
from shelfprice.llm.language_id import drop_unidentified
from shelfprice.llm.mixing import take_mix
from shelfprice.llm.queries import MAX_BITS, MAX_REPEATS, SHINGLE_WORDS, SOURCE_WEIGHTS, language_model, read
from shelfprice.llm.simhash import drop_near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return drop_unidentified(docs, language_model(docs))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight, repeating documents of small sources."""
    return take_mix(docs, SOURCE_WEIGHTS, MAX_REPEATS)


STAGES = [
    ("language", known_languages),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmark", without_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

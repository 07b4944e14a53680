"""The text operators applied to a folder of tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import language_id, ngram_model, secret_scan
from .decontaminate import find_items
from .divergence import audit_sources
from .exact_dedup import duplicate_groups
from .importance import resample
from .language_id import LanguageModel
from .line_dedup import near_duplicate_lines
from .main_text import extract_main_text
from .mixing import mix_sources
from .simhash import near_duplicates
from .spans import Kind, counted, written
from .url_filter import judge_urls

SOURCE_WEIGHTS = [5, 2, 1]
MAX_REPEATS = 3
SHINGLE_WORDS = 4
MAX_BITS = 4
DRAWN_PERCENT = 5
# Documents whose id's checksum leaves remainder HELD_OUT are kept for testing.
HELD_OUT = 2
LANGUAGE_FOLDS = 4
MODEL_FOLDS = 7
# Verdict, host and path prefix.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == HELD_OUT


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the equal text that stays, the group's size and the text's digest."""
    return duplicate_groups(read(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's target and the words that the mix takes."""
    mixed = mix_sources(read(spark, folder, "documents"), SOURCE_WEIGHTS, MAX_REPEATS)
    return mixed.withColumn("taken", F.col("size") * F.col("times"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near duplicates."""
    linked = near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return linked.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def language_model(docs: DataFrame) -> LanguageModel:
    """A model learned from the documents that are not held out."""
    return language_id.train(docs.where(~held_out(LANGUAGE_FOLDS)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, the predicted language and its probability."""
    docs = read(spark, folder, "documents")
    found = language_id.identify(docs, language_model(docs))
    return found.withColumn("held_out", held_out(LANGUAGE_FOLDS))


def judged_pages(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict, from rules and a list of blocked URLs."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES, listed).drop("on_list")


def _span_digest(found: DataFrame, kinds: list[Kind]) -> DataFrame:
    """Counts per kind, a checksum of the spans with exact rules, and all spans."""
    return found.select("doc_id", *[counted(F.col("base"), k.name).alias(f"n_{k.name}") for k in kinds],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each format, and where they and other random strings stand."""
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _span_digest(secret_scan.find_secrets(docs, secret_scan.learn_ratios(docs)), secret_scan.FORMATS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and benchmark item that it holds: how many words differ."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per line of every document: its class of near-duplicate lines, its links and whether it stays."""
    return near_duplicate_lines(read(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability under token counts and under an n-gram model.

    Both are learned from the documents that are not held out.
    """
    docs = read(spark, folder, "documents")
    model = ngram_model.train(docs.where(~held_out(MODEL_FOLDS)))
    return (ngram_model.score(docs, model).withColumn("held_out", held_out(MODEL_FOLDS))
            .withColumn("train_tokens", F.lit(model.tokens).cast("long")))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article and that text's length."""
    return extract_main_text(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much its wording is like the benchmark's, and its rank among the drawn documents."""
    drawn = resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), DRAWN_PERCENT)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source: its distance to each other source, and the terms it uses more than its language."""
    return audit_sources(read(spark, folder, "documents"))

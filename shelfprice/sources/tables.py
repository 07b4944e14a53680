"""Readers for the input tables, each with its declared schema.

Reading with an explicit schema skips inference and makes every job see the
same column types, whatever writer produced the files.  Parquet readers keep
column pruning and filter pushdown, since the schema is only a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def retailers(spark, tables_dir):
    return read_table(spark, tables_dir, "retailers")


def search_terms(spark, tables_dir):
    return read_table(spark, tables_dir, "search_terms")


def brands(spark, tables_dir):
    return read_table(spark, tables_dir, "brands")


def captured_pages(spark, tables_dir):
    return read_table(spark, tables_dir, "captured_pages")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives as fewer splits than the cluster has cores.

    Card cleaning is many regular expressions per row, so it should run on
    every core.  A large input already arrives as many splits and is left
    alone; a few large files (one split each) are spread round-robin once.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the scan as it is
        return df
    return df.repartition(cores) if splits < cores else df


def card_feed(spark, tables_dir):
    return spread_small_scan(read_table(spark, tables_dir, "card_feed"))


def price_history(spark, tables_dir):
    """The stored history as written, ``scraped_at`` still ISO-8601 text."""
    return read_table(spark, tables_dir, "price_history")


def fit_columns(df: DataFrame, fields) -> DataFrame:
    """Project ``df`` onto ``fields`` (name, type): casts present columns, NULL for absent ones."""
    present = set(df.columns)
    return df.select([
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n) for n, t in fields])

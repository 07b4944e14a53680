"""Rebuilding a stored history under the current name rules.

Name rules change over the years, and so do the columns that older runs
derived from them.  A rebuild works them out anew from each row's title,
leaves out failure rows and repeats, and writes the result as a new version
beside the present one.  Readers take the newest complete version, so a
rebuild that is cut off changes nothing.  Rows that cannot be used are kept in
a quarantine table for each version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names as N
from ..functions.timefn import as_instant
from ..operators.cards import enrich
from ..operators.observations import UNKNOWN
from ..schema import TYPED_HISTORY_COLUMNS
from .history import clustered_for_write, typed_history
from .latest_table import _version_path, _versions

NAME_COLUMNS = ["sugar_class", "variant", "is_flavoured", "container", "pack", "pack_count", "total_litres"]


def under_current_rules(history: DataFrame) -> DataFrame:
    """Typed rows with every column that comes from the title worked out anew, and the price per litre with them.

    Rows without a title keep what they have.
    """
    kept = history.select("*", *[F.col(c).alias(f"_{c}") for c in NAME_COLUMNS])
    named = enrich(kept.withColumn("name", F.col("title")).withColumn("pack", N.card_pack(F.col("title"))))
    named = named.withColumn("pack", F.coalesce("pack", F.lit(UNKNOWN)))
    chosen = named.withColumns({c: F.when(F.col("title").isNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in NAME_COLUMNS})
    return (chosen.withColumn("unit_price", N.price_per_litre(F.col("base_price"), F.col("total_litres")))
            .select(*history.columns))


def rebuild_history(spark: SparkSession, rows: DataFrame, root: str) -> int:
    """Write ``rows`` rebuilt as the next version under ``root``; returns the version.

    ``rows`` is a history as it was stored, or the present version.  Rows
    equal in all columns become one with their number in ``copies``.
    """
    version = max(_versions(spark, root), default=0) + 1
    instant = as_instant(F.col("scraped_at"), isinstance(rows.schema["scraped_at"].dataType, T.StringType))
    usable = F.coalesce((F.col("status") == "OK") & instant.isNotNull(), F.lit(False))
    rows.filter(~usable).write.parquet(f"{quarantine_path(root, version)}-{uuid.uuid4().hex[:8]}")
    rebuilt = (under_current_rules(typed_history(rows.filter(usable)))
               .groupBy("obs_date", *TYPED_HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    # The version counts once Spark has marked the finished write.
    (clustered_for_write(rebuilt).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("obs_date").parquet(_version_path(root, version)))
    return version


def quarantine_path(root: str, version: int) -> str:
    """Start of the name of the folder with the rows that a version leaves out."""
    return f"{root.rstrip('/')}/quarantine/{version:06d}"


def read_rebuilt(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version: typed rows and ``copies``."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no rebuilt history under {root}")
    return spark.read.parquet(_version_path(root, versions[-1])).select(*TYPED_HISTORY_COLUMNS, "copies")

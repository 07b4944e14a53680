"""A history with an audit trail: every state it ever had stays readable.

Each batch of rows is a folder of its own, and a version is a short list of
the batches that make it up.  Appending or withdrawing a batch writes a new
list and never touches an old one or any rows.  A list counts once Spark has
marked its write as finished, so a write that fails midway leaves the last
version in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts as M
from ..operators.common import one_row_join
from ..schema import TYPED_HISTORY_SCHEMA
from .history import ok_for_storage, typed_history
from .latest_table import _version_path, _versions

LIST_SCHEMA = "batch string, action string, subject string"


class VersionedHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return _versions(self.spark, f"{self.root}/versions")

    def _batches(self, version: int) -> list[tuple[str, str, str]]:
        """The batches of a version, with what was last done and to which batch."""
        rows = self.spark.read.schema(LIST_SCHEMA).parquet(_version_path(f"{self.root}/versions", version)).collect()
        return [tuple(r) for r in rows]

    def _commit(self, batches: list[str], action: str, subject: str) -> int:
        version = max(self.versions(), default=0) + 1
        # A version without batches still tells what was done.
        rows = [(b, action, subject) for b in batches] or [(None, action, subject)]
        (self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(_version_path(f"{self.root}/versions", version)))
        return version

    def _present(self) -> list[str]:
        versions = self.versions()
        return [b for b, *_ in self._batches(versions[-1]) if b is not None] if versions else []

    def append(self, rows: DataFrame, name: str) -> int:
        """Add the OK rows of a batch; returns the version that has them."""
        batch = f"{name}-{uuid.uuid4().hex[:8]}"
        typed_history(ok_for_storage(rows)).drop("obs_date").write.parquet(f"{self.root}/batches/{batch}")
        return self._commit([*self._present(), batch], "append", name)

    def withdraw(self, name: str) -> int:
        """Leave out every batch of this name from now on; returns the version without it."""
        kept = [b for b in self._present() if b.rpartition("-")[0] != name]
        return self._commit(kept, "withdraw", name)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest."""
        version = version or max(self.versions(), default=0)
        paths = [f"{self.root}/batches/{b}" for b, *_ in (self._batches(version) if version else []) if b is not None]
        if not paths:
            return self.spark.createDataFrame([], TYPED_HISTORY_SCHEMA)
        return self.spark.read.schema(TYPED_HISTORY_SCHEMA).parquet(*paths)

    def log(self) -> DataFrame:
        """One row per version: what was done to which batch, its rows, products and compared formats."""
        out = self.spark.createDataFrame([], "version int, action string, batch string, rows long, products long, formats long")
        for version in self.versions():
            _, action, subject = self._batches(version)[0]
            history = self.read(version)
            latest = M.latest_rows(history, needed=[]).agg(F.count(F.lit(1)).alias("products"))
            spread = M.sugar_tax_spread(history).agg(F.count(F.lit(1)).alias("formats"))
            counts = one_row_join(one_row_join(history.agg(F.count(F.lit(1)).alias("rows")), latest), spread)
            out = out.unionByName(counts.select(F.lit(version).alias("version"), F.lit(action).alias("action"),
                                                F.lit(subject).alias("batch"), "rows", "products", "formats"))
        return out

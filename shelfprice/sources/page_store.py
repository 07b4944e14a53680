"""The pages of every run ever delivered, as parsed, so that a run can be admitted again as a whole.

Admission depends on all pages of a run.  When a page is captured again, or a
run's pages arrive in several batches, the run needs its other pages too.  So
each delivery's parse results (cards and page facts, no bodies) are kept in a
folder of their own beside the history, and a small index lists the runs of
each delivery.  A delivery counts once the index lists it; what a crash leaves
behind is never read.

Of several versions of a page one is in force: a page that was read outranks a
failed one, then the version that came last.  A version delivered again keeps
its first place, so repeating an old delivery changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.html_cards import PARSED_SCHEMA, parse_pages
from ..operators.pages import ParsedPages
from ..session import path_exists, work_dir

INDEX_SCHEMA = "run_id bigint, delivery string"
VERSION = ["page_id", "http_status", "error_type", "body_hash"]


class PageStore:
    def __init__(self, spark: SparkSession, history_path: str):
        self.spark = spark
        self.root = history_path.rstrip("/") + "_pages"
        self.index_root = history_path.rstrip("/") + "_page_runs"

    def _index(self) -> DataFrame:
        """Runs and the deliveries that hold pages of them."""
        if not path_exists(self.spark, self.index_root):
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.index_root)

    def _read(self, deliveries: list[str]) -> DataFrame:
        parts = [self.spark.read.schema(PARSED_SCHEMA).parquet(f"{self.root}/{name}").withColumn("delivery", F.lit(name))
                 for name in deliveries]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def deliver(self, pages: DataFrame) -> ParsedPages:
        """Keep these pages, and return the pages in force of every run they belong to.

        The driver learns the names of the deliveries that hold one of these
        runs, which are as many as the times its pages were captured.
        """
        index = self._index()
        newest = index.agg(F.max("delivery")).first()[0]
        name = f"{int(newest.split('-')[0]) + 1 if newest else 1:08d}-{uuid.uuid4().hex[:8]}"
        parse_pages(pages).write.parquet(f"{self.root}/{name}")
        new = self._read([name])
        runs = new.select("run_id").distinct()
        earlier = sorted(r[0] for r in index.join(runs, "run_id", "left_semi").select("delivery").distinct().collect())
        runs.withColumn("delivery", F.lit(name)).coalesce(1).write.mode("append").parquet(self.index_root)
        if not earlier:
            return ParsedPages(parsed=new.drop("delivery"))
        together = work_dir(self.spark, "pages-in-force")
        in_force(self._read([*earlier, name]).join(runs, "run_id", "left_semi")).write.parquet(together)
        return ParsedPages(parsed=self.spark.read.schema(PARSED_SCHEMA).parquet(together))


def in_force(parsed: DataFrame) -> DataFrame:
    """The rows of each page's version in force, from parse results of several deliveries."""
    readable = (F.col("http_status") == 200) & F.col("has_body") & F.col("parse_error").isNull()
    versions = (parsed.filter("is_page").groupBy(*VERSION)
                .agg(F.min("delivery").alias("delivery"), F.max(F.coalesce(readable, F.lit(False))).alias("_read")))
    # Two versions of a page in one delivery are ordered by their content, so that the choice is always the same.
    order = [F.desc("_read"), F.desc("delivery"), F.desc("http_status"), F.desc("body_hash"), F.desc("error_type")]
    chosen = (versions.withColumn("_rank", F.row_number().over(Window.partitionBy("page_id").orderBy(*order)))
              .filter("_rank = 1").select("page_id", "delivery"))
    return parsed.join(chosen, ["page_id", "delivery"], "left_semi").drop("delivery")

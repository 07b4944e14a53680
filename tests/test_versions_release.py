"""The history's audit trail and the open-data release, on small rows made up for the test and on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.sources.versions import VersionedHistory
from tests.conftest import assert_same_rows, tables_dir
from tests.test_price_moves import history


def test_every_version_stays_readable(spark, tmp_path):
    versions = VersionedHistory(spark, str(tmp_path / "history"))
    assert versions.read().count() == 0 and versions.log().count() == 0
    full, zero = history(spark, ("r", "f", 0, 2.0, "full", None), ("r", "f", 0, 2.0, "full", None)), history(
        spark, ("r", "z", 1, 1.0, "zero", None))
    versions.append(full, "one")
    versions.append(zero, "two-2")
    with pytest.raises(Exception, match="lost"):
        versions.append(zero.withColumn("title", F.raise_error(F.lit("lost")).cast("string")), "three")
    versions.withdraw("one")
    versions.withdraw("two-2")
    assert sorted(map(tuple, versions.log().collect())) == [
        (1, "append", "one", 2, 1, 0), (2, "append", "two-2", 3, 2, 1), (3, "withdraw", "one", 1, 1, 0),
        (4, "withdraw", "two-2", 0, 0, 0)]


def test_release_has_the_observations_of_all_runs_without_texts(spark):
    path = tables_dir("sf0.01")
    release = jobs.open_data_release(spark, path)
    records = jobs.run_records(spark, path).filter("status = 'OK'")
    shared = [c for c in release.columns if c in records.columns and c != "source_url"]
    assert_same_rows(release.select(*shared).collect(), records.select(*shared).collect())
    assert not {"title", "clubcard_price_text", "html"} & set(release.columns)
    pages = spark.read.parquet(f"{path}/captured_pages.parquet")
    joined = release.join(pages.select("page_id", F.col("run_id").alias("r"), F.col("query").alias("q"), "page_url"), "page_id")
    assert joined.filter("r = run_id and q = query").count() == records.count()
    assert joined.filter("source_url like '/%' or not contains(lower(page_url), source_domain)").count() == 0

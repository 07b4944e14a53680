"""Captured pages stored as one HTML file per page, plus a manifest table.

A capture job that saves raw responses to files keeps a manifest with one
row per fetched page: the page columns of ``captured_pages`` without the
body, and ``file_name``, the name of the file holding the body (NULL when the
fetch failed).  ``read_page_files`` turns both into the ``captured_pages``
shape, so every page job can run on them unchanged.

Bodies are read whole (``wholetext``), one row per file, with the file's path
from the ``_metadata`` column.  The manifest is joined to the bodies on the
file name: a manifest of bounded size is broadcast so that bodies never move;
beyond the bound the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CAPTURED_PAGES_SCHEMA

PAGE_COLUMNS = CAPTURED_PAGES_SCHEMA.fieldNames()


def _file_name(path_col):
    return F.element_at(F.split(path_col, "/"), -1)


def read_page_files(spark: SparkSession, html_path: str, manifest: DataFrame) -> DataFrame:
    """Pages with their bodies, in the ``captured_pages`` columns.

    Pages whose file is named and present get its text; pages without a file
    (failed fetches) or whose file is missing keep NULL html.  Bodies meet the
    manifest in an inner join (the manifest broadcast when its size allows);
    the pages without a body are found by an anti join against a listing of
    file names, which reads no file contents.
    """
    bodies = (spark.read.text(html_path, wholetext=True)
              .select(F.col("value").alias("html"),
                      _file_name(F.col("_metadata.file_path")).alias("_file")))
    meta = manifest.select(*[c for c in PAGE_COLUMNS if c != "html"], F.col("file_name").alias("_file"))
    with_body = bodies.join(meta, "_file", "inner")
    present = (spark.read.format("binaryFile").load(html_path)
               .select(_file_name(F.col("path")).alias("_file")))
    without_body = meta.join(present, "_file", "left_anti").withColumn("html", F.lit(None).cast("string"))
    out = with_body.unionByName(without_body)
    return out.select(*[F.col(c).cast(CAPTURED_PAGES_SCHEMA[c].dataType) for c in PAGE_COLUMNS])

"""Helpers shared by the operators: one-row joins and global numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "pos",
                one_task: bool = False, as_type: str = "int") -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be a total order.

    With ``one_task``, for tables with one row per format, the rows are
    numbered by a plain ``row_number`` window.  Otherwise no task receives all
    rows: the rows are range-partitioned and sorted, tagged
    with their partition and in-partition row number, and pinned with a reliable
    checkpoint so that the tags stay fixed.  Each partition's offset is the
    number of rows before it, a table with one row per partition.
    """
    if one_task:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(as_type))
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _ROW_BITS))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(name, (F.col("_off") + local + 1).cast(as_type))
            .drop("_rid", "_part", "_off"))


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of ``right``, an aggregate with exactly one row, to every row."""
    return (left.withColumn("_one", F.lit(1))
            .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one"))

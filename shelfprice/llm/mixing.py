"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed pseudo-random order.  A
document's virtual finish time is the number of words its source has sent up
to and including it, divided by the source's target.  Serving documents in
order of finish time until the total budget is spent gives each source its
share.  A source whose target exceeds its size starts over, up to
``max_repeats`` rounds in all.  No document is served once its source has
reached its target.

Running sums never put a source into one task: documents are cut into slices
by their shuffled position and only the slices' sums are accumulated.  Finish
times advance evenly with the words served, so equal slices of virtual time
are an even range partitioning, and the cut is found inside one slice.

A null text has no words; documents without words are never taken.  A null
source is a source of its own and comes last.  An empty table gives an empty
result.  The same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, pin

# Rows that one task may order at a time.
SLICE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Words to take from each source; ``sizes`` has ``source`` and ``source_size``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share the sum of all sizes.  No target exceeds ``max_repeats`` times its
    source; what is above is shared again by weight among the others.

    Sources are taken in ascending order of limit per weight: each is at its
    limit exactly if an even share of what is left would exceed it.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes
              .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(pattern, (F.col("place") - 1) % len(weights) + 1))
              .withColumn("most", F.col("source_size") * float(max_repeats))
              .withColumn("ratio", F.col("most") / F.col("weight"))
              .withColumn("all_words", F.sum("source_size").over(everything).cast("double"))
              .withColumn("all_weight", F.sum("weight").over(everything)))
    left = ranked.withColumn("rest", F.col("all_words") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
                 .withColumn("rest_weight", F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    marked = left.withColumn("full", F.col("most") * F.col("rest_weight") <= F.col("weight") * F.col("rest"))
    free = F.when(~F.col("full"), F.col("weight"))
    level = (F.col("all_words") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything),
                                             F.lit(0.0))) / F.sum(free).over(everything)
    return marked.withColumn("target", F.when(F.col("full"), F.col("most"))
                             .otherwise(F.col("weight") * level)) \
                 .select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: list[float], max_repeats: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7) -> DataFrame:
    """One row per document: id, size in words, its source's size and target, and times taken."""
    sized = pin(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
                            .cast("long").alias("size"))
                .withColumn("row", F.monotonically_increasing_id())
                .withColumn("place", F.xxhash64("id", F.lit(seed))), "document-sizes")
    rows = sized.count()
    slices = rows // SLICE_ROWS + 1
    sized = sized.withColumn("slice", F.floor((F.shiftrightunsigned("place", 11) / float(1 << 53)) * slices)) \
                 .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats) \
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    starts = (sized.groupBy("key", "slice").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(
                  Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .join(targets.drop("source"), "key").drop("words"))
    inside = Window.partitionBy("key", "slice").orderBy("place", "row")
    queued = pin(sized.withColumn("sent", F.sum("size").over(inside))
                 .join(starts, ["key", "slice"])
                 .select("id", "row", "place", "size", "source_size", "target",
                         (F.col("sent") + F.col("before")).alias("sent")), "queued-documents")
    cut = _budget_cut(queued, max_repeats, slices)
    served = F.lit(0)
    for turn in range(max_repeats):
        words = F.col("sent") + turn * F.col("source_size")
        finish = words / F.col("target")
        in_time = F.lit(True) if cut is None else F.struct(
            finish.alias("finish"), "place", "row", F.lit(turn).alias("turn")) < F.struct(
            F.lit(cut["finish"]).alias("finish"), F.lit(cut["place"]).alias("place"),
            F.lit(cut["row"]).alias("row"), F.lit(cut["turn"]).alias("turn"))
        served = served + F.when(in_time & _starts_in_time(words) & (F.col("size") > 0) & (F.col("target") > 0), 1) \
                           .otherwise(0)
    return queued.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         served.alias("times"))


def _starts_in_time(words: Column) -> Column:
    """Whether a turn, at whose end its source has sent ``words``, starts before the source's target."""
    return words - F.col("size") < F.col("target")


def _budget_cut(queued: DataFrame, max_repeats: int, slices: int):
    """The first turn in order of finish time that the total budget no longer pays for, or None."""
    turns = (queued.where("size > 0 and target > 0")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .withColumn("words", F.col("sent") + F.col("turn") * F.col("source_size"))
             .where(_starts_in_time(F.col("words")))
             .withColumn("finish", F.col("words") / F.col("target"))
             .withColumn("step", F.floor(F.least(F.col("finish"), F.lit(2.0)) * slices)))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    step = (turns.groupBy("step").agg(F.sum("size").alias("words"))
            .withColumn("served", F.sum("words").over(Window.orderBy("step")))
            .where(F.col("served") > budget).orderBy("step").limit(1).collect())
    if not step:
        return None
    before = step[0]["served"] - step[0]["words"]
    order = ["finish", "place", "row", "turn"]
    return (turns.where(F.col("step") == step[0]["step"])
            .withColumn("served", F.sum("size").over(Window.orderBy(*order)) + before)
            .where(F.col("served") > budget).orderBy(*order).limit(1).collect()[0])


def take_mix(docs: DataFrame, weights: list[float], max_repeats: int = 3, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """The mixed documents themselves: each row as often as it is taken, numbered by ``copy`` from 1."""
    mix = mix_sources(docs, weights, max_repeats, id_col, text_col, source_col, seed)
    taken = mix.where("times > 0").select(F.col(id_col).alias("taken_id"), "times").dropDuplicates(["taken_id"])
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(taken, F.col(f"doc.{id_col}").eqNullSafe(F.col("taken_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("doc.*", "copy"))

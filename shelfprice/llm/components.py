"""Connected components of a link table, by repeated hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import pin, shuffled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``links`` (``a``, ``b``).

    In each round every node points to its smallest neighbour, pointers are
    followed twice, and the links between different targets are the next
    round's input.  All but locally smallest nodes vanish in a round, so
    the rounds grow with the logarithm of the longest chain.  An empty table
    gives an empty result; links from a node to itself are ignored.
    """
    links = pin(links.where("a <> b").select("a", "b"), "links")
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        hooks = pin(hooks, "hooks")
        twice = hooks.join(shuffled(hooks.select(F.col("a").alias("to"), F.col("to").alias("next"))), "to", "left")
        step = pin(twice.select("a", F.coalesce("next", "to").alias("to")), "pointers")
        if found is None:
            found = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = found.join(shuffled(step.withColumnRenamed("a", "root")), "root", "left")
            found = pin(moved.select("node", F.coalesce("to", "root").alias("root")), "components")
        links = pin(links.join(shuffled(step.select("a", F.col("to").alias("ra"))), "a")
                    .join(shuffled(step.select(F.col("a").alias("b"), F.col("to").alias("rb"))), "b")
                    .where("ra <> rb")
                    .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
                    "links")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found

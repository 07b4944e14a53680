"""Secret scanning: fixed formats, and Markov models that tell random strings from identifiers.

Passwords and tokens in assignments, access keys and long hex strings have
formats of their own.  Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers: the sum of log
ratios of their transition probabilities says which is likelier.  Both are
learned from a bounded sample of documents, in which strings inside spans of a
fixed format are labelled random and all others ordinary.

A null or empty text has no spans; a table without documents gives an empty
result, and without any labelled string the models are even and add no span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import SPAN, Kind, add_spans, clear_of

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = [
    Kind("assign", ASSIGNED, lambda v: F.length(F.regexp_extract(v, ASSIGNED, 2)) >= 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    Kind("hex", r"[0-9a-f]{24,}+"),
]

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]"
# Strings shorter than this hold too little to tell random from ordinary.
SHORTEST = 16
RANDOM = Kind("random", _STRING + f"{{{SHORTEST},}}+")
# Documents to learn from: the bound on the training sample.
SAMPLE_DOCUMENTS = 5000
# How many times likelier than the samples' share of random strings a string must be to count.
MARGIN = 1000.0


def find_secrets(docs: DataFrame, ratios: str, into: str = "spans", text_col: str = "text") -> DataFrame:
    """Add two arrays of spans: ``base`` (fixed formats) and ``into`` (these and random strings)."""
    scanned = add_spans(add_spans(docs, FORMATS, "base", text_col), [RANDOM], "strings", text_col)
    added = F.filter(clear_of(F.col("strings"), F.col("base")), lambda s: log_ratio(s["value"], ratios) > 0)
    placed = F.transform(added, lambda s: s.withField("rank", F.lit(len(FORMATS))))
    return scanned.withColumn(into, F.array_sort(F.concat("base", placed.cast(f"array<{SPAN}>")))).drop("strings")


def log_ratio(value: Column, ratios: str) -> Column:
    """Log odds that ``value`` is random, by the table from ``learn_ratios``."""
    table = F.split(F.lit(ratios), ",").cast("array<double>")
    wide = len(SYMBOLS)

    def symbol(place: Column) -> Column:
        return F.instr(F.lit(SYMBOLS), F.substring(value, place, F.lit(1)))

    return F.aggregate(
        F.sequence(F.lit(2), F.length(value)), F.element_at(table, F.lit(1)),
        lambda total, i: total + F.element_at(table, (symbol(i - 1) - 1) * wide + symbol(i) + 1))


def learn_ratios(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample: int = SAMPLE_DOCUMENTS) -> str:
    """The log odds of a string being random before it is read, then one log ratio per transition."""
    share = min(1.0, sample / max(1, docs.count()))
    drawn = (docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(3)), 11).alias("draw"))
             .where(F.col("draw") < share * float(1 << 53)).select("text"))
    strings = (add_spans(drawn, FORMATS, "base")
               .withColumn("string", F.explode(F.regexp_extract_all(
                   "text", F.lit(_STRING + "{8,}+"), F.lit(0))))
               .select("string", F.exists("base", lambda s: s["value"].contains(F.col("string"))).alias("random")))
    steps = F.transform(F.sequence(F.lit(0), F.length("string") - 1), lambda i: F.substring(
        F.col("string"), i, F.when(i == 0, 0).otherwise(2)))
    counts = {(r["random"], r["step"]): r["count"] for r in
              strings.select("random", F.explode(steps).alias("step")).groupBy("random", "step").count().collect()}
    wide = len(SYMBOLS)
    odds = (counts.get((True, ""), 0) + 1) / (counts.get((False, ""), 0) + 1)
    table = [math.log(min(odds, 1.0) / MARGIN)]
    for a in SYMBOLS:
        sums = [sum(counts.get((kind, a + b), 0) + 1 for b in SYMBOLS) for kind in (True, False)]
        table += [math.log((counts.get((True, a + b), 0) + 1) / sums[0])
                  - math.log((counts.get((False, a + b), 0) + 1) / sums[1]) for b in SYMBOLS]
    assert len(table) == wide * wide + 1
    return ",".join(f"{x:.4f}" for x in table)

"""Spans of text found by patterns, as arrays inside the document's own row.

Positions count code points and the end is exclusive.  Patterns must not match
the empty string.  Groups that repeat are written with possessive quantifiers,
so that matching a very long run needs no stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


@dataclass(frozen=True)
class Kind:
    """A kind of span: leftmost, non-overlapping matches of ``pattern`` that pass ``keep``.

    ``needs`` is a literal without which a text cannot match; it spares most
    texts the search.
    """

    name: str
    pattern: str
    keep: Callable[[Column], Column] = lambda value: F.lit(True)
    needs: str = ""


def add_spans(docs: DataFrame, kinds: list[Kind], into: str, text_col: str = "text") -> DataFrame:
    """Add an array of spans, ordered by start and then by kind as listed.

    The text between matches (``split``) and the matches themselves alternate,
    so a running sum of their lengths gives the positions.
    """
    text = F.col(text_col)
    none = F.lit(None).cast("array<string>")
    out = docs
    for rank, kind in enumerate(kinds):
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        out = out.withColumn(f"_m{rank}", F.when(text.contains(kind.needs), matches) if kind.needs else matches)
    for rank, kind in enumerate(kinds):
        hits = F.col(f"_m{rank}")
        out = out.withColumn(f"_p{rank}", F.when(F.size(hits) > 0, F.split(text, kind.pattern, -1)).otherwise(none))
    columns = []
    for rank, kind in enumerate(kinds):
        placed = F.expr(f"""
            aggregate(sequence(0, size(_m{rank}) - 1),
                named_struct('at', 0, 'found', cast(array() as array<{SPAN}>)),
                (s, i) -> named_struct(
                    'at', s.at + length(_p{rank}[i]) + length(_m{rank}[i]),
                    'found', concat(s.found, array(named_struct(
                        'start', s.at + length(_p{rank}[i]), 'rank', {rank}, 'kind', '{kind.name}',
                        'end', s.at + length(_p{rank}[i]) + length(_m{rank}[i]),
                        'value', _m{rank}[i])))),
                s -> s.found)""")
        kept = _kept(placed, kind)
        columns.append(F.when(F.col(f"_p{rank}").isNotNull(), kept).otherwise(F.array().cast(f"array<{SPAN}>")))
    out = out.withColumn(into, F.array_sort(F.concat(*columns)))
    return out.drop(*[f"_{c}{rank}" for c in "mp" for rank in range(len(kinds))])


def _kept(spans: Column, kind: Kind) -> Column:
    return F.filter(spans, lambda s: kind.keep(s["value"]))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def clear_of(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the ``others``."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))

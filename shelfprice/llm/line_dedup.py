"""Near-duplicate lines by edit distance, with a segment-partition join.

Lines are linked when at most ``max_edits`` characters are inserted, deleted or
replaced.  If a line is cut into ``max_edits + 1`` segments, any line linked to
it holds one of them unchanged, near the segment's own place.  So every
distinct line is indexed by its segments, with length and segment number, and
probes the index of each length that a link allows with the few substrings that
can line up.  Pairs that meet are verified by a banded bit-parallel edit distance.

Segments of lines shorter than ``min_chars`` say too little.  These lines are
few once equal ones are merged, and meet by what is left of them after up to
``max_edits`` deletions, which any two linked lines have in common.  Linked lines
form a class; the first line of a class (smallest id, then line number) stays.
A null text is one empty line.  Rows with a repeated id are separate rows with
the same line numbers.  An empty table gives an empty result.

Equal lines are recognised by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import attach_groups, pin, shuffled
from .components import connected_components


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and size of a segment of a line of that length; later segments are the longer ones."""
    size, longer = F.floor(length / parts), length % parts
    start = 1 + number * size + F.greatest(F.lit(0), number - parts + longer)
    return start.cast("int"), (size + F.when(longer >= parts - number, 1).otherwise(0)).cast("int")


def segment_keys(code: Column, length: Column, max_edits: int) -> Column:
    """The keys under which a line is indexed; ``code`` holds its characters in four bytes each."""
    parts, keys = max_edits + 1, []
    for number in range(parts):
        start, size = _segment(length, number, parts)
        keys.append(_key(code, length, number, start, size))
    return F.array(*keys)


def _key(code: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(number), F.substring(code, start * 4 - 3, size * 4))


def probe_keys(code: Column, full_length: Column, max_edits: int, min_chars: int) -> Column:
    """The keys of every equally long or shorter line that can be within ``max_edits``.

    With ``number`` segments before it and the rest behind, an unchanged segment is moved by no more
    edits than either side has segments.
    """
    parts, keys = max_edits + 1, []
    for shorter in range(max_edits + 1):
        length = full_length - shorter
        for number in range(parts):
            start, size = _segment(length, number, parts)
            behind = parts - 1 - number
            for move in range(max(-number, shorter - behind), min(number, shorter + behind) + 1):
                keys.append(F.when(length >= min_chars, _key(code, length, number, start + move, size)))
    return F.array_compact(F.array(*keys))


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _common_start(a: str, b: str) -> str:
    """SQL for how many characters two strings share at the start, by bisection."""
    return _let("most", f"least(length({a}), length({b}))", f"""aggregate(
        transform(sequence(cast(log2(most + 1) as int), 0, -1), k -> shiftleft(1, k)), 0,
        (n, step) -> if(n + step <= most and substring({a}, n + 1, step) = substring({b}, n + 1, step),
                        n + step, n))""")


def within_edits(x: str, y: str, max_edits: int) -> Column:
    """Whether the strings in columns ``x`` and ``y`` are at most ``max_edits`` edits apart.

    Equal starts and ends are cut off first.  Then one bit per diagonal of the
    band says whether it can be reached with at most d edits, for every d; each
    character of ``x`` updates all of them by shifts and masks.
    """
    band, full = 2 * max_edits + 1, (1 << (2 * max_edits + 1)) - 1
    same = " | ".join(f"if(coalesce(get(t.x, i) = get(t.y, i + {k - max_edits}), false), {1 << k}, 0)"
                      for k in range(band))
    begin = ", ".join(f"'r{d}', {sum(1 << (max_edits + j) for j in range(d + 1))}" for d in range(max_edits + 1))
    steps, before = [], ""
    for d in range(max_edits + 1):
        reach = f"(r.r{d} & m)"
        if d:
            reach = f"(({reach} | r.r{d - 1} | shiftright(r.r{d - 1}, 1) | shiftleft({before}, 1)) & {full})"
        steps.append(f"'r{d}', {reach}")
        before = reach
    reached = f"""aggregate(
        if(size(t.x) = 0, cast(array() as array<int>), sequence(0, size(t.x) - 1)),
        named_struct({begin}),
        (r, i) -> if(r.r{max_edits} = 0, r, {_let("m", same, f"named_struct({', '.join(steps)})")}),
        r -> r.r{max_edits})"""
    close = f"""if(abs(size(t.y) - size(t.x)) <= {max_edits},
        ({reached} & shiftleft(1, size(t.y) - size(t.x) + {max_edits})) <> 0, false)"""
    letters = ", ".join(f"'{c}', filter(split(substring(p.{c}, e + 1), ''), c -> c <> '')" for c in "xy")
    tails = f"'x', reverse(substring({x}, s + 1)), 'y', reverse(substring({y}, s + 1))"
    trimmed = _let("s", _common_start(x, y), f"named_struct({tails})")
    return F.expr(_let("p", trimmed, _let("t", _let(
        "e", _common_start("p.x", "p.y"), f"named_struct({letters})"), close)))


def _keyed(lines: DataFrame, max_edits: int, min_chars: int, *carried: str) -> tuple[DataFrame, DataFrame]:
    """Probes and index: one row per key of each line, with its hash and the ``carried`` columns."""
    coded = (lines.withColumn("code", F.encode("line", "UTF-32"))
             .withColumn("size", (F.octet_length("code") / 4).cast("int")).where(F.col("size") >= min_chars))
    probes = coded.select("h", "size", *carried, F.explode(
        probe_keys(F.col("code"), F.col("size"), max_edits, min_chars)).alias("key"))
    index = coded.select("h", "size", *carried, F.explode(
        segment_keys(F.col("code"), F.col("size"), max_edits)).alias("key"))
    return probes, index.toDF(*[f"{c}_b" for c in index.columns])


def _short_links(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The links in which a line is shorter than ``min_chars``."""
    left = F.array("line")
    for _ in range(max_edits):  # place 0 deletes nothing
        left = F.array_distinct(F.flatten(F.transform(left, lambda s: F.transform(
            F.sequence(F.lit(0), F.length(s)),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))))
    short = (lines.where(F.length("line") < min_chars + max_edits).select("h", "line").distinct()
             .select("h", "line", F.explode(left).alias("key")))
    pairs = (short.join(shuffled(short.toDF("h_b", "line_b", "key")), "key")
             .where((F.col("h") < F.col("h_b"))
                    & (F.least(F.length("line"), F.length("line_b")) < min_chars))
             .select("h", "line", "h_b", "line_b").distinct())
    return pairs.where(within_edits("line", "line_b", max_edits)).select(F.col("h").alias("a"), F.col("h_b").alias("b"))


def linked_lines(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Pairs ``a``, ``b`` of hashes of different lines within ``max_edits``; ``lines`` has ``line``.

    Most lines share no segment with another.  Those that do are found first, by
    hashes alone: the probing lines, then the lines they meet by their keys.  A
    key stands for lines other than the probing one if the smallest or the
    largest hash under it differs, so copies of a line add nothing.  Only the
    texts found are joined, with the edit distance as a condition of the join,
    so that nothing but links comes out.
    """
    lines = lines.withColumn("h", F.xxhash64("line"))
    probes, index = _keyed(lines, max_edits, min_chars)
    held = index.groupBy(F.col("key_b").alias("key")).agg(F.min("h_b").alias("low"), F.max("h_b").alias("high"))
    probing = pin(probes.select("h", "key").join(held.hint("shuffle_hash"), "key").where("h <> low or h <> high")
                  .select("h", "key").distinct(), "keys-of-probing-lines")
    keys = probing.select(F.col("key").alias("key_b")).distinct()
    met = index.select("h_b", "key_b").join(shuffled(keys), "key_b", "left_semi").select("h_b")
    sharing = probing.select("h").union(met).distinct()
    texts = pin(lines.join(shuffled(sharing), "h", "left_semi").select("h", "line").distinct(), "lines-sharing-segments")
    probes, index = _keyed(texts, max_edits, min_chars, "line")
    linked = ((probes["key"] == index["key_b"]) & within_edits("line", "line_b", max_edits)
              & F.expr("size > size_b or (size = size_b and h < h_b)"))
    return (probes.join(index.hint("shuffle_hash"), linked)
            .select(F.col("h").alias("a"), F.col("h_b").alias("b")).distinct()
            .unionByName(_short_links(lines, max_edits, min_chars)))


def near_duplicate_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line: id, ``line_no`` from 0, its class, how many different lines it links to, whether it stays.

    A class is named by its first line (``class_id``, ``class_line``).
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)).alias("line_no", "line"))
    places = pin(lines.select("id", "line_no", F.xxhash64("line").alias("h"))
                 .withColumn("row", F.monotonically_increasing_id()), "lines")
    links = pin(linked_lines(lines.select("line"), max_edits, min_chars), "line-links")
    degree = links.select(F.explode(F.array("a", "b")).alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("links"))
    classes = connected_components(links).withColumnRenamed("node", "h").join(shuffled(degree), "h")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "line_no", "row"))
    counted = (places.groupBy("h").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
               .join(shuffled(classes), "h", "left").withColumn("root", F.coalesce("root", "h")))
    counted = pin(counted, "distinct-lines")
    heads = counted.groupBy("root").agg(F.min("first").alias("head"))
    groups = counted.join(shuffled(heads), "root").select("h", "copies", "head", F.coalesce("links", F.lit(0)).alias("links"))
    return attach_groups(places, groups, "h", "copies", places.count()).select(
        F.col("id").alias(id_col), "line_no", F.col("head.id").alias("class_id"),
        F.col("head.line_no").alias("class_line"), "links", (F.col("row") == F.col("head.row")).alias("kept"))

"""URL filtering by host-and-path rules and by a list of URLs.

The list is held as a blocked Bloom filter: a URL sets three bits of one
64-bit word, so testing a URL reads a single word.  Only URLs that the filter
lets through join the list itself, which removes the false positives.

Canonical form, for comparing with the list: lower-case host without a leading
``www.`` or ``m.``, then the path without trailing slashes; scheme, query and
fragment do not count.  A null URL, or one without ``://``, has an empty host
and path and matches neither a rule nor the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, pin

# Words of the filter: one per two listed URLs, at most this many (32 MB as a table).
MAX_WORDS = 1 << 20


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """The form in which URLs are compared; null where there is no host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.when(url_host(url) != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the rules (verdict, host, path prefix) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, on_host, on_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on_host) | host.endswith("." + on_host)) & path.startswith(on_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"),
                                      F.lit(on_host + on_path).alias("rule"))).otherwise(found)
    return found


def _word(key: str, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(xxhash64({key}, 1) & 63 as int))"
                  f" | shiftleft(1L, cast(xxhash64({key}, 1) >>> 6 & 63 as int))"
                  f" | shiftleft(1L, cast(xxhash64({key}, 1) >>> 12 & 63 as int))")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame,
               id_col: str = "page_id", url_col: str = "url", listed_col: str = "url") -> DataFrame:
    """Id, host, path, the rule that fits (or null) and the verdict of every page.

    Without a rule, a page is blocked if its canonical URL is that of a URL in
    ``listed``, and allowed otherwise.
    """
    known = pin(listed.select(canonical_url(F.col(listed_col)).alias("address"))
                .where("address is not null").distinct(), "listed-urls")
    words = min(MAX_WORDS, known.count() // 2 + 1)
    bloom = known.groupBy(_word("address", words).alias("word")).agg(F.bit_or(_mask("address")).alias("bits"))
    judged = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
              .select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                      canonical_url(F.col("url")).alias("address"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    tested = (judged.withColumn("word", F.when(F.col("fit").isNull(), _word("address", words)))
              .join(F.broadcast(bloom), "word", "left")
              .withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(_mask("address")) == _mask("address"),
                                              F.lit(False)))
              .drop("word", "bits"))
    passed = tested.where("not maybe").withColumn("on_list", F.lit(False))
    checked = (tested.where("maybe").join(known.withColumn("hit", F.lit(True)), "address", "left")
               .withColumn("on_list", F.col("hit").isNotNull()).drop("hit"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("on_list"), "block").otherwise("allow"))
    return passed.unionByName(checked).select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
        verdict.alias("verdict"), "on_list")

"""Column expressions that read a product card's title.

Every rule here is a native Spark expression (regular expressions, substring
tests, casts), so enrichment stays inside whole-stage code generation and
never crosses into Python.  Keyword rules are plain data and can be replaced
by callers; the defaults are the product-name rules of the capture job.

Patterns use Java regular expressions.  ``(?U)`` makes ``\\s`` and ``\\b``
Unicode-aware, so a no-break space counts as white space; digits are spelled
``[0-9]`` so that only ASCII digits are read as numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import round_exact

# Text removed from a card's data-testid to leave its SKU.
CARD_TESTID_PREFIX = "ProductCardWrapper-"

# Shelf price: a euro sign, at most one white-space character, digits, a dot
# and exactly two digits.  The leftmost such place wins.
PRICE_PATTERN = r"(?U)€\s?([0-9]+\.[0-9]{2})"
# Pack text: the first parenthesised part with at least one character inside.
PACK_PATTERN = r"\(([^)]+)\)"
# Units per pack: "twin pack" means two, else a number followed by "pack".
TWIN_PATTERN = r"(?iU)twin\s*pack"
COUNT_PATTERN = r"(?iU)([0-9]+)\s*pack"
# Unit size: digits and dots, optional space, then ml or l at a word end.
SIZE_PATTERN = r"(?iU)([0-9.]+)\s*(ml|l)\b"
# Leading and trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# Sugar class: first matching rule wins; substrings of the lower-cased name.
SUGAR_RULES: list[tuple[str, list[str]]] = [
    ("zero", ["zero", "no sugar"]),
    ("diet", ["diet", "light"]),
]
SUGAR_DEFAULT = "full"

# Variant label: first matching rule wins.
VARIANT_RULES: list[tuple[str, list[str]]] = [
    ("Cherry", ["cherry"]),
    ("Vanilla", ["vanilla"]),
    ("Zero Sugar", ["zero"]),
    ("Diet Coke", ["diet"]),
]
VARIANT_DEFAULT = "Original"

# Flavoured products are kept out of like-for-like comparisons.
FLAVOUR_WORDS: list[str] = ["cherry", "vanilla"]

# Container, tested on the name and the pack text together.
CONTAINER_RULES: list[tuple[str, list[str]]] = [
    ("Can", ["can"]),
    ("Glass", ["glass"]),
]
CONTAINER_DEFAULT = "PET"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def nullif_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def _extract(col: Column, pattern: str, group: int) -> Column:
    """The group of the leftmost match, or NULL when there is no match.

    Every pattern here captures at least one character, so the empty text
    that ``regexp_extract`` returns only means "no match", and one regular
    expression pass per row is enough.
    """
    return nullif_empty(F.regexp_extract(col, pattern, group))


def card_sku(testid: Column) -> Column:
    return F.replace(testid, F.lit(CARD_TESTID_PREFIX), F.lit(""))


def card_price(title_text: Column) -> Column:
    return _extract(title_text, PRICE_PATTERN, 1).try_cast("double")


def card_name(title_text: Column) -> Column:
    return F.when(title_text.contains(","),
                  strip_unicode(F.substring_index(title_text, ",", 1))).otherwise(title_text)


def card_pack(name: Column) -> Column:
    return nullif_empty(strip_unicode(_extract(name, PACK_PATTERN, 1)))


def card_promo(badge_title: Column, badge_text: Column) -> Column:
    return F.coalesce(nullif_empty(badge_title), badge_text)


def _rule_chain(text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    expr = F.lit(default)
    for label, words in reversed(list(rules)):
        hit = F.lit(False)
        for word in words:
            hit = hit | text.contains(word)
        expr = F.when(hit, F.lit(label)).otherwise(expr)
    return expr


def sugar_class(name: Column, rules=SUGAR_RULES, default: str = SUGAR_DEFAULT) -> Column:
    return _rule_chain(F.lower(F.coalesce(name, F.lit(""))), rules, default)


def product_variant(name: Column, rules=VARIANT_RULES, default: str = VARIANT_DEFAULT) -> Column:
    return _rule_chain(F.lower(F.coalesce(name, F.lit(""))), rules, default)


def is_flavoured(name: Column, words: Sequence[str] = FLAVOUR_WORDS) -> Column:
    text = F.lower(F.coalesce(name, F.lit("")))
    hit = F.lit(False)
    for word in words:
        hit = hit | text.contains(word)
    return hit


def container_type(name: Column, pack: Column, rules=CONTAINER_RULES,
                   default: str = CONTAINER_DEFAULT) -> Column:
    blob = F.lower(F.concat(F.coalesce(name, F.lit("")), F.lit(" "), F.coalesce(pack, F.lit(""))))
    return _rule_chain(blob, rules, default)


def pack_count(name: Column) -> Column:
    return (F.when(name.rlike(TWIN_PATTERN), F.lit(2))
            .otherwise(F.coalesce(_extract(name, COUNT_PATTERN, 1).try_cast("int"), F.lit(1))))


def unit_litres(name: Column) -> Column:
    number = _extract(name, SIZE_PATTERN, 1).try_cast("double")
    unit = F.lower(F.regexp_extract(name, SIZE_PATTERN, 2))
    # NULL number (no match, or text such as '1.2.3') gives NULL either way.
    return F.when(unit == "ml", number / 1000.0).otherwise(number)


def total_litres(litres: Column, count: Column) -> Column:
    return F.when(litres.isNotNull() & (litres != 0), round_exact(litres * count, 4))


def price_per_litre(price: Column, total: Column) -> Column:
    ok = price.isNotNull() & (price != 0) & total.isNotNull() & (total != 0)
    return F.when(ok, round_exact(F.try_divide(price, total), 2))

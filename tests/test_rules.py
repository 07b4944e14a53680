"""Hand-worked cases for card extraction, product-name rules and admission."""

from __future__ import annotations

from shelfprice.operators import admission as A
from shelfprice.operators import cards as C
from shelfprice.operators.html_cards import parse_cards

FEED_DDL = ("retailer string, run_id bigint, query_idx int, query string, page_url string, "
            "scraped_at timestamp, card_pos int, testid string, brand_text string, "
            "title_text string, badge_title string, badge_text string, href string")

# A made-up search page for the test; brand "Fizz" is invented.
PAGE = """
<html><body>
<!-- <div data-testid="ProductCardWrapper-999"><p aria-hidden="true">Decoy, €9.99</p></div> -->
<script>var x = '<div data-testid="ProductCardWrapper-998">Decoy</div>';</script>
<article data-testid="ProductCardWrapper-101">
  <a href="/p/101"><img src="a.png"></a>
  <span data-testid="ProductCardAQABrand">Fizz</span>
  <p aria-hidden="true">Fizz Bottle (2 L), &euro;4.15</p>
  <div data-testid="promotionBadge-1" title="2 for €6">Offer</div>
</article>
<div data-testid="ProductCardWrapper-102">
  <p aria-hidden="true">Fizz <b>Zero</b> (500 ml) € 2.10 was €2.50</p>
  <div data-testid="promotionBadge-2" title=""> Save 40c </div>
</div>
<div data-testid="ProductCardWrapper-103"><p>Fizz, €1.00</p></div>
</body></html>
"""


def _feed(spark, rows):
    """Card-feed rows from (run, page, pos, sku, brand, title) tuples."""
    full = [("shop", run, q, "cola", "/s", None, pos, f"ProductCardWrapper-{sku}", brand, title,
             None, None, None) for run, q, pos, sku, brand, title in rows]
    return spark.createDataFrame(full, FEED_DDL)


def test_card_extraction_matches_worked_example(spark):
    raw = parse_cards(PAGE)
    assert [r[0] for r in raw] == ["ProductCardWrapper-101", "ProductCardWrapper-102",
                                   "ProductCardWrapper-103"]
    rows = [("shop", 1, 0, "cola", "/s", None, pos, *fields) for pos, fields in enumerate(raw)]
    cards = C.clean_cards(spark.createDataFrame(rows, FEED_DDL)).orderBy("card_pos")
    got = [tuple(r) for r in cards.select("sku", "brand", "name", "pack", "base_price", "promo",
                                          "url").collect()]
    assert got == [
        ("101", "Fizz", "Fizz Bottle (2 L)", "2 L", 4.15, "2 for €6", "/p/101"),
        ("102", None, "FizzZero(500 ml) € 2.10 was €2.50", "500 ml", 2.10, "Save 40c", None),
        ("103", None, "", None, None, None, None),
    ]


def test_product_page_without_cards_gives_no_cards():
    # A made-up product-detail page: no card markup at all.
    page = ("<html><h1>Fizz 2 Litre</h1><span>€4.15</span><span>€2.08 per litre</span>"
            "<div>2 for €6</div></html>")
    assert parse_cards(page) == []


NAME_CASES = [
    # name, price, class, variant, flavoured, pack, container, count, litres, per litre
    ("Fizz Bottle (2 L)", 4.15, "full", "Original", False, "2 L", "PET", 1, 2.0, 2.08),
    ("Fizz Zero Sugar Cans 12 Pack (330 ml)", 10.00, "zero", "Zero Sugar", False, "330 ml", "Can", 12, 3.96, 2.53),
    ("Fizz Diet Twin Pack (2 L)", 6.00, "diet", "Diet Coke", False, "2 L", "PET", 2, 4.0, 1.50),
    ("Fizz Zero Cherry Bottle (500 ml)", 2.10, "zero", "Cherry", True, "500 ml", "PET", 1, 0.5, 4.20),
    ("Fizz Vanilla Glass 4 Pack (250 ml)", 5.00, "full", "Vanilla", True, "250 ml", "Glass", 4, 1.0, 5.00),
    ("Fizz No Sugar (1.5 L)", 3.00, "zero", "Original", False, "1.5 L", "PET", 1, 1.5, 2.00),
    ("Fizz Delight (1 L)", 2.00, "diet", "Original", False, "1 L", "PET", 1, 1.0, 2.00),
    ("Fizz Mexican Glass (355 ml)", 3.55, "full", "Original", False, "355 ml", "Can", 1, 0.355, 10.00),
    ("Fizz Cans 12 x 330ml", 9.90, "full", "Original", False, None, "Can", 1, 0.33, 30.00),
    ("Fizz 2 Litre", 4.15, "full", "Original", False, None, "PET", 1, None, None),
    ("Fizz (New) (2 L)", 5.35, "full", "Original", False, "New", "PET", 1, 2.0, 2.67),
    ("Fizz Sugar Free (2 L)", 2.25, "full", "Original", False, "2 L", "PET", 1, 2.0, 1.12),
    ("Fizz 0 Pack (330 ml)", 1.00, "full", "Original", False, "330 ml", "PET", 0, 0.0, None),
    ("Fizz (0 ml)", 1.00, "full", "Original", False, "0 ml", "PET", 1, None, None),
    ("Fizz (2 L)", 0.00, "full", "Original", False, "2 L", "PET", 1, 2.0, None),
    ("Fizz (1.2.3 L)", 1.00, "full", "Original", False, "1.2.3 L", "PET", 1, None, None),
]


def test_name_rules_match_worked_cases(spark):
    titles = [(i, f"{name}, €{price:.2f}") for i, (name, price, *_) in enumerate(NAME_CASES)]
    feed = _feed(spark, [(1, 0, i, str(i), "Fizz", t) for i, t in titles])
    got = {r["card_pos"]: r for r in C.enrich(C.clean_cards(feed)).collect()}
    for i, (name, price, cls, variant, flav, pack, cont, count, litres, ppl) in enumerate(NAME_CASES):
        r = got[i]
        assert (r["name"], r["base_price"]) == (name, price)
        assert (r["sugar_class"], r["variant"], r["is_flavoured"]) == (cls, variant, flav), name
        assert (r["pack"], r["container"], r["pack_count"]) == (pack, cont, count), name
        assert (r["total_litres"], r["unit_price"]) == (litres, ppl), name


def test_title_edge_cases(spark):
    feed = _feed(spark, [
        (1, 0, 0, "1", None, "Fizz Cola (1,5 L), €1.99"),
        (1, 0, 1, "2", None, "Fizz Cola (2 L) €6"),
        (1, 0, 2, "3", None, "Fizz Cola (2 L), € 2.10 was €2.50"),
        (1, 0, 3, "4", None, "Out of stock"),
        (1, 0, 4, "5", None, "  Fizz (2 L)  , €1,299.00 or €3.00"),
    ])
    got = {r["card_pos"]: r for r in C.clean_cards(feed).collect()}
    assert got[0]["name"] == "Fizz Cola (1" and got[0]["pack"] is None
    assert got[1]["base_price"] is None and got[1]["name"] == "Fizz Cola (2 L) €6"
    assert got[2]["base_price"] == 2.10
    assert got[3]["base_price"] is None and got[3]["name"] == "Out of stock"
    assert got[4]["name"] == "Fizz (2 L)" and got[4]["base_price"] == 3.00


def _admit(spark, rows, brands, cap):
    cards = C.clean_cards(_feed(spark, rows))
    listed = spark.createDataFrame([(b,) for b in brands], "brand string")
    admitted = A.sku_cap(A.eligible_cards(cards, listed), cap, payload=["base_price", "brand"])
    return sorted((r["sku"], r["query_idx"], r["card_pos"], r["base_price"], r["brand"])
                  for r in admitted.collect())


def test_first_good_card_wins(spark):
    rows = [(1, 0, 0, "A", "Fizz", "A, €1.00"), (1, 1, 0, "A", "Fizz", "A, €2.00")]
    assert _admit(spark, rows, ["Fizz"], None) == [("A", 0, 0, 1.0, "Fizz")]
    rows = [(1, 0, 0, "A", "Fizz", "A no price"), (1, 1, 0, "A", "Fizz", "A, €2.00")]
    assert _admit(spark, rows, ["Fizz"], None) == [("A", 1, 0, 2.0, "Fizz")]
    assert _admit(spark, rows, ["Fizz"], 60) == [("A", 1, 0, 2.0, "Fizz")]


def test_brand_list_ignores_case_and_empty_list_keeps_all(spark):
    rows = [(1, 0, 0, "A", "FIZZ", "A, €1.00"), (1, 0, 1, "B", "Other", "B, €1.00"),
            (1, 0, 2, "C", None, "C, €1.00")]
    assert [r[0] for r in _admit(spark, rows, ["Fizz"], None)] == ["A"]
    assert _admit(spark, rows, ["Fizz"], None)[0][4] == "FIZZ"
    assert [r[0] for r in _admit(spark, rows, [], None)] == ["A", "B", "C"]


def test_cap_is_per_page_and_loses_the_overflow_sku(spark):
    rows = [(1, 0, 0, "A", "Fizz", "A, €1.00"), (1, 0, 1, "B", "Fizz", "B, €1.00"),
            (1, 0, 2, "C", "Fizz", "C, €1.00"), (1, 0, 3, "D", "Fizz", "D, €1.00"),
            (1, 1, 0, "C", "Fizz", "C, €1.00"), (1, 1, 1, "D", "Fizz", "D, €1.00"),
            (1, 1, 2, "E", "Fizz", "E, €1.00")]
    got = [(r[0], r[1]) for r in _admit(spark, rows, ["Fizz"], 2)]
    assert got == [("A", 0), ("B", 0), ("D", 1), ("E", 1)]


def test_cap_equals_first_seen_when_no_page_exceeds_it(spark):
    rows = [(r, q, p, f"S{(r * 7 + q * 3 + p) % 9}", "Fizz", f"x, €{p}.00")
            for r in range(3) for q in range(3) for p in range(5)]
    assert _admit(spark, rows, ["Fizz"], 1000) == _admit(spark, rows, ["Fizz"], None)


def test_capture_gaps_include_terms_never_fetched(spark):
    import datetime as dt

    from shelfprice.operators.pages import capture_gaps
    from shelfprice.schema import CAPTURED_PAGES_SCHEMA

    # Made-up pages: term 0 fetched fine, term 1 failed twice, term 2 never fetched.
    t = dt.datetime(2026, 6, 1, 8, 0, 0)
    pages = spark.createDataFrame([
        (1, "shop", 7, 0, "cola", "/s?q=cola", t, 200, None, "<html></html>"),
        (2, "shop", 7, 1, "zero", "/s?q=zero", t, 503, None, None),
        (3, "shop", 7, 1, "zero", "/s?q=zero", t + dt.timedelta(seconds=5), 403, None, "denied"),
    ], CAPTURED_PAGES_SCHEMA)
    terms = spark.createDataFrame([(0, "cola"), (1, "zero"), (2, "diet")], "query_idx int, query string")
    got = sorted(tuple(r) for r in capture_gaps(pages, terms).collect())
    assert got == [("shop", dt.date(2026, 6, 1), 1, "zero", 2, "HTTP_403"),
                   ("shop", dt.date(2026, 6, 1), 2, "diet", 0, None)]


def test_capture_gaps_count_pages_without_retailer(spark):
    import datetime as dt

    from shelfprice.operators.pages import capture_gaps
    from shelfprice.schema import CAPTURED_PAGES_SCHEMA

    # Made-up pages: one failed page carries no retailer, one has no time.
    t = dt.datetime(2026, 6, 1, 8, 0, 0)
    pages = spark.createDataFrame([
        (1, None, 7, 0, "cola", "/s?q=cola", t, 500, None, None),
        (2, "shop", 7, 0, "cola", "/s?q=cola", None, 200, None, "<html></html>"),
        (3, "shop", 7, 0, "cola", "/s?q=cola", None, 404, None, None),
    ], CAPTURED_PAGES_SCHEMA)
    terms = spark.createDataFrame([(0, "cola")], "query_idx int, query string")
    got = sorted((tuple(r) for r in capture_gaps(pages, terms).collect()), key=str)
    assert got == [(None, dt.date(2026, 6, 1), 0, "cola", 1, "HTTP_500")]

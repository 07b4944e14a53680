"""Price comparisons over time and across retailers: the chained index against a
brute-force recomputation, and worked values for the retailer price gap."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from shelfprice.operators.analytics import price_index
from shelfprice.sources.history import typed_history

DDL = "scraped_at string, retailer string, product_id string, base_price double, status string, run_id bigint"

# Made-up observations for the test.  Shop "a": product p1 is seen every day,
# p2 skips 2026-06-02, p3 has a NULL then a zero price, p4 appears on the last
# day only; 2026-06-01 has two runs (the later close wins).  Shop "b" has a day
# whose only product is new, so that day has no link.  One row has an
# unreadable time and one failed row must be ignored.
ROWS = [
    ("2026-06-01T08:00:00Z", "a", "p1", 2.00, "OK", 1),
    ("2026-06-01T18:00:00Z", "a", "p1", 2.20, "OK", 2),
    ("2026-06-01T08:00:00Z", "a", "p2", 1.00, "OK", 1),
    ("2026-06-01T08:00:00Z", "a", "p3", None, "OK", 1),
    ("2026-06-02T08:00:00Z", "a", "p1", 2.42, "OK", 3),
    ("2026-06-02T08:00:00Z", "a", "p3", 1.50, "OK", 3),
    ("2026-06-02T09:00:00Z", "a", "p2", 9.99, "FAILED", 3),
    ("2026-06-04T08:00:00Z", "a", "p1", 2.42, "OK", 4),
    ("2026-06-04T08:00:00Z", "a", "p2", 1.10, "OK", 4),
    ("2026-06-04T08:00:00Z", "a", "p3", 0.00, "OK", 4),
    ("2026-06-05T08:00:00Z", "a", "p1", 2.00, "OK", 5),
    ("2026-06-05T08:00:00Z", "a", "p3", 1.00, "OK", 5),
    ("2026-06-05T08:00:00Z", "a", "p4", 5.00, "OK", 5),
    ("not a time", "a", "p1", 7.77, "OK", 6),
    ("2026-06-01T08:00:00Z", "b", "q1", 3.00, "OK", 7),
    ("2026-06-03T08:00:00Z", "b", "q2", 4.00, "OK", 8),
    ("2026-06-04T08:00:00Z", "b", "q1", 3.30, "OK", 9),
    ("2026-06-04T08:00:00Z", "b", "q2", 4.40, "OK", 9),
]


def brute_force(rows):
    """Closes by scanning every row; links by comparing every product on both days."""
    close = {}
    for ts, shop, pid, price, status, run in rows:
        try:
            t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        except ValueError:
            continue
        if status != "OK":
            continue
        key = (shop, pid, t.date())
        if key not in close or (t, run) > close[key][0]:
            close[key] = ((t, run), price)
    by_day = defaultdict(dict)
    for (shop, pid, day), (_, price) in close.items():
        by_day[(shop, day)][pid] = None if price is None else round(price * 100)
    out = []
    for shop in sorted({s for s, _ in by_day}):
        days = sorted(d for s, d in by_day if s == shop)
        index, prev = 100.0, None
        for day in days:
            today = by_day[(shop, day)]
            old = new = matched = 0
            if prev is not None:
                before = by_day[(shop, prev)]
                for pid, c in today.items():
                    pc = before.get(pid)
                    if c and pc and c > 0 and pc > 0:
                        old, new, matched = old + pc, new + c, matched + 1
            link = new / old if matched else None
            index *= link if link else 1.0
            out.append((shop, day, prev, len(today), matched, link, index))
            prev = day
    return out


def test_price_index_matches_brute_force(spark):
    history = typed_history(spark.createDataFrame(ROWS, DDL))
    got = sorted(tuple(r) for r in price_index(history).collect())
    want = brute_force(ROWS)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    for g, w in zip(got, want):
        assert (g[5] is None) == (w[5] is None)
        if w[5] is not None:
            assert math.isclose(g[5], w[5], rel_tol=1e-12)
        assert math.isclose(g[6], w[6], rel_tol=1e-9)


def test_price_index_worked_values(spark):
    history = typed_history(spark.createDataFrame(ROWS, DDL))
    got = {(r["retailer"], r["date"]): r for r in price_index(history).collect()}
    d = dt.date
    # Day 2 of shop a: only p1 (220 -> 242 cents) is priced on both days.
    assert got[("a", d(2026, 6, 2))]["matched"] == 1
    assert math.isclose(got[("a", d(2026, 6, 2))]["price_index"], 110.0)
    # 2026-06-04 against 2026-06-02: p1 unchanged, p3 now zero, p2 was not seen.
    assert got[("a", d(2026, 6, 4))]["prev_date"] == d(2026, 6, 2)
    assert got[("a", d(2026, 6, 4))]["link"] == 1.0
    # Shop b on 2026-06-03 shares no product with 2026-06-01: index carried.
    assert got[("b", d(2026, 6, 3))]["matched"] == 0
    assert got[("b", d(2026, 6, 3))]["link"] is None
    assert got[("b", d(2026, 6, 3))]["price_index"] == 100.0
    assert math.isclose(got[("b", d(2026, 6, 4))]["price_index"], 110.0)


def test_retailer_price_gap_worked_values(spark):
    from shelfprice.operators.analytics import retailer_price_gap

    ddl = ("scraped_at string, retailer string, product_id string, unit_price double, "
           "status string, is_flavoured boolean, sugar_class string, pack string, "
           "container string, pack_count int, run_id bigint")
    # Made-up observations: shop a prices 1.00 and 1.50 per litre (mean 1.25),
    # shop b 1.00, earlier at 0.50 the same day; a flavoured row is left out.
    rows = [
        ("2026-06-01T08:00:00Z", "a", "p1", 1.00, "OK", False, "full", "2 L", "PET", 1, 1),
        ("2026-06-01T08:00:00Z", "a", "p2", 1.50, "OK", False, "full", "2 L", "PET", 1, 1),
        ("2026-06-01T07:00:00Z", "b", "q1", 0.50, "OK", False, "full", "2 L", "PET", 1, 2),
        ("2026-06-01T09:00:00Z", "b", "q1", 1.00, "OK", False, "full", "2 L", "PET", 1, 3),
        ("2026-06-01T09:00:00Z", "b", "q2", 0.10, "OK", True, "full", "2 L", "PET", 1, 3),
    ]
    history = typed_history(spark.createDataFrame(rows, ddl))
    got = {r["retailer"]: r for r in retailer_price_gap(history).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"]["products"], got["a"]["mean_per_litre"], got["a"]["cheapest_per_litre"],
            got["a"]["gap_per_litre"], got["a"]["gap_pct"]) == (2, 1.25, 1.0, 0.25, 25.0)
    assert (got["b"]["products"], got["b"]["gap_per_litre"], got["b"]["gap_pct"]) == (1, 0.0, 0.0)

"""A history rebuilt under the current name rules, on small rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators import cards as C
from shelfprice.schema import PRICE_HISTORY_SCHEMA
from shelfprice.sources import rebuild as RB
from shelfprice.sources import tables as TB
from tests.conftest import assert_same_rows, tables_dir

FIELDS = PRICE_HISTORY_SCHEMA.fieldNames()


def stored(spark, *rows):
    """History rows with old labels; each row is given by the columns that matter."""
    usual = {"scraped_at": "2026-03-02T08:00:07+00:00", "retailer": "r", "product_id": "p", "status": "OK", "base_price": 6.0,
             "sugar_class": "old", "variant": "old", "pack": "old", "container": "old", "pack_count": 9, "total_litres": 3.0,
             "unit_price": 99.0, "is_flavoured": True}
    return spark.createDataFrame([tuple({**usual, **row}.get(f) for f in FIELDS) for row in rows], PRICE_HISTORY_SCHEMA)


def test_rebuild_derives_anew_and_counts_copies(spark, tmp_path):
    root = str(tmp_path / "rebuilt")
    title = "Fizz Zero Can 6 Pack (330 ml)"
    rows = stored(spark, {"title": title}, {"title": title, "variant": "older"}, {"title": title, "scraped_at": "2026-03-02T09:00:07+01:00"},
                  {"title": None}, {"title": title, "scraped_at": "yesterday"}, {"title": title, "status": "ok"}, {"title": "Fizz"})
    assert RB.rebuild_history(spark, rows, root) == 1
    got = RB.read_rebuilt(spark, root)
    shown = ["title", "sugar_class", "variant", "pack", "container", "pack_count", "total_litres", "unit_price", "is_flavoured", "copies"]
    assert_same_rows(got.select(*shown).collect(), [
        (title, "zero", "Zero Sugar", "330 ml", "Can", 6, 1.98, 3.03, False, 3),
        (None, "old", "old", "old", "old", 9, 3.0, 2.0, True, 1),
        ("Fizz", "full", "Original", "Unknown", "PET", 1, None, None, False, 1)])
    aside = spark.read.parquet(str(tmp_path / "rebuilt" / "quarantine" / "*")).select("scraped_at", "status").collect()
    assert sorted(map(tuple, aside)) == [("2026-03-02T08:00:07+00:00", "ok"), ("yesterday", "OK")]

    assert RB.rebuild_history(spark, got, root) == 2
    again = RB.read_rebuilt(spark, root)
    assert_same_rows(again.drop("copies").collect(), got.drop("copies").collect())
    assert {r["copies"] for r in again.collect()} == {1}


def test_rebuild_that_fails_leaves_the_old_version(spark, tmp_path):
    root = str(tmp_path / "rebuilt")
    RB.rebuild_history(spark, stored(spark, {"title": "Fizz"}), root)
    broken = stored(spark, {"title": "New"}).withColumn("title", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        RB.rebuild_history(spark, broken, root)
    assert [r["title"] for r in RB.read_rebuilt(spark, root).collect()] == ["Fizz"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_table_agrees_with_the_card_rules(spark, folder):
    """The same titles as cards of a page get the same columns."""
    path = tables_dir(folder)
    got = jobs.history_rebuild(spark, path)
    usable = TB.price_history(spark, path).filter("status = 'OK' and try_cast(scraped_at as timestamp) is not null")
    assert got.agg(F.sum("copies")).first()[0] == usable.count()
    titled = got.filter("title is not null")
    columns = ["sugar_class", "variant", "is_flavoured", "container", "pack_count", "total_litres", "unit_price"]
    cards = C.enrich(titled.select(F.col("title").alias("name"), "base_price", F.when(F.col("pack") != "Unknown", F.col("pack")).alias("pack")))
    assert_same_rows(titled.select("title", *columns).collect(), cards.select("name", *columns).collect())

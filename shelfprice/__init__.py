"""shelfprice: shelf-price analytics for online grocers, built on Spark.

Captured search pages (or already-cut product cards) are turned into typed
product cards, admitted per capture run, enriched with sugar class, variant,
pack and price per litre, and stored as a partitioned Parquet observation
history.  From that history the library computes latest prices, the
like-for-like sugar-tax spread between full-sugar and zero-sugar drinks,
daily trends and the dashboard's report tables.

Layout:

* ``functions``  column expressions (name rules, price parsing, rounding, time)
* ``sources``    table readers with fixed schemas, history and mart storage
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      whole batch jobs (daily run, feed ingest, report refresh)
* ``streaming``  Structured Streaming jobs over landed page files
* ``jobs``       one function per named query, taking (spark, tables_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

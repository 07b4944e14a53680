"""The observation history: typed reading, record conforming and appends.

The stored history is a Parquet dataset partitioned by ``obs_date`` (the UTC
date of the observation) and ``batch_id`` (the write that produced it).  Old
writers stored ``scraped_at`` as ISO-8601 text; readers turn it into an
instant.  Appends only add files, so a write costs the size of the batch, not
of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefn import parse_iso_instant, utc_date
from ..schema import OBSERVATION_FIELDS, TYPED_HISTORY_COLUMNS, TYPED_HISTORY_FIELDS
from ..session import path_exists
from .tables import fit_columns

PARTITION_COLUMNS = ["obs_date", "batch_id"]
# Target rows per written file; a date with more rows is split over several
# write tasks (salted by run), one with fewer is written by one task.
ROWS_PER_FILE = 200_000

WRITE_ID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
# A run counts with its newest generation; ``digest`` stands for the rows it has there.
LEDGER_SCHEMA = "run_id bigint, generation int, digest string, batch_id string"
STORED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TYPED_HISTORY_FIELDS] +
                             [T.StructField("obs_date", T.DateType()), T.StructField("batch_id", T.StringType())])


def conform_records(records: DataFrame) -> DataFrame:
    """Exactly the 22 observation columns in stored order and type; extras dropped, gaps NULL."""
    return fit_columns(records, OBSERVATION_FIELDS)


def typed_history(rows: DataFrame) -> DataFrame:
    """History rows with ``scraped_at`` as an instant, ``obs_date`` and every typed column.

    Accepts text (ISO-8601, invalid text becomes NULL) or timestamp
    ``scraped_at``; columns the input lacks are NULL, extra columns dropped.
    """
    ts = F.col("scraped_at")
    if "scraped_at" in rows.columns and isinstance(rows.schema["scraped_at"].dataType, T.StringType):
        ts = parse_iso_instant(ts)
    with_ts = rows.withColumn("scraped_at", ts) if "scraped_at" in rows.columns else rows
    typed = fit_columns(with_ts, TYPED_HISTORY_FIELDS)
    return typed.select("scraped_at", utc_date(F.col("scraped_at")).alias("obs_date"),
                        *TYPED_HISTORY_COLUMNS[1:])


def ok_for_storage(rows: DataFrame) -> DataFrame:
    """Only successful observations are ever stored."""
    return rows.filter(F.col("status") == "OK")


def clustered_for_write(stored: DataFrame) -> DataFrame:
    """Cluster typed rows so that each date is written as few files of bounded size.

    One aggregation gives the batch's row and date counts; each date is then
    spread over ``ceil(rows per date / ROWS_PER_FILE)`` hash buckets by run and product,
    so a day never lands whole in one task at scale, and a small batch does
    not scatter every date over every task (many tiny files).  There are as
    many tasks as shuffle partitions, and more once the rows call for it.
    """
    stats = stored.agg(F.count(F.lit(1)).alias("n"),
                       F.count_distinct("obs_date").alias("d")).first()
    n, dates = int(stats["n"]), max(int(stats["d"]), 1)
    salts = max(1, -(-n // (dates * ROWS_PER_FILE)))
    salt = F.pmod(F.xxhash64("run_id", "product_id"), F.lit(salts))
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored.repartition(max(min(dates * salts, tasks), n // ROWS_PER_FILE + 1), "obs_date", salt)


def write_history(rows: DataFrame, path: str, batch_id: str) -> None:
    """Write typed OK rows as one batch partition per observation date.

    With dynamic partition overwrite, writing the same ``batch_id`` again
    replaces that batch's partitions instead of adding to them, which makes a
    replayed batch harmless.
    """
    stored = clustered_for_write(typed_history(ok_for_storage(rows))
                                 .withColumn("batch_id", F.lit(batch_id)))
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def append_history(rows: DataFrame, path: str, batch_id: str, ok_only: bool = True) -> None:
    """Append rows as a new batch, creating the history on first use; duplicates are kept.

    Only OK rows are stored, unless ``ok_only`` is false, which imports rows
    of an existing store as they are.
    """
    kept = ok_for_storage(rows) if ok_only else rows
    stored = clustered_for_write(typed_history(kept).withColumn("batch_id", F.lit(batch_id)))
    stored.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def ledger_path(path: str) -> str:
    """Folder beside the history that lists every run stored through ``store_runs``."""
    return path.rstrip("/") + "_runs"


# Batches with this prefix count only once the ledger lists them.
RUN_BATCH = "run-set-"


def batch_label(rows: DataFrame) -> str:
    """A batch id determined by the set of runs in ``rows``.

    An order-independent hash (XOR of per-run hashes) and the run count are
    aggregated on the executors; only that one row reaches the driver.  The
    same runs always give the same id, so a repeated write replaces its own
    files.
    """
    agg = (rows.select("run_id").distinct()
           .agg(F.count(F.lit(1)).alias("n"),
                F.bit_xor(F.xxhash64("run_id")).alias("h"))
           .first())
    digest = (agg["h"] or 0) & 0xFFFFFFFFFFFFFFFF
    return f"{RUN_BATCH}{agg['n']}-{digest:016x}"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every run ever stored with each of its generations; ``in_force`` marks the newest one."""
    ledger = ledger_path(path)
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], f"{LEDGER_SCHEMA}, in_force boolean")
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).fillna(0, ["generation"])
    return rows.withColumn("in_force", F.col("generation") == F.max("generation").over(Window.partitionBy("run_id")))


def stored_runs(spark: SparkSession, path: str) -> DataFrame:
    """Runs stored through ``store_runs`` or ``replace_runs``: the batch and generation in force (one row per run)."""
    return _ledger(spark, path).filter("in_force").drop("in_force")


def replaced_runs(spark: SparkSession, path: str) -> DataFrame:
    """Run and batch of every stored generation that a newer one has replaced."""
    return _ledger(spark, path).filter("not in_force").select("run_id", "batch_id")


def late_path(path: str) -> str:
    """Folder beside the history for rows that reached a run after it was stored."""
    return path.rstrip("/") + "_late"


def store_runs(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Store the OK rows of whole runs exactly once; returns the number of rows stored.

    Runs already listed in the ledger are not stored again.  Rows that such a
    run gains later are set aside under ``late_path`` for a repair, since the
    stored run may not be complete without them.

    The batch is named by the runs it really holds and written before the
    ledger lists them.  Readers skip unlisted batches, so a crash in between
    leaves nothing behind that counts, whatever the retry stores.
    """
    known = stored_runs(spark, path).select("run_id")
    ok = ok_for_storage(rows).persist()
    fresh = ok.join(known, "run_id", "left_anti").persist()
    n = fresh.count()
    if n < ok.count():
        _set_aside(spark, ok.join(known, "run_id", "left_semi"), path)
    if n:
        label = batch_label(fresh)
        write_history(fresh, path, label)
        _list_runs(fresh.select("run_id", F.lit(1).alias("generation"), F.lit(None).cast("string").alias("digest"))
                   .distinct(), path, label)
    fresh.unpersist()
    ok.unpersist()
    return n


def _list_runs(runs: DataFrame, path: str, batch_id: str) -> None:
    """Let a batch count: the ledger names it for these runs from now on."""
    (runs.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(ledger_path(path)))


def replace_runs(spark: SparkSession, rows: DataFrame, runs: DataFrame, path: str) -> int:
    """Let the history hold exactly the OK rows in ``rows`` for each of the ``runs``; returns the runs changed.

    Runs whose rows are as stored are left alone, so a repeated call writes
    nothing.  The others are written whole as a new batch, which takes effect
    for all of them at once when the ledger lists it: until then, and after a
    crash, readers see the old rows.  Rows of other runs are never touched.
    """
    typed = typed_history(ok_for_storage(rows))
    digests = typed.groupBy("run_id").agg(F.concat_ws(
        "-", F.count(F.lit(1)), *[F.bit_xor(F.xxhash64(*typed.columns, F.lit(k))) for k in range(2)]).alias("digest"))
    held = stored_runs(spark, path).select("run_id", "generation", F.coalesce("digest", F.lit("")).alias("held"))
    changed = (runs.select("run_id").distinct().join(digests, "run_id", "left").join(held, "run_id", "left")
               .filter(~F.coalesce("digest", F.lit("none")).eqNullSafe(F.coalesce("held", F.lit("none"))))
               .select("run_id", (F.coalesce("generation", F.lit(0)) + 1).alias("generation"),
                       F.coalesce("digest", F.lit("none")).alias("digest"))).persist()
    n, mark = changed.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("run_id", "generation", "digest"))).first()
    if n:
        label = f"{RUN_BATCH}{n}-{mark & 0xFFFFFFFFFFFFFFFF:016x}"
        write_history(typed.join(changed.select("run_id"), "run_id", "left_semi"), path, label)
        _list_runs(changed, path, label)
    changed.unpersist()
    return n


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per run and product in either history: its price in both, and whether it was added, removed or changed."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        fields = [c for c in TYPED_HISTORY_COLUMNS if c not in ("run_id", "product_id")]
        return rows.select("run_id", "product_id", F.struct(*fields).alias(name))

    first, final = F.col("first"), F.col("final")
    change = (F.when(first.isNull(), "added").when(final.isNull(), "removed")
              .when(first.eqNullSafe(final), "same").otherwise("changed"))
    return (side(before, "first").join(side(after, "final"), ["run_id", "product_id"], "full")
            .select("run_id", "product_id", first["base_price"].alias("first_price"),
                    final["base_price"].alias("final_price"), change.alias("change")))


def _set_aside(spark: SparkSession, again: DataFrame, path: str) -> None:
    """Keep the rows of stored runs whose product the stored run lacks."""
    held = stored_rows(spark, path).select("run_id", "product_id").distinct()
    late = again.join(held, ["run_id", "product_id"], "left_anti").persist()
    if not late.isEmpty():
        write_history(late, late_path(path), batch_label(late))
    late.unpersist()


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows that count (typed) with their date, batch and write, empty when nothing is stored yet.

    The list of batches, one row per write, is broadcast: a batch may hold most
    of the history, and a shuffle by batch would send it all to one task.
    """
    rows = written_rows(spark, path)
    listed = _ledger(spark, path).select("batch_id").distinct().withColumn("_listed", F.lit(True))
    return (rows.join(F.broadcast(listed), "batch_id", "left")
            .filter(~F.col("batch_id").startswith(RUN_BATCH) | F.col("_listed")).drop("_listed")
            .join(replaced_runs(spark, path), ["run_id", "batch_id"], "left_anti"))


def written_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row in the store's files, also of batches that no longer count or do not count yet.

    ``write`` is the id of the write that made the row's file, which Spark
    puts in the names of all files of a write.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA).withColumn("write", F.lit(""))
    return (spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(path)
            .withColumn("write", F.regexp_extract("_metadata.file_name", WRITE_ID, 0)))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history (typed), empty when it does not exist yet."""
    return stored_rows(spark, path).select("scraped_at", "obs_date", *TYPED_HISTORY_COLUMNS[1:])


def append_and_count(spark: SparkSession, rows: DataFrame, path: str, batch_id: str) -> int:
    """Append a batch of OK rows and return the row count of the history afterwards."""
    append_history(rows, path, batch_id)
    return read_history(spark, path).count()


def history_count(history: DataFrame) -> DataFrame:
    return history.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("status") == "OK").alias("ok_rows"))


def history_union(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every row of the stored history and of the incoming observations, duplicates kept.

    Columns are matched by name; both sides are typed first (``scraped_at`` an
    instant) and tagged with ``source``.
    """
    left = typed_history(history).withColumn("source", F.lit("history"))
    right = typed_history(incoming).withColumn("source", F.lit("incoming"))
    return left.unionByName(right)

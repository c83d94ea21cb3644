"""Streaming ledger ingest with exactly-once, de-duplicated running totals per account.

The ledger arrives as Parquet files in a landing folder.  The stream keeps
legs that have a time, an amount, a valid direction and a known account.  In
each micro-batch it

* drops rows repeated within the batch, then rows already stored by an
  earlier batch: the stored legs table is partitioned by batch id and posting
  date, and a repeat has the same posting date, so the anti-join reads only
  the dates the batch touches (no de-duplication state grows with the ledger);
* appends the batch's new legs to ``<out>/legs/batch_id=<n>/posting_date=<d>``;
* writes the account totals after the batch to ``<out>/totals/batch_id=<n>``.

Both writes overwrite the folders of their batch id, and the anti-join
ignores the batch's own folder, so a batch replayed after a restart rewrites
exactly what it wrote before.  The checkpoint holds the source offsets.
Together this gives each leg exactly once even when a run is stopped midway.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit import codes, schemas
from settlekit.functions.money import signed_amount

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]
W = "decimal(28,2)"

# A micro-batch takes files of about this many bytes together, or one larger file, so that its fixed cost is paid
# per amount of data and not per file.
BATCH_BYTES = 256 << 20
# Legs of one posting date are written by at most this many tasks, each into one file.
FILES_PER_DATE = 8


def file_glob(path: str) -> str:
    """A glob that matches exactly the files a stream should read at ``path``.

    File streams watch folders or glob patterns; a single file is turned into
    a pattern that matches it.
    """
    return path + "*" if path.endswith(".parquet") else path


def ledger_files(spark: SparkSession, source: str, batch_bytes: int) -> DataFrame:
    """Legs of the files that arrive at ``source``, as a stream."""
    return spark.readStream.schema(schemas.LEDGER).option("maxBytesPerTrigger", batch_bytes).parquet(file_glob(source))


def counted_legs(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs that count: time and amount present, direction exactly NC or ND, known account."""
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    valid = stream.where(
        F.col("created_at").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("direction").isin(codes.CREDIT, codes.DEBIT)
    )
    return valid.join(ids, "account_id", "left_semi")


def batch_totals(legs: DataFrame) -> DataFrame:
    return legs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(signed_amount()).cast(W).alias("net"),
        F.max("created_at").alias("last_created_at"),
    )


def merge_totals(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Running totals after adding a batch's per-account totals to the previous ones."""
    if previous is None:
        return delta
    p, d = previous.alias("p"), delta.alias("d")
    joined = p.join(d, "account_id", "full_outer")
    return joined.select(
        "account_id",
        (F.coalesce("p.legs", F.lit(0)) + F.coalesce("d.legs", F.lit(0))).alias("legs"),
        (F.coalesce("p.net", F.lit(0)) + F.coalesce("d.net", F.lit(0))).cast(W).alias("net"),
        F.greatest("p.last_created_at", "d.last_created_at").alias("last_created_at"),
    )


def _read_or_none(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def new_legs(batch: DataFrame, stored: DataFrame | None, batch_id: int) -> DataFrame:
    """Distinct rows of ``batch`` not stored by an earlier batch, with their ``posting_date``.

    ``stored`` is the legs table (partitioned by ``batch_id`` and
    ``posting_date``); only earlier batches and the posting dates present in
    ``batch`` are read.  Rows match when every ledger column is equal, NULLs
    included.
    """
    fresh = batch.dropDuplicates(LEDGER_COLUMNS).withColumn("posting_date", F.to_date("created_at"))
    if stored is None:
        return fresh
    dates = [r[0] for r in batch.select(F.to_date("created_at")).distinct().collect()]
    if not dates:
        return fresh
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col("posting_date").isin(dates))
    same = [fresh["posting_date"] == earlier["posting_date"]]
    same += [fresh[c].eqNullSafe(earlier[c]) for c in LEDGER_COLUMNS]
    return fresh.join(earlier, same, "left_anti")


def latest_batch_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Rows of the newest ``batch_id=<n>`` folder under ``folder`` with n < ``batch_id``, if any."""
    history = _read_or_none(spark, folder)
    if history is None:
        return None
    prior = history.where(F.col("batch_id") < batch_id)
    latest = prior.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    return prior.where(F.col("batch_id") == latest).drop("batch_id")


def start_ledger_stream(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    out_dir: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
):
    """Start the ingest stream over ``source``; returns the StreamingQuery."""
    counted = counted_legs(ledger_files(spark, source, batch_bytes), accounts)
    legs_dir = os.path.join(out_dir, "legs")
    totals_dir = os.path.join(out_dir, "totals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_legs(batch, _read_or_none(spark, legs_dir), batch_id)
        (
            fresh.withColumn("batch_id", F.lit(batch_id))
            .repartition("posting_date", F.pmod(F.xxhash64("document_id"), F.lit(FILES_PER_DATE)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "posting_date")
            .parquet(legs_dir)
        )
        stored = _read_or_none(spark, legs_dir)
        written = (
            stored.where(F.col("batch_id") == batch_id).select(*LEDGER_COLUMNS)
            if stored is not None
            else fresh.select(*LEDGER_COLUMNS)
        )
        previous = latest_batch_before(spark, totals_dir, batch_id)
        totals = merge_totals(previous, batch_totals(written))
        totals.write.mode("overwrite").parquet(os.path.join(totals_dir, f"batch_id={batch_id}"))

    writer = counted.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-account totals after the latest finished micro-batch."""
    latest = latest_batch_before(spark, os.path.join(out_dir, "totals"), 1 << 62)
    if latest is None:
        return spark.createDataFrame(
            [], "account_id bigint, legs bigint, net decimal(28,2), last_created_at timestamp_ntz"
        )
    return latest.select("account_id", "legs", F.col("net").cast(W).alias("net"), "last_created_at")


def stream_ledger_ingest(
    spark: SparkSession, source: str, accounts: DataFrame, out_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run the ingest stream until the source is drained and return the per-account totals."""
    query = start_ledger_stream(spark, source, accounts, out_dir, batch_bytes)
    query.awaitTermination()
    return current_totals(spark, out_dir)


STREAM_LEDGER_INGEST_SQL = """
SELECT account_id, count(*) AS legs, sum(CASE WHEN direction = 'NC' THEN amount ELSE -amount END) AS net,
       max(created_at) AS last_created_at
FROM (SELECT DISTINCT * FROM ledger) l
WHERE created_at IS NOT NULL AND amount IS NOT NULL AND direction IN ('NC', 'ND')
  AND account_id IN (SELECT account_id FROM accounts)
GROUP BY account_id
"""

"""Payout coverage kept current while ledger legs stream in, late legs included.

Each micro-batch appends its legs to a legs table partitioned by account
bucket and batch id, then recomputes payout coverage for the account buckets
the batch touched and overwrites those buckets of the results table (dynamic
partition overwrite): an upsert by account and payout.  A late leg changes
the inflow of the payout whose interval it falls in, and that payout's row is
rewritten with its bucket.  Writes are keyed by batch id, so a batch
replayed after a restart overwrites what its first attempt wrote; offsets
live in the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.money import signed_amount
from settlekit.operators.payouts import PAYOUT_COVERAGE_CHECK_SQL, payout_coverage
from settlekit.runtime import passing
from settlekit.schemas import LEDGER
from settlekit.streaming.ledger_stream import BATCH_BYTES, ledger_files

ACCOUNT_BUCKETS = 64


def account_bucket(account: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(account), F.lit(ACCOUNT_BUCKETS)).cast("int")


def coverage_legs(ledger: DataFrame) -> DataFrame:
    """What payout coverage needs of each leg."""
    return ledger.select(
        "account_id",
        "document_id",
        "document_type",
        "leg_type",
        signed_amount().alias("signed_amount"),
        "created_at",
        account_bucket(F.col("account_id")).alias("account_bucket"),
    )


def start_coverage_stream(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    payout_orders: DataFrame,
    out_dir: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
):
    """Start the coverage stream over ``source``; returns the StreamingQuery."""
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    legs = coverage_legs(ledger_files(spark, source, batch_bytes).join(ids, "account_id", "left_semi"))
    legs_dir = os.path.join(out_dir, "legs")
    results_dir = os.path.join(out_dir, "results")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("account_bucket", "batch_id")
            .parquet(legs_dir)
        )
        touched = [r[0] for r in batch.select("account_bucket").distinct().collect()]
        if not touched:
            return
        stored = spark.read.parquet(legs_dir).where(
            F.col("account_bucket").isin(touched) & (F.col("batch_id") <= batch_id)
        )
        # A row without an account stands for every touched bucket, so that one that lost all its payouts is replaced too.
        marks = spark.createDataFrame([(b,) for b in touched], "account_bucket int")
        with passing(spark):
            coverage = payout_coverage(stored, payout_orders).withColumn("account_bucket", account_bucket(F.col("account_id")))
            (
                coverage.unionByName(marks, allowMissingColumns=True)
                .repartition("account_bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("account_bucket")
                .parquet(results_dir)
            )

    writer = legs.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_coverage(spark: SparkSession, payout_orders: DataFrame, out_dir: str) -> DataFrame:
    """The results table: one row per regular payout but each account's first; empty before the first payout."""
    schema = payout_coverage(coverage_legs(spark.createDataFrame([], LEDGER)), payout_orders).schema
    results_dir = os.path.join(out_dir, "results")
    try:
        stored = spark.read.parquet(results_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("account_id").isNotNull()).select(*schema.names)


def stream_payout_coverage(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    payout_orders: DataFrame,
    out_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run the coverage stream until the source is drained and return the results table."""
    query = start_coverage_stream(spark, source, accounts, payout_orders, out_dir, batch_bytes)
    query.awaitTermination()
    return current_coverage(spark, payout_orders, out_dir)


def _unbounded(sql: str) -> str:
    return sql.replace("WHERE l.created_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'", "WHERE TRUE")


# DuckDB check: payout coverage over the whole ledger, with no period limit.
STREAM_PAYOUT_COVERAGE_SQL = _unbounded(PAYOUT_COVERAGE_CHECK_SQL)

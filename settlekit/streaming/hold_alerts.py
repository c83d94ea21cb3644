"""Alerts for funds that stay held too long, kept current while ledger legs stream in.

Streaming state holds the few distinct legs of each hold, so a leg that is delivered
again changes nothing, and legs may arrive in any order.  All other legs only tell the
time and share one row of state.  Every micro-batch writes the new standing of the
holds it touched, and the latest posting time it saw, to a log keyed by batch id; a
batch replayed after a restart overwrites what its first attempt wrote.  An alert is a
hold whose last standing is not fully released and whose deadline the ledger has
reached.  So the passing of time raises it, and a release in time withdraws it, even
if it arrives after the alert.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.balances import HOLD_KEY, HOLDS, LEDGER_COLUMNS, W
from settlekit.streaming.ledger_stream import BATCH_BYTES, ledger_files

STANDING = (
    "account_id long, document_id string, hold_kind string, latest timestamp_ntz, held_since timestamp_ntz,"
    " deadline timestamp_ntz, held decimal(28,2), released decimal(28,2)"
)


def _holds(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct holding and releasing legs of each hold of a known account; one row without a key for all other legs."""
    ids = accounts.select("account_id").where("account_id IS NOT NULL").distinct().withColumn("known", F.lit(True))
    types = [code for pair in HOLDS.values() for code in pair]
    kept = F.col("known") & F.col("leg_type").isin(types)
    kind = F.when(F.col("leg_type").isin(*HOLDS["RESERVE"]), "RESERVE").otherwise("FREEZE")
    leg = F.struct(
        F.xxhash64(F.to_json(F.struct(*LEDGER_COLUMNS))).alias("leg"),
        F.col("leg_type").isin([pair[0] for pair in HOLDS.values()]).alias("holds"),
        F.coalesce("amount", F.lit(0)).cast(W).alias("amount"),
        "created_at",
    )
    return (
        stream.where("created_at IS NOT NULL")
        .join(ids, "account_id", "left")
        .select(
            F.when(kept, F.col("account_id")).alias("account_id"),
            F.when(kept, F.col("document_id")).alias("document_id"),
            F.when(kept, kind).alias("hold_kind"),
            F.when(kept, leg).alias("leg"),
            "created_at",
        )
        .groupBy(*HOLD_KEY)
        .agg(F.max("created_at").alias("latest"), F.collect_set("leg").alias("legs"))
    )


def _standings(holds: DataFrame, days: int) -> DataFrame:
    """What each hold amounted to at its deadline, ``days`` after its first holding leg."""
    since = F.array_min(F.transform(F.filter("legs", lambda leg: leg.holds), lambda leg: leg.created_at))
    total = lambda side: F.aggregate(
        F.filter("legs", lambda leg: (leg.holds == side) & (leg.created_at <= F.col("deadline"))),
        F.lit(0).cast(W),
        lambda total, leg: (total + leg.amount).cast(W),
    )
    return (
        holds.withColumn("held_since", since)
        .withColumn("deadline", F.col("held_since") + F.expr(f"INTERVAL {int(days) * 24} HOURS"))
        .select(*HOLD_KEY, "latest", "held_since", "deadline", total(True).alias("held"), total(False).alias("released"))
    )


def start_hold_alerts(
    spark: SparkSession, source: str, accounts: DataFrame, out_dir: str, days: int = 30, batch_bytes: int = BATCH_BYTES, available_now: bool = True
):
    """Start the alert stream over ``source``; returns the StreamingQuery."""
    holds = _holds(ledger_files(spark, source, batch_bytes), accounts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _standings(batch, days).write.mode("overwrite").parquet(os.path.join(out_dir, "standings", f"batch_id={batch_id}"))

    writer = holds.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Holds not fully released at their deadline, as of the latest posting time seen."""
    try:
        log = spark.read.parquet(os.path.join(out_dir, "standings"))
    except AnalysisException:
        log = spark.createDataFrame([], f"{STANDING}, batch_id int")
    clock = log.agg(F.max("latest").alias("clock"))
    last = log.where(F.col("held_since").isNotNull()).groupBy(*HOLD_KEY).agg(
        F.max_by(F.struct("held_since", "deadline", "held", "released"), "batch_id").alias("last")
    )
    return (
        last.select(*HOLD_KEY, "last.*")
        .where("held > released")
        .join(clock, F.col("deadline") <= F.col("clock"))
        .select(*HOLD_KEY, "held_since", "deadline", "held", "released", (F.col("held") - F.col("released")).cast(W).alias("outstanding"))
    )


def stream_hold_alerts(spark: SparkSession, source: str, accounts: DataFrame, out_dir: str, days: int = 30, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the alert stream until the source is drained and return the standing alerts."""
    start_hold_alerts(spark, source, accounts, out_dir, days, batch_bytes).awaitTermination()
    return current_alerts(spark, out_dir)


STREAM_HOLD_ALERTS_SQL = """
WITH legs AS (
  SELECT account_id, document_id, CASE WHEN leg_type LIKE '%RESERVE%' THEN 'RESERVE' ELSE 'FREEZE' END AS hold_kind,
    leg_type IN ('RESERVE_FUND', 'FREEZE_FUND') AS holds, created_at, coalesce(amount, 0) AS amount
  FROM (SELECT DISTINCT * FROM ledger)
  WHERE leg_type IN ('RESERVE_FUND', 'RELEASE_RESERVE_FUND', 'FREEZE_FUND', 'UNFREEZE_FUND') AND created_at IS NOT NULL
    AND account_id IN (SELECT account_id FROM accounts)
), since AS (SELECT account_id, document_id, hold_kind, min(created_at) AS held_since FROM legs WHERE holds GROUP BY ALL),
sums AS (
  SELECT s.*, held_since + INTERVAL 30 DAY AS deadline, coalesce(sum(amount) FILTER (WHERE holds), 0) AS held,
    coalesce(sum(amount) FILTER (WHERE NOT holds), 0) AS released
  FROM since s JOIN legs l ON l.account_id = s.account_id AND l.document_id = s.document_id AND l.hold_kind = s.hold_kind
    AND l.created_at <= held_since + INTERVAL 30 DAY
  GROUP BY ALL
)
SELECT *, held - released AS outstanding FROM sums WHERE held > released AND deadline <= (SELECT max(created_at) FROM ledger)
"""

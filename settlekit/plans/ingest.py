"""Ledger ingest: check raw legs, write the good ones by posting date, quarantine the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit import codes, schemas
from settlekit.runtime import materialize

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]
# Rows generated per task when copies of one repeated leg are written out.
COPIES_PER_TASK = 100_000

OUTCOME_ORDER = ["null_time", "null_amount", "bad_direction", "unknown_account", "null_leg_type", "duplicate", "valid"]


def first_failed_check(known: F.Column) -> F.Column:
    """Outcome of the first check a leg fails, before the duplicate check; NULL if it passes all."""
    direction_ok = F.col("direction").isin(codes.CREDIT, codes.DEBIT)
    return (
        F.when(F.col("created_at").isNull(), F.lit("null_time"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(~F.coalesce(direction_ok, F.lit(False)), F.lit("bad_direction"))
        .when(~known, F.lit("unknown_account"))
        .when(F.col("leg_type").isNull(), F.lit("null_leg_type"))
    )


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over many tasks.

    Counts are cut into chunks of at most ``COPIES_PER_TASK``; chunks are
    shuffled apart before they are expanded, so one heavily repeated leg does
    not land in a single task.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / COPIES_PER_TASK).cast("int")))
    )
    chunks = chunks.withColumn(
        "__size", F.least(F.lit(COPIES_PER_TASK), n - F.col("__chunk") * COPIES_PER_TASK).cast("int")
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    return spread.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__size")))).drop(
        "__chunk", "__size", "__copy", count_col
    )


def ledger_ingest(spark: SparkSession, ledger_path: str, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Give every raw leg one outcome, write valid and quarantined legs, count legs per outcome.

    Outcomes, first that applies: null_time, null_amount, bad_direction
    (direction not exactly 'NC' or 'ND'), unknown_account, null_leg_type,
    duplicate (all but one of a set of identical legs), else valid.  Valid
    legs go to ``<out_dir>/valid`` partitioned by ``posting_date``; the rest
    to ``<out_dir>/quarantine`` partitioned by ``outcome``.  Identical legs are
    collapsed with a map-side partial aggregation first, so heavy repetition
    costs one counter per distinct leg.  The returned counts are read back
    from the written tables.
    """
    raw = spark.read.schema(schemas.LEDGER).parquet(ledger_path)
    distinct_legs = raw.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    ids = ids.withColumn("known", F.lit(True))
    checked = materialize(
        distinct_legs.join(ids, "account_id", "left").withColumn(
            "failed", first_failed_check(F.coalesce(F.col("known"), F.lit(False)))
        )
    )
    valid_dir = os.path.join(out_dir, "valid")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    valid = checked.where(F.col("failed").isNull()).select(*LEDGER_COLUMNS)
    # One date's legs go to few tasks, so a date gets few files; a busy date is split.
    dated = valid.withColumn("posting_date", F.to_date("created_at")).hint("rebalance", "posting_date")
    dated.write.partitionBy("posting_date").parquet(valid_dir)

    failed = checked.where(F.col("failed").isNotNull()).select(
        *LEDGER_COLUMNS, F.col("failed").alias("outcome"), "copies"
    )
    repeats = checked.where(F.col("failed").isNull() & (F.col("copies") > 1)).select(
        *LEDGER_COLUMNS, F.lit("duplicate").alias("outcome"), (F.col("copies") - 1).alias("copies")
    )
    quarantined = expand_copies(failed.unionByName(repeats), "copies")
    quarantined.write.partitionBy("outcome").parquet(quarantine_dir)

    written_valid = spark.read.schema(valid.schema).parquet(valid_dir).select(F.lit("valid").alias("outcome"))
    written_bad = spark.read.schema(quarantined.schema).parquet(quarantine_dir).select("outcome")
    return (
        written_valid.unionByName(written_bad)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


LEDGER_INGEST_SQL = """
WITH checked AS (
  SELECT l.*, a.account_id IS NOT NULL AS known,
         row_number() OVER (PARTITION BY l.account_id, l.document_id, l.document_type, l.related_transaction_id,
             l.leg_type, l.description, l.direction, l.amount, l.balance_before, l.frozen_before,
             l.reserved_before, l.created_at) AS copy_no
  FROM ledger l LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = l.account_id
)
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE WHEN created_at IS NULL THEN 'null_time'
              WHEN amount IS NULL THEN 'null_amount'
              WHEN direction IS NULL OR direction NOT IN ('NC', 'ND') THEN 'bad_direction'
              WHEN NOT known THEN 'unknown_account'
              WHEN leg_type IS NULL THEN 'null_leg_type'
              WHEN copy_no > 1 THEN 'duplicate'
              ELSE 'valid' END AS outcome
  FROM checked
) GROUP BY outcome
"""

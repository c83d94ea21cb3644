"""Incremental statement refresh: recompute only account-months whose legs changed.

Statements are stored per calendar month in ``<store>/statements``,
partitioned by period and account bucket.  A fingerprint per account and
month (leg count and an order-independent sum of row hashes) tells which
months received new, late or corrected legs.  A run recomputes the changed
(period, bucket) units, one distributed job per changed month, overwrites
exactly those partitions, and only then records their new fingerprints.  A run stopped before the
fingerprints are written leaves them stale, so the next run recomputes the
same units again: resuming is safe and never double-writes.  Every stored
unit also holds one row without a ``ledger_account_id``; readers skip it.
"""

from __future__ import annotations

import os
from calendar import monthrange
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.llm.id_filter import id_bitmap, maybe_in, maybe_marked
from settlekit.operators.legs import in_period, known_accounts
from settlekit.operators.lines import StatementInputs
from settlekit.operators.statement import account_statement
from settlekit.runtime import materialize, passing

ACCOUNT_BUCKETS = 64
LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]


class TablesView:
    """Input tables with some replaced (for instance a ledger narrowed to some accounts)."""

    def __init__(self, base, **overrides: DataFrame):
        self._base = base
        self._overrides = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return getattr(self._base, name)


def with_sales_of(tables, ledger: DataFrame, legs: DataFrame) -> TablesView:
    """``tables`` with this ledger, and without most sale data that none of ``legs`` names.

    A statement of few legs needs few transactions, orders and cards; the others go before joins shuffle them.
    """
    named = id_bitmap(legs.select(F.coalesce("related_transaction_id", "document_id")))
    of_legs = {
        name: maybe_marked(getattr(tables, name), "transaction_id", named)
        for name in ("transactions", "transaction_extras", "transaction_cards")
    }
    orders = maybe_in(tables.sales_orders, "order_id", of_legs["transactions"].select("order_id"))
    cards = maybe_in(tables.cards, "card_id", of_legs["transaction_cards"].select("card_id"))
    return TablesView(tables, ledger=ledger, sales_orders=orders, cards=cards, **of_legs)


def _bucket(account: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(account), F.lit(ACCOUNT_BUCKETS)).cast("int")


def month_fingerprints(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month: leg count and a sum of row hashes that changes with any leg."""
    legs = ledger.where(F.col("created_at").isNotNull()).join(
        known_accounts(accounts).select("account_id"), "account_id", "left_semi"
    )
    row_hash = F.xxhash64(*[F.col(c) for c in LEDGER_COLUMNS]).cast("decimal(38,0)")
    return legs.groupBy(
        "account_id", F.date_format(F.trunc(F.to_date("created_at"), "month"), "yyyy-MM-dd").alias("period")
    ).agg(F.count(F.lit(1)).alias("legs"), F.sum(row_hash).alias("fingerprint")).withColumn(
        "account_bucket", _bucket(F.col("account_id"))
    )


def _read_or_none(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _month_end(period: str) -> str:
    """Last microsecond of the month, so that every leg belongs to one month."""
    d = date.fromisoformat(period)
    return f"{d.replace(day=monthrange(d.year, d.month)[1])} 23:59:59.999999"


def _refresh(tables, statements_dir: str, prints_dir: str) -> None:
    """Recompute the months and account buckets whose fingerprints differ from the stored ones."""
    spark = tables.ledger.sparkSession
    current = materialize(month_fingerprints(tables.ledger, tables.accounts))
    stored = _read_or_none(spark, prints_dir)
    if stored is None:
        changed = current
    else:
        stored = stored.where(F.col("account_id").isNotNull()).withColumn("period", F.col("period").cast("string"))
        # Both ways: an account-month that has lost all its legs is only in the stored fingerprints.
        key = ["account_id", "period", "legs", "fingerprint"]
        changed = current.join(stored, key, "left_anti").unionByName(stored.select(*current.columns).join(current, key, "left_anti"))
    units = materialize(changed.select("period", "account_bucket").distinct())
    periods = sorted(r[0] for r in units.select("period").distinct().collect())
    for period in periods:
        # One write per changed month: the months of a run are few (bounded by
        # the calendar, not the data), and each write covers every changed
        # account bucket of that month in one distributed job.
        buckets = [r[0] for r in units.where(F.col("period") == period).select("account_bucket").collect()]
        ledger = tables.ledger.where(_bucket(F.col("account_id")).isin(buckets))
        start, end = f"{period} 00:00:00", _month_end(period)
        legs = ledger.where(in_period("created_at", start, end))
        inputs = StatementInputs(with_sales_of(tables, ledger, legs), start, end)
        fresh = account_statement(inputs).withColumns(
            {"period": F.lit(period), "account_bucket": _bucket(F.col("ledger_account_id"))}
        )
        # A row without an account stands for every recomputed bucket, so that one that lost all its lines is replaced too.
        marks = spark.createDataFrame([(period, b) for b in buckets], "period string, account_bucket int")
        fresh = fresh.unionByName(marks, allowMissingColumns=True)
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "account_bucket")
            .parquet(statements_dir)
        )
        # Fingerprints of a month are recorded only after its statements are written.
        (
            current.join(units.where(F.col("period") == period), ["period", "account_bucket"], "left_semi")
            .unionByName(marks, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "account_bucket")
            .parquet(prints_dir)
        )


def statement_period_refresh(tables, store: str) -> DataFrame:
    """Refresh stored monthly statements whose account-months changed; return the store's line counts."""
    spark = tables.ledger.sparkSession
    statements_dir = os.path.join(store, "statements")
    with passing(spark):
        _refresh(tables, statements_dir, os.path.join(store, "fingerprints"))
    result = _read_or_none(spark, statements_dir)
    if result is None:
        return spark.createDataFrame([], "period string, ledger_account_id bigint, lines bigint")
    return result.where(F.col("ledger_account_id").isNotNull()).groupBy(F.col("period").cast("string").alias("period"), "ledger_account_id").agg(
        F.count(F.lit(1)).alias("lines")
    )

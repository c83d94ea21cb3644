"""Ledger legs of a period, attached to their account and signed by direction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import signed_amount

LEG_COLUMNS = [
    "account_id",
    "account_name",
    "currency",
    "document_id",
    "document_type",
    "related_id",
    "leg_type",
    "description",
    "signed_amount",
    "balance_before",
    "frozen_before",
    "reserved_before",
    "created_at",
]


def ts_literal(value: str | datetime) -> Column:
    """A wall-clock timestamp literal (no time zone)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def in_period(ts: Column | str, start: str | datetime, end: str | datetime) -> Column:
    """start <= ts <= end, both ends inclusive; NULL times are outside."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_literal(start)) & (ts <= ts_literal(end))


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Account id, name and currency of every account with an id."""
    return accounts.select("account_id", F.col("name").alias("account_name"), "currency").where(
        F.col("account_id").isNotNull()
    )


def signed_legs(ledger: DataFrame, accounts: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Legs with start <= created_at <= end of accounts that exist.

    Adds the account's name and currency, ``related_id`` (the related
    transaction, else the document) and ``signed_amount``.  Identical legs
    each give a row.  The period filter reaches the Parquet scan.
    """
    legs = ledger.where(in_period("created_at", start, end))
    legs = legs.join(known_accounts(accounts), "account_id", "inner")
    return legs.select(
        "account_id",
        "account_name",
        "currency",
        "document_id",
        "document_type",
        F.coalesce("related_transaction_id", "document_id").alias("related_id"),
        "leg_type",
        "description",
        signed_amount().alias("signed_amount"),
        "balance_before",
        "frozen_before",
        "reserved_before",
        "created_at",
    )


# DuckDB check of signed_legs over the period {start} .. {end}.
SIGNED_LEGS_SQL = """
SELECT l.account_id, a.name AS account_name, a.currency, l.document_id, l.document_type,
       coalesce(l.related_transaction_id, l.document_id) AS related_id, l.leg_type, l.description,
       CASE WHEN l.direction = 'NC' THEN l.amount ELSE -l.amount END AS signed_amount,
       l.balance_before, l.frozen_before, l.reserved_before, l.created_at
FROM ledger l JOIN accounts a ON a.account_id = l.account_id
WHERE l.created_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
"""

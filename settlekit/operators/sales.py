"""Transactions behind sale and refund legs, with order, payer and extra data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.functions.text import blank, scrub_delimiters, whole_number


def same_value(a: Column, b: Column) -> Column:
    """``a = b`` for a join whose other keys alone shall deal out the rows.

    A plain equality would become a key of the join, and rows that already lie
    together by the other keys would be shuffled once more.
    """
    return (a <= b) & (a >= b)


def referenced_transactions(legs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions named by each account's sale or refund legs.

    One row per distinct (account, related transaction) that exists in
    ``transactions``; the same transaction appears once per account naming it.
    All transaction columns are kept.  ``legs`` may also be the operation
    groups of the legs, which name the same transactions in fewer rows.
    """
    named = (
        legs.where(F.col("document_type").isin(codes.SALE_DOCUMENT_TYPES))
        .select("account_id", F.col("related_id").alias("transaction_id"))
        .distinct()
    )
    return named.join(transactions, "transaction_id", "inner")


def payer_columns(more_names: tuple[str, ...] = ()) -> list:
    """Payer contact fields: first non-NULL of the transaction's and order's columns, else ''.

    ``more_names`` are columns to take the payer's name from when both lack it.
    """
    return [
        blank(F.coalesce("payer_email", "buyer_email")).alias("payer_email"),
        blank(F.coalesce("payer_name", "buyer_name", *more_names)).alias("payer_name"),
        blank(F.coalesce("payer_document", "buyer_document")).alias("payer_document"),
        scrub_delimiters(blank(F.coalesce("order_country", "billing_country"))).alias("payer_country"),
        scrub_delimiters(blank(F.coalesce("order_street", "billing_street"))).alias("payer_address"),
        scrub_delimiters(blank(F.coalesce("payer_phone", "order_phone"))).alias("payer_phone"),
    ]


def paying_cards(transaction_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """Holder and masked number of the card that paid each transaction; unknown cards are left out."""
    return transaction_cards.join(cards, "card_id").select("transaction_id", "holder_name", "masked_number")


def _orders(sales_orders: DataFrame) -> DataFrame:
    """Orders with one country, street and phone each: the first that is known."""
    return sales_orders.select(
        "order_id",
        F.col("account_id").alias("order_account_id"),
        "reference",
        F.col("description").alias("order_description"),
        "buyer_email",
        "buyer_name",
        "buyer_document",
        F.coalesce("shipping_country", "buyer_country").alias("order_country"),
        F.coalesce("shipping_street", "buyer_street").alias("order_street"),
        F.coalesce("buyer_phone", "shipping_phone", "buyer_address_phone").alias("order_phone"),
    )


def transaction_orders(transactions: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Order data of every transaction, by ``placed_id`` and ``placed_order_id``; repeated transactions give one row."""
    placed = transactions.select(F.col("transaction_id").alias("placed_id"), "order_id").repartition("order_id").distinct()
    return placed.join(_orders(sales_orders), "order_id", "inner").withColumnRenamed("order_id", "placed_order_id")


def payer_profile(transactions: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Payer contact data per transaction whose order exists."""
    joined = transactions.join(_orders(sales_orders), "order_id", "inner")
    return joined.select("transaction_id", *payer_columns())


def sales_detail(
    transactions: DataFrame,
    sales_orders: DataFrame,
    agreements: DataFrame,
    transaction_extras: DataFrame,
    promotions: DataFrame,
    paid_with: DataFrame | None = None,
    placed: DataFrame | None = None,
) -> DataFrame:
    """Transactions with their order, agreement, extras and promotion.

    A missing order or agreement drops the transaction.  Each extras row
    gives one row (repeats kept); a transaction without extras keeps one row.
    The promotion is looked up by the extras' text id read as a whole number,
    so junk ids simply match nothing.  Extra columns of ``transactions`` (such
    as the naming account) are carried through.  ``paid_with`` (see
    :func:`paying_cards`) adds the card's masked number, and its holder names
    the payer when transaction and order don't.  ``placed`` (see
    :func:`transaction_orders`) brings the orders to the transactions, which then
    stay dealt out by their id for later joins.
    """
    agreements = agreements.select("agreement_id", "payment_method")
    promos = promotions.select("promotion_id", F.col("name").alias("promotion_name"))
    extras = transaction_extras.select(
        "transaction_id",
        F.col("installments").alias("extra_installments"),
        whole_number("promotion_id").alias("extra_promotion_id"),
        "requested_currency",
        "requested_amount",
    )
    # Everything kept by transaction comes first, so that transactions are dealt out by their id once, before the wide orders join.
    d = transactions.join(extras, "transaction_id", "left")
    if paid_with is not None:
        d = d.join(paid_with, "transaction_id", "left").withColumn("card_number", blank("masked_number")).drop("masked_number")
    d = d.join(promos, d["extra_promotion_id"] == promos["promotion_id"], "left").drop("promotion_id")
    d = d.join(agreements, "agreement_id", "inner")
    if placed is None:
        d = d.join(_orders(sales_orders), "order_id", "inner")
    else:
        same_order = same_value(F.col("order_id"), F.col("placed_order_id"))
        d = d.join(placed, (F.col("transaction_id") == F.col("placed_id")) & same_order, "inner").drop("placed_id", "placed_order_id")
    raw_contact = {
        "holder_name",
        "payer_email",
        "payer_name",
        "payer_document",
        "payer_phone",
        "billing_country",
        "billing_street",
        "buyer_email",
        "buyer_name",
        "buyer_document",
        "order_country",
        "order_street",
        "order_phone",
    }
    return d.select(
        *[c for c in d.columns if c not in raw_contact],
        blank("extra_installments").alias("installments"),
        blank("promotion_name").alias("promotion"),
        blank("authorization_code").alias("authorization_code_text"),
        *payer_columns(() if paid_with is None else ("holder_name",)),
    )


def sale_enrichment(
    transactions: DataFrame,
    sales_orders: DataFrame,
    agreements: DataFrame,
    transaction_extras: DataFrame,
    promotions: DataFrame,
) -> DataFrame:
    """Descriptive sale data per transaction (see :func:`sales_detail`)."""
    d = sales_detail(transactions, sales_orders, agreements, transaction_extras, promotions)
    return d.select(
        "transaction_id",
        "order_id",
        F.col("order_account_id").alias("account_id"),
        "reference",
        F.col("order_description").alias("description"),
        "payment_method",
        "installments",
        "promotion",
        F.col("authorization_code_text").alias("authorization_code"),
        "requested_currency",
        "requested_amount",
    )


REFERENCED_TRANSACTIONS_SQL = """
WITH named AS (
  SELECT DISTINCT l.account_id, coalesce(l.related_transaction_id, l.document_id) AS transaction_id
  FROM ledger l JOIN accounts a ON a.account_id = l.account_id
  WHERE l.created_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
    AND l.document_type IN ('ORDER', 'REVERSION')
)
SELECT n.account_id, t.transaction_id, t.transaction_type, t.order_id, t.agreement_id,
       t.parent_transaction_id, t.created_at
FROM named n JOIN transactions t ON t.transaction_id = n.transaction_id
"""

PAYER_PROFILE_SQL = """
SELECT t.transaction_id,
  coalesce(t.payer_email, o.buyer_email, '') AS payer_email,
  coalesce(t.payer_name, o.buyer_name, '') AS payer_name,
  coalesce(t.payer_document, o.buyer_document, '') AS payer_document,
  replace(coalesce(o.shipping_country, o.buyer_country, t.billing_country, ''), ';', ',') AS payer_country,
  replace(coalesce(o.shipping_street, o.buyer_street, t.billing_street, ''), ';', ',') AS payer_address,
  replace(coalesce(t.payer_phone, o.buyer_phone, o.shipping_phone, o.buyer_address_phone, ''), ';', ',')
    AS payer_phone
FROM transactions t JOIN sales_orders o ON o.order_id = t.order_id
"""

SALE_ENRICHMENT_SQL = """
WITH x AS (
  SELECT *, CASE WHEN try_cast(trim(promotion_id) AS DECIMAL(38,6))
                      = floor(try_cast(trim(promotion_id) AS DECIMAL(38,6)))
                 THEN try_cast(try_cast(trim(promotion_id) AS DECIMAL(38,6)) AS BIGINT) END AS promo_key
  FROM transaction_extras
)
SELECT t.transaction_id, t.order_id, o.account_id, o.reference, o.description, g.payment_method,
       coalesce(x.installments, '') AS installments, coalesce(p.name, '') AS promotion,
       coalesce(t.authorization_code, '') AS authorization_code, x.requested_currency, x.requested_amount
FROM transactions t
JOIN sales_orders o ON o.order_id = t.order_id
JOIN agreements g ON g.agreement_id = t.agreement_id
LEFT JOIN x ON x.transaction_id = t.transaction_id
LEFT JOIN promotions p ON p.promotion_id = x.promo_key
"""

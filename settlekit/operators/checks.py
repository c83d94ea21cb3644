"""Data-quality reports over the ledger and its reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit import codes, schemas
from settlekit.functions.money import signed_amount
from settlekit.operators.ordered import prior_values, time_bucket

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]


def duplicate_legs_report(ledger: DataFrame) -> DataFrame:
    """Ledger rows that occur more than once (all twelve columns equal, NULL matching NULL)."""
    counted = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "account_id", "document_id", "leg_type", "amount", "created_at", "copies"
    )


def balance_continuity_check(ledger: DataFrame) -> DataFrame:
    """Legs whose stored balance does not follow from the account's previous leg.

    Identical rows count once; legs without a time or a balance are left out.
    Legs tied at one time are skipped together with the leg after them, since
    their order is unknown.  The expected balance is the previous leg's
    balance plus its signed amount (plus 0 after a hold leg).  The previous
    leg is found by a bucketed lag (no per-account single task).
    """
    legs = (
        ledger.where(F.col("created_at").isNotNull() & F.col("balance_before").isNotNull())
        .select(*LEDGER_COLUMNS)
        .distinct()
    )
    instant = Window.partitionBy("account_id", "created_at")
    legs = legs.withColumn("tied", F.count(F.lit(1)).over(instant) > 1).withColumn(
        "pick", F.row_number().over(instant.orderBy(*[F.col(c).asc_nulls_last() for c in LEDGER_COLUMNS]))
    )
    instants = legs.where(F.col("pick") == 1)
    step = F.when(F.col("leg_type").isin(codes.HOLD_TYPES), F.lit(0).cast("decimal(18,2)")).otherwise(
        signed_amount()
    )
    with_prev = prior_values(
        instants,
        ["account_id"],
        time_bucket("created_at"),
        [F.col("created_at")],
        {"prev": F.struct(F.col("tied").alias("tied"), F.col("balance_before").alias("balance"), step.alias("step"))},
        materialize_input=True,
    )
    expected = (F.col("prev.balance") + F.col("prev.step")).cast("decimal(28,2)")
    checked = with_prev.where(~F.col("tied") & F.col("prev").isNotNull() & ~F.col("prev.tied")).withColumn(
        "expected", expected
    )
    return checked.where(F.col("expected").isNotNull() & (F.col("balance_before") != F.col("expected"))).select(
        "account_id",
        "document_id",
        "leg_type",
        "created_at",
        "balance_before",
        "expected",
        (F.col("balance_before") - F.col("expected")).cast("decimal(28,2)").alias("gap"),
    )


def unmatched_payout_legs(ledger: DataFrame, payout_orders: DataFrame) -> DataFrame:
    """Payout documents with no payout order on the same account: 'no_order' or 'other_account'."""
    payout_docs = ledger.where(F.col("document_type").isin(codes.DOC_PAYOUT, codes.DOC_PAYOUT_REVERSION))
    docs = payout_docs.groupBy("account_id", "document_id").agg(F.count(F.lit(1)).alias("legs"))
    orders = payout_orders.select("account_id", F.col("payout_id").cast("string").alias("document_id"))
    unmatched = docs.join(orders, ["account_id", "document_id"], "left_anti")
    known_ids = orders.select("document_id").distinct().withColumn("known", F.lit(True))
    out = unmatched.join(known_ids, "document_id", "left")
    reason = F.when(F.col("known"), F.lit("other_account")).otherwise(F.lit("no_order"))
    return out.select("account_id", "document_id", reason.alias("reason"), "legs")


def dropped_sales_report(
    ledger: DataFrame, transactions: DataFrame, sales_orders: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Transactions named by sale or refund legs that cannot reach the statement, with the reason."""
    named = (
        ledger.where(F.col("document_type").isin(codes.SALE_DOCUMENT_TYPES))
        .select(F.coalesce("related_transaction_id", "document_id").alias("transaction_id"))
        .distinct()
    )
    t = transactions.select("transaction_id", "order_id", "agreement_id", F.lit(True).alias("has_txn"))
    o = sales_orders.select("order_id", F.lit(True).alias("has_order")).distinct()
    a = agreements.select("agreement_id", F.lit(True).alias("has_agreement")).distinct()
    d = named.join(t, "transaction_id", "left").join(o, "order_id", "left").join(a, "agreement_id", "left")
    reason = (
        F.when(F.col("has_txn").isNull(), F.lit("no_transaction"))
        .when(F.col("has_order").isNull(), F.lit("no_order"))
        .when(F.col("has_agreement").isNull(), F.lit("no_agreement"))
    )
    return d.select("transaction_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_payout_reversals(legs: DataFrame) -> DataFrame:
    """Payout reversals of the period whose payout has no leg in it (the statement loses them)."""
    reversals = (
        legs.where(F.col("document_type") == codes.DOC_PAYOUT_REVERSION)
        .groupBy("account_id", "document_id")
        .agg(F.min("created_at").alias("first_reversal_time"))
    )
    paid = legs.where(F.col("document_type") == codes.DOC_PAYOUT).select("account_id", "document_id")
    return reversals.join(paid, ["account_id", "document_id"], "left_anti")


def reversal_targets(ledger: DataFrame) -> DataFrame:
    """One row per (refund, void or chargeback leg, sale component its description says it undoes).

    A leg targets a code when its description starts, case-insensitively,
    with '<leg_type> <code>' ('_' matching any character).  Patterns are
    literals, compiled once per task.
    """
    legs = ledger.where(F.col("leg_type").isin(codes.SALE_REVERSAL_TYPES) & F.col("description").isNotNull())
    hits = []
    for code in codes.REVERSAL_CODES.values():
        cond = None
        for rtype in codes.SALE_REVERSAL_TYPES:
            one = (F.col("leg_type") == rtype) & F.col("description").ilike(f"{rtype} {code}%")
            cond = one if cond is None else (cond | one)
        hits.append(F.when(cond, F.lit(code)))
    targets = F.filter(F.array(*hits), lambda c: c.isNotNull())
    return legs.select(
        "account_id", "document_id", "leg_type", "description", "created_at", F.explode(targets).alias("target")
    )


DUPLICATE_LEGS_REPORT_SQL = """
SELECT account_id, document_id, leg_type, amount, created_at, count(*) AS copies
FROM ledger
GROUP BY account_id, document_id, document_type, related_transaction_id, leg_type, description, direction,
         amount, balance_before, frozen_before, reserved_before, created_at
HAVING count(*) >= 2
"""

UNMATCHED_PAYOUT_LEGS_SQL = """
WITH docs AS (
  SELECT account_id, document_id, count(*) AS legs FROM ledger
  WHERE document_type IN ('PAYMENT_ORDER', 'PAYMENT_ORDER_REVERSION') GROUP BY ALL
)
SELECT d.account_id, d.document_id,
       CASE WHEN EXISTS (SELECT 1 FROM payout_orders p WHERE CAST(p.payout_id AS VARCHAR) = d.document_id)
            THEN 'other_account' ELSE 'no_order' END AS reason, d.legs
FROM docs d
WHERE NOT EXISTS (SELECT 1 FROM payout_orders p
                  WHERE p.account_id = d.account_id AND CAST(p.payout_id AS VARCHAR) = d.document_id)
"""

DROPPED_SALES_REPORT_SQL = """
WITH named AS (
  SELECT DISTINCT coalesce(related_transaction_id, document_id) AS transaction_id FROM ledger
  WHERE document_type IN ('ORDER', 'REVERSION')
)
SELECT * FROM (
  SELECT n.transaction_id,
    CASE WHEN t.transaction_id IS NULL THEN 'no_transaction'
         WHEN NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = t.order_id) THEN 'no_order'
         WHEN NOT EXISTS (SELECT 1 FROM agreements a WHERE a.agreement_id = t.agreement_id) THEN 'no_agreement'
    END AS reason
  FROM named n LEFT JOIN transactions t ON t.transaction_id = n.transaction_id
) WHERE reason IS NOT NULL
"""

ORPHAN_PAYOUT_REVERSALS_SQL = """
WITH legs AS (
  SELECT l.* FROM ledger l JOIN accounts a ON a.account_id = l.account_id
  WHERE l.created_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
)
SELECT account_id, document_id, min(created_at) AS first_reversal_time
FROM legs r WHERE document_type = 'PAYMENT_ORDER_REVERSION'
  AND NOT EXISTS (SELECT 1 FROM legs p WHERE p.document_type = 'PAYMENT_ORDER'
                  AND p.account_id = r.account_id AND p.document_id = r.document_id)
GROUP BY ALL
"""

REVERSAL_TARGETS_SQL = """
WITH codes(target) AS (VALUES ('SALES'), ('POL_COMMISSION'), ('IVA_POL_COMMISSION'), ('TAX_POL_COMMISSION'),
  ('IVA_RETENTION'), ('ICA_RETENTION'), ('RENTA_RETENTION'), ('ADDITIONAL_WITHHOLDING_TAX'),
  ('IIBB_MERCHANT_COMMISION'), ('IIBB_PAYER_COMMISION'), ('IVA_MERCHANT_INTEREST'), ('IIBB_MERCHANT_INTEREST'),
  ('MONTHS_WITHOUT_INTEREST_COMMISION'), ('TAX_MONTHS_WITHOUT_INTEREST_COMMISION'), ('MERCHANT_INTEREST'),
  ('PAYER_INTEREST'))
SELECT l.account_id, l.document_id, l.leg_type, l.description, l.created_at, c.target
FROM ledger l JOIN codes c ON l.description ILIKE l.leg_type || ' ' || c.target || '%'
WHERE l.leg_type IN ('REVERSION', 'PARTIAL_REFUND', 'CHARGEBACK') AND l.description IS NOT NULL
"""

BALANCE_CONTINUITY_CHECK_SQL = """
WITH legs AS (
  SELECT DISTINCT * FROM ledger WHERE created_at IS NOT NULL AND balance_before IS NOT NULL
), instants AS (
  SELECT account_id, created_at, count(*) AS n, any_value(document_id) AS document_id,
         any_value(leg_type) AS leg_type, any_value(balance_before) AS balance_before,
         any_value(CASE WHEN leg_type IN ('FREEZE_FUND', 'UNFREEZE_FUND', 'RESERVE_FUND', 'RELEASE_RESERVE_FUND')
                        THEN 0 WHEN direction = 'NC' THEN amount ELSE -amount END) AS step
  FROM legs GROUP BY account_id, created_at
), seq AS (
  SELECT *, lag(n) OVER w AS prev_n, lag(balance_before) OVER w + lag(step) OVER w AS expected,
         row_number() OVER w AS k
  FROM instants WINDOW w AS (PARTITION BY account_id ORDER BY created_at)
)
SELECT account_id, document_id, leg_type, created_at, balance_before, expected, balance_before - expected AS gap
FROM seq WHERE k > 1 AND n = 1 AND prev_n = 1 AND expected IS NOT NULL AND balance_before <> expected
"""

"""Account-level summaries and per-leg renderings of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.functions.money import money_text, signed_amount
from settlekit.functions.text import masked_reference, reference_digits
from settlekit.functions.timefmt import date_key_from_text, timestamp_text
from settlekit.operators.legs import known_accounts

W = "decimal(28,2)"
SALE_TYPE = "SALES"


def _sum_of(types: list[str]) -> F.Column:
    v = F.col("signed_amount")
    return F.coalesce(F.sum(F.when(F.col("leg_type").isin(types), v)), F.lit(0)).cast(W)


def account_fee_summary(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month: gross sales, fees, fee VAT and withholdings (0 when none, also in a month whose legs have no amounts)."""
    legs = ledger.where(F.col("created_at").isNotNull())
    legs = legs.join(known_accounts(accounts), "account_id", "inner").withColumn("signed_amount", signed_amount())
    withholdings = [codes.SINGLE_CODE_COMPONENTS[c] for c in codes.WITHHOLDING_COMPONENTS]
    return legs.groupBy("account_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "currency").agg(
        _sum_of([SALE_TYPE]).alias("gross"),
        _sum_of(codes.FEE_TYPES).alias("fees"),
        _sum_of(codes.FEE_VAT_TYPES).alias("fee_vat"),
        _sum_of(withholdings).alias("withholdings"),
    )


def daily_account_net(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net money movement per account and day, hold legs excluded, with the leg count."""
    legs = ledger.where(
        F.col("created_at").isNotNull() & F.col("leg_type").isNotNull() & ~F.col("leg_type").isin(codes.HOLD_TYPES)
    )
    legs = legs.join(known_accounts(accounts).select("account_id"), "account_id", "left_semi")
    v = signed_amount()
    out = legs.groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).cast(W).alias("credits"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0)).cast(W).alias("debits"),
    )
    return out.withColumn("net", (F.col("credits") + F.col("debits")).cast(W))


def money_text_report(ledger: DataFrame) -> DataFrame:
    """Each leg's amount in the statement's fixed-width money text."""
    return ledger.select("account_id", "document_id", "amount", money_text("amount").alias("amount_text"))


def timestamp_text_report(ledger: DataFrame) -> DataFrame:
    """Each timed leg's statement time text and yyyyMMdd date key."""
    text = timestamp_text("created_at")
    return ledger.where(F.col("created_at").isNotNull()).select(
        "account_id",
        "document_id",
        "created_at",
        text.alias("time_text"),
        date_key_from_text(text).alias("date_key"),
    )


def reference_digits_report(sales_orders: DataFrame) -> DataFrame:
    """Each order's reference as batch files show it (first digit run) and as statements mask it."""
    return sales_orders.select(
        "order_id",
        "reference",
        reference_digits("reference").alias("reference_digits"),
        masked_reference("reference").alias("masked_reference"),
    )


_KNOWN = "FROM ledger l JOIN accounts a ON a.account_id = l.account_id"

ACCOUNT_FEE_SUMMARY_SQL = """
WITH legs AS (
  SELECT l.account_id, a.currency, CAST(date_trunc('month', l.created_at) AS DATE) AS month, l.leg_type,
         CASE WHEN l.direction = 'NC' THEN l.amount ELSE -l.amount END AS v
  """ + _KNOWN + """ WHERE l.created_at IS NOT NULL
)
SELECT account_id, month, currency,
  coalesce(sum(CASE WHEN leg_type = 'SALES' THEN v END), 0) AS gross,
  coalesce(sum(CASE WHEN leg_type IN ('POL_COMMISSION','PAYMENT_ORDER_POL_COMMISION',
      'PAYMENT_ORDER_POL_COMMISION_SUPPLIER','ACCOUNT_TRANSFER_COMISSION') THEN v END), 0) AS fees,
  coalesce(sum(CASE WHEN leg_type IN ('IVA_POL_COMMISSION','IVA_PAYMENT_ORDER_POL_COMMISION',
      'IVA_PAYMENT_ORDER_POL_COMMISION_SUPPLIER','IVA_ACCOUNT_TRANSFER_COMMISSION') THEN v END), 0) AS fee_vat,
  coalesce(sum(CASE WHEN leg_type IN ('IVA_RETENTION','ICA_RETENTION','RENTA_RETENTION',
      'ADDITIONAL_WITHHOLDING_TAX','IIBB_MERCHANT_COMMISION','IIBB_PAYER_COMMISION') THEN v END), 0)
    AS withholdings
FROM legs GROUP BY account_id, month, currency
"""

DAILY_ACCOUNT_NET_SQL = """
WITH legs AS (
  SELECT l.account_id, CAST(l.created_at AS DATE) AS day,
         CASE WHEN l.direction = 'NC' THEN l.amount ELSE -l.amount END AS v
  """ + _KNOWN + """
  WHERE l.created_at IS NOT NULL AND l.leg_type IS NOT NULL
    AND l.leg_type NOT IN ('FREEZE_FUND', 'UNFREEZE_FUND', 'RESERVE_FUND', 'RELEASE_RESERVE_FUND')
)
SELECT account_id, day, count(*) AS legs,
  coalesce(sum(CASE WHEN v > 0 THEN v END), 0) AS credits,
  coalesce(sum(CASE WHEN v < 0 THEN v END), 0) AS debits,
  coalesce(sum(CASE WHEN v > 0 THEN v END), 0) + coalesce(sum(CASE WHEN v < 0 THEN v END), 0) AS net
FROM legs GROUP BY account_id, day
"""

MONEY_TEXT_SQL = r"""
SELECT account_id, document_id, amount,
  CASE WHEN length(regexp_replace(CAST(amount AS VARCHAR), '^(-?)0\.', '\1.')) < 19
       THEN lpad(regexp_replace(CAST(amount AS VARCHAR), '^(-?)0\.', '\1.'), 19, ' ')
       ELSE regexp_replace(CAST(amount AS VARCHAR), '^(-?)0\.', '\1.') END AS amount_text
FROM ledger
"""

TIMESTAMP_TEXT_SQL = """
SELECT account_id, document_id, created_at, strftime(created_at, '%Y-%m-%d %H:%M:%S.%g') AS time_text,
       strftime(created_at, '%Y%m%d') AS date_key
FROM ledger WHERE created_at IS NOT NULL
"""

REFERENCE_DIGITS_SQL = """
SELECT order_id, reference, nullif(regexp_extract(reference, '[0-9]+'), '') AS reference_digits,
       reference || 'XXXXXXXXXXX' AS masked_reference
FROM sales_orders
"""

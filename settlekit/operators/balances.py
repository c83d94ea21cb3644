"""Balances built from ledger legs: open holds, monthly roll-forward, refunds against sales, missing postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.functions.money import signed_amount
from settlekit.functions.timefmt import whole_days
from settlekit.operators.legs import known_accounts
from settlekit.schemas import LEDGER

W = "decimal(28,2)"
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
# Leg types that hold funds back and that give them free again, by kind of hold.
HOLDS = {"RESERVE": ("RESERVE_FUND", "RELEASE_RESERVE_FUND"), "FREEZE": ("FREEZE_FUND", "UNFREEZE_FUND")}
HOLD_KEY = ["account_id", "document_id", "hold_kind"]
MOVEMENTS = {
    "sales": codes.DOC_ORDER,
    "refunds": codes.DOC_REVERSION,
    "payouts": codes.DOC_PAYOUT,
    "payout_refunds": codes.DOC_PAYOUT_REVERSION,
    "transfers": codes.DOC_TRANSFER,
    "adjustments": codes.DOC_ADJUSTMENT,
    "card_requests": codes.DOC_CARD_REQUEST,
}
CAPTURES = ["AUTHORIZATION_AND_CAPTURE", "CAPTURE"]
REVERSALS = ["VOID", "REFUND", "PARTIAL_REFUND", "CHARGEBACK"]


def _total(condition: F.Column, value: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(W)


def hold_legs(ledger: DataFrame) -> DataFrame:
    """Legs that hold funds back or free them (``holds`` tells which) with their kind of hold; identical legs count once."""
    kind = F.when(F.col("leg_type").isin(*HOLDS["RESERVE"]), "RESERVE").otherwise("FREEZE")
    types = [code for pair in HOLDS.values() for code in pair]
    legs = ledger.where(F.col("leg_type").isin(types)).dropDuplicates(LEDGER_COLUMNS)
    holds = F.col("leg_type").isin([pair[0] for pair in HOLDS.values()])
    return legs.select("account_id", "document_id", kind.alias("hold_kind"), holds.alias("holds"), "amount", "created_at")


def open_holds(ledger: DataFrame, accounts: DataFrame, end: str) -> DataFrame:
    """Reserved and frozen funds of each document that aren't settled at ``end``, with their age.

    Identical legs count once.  ``outstanding`` is negative when more was
    released than held.
    """
    until = F.lit(end).cast("timestamp_ntz")
    totals = hold_legs(ledger.where(F.col("created_at") <= until)).groupBy(*HOLD_KEY).agg(
        _total(F.col("holds"), F.col("amount")).alias("held"),
        _total(~F.col("holds"), F.col("amount")).alias("released"),
        F.min(F.when(F.col("holds"), F.col("created_at"))).alias("held_since"),
    )
    return (
        totals.withColumn("outstanding", (F.col("held") - F.col("released")).cast(W))
        .where("outstanding <> 0")
        .join(known_accounts(accounts), "account_id")
        .select(
            "account_id",
            "document_id",
            "hold_kind",
            "currency",
            "held",
            "released",
            "outstanding",
            "held_since",
            whole_days("held_since", until).alias("age_days"),
        )
    )


def balance_rollforward(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, movements by kind of document and closing balance of every account and month.

    Quiet months between an account's first and last leg appear with zero
    movements.  Holds move no money and are left out.  A month is one row per
    account, so the running balance sorts months and not legs.
    """
    counted = ledger.where(
        F.col("created_at").isNotNull() & F.col("leg_type").isNotNull() & ~F.col("leg_type").isin(codes.HOLD_TYPES)
    )
    kind, value = F.col("document_type"), signed_amount()
    sums = [_total(kind == code, value).alias(name) for name, code in MOVEMENTS.items()]
    sums.append(_total(~kind.isin(list(MOVEMENTS.values())), value).alias("other"))
    months = counted.groupBy("account_id", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(*sums)
    span = months.groupBy("account_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select("account_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    names = [*MOVEMENTS, "other"]
    every = calendar.join(months, ["account_id", "month"], "left").fillna(0, names)
    moved = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    so_far = Window.partitionBy("account_id").orderBy("month")
    return (
        every.withColumn("closing", F.sum(moved).over(so_far).cast(W))
        .withColumn("opening", (F.col("closing") - moved).cast(W))
        .join(known_accounts(accounts), "account_id")
        .select("account_id", "month", "currency", "opening", *[F.col(n).cast(W).alias(n) for n in names], "closing")
    )


def sales_and_returns(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Amount sold by transaction, and the legs that give back what was sold: reversal_id, returned, created_at."""
    legs = ledger.where(F.col("document_type").isin(codes.SALE_DOCUMENT_TYPES)).dropDuplicates(LEDGER_COLUMNS)
    value = F.coalesce(signed_amount(), F.lit(0))
    sold = (
        legs.where((F.col("document_type") == codes.DOC_ORDER) & (F.col("leg_type") == "SALES"))
        .groupBy(F.col("document_id").alias("transaction_id"))
        .agg(F.sum(value).cast(W).alias("sold"))
    )
    undoes_sale = F.upper("description").startswith(F.concat("leg_type", F.lit(" SALES")))
    returns = legs.where(
        (F.col("document_type") == codes.DOC_REVERSION)
        & F.col("leg_type").isin("REVERSION", "PARTIAL_REFUND", "CHARGEBACK")
        & undoes_sale
    ).select(F.col("document_id").alias("reversal_id"), (-value).alias("returned"), "created_at")
    return sold, returns


def sale_refund_balance(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """What refunds, voids and chargebacks gave back of every sale, and what remains of it."""
    sold, returns = sales_and_returns(ledger)
    given_back = returns.groupBy("reversal_id").agg(F.sum("returned").cast(W).alias("returned"))
    reversals = transactions.where(F.col("transaction_type").isin(REVERSALS)).select(
        F.col("transaction_id").alias("reversal_id"), "parent_transaction_id", "transaction_type"
    )
    charged = F.col("transaction_type") == "CHARGEBACK"
    returned = (
        reversals.join(given_back, "reversal_id")
        .groupBy(F.col("parent_transaction_id").alias("transaction_id"))
        .agg(
            _total(~charged, F.col("returned")).alias("refunded"),
            _total(charged, F.col("returned")).alias("charged_back"),
            F.count("*").alias("reversals"),
        )
    )
    sales = transactions.where(F.col("transaction_type").isin(CAPTURES)).select("transaction_id", "order_id")
    amounts = ["sold", "refunded", "charged_back"]
    return (
        sales.join(sold, "transaction_id", "left")
        .join(returned, "transaction_id", "left")
        .where("sold IS NOT NULL OR reversals IS NOT NULL")
        .fillna(0, [*amounts, "reversals"])
        .withColumn("remaining", (F.col("sold") - F.col("refunded") - F.col("charged_back")).cast(W))
        .select(
            "transaction_id", "order_id", *[F.col(a).cast(W).alias(a) for a in amounts], "reversals", "remaining",
            (F.col("remaining") < 0).alias("over_returned"),
        )
    )


def refund_cohorts(ledger: DataFrame, transactions: DataFrame, agreements: DataFrame, days: tuple[int, ...] = (7, 30, 60)) -> DataFrame:
    """What came back of each month's sales within some ``days`` of the sale and in all, by payment method.

    A return counts in the month of its sale.  Returns without a time count only
    in all.  Cohorts too young for a column aren't left out.
    """
    sold, returns = sales_and_returns(ledger)
    reversals = transactions.where(F.col("transaction_type").isin(REVERSALS)).select(
        F.col("transaction_id").alias("reversal_id"), F.col("parent_transaction_id").alias("transaction_id")
    )
    sales = (
        transactions.where(F.col("transaction_type").isin(CAPTURES))
        .select("transaction_id", "agreement_id", F.col("created_at").alias("sold_at"))
        .join(sold.where("sold > 0"), "transaction_id")
    )
    back = returns.join(reversals, "reversal_id").select("transaction_id", "returned", "created_at")
    # One row for the sale and one for each return: a busy cohort is summed up before it is shuffled.
    none = F.lit(None)
    rows = sales.select("agreement_id", "sold_at", "sold", none.alias("returned"), none.cast("timestamp_ntz").alias("created_at")).unionByName(
        sales.join(back, "transaction_id").select("agreement_id", "sold_at", none.alias("sold"), "returned", "created_at")
    )
    in_time = lambda d: F.col("created_at") <= F.col("sold_at") + F.make_dt_interval(F.lit(d))
    cohort = ["payment_method", F.trunc(F.to_date("sold_at"), "month").alias("month")]
    return rows.join(agreements, "agreement_id", "left").groupBy(*cohort).agg(
        F.count("sold").alias("sales"),
        F.sum("sold").cast(W).alias("sold"),
        *[_total(in_time(d), F.col("returned")).alias(f"back_{d}") for d in days],
        F.coalesce(F.sum("returned"), F.lit(0)).cast(W).alias("back_all"),
    )


def missing_postings(tables) -> DataFrame:
    """Documents that should be in the ledger and aren't, or only on another account."""
    kind = F.when(F.col("transaction_type").isin(CAPTURES), codes.DOC_ORDER).when(
        F.col("transaction_type").isin(REVERSALS), codes.DOC_REVERSION
    )
    expected = (
        tables.transactions.join(tables.sales_orders.select("order_id", "account_id"), "order_id", "left")
        .select(kind.alias("document_type"), F.col("transaction_id").alias("document_id"), "account_id")
        .where("document_type IS NOT NULL")
    )
    for table, code, document, account in [
        (tables.payout_orders, codes.DOC_PAYOUT, "payout_id", "account_id"),
        (tables.account_transfers, codes.DOC_TRANSFER, "transfer_id", "source_account_id"),
        (tables.adjustments, codes.DOC_ADJUSTMENT, "adjustment_id", "account_id"),
        (tables.card_requests, codes.DOC_CARD_REQUEST, "request_id", "account_id"),
    ]:
        expected = expected.unionByName(
            table.select(
                F.lit(code).alias("document_type"), F.col(document).cast("string").alias("document_id"), F.col(account).alias("account_id")
            )
        )
    posted = tables.ledger.groupBy("document_type", "document_id", F.col("account_id").alias("posted_to")).agg(F.count("*").alias("n"))
    key = ["document_type", "document_id"]
    return (
        expected.join(posted, key, "left")
        .groupBy(*key, "account_id")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("legs"),
            F.coalesce(F.bool_or(F.col("posted_to") == F.col("account_id")), F.lit(False)).alias("found"),
        )
        .where(~F.col("found") & ((F.col("legs") == 0) | F.col("account_id").isNotNull()))
        .select(*key, "account_id", F.when(F.col("legs") == 0, "missing").otherwise("other_account").alias("status"), "legs")
    )


OPEN_HOLDS_SQL = """
WITH legs AS (SELECT DISTINCT * FROM ledger WHERE created_at <= TIMESTAMP '{end}'),
kinds AS (
  SELECT *, CASE WHEN leg_type IN ('RESERVE_FUND', 'RELEASE_RESERVE_FUND') THEN 'RESERVE' ELSE 'FREEZE' END AS hold_kind,
    leg_type IN ('RESERVE_FUND', 'FREEZE_FUND') AS holds
  FROM legs WHERE leg_type IN ('RESERVE_FUND', 'RELEASE_RESERVE_FUND', 'FREEZE_FUND', 'UNFREEZE_FUND')
)
SELECT k.account_id, document_id, hold_kind, any_value(a.currency) AS currency,
  coalesce(sum(amount) FILTER (WHERE holds), 0) AS held, coalesce(sum(amount) FILTER (WHERE NOT holds), 0) AS released,
  coalesce(sum(amount) FILTER (WHERE holds), 0) - coalesce(sum(amount) FILTER (WHERE NOT holds), 0) AS outstanding,
  min(created_at) FILTER (WHERE holds) AS held_since,
  floor(epoch(TIMESTAMP '{end}' - min(created_at) FILTER (WHERE holds)) / 86400)::BIGINT AS age_days
FROM kinds k JOIN accounts a ON a.account_id = k.account_id
GROUP BY k.account_id, document_id, hold_kind
HAVING coalesce(sum(amount) FILTER (WHERE holds), 0) <> coalesce(sum(amount) FILTER (WHERE NOT holds), 0)
"""

BALANCE_ROLLFORWARD_SQL = """
WITH legs AS (
  SELECT l.account_id, date_trunc('month', created_at)::DATE AS month, document_type AS d,
    CASE WHEN direction = 'NC' THEN amount ELSE -amount END AS v
  FROM ledger l JOIN accounts a ON a.account_id = l.account_id
  WHERE created_at IS NOT NULL AND leg_type IS NOT NULL
    AND leg_type NOT IN ('FREEZE_FUND', 'UNFREEZE_FUND', 'RESERVE_FUND', 'RELEASE_RESERVE_FUND')
), span AS (SELECT account_id, min(month) AS a, max(month) AS b FROM legs GROUP BY 1),
months AS (SELECT account_id, unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS month FROM span),
sums AS (
  SELECT m.account_id, m.month, coalesce(sum(v), 0) AS moved,
    coalesce(sum(v) FILTER (WHERE d = 'ORDER'), 0) AS sales, coalesce(sum(v) FILTER (WHERE d = 'REVERSION'), 0) AS refunds,
    coalesce(sum(v) FILTER (WHERE d = 'PAYMENT_ORDER'), 0) AS payouts,
    coalesce(sum(v) FILTER (WHERE d = 'PAYMENT_ORDER_REVERSION'), 0) AS payout_refunds,
    coalesce(sum(v) FILTER (WHERE d = 'ACCOUNT_TRANSFER'), 0) AS transfers,
    coalesce(sum(v) FILTER (WHERE d = 'DISCRETIONARY'), 0) AS adjustments,
    coalesce(sum(v) FILTER (WHERE d = 'PAYMENT_CARD_REQUEST'), 0) AS card_requests
  FROM months m LEFT JOIN legs l ON l.account_id = m.account_id AND l.month = m.month GROUP BY 1, 2
)
SELECT s.account_id, s.month, a.currency, sum(moved) OVER w - moved AS opening, sales, refunds, payouts, payout_refunds,
  transfers, adjustments, card_requests,
  moved - sales - refunds - payouts - payout_refunds - transfers - adjustments - card_requests AS other,
  sum(moved) OVER w AS closing
FROM sums s JOIN accounts a ON a.account_id = s.account_id
WINDOW w AS (PARTITION BY s.account_id ORDER BY s.month)
"""

SALE_REFUND_BALANCE_SQL = """
WITH legs AS (
  SELECT document_type, document_id, leg_type, description,
    coalesce(CASE WHEN direction = 'NC' THEN amount ELSE -amount END, 0) AS v
  FROM (SELECT DISTINCT * FROM ledger)
), sold AS (
  SELECT document_id, sum(v) AS sold FROM legs WHERE document_type = 'ORDER' AND leg_type = 'SALES' GROUP BY 1
), back AS (
  SELECT t.parent_transaction_id AS sale, t.transaction_type, -sum(v) AS v
  FROM transactions t JOIN legs l ON l.document_id = t.transaction_id
  WHERE t.transaction_type IN ('VOID', 'REFUND', 'PARTIAL_REFUND', 'CHARGEBACK') AND l.document_type = 'REVERSION'
    AND l.leg_type IN ('REVERSION', 'PARTIAL_REFUND', 'CHARGEBACK')
    AND starts_with(upper(l.description), l.leg_type || ' SALES')
  GROUP BY t.transaction_id, 1, 2
), given AS (
  SELECT sale, coalesce(sum(v) FILTER (WHERE transaction_type <> 'CHARGEBACK'), 0) AS refunded,
    coalesce(sum(v) FILTER (WHERE transaction_type = 'CHARGEBACK'), 0) AS charged_back, count(*) AS reversals
  FROM back GROUP BY 1
)
SELECT t.transaction_id, t.order_id, coalesce(sold, 0) AS sold, coalesce(refunded, 0) AS refunded,
  coalesce(charged_back, 0) AS charged_back, coalesce(reversals, 0) AS reversals,
  coalesce(sold, 0) - coalesce(refunded, 0) - coalesce(charged_back, 0) AS remaining,
  coalesce(sold, 0) - coalesce(refunded, 0) - coalesce(charged_back, 0) < 0 AS over_returned
FROM transactions t LEFT JOIN sold ON sold.document_id = t.transaction_id LEFT JOIN given ON given.sale = t.transaction_id
WHERE t.transaction_type IN ('AUTHORIZATION_AND_CAPTURE', 'CAPTURE') AND (sold IS NOT NULL OR reversals IS NOT NULL)
"""

REFUND_COHORTS_SQL = """
WITH legs AS (
  SELECT document_type, document_id, leg_type, description, created_at,
    coalesce(CASE WHEN direction = 'NC' THEN amount ELSE -amount END, 0) AS v
  FROM (SELECT DISTINCT * FROM ledger)
), sales AS (
  SELECT t.transaction_id, any_value(t.created_at) AS moment, any_value(g.payment_method) AS payment_method, sum(v) AS sold
  FROM transactions t JOIN legs l ON l.document_id = t.transaction_id LEFT JOIN agreements g ON g.agreement_id = t.agreement_id
  WHERE t.transaction_type IN ('AUTHORIZATION_AND_CAPTURE', 'CAPTURE') AND document_type = 'ORDER' AND leg_type = 'SALES'
  GROUP BY 1 HAVING sum(v) > 0
), back AS (
  SELECT s.transaction_id, sum(-v) AS back_all, sum(-v) FILTER (WHERE l.created_at <= s.moment + INTERVAL 7 DAY) AS back_7,
    sum(-v) FILTER (WHERE l.created_at <= s.moment + INTERVAL 30 DAY) AS back_30, sum(-v) FILTER (WHERE l.created_at <= s.moment + INTERVAL 60 DAY) AS back_60
  FROM sales s JOIN transactions t ON t.parent_transaction_id = s.transaction_id JOIN legs l ON l.document_id = t.transaction_id
  WHERE t.transaction_type IN ('VOID', 'REFUND', 'PARTIAL_REFUND', 'CHARGEBACK') AND l.document_type = 'REVERSION'
    AND l.leg_type IN ('REVERSION', 'PARTIAL_REFUND', 'CHARGEBACK') AND starts_with(upper(l.description), l.leg_type || ' SALES')
  GROUP BY 1
)
SELECT payment_method, date_trunc('month', moment)::DATE AS month, count(*) AS sales, sum(sold) AS sold, coalesce(sum(back_7), 0) AS back_7,
  coalesce(sum(back_30), 0) AS back_30, coalesce(sum(back_60), 0) AS back_60, coalesce(sum(back_all), 0) AS back_all
FROM sales s LEFT JOIN back b ON b.transaction_id = s.transaction_id GROUP BY 1, 2
"""

MISSING_POSTINGS_SQL = """
WITH expected AS (
  SELECT CASE WHEN transaction_type IN ('AUTHORIZATION_AND_CAPTURE', 'CAPTURE') THEN 'ORDER' ELSE 'REVERSION' END AS document_type,
    transaction_id AS document_id, o.account_id
  FROM transactions t LEFT JOIN sales_orders o ON o.order_id = t.order_id
  WHERE transaction_type IN ('AUTHORIZATION_AND_CAPTURE', 'CAPTURE', 'VOID', 'REFUND', 'PARTIAL_REFUND', 'CHARGEBACK')
  UNION ALL SELECT 'PAYMENT_ORDER', payout_id::VARCHAR, account_id FROM payout_orders
  UNION ALL SELECT 'ACCOUNT_TRANSFER', transfer_id, source_account_id FROM account_transfers
  UNION ALL SELECT 'DISCRETIONARY', adjustment_id, account_id FROM adjustments
  UNION ALL SELECT 'PAYMENT_CARD_REQUEST', request_id, account_id FROM card_requests
)
SELECT e.document_type, e.document_id, e.account_id,
  CASE WHEN count(l.document_id) = 0 THEN 'missing' ELSE 'other_account' END AS status, count(l.document_id) AS legs
FROM expected e LEFT JOIN ledger l ON l.document_type = e.document_type AND l.document_id = e.document_id
GROUP BY 1, 2, 3
HAVING count(l.document_id) = 0 OR (e.account_id IS NOT NULL AND NOT bool_or(l.account_id = e.account_id))
"""

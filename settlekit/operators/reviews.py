"""Patterns worth a closer look: rings of transfers, bursts of chargebacks, mistyped payers, unusual fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.functions.money import signed_amount
from settlekit.operators.balances import CAPTURES, LEDGER_COLUMNS, W
from settlekit.operators.legs import known_accounts
from settlekit.operators.sales import payer_profile
from settlekit.runtime import materialize


def _slice(ts: str, days: int) -> Column:
    """Number of the ``days``-long slice of time that an unzoned time falls in."""
    return F.floor(F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / days)


# Rings of transfers.


def account_transfers(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """(transfer_id, source, target, sent_at, amount): one row for each account that a posted transfer reached."""
    legs = ledger.where(
        (F.col("document_type") == codes.DOC_TRANSFER) & (F.col("leg_type") == codes.DOC_TRANSFER) & F.col("created_at").isNotNull()
    )
    posted = legs.groupBy(F.col("document_id").alias("transfer_id"), "account_id").agg(
        F.min("created_at").alias("sent_at"), F.max(F.coalesce("amount", F.lit(0))).alias("amount")
    )
    sent = posted.join(transfers, "transfer_id").where("account_id = source_account_id")
    sent = sent.select("transfer_id", F.col("account_id").alias("source"), "sent_at", "amount")
    return sent.join(posted.select("transfer_id", F.col("account_id").alias("target")), "transfer_id").where("source <> target")


def transfer_rings(ledger: DataFrame, transfers: DataFrame, longest: int = 4, days: int = 7) -> DataFrame:
    """Chains of 2 to ``longest`` transfers that bring money back to the account it left within ``days``.

    Transfers that can't be part of a ring go first: nobody paid their source, or
    their target paid nobody, within some ``days``.  Then chains grow by one
    transfer at a time.  A chain meets only transfers that leave its last account
    in the same slice of ``days`` or the next one, so a busy account's transfers
    are split by time and never compared as a whole.
    """
    moves = materialize(account_transfers(ledger, transfers))
    for _ in range(longest - 1):
        reached = moves.groupBy(F.col("target").alias("source")).agg(F.max("sent_at").alias("last_in"), F.min("sent_at").alias("first_in"))
        left = moves.groupBy(F.col("source").alias("target")).agg(F.max("sent_at").alias("last_out"), F.min("sent_at").alias("first_out"))
        window = F.make_dt_interval(F.lit(days))
        # In a ring, money comes to the source and leaves the target at most ``days`` before or after.
        moves = (
            moves.join(reached, "source").join(left, "target")
            .where((F.col("first_in") <= F.col("sent_at") + window) & (F.col("last_in") >= F.col("sent_at") - window))
            .where((F.col("first_out") <= F.col("sent_at") + window) & (F.col("last_out") >= F.col("sent_at") - window))
            .select("transfer_id", "source", "target", "sent_at", "amount")
        )
    moves = materialize(moves.withColumn("slice", _slice("sent_at", days)))
    following = moves.select(
        F.col("source").alias("at"), "slice", F.col("transfer_id").alias("next_id"), F.col("target").alias("next_account"), F.col("sent_at").alias("next_sent"),
        F.col("amount").alias("next_amount"),
    )
    chains = moves.select(
        F.col("source").alias("account_id"), F.col("target").alias("at"), F.array("transfer_id").alias("transfer_ids"), F.array("source").alias("account_ids"),
        F.col("sent_at").alias("first_sent_at"), F.col("sent_at").alias("last_sent_at"), F.col("amount").alias("returned"), "slice",
    )
    rings = None
    for _ in range(longest - 1):
        # Transfers within the time left are in the slice of the chain's last transfer or in the next one.
        near = chains.withColumn("slice", F.explode(F.array(F.col("slice"), F.col("slice") + 1)))
        grown = near.join(following, ["at", "slice"]).where(
            (F.col("next_sent") > F.col("last_sent_at"))
            & (F.col("next_sent") <= F.col("first_sent_at") + F.make_dt_interval(F.lit(days)))
            & ~F.array_contains("account_ids", F.col("at"))
        )
        grown = materialize(
            grown.select(
                "account_id", F.col("next_account").alias("at"), F.array_append("transfer_ids", F.col("next_id")).alias("transfer_ids"),
                F.array_append("account_ids", F.col("at")).alias("account_ids"), "first_sent_at", F.col("next_sent").alias("last_sent_at"),
                F.least("returned", "next_amount").alias("returned"), "slice",
            )
        )
        closed = grown.where("at = account_id")
        rings = closed if rings is None else rings.unionByName(closed)
        chains = grown.where("at <> account_id")
    joined = lambda c: F.array_join(F.col(c).cast("array<string>"), ",").alias(c)
    return rings.select(
        "account_id", joined("transfer_ids"), joined("account_ids"), F.size("transfer_ids").cast("long").alias("transfers"), "first_sent_at", "last_sent_at",
        F.col("returned").cast("decimal(18,2)").alias("returned"),
    )


# Bursts of chargebacks.


def chargeback_bursts(ledger: DataFrame, accounts: DataFrame, transactions: DataFrame, least: int = 3, days: int = 7) -> DataFrame:
    """Accounts with ``least`` or more chargebacks within some ``days``, with the peak and its earliest time.

    An account's time is cut into slices as long as the window, and chargebacks
    are also copied to the next slice.  So every window lies in one slice, and a
    busy account's slices are counted in different tasks.
    """
    posted = ledger.where(
        (F.col("document_type") == codes.DOC_REVERSION) & (F.col("leg_type") == "CHARGEBACK") & F.col("created_at").isNotNull()
    ).groupBy("account_id", F.col("document_id").alias("transaction_id")).agg(F.min("created_at").alias("at"))
    charged = transactions.where(F.col("transaction_type") == "CHARGEBACK").select("transaction_id")
    found = posted.join(charged, "transaction_id", "left_semi").join(known_accounts(accounts).select("account_id"), "account_id", "left_semi")
    instants = found.groupBy("account_id", "at").agg(F.count("*").alias("n"))
    own = _slice("at", days)
    sliced = instants.select("*", F.explode(F.array(own, own + 1)).alias("slice"))
    recent = F.expr(
        f"sum(n) OVER (PARTITION BY account_id, slice ORDER BY at RANGE BETWEEN INTERVAL '{days - 1} 23:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW)"
    )
    counted = sliced.withColumn("recent", recent).where(F.col("slice") == own)
    # Of equal peaks the earliest one counts.
    return (
        counted.groupBy("account_id")
        .agg(F.max("recent").alias("peak"), F.min_by("at", F.struct(-F.col("recent"), F.col("at"))).alias("peak_at"), F.sum("n").alias("chargebacks"))
        .where(F.col("peak") >= least)
    )


# Payers recorded under two document numbers.


def payer_document_typos(transactions: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Pairs of payer documents that differ by one replaced, inserted or deleted character.

    Documents meet through an index of what is left when one character is taken
    out: a replaced character leaves the same at the same place, and a deleted one
    leaves the other document, which is in the index whole, at place 0.  The index
    holds hashes of what is left, so documents that meet are compared for certain.
    """
    payers = payer_profile(transactions, sales_orders).select(F.trim("payer_document").alias("document"), F.lower(F.trim("payer_email")).alias("email"))
    payers = materialize(payers.where("document <> ''").groupBy("document", "email").agg(F.count("*").alias("n")))
    documents = materialize(payers.groupBy("document").agg(F.sum("n").alias("n")))
    rest = lambda document, place: f"concat(left({document}, {place} - 1), substring({document}, {place} + 1))"
    places = documents.select("document", "n", F.explode(F.expr("sequence(0, length(document))")).alias("place"))
    index = places.withColumn("left_over", F.expr(f"xxhash64(CASE WHEN place = 0 THEN document ELSE {rest('document', 'place')} END)"))
    replaced = f"a.place = b.place AND a.document < b.document AND {rest('a.document', 'a.place')} = {rest('b.document', 'b.place')}"
    # Of equal characters in a row only the first is taken out, since the others leave the same.
    first_of_run = "(a.place = 1 OR substring(a.document, a.place, 1) <> substring(a.document, a.place - 1, 1))"
    deleted = f"a.place > 0 AND b.place = 0 AND {first_of_run} AND {rest('a.document', 'a.place')} = b.document"
    met = index.alias("a").join(index.alias("b"), F.expr(f"a.left_over = b.left_over AND (({replaced}) OR ({deleted}))"))
    ends = [F.struct(F.col(f"{side}.document").alias("document"), F.col(f"{side}.n").alias("n")) for side in "ab"]
    pairs = met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    pairs = materialize(
        pairs.select(
            F.col("a.document").alias("document_a"), F.col("b.document").alias("document_b"),
            F.col("a.n").alias("transactions_a"), F.col("b.n").alias("transactions_b"),
        )
    )
    emails = lambda name: payers.where("email <> ''").select(F.col("document").alias(f"document_{name}"), "email")
    named = pairs.select("document_a", "document_b")
    shared = named.join(emails("a"), "document_a").join(emails("b"), ["document_b", "email"]).select("document_a", "document_b").distinct()
    shared = shared.withColumn("same_email", F.lit(True))
    return pairs.join(shared, ["document_a", "document_b"], "left").withColumn("same_email", F.coalesce("same_email", F.lit(False)))


# Sales with unusual fees.


def sale_fee_rates(ledger: DataFrame, transactions: DataFrame, agreements: DataFrame) -> DataFrame:
    """Gross, fee and fee rate of every account's sales, with payment method and month."""
    legs = ledger.where((F.col("document_type") == codes.DOC_ORDER) & F.col("leg_type").isin("SALES", "POL_COMMISSION")).dropDuplicates(LEDGER_COLUMNS)
    value, fee = F.coalesce(signed_amount(), F.lit(0)), F.col("leg_type") == "POL_COMMISSION"
    charged = (
        legs.groupBy("account_id", F.col("document_id").alias("transaction_id"))
        .agg(F.sum(F.when(~fee, value)).cast(W).alias("gross"), (-F.sum(F.when(fee, value))).cast(W).alias("fee"))
        .where("gross > 0 AND fee IS NOT NULL")
    )
    sales = transactions.where(F.col("transaction_type").isin(CAPTURES)).select(
        "transaction_id", "agreement_id", F.trunc(F.to_date("created_at"), "month").alias("month")
    )
    # A division of decimals rounds twice, so the rate is worked out in whole cents and millionths.
    cents = lambda c: (F.abs(c) * 100).cast("decimal(28,0)")
    millionths = F.call_function("div", cents("fee") * 2_000_000 + cents("gross"), cents("gross") * 2)
    rate = (F.signum("fee").cast("int") * millionths * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(38,6)")
    return charged.join(sales, "transaction_id").join(agreements, "agreement_id", "left").select(
        "account_id", "transaction_id", "payment_method", "month", "gross", "fee", rate.alias("fee_rate")
    )


def exact_quartiles(rates: DataFrame, group: list[str], value: str) -> DataFrame:
    """The values at positions ceil(n/4) and ceil(3n/4) of each group's ``value`` in ascending order.

    Mergeable sketches first give a narrow range around each quartile.  Values
    below it are only counted, and those inside are counted one by one, so no task
    sorts a group.
    """
    ranges = rates.groupBy(*group).agg(
        F.count("*").alias("n"), F.percentile_approx(value, [0.24, 0.26, 0.74, 0.76], 1000).alias("edges")
    )
    ranges = materialize(
        ranges.select(*group, F.explode(F.expr("""array(
            struct('low' AS quartile, (n + 3) div 4 AS position, edges[0] AS bottom, edges[1] AS top),
            struct('high' AS quartile, (3 * n + 3) div 4 AS position, edges[2] AS bottom, edges[3] AS top))""")).alias("q")).select(*group, "q.*")
    )
    same_group = [rates[c].eqNullSafe(ranges[c]) for c in group]
    near = rates.join(ranges, [*same_group, rates[value] <= ranges["top"]]).select(
        *[ranges[c] for c in group], "quartile", "position", F.when(F.col(value) >= F.col("bottom"), F.col(value)).alias("value")
    )
    counted = near.groupBy(*group, "quartile", "position", "value").agg(F.count("*").alias("n"))
    # NULL stands for all values below the range and comes first.
    upto = F.sum("n").over(Window.partitionBy(*group, "quartile").orderBy(F.col("value").asc_nulls_first()))
    reached = counted.withColumn("upto", upto).where("upto >= position")
    return reached.groupBy(*group).agg(*[F.min(F.when(F.col("quartile") == q, F.col("value"))).alias(f"{q}_quartile") for q in ("low", "high")])


def fee_rate_outliers(ledger: DataFrame, transactions: DataFrame, agreements: DataFrame) -> DataFrame:
    """Sales whose fee rate is far outside the quartiles of their payment method and month."""
    rates = materialize(sale_fee_rates(ledger, transactions, agreements))
    quartiles = exact_quartiles(rates, ["payment_method", "month"], "fee_rate")
    same_group = [rates[c].eqNullSafe(quartiles[c]) for c in ("payment_method", "month")]
    spread = F.col("high_quartile") - F.col("low_quartile")
    unusual = (2 * (F.col("low_quartile") - F.col("fee_rate")) > 3 * spread) | (2 * (F.col("fee_rate") - F.col("high_quartile")) > 3 * spread)
    return rates.join(quartiles, same_group).where(unusual).select(*[rates[c] for c in rates.columns], "low_quartile", "high_quartile")


TRANSFER_RINGS_SQL = """
WITH RECURSIVE posted AS (
  SELECT document_id AS transfer_id, account_id, min(created_at) AS sent_at, max(coalesce(amount, 0)) AS amount FROM ledger
  WHERE document_type = 'ACCOUNT_TRANSFER' AND leg_type = 'ACCOUNT_TRANSFER' AND created_at IS NOT NULL GROUP BY ALL
), moves AS (
  SELECT s.transfer_id, s.account_id AS source, t.account_id AS target, s.sent_at, s.amount
  FROM posted s JOIN account_transfers a ON a.transfer_id = s.transfer_id AND a.source_account_id = s.account_id
  JOIN posted t ON t.transfer_id = s.transfer_id AND t.account_id <> s.account_id
), chains AS (
  SELECT source AS account_id, target AS holder, [transfer_id] AS ids, [source] AS accounts, sent_at AS a, sent_at AS b, amount FROM moves
  UNION ALL
  SELECT c.account_id, m.target, list_append(ids, m.transfer_id), list_append(accounts, m.source), a, m.sent_at, least(c.amount, m.amount)
  FROM chains c JOIN moves m ON m.source = c.holder AND m.sent_at > c.b AND m.sent_at <= c.a + INTERVAL 168 HOUR
  WHERE c.holder <> c.account_id AND NOT list_contains(accounts, c.holder) AND len(ids) < 4
)
SELECT account_id, array_to_string(ids, ',') AS transfer_ids, array_to_string(accounts, ',') AS account_ids, len(ids) AS transfers,
  a AS first_sent_at, b AS last_sent_at, amount AS returned
FROM chains WHERE holder = account_id
"""

CHARGEBACK_BURSTS_SQL = """
WITH c AS (
  SELECT l.account_id, document_id, min(l.created_at) AS moment FROM ledger l JOIN transactions t ON t.transaction_id = l.document_id
  WHERE t.transaction_type = 'CHARGEBACK' AND document_type = 'REVERSION' AND leg_type = 'CHARGEBACK' AND l.created_at IS NOT NULL
    AND l.account_id IN (SELECT account_id FROM accounts)
  GROUP BY ALL
), counted AS (
  SELECT a.account_id, a.document_id, a.moment, count(*) AS n FROM c a JOIN c b ON b.account_id = a.account_id AND b.moment <= a.moment
    AND b.moment > a.moment - INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT account_id, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at, count(*) AS chargebacks FROM counted GROUP BY 1 HAVING max(n) >= 3
"""

PAYER_DOCUMENT_TYPOS_SQL = """
WITH p AS (
  SELECT trim(coalesce(t.payer_document, o.buyer_document, '')) AS d, lower(trim(coalesce(t.payer_email, o.buyer_email, ''))) AS e
  FROM transactions t JOIN sales_orders o ON o.order_id = t.order_id
), docs AS (SELECT d, count(*) AS n, list(DISTINCT e) FILTER (WHERE e <> '') AS emails FROM p WHERE d <> '' GROUP BY d)
SELECT a.d AS document_a, b.d AS document_b, a.n AS transactions_a, b.n AS transactions_b,
  coalesce(list_has_any(a.emails, b.emails), false) AS same_email
FROM docs a JOIN docs b ON a.d < b.d AND abs(length(a.d) - length(b.d)) <= 1 AND levenshtein(a.d, b.d) = 1
"""

FEE_RATE_OUTLIERS_SQL = """
WITH legs AS (
  SELECT account_id, document_id, leg_type, coalesce(CASE WHEN direction = 'NC' THEN amount ELSE -amount END, 0) AS v
  FROM (SELECT DISTINCT * FROM ledger) WHERE document_type = 'ORDER' AND leg_type IN ('SALES', 'POL_COMMISSION')
), sums AS (
  SELECT account_id, document_id, sum(v) FILTER (WHERE leg_type = 'SALES') AS gross, -sum(v) FILTER (WHERE leg_type <> 'SALES') AS fee
  FROM legs GROUP BY ALL HAVING gross > 0 AND fee IS NOT NULL
), rated AS (
  SELECT s.account_id, t.transaction_id, g.payment_method, date_trunc('month', t.created_at)::DATE AS month, gross, fee,
    (sign(fee) * ((2 * abs(fee) * 100 * 1000000)::HUGEINT + (gross * 100)::HUGEINT) // (2 * (gross * 100)::HUGEINT))::DECIMAL(38, 6) / 1000000 AS fee_rate
  FROM sums s JOIN transactions t ON t.transaction_id = s.document_id LEFT JOIN agreements g ON g.agreement_id = t.agreement_id
  WHERE t.transaction_type IN ('AUTHORIZATION_AND_CAPTURE', 'CAPTURE')
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY payment_method, month ORDER BY fee_rate) AS i, count(*) OVER (PARTITION BY payment_method, month) AS n FROM rated
), cut AS (
  SELECT *, max(fee_rate) FILTER (WHERE i = (n + 3) // 4) OVER (PARTITION BY payment_method, month) AS low_quartile,
    max(fee_rate) FILTER (WHERE i = (3 * n + 3) // 4) OVER (PARTITION BY payment_method, month) AS high_quartile FROM placed
)
SELECT account_id, transaction_id, payment_method, month, gross, fee, fee_rate, low_quartile, high_quartile FROM cut
WHERE round(fee_rate * 1000000) * 2 < round(low_quartile * 1000000) * 2 - 3 * round((high_quartile - low_quartile) * 1000000)
   OR round(fee_rate * 1000000) * 2 > round(high_quartile * 1000000) * 2 + 3 * round((high_quartile - low_quartile) * 1000000)
"""

"""Statement line builders: one typed line per business operation.

Every builder returns the same internal line (``LINE_FIELDS``): the ledger
account the line belongs to, the shown account, descriptive fields, payer
fields and money columns.  Values stay typed; rendering to report text
happens once, in :mod:`settlekit.operators.statement`.

Builders read from a :class:`StatementInputs`, which computes legs, groups and
opening legs once so that all builders share the same subplans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.functions.money import nonzero_total, zero_if_null
from settlekit.operators.groups import GROUP_KEY, first_legs, opening_legs, operation_groups
from settlekit.operators.legs import signed_legs
from settlekit.operators.sales import paying_cards, referenced_transactions, sales_detail, same_value, transaction_orders
from settlekit.runtime import materialize

W = "decimal(28,2)"

LINE_FIELDS: list[tuple[str, str]] = [
    ("ledger_account_id", "bigint"),
    ("operation_time", "timestamp_ntz"),
    ("account_id", "bigint"),
    ("merchant_account", "string"),
    ("operation_type", "string"),
    ("description", "string"),
    ("reference", "string"),
    ("transaction_id", "string"),
    ("order_id", "bigint"),
    ("payer_name", "string"),
    ("payer_document", "string"),
    ("payer_email", "string"),
    ("payer_phone", "string"),
    ("payer_address", "string"),
    ("payer_country", "string"),
    ("card_number", "string"),
    ("requested_currency", "string"),
    ("requested_amount", "decimal(18,2)"),
    ("payment_method", "string"),
    ("installments", "string"),
    ("promotion", "string"),
    ("authorization_code", "string"),
    ("operation_currency", "string"),
    ("operation_amount", W),
    ("reserved_amount", W),
    ("fee", W),
    ("fee_tax", W),
    ("retentions", W),
    ("instalment_fee", W),
    ("instalment_tax", W),
    ("interest", W),
    ("interest_tax", W),
    ("chargeback_fee", W),
    ("net_amount", W),
    ("account_balance", W),
    ("available_balance", W),
    ("sales_date", "timestamp_ntz"),
]
LINE_COLUMNS = [name for name, _ in LINE_FIELDS]


def to_line(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Project ``df`` onto the line schema; fields not given are NULL."""
    cols = []
    for name, kind in LINE_FIELDS:
        value = values.get(name)
        cols.append((F.lit(None) if value is None else value).cast(kind).alias(name))
    return df.select(*cols)


@dataclass
class StatementInputs:
    """The tables and period of a statement, with shared intermediate results.

    Operation groups and opening legs are read by several builders of one
    statement.  With ``materialize`` (the default)
    each is computed once into the shared checkpoint folder, so the plan reads
    them instead of repeating the aggregation and joins in every branch.  A
    single builder that needs one document type does better without: its filter
    and its choice of columns then reach the ledger scan.
    """

    tables: object
    start: str | datetime
    end: str | datetime
    materialize: bool = True
    _memo: dict = field(default_factory=dict)

    def _get(self, key, build, shared: bool = False):
        if key not in self._memo:
            df = build()
            self._memo[key] = materialize(df) if shared and self.materialize else df
        return self._memo[key]

    def shared(self, key: str, build) -> DataFrame:
        """``build()`` computed once for these inputs (into the checkpoint folder with ``materialize``).

        Lets later stages (for example the segmented statement that every
        batch report starts from) be shared by several reports of one run.
        """
        return self._get(key, build, shared=True)

    @property
    def legs(self) -> DataFrame:
        return self._get("legs", lambda: signed_legs(self.tables.ledger, self.tables.accounts, self.start, self.end))

    @property
    def groups(self) -> DataFrame:
        return self._get("groups", lambda: operation_groups(self.legs), shared=True)

    @property
    def openings(self) -> DataFrame:
        build = first_legs if self.materialize else opening_legs
        return self._get("openings", lambda: build(self.groups, self.legs), shared=True)

    @property
    def referenced(self) -> DataFrame:
        # Not written: sales need all columns once, holds a few, and both are cheap to look up from the groups.
        # Groups are dealt out by the transaction first, so that they move once.
        groups = lambda: self.groups.select("account_id", "document_type", "related_id").repartition("related_id")
        return self._get("referenced", lambda: referenced_transactions(groups(), self.tables.transactions))

    @property
    def payout_orders(self) -> DataFrame:
        return self._get(
            "payout_orders",
            lambda: self.tables.payout_orders.select(
                "payout_id",
                "account_id",
                "transfer_type",
                F.col("payout_id").cast("string").alias("document_id"),
            ),
        )


def _available(balance: Column, with_reserve: bool) -> Column:
    held = zero_if_null(F.col("frozen_before")) + zero_if_null(F.col("reserved_before"))
    if with_reserve:
        balance = balance + zero_if_null(F.col("reserve")) + zero_if_null(F.col("reserve_release"))
    return balance - held


def _openings_of(inputs: StatementInputs, document_type: str) -> DataFrame:
    """Opening legs of a document type's groups that have the leg type of the same name."""
    is_own = (F.col("document_type") == document_type) & (F.col("opening_leg_type") == document_type)
    return inputs.openings.where(is_own).drop("first_ts")


def _of_transaction(detail: DataFrame, other: DataFrame) -> DataFrame:
    """Inner join on account and transaction in which rows are dealt out by transaction alone."""
    other = other.withColumnsRenamed({"account_id": "other_account_id", "transaction_id": "other_transaction_id"})
    same_account = same_value(F.col("account_id"), F.col("other_account_id"))
    joined = detail.join(other, (F.col("transaction_id") == F.col("other_transaction_id")) & same_account, "inner")
    return joined.drop("other_account_id", "other_transaction_id")


def _sale_base(inputs: StatementInputs) -> DataFrame:
    """Referenced transactions with sale data, paired with their groups and opening legs.

    Groups and opening legs each meet the transaction through a related id
    (the group's, and the opening leg's own), so a transaction with two groups
    pairs them crosswise.  Opening legs are reduced to the fields lines use,
    and dealt out by transaction before repeats go.  So is everything else here:
    each table moves once, and the wide rows that come of it don't move at all.
    """
    t = inputs.tables
    cards = paying_cards(t.transaction_cards, t.cards)
    placed = transaction_orders(t.transactions, t.sales_orders)
    detail = sales_detail(inputs.referenced, t.sales_orders, t.agreements, t.transaction_extras, t.promotions, cards, placed)
    groups = inputs.groups.withColumnRenamed("related_id", "transaction_id")
    openings = (
        inputs.openings.select(
            "account_id",
            F.col("opening_related_id").alias("transaction_id"),
            "opening_leg_type",
            "balance_before",
            "frozen_before",
            "reserved_before",
            "account_name",
            "currency",
        )
        .repartition("transaction_id")
        .distinct()
    )
    base = _of_transaction(detail, groups.drop("document_id", "document_type"))
    return _of_transaction(base, openings)


def _sale_like_line(base: DataFrame, values: dict[str, Column]) -> DataFrame:
    common = {
        "ledger_account_id": F.col("account_id"),
        "operation_time": F.col("first_ts"),
        "account_id": F.col("order_account_id"),
        "merchant_account": F.col("account_name"),
        "description": F.col("order_description"),
        "reference": F.col("reference"),
        "transaction_id": F.col("transaction_id"),
        "order_id": F.col("order_id"),
        "payer_name": F.col("payer_name"),
        "payer_document": F.col("payer_document"),
        "payer_email": F.col("payer_email"),
        "payer_phone": F.col("payer_phone"),
        "payer_address": F.col("payer_address"),
        "payer_country": F.col("payer_country"),
        "card_number": F.col("card_number"),
        "payment_method": F.col("payment_method"),
        "promotion": F.col("promotion"),
        "authorization_code": F.col("authorization_code_text"),
        "operation_currency": F.coalesce("currency", F.lit("")),
        "net_amount": F.col("net"),
        "account_balance": F.col("net") + F.col("balance_before"),
        "available_balance": _available(F.col("net") + F.col("balance_before"), True),
    }
    common.update(values)
    return to_line(base, common)


def _pick(is_sale: Column, sale: Column, refund: Column) -> Column:
    return F.when(is_sale, sale).otherwise(refund)


def sale_and_refund_lines(inputs: StatementInputs) -> DataFrame:
    """SELL lines and refund, partial refund and chargeback lines, in one pass over the sale data.

    A SELL line comes from a captured sale whose opening leg is not a
    reversal, chargeback or hold; a refund line from a void, refund, partial
    refund or chargeback whose opening leg is a reversal or chargeback, with
    the components its reversal legs give back.  The two transaction-type sets
    are disjoint, so one projection with per-row choices builds both.
    """
    ttype, opening = F.col("transaction_type"), F.col("opening_leg_type")
    is_sale = ttype.isin(codes.SALE_TRANSACTION_TYPES) & ~opening.isin(codes.SALE_OPENING_EXCLUDED)
    is_refund = ttype.isin(codes.REFUND_TRANSACTION_TYPES) & opening.isin(codes.REFUND_OPENING_TYPES)
    base = _sale_base(inputs).where(F.col("first_ts").isNotNull() & (is_sale | is_refund))
    s = F.coalesce(is_sale, F.lit(False))
    refund_label = F.when(ttype.isin("VOID", "REFUND"), F.lit(codes.LABEL_REFUND)).otherwise(ttype)
    wh = codes.WITHHOLDING_COMPONENTS
    return _sale_like_line(
        base,
        {
            "operation_type": _pick(s, F.lit(codes.LABEL_SALE), refund_label),
            "requested_currency": _pick(s, F.coalesce("requested_currency", F.lit("")), F.lit("")),
            "requested_amount": F.when(s, F.col("requested_amount")),
            "installments": _pick(s, F.col("installments"), F.lit("")),
            "operation_amount": _pick(s, F.col("principal"), F.col("rev_principal")),
            "reserved_amount": F.when(s, nonzero_total(F.col("reserve"), F.col("reserve_release"))),
            "fee": _pick(s, F.col("fee"), F.col("rev_fee")),
            "fee_tax": _pick(
                s,
                nonzero_total(F.col("fee_vat"), F.col("fee_other_tax")),
                nonzero_total(F.col("rev_fee_vat"), F.col("rev_fee_other_tax")),
            ),
            "retentions": _pick(
                s,
                nonzero_total(*[F.col(c) for c in wh]),
                nonzero_total(*[F.col("rev_" + c) for c in wh]),
            ),
            "instalment_fee": _pick(s, F.col("instalment_fee"), F.col("rev_instalment_fee")),
            "instalment_tax": _pick(s, F.col("instalment_tax"), F.col("rev_instalment_tax")),
            "interest": _pick(
                s,
                nonzero_total(F.col("merchant_interest"), F.col("payer_interest")),
                nonzero_total(F.col("rev_payer_interest"), F.col("rev_merchant_interest")),
            ),
            "interest_tax": _pick(
                s,
                nonzero_total(F.col("interest_vat"), F.col("interest_iibb")),
                nonzero_total(F.col("rev_interest_vat"), F.col("rev_interest_iibb")),
            ),
            "chargeback_fee": F.when(~s & (ttype == "CHARGEBACK"), F.col("chargeback_fee")),
            "sales_date": F.when(s, F.col("created_at")),
        },
    )


def sale_lines(inputs: StatementInputs) -> DataFrame:
    """SELL lines: captured sales whose opening leg is not a reversal, chargeback or hold."""
    return sale_and_refund_lines(inputs).where(F.col("operation_type") == codes.LABEL_SALE)


def refund_lines(inputs: StatementInputs) -> DataFrame:
    """REFUND (void or refund), PARTIAL_REFUND and CHARGEBACK lines with what each reversal gives back."""
    return sale_and_refund_lines(inputs).where(F.col("operation_type") != codes.LABEL_SALE)


def _payout_groups(inputs: StatementInputs, document_type: str, net: str, legs: str) -> DataFrame:
    """Groups of payout documents with an order; ``net`` becomes the sum over the whole document.

    ``legs`` counts the legs behind the net; documents without any give no row.
    """
    document = Window.partitionBy("account_id", "document_id")
    groups = (
        inputs.groups.where(F.col("document_type") == document_type)
        .withColumn(net, F.sum(net).over(document).cast(W))
        .withColumn(legs, F.sum(legs).over(document))
        .where(F.col(legs) > 0)
    )
    return groups.join(inputs.payout_orders, ["account_id", "document_id"], "inner")


def payout_line_detail(inputs: StatementInputs, unique: bool = True) -> DataFrame:
    """Typed payout lines (contract columns): one per opening PAYMENT_ORDER leg of a payout group."""
    g = _payout_groups(inputs, codes.DOC_PAYOUT, "payout_net", "payout_net_legs")
    g = g.join(_openings_of(inputs, codes.DOC_PAYOUT), GROUP_KEY, "inner")
    label = F.when(F.col("transfer_type") == codes.SUPPLIER_PAYMENT, F.lit(codes.LABEL_SUPPLIER_PAYOUT)).otherwise(
        F.lit(codes.LABEL_PAYOUT)
    )
    balance = F.col("balance_before") + F.col("payout_net")
    out = g.select(
        "account_id",
        "payout_id",
        label.alias("operation_type"),
        F.col("payout_time").alias("operation_time"),
        F.col("payout_amount").alias("amount"),
        F.col("payout_fee").alias("fee"),
        F.col("payout_fee_vat").alias("fee_tax"),
        F.col("payout_iibb").alias("retentions"),
        F.col("payout_net").cast(W).alias("net"),
        balance.cast(W).alias("balance"),
        _available(balance, False).cast(W).alias("available"),
        "account_name",
        "currency",
    )
    return out.distinct() if unique else out


def payout_refund_line_detail(inputs: StatementInputs, unique: bool = True) -> DataFrame:
    """Typed payout refund lines: payout reversals whose payout is paid out in the period."""
    g = _payout_groups(inputs, codes.DOC_PAYOUT_REVERSION, "payout_reversal_net", "payout_reversal_legs")
    paid = inputs.groups.where(F.col("document_type") == codes.DOC_PAYOUT).select("account_id", "document_id")
    g = g.join(paid, ["account_id", "document_id"], "left_semi")
    g = g.join(_openings_of(inputs, codes.DOC_PAYOUT_REVERSION), GROUP_KEY, "inner")
    label = F.when(
        F.col("transfer_type") == codes.SUPPLIER_PAYMENT, F.lit(codes.LABEL_SUPPLIER_PAYOUT_REFUND)
    ).otherwise(F.lit(codes.LABEL_PAYOUT_REFUND))
    balance = F.col("balance_before") + F.col("payout_reversal_net")
    out = g.select(
        "account_id",
        "payout_id",
        label.alias("operation_type"),
        F.col("payout_reversal_time").alias("operation_time"),
        F.col("payout_reversal_amount").alias("amount"),
        F.col("payout_reversal_fee").alias("fee"),
        F.col("payout_reversal_fee_vat").alias("fee_tax"),
        F.col("rev_payout_iibb").alias("retentions"),
        F.col("payout_reversal_net").cast(W).alias("net"),
        balance.cast(W).alias("balance"),
        _available(balance, False).cast(W).alias("available"),
        "account_name",
        "currency",
    )
    return out.distinct() if unique else out


def _payout_like_line(detail: DataFrame) -> DataFrame:
    return to_line(
        detail,
        {
            "ledger_account_id": F.col("account_id"),
            "operation_time": F.col("operation_time"),
            "account_id": F.col("account_id"),
            "merchant_account": F.col("account_name"),
            "operation_type": F.col("operation_type"),
            "transaction_id": F.col("payout_id").cast("string"),
            "operation_currency": F.coalesce("currency", F.lit("")),
            "operation_amount": F.col("amount"),
            "fee": F.col("fee"),
            "fee_tax": F.col("fee_tax"),
            "retentions": F.col("retentions"),
            "net_amount": F.col("net"),
            "account_balance": F.col("balance"),
            "available_balance": F.col("available"),
        },
    )


def payout_lines(inputs: StatementInputs) -> DataFrame:
    """MONEY_TRANSFER and SUPPLIER_MONEY_TRANSFER lines."""
    return _payout_like_line(payout_line_detail(inputs, unique=False))


def payout_refund_lines(inputs: StatementInputs) -> DataFrame:
    """MONEY_TRANSFER_REFUND and SUPPLIER_MONEY_TRANSFER_REFUND lines."""
    return _payout_like_line(payout_refund_line_detail(inputs, unique=False))


def transfer_line_detail(inputs: StatementInputs, unique: bool = True) -> DataFrame:
    """Typed outgoing transfer lines, on the source account; incoming sides give nothing."""
    transfers = inputs.tables.account_transfers.select(
        F.col("transfer_id").alias("document_id"), F.col("source_account_id").alias("account_id")
    )
    g = inputs.groups.where(F.col("document_type") == codes.DOC_TRANSFER)
    g = g.join(transfers, ["account_id", "document_id"], "inner")
    g = g.join(_openings_of(inputs, codes.DOC_TRANSFER), GROUP_KEY, "inner")
    balance = F.col("balance_before") + F.col("net")
    out = g.select(
        "account_id",
        F.col("document_id").alias("transfer_id"),
        F.lit(codes.LABEL_TRANSFER).alias("operation_type"),
        F.col("transfer_time").alias("operation_time"),
        F.col("transfer_amount").alias("amount"),
        F.col("transfer_fee").alias("fee"),
        F.nullif(F.col("transfer_tax"), F.lit(0)).cast(W).alias("retentions"),
        F.nullif(F.col("net"), F.lit(0)).cast(W).alias("net"),
        balance.cast(W).alias("balance"),
        _available(balance, True).cast(W).alias("available"),
        "account_name",
        "currency",
    )
    return out.distinct() if unique else out


def transfer_lines(inputs: StatementInputs) -> DataFrame:
    """INTERNAL_TRANSFER lines."""
    d = transfer_line_detail(inputs, unique=False)
    return to_line(
        d,
        {
            "ledger_account_id": F.col("account_id"),
            "operation_time": F.col("operation_time"),
            "account_id": F.col("account_id"),
            "merchant_account": F.col("account_name"),
            "operation_type": F.col("operation_type"),
            "transaction_id": F.col("transfer_id"),
            "operation_currency": F.col("currency"),
            "operation_amount": F.col("amount"),
            "fee": F.col("fee"),
            "retentions": F.col("retentions"),
            "net_amount": F.col("net"),
            "account_balance": F.col("balance"),
            "available_balance": F.col("available"),
        },
    )


def adjustment_line_detail(inputs: StatementInputs, unique: bool = True) -> DataFrame:
    """Typed discretionary adjustment lines, shown on the adjustment's account."""
    adjustments = inputs.tables.adjustments.select(
        F.col("adjustment_id").alias("document_id"),
        F.col("account_id").alias("shown_account_id"),
        F.col("description").alias("adjustment_description"),
    )
    g = inputs.groups.where(F.col("document_type") == codes.DOC_ADJUSTMENT)
    g = g.join(adjustments, "document_id", "inner")
    g = g.join(_openings_of(inputs, codes.DOC_ADJUSTMENT), GROUP_KEY, "inner")
    balance = F.col("balance_before") + F.col("adjustment_amount")
    out = g.select(
        "account_id",
        F.col("document_id").alias("adjustment_id"),
        "shown_account_id",
        F.col("adjustment_description").alias("description"),
        F.lit(codes.LABEL_ADJUSTMENT).alias("operation_type"),
        F.col("adjustment_time").alias("operation_time"),
        F.col("adjustment_amount").alias("amount"),
        F.col("adjustment_amount").alias("net"),
        balance.cast(W).alias("balance"),
        _available(balance, True).cast(W).alias("available"),
        "account_name",
        "currency",
    )
    return out.distinct() if unique else out


def adjustment_lines(inputs: StatementInputs) -> DataFrame:
    """DISCRETIONAL_MOVEMENT lines."""
    d = adjustment_line_detail(inputs, unique=False)
    return to_line(
        d,
        {
            "ledger_account_id": F.col("account_id"),
            "operation_time": F.col("operation_time"),
            "account_id": F.col("shown_account_id"),
            "merchant_account": F.col("account_name"),
            "operation_type": F.col("operation_type"),
            "description": F.col("description"),
            "transaction_id": F.col("adjustment_id"),
            "operation_currency": F.col("currency"),
            "operation_amount": F.col("amount"),
            "net_amount": F.col("net"),
            "account_balance": F.col("balance"),
            "available_balance": F.col("available"),
        },
    )


def card_request_line_detail(inputs: StatementInputs, unique: bool = True) -> DataFrame:
    """Typed prepaid-card request lines, shown on the request's account."""
    requests = inputs.tables.card_requests.select(
        F.col("request_id").alias("document_id"), F.col("account_id").alias("shown_account_id")
    )
    g = inputs.groups.where(F.col("document_type") == codes.DOC_CARD_REQUEST)
    g = g.join(requests, "document_id", "inner")
    g = g.join(_openings_of(inputs, codes.DOC_CARD_REQUEST), GROUP_KEY, "inner")
    balance = F.col("balance_before") + F.col("card_request_amount")
    out = g.select(
        "account_id",
        F.col("document_id").alias("request_id"),
        "shown_account_id",
        F.lit(codes.LABEL_CARD_REQUEST).alias("operation_type"),
        F.col("card_request_time").alias("operation_time"),
        F.col("net").cast(W).alias("amount"),
        F.col("net").cast(W).alias("net"),
        balance.cast(W).alias("balance"),
        _available(balance, True).cast(W).alias("available"),
        "account_name",
        "currency",
    )
    return out.distinct() if unique else out


def card_request_lines(inputs: StatementInputs) -> DataFrame:
    """PAYMENT_CARDS lines."""
    d = card_request_line_detail(inputs, unique=False)
    return to_line(
        d,
        {
            "ledger_account_id": F.col("account_id"),
            "operation_time": F.col("operation_time"),
            "account_id": F.col("shown_account_id"),
            "merchant_account": F.col("account_name"),
            "operation_type": F.col("operation_type"),
            "transaction_id": F.col("request_id"),
            "operation_currency": F.col("currency"),
            "operation_amount": F.col("amount"),
            "net_amount": F.col("net"),
            "account_balance": F.col("balance"),
            "available_balance": F.col("available"),
        },
    )


def hold_line_detail(inputs: StatementInputs, unique: bool = True) -> DataFrame:
    """Typed freeze, unfreeze and reserve-release lines, one per leg of a referenced transaction."""
    holds = inputs.legs.where(F.col("leg_type").isin(codes.HOLD_LINE_TYPES)).withColumnRenamed(
        "document_id", "transaction_id"
    )
    txns = inputs.referenced.select(
        "account_id", "transaction_id", "order_id", F.col("created_at").alias("sales_date")
    )
    h = _of_transaction(holds, txns)
    label = (
        F.when(F.col("leg_type") == "FREEZE_FUND", F.lit(codes.LABEL_FREEZE))
        .when(F.col("leg_type") == "RELEASE_RESERVE_FUND", F.lit(codes.LABEL_RELEASE))
        .otherwise(F.lit(codes.LABEL_UNFREEZE))
    )
    v = F.col("signed_amount")
    reserved = F.nullif(F.when(F.col("leg_type") == "RELEASE_RESERVE_FUND", v).otherwise(F.lit(0)), F.lit(0))
    available = (
        F.col("balance_before")
        + zero_if_null(v)
        - (zero_if_null(F.col("frozen_before")) + zero_if_null(F.col("reserved_before")))
    )
    out = h.select(
        "account_id",
        "transaction_id",
        "order_id",
        label.alias("operation_type"),
        F.col("created_at").alias("operation_time"),
        v.alias("amount"),
        reserved.cast("decimal(18,2)").alias("reserved"),
        F.col("balance_before").alias("balance"),
        available.cast(W).alias("available"),
        "sales_date",
        "account_name",
        "currency",
    )
    return out.distinct() if unique else out


def hold_lines(inputs: StatementInputs) -> DataFrame:
    """FREEZE, UNFREEZE and RELEASE RESERVE lines."""
    d = hold_line_detail(inputs, unique=False)
    return to_line(
        d,
        {
            "ledger_account_id": F.col("account_id"),
            "operation_time": F.col("operation_time"),
            "account_id": F.col("account_id"),
            "merchant_account": F.col("account_name"),
            "operation_type": F.col("operation_type"),
            "transaction_id": F.col("transaction_id"),
            "order_id": F.col("order_id"),
            "operation_currency": F.col("currency"),
            "operation_amount": F.col("amount"),
            "reserved_amount": F.col("reserved"),
            "account_balance": F.col("balance"),
            "available_balance": F.col("available"),
            "sales_date": F.col("sales_date"),
        },
    )


BUILDERS = [
    sale_and_refund_lines,
    payout_lines,
    payout_refund_lines,
    transfer_lines,
    adjustment_lines,
    card_request_lines,
    hold_lines,
]


# DuckDB checks of the typed line builders; {start} .. {end} is the period.
_LINE_LEGS = """
WITH legs AS (
  SELECT l.account_id, l.document_id, l.document_type, coalesce(l.related_transaction_id, l.document_id) AS related_id,
         l.leg_type, l.description, CASE WHEN l.direction = 'NC' THEN l.amount ELSE -l.amount END AS v,
         l.balance_before, l.frozen_before, l.reserved_before, l.created_at
  FROM ledger l JOIN accounts a ON a.account_id = l.account_id
  WHERE l.created_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
), holds AS (
  SELECT account_id, document_id, document_type, related_id,
         coalesce(max(CASE WHEN leg_type = 'RESERVE_FUND' THEN v END), 0)
           + coalesce(max(CASE WHEN leg_type = 'RELEASE_RESERVE_FUND' THEN v END), 0) AS res,
         sum(CASE WHEN leg_type NOT IN ('FREEZE_FUND', 'UNFREEZE_FUND', 'RESERVE_FUND', 'RELEASE_RESERVE_FUND')
                  THEN v END) AS net,
         min(created_at) AS first_ts
  FROM legs GROUP BY ALL
)
"""

PAYOUT_LINES_SQL = _LINE_LEGS + """
, g AS (
  SELECT account_id, document_id, document_type, related_id, min(created_at) AS first_ts,
    max(CASE WHEN leg_type IN ('PAYMENT_ORDER', 'PAYMENT_ORDER_SUPPLIER', 'PAYMENT_ORDER_REVERSION')
             THEN created_at END) AS operation_time,
    max(CASE WHEN leg_type IN ('PAYMENT_ORDER', 'PAYMENT_ORDER_SUPPLIER') THEN v END) AS amount,
    max(CASE WHEN leg_type IN ('PAYMENT_ORDER_POL_COMMISION', 'PAYMENT_ORDER_POL_COMMISION_SUPPLIER') THEN v END) AS fee,
    max(CASE WHEN leg_type IN ('IVA_PAYMENT_ORDER_POL_COMMISION', 'IVA_PAYMENT_ORDER_POL_COMMISION_SUPPLIER')
             THEN v END) AS fee_tax,
    max(CASE WHEN leg_type = 'IIBB_PAYMENT_ORDER_POL_COMMISION' THEN v END) AS retentions
  FROM legs WHERE document_type = 'PAYMENT_ORDER' GROUP BY ALL
), nets AS (
  SELECT account_id, document_id, sum(v) AS net FROM legs
  WHERE document_type = 'PAYMENT_ORDER'
    AND leg_type NOT IN ('PAYMENT_ORDER_REVERSION', 'PAYMENT_ORDER_SUPPLIER_REVERSION')
  GROUP BY ALL
)
SELECT DISTINCT g.account_id, p.payout_id,
  CASE WHEN p.transfer_type = 'SUPPLIER_PAYMENT' THEN 'SUPPLIER_MONEY_TRANSFER' ELSE 'MONEY_TRANSFER' END
    AS operation_type,
  g.operation_time, g.amount, g.fee, g.fee_tax, g.retentions, n.net, o.balance_before + n.net AS balance,
  o.balance_before + n.net - coalesce(o.frozen_before, 0) - coalesce(o.reserved_before, 0) AS available
FROM g
JOIN payout_orders p ON p.account_id = g.account_id AND CAST(p.payout_id AS VARCHAR) = g.document_id
JOIN legs o ON o.account_id = g.account_id AND o.document_id = g.document_id AND o.created_at = g.first_ts
           AND o.leg_type = 'PAYMENT_ORDER'
JOIN nets n ON n.account_id = g.account_id AND n.document_id = g.document_id
"""

PAYOUT_REFUND_LINES_SQL = _LINE_LEGS + """
, marked AS (
  SELECT *, leg_type IN ('PAYMENT_ORDER_REVERSION', 'PAYMENT_ORDER_SUPPLIER_REVERSION') AS p FROM legs
), g AS (
  SELECT account_id, document_id, document_type, related_id, min(created_at) AS first_ts,
    max(CASE WHEN p THEN created_at END) AS operation_time,
    max(CASE WHEN p THEN v END) AS amount,
    max(CASE WHEN p AND description ILIKE '%PAYMENT_ORDER_POL_COMMISION%' THEN v END) AS fee,
    max(CASE WHEN p AND description ILIKE '%IVA_PAYMENT_ORDER_POL_COMMISION%' THEN v END) AS fee_tax,
    max(CASE WHEN leg_type = 'PAYMENT_ORDER_REVERSION'
              AND description ILIKE leg_type || '%IIBB_PAYMENT_ORDER_POL_COMMISION%' THEN v END) AS retentions
  FROM marked WHERE document_type = 'PAYMENT_ORDER_REVERSION' GROUP BY ALL
), nets AS (
  SELECT account_id, document_id, sum(v) AS net FROM marked
  WHERE document_type = 'PAYMENT_ORDER_REVERSION' AND p GROUP BY ALL
)
SELECT DISTINCT g.account_id, po.payout_id,
  CASE WHEN po.transfer_type = 'SUPPLIER_PAYMENT' THEN 'SUPPLIER_MONEY_TRANSFER_REFUND' ELSE 'MONEY_TRANSFER_REFUND' END
    AS operation_type,
  g.operation_time, g.amount, g.fee, g.fee_tax, g.retentions, n.net, o.balance_before + n.net AS balance,
  o.balance_before + n.net - coalesce(o.frozen_before, 0) - coalesce(o.reserved_before, 0) AS available
FROM g
JOIN payout_orders po ON po.account_id = g.account_id AND CAST(po.payout_id AS VARCHAR) = g.document_id
JOIN legs o ON o.account_id = g.account_id AND o.document_id = g.document_id AND o.created_at = g.first_ts
           AND o.leg_type = 'PAYMENT_ORDER_REVERSION'
JOIN nets n ON n.account_id = g.account_id AND n.document_id = g.document_id
WHERE EXISTS (SELECT 1 FROM legs x WHERE x.account_id = g.account_id AND x.document_id = g.document_id
              AND x.document_type = 'PAYMENT_ORDER')
"""

TRANSFER_LINES_SQL = _LINE_LEGS + """
, g AS (
  SELECT account_id, document_id, document_type, related_id,
    max(CASE WHEN leg_type = 'ACCOUNT_TRANSFER' THEN created_at END) AS operation_time,
    max(CASE WHEN leg_type = 'ACCOUNT_TRANSFER' THEN v END) AS amount,
    max(CASE WHEN leg_type = 'ACCOUNT_TRANSFER_COMISSION' THEN v END) AS fee,
    nullif(coalesce(sum(CASE WHEN leg_type IN ('TAX_LAW_25413_DEBIT', 'TAX_LAW_25413_CREDIT',
                                               'IIBB_ACCOUNT_TRANSFER_COMISSION') THEN v END), 0), 0) AS retentions
  FROM legs WHERE document_type = 'ACCOUNT_TRANSFER' GROUP BY ALL
)
SELECT DISTINCT g.account_id, g.document_id AS transfer_id, 'INTERNAL_TRANSFER' AS operation_type, g.operation_time,
  g.amount, g.fee, g.retentions, nullif(coalesce(h.net, 0), 0) AS net, o.balance_before + h.net AS balance,
  o.balance_before + h.net + h.res - coalesce(o.frozen_before, 0) - coalesce(o.reserved_before, 0) AS available
FROM g
JOIN holds h USING (account_id, document_id, document_type, related_id)
JOIN account_transfers t ON t.transfer_id = g.document_id AND t.source_account_id = g.account_id
JOIN legs o ON o.account_id = g.account_id AND o.document_id = g.document_id AND o.created_at = h.first_ts
           AND o.leg_type = 'ACCOUNT_TRANSFER'
"""

ADJUSTMENT_LINES_SQL = _LINE_LEGS + """
, g AS (
  SELECT account_id, document_id, document_type, related_id,
    max(CASE WHEN leg_type = 'DISCRETIONARY' THEN created_at END) AS operation_time,
    max(CASE WHEN leg_type = 'DISCRETIONARY' THEN v END) AS amount
  FROM legs WHERE document_type = 'DISCRETIONARY' GROUP BY ALL
)
SELECT DISTINCT g.account_id, d.adjustment_id, d.account_id AS shown_account_id, d.description,
  'DISCRETIONAL_MOVEMENT' AS operation_type, g.operation_time, g.amount, g.amount AS net,
  o.balance_before + g.amount AS balance,
  o.balance_before + g.amount + h.res - coalesce(o.frozen_before, 0) - coalesce(o.reserved_before, 0) AS available
FROM g
JOIN holds h USING (account_id, document_id, document_type, related_id)
JOIN adjustments d ON d.adjustment_id = g.document_id
JOIN legs o ON o.account_id = g.account_id AND o.document_id = g.document_id AND o.created_at = h.first_ts
           AND o.leg_type = 'DISCRETIONARY'
"""

CARD_REQUEST_LINES_SQL = _LINE_LEGS + """
, g AS (
  SELECT account_id, document_id, document_type, related_id,
    max(CASE WHEN leg_type = 'PAYMENT_CARD_REQUEST' THEN created_at END) AS operation_time,
    max(CASE WHEN leg_type = 'PAYMENT_CARD_REQUEST' THEN v END) AS principal
  FROM legs WHERE document_type = 'PAYMENT_CARD_REQUEST' GROUP BY ALL
)
SELECT DISTINCT g.account_id, c.request_id, c.account_id AS shown_account_id, 'PAYMENT_CARDS' AS operation_type,
  g.operation_time, h.net AS amount, h.net, o.balance_before + g.principal AS balance,
  o.balance_before + g.principal + h.res - coalesce(o.frozen_before, 0) - coalesce(o.reserved_before, 0) AS available
FROM g
JOIN holds h USING (account_id, document_id, document_type, related_id)
JOIN card_requests c ON c.request_id = g.document_id
JOIN legs o ON o.account_id = g.account_id AND o.document_id = g.document_id AND o.created_at = h.first_ts
           AND o.leg_type = 'PAYMENT_CARD_REQUEST'
"""

HOLD_LINES_SQL = _LINE_LEGS + """
, referenced AS (
  SELECT DISTINCT n.account_id, t.transaction_id, t.order_id, t.created_at AS sales_date
  FROM legs n JOIN transactions t ON t.transaction_id = n.related_id
  WHERE n.document_type IN ('ORDER', 'REVERSION')
)
SELECT DISTINCT l.account_id, r.transaction_id, r.order_id,
  CASE WHEN l.leg_type = 'FREEZE_FUND' THEN 'FREEZE' WHEN l.leg_type = 'RELEASE_RESERVE_FUND' THEN 'RELEASE RESERVE'
       ELSE 'UNFREEZE' END AS operation_type,
  l.created_at AS operation_time, l.v AS amount,
  nullif(CASE WHEN l.leg_type = 'RELEASE_RESERVE_FUND' THEN l.v ELSE 0 END, 0) AS reserved,
  l.balance_before AS balance,
  l.balance_before + coalesce(l.v, 0) - coalesce(l.frozen_before, 0) - coalesce(l.reserved_before, 0) AS available,
  r.sales_date
FROM legs l JOIN referenced r ON r.account_id = l.account_id AND r.transaction_id = l.document_id
WHERE l.leg_type IN ('FREEZE_FUND', 'UNFREEZE_FUND', 'RELEASE_RESERVE_FUND')
"""

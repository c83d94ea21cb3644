"""Operation groups: the legs of one business operation folded into one row.

A group is (account, document, document type, related transaction).  All
components are conditional aggregates computed in one hash aggregation with a
map-side partial step; queries select the components they need and Catalyst
prunes the rest.  Components use MAX of the signed amount (two fee debits of
3 and 5 give -3), while net and transfer taxes are sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.runtime import materialize

GROUP_KEY = ["account_id", "document_id", "document_type", "related_id"]
OPENING_COLUMNS = ["balance_before", "frozen_before", "reserved_before", "account_name", "currency"]
# So many documents with several groups are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def _quoted(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _type_in(values: list[str]) -> str:
    return f"leg_type IN ({', '.join(_quoted(v) for v in values)})"


def _type_is(value: str) -> str:
    return f"leg_type = {_quoted(value)}"


def _desc_like(pattern: str) -> str:
    return f"description ILIKE {_quoted(pattern)}"


def _max_of(cond: str, value: str = "signed_amount") -> str:
    return f"max(CASE WHEN {cond} THEN {value} END)"


def _sale_reversal_of(code: str) -> str:
    """A refund, void or chargeback leg whose description starts '<leg type> <code>'.

    Case-insensitive LIKE, so '_' in the type or code matches any character.
    """
    return " OR ".join(
        f"({_type_is(rtype)} AND {_desc_like(f'{rtype} {code}%')})" for rtype in codes.SALE_REVERSAL_TYPES
    )


_PAYOUT_REVERSAL = _type_in(codes.PAYOUT_REVERSAL_TYPES)
_PAYOUT_NET_LEG = f"document_type = {_quoted(codes.DOC_PAYOUT)} AND NOT ({_PAYOUT_REVERSAL})"


def reversal_conditions() -> dict[str, str]:
    """Leg conditions (SQL) of each reversal component."""
    conds = {name: _sale_reversal_of(code) for name, code in codes.REVERSAL_CODES.items()}
    # Every payout-reversal leg competes for the reversed principal; its fee and
    # fee VAT are named in the description.
    p = _PAYOUT_REVERSAL
    conds["rev_principal"] = f"({conds['rev_principal']}) OR ({p})"
    conds["rev_fee"] = f"({conds['rev_fee']}) OR ({p} AND {_desc_like(codes.PAYOUT_REVERSAL_FEE_PATTERN)})"
    conds["rev_fee_vat"] = (
        f"({conds['rev_fee_vat']}) OR ({p} AND {_desc_like(codes.PAYOUT_REVERSAL_FEE_VAT_PATTERN)})"
    )
    conds["rev_payout_iibb"] = (
        f"{_type_is(codes.DOC_PAYOUT_REVERSION)} AND "
        f"{_desc_like(codes.DOC_PAYOUT_REVERSION + codes.PAYOUT_REVERSAL_IIBB_SUFFIX)}"
    )
    return conds


def component_sql() -> dict[str, str]:
    """SQL aggregate expression of every group component, by column name.

    Written as SQL text so that the ~60 conditional aggregates reach the JVM
    as one parsed expression each rather than hundreds of Column calls.
    """
    p = _PAYOUT_REVERSAL
    aggs = {
        "legs": "count(1)",
        "first_ts": "min(created_at)",
        "principal_ts": _max_of(_type_in(codes.PRINCIPAL_TIME_TYPES), "created_at"),
        "net": f"sum(CASE WHEN NOT ({_type_in(codes.HOLD_TYPES)}) THEN signed_amount END)",
        "transfer_tax": (
            f"CAST(coalesce(sum(CASE WHEN {_type_in(codes.TRANSFER_TAX_TYPES)} THEN signed_amount END), 0)"
            " AS decimal(28,2))"
        ),
        "principal": _max_of(_type_in(codes.PRINCIPAL_TYPES)),
        "fee": _max_of(_type_in(codes.FEE_TYPES)),
        "fee_vat": _max_of(_type_in(codes.FEE_VAT_TYPES)),
    }
    aggs.update({name: _max_of(_type_is(code)) for name, code in codes.SINGLE_CODE_COMPONENTS.items()})
    rev = reversal_conditions()
    aggs.update({name: _max_of(cond) for name, cond in rev.items()})
    aggs["rev_ts"] = _max_of(rev["rev_principal"], "created_at")
    # Per-family components of the documents that are not sales.
    aggs.update(
        {
            "payout_amount": _max_of(_type_in(codes.PAYOUT_PRINCIPAL_TYPES)),
            "payout_time": _max_of(_type_in(codes.PAYOUT_TIME_TYPES), "created_at"),
            "payout_fee": _max_of(_type_in(codes.PAYOUT_FEE_TYPES)),
            "payout_fee_vat": _max_of(_type_in(codes.PAYOUT_FEE_VAT_TYPES)),
            "payout_net": f"sum(CASE WHEN {_PAYOUT_NET_LEG} THEN signed_amount END)",
            "payout_net_legs": f"count(CASE WHEN {_PAYOUT_NET_LEG} THEN 1 END)",
            "payout_reversal_amount": _max_of(p),
            "payout_reversal_time": _max_of(p, "created_at"),
            "payout_reversal_fee": _max_of(f"{p} AND {_desc_like(codes.PAYOUT_REVERSAL_FEE_PATTERN)}"),
            "payout_reversal_fee_vat": _max_of(f"{p} AND {_desc_like(codes.PAYOUT_REVERSAL_FEE_VAT_PATTERN)}"),
            "payout_reversal_net": f"sum(CASE WHEN {p} THEN signed_amount END)",
            "payout_reversal_legs": f"count(CASE WHEN {p} THEN 1 END)",
            "transfer_amount": _max_of(_type_is(codes.DOC_TRANSFER)),
            "transfer_time": _max_of(_type_is(codes.DOC_TRANSFER), "created_at"),
            "transfer_fee": _max_of(_type_is("ACCOUNT_TRANSFER_COMISSION")),
            "adjustment_amount": _max_of(_type_is(codes.DOC_ADJUSTMENT)),
            "adjustment_time": _max_of(_type_is(codes.DOC_ADJUSTMENT), "created_at"),
            "card_request_amount": _max_of(_type_is(codes.DOC_CARD_REQUEST)),
            "card_request_time": _max_of(_type_is(codes.DOC_CARD_REQUEST), "created_at"),
        }
    )
    return aggs


def component_aggregates() -> list[Column]:
    """Named aggregate expressions of every group component."""
    return [F.expr(sql).alias(name) for name, sql in component_sql().items()]


def operation_groups(legs: DataFrame) -> DataFrame:
    """One row per operation group with all its components (see module doc)."""
    return legs.groupBy(*GROUP_KEY).agg(*component_aggregates())


def opening_legs(groups: DataFrame, legs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each group paired with every leg of its account and document at the group's earliest time.

    The paired leg may belong to another document type or related
    transaction.  Several legs tied at that time give several rows.  ``more``
    names columns of the leg to add, as ``opening_<name>``.
    """
    g = groups.select(*GROUP_KEY, "first_ts")
    opening = legs.select(
        "account_id",
        "document_id",
        F.col("created_at").alias("first_ts"),
        F.col("related_id").alias("opening_related_id"),
        F.col("leg_type").alias("opening_leg_type"),
        *OPENING_COLUMNS,
        *[F.col(c).alias(f"opening_{c}") for c in more],
    )
    return g.join(opening, ["account_id", "document_id", "first_ts"], "inner")


def first_legs(groups: DataFrame, legs: DataFrame) -> DataFrame:
    """The rows of :func:`opening_legs` for stored ``groups``, without sending every leg to another task.

    A group's own first legs are picked by rank, which leaves out most legs
    before they are shuffled.  Only documents with several groups can also have
    first legs in another group; those groups alone are joined with the legs.
    """
    by_time = Window.partitionBy(*GROUP_KEY).orderBy("created_at")
    own = legs.withColumn("place", F.rank().over(by_time)).where("place = 1 AND document_id IS NOT NULL")
    own = own.select(
        *GROUP_KEY,
        F.col("created_at").alias("first_ts"),
        F.col("related_id").alias("opening_related_id"),
        F.col("leg_type").alias("opening_leg_type"),
        *OPENING_COLUMNS,
    )
    several = groups.groupBy("account_id", "document_id").agg(F.count("*").alias("groups")).where("groups > 1").drop("groups")
    several = materialize(several)
    if several.count() <= MOST_BROADCAST:
        several = F.broadcast(several)
    document = ["account_id", "document_id"]
    shared = groups.join(several, document, "left_semi")
    others = opening_legs(shared, legs.join(several, document, "left_semi"), ["document_type"])
    same_group = F.col("opening_document_type").eqNullSafe(F.col("document_type")) & (F.col("opening_related_id") == F.col("related_id"))
    return own.unionByName(others.where(~same_group).drop("opening_document_type"))


# DuckDB checks; {start} .. {end} is the period.
_LEGS_CTE = """
WITH legs AS (
  SELECT l.account_id, l.document_id, l.document_type,
         coalesce(l.related_transaction_id, l.document_id) AS related_id, l.leg_type, l.description,
         CASE WHEN l.direction = 'NC' THEN l.amount ELSE -l.amount END AS v,
         l.balance_before, l.frozen_before, l.reserved_before, l.created_at
  FROM ledger l JOIN accounts a ON a.account_id = l.account_id
  WHERE l.created_at BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'
)
"""

OPERATION_GROUP_TOTALS_SQL = _LEGS_CTE + """
SELECT account_id, document_id, document_type, related_id, count(*) AS legs,
       min(created_at) AS first_ts,
       max(CASE WHEN leg_type IN ('SALES','PAYMENT_ORDER','PAYMENT_ORDER_REVERSION','PAYMENT_ORDER_SUPPLIER',
                                  'ACCOUNT_TRANSFER','DISCRETIONARY','PAYMENT_CARD_REQUEST')
                THEN created_at END) AS principal_ts,
       sum(CASE WHEN leg_type NOT IN ('FREEZE_FUND','UNFREEZE_FUND','RESERVE_FUND','RELEASE_RESERVE_FUND')
                THEN v END) AS net,
       coalesce(sum(CASE WHEN leg_type IN ('TAX_LAW_25413_DEBIT','TAX_LAW_25413_CREDIT',
                                           'IIBB_ACCOUNT_TRANSFER_COMISSION') THEN v END), 0) AS transfer_tax
FROM legs GROUP BY ALL
"""

OPERATION_FEE_COMPONENTS_SQL = _LEGS_CTE + """
SELECT account_id, document_id, document_type, related_id,
  max(CASE WHEN leg_type IN ('SALES','PAYMENT_ORDER','PAYMENT_ORDER_SUPPLIER','ACCOUNT_TRANSFER','DISCRETIONARY',
                             'PAYMENT_CARD_REQUEST') THEN v END) AS principal,
  max(CASE WHEN leg_type IN ('POL_COMMISSION','PAYMENT_ORDER_POL_COMMISION','PAYMENT_ORDER_POL_COMMISION_SUPPLIER',
                             'ACCOUNT_TRANSFER_COMISSION') THEN v END) AS fee,
  max(CASE WHEN leg_type IN ('IVA_POL_COMMISSION','IVA_PAYMENT_ORDER_POL_COMMISION',
                             'IVA_PAYMENT_ORDER_POL_COMMISION_SUPPLIER','IVA_ACCOUNT_TRANSFER_COMMISSION')
           THEN v END) AS fee_vat,
  max(CASE WHEN leg_type = 'TAX_POL_COMMISSION' THEN v END) AS fee_other_tax,
  max(CASE WHEN leg_type = 'RESERVE_FUND' THEN v END) AS reserve,
  max(CASE WHEN leg_type = 'RELEASE_RESERVE_FUND' THEN v END) AS reserve_release,
  max(CASE WHEN leg_type = 'CHARGEBACK_FEE' THEN v END) AS chargeback_fee
FROM legs GROUP BY ALL
"""

OPERATION_WITHHOLDINGS_SQL = _LEGS_CTE + """
SELECT account_id, document_id, document_type, related_id,
  max(CASE WHEN leg_type = 'IVA_RETENTION' THEN v END) AS wh_vat,
  max(CASE WHEN leg_type = 'ICA_RETENTION' THEN v END) AS wh_ica,
  max(CASE WHEN leg_type = 'RENTA_RETENTION' THEN v END) AS wh_income,
  max(CASE WHEN leg_type = 'ADDITIONAL_WITHHOLDING_TAX' THEN v END) AS wh_additional,
  max(CASE WHEN leg_type = 'IIBB_MERCHANT_COMMISION' THEN v END) AS wh_iibb_merchant,
  max(CASE WHEN leg_type = 'IIBB_PAYER_COMMISION' THEN v END) AS wh_iibb_payer,
  max(CASE WHEN leg_type = 'IIBB_PAYMENT_ORDER_POL_COMMISION' THEN v END) AS payout_iibb
FROM legs GROUP BY ALL
"""

OPERATION_INTEREST_COMPONENTS_SQL = _LEGS_CTE + """
SELECT account_id, document_id, document_type, related_id,
  max(CASE WHEN leg_type = 'MONTHS_WITHOUT_INTEREST_COMMISION' THEN v END) AS instalment_fee,
  max(CASE WHEN leg_type = 'TAX_MONTHS_WITHOUT_INTEREST_COMMISION' THEN v END) AS instalment_tax,
  max(CASE WHEN leg_type = 'MERCHANT_INTEREST' THEN v END) AS merchant_interest,
  max(CASE WHEN leg_type = 'PAYER_INTEREST' THEN v END) AS payer_interest,
  max(CASE WHEN leg_type = 'IVA_MERCHANT_INTEREST' THEN v END) AS interest_vat,
  max(CASE WHEN leg_type = 'IIBB_MERCHANT_INTEREST' THEN v END) AS interest_iibb,
  max(CASE WHEN leg_type = 'IVA_PAYER_COMMISSION' THEN v END) AS payer_fee_vat
FROM legs GROUP BY ALL
"""

OPERATION_REVERSAL_COMPONENTS_SQL = _LEGS_CTE + """
, marked AS (
  SELECT *,
    leg_type IN ('REVERSION','PARTIAL_REFUND','CHARGEBACK') AS r,
    leg_type IN ('PAYMENT_ORDER_REVERSION','PAYMENT_ORDER_SUPPLIER_REVERSION') AS p
  FROM legs
)
SELECT account_id, document_id, document_type, related_id,
  max(CASE WHEN (r AND description ILIKE leg_type || ' SALES%') OR p THEN v END) AS rev_principal,
  max(CASE WHEN (r AND description ILIKE leg_type || ' POL_COMMISSION%')
             OR (p AND description ILIKE '%PAYMENT_ORDER_POL_COMMISION%') THEN v END) AS rev_fee,
  max(CASE WHEN (r AND description ILIKE leg_type || ' IVA_POL_COMMISSION%')
             OR (p AND description ILIKE '%IVA_PAYMENT_ORDER_POL_COMMISION%') THEN v END) AS rev_fee_vat,
  max(CASE WHEN r AND description ILIKE leg_type || ' TAX_POL_COMMISSION%' THEN v END) AS rev_fee_other_tax,
  max(CASE WHEN leg_type = 'PAYMENT_ORDER_REVERSION'
            AND description ILIKE leg_type || '%IIBB_PAYMENT_ORDER_POL_COMMISION%' THEN v END) AS rev_payout_iibb,
  max(CASE WHEN (r AND description ILIKE leg_type || ' SALES%') OR p THEN created_at END) AS rev_ts
FROM marked GROUP BY ALL
"""

OPENING_BALANCES_SQL = _LEGS_CTE + """
, groups AS (
  SELECT account_id, document_id, document_type, related_id, min(created_at) AS first_ts
  FROM legs GROUP BY ALL
)
SELECT g.account_id, g.document_id, g.document_type, g.related_id, g.first_ts,
       l.leg_type AS opening_leg_type, l.balance_before, l.frozen_before, l.reserved_before
FROM groups g JOIN legs l
  ON l.account_id = g.account_id AND l.document_id = g.document_id AND l.created_at = g.first_ts
"""

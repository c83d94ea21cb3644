"""Declared schemas of the input tables.

Every table is read with its schema declared, so a file with a drifted or
missing column fails (or reads NULL) instead of silently changing types.
"""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
RATE = DecimalType(18, 6)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, TS = StringType(), LongType(), TimestampNTZType()

LEDGER = _schema(
    ("account_id", L),
    ("document_id", S),
    ("document_type", S),
    ("related_transaction_id", S),
    ("leg_type", S),
    ("description", S),
    ("direction", S),
    ("amount", MONEY),
    ("balance_before", MONEY),
    ("frozen_before", MONEY),
    ("reserved_before", MONEY),
    ("created_at", TS),
)

ACCOUNTS = _schema(("account_id", L), ("name", S), ("currency", S))

TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("order_id", L),
    ("agreement_id", L),
    ("transaction_type", S),
    ("parent_transaction_id", S),
    ("authorization_code", S),
    ("created_at", TS),
    ("payer_email", S),
    ("payer_name", S),
    ("payer_document", S),
    ("payer_phone", S),
    ("billing_country", S),
    ("billing_street", S),
)

SALES_ORDERS = _schema(
    ("order_id", L),
    ("account_id", L),
    ("reference", S),
    ("description", S),
    ("buyer_email", S),
    ("buyer_name", S),
    ("buyer_document", S),
    ("buyer_phone", S),
    ("buyer_country", S),
    ("buyer_street", S),
    ("buyer_address_phone", S),
    ("shipping_country", S),
    ("shipping_street", S),
    ("shipping_phone", S),
)

AGREEMENTS = _schema(("agreement_id", L), ("payment_method", S))
PROMOTIONS = _schema(("promotion_id", L), ("name", S))
TRANSACTION_EXTRAS = _schema(
    ("transaction_id", S),
    ("installments", S),
    ("promotion_id", S),
    ("requested_currency", S),
    ("requested_amount", MONEY),
)
CARDS = _schema(("card_id", L), ("holder_name", S), ("masked_number", S))
TRANSACTION_CARDS = _schema(("transaction_id", S), ("card_id", L))
PAYOUT_ORDERS = _schema(("payout_id", L), ("account_id", L), ("transfer_type", S))
ACCOUNT_TRANSFERS = _schema(("transfer_id", S), ("source_account_id", L))
ADJUSTMENTS = _schema(("adjustment_id", S), ("account_id", L), ("description", S))
CARD_REQUESTS = _schema(("request_id", S), ("account_id", L))
RATES = _schema(("source_row", L), ("id_account", S), ("transfer_ref", S), ("spot_rate", S))

LEG_CHANGES = StructType([*_schema(("change_id", L), ("received_at", TS), ("action", S)).fields, *LEDGER.fields])

TABLES = {
    "ledger": LEDGER,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
    "sales_orders": SALES_ORDERS,
    "agreements": AGREEMENTS,
    "promotions": PROMOTIONS,
    "transaction_extras": TRANSACTION_EXTRAS,
    "cards": CARDS,
    "transaction_cards": TRANSACTION_CARDS,
    "payout_orders": PAYOUT_ORDERS,
    "account_transfers": ACCOUNT_TRANSFERS,
    "adjustments": ADJUSTMENTS,
    "card_requests": CARD_REQUESTS,
    "rates": RATES,
    "leg_changes": LEG_CHANGES,
}

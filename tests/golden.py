"""A small hand-worked ledger that reaches every statement builder.

All names, ids and amounts are made up for the tests.  One account (id 1),
period 2018-06-01 to 2018-07-01.  Leg n happens on its day at 10:00:00 plus n
milliseconds.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from settlekit import schemas

PERIOD = ("2018-06-01 00:00:00", "2018-07-01 00:00:00")

# (leg, day, document_id, document_type, leg_type, description, direction, amount, balance, frozen, reserved)
GOLDEN_LEGS = [
    (1, 1, "901", "PAYMENT_ORDER", "PAYMENT_ORDER", None, "ND", "500.00", "500.00", "0", "0"),
    (2, 2, "T1", "ORDER", "SALES", None, "NC", "1000.00", "0.00", "0", "0"),
    (3, 2, "T1", "ORDER", "POL_COMMISSION", None, "ND", "30.00", "1000.00", "0", "0"),
    (4, 2, "T1", "ORDER", "IVA_POL_COMMISSION", None, "ND", "5.70", "970.00", "0", "0"),
    (5, 2, "T1", "ORDER", "RENTA_RETENTION", None, "ND", "15.00", "964.30", "0", "0"),
    (6, 2, "T1", "ORDER", "RESERVE_FUND", None, "ND", "100.00", "949.30", "0", "0"),
    (7, 3, "T2", "REVERSION", "PARTIAL_REFUND", "PARTIAL_REFUND SALES T1", "ND", "200.00", "949.30", "0", "100"),
    (8, 3, "T2", "REVERSION", "PARTIAL_REFUND", "partial_refund pol_commission", "NC", "6.00", "749.30", "0", "100"),
    (9, 4, "902", "PAYMENT_ORDER", "PAYMENT_ORDER", None, "ND", "750.30", "755.30", "0", "100"),
    (10, 4, "902", "PAYMENT_ORDER", "PAYMENT_ORDER_POL_COMMISION", None, "ND", "5.00", "5.00", "0", "100"),
    (11, 5, "ADJ1", "DISCRETIONARY", "DISCRETIONARY", None, "NC", "300.00", "0.00", "0", "100"),
    (12, 6, "X1", "ACCOUNT_TRANSFER", "ACCOUNT_TRANSFER", None, "ND", "50.00", "300.00", "0", "100"),
    (13, 6, "X1", "ACCOUNT_TRANSFER", "TAX_LAW_25413_DEBIT", None, "ND", "0.30", "250.00", "0", "100"),
    (14, 7, "K1", "PAYMENT_CARD_REQUEST", "PAYMENT_CARD_REQUEST", None, "ND", "20.00", "249.70", "0", "100"),
    (15, 8, "T1", "ORDER", "FREEZE_FUND", None, "ND", "40.00", "229.70", "0", "100"),
    (16, 9, "903", "PAYMENT_ORDER", "PAYMENT_ORDER", None, "ND", "80.00", "229.70", "40", "100"),
    (17, 10, "903", "PAYMENT_ORDER_REVERSION", "PAYMENT_ORDER_REVERSION", None, "NC", "80.00", "149.70", "40", "100"),
]

# (line, operation_type, transaction_id, amount, fee, fee_tax, retentions, net, balance, available, batch_seq)
EXPECTED_STATEMENT = [
    (1, "MONEY_TRANSFER", "901", "-500.00", None, None, None, "-500.00", "0.00", "0.00", 0),
    (2, "SELL", "T1", "1000.00", "-30.00", "-5.70", "-15.00", "949.30", "949.30", "849.30", 1),
    (3, "PARTIAL_REFUND", "T2", "-200.00", "6.00", None, None, "-194.00", "755.30", "655.30", 1),
    (4, "MONEY_TRANSFER", "902", "-750.30", "-5.00", None, None, "-755.30", "0.00", "-100.00", 1),
    (5, "DISCRETIONAL_MOVEMENT", "ADJ1", "300.00", None, None, None, "300.00", "300.00", "200.00", 2),
    (6, "INTERNAL_TRANSFER", "X1", "-50.00", None, None, "-0.30", "-50.30", "249.70", "149.70", 2),
    (7, "PAYMENT_CARDS", "K1", "-20.00", None, None, None, "-20.00", "229.70", "129.70", 2),
    (8, "FREEZE", "T1", "-40.00", None, None, None, None, "229.70", "89.70", 2),
    (9, "MONEY_TRANSFER", "903", "-80.00", None, None, None, "-80.00", "149.70", "9.70", 2),
    (10, "MONEY_TRANSFER_REFUND", "903", "80.00", None, None, None, "80.00", "229.70", "89.70", 3),
]

# Raw rate sheet rows in sheet order: (id_account, transfer_ref, spot_rate).
GOLDEN_RATES = [("1", "902", "2850.75"), ("1", "902", "9999"), ("null", "903", "3000"), ("1", "a@example.com", "3100")]


def leg_time(day: int, leg: int) -> datetime:
    return datetime(2018, 6, day, 10, 0, 0, leg * 1000)


def dec(v):
    return None if v is None else Decimal(v)


class GoldenTables:
    """The golden example as DataFrames, one attribute per input table."""

    def __init__(self, spark, legs=None, rates=None):
        legs = GOLDEN_LEGS if legs is None else legs
        rates = GOLDEN_RATES if rates is None else rates
        rows = [
            (1, doc, dtype, None, ltype, desc, direction, dec(a), dec(b), dec(f), dec(r), leg_time(day, n))
            for n, day, doc, dtype, ltype, desc, direction, a, b, f, r in legs
        ]
        self.ledger = spark.createDataFrame(rows, schemas.LEDGER)
        self.accounts = spark.createDataFrame([(1, "Tienda Uno", "BRL")], schemas.ACCOUNTS)
        txn = [
            ("T1", 10, 5, "CAPTURE", None, "A1", datetime(2018, 6, 2, 9, 0), "p@example.com", "Ana", "D1", None, "BR", "Rua 1", ),
            ("T2", 10, 5, "PARTIAL_REFUND", "T1", None, datetime(2018, 6, 3, 9, 0), None, None, None, None, None, None),
        ]
        self.transactions = spark.createDataFrame(txn, schemas.TRANSACTIONS)
        orders = [(10, 1, "INV-0042-7", "Pedido", None, None, None, None, None, None, None, None, None, None)]
        self.sales_orders = spark.createDataFrame(orders, schemas.SALES_ORDERS)
        self.agreements = spark.createDataFrame([(5, "CARD")], schemas.AGREEMENTS)
        self.promotions = spark.createDataFrame([(7, "Promo 3x")], schemas.PROMOTIONS)
        self.transaction_extras = spark.createDataFrame([("T1", "3", " 7 ", "USD", Decimal("190.00"))], schemas.TRANSACTION_EXTRAS)
        self.cards = spark.createDataFrame([(1, "Ana Card", "411111******1111")], schemas.CARDS)
        self.transaction_cards = spark.createDataFrame([("T1", 1), ("T2", 1)], schemas.TRANSACTION_CARDS)
        self.payout_orders = spark.createDataFrame(
            [(901, 1, "BANK_TRANSFER"), (902, 1, "BANK_TRANSFER"), (903, 1, "BANK_TRANSFER")], schemas.PAYOUT_ORDERS
        )
        self.account_transfers = spark.createDataFrame([("X1", 1)], schemas.ACCOUNT_TRANSFERS)
        self.adjustments = spark.createDataFrame([("ADJ1", 1, "Ajuste")], schemas.ADJUSTMENTS)
        self.card_requests = spark.createDataFrame([("K1", 1)], schemas.CARD_REQUESTS)
        self.rates = spark.createDataFrame(
            [(i + 1, a, t, r) for i, (a, t, r) in enumerate(rates)], schemas.RATES
        )

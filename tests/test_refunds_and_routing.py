"""Refund lines of every kind, card data, and the label each operation group gets.

All transactions, cards and amounts are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal

from golden import PERIOD, GoldenTables

from settlekit import schemas
from settlekit.operators.lines import StatementInputs, refund_lines, sale_lines
from settlekit.operators.routing import operation_routing


def _transaction(name, kind, order=10, payer=None):
    return (name, order, 5, kind, None, None, datetime(2018, 6, 1, 9, 0), None, payer, None, None, None, None)


def _tables(spark, legs, transactions):
    tables = GoldenTables(spark, legs)
    tables.transactions = spark.createDataFrame(transactions, schemas.TRANSACTIONS)
    return tables


def test_void_refund_and_chargeback_lines(spark):
    legs = [
        (1, 2, "V1", "REVERSION", "REVERSION", "REVERSION SALES T0", "ND", "100.00", "500.00", "0", "0"),
        (2, 2, "V1", "REVERSION", "REVERSION", "REVERSION POL_COMMISSION T0", "NC", "3.00", "400.00", "0", "0"),
        (3, 3, "R1", "REVERSION", "REVERSION", "REVERSION SALES T0", "ND", "40.00", "403.00", "0", "0"),
        (4, 4, "C1", "REVERSION", "CHARGEBACK", "CHARGEBACK SALES T0", "ND", "60.00", "363.00", "0", "0"),
        (5, 4, "C1", "REVERSION", "CHARGEBACK_FEE", None, "ND", "7.00", "303.00", "0", "0"),
    ]
    transactions = [_transaction("V1", "VOID"), _transaction("R1", "REFUND"), _transaction("C1", "CHARGEBACK")]
    rows = refund_lines(StatementInputs(_tables(spark, legs, transactions), *PERIOD, materialize=False)).collect()
    got = {r.transaction_id: (r.operation_type, r.operation_amount, r.fee, r.chargeback_fee, r.net_amount, r.account_balance) for r in rows}
    money = lambda *texts: tuple(t and Decimal(t) for t in texts)
    assert got == {
        "V1": ("REFUND", *money("-100.00", "3.00", None, "-97.00", "403.00")),
        "R1": ("REFUND", *money("-40.00", None, None, "-40.00", "363.00")),
        "C1": ("CHARGEBACK", *money("-60.00", None, "-7.00", "-67.00", "296.00")),
    }


def test_card_holder_names_the_payer_only_when_nothing_else_does(spark):
    legs = [
        (1, 2, "T1", "ORDER", "SALES", None, "NC", "10.00", "0", "0", "0"),
        (2, 3, "T2", "ORDER", "SALES", None, "NC", "10.00", "10", "0", "0"),
        (3, 4, "T3", "ORDER", "SALES", None, "NC", "10.00", "20", "0", "0"),
    ]
    transactions = [_transaction("T1", "CAPTURE", payer="Ana"), _transaction("T2", "CAPTURE"), _transaction("T3", "CAPTURE")]
    rows = sale_lines(StatementInputs(_tables(spark, legs, transactions), *PERIOD, materialize=False)).collect()
    assert {r.transaction_id: (r.payer_name, r.card_number) for r in rows} == {
        "T1": ("Ana", "411111******1111"),
        "T2": ("Ana Card", "411111******1111"),
        "T3": ("", ""),
    }


def test_routing_labels_only_groups_that_give_a_line(spark):
    legs = [
        (1, 2, "T1", "ORDER", "SALES", None, "NC", "10.00", "0", "0", "0"),
        (2, 3, "T2", "ORDER", "SALES", None, "NC", "10.00", "10", "0", "0"),
        (3, 4, "901", "PAYMENT_ORDER", "PAYMENT_ORDER", None, "ND", "5.00", "20", "0", "0"),
        (4, 5, "X1", "ACCOUNT_TRANSFER", "ACCOUNT_TRANSFER", None, "ND", "1.00", "15", "0", "0"),
        (5, 6, "X2", "ACCOUNT_TRANSFER", "ACCOUNT_TRANSFER", None, "NC", "1.00", "14", "0", "0"),
    ]
    tables = _tables(spark, legs, [_transaction("T1", "CAPTURE"), _transaction("T2", "CAPTURE", order=99)])
    tables.payout_orders = spark.createDataFrame([(901, 1, "SUPPLIER_PAYMENT")], schemas.PAYOUT_ORDERS)
    tables.account_transfers = spark.createDataFrame([("X1", 1), ("X2", 2)], schemas.ACCOUNT_TRANSFERS)
    rows = operation_routing(StatementInputs(tables, *PERIOD, materialize=False)).collect()
    assert {r.document_id: r.label for r in rows} == {
        "T1": "SELL",
        "T2": None,  # its order is missing
        "901": "SUPPLIER_MONEY_TRANSFER",
        "X1": "INTERNAL_TRANSFER",
        "X2": None,  # incoming: the transfer's source is another account
    }

from decimal import Decimal

from golden import PERIOD, GoldenTables
from settlekit.operators.lines import StatementInputs
from settlekit.operators.statement import account_statement


def _dec(v):
    return None if v is None else Decimal(v)


def _profiles(spark, suffix="_0"):
    return spark.createDataFrame(
        [(1, "ACME_", suffix, "lookup", "USD", Decimal("1.00"))],
        "account_id bigint, prefix string, label_suffix string, fx_mode string, remitted_currency string,"
        " tolerance decimal(18,2)",
    )


def test_golden_report_text(spark):
    inputs = StatementInputs(GoldenTables(spark), *PERIOD)
    st = account_statement(inputs).orderBy("line_no").collect()
    assert len(st) == 10
    sale = st[1]
    assert sale.operation_date == "2018-06-02 10:00:00.002"
    assert sale.time_zone == "UTC - 05:00"
    assert sale.reference == "INV-0042-7XXXXXXXXXXX"
    assert sale.operation_amount == " " * 12 + "1000.00"
    assert sale.processor_fee == " " * 13 + "-30.00"
    assert sale.installments == "3"
    assert sale.promotion == "Promo 3x"
    assert sale.currency_payment_request == "USD"
    assert sale.sales_date == "2018-06-02 09:00:00.000"
    assert st[0].account_balance == " " * 16 + ".00"
    # Columns that an operation doesn't have are blank text.
    assert st[7].net_amount == "" and st[7].operation_type == "FREEZE"
    assert (st[0].description, st[0].reference, st[0].operation_type) == ("", "X" * 11, "MONEY_TRANSFER")

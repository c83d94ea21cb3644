from decimal import Decimal

from settlekit.functions.money import money_text, signed_amount
from settlekit.functions.text import account_number, decimal_number, reference_digits, whole_number


def test_money_text_mask(spark):
    values = ["0.50", "-0.50", "0.00", "-1234.50", "1000.00", "123456789012345.67", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(18,2)")
    got = [r[0] for r in df.select(money_text("v")).collect()]
    assert got == [
        " " * 16 + ".50",
        " " * 15 + "-.50",
        " " * 16 + ".00",
        " " * 11 + "-1234.50",
        " " * 12 + "1000.00",
        " " + "123456789012345.67",
        None,
    ]
    assert all(g is None or len(g) == 19 for g in got)


def test_signed_amount_treats_anything_but_nc_as_debit(spark):
    rows = [("NC", "5.00"), ("ND", "5.00"), ("nc", "5.00"), (None, "5.00"), ("NC", None)]
    df = spark.createDataFrame([(d, None if a is None else Decimal(a)) for d, a in rows], "d string, a decimal(18,2)")
    got = [r[0] for r in df.select(signed_amount("d", "a")).collect()]
    assert got == [Decimal("5.00"), Decimal("-5.00"), Decimal("-5.00"), Decimal("-5.00"), None]


def test_reference_digits_first_run_or_null(spark):
    refs = ["INV-0042-7", "no digits", None, "12ab34", "ref ٣٤ 56"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    got = [r[0] for r in df.select(reference_digits("r")).collect()]
    assert got == ["0042", None, None, "12", "56"]


def test_number_parsing_of_sheet_text(spark):
    texts = ["12", " 12.0 ", "12.5", "null", "", "abc", "a@example.com", None, "#N/A", "1e-7", "1.5e1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(whole_number("t"), account_number("t"), decimal_number("t", 6)).collect()
    assert [r[0] for r in got] == [12, 12, None, None, None, None, None, None, None, None, 15]
    assert [r[1] for r in got] == [12, 12, None, 0, 0, None, None, 0, None, None, 15]
    assert [r[2] for r in got][:3] == [Decimal("12.000000"), Decimal("12.000000"), Decimal("12.500000")]

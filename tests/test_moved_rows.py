"""How far rows travel: wide rows are shuffled once, and only with the columns that a result needs."""

import pytest
from golden import PERIOD, GoldenTables
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.operators import reviews, statement
from settlekit.operators.lines import StatementInputs, sale_and_refund_lines
from settlekit.plans import corrections
from settlekit.plans.refresh import with_sales_of


@pytest.fixture()
def no_broadcasts(spark):
    """Joins of small test tables planned as those of large ones."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_data_stays_dealt_out_by_transaction(spark, no_broadcasts):
    plan = _plan(sale_and_refund_lines(StatementInputs(GoldenTables(spark), *PERIOD)))
    assert "hashpartitioning(transaction_id" in plan
    assert "hashpartitioning(account_id" not in plan


def test_statement_orders_lines_without_moving_hidden_columns(spark):
    plan = _plan(statement.account_statement(StatementInputs(GoldenTables(spark), *PERIOD)))
    assert "transaction_id" in plan
    assert "payer_email" not in plan


def test_payer_documents_meet_once(spark):
    # Made up for the test: a run of equal digits, one digit less, and one digit replaced.
    rows = [("T1", 1, "1112", "a@example.com"), ("T2", 2, "112", "A@example.com "), ("T3", 3, "1113", None), ("T4", 4, "1113", None)]
    transactions = spark.createDataFrame(rows, "transaction_id string, order_id bigint, payer_document string, payer_email string")
    more = ["payer_name", "payer_phone", "billing_country", "billing_street"]
    transactions = transactions.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in more])
    texts = [
        "reference", "description", "buyer_email", "buyer_name", "buyer_document", "buyer_phone", "buyer_country", "buyer_street",
        "buyer_address_phone", "shipping_country", "shipping_street", "shipping_phone",
    ]
    orders = spark.range(1, 5).selectExpr("id AS order_id", "1L AS account_id", *[f"CAST(NULL AS string) AS {c}" for c in texts])
    found = reviews.payer_document_typos(transactions, orders)
    # Pairs know their counts: no table but theirs and the e-mail addresses is read again.
    assert _plan(found).count("FileScan") == 4
    assert sorted(tuple(r) for r in found.collect()) == [("1112", "1113", 1, 2, False), ("1112", "112", 1, 1, True)]


def _legs(spark, names):
    """Made-up legs of one account: (document, related transaction)."""
    rows = spark.createDataFrame(names, "document_id string, related_transaction_id string")
    others = [f.name for f in schemas.LEDGER.fields if f.name not in rows.columns]
    kinds = {f.name: f.dataType for f in schemas.LEDGER.fields}
    return rows.select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in others]).select(*kinds)


def test_only_legs_near_a_correction_are_compared(spark):
    # D1 is corrected and names T1, which D2 and a leg without a document name too; all legs of D2 count, those of D3 don't.
    near = [("D1", None), ("D1", "T1"), ("D2", "T1"), ("D2", "T2"), (None, "T1"), ("T1", None)]
    ledger = _legs(spark, [*near, ("D3", None), ("D4", "T3"), (None, "T3")])
    found = corrections.legs_near_changes(ledger, _legs(spark, [("D1", None)])).select("document_id", "related_transaction_id")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, near))


def test_a_statement_of_few_legs_reads_only_their_sales(spark):
    tables = GoldenTables(spark)
    needed = with_sales_of(tables, tables.ledger, tables.ledger.where("document_id = 'T2'"))
    assert [r.transaction_id for r in needed.transactions.collect()] == ["T2"]
    assert [r.transaction_id for r in needed.transaction_cards.collect()] == ["T2"]
    assert (needed.transaction_extras.count(), needed.sales_orders.count(), needed.cards.count()) == (0, 1, 1)

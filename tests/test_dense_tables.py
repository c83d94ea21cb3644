"""Jobs against their SQL on small made-up tables where ties, repeats and near misses are common."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from golden import GOLDEN_LEGS, PERIOD, GoldenTables
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.operators import holds
from settlekit.plans import corrections


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    start = datetime(2024, 1, 1)
    when = lambda days: None if rng.random() < 0.03 else start + timedelta(hours=12 * rng.randrange(2 * days))
    accounts = [1, 2, 3, 4]
    legs = []

    def leg(account, document, kind, code, text=None, days=30, most=6):
        amount = rng.choice([None, *map(Decimal, range(most))])
        legs.append((account, document, kind, None, code, text, rng.choice(["NC", "NC", "ND", None]), amount, None, None, None, when(days)))

    transactions, orders = [], []
    documents = ["12345", "12354", "1234", "12345 ", "22345", "123456", "aab", "ab", "ba", "é1", "è1", "", None, "99"]
    for i in range(150):
        kind = rng.choice(["CAPTURE", "AUTHORIZATION_AND_CAPTURE", "CHARGEBACK", "REFUND"])
        parent = f"t{rng.randrange(i)}" if i and kind in ("CHARGEBACK", "REFUND") else None
        email = rng.choice([None, "", "A@x.example ", "a@x.example", "b@x.example"])
        transactions.append((f"t{i}", i, rng.randrange(4), kind, parent, None, start + timedelta(days=rng.randrange(40)), email, None, rng.choice(documents), None, None, None))
        orders.append((i, 1, *[None] * 12))
        account = rng.choice([*accounts, 9])
        if parent:
            code = "CHARGEBACK" if kind == "CHARGEBACK" else "REVERSION"
            for _ in range(rng.randint(1, 3)):
                leg(account, f"t{i}", "REVERSION", code, rng.choice([f"{code} SALES x", f"{code} OTHER", None]), days=60)
        else:
            for code in ["SALES", "SALES", "POL_COMMISSION"]:
                leg(account, f"t{i}", "ORDER", code, most=40)
            for _ in range(rng.randint(0, 8)):
                leg(account, f"t{i}", "ORDER", rng.choice(["RESERVE_FUND", "RELEASE_RESERVE_FUND", "FREEZE_FUND", "UNFREEZE_FUND"]))
    payout_orders = [(i, rng.choice(accounts), "ACH") for i in range(250)]
    for i, account, _ in payout_orders:
        legs.append((account, str(i), "PAYMENT_ORDER", None, "PAYMENT_ORDER", None, "ND", Decimal(rng.randrange(5)), None, None, None, when(60)))
    transfers = [(f"x{i}", rng.choice(accounts)) for i in range(40)]
    for name, source in transfers:
        for account in {source, rng.choice(accounts)}:
            leg(account, name, "ACCOUNT_TRANSFER", "ACCOUNT_TRANSFER", days=20)
    legs += rng.sample(legs, 60)
    changes = [(i, start, rng.choice(["ADD", "REMOVE", "REMOVE", "add"]), *row) for i, row in enumerate(rng.choices(legs, k=80))]
    tables = {
        "ledger": legs,
        "accounts": [(a, f"Shop {a}", "BRL") for a in accounts],
        "transactions": transactions,
        "sales_orders": orders,
        "agreements": [(0, "VISA"), (1, None), (2, "VISA")],
        "payout_orders": payout_orders,
        "account_transfers": transfers,
        "leg_changes": changes,
    }
    path = str(tmp_path_factory.mktemp("dense"))
    for name, rows in tables.items():
        frame = spark.createDataFrame(rows, schemas.TABLES[name]).toArrow()
        pq.write_table(frame, os.path.join(path, f"{name}.parquet"))
    return path


def test_a_leg_moved_to_another_month_is_removed_and_added(spark):
    """July's adjustment is corrected to August; the other lines stay as they were issued."""
    tables = GoldenTables(spark, GOLDEN_LEGS)
    day = lambda n: F.col("created_at") + F.make_dt_interval(F.lit(n))
    adjustment = tables.ledger.where("document_id = 'ADJ1'")
    tables.ledger = tables.ledger.where("document_id <> 'ADJ1'").unionByName(adjustment.withColumn("created_at", day(30)))
    change = lambda action, days: adjustment.select(
        F.lit(1).cast("long").alias("change_id"), "created_at", F.lit(action).alias("action"), *[day(days).alias(c) if c == "created_at" else c for c in adjustment.columns]
    ).toDF("change_id", "received_at", "action", *adjustment.columns)
    tables.leg_changes = change("REMOVE", 30).unionByName(change("ADD", 60))
    found = corrections.statement_changes(tables, PERIOD[0], "2018-12-31 00:00:00").collect()
    assert sorted((str(r.month), r.operation_type, r.transaction_id, r.status, r.lines_before, r.lines_after) for r in found) == [
        ("2018-07-01", "DISCRETIONAL_MOVEMENT", "ADJ1", "removed", 1, 0),
        ("2018-08-01", "DISCRETIONAL_MOVEMENT", "ADJ1", "added", 0, 1),
    ]
    tables.leg_changes = tables.leg_changes.limit(0)
    assert corrections.statement_changes(tables, *PERIOD).collect() == []

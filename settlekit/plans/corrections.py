"""Corrections to the ledger copy, and what they change in statements that were already issued."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.llm.id_filter import id_bitmap, maybe_in, maybe_marked
from settlekit.operators.lines import StatementInputs
from settlekit.operators.statement import report_layout, union_lines
from settlekit.plans.ingest import expand_copies
from settlekit.plans.refresh import TablesView, with_sales_of
from settlekit.runtime import materialize

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]
CHANGE_KEY = ["ledger_account_id", "month", "operation_type", "transaction_id"]
W = "decimal(28,2)"


def leg_balance(ledger: DataFrame, leg_changes: DataFrame) -> DataFrame:
    """Every distinct leg with ``copies``: its rows in the ledger, plus additions, minus removals.

    It is below 0 where more removals came than there were legs.  All columns are
    compared, NULL being equal to NULL.  The order of changes doesn't matter.
    """
    by_action = F.when(F.col("action") == "ADD", 1).when(F.col("action") == "REMOVE", -1)
    changes = leg_changes.select(*LEDGER_COLUMNS, by_action.cast("long").alias("copies")).where("copies IS NOT NULL")
    counted = ledger.select(*LEDGER_COLUMNS, F.lit(1).cast("long").alias("copies")).unionByName(changes)
    return counted.groupBy(*LEDGER_COLUMNS).agg(F.sum("copies").alias("copies"))


def ledger_corrections(ledger: DataFrame, leg_changes: DataFrame, out_dir: str) -> DataFrame:
    """Write the corrected ledger to ``<out_dir>/ledger`` and return it as read back.

    Removals that match no leg go to ``<out_dir>/unmatched_removals`` with their
    number in excess.
    """
    spark = ledger.sparkSession
    balance = materialize(leg_balance(ledger, leg_changes).where("copies <> 0"))
    corrected, unmatched = (os.path.join(out_dir, name) for name in ("ledger", "unmatched_removals"))
    expand_copies(balance, "copies").write.parquet(corrected)
    balance.where("copies < 0").withColumn("copies", -F.col("copies")).withColumnRenamed("copies", "removals").write.parquet(unmatched)
    return spark.read.schema(schemas.LEDGER).parquet(corrected)


def legs_near_changes(ledger: DataFrame, leg_changes: DataFrame) -> DataFrame:
    """All legs that have a part in lines which corrections may change, and few others.

    A line of a transaction or document comes from the legs that name it and
    from the other legs of their documents.  So a correction reaches what the
    legs of its document name, and those lines need every document that names
    them too.
    """
    named = F.coalesce("related_transaction_id", "document_id")
    ids = lambda legs: legs.select(F.explode(F.array("document_id", named)).alias("id"))
    reached = ids(leg_changes).unionAll(ids(maybe_in(ledger, "document_id", leg_changes.select("document_id"))))
    bitmap = id_bitmap(reached)
    documents = maybe_marked(ledger.withColumn("named", named), "named", bitmap).select("document_id")
    # A leg without a document counts for what it names.
    own = ledger.withColumn("own", F.coalesce("document_id", "related_transaction_id"))
    return maybe_in(own, "own", reached.unionAll(documents)).drop("own")


def shown_lines(tables, start: str | datetime, end: str | datetime) -> DataFrame:
    """Statement lines as the report shows them, with their month and their net as a number."""
    lines = union_lines(StatementInputs(tables, start, end)).withColumns(
        {"month": F.trunc(F.to_date("operation_time"), "month"), "net": F.coalesce(F.col("net_amount"), F.lit(0)).cast(W)}
    )
    text = report_layout(lines, keep=["ledger_account_id", "month", "net"])
    # Nothing else of a line is needed than whether two are equal.
    shown = [c for c in text.columns if c not in (*CHANGE_KEY, "net")]
    return text.select(*CHANGE_KEY, "net", F.sha2(F.to_json(F.struct(*shown)), 256).alias("shown"))


def statement_changes(tables, start: str | datetime, end: str | datetime) -> DataFrame:
    """Statement lines that corrections to the ledger add, remove or change, by account, month, operation and transaction.

    The statement before the corrections is compared with the one after them.
    Both are built only from legs near a correction: all other lines are equal.
    A line that moves to another month is removed there and added here.
    """
    before = materialize(legs_near_changes(tables.ledger, tables.leg_changes))
    after = materialize(expand_copies(leg_balance(before, tables.leg_changes), "copies"))
    sales = with_sales_of(tables, before, before.unionByName(after))
    count = lambda name: F.sum(name).cast("long")
    sides = [
        shown_lines(TablesView(sales, ledger=ledger), start, end).withColumns({"before": F.lit(1 - new), "after": F.lit(new)})
        for new, ledger in enumerate((before, after))
    ]
    each = sides[0].unionByName(sides[1]).groupBy(*CHANGE_KEY, "net", "shown").agg(count("before").alias("before"), count("after").alias("after"))
    net = lambda name: F.sum(F.col("net") * F.col(name)).cast(W)
    return (
        each.groupBy(*CHANGE_KEY)
        .agg(
            F.bool_or(F.col("before") != F.col("after")).alias("differs"),
            count("before").alias("lines_before"),
            count("after").alias("lines_after"),
            net("before").alias("net_before"),
            net("after").alias("net_after"),
        )
        .where("differs")
        .select(
            *CHANGE_KEY,
            F.when(F.col("lines_before") == 0, "added").when(F.col("lines_after") == 0, "removed").otherwise("changed").alias("status"),
            "lines_before",
            "lines_after",
            "net_before",
            "net_after",
        )
    )


LEDGER_CORRECTIONS_SQL = """
WITH legs AS (
  SELECT *, 1 AS n FROM ledger
  UNION ALL SELECT * EXCLUDE (change_id, received_at, action), CASE action WHEN 'ADD' THEN 1 ELSE -1 END
  FROM leg_changes WHERE action IN ('ADD', 'REMOVE')
), sums AS (SELECT * EXCLUDE n, sum(n)::BIGINT AS n FROM legs GROUP BY ALL)
SELECT * EXCLUDE (n, copy) FROM (SELECT *, unnest(range(n)) AS copy FROM sums WHERE n > 0)
"""

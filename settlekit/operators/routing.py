"""Which statement label each operation group gets, and why not when it gets none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.operators.groups import GROUP_KEY
from settlekit.operators.lines import StatementInputs


def operation_routing(inputs: StatementInputs) -> DataFrame:
    """One row per group and opening-leg type, with the transaction type behind it and the label.

    The label follows the line builders: sales and refunds by transaction
    type and opening leg; payouts, payout refunds, transfers, adjustments and
    card requests by document type, opening leg and their reference table.
    ``label`` is NULL for groups that give no statement line, among them sales
    whose order or agreement is missing and the incoming side of a transfer.
    """
    t = inputs.tables
    openings = inputs.openings.select(*GROUP_KEY, "opening_leg_type").distinct()
    orders = t.sales_orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    agreements = t.agreements.select("agreement_id").distinct().withColumn("has_agreement", F.lit(True))
    txn = (
        inputs.referenced.join(orders, "order_id", "left")
        .join(agreements, "agreement_id", "left")
        .select(
            "account_id",
            F.col("transaction_id").alias("related_id"),
            "transaction_type",
            (F.col("has_order") & F.col("has_agreement")).alias("described"),
        )
    )
    po = inputs.payout_orders.select("account_id", "document_id", "transfer_type").distinct().withColumn("has_po", F.lit(True))
    paid = (
        inputs.groups.where(F.col("document_type") == codes.DOC_PAYOUT)
        .select("account_id", "document_id")
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    transfers = t.account_transfers.select(
        F.col("source_account_id").alias("account_id"), F.col("transfer_id").alias("document_id")
    ).distinct().withColumn("is_source", F.lit(True))
    adjustments = t.adjustments.select(F.col("adjustment_id").alias("document_id")).distinct().withColumn(
        "is_adjustment", F.lit(True)
    )
    requests = t.card_requests.select(F.col("request_id").alias("document_id")).distinct().withColumn(
        "is_request", F.lit(True)
    )
    d = (
        openings.join(txn, ["account_id", "related_id"], "left")
        .join(po, ["account_id", "document_id"], "left")
        .join(paid, ["account_id", "document_id"], "left")
        .join(transfers, ["account_id", "document_id"], "left")
        .join(adjustments, "document_id", "left")
        .join(requests, "document_id", "left")
    )
    doc, opening, ttype = F.col("document_type"), F.col("opening_leg_type"), F.col("transaction_type")
    supplier = F.col("transfer_type") == codes.SUPPLIER_PAYMENT
    described, has_po = F.col("described"), F.col("has_po")
    label = (
        F.when(described & ttype.isin(codes.SALE_TRANSACTION_TYPES) & ~opening.isin(codes.SALE_OPENING_EXCLUDED), F.lit(codes.LABEL_SALE))
        .when(
            described & ttype.isin(codes.REFUND_TRANSACTION_TYPES) & opening.isin(codes.REFUND_OPENING_TYPES),
            F.when(ttype.isin("VOID", "REFUND"), F.lit(codes.LABEL_REFUND)).otherwise(ttype),
        )
        .when(
            (doc == codes.DOC_PAYOUT) & (opening == codes.DOC_PAYOUT) & has_po,
            F.when(supplier, F.lit(codes.LABEL_SUPPLIER_PAYOUT)).otherwise(F.lit(codes.LABEL_PAYOUT)),
        )
        .when(
            (doc == codes.DOC_PAYOUT_REVERSION) & (opening == codes.DOC_PAYOUT_REVERSION) & has_po & F.col("paid"),
            F.when(supplier, F.lit(codes.LABEL_SUPPLIER_PAYOUT_REFUND)).otherwise(F.lit(codes.LABEL_PAYOUT_REFUND)),
        )
        .when((doc == codes.DOC_TRANSFER) & (opening == codes.DOC_TRANSFER) & F.col("is_source"), F.lit(codes.LABEL_TRANSFER))
        .when(
            (doc == codes.DOC_ADJUSTMENT) & (opening == codes.DOC_ADJUSTMENT) & F.col("is_adjustment"),
            F.lit(codes.LABEL_ADJUSTMENT),
        )
        .when(
            (doc == codes.DOC_CARD_REQUEST) & (opening == codes.DOC_CARD_REQUEST) & F.col("is_request"),
            F.lit(codes.LABEL_CARD_REQUEST),
        )
    )
    return d.select(*GROUP_KEY, "opening_leg_type", "transaction_type", label.alias("label"))

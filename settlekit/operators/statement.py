"""The statement: distinct union of all line builders, a stable order, and the 43-column report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import codes
from settlekit.functions.money import money_text
from settlekit.functions.text import masked_reference
from settlekit.functions.timefmt import timestamp_text
from settlekit.operators.lines import BUILDERS, LINE_COLUMNS, StatementInputs
from settlekit.operators.ordered import running_sums, time_bucket


# An account's lines are ordered by these columns first.
LEADING = ["operation_time", "account_balance", "operation_type", "transaction_id"]


def _distinct_parts(inputs: StatementInputs) -> list[DataFrame]:
    return [build(inputs).distinct() for build in BUILDERS]


def union_lines(inputs: StatementInputs) -> DataFrame:
    """Distinct union of the eight builders over the full internal line.

    ``distinct`` over all columns absorbs join fan-out; it runs before hidden
    payer fields are dropped, so lines differing only there stay apart.  No two
    builders share an ``operation_type``, so each builder's lines are made
    distinct where its last join left them, without another shuffle.
    """
    return reduce(lambda a, b: a.unionByName(b), _distinct_parts(inputs))


def _with_tie(lines: DataFrame) -> DataFrame:
    """Add ``tie``: the place of a line among those of its account that agree in the leading columns.

    The remaining columns decide, NULLs last; they differ after the distinct
    union, so the order does not depend on partitioning.
    """
    rest = [F.col(c).asc_nulls_last() for c in LINE_COLUMNS if c not in (*LEADING, "ledger_account_id")]
    return lines.withColumn("tie", F.row_number().over(Window.partitionBy("ledger_account_id", *LEADING).orderBy(*rest)))


def statement_positions(inputs: StatementInputs, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """``columns`` of all lines, with ``line_no`` (1-based position in the account's statement) and ``markers_through``.

    Lines are ordered by time, numeric balance, label, id, then every other
    column.  Lines that agree in the first four come from one transaction or
    document of one builder, so ties are settled there, before columns that
    aren't asked for go.  ``markers_through`` counts the account's MONEY_TRANSFER lines up to and
    including this one; batches are cut from it.  Both come from one
    bucketed ordered pass (see :mod:`settlekit.operators.ordered`).
    """
    kept = dict.fromkeys(["ledger_account_id", *LEADING, *columns])
    parts = [_with_tie(part).select(*kept, "tie") for part in _distinct_parts(inputs)]
    lines = reduce(lambda a, b: a.unionByName(b), parts)
    marker = (F.col("operation_type") == codes.LABEL_PAYOUT).cast("int")
    placed = running_sums(
        lines,
        ["ledger_account_id"],
        time_bucket("operation_time"),
        [F.col(c).asc_nulls_last() for c in [*LEADING, "tie"]],
        {"line_no": F.lit(1), "markers_through": F.coalesce(marker, F.lit(0))},
        materialize_input=True,
    )
    return placed.select("ledger_account_id", *[c for c in columns if c != "ledger_account_id"], "line_no", "markers_through")


def statement_order(inputs: StatementInputs, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Lines with their ``line_no``."""
    return statement_positions(inputs, columns).drop("markers_through")


# Report columns in sheet order (A to AQ).
REPORT_COLUMNS = [
    "operation_date",
    "time_zone",
    "account_id",
    "merchant_account",
    "operation_type",
    "description",
    "reference",
    "transaction_id",
    "order_id",
    "batch_number_in_bank_deposit_file",
    "currency_payment_request",
    "amount_payment_request",
    "payment_method",
    "installments",
    "promotion",
    "authorization_code",
    "operation_currency",
    "operation_amount",
    "processor_fee",
    "processor_fee_tax",
    "retentions",
    "months_without_interest_fee",
    "months_without_interest_tax",
    "interest",
    "interest_tax",
    "chargeback_fee",
    "chargeback_fee_tax",
    "net_amount",
    "exchange_rate",
    "remitted_currency",
    "operation_amount_remitted_currency",
    "processor_fee_remitted_currency",
    "processor_fee_tax_remitted_currency",
    "months_without_interest_fee_remitted_currency",
    "months_without_interest_tax_remitted_currency",
    "interest_remitted_currency",
    "interest_tax_remitted_currency",
    "chargeback_fee_remitted_currency",
    "chargeback_fee_tax_remitted_currency",
    "net_amount_remitted_currency",
    "account_balance",
    "available_balance",
    "sales_date",
]

# Columns of a line that the report doesn't show; they only keep lines apart and in order.
_HIDDEN = {
    "payer_name", "payer_document", "payer_email", "payer_phone", "payer_address", "payer_country", "card_number", "reserved_amount",
}
SHOWN_COLUMNS = [c for c in LINE_COLUMNS if c not in _HIDDEN]

_BLANK_COLUMNS = [
    "batch_number_in_bank_deposit_file",
    "chargeback_fee_tax",
    "exchange_rate",
    "remitted_currency",
    "operation_amount_remitted_currency",
    "processor_fee_remitted_currency",
    "processor_fee_tax_remitted_currency",
    "months_without_interest_fee_remitted_currency",
    "months_without_interest_tax_remitted_currency",
    "interest_remitted_currency",
    "interest_tax_remitted_currency",
    "chargeback_fee_remitted_currency",
    "chargeback_fee_tax_remitted_currency",
    "net_amount_remitted_currency",
]


# Only these operations come with an order, whose text and reference may be missing; an adjustment may lack its text.
# Anywhere else the columns are blank by design, like the net of holds.
_ORDER_LABELS = [codes.LABEL_SALE, codes.LABEL_REFUND, "PARTIAL_REFUND", "CHARGEBACK"]
_HOLD_LABELS = [codes.LABEL_FREEZE, codes.LABEL_UNFREEZE, codes.LABEL_RELEASE]


def _blank_unless(labels: list[str], value: Column) -> Column:
    """``value``, with NULL as '' on lines of other operations than ``labels``."""
    return F.when(F.col("operation_type").isin(labels), value).otherwise(F.coalesce(value, F.lit("")))


def _blank_money(c: str) -> Column:
    return F.coalesce(money_text(c), F.lit(""))


def report_values() -> dict[str, Column]:
    """Text of each report column from a typed line (blank columns are '')."""
    values = {
        "operation_date": timestamp_text("operation_time"),
        "time_zone": F.lit(codes.ZONE_LABEL),
        "account_id": F.col("account_id"),
        "merchant_account": F.col("merchant_account"),
        "operation_type": F.col("operation_type"),
        "description": _blank_unless([*_ORDER_LABELS, codes.LABEL_ADJUSTMENT], F.col("description")),
        "reference": masked_reference(_blank_unless(_ORDER_LABELS, F.col("reference"))),
        "transaction_id": F.col("transaction_id"),
        "order_id": F.coalesce(F.col("order_id").cast("string"), F.lit("")),
        "currency_payment_request": F.coalesce("requested_currency", F.lit("")),
        "amount_payment_request": _blank_money("requested_amount"),
        "payment_method": F.coalesce("payment_method", F.lit("")),
        "installments": F.coalesce("installments", F.lit("")),
        "promotion": F.coalesce("promotion", F.lit("")),
        "authorization_code": F.coalesce("authorization_code", F.lit("")),
        "operation_currency": F.coalesce("operation_currency", F.lit("")),
        "operation_amount": _blank_money("operation_amount"),
        "processor_fee": _blank_money("fee"),
        "processor_fee_tax": _blank_money("fee_tax"),
        "retentions": _blank_money("retentions"),
        "months_without_interest_fee": _blank_money("instalment_fee"),
        "months_without_interest_tax": _blank_money("instalment_tax"),
        "interest": _blank_money("interest"),
        "interest_tax": _blank_money("interest_tax"),
        "chargeback_fee": _blank_money("chargeback_fee"),
        "net_amount": F.when(F.col("operation_type").isin(_HOLD_LABELS), _blank_money("net_amount")).otherwise(money_text("net_amount")),
        "account_balance": money_text("account_balance"),
        "available_balance": money_text("available_balance"),
        "sales_date": timestamp_text("sales_date"),
    }
    for c in _BLANK_COLUMNS:
        values[c] = F.lit("")
    return values


def report_layout(lines: DataFrame, keep: list[str] | None = None, overrides: dict[str, Column] | None = None) -> DataFrame:
    """Render typed lines as the 43 report columns, after the ``keep`` columns.

    ``overrides`` replaces the text of report columns (batch reports fill the
    batch number, rate and remitted-currency columns).
    """
    values = report_values()
    values.update(overrides or {})
    keep = keep or []
    return lines.select(*[F.col(c) for c in keep], *[values[c].alias(c) for c in REPORT_COLUMNS])


def account_statement(inputs: StatementInputs) -> DataFrame:
    """Ordered statement of every account: ledger account, line number and the 43 report columns."""
    ordered = statement_order(inputs, SHOWN_COLUMNS)
    return report_layout(ordered, keep=["ledger_account_id", "line_no"])

"""Runnable jobs: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Jobs that have a period use the ledger's reporting quarter, ``DEFAULT_START``
to ``DEFAULT_END`` (both inclusive).  Jobs that write (ingest, export,
refresh, streams) write under a fresh folder inside ``spark.checkpoint.dir``.
Each ``*_SQL`` constant next to an operator states the same result in DuckDB
SQL over the same tables; :func:`oracle` fills in the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import balances
from settlekit.operators import batches as B
from settlekit.operators import checks, fx, groups, holds, lines, payouts, reviews, sales, statement, summaries
from settlekit.operators.legs import signed_legs
from settlekit.operators.lines import StatementInputs
from settlekit.operators.routing import operation_routing as route_groups
from settlekit.plans import corrections, reports
from settlekit.plans.export import batch_export as export_batches
from settlekit.plans.ingest import ledger_ingest as ingest_ledger
from settlekit.plans.refresh import statement_period_refresh as refresh_statements
from settlekit.runtime import work_dir
from settlekit.sources.rate_sheets import load_rate_sheets
from settlekit.sources.tables import Tables
from settlekit.streaming import hold_alerts
from settlekit.streaming.coverage_stream import stream_payout_coverage as coverage_stream
from settlekit.streaming.ledger_stream import stream_ledger_ingest as ledger_stream

DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2024-04-01 00:00:00"


def oracle(sql_template: str) -> str:
    """DuckDB check SQL with the jobs' default period filled in."""
    return sql_template.replace("{start}", DEFAULT_START).replace("{end}", DEFAULT_END)


def _inputs(spark: SparkSession, folder: str, materialize: bool = True) -> StatementInputs:
    return StatementInputs(Tables(spark, folder), DEFAULT_START, DEFAULT_END, materialize)


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return signed_legs(t.ledger, t.accounts, DEFAULT_START, DEFAULT_END)


def _rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fx.rate_sheet_rows(load_rate_sheets(spark, [f"{folder.rstrip('/')}/rates.parquet"]))


# Legs and operation groups.


def signed_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of the period with account name and currency, signed amounts and related ids."""
    return _legs(spark, folder)


def operation_group_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operation groups with leg count, first and principal time, net and transfer taxes."""
    g = groups.operation_groups(_legs(spark, folder))
    return g.select(*groups.GROUP_KEY, "legs", "first_ts", "principal_ts", "net", "transfer_tax")


def operation_fee_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Principal, fee, fee taxes, reserve, release and chargeback fee of each group."""
    g = groups.operation_groups(_legs(spark, folder))
    cols = ["principal", "fee", "fee_vat", "fee_other_tax", "reserve", "reserve_release", "chargeback_fee"]
    return g.select(*groups.GROUP_KEY, *cols)


def operation_withholdings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tax withholdings of each group."""
    g = groups.operation_groups(_legs(spark, folder))
    cols = ["wh_vat", "wh_ica", "wh_income", "wh_additional", "wh_iibb_merchant", "wh_iibb_payer", "payout_iibb"]
    return g.select(*groups.GROUP_KEY, *cols)


def operation_interest_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment fees and interest, with their taxes, of each group."""
    g = groups.operation_groups(_legs(spark, folder))
    cols = [
        "instalment_fee",
        "instalment_tax",
        "merchant_interest",
        "payer_interest",
        "interest_vat",
        "interest_iibb",
        "payer_fee_vat",
    ]
    return g.select(*groups.GROUP_KEY, *cols)


def operation_reversal_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each group's refund, chargeback or payout-reversal legs give back."""
    g = groups.operation_groups(_legs(spark, folder))
    cols = ["rev_principal", "rev_fee", "rev_fee_vat", "rev_fee_other_tax", "rev_payout_iibb", "rev_ts"]
    return g.select(*groups.GROUP_KEY, *cols)


def opening_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored balances and type of every leg of a group's document at the group's first time."""
    inp = _inputs(spark, folder, materialize=False)
    return inp.openings.select(
        *groups.GROUP_KEY, "first_ts", "opening_leg_type", "balance_before", "frozen_before", "reserved_before"
    )


def operation_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statement label (or none) of each group and opening leg."""
    return route_groups(_inputs(spark, folder))


# Sales data.


def referenced_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions named by each account's sale or refund legs in the period."""
    r = sales.referenced_transactions(_legs(spark, folder), Tables(spark, folder).transactions)
    return r.select(
        "account_id", "transaction_id", "transaction_type", "order_id", "agreement_id", "parent_transaction_id", "created_at"
    )


def payer_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payer contact data per transaction with an order."""
    t = Tables(spark, folder)
    return sales.payer_profile(t.transactions, t.sales_orders)


def sale_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order, payment method, instalments, promotion and requested amount per transaction."""
    t = Tables(spark, folder)
    return sales.sale_enrichment(t.transactions, t.sales_orders, t.agreements, t.transaction_extras, t.promotions)


# Payouts.


def payout_net_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net of each payout document per account."""
    return payouts.payout_net(_legs(spark, folder))


def payout_reversal_net_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net of each payout-reversal document per account."""
    return payouts.payout_reversal_net(_legs(spark, folder))


def ledger_payouts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payout orders with payout legs on their own account in the period."""
    return payouts.ledger_payouts(_legs(spark, folder), Tables(spark, folder).payout_orders)


def payout_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regular payouts per account in the period."""
    return payouts.payout_counts(_legs(spark, folder), Tables(spark, folder).payout_orders)


def payout_coverage_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each regular payout against the inflow since the previous one."""
    return payouts.payout_coverage(_legs(spark, folder), Tables(spark, folder).payout_orders)


def payout_day_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days closing several regular payouts."""
    return payouts.payout_day_collisions(_legs(spark, folder), Tables(spark, folder).payout_orders)


def orphan_payout_reversals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payout reversals of the period whose payout falls outside it."""
    return checks.orphan_payout_reversals(_legs(spark, folder))


def payout_rate_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of each regular payout, carried forward when missing, and its converted net."""
    return fx.payout_rate_lookup(_legs(spark, folder), Tables(spark, folder).payout_orders, _rate_rows(spark, folder))


# Rate sheets.


def rate_sheet_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the rate sheet, in sheet order."""
    return _rate_rows(spark, folder)


def account_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows of the accounts being reported (every account of the accounts table)."""
    return fx.account_rates(_rate_rows(spark, folder), Tables(spark, folder).accounts)


def rate_sheet_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payouts listed more than once in the rate sheet."""
    return fx.rate_sheet_conflicts(_rate_rows(spark, folder))


# Data-quality reports and summaries.


def balance_continuity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Legs whose stored balance does not follow from the previous leg."""
    return checks.balance_continuity_check(Tables(spark, folder).ledger)


def duplicate_legs_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that occur more than once."""
    return checks.duplicate_legs_report(Tables(spark, folder).ledger)


def unmatched_payout_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payout documents with no payout order on their account."""
    t = Tables(spark, folder)
    return checks.unmatched_payout_legs(t.ledger, t.payout_orders)


def dropped_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale and refund transactions that cannot reach the statement."""
    t = Tables(spark, folder)
    return checks.dropped_sales_report(t.ledger, t.transactions, t.sales_orders, t.agreements)


def reversal_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale components each refund, void or chargeback leg says it undoes."""
    return checks.reversal_targets(Tables(spark, folder).ledger)


def account_fee_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales, fees, fee VAT and withholdings per account and month."""
    t = Tables(spark, folder)
    return summaries.account_fee_summary(t.ledger, t.accounts)


def daily_account_net_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net movement and leg count per account and day."""
    t = Tables(spark, folder)
    return summaries.daily_account_net(t.ledger, t.accounts)


def money_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leg amounts in fixed-width statement money text."""
    return summaries.money_text_report(Tables(spark, folder).ledger)


def timestamp_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leg times as statement text and date keys."""
    return summaries.timestamp_text_report(Tables(spark, folder).ledger)


def reference_digits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order references as batch files and statements show them."""
    return summaries.reference_digits_report(Tables(spark, folder).sales_orders)


# Statement lines.


def sale_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """SELL lines."""
    return lines.sale_lines(_inputs(spark, folder))


def refund_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refund, partial refund and chargeback lines."""
    return lines.refund_lines(_inputs(spark, folder))


def payout_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payout lines (to the merchant's bank or to suppliers)."""
    return lines.payout_line_detail(_inputs(spark, folder, materialize=False)).drop("account_name", "currency")


def payout_refund_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of payouts that bounced back."""
    return lines.payout_refund_line_detail(_inputs(spark, folder, materialize=False)).drop("account_name", "currency")


def transfer_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing account-to-account transfer lines."""
    return lines.transfer_line_detail(_inputs(spark, folder, materialize=False)).drop("account_name", "currency")


def adjustment_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Discretionary adjustment lines."""
    return lines.adjustment_line_detail(_inputs(spark, folder, materialize=False)).drop("account_name", "currency")


def card_request_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepaid-card request lines."""
    return lines.card_request_line_detail(_inputs(spark, folder, materialize=False)).drop("account_name", "currency")


def hold_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Freeze, unfreeze and reserve-release lines."""
    return lines.hold_line_detail(_inputs(spark, folder, materialize=False)).drop("account_name", "currency")


def union_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of all statement lines."""
    return statement.union_lines(_inputs(spark, folder))


def statement_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines numbered in each account's order."""
    return statement.statement_order(_inputs(spark, folder))


def account_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered 43-column statement of every account."""
    return statement.account_statement(_inputs(spark, folder))


# Batches.


def segment_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines numbered by payout batch."""
    seg = reports.segmented_statement(_inputs(spark, folder), [*reports.BATCH_COLUMNS, "account_balance"])
    return seg.select(
        "ledger_account_id", "line_no", "batch_seq", "is_marker", "operation_time", "operation_type",
        "transaction_id", "net_amount", "account_balance",
    )


def _closed(spark: SparkSession, folder: str) -> DataFrame:
    return B.closed_batches(reports.shared_segments(_inputs(spark, folder), reports.BATCH_COLUMNS))


def closed_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of batches closed by a payout on both sides."""
    closed = _closed(spark, folder)
    return closed.select(
        "ledger_account_id", "batch_seq", "line_no", "line_in_batch", "operation_time", "operation_type",
        "transaction_id", "net_amount", "closing_time", "closing_payout_id",
    )


def batch_closing_line_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date and payout id closing each batch line's batch."""
    return B.batch_closing_line(_closed(spark, folder))


def batch_line_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position and sheet row of each line within its batch."""
    return B.batch_line_numbers(_closed(spark, folder))


def reconcile_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total net of each closed batch and its shortfall flag."""
    return B.reconcile_batches(B.closed_batch_table(reports.segmented_statement(_inputs(spark, folder), reports.BATCH_COLUMNS)))


def batch_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label and file stem of each closed batch."""
    inp = _inputs(spark, folder)
    table = B.closed_batch_table(reports.segmented_statement(inp, reports.BATCH_COLUMNS))
    profiles = reports.default_profiles(inp.tables.accounts)
    return B.batch_names(B.reconcile_batches(table), profiles)


def settlement_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed, reconciled and named batches in the account's currency."""
    inp = _inputs(spark, folder)
    return reports.settlement_report(inp, reports.default_profiles(inp.tables.accounts))


def fx_settlement_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement report converted at each batch's payout rate."""
    inp = _inputs(spark, folder)
    profiles = reports.default_profiles(inp.tables.accounts, reports.FX_LOOKUP)
    return reports.fx_settlement_report(inp, profiles, _rate_rows(spark, folder))


def fx_template_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement report with formula columns reading a rate cell."""
    inp = _inputs(spark, folder)
    return reports.fx_template_report(inp, reports.default_profiles(inp.tables.accounts, reports.FX_TEMPLATE))


def fx_convert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch lines converted at the batch's whole-number rate."""
    inp = _inputs(spark, folder)
    profiles = reports.default_profiles(inp.tables.accounts, reports.FX_LOOKUP)
    columns = [*reports.BATCH_COLUMNS, "operation_amount", "fee", "fee_tax"]
    return fx.fx_convert(reports.rated_batch_lines(inp, profiles, _rate_rows(spark, folder), columns))


def formula_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Formula text of the converted columns of each batch line."""
    return fx.formula_columns(_closed(spark, folder))


# Jobs that write.


def batch_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one ordered CSV per closed batch; returns one row per written file."""
    inp = _inputs(spark, folder)
    report = reports.settlement_report(inp, reports.default_profiles(inp.tables.accounts))
    return export_batches(report, work_dir(spark, "batch_export"))


def ledger_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw legs, write valid ones by posting date, quarantine the rest; counts per outcome."""
    t = Tables(spark, folder)
    return ingest_ledger(spark, f"{folder.rstrip('/')}/ledger.parquet", t.accounts, work_dir(spark, "ledger_ingest"))


def statement_period_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly statements, then refresh only the account-months whose legs changed."""
    return refresh_statements(Tables(spark, folder), work_dir(spark, "statement_refresh"))


def stream_ledger_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ledger, drop repeats, and keep per-account running totals."""
    t = Tables(spark, folder)
    return ledger_stream(spark, f"{folder.rstrip('/')}/ledger.parquet", t.accounts, work_dir(spark, "ledger_stream"))


def stream_payout_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ledger and keep payout coverage checks current."""
    t = Tables(spark, folder)
    return coverage_stream(
        spark, f"{folder.rstrip('/')}/ledger.parquet", t.accounts, t.payout_orders, work_dir(spark, "coverage_stream")
    )


def open_holds_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reserved and frozen funds still held at the end of the period."""
    t = Tables(spark, folder)
    return balances.open_holds(t.ledger, t.accounts, DEFAULT_END)


def account_balance_rollforward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly roll-forward of every account over the whole ledger."""
    t = Tables(spark, folder)
    return balances.balance_rollforward(t.ledger, t.accounts)


def sale_refund_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """What was given back of every sale, and what remains."""
    t = Tables(spark, folder)
    return balances.sale_refund_balance(t.ledger, t.transactions)


def posting_completeness_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that never reached the ledger, or only on another account."""
    return balances.missing_postings(Tables(spark, folder))


def hold_release_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which hold every released amount frees, and how long the money was held."""
    t = Tables(spark, folder)
    return holds.hold_releases(t.ledger, t.accounts)


def refund_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """What came back of each month's sales within 7, 30 and 60 days, by payment method."""
    t = Tables(spark, folder)
    return balances.refund_cohorts(t.ledger, t.transactions, t.agreements)


def ledger_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply corrections to the ledger copy and set aside removals that match no leg."""
    t = Tables(spark, folder)
    return corrections.ledger_corrections(t.ledger, t.leg_changes, work_dir(spark, "ledger_corrections"))


def statement_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines that corrections to the ledger add, remove or change."""
    return corrections.statement_changes(Tables(spark, folder), DEFAULT_START, DEFAULT_END)


def shortfall_causes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The one or two legs that explain why a payout fell short."""
    return payouts.shortfall_causes(_legs(spark, folder), Tables(spark, folder).payout_orders)


def transfer_rings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that bring money back to the account it left within a week."""
    t = Tables(spark, folder)
    return reviews.transfer_rings(t.ledger, t.account_transfers)


def chargeback_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with three or more chargebacks within any seven days."""
    t = Tables(spark, folder)
    return reviews.chargeback_bursts(t.ledger, t.accounts, t.transactions)


def payer_document_typos_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of payer documents that differ by one character."""
    t = Tables(spark, folder)
    return reviews.payer_document_typos(t.transactions, t.sales_orders)


def fee_rate_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales charged unusually for their payment method and month."""
    t = Tables(spark, folder)
    return reviews.fee_rate_outliers(t.ledger, t.transactions, t.agreements)


def stream_hold_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ledger and keep alerts for funds held longer than 30 days."""
    accounts = Tables(spark, folder).accounts
    return hold_alerts.stream_hold_alerts(spark, f"{folder.rstrip('/')}/ledger.parquet", accounts, work_dir(spark, "hold_alerts"))

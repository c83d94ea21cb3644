"""Ledger code lists.

These are data values of the ledger and must match it exactly, irregular
spellings included (COMMISSION, COMMISION and COMISSION all occur).
"""

# Directions: credit and debit.
CREDIT = "NC"
DEBIT = "ND"

# Document types of a ledger leg.
DOC_ORDER = "ORDER"
DOC_REVERSION = "REVERSION"
DOC_PAYOUT = "PAYMENT_ORDER"
DOC_PAYOUT_REVERSION = "PAYMENT_ORDER_REVERSION"
DOC_TRANSFER = "ACCOUNT_TRANSFER"
DOC_ADJUSTMENT = "DISCRETIONARY"
DOC_CARD_REQUEST = "PAYMENT_CARD_REQUEST"
SALE_DOCUMENT_TYPES = [DOC_ORDER, DOC_REVERSION]

# Transaction types.
SALE_TRANSACTION_TYPES = ["AUTHORIZATION_AND_CAPTURE", "CAPTURE"]
REFUND_TRANSACTION_TYPES = ["VOID", "REFUND", "CHARGEBACK", "PARTIAL_REFUND"]
SUPPLIER_PAYMENT = "SUPPLIER_PAYMENT"

# Leg types that move money between the account's balances without changing
# its total: they never count towards an operation's net.
HOLD_TYPES = ["FREEZE_FUND", "UNFREEZE_FUND", "RESERVE_FUND", "RELEASE_RESERVE_FUND"]
# Hold legs that get a statement line of their own (reserve legs do not).
HOLD_LINE_TYPES = ["FREEZE_FUND", "UNFREEZE_FUND", "RELEASE_RESERVE_FUND"]

# Principal legs: what the operation itself moved.
PRINCIPAL_TYPES = [
    "SALES",
    "PAYMENT_ORDER",
    "PAYMENT_ORDER_SUPPLIER",
    "ACCOUNT_TRANSFER",
    "DISCRETIONARY",
    "PAYMENT_CARD_REQUEST",
]
# Legs whose time is the operation's principal time.
PRINCIPAL_TIME_TYPES = [
    "SALES",
    "PAYMENT_ORDER",
    "PAYMENT_ORDER_REVERSION",
    "PAYMENT_ORDER_SUPPLIER",
    "ACCOUNT_TRANSFER",
    "DISCRETIONARY",
    "PAYMENT_CARD_REQUEST",
]

# Processor fee and its VAT, for sales, payouts, supplier payouts and transfers.
FEE_TYPES = [
    "POL_COMMISSION",
    "PAYMENT_ORDER_POL_COMMISION",
    "PAYMENT_ORDER_POL_COMMISION_SUPPLIER",
    "ACCOUNT_TRANSFER_COMISSION",
]
FEE_VAT_TYPES = [
    "IVA_POL_COMMISSION",
    "IVA_PAYMENT_ORDER_POL_COMMISION",
    "IVA_PAYMENT_ORDER_POL_COMMISION_SUPPLIER",
    "IVA_ACCOUNT_TRANSFER_COMMISSION",
]

# Single-code components of an operation: column name -> leg type.
SINGLE_CODE_COMPONENTS = {
    "fee_other_tax": "TAX_POL_COMMISSION",
    "wh_vat": "IVA_RETENTION",
    "wh_ica": "ICA_RETENTION",
    "wh_income": "RENTA_RETENTION",
    "wh_additional": "ADDITIONAL_WITHHOLDING_TAX",
    "wh_iibb_merchant": "IIBB_MERCHANT_COMMISION",
    "wh_iibb_payer": "IIBB_PAYER_COMMISION",
    "interest_vat": "IVA_MERCHANT_INTEREST",
    "interest_iibb": "IIBB_MERCHANT_INTEREST",
    "instalment_fee": "MONTHS_WITHOUT_INTEREST_COMMISION",
    "instalment_tax": "TAX_MONTHS_WITHOUT_INTEREST_COMMISION",
    "merchant_interest": "MERCHANT_INTEREST",
    "payer_interest": "PAYER_INTEREST",
    "payout_iibb": "IIBB_PAYMENT_ORDER_POL_COMMISION",
    "payer_fee_vat": "IVA_PAYER_COMMISSION",
    "reserve": "RESERVE_FUND",
    "reserve_release": "RELEASE_RESERVE_FUND",
    "chargeback_fee": "CHARGEBACK_FEE",
}

# The six withholdings of a sale.
WITHHOLDING_COMPONENTS = [
    "wh_vat",
    "wh_ica",
    "wh_income",
    "wh_additional",
    "wh_iibb_merchant",
    "wh_iibb_payer",
]

# Taxes on account transfers; they are summed, not maximised.
TRANSFER_TAX_TYPES = ["TAX_LAW_25413_DEBIT", "TAX_LAW_25413_CREDIT", "IIBB_ACCOUNT_TRANSFER_COMISSION"]

# Reversal legs of sales and of payouts.
SALE_REVERSAL_TYPES = ["REVERSION", "PARTIAL_REFUND", "CHARGEBACK"]
PAYOUT_REVERSAL_TYPES = ["PAYMENT_ORDER_REVERSION", "PAYMENT_ORDER_SUPPLIER_REVERSION"]

# Sale components a refund, void or chargeback leg can name in its
# description ("<leg_type> <code> ..."): reversal column -> code.
REVERSAL_CODES = {
    "rev_principal": "SALES",
    "rev_fee": "POL_COMMISSION",
    "rev_fee_vat": "IVA_POL_COMMISSION",
    "rev_fee_other_tax": "TAX_POL_COMMISSION",
    "rev_wh_vat": "IVA_RETENTION",
    "rev_wh_ica": "ICA_RETENTION",
    "rev_wh_income": "RENTA_RETENTION",
    "rev_wh_additional": "ADDITIONAL_WITHHOLDING_TAX",
    "rev_wh_iibb_merchant": "IIBB_MERCHANT_COMMISION",
    "rev_wh_iibb_payer": "IIBB_PAYER_COMMISION",
    "rev_interest_vat": "IVA_MERCHANT_INTEREST",
    "rev_interest_iibb": "IIBB_MERCHANT_INTEREST",
    "rev_instalment_fee": "MONTHS_WITHOUT_INTEREST_COMMISION",
    "rev_instalment_tax": "TAX_MONTHS_WITHOUT_INTEREST_COMMISION",
    "rev_merchant_interest": "MERCHANT_INTEREST",
    "rev_payer_interest": "PAYER_INTEREST",
}

# Description patterns by which a payout reversal leg names its fee, fee VAT
# and IIBB tax (case-insensitive LIKE; '_' matches any one character).
PAYOUT_REVERSAL_FEE_PATTERN = "%PAYMENT_ORDER_POL_COMMISION%"
PAYOUT_REVERSAL_FEE_VAT_PATTERN = "%IVA_PAYMENT_ORDER_POL_COMMISION%"
PAYOUT_REVERSAL_IIBB_SUFFIX = "%IIBB_PAYMENT_ORDER_POL_COMMISION%"

# Payout legs of a payout document, by component.
PAYOUT_PRINCIPAL_TYPES = ["PAYMENT_ORDER", "PAYMENT_ORDER_SUPPLIER"]
PAYOUT_TIME_TYPES = ["PAYMENT_ORDER", "PAYMENT_ORDER_SUPPLIER", "PAYMENT_ORDER_REVERSION"]
PAYOUT_FEE_TYPES = ["PAYMENT_ORDER_POL_COMMISION", "PAYMENT_ORDER_POL_COMMISION_SUPPLIER"]
PAYOUT_FEE_VAT_TYPES = ["IVA_PAYMENT_ORDER_POL_COMMISION", "IVA_PAYMENT_ORDER_POL_COMMISION_SUPPLIER"]
PAYOUT_IIBB_TYPE = "IIBB_PAYMENT_ORDER_POL_COMMISION"

# Statement labels.
LABEL_SALE = "SELL"
LABEL_REFUND = "REFUND"
LABEL_PAYOUT = "MONEY_TRANSFER"
LABEL_SUPPLIER_PAYOUT = "SUPPLIER_MONEY_TRANSFER"
LABEL_PAYOUT_REFUND = "MONEY_TRANSFER_REFUND"
LABEL_SUPPLIER_PAYOUT_REFUND = "SUPPLIER_MONEY_TRANSFER_REFUND"
LABEL_TRANSFER = "INTERNAL_TRANSFER"
LABEL_ADJUSTMENT = "DISCRETIONAL_MOVEMENT"
LABEL_CARD_REQUEST = "PAYMENT_CARDS"
LABEL_FREEZE = "FREEZE"
LABEL_UNFREEZE = "UNFREEZE"
LABEL_RELEASE = "RELEASE RESERVE"

# Opening-leg types that keep a sale group from giving a SELL line.
SALE_OPENING_EXCLUDED = [
    "REVERSION",
    "CHARGEBACK",
    "CHARGEBACK_FEE",
    "FREEZE_FUND",
    "UNFREEZE_FUND",
    "RELEASE_RESERVE_FUND",
]
# Opening-leg types that let a reversal group give a refund line.
REFUND_OPENING_TYPES = ["REVERSION", "CHARGEBACK", "PARTIAL_REFUND"]

# Fixed zone label printed on every statement line.
ZONE_LABEL = "UTC - 05:00"

"""Money expressions: signing by direction and the statement's money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit import codes

MONEY_TEXT_WIDTH = 19


def signed_amount(direction: Column | str = "direction", amount: Column | str = "amount") -> Column:
    """The amount for a credit ('NC' exactly); minus the amount for anything else.

    A NULL or unknown direction counts as a debit; a NULL amount stays NULL.
    """
    direction = F.col(direction) if isinstance(direction, str) else direction
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(direction == F.lit(codes.CREDIT), amount).otherwise(-amount)


def money_text(value: Column | str) -> Column:
    """Fixed-width statement text of a scale-2 amount.

    Two decimals and a point, no leading zero before the point ('.50',
    '-.50', '.00'), the minus sign right before the first character, left
    padded with spaces to 19 characters.  Values too wide for 19 characters
    are returned unpadded rather than cut.  NULL stays NULL.
    """
    value = F.col(value) if isinstance(value, str) else value
    plain = F.regexp_replace(value.cast("decimal(38,2)").cast("string"), r"^(-?)0\.", "$1.")
    return F.when(F.length(plain) < MONEY_TEXT_WIDTH, F.lpad(plain, MONEY_TEXT_WIDTH, " ")).otherwise(plain)


def nonzero_total(*values: Column) -> Column:
    """Sum of the components with NULL as 0; a zero total becomes NULL."""
    total = None
    for v in values:
        term = F.coalesce(v, F.lit(0))
        total = term if total is None else total + term
    return F.nullif(total, F.lit(0))


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))

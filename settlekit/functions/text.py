"""Text and number parsing expressions used by statements and rate sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters appended to a reference in the statement, hiding its tail.
REFERENCE_MASK = "XXXXXXXXXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reference_digits(reference: Column | str) -> Column:
    """First maximal run of ASCII digits, leading zeros kept; NULL if none."""
    return F.regexp_substr(_col(reference), F.lit("[0-9]+"))


def masked_reference(reference: Column | str) -> Column:
    """The reference followed by the eleven-character mask; NULL stays NULL."""
    return F.concat(_col(reference), F.lit(REFERENCE_MASK))


def scrub_delimiters(value: Column | str) -> Column:
    """Replace ';' by ',' so the value cannot break a delimited export."""
    return F.translate(_col(value), ";", ",")


def blank(value: Column | str) -> Column:
    """NULL as the empty string."""
    return F.coalesce(_col(value), F.lit(""))


def whole_number(text: Column | str) -> Column:
    """Text read as a whole number: spaces around are ignored, '12.0' gives 12.

    Text that is not a number, or a number with a fraction, gives NULL;
    '1.5e1' gives 15.
    """
    trimmed = F.trim(_col(text))
    number = trimmed.try_cast("decimal(38,6)")
    # The cast rounds, so a fraction beyond its places is looked for in the text, or in the double if there is an exponent.
    double = trimmed.try_cast("double")
    fraction = F.when(trimmed.rlike("[eE]"), double != F.floor(double)).otherwise(trimmed.rlike("[.][0-9]*[1-9]"))
    return F.when(~fraction & (number == F.floor(number)), number.try_cast("long"))


def account_number(text: Column | str) -> Column:
    """Account id of a rate sheet: like :func:`whole_number`, but 'null' or empty gives 0."""
    t = F.trim(_col(text))
    return F.when(t.isNull() | (t == "null") | (t == ""), F.lit(0).cast("long")).otherwise(whole_number(t))


def decimal_number(text: Column | str, scale: int = 6) -> Column:
    """Text read as a decimal rounded to ``scale`` places; junk gives NULL."""
    return F.trim(_col(text)).try_cast(f"decimal(18,{scale})")

"""A bitmap of ids that drops most rows of a large table before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.runtime import materialize

# The bitmap has 2**26 bits: 8 MB in rows of 4 KB, however many ids there are.
BITS = 26


def _place(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - BITS)


def id_bitmap(ids: DataFrame) -> DataFrame:
    """The bitmap of ``ids`` (one column), written once for any number of tables."""
    return materialize(
        ids.select(_place(F.col(ids.columns[0])).alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("__part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits"))
    )


def maybe_in(table: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id may be in ``ids`` (one column): all that are, and few others.

    With far more than 2**26 ids most rows pass, and the join that follows does all the work.
    """
    return maybe_marked(table, id_col, id_bitmap(ids))


def maybe_marked(table: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """:func:`maybe_in` for ids whose bitmap is there already."""
    # Two calls of the same functions give the part and the bit of an id; a part's first place is bit 0.
    at = F.bitmap_bit_position(_place(table[id_col]))
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        table.join(F.broadcast(bitmap), F.bitmap_bucket_number(_place(table[id_col])) == F.col("__part"))
        .filter(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
        .select(*table.columns)
    )

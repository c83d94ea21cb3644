"""Running sums and carried values over each account's ordered rows, without one task per account.

A window partitioned by account alone sorts all of an account's rows in one
task; the busiest account can hold a large share of the ledger.  These helpers
split every account into time buckets.  Each bucket is sorted in its own task;
a small per-bucket table, ordered by bucket, carries totals and last values
from earlier buckets, and is joined back.

``bucket`` must be a non-NULL column that never decreases along ``order``:
normally the leading timestamp truncated to the minute, with a far-future
sentinel for NULL times that sort last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.runtime import materialize

# A time later than any real one, the bucket of rows whose time is NULL.
FAR_FUTURE = "9999-12-31 00:00:00"

# Bucket width.  A bucket is the unit one task sorts, so it bounds how much of
# a busy account lands in one task; a minute keeps even an account holding a
# large share of the ledger in small slices, while the per-bucket table stays
# at most ~130k rows per account and quarter.
DEFAULT_BUCKET_UNIT = "minute"


def time_bucket(ts: Column | str, unit: str = DEFAULT_BUCKET_UNIT) -> Column:
    """Non-NULL, order-preserving bucket of a timestamp (NULL times go last)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    # The bucket's start is cut from the time's own text: date_trunc would go through the session's time zone.
    kept = {"minute": 16, "hour": 13, "day": 10}[unit]
    start = F.concat(F.substring(ts.cast("string"), 1, kept), F.lit("0000-01-01 00:00:00"[kept:]))
    return F.coalesce(start.cast("timestamp_ntz"), F.lit(FAR_FUTURE).cast("timestamp_ntz"))


def running_sums(
    df: DataFrame,
    partition: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    sums: dict[str, Column],
    materialize_input: bool = False,
) -> DataFrame:
    """Add, for each ``name -> value``, the inclusive running sum of value over ``partition`` in ``order``.

    ``order`` must be total within a bucket for the result to be
    deterministic.  Values NULL count as 0.  The input is read twice: for its
    rows, and for the totals of each bucket, which need few columns and are
    summed up before they move.  With ``materialize_input`` an expensive input
    is computed once into the checkpoint folder first.
    """
    if materialize_input:
        df = materialize(df)
    b = "__bucket"
    cols = list(partition)
    d = df.withColumn(b, bucket)
    for name, value in sums.items():
        d = d.withColumn(f"__v_{name}", F.coalesce(value, F.lit(0)))
    totals = d.groupBy(*cols, b).agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums])
    running = Window.partitionBy(*cols, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select("*", *[F.sum(f"__v_{n}").over(running).alias(f"__r_{n}") for n in sums])
    earlier = Window.partitionBy(*cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *cols,
        b,
        *[F.coalesce(F.sum(f"__t_{n}").over(earlier), F.lit(0)).alias(f"__o_{n}") for n in sums],
    )
    out = d.join(offsets, on=[*cols, b], how="inner")
    out = out.select(
        *[c for c in df.columns if c not in sums],
        *[(F.col(f"__r_{n}") + F.col(f"__o_{n}")).alias(n) for n in sums],
    )
    return out


def prior_values(
    df: DataFrame,
    partition: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    values: dict[str, Column],
    inclusive: bool = False,
    materialize_input: bool = False,
) -> DataFrame:
    """Add, for each ``name -> value``, the last non-NULL value among earlier rows of the partition.

    With ``inclusive`` the current row counts as earlier.  Passing a struct
    that is never NULL gives the previous row (a lag across buckets); passing a
    nullable value carries the last known value forward.  As in
    :func:`running_sums`, ``materialize_input`` computes an expensive input
    once before it is read twice.
    """
    if materialize_input:
        df = materialize(df)
    b = "__bucket"
    cols = list(partition)
    d = df.withColumn(b, bucket)
    for name, value in values.items():
        d = d.withColumn(f"__v_{name}", value)
    in_bucket = Window.partitionBy(*cols, b).orderBy(*order)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.select(
        "*",
        *[F.last(f"__v_{n}", ignorenulls=True).over(before).alias(f"__w_{n}") for n in values],
        *[F.last(f"__v_{n}", ignorenulls=True).over(whole).alias(f"__l_{n}") for n in values],
        F.row_number().over(in_bucket).alias("__rn"),
    )
    earlier = Window.partitionBy(*cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = d.where(F.col("__rn") == 1).select(
        *cols,
        b,
        *[F.last(f"__l_{n}", ignorenulls=True).over(earlier).alias(f"__c_{n}") for n in values],
    )
    out = d.join(carried, on=[*cols, b], how="inner")
    return out.select(
        *[c for c in df.columns if c not in values],
        *[F.coalesce(F.col(f"__w_{n}"), F.col(f"__c_{n}")).alias(n) for n in values],
    )

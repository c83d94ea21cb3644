"""Which hold every released amount frees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.timefmt import whole_days
from settlekit.operators.balances import HOLD_KEY, W, hold_legs
from settlekit.operators.legs import known_accounts


def hold_releases(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every released reserve or frozen amount, the hold that it frees, oldest first.

    Holds and releases of an account's document and kind are laid end to end in
    order of time, so that the n-th cent released frees the n-th cent held.  The
    ends of both cut the line into stretches; each stretch belongs to the first
    hold and the first release that end at or behind it.  So amounts are matched
    by sorting and not by comparing holds with releases.

    A group is one kind of hold of one document, with one row for each instant,
    so an account's documents spread over all tasks.  Money released beyond all
    that was held has no ``held_at``; money still held gives no row.
    """
    legs = hold_legs(ledger).where("created_at IS NOT NULL AND amount > 0")
    sums = [F.sum(F.when(side, F.col("amount"))).cast(W).alias(name) for name, side in (("held", F.col("holds")), ("released", ~F.col("holds")))]
    instants = legs.groupBy(*HOLD_KEY, "created_at").agg(*sums)
    group = Window.partitionBy(*HOLD_KEY)
    so_far = group.orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    upto = instants.withColumns({name: F.when(F.col(name).isNotNull(), F.sum(name).over(so_far)) for name in ("held", "released")})
    ends = upto.select(
        *HOLD_KEY,
        F.explode(
            F.array(
                F.struct(F.col("held").alias("end"), F.col("created_at").alias("held_at"), F.lit(None).cast("timestamp_ntz").alias("released_at")),
                F.struct(F.col("released").alias("end"), F.lit(None).cast("timestamp_ntz").alias("held_at"), F.col("created_at").alias("released_at")),
            )
        ).alias("at"),
    ).select(*HOLD_KEY, "at.*").where("end IS NOT NULL")
    # Equal ends count as one: both rows see each other's time, and the second has no length.
    behind = group.orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        *HOLD_KEY,
        *[F.last(c, ignorenulls=True).over(behind).alias(c) for c in ("held_at", "released_at")],
        (F.col("end") - F.lag("end", 1, 0).over(group.orderBy("end"))).alias("amount"),
    )
    return (
        stretches.where("released_at IS NOT NULL AND amount > 0")
        .groupBy(*HOLD_KEY, "held_at", "released_at")
        .agg(F.sum("amount").cast(W).alias("amount"))
        .join(known_accounts(accounts).select("account_id"), "account_id", "left_semi")
        .withColumn("held_days", whole_days("held_at", "released_at"))
    )


HOLD_RELEASES_SQL = """
WITH legs AS (
  SELECT account_id, document_id, CASE WHEN leg_type LIKE '%RESERVE%' THEN 'RESERVE' ELSE 'FREEZE' END AS hold_kind,
    leg_type IN ('RESERVE_FUND', 'FREEZE_FUND') AS holds, created_at, sum(amount) AS amount
  FROM (SELECT DISTINCT * FROM ledger)
  WHERE leg_type IN ('RESERVE_FUND', 'RELEASE_RESERVE_FUND', 'FREEZE_FUND', 'UNFREEZE_FUND') AND created_at IS NOT NULL
    AND amount > 0 AND account_id IN (SELECT account_id FROM accounts)
  GROUP BY ALL
), spans AS (
  SELECT *, sum(amount) OVER (PARTITION BY account_id, document_id, hold_kind, holds ORDER BY created_at) AS b FROM legs
), held AS (
  SELECT account_id, document_id, hold_kind, created_at, b - amount AS a, b FROM spans WHERE holds
  UNION ALL SELECT account_id, document_id, hold_kind, NULL, coalesce(max(b) FILTER (WHERE holds), 0), 1e18::DECIMAL(28,2)
  FROM spans GROUP BY 1, 2, 3
)
SELECT r.account_id, r.document_id, r.hold_kind, h.created_at AS held_at, r.created_at AS released_at,
  least(r.b, h.b) - greatest(r.b - r.amount, h.a) AS amount,
  greatest(floor(epoch(r.created_at - h.created_at) / 86400), CASE WHEN h.created_at IS NOT NULL THEN 0 END)::BIGINT AS held_days
FROM spans r JOIN held h ON h.account_id = r.account_id AND h.document_id = r.document_id AND h.hold_kind = r.hold_kind
  AND h.a < r.b AND h.b > r.b - r.amount
WHERE NOT r.holds
"""

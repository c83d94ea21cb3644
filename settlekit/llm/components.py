"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.runtime import materialize


def _mark(edges: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a step changed them."""
    row = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("member", "near"), 20))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(member, root) for every id in ``links`` (a, b) but the roots, root being the smallest id of the component.

    Alternates two steps until nothing changes: every id hands the smallest id
    it sees to its larger neighbours, then to its smaller ones.  Links become
    stars around the smallest ids in a number of steps that grows with the
    logarithm of the longest chain.
    """
    high, low = F.greatest("a", "b").alias("member"), F.least("a", "b").alias("near")
    edges = materialize(links.filter("a <> b").select(high, low).distinct())
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("near").alias("member"), F.col("member").alias("near")))
        least = both.groupBy("member").agg(F.min("near").alias("least")).withColumn("least", F.least("member", "least"))
        larger = both.filter("near > member").join(least, "member").select(F.col("near").alias("member"), F.col("least").alias("near"))
        larger = larger.distinct()
        smallest = larger.groupBy("member").agg(F.min("near").alias("least"))
        passed = larger.join(smallest, "member").filter("near <> least").select(F.col("near").alias("member"), F.col("least").alias("near"))
        edges = materialize(passed.unionByName(smallest.withColumnRenamed("least", "near")).distinct())
        before, mark = mark, _mark(edges)
        if before == mark:
            break
    return edges.withColumnRenamed("near", "root")

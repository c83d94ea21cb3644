"""Removal of boilerplate lines that many sites share.

A line's spread is the number of distinct sites it occurs on.  One HyperLogLog
sketch of sites per line hash is built in every task and merged by the
aggregation.  The estimate settles lines that lie clearly on one side of the
threshold; lines near it get an exact distinct count.  Boilerplate lines stay in
the document with the smallest id that has them, and go everywhere else, so no
text is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.runtime import materialize

# 2**12 sketch registers: a relative standard error of 1.6%; five of them are the doubtful zone.
SKETCH_BITS = 12
DOUBT = 0.08


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines of at least ``min_sites`` distinct sites: (line, first_id).

    ``lines`` has (line, site, id), one row per occurrence.  A NULL site counts
    as no site.
    """
    spread = materialize(
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("id").alias("first_id"))
        .select("line", "first_id", F.hll_sketch_estimate("sites").alias("estimate"))
        .filter(F.col("estimate") >= min_sites * (1 - DOUBT) - 1)
    )
    near = F.col("estimate") <= min_sites * (1 + DOUBT) + 1
    exact = (
        lines.join(spread.filter(near).select("line"), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.min("id").alias("first_id"))
        .groupBy("line")
        .agg(F.count("site").alias("n"), F.min("first_id").alias("first_id"))
        .filter(F.col("n") >= min_sites)
    )
    return spread.filter(~near).select("line", "first_id").unionByName(exact.select("line", "first_id"))


def remove_boilerplate(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10
) -> DataFrame:
    """``docs`` with its shared boilerplate lines taken out of the text, and ``removed_lines``, their number.

    Every row comes back, with all its columns.  Lines end at a line feed and
    are compared without the white space around them; blank lines stay.  A NULL
    text stays NULL, and a text that loses all its lines becomes empty.  Rows
    that repeat an id are treated alike; rows with a NULL id count as one
    document that never is the first.  Clashing column names are safe: the
    operator's own columns start with ``__``.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.col(site_col).cast("string").alias("site"),
        F.xxhash64(text_col).alias("version"),
        F.posexplode(F.split(text_col, "\n")).alias("position", "text"),
    ).select("id", "site", "version", "position", line_key(F.col("text")).alias("line"))
    lines = keyed.filter("line IS NOT NULL")
    boilerplate = materialize(widespread_lines(lines.select("line", "site", "id"), min_sites))
    gone = (
        lines.join(boilerplate, "line")
        .filter(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
        .agg(F.array_sort(F.collect_set(F.col("position") + 1)).alias("__gone"))
    )
    joined = docs.join(gone, F.col("__id").eqNullSafe(docs[id_col]) & (F.col("__version") == F.xxhash64(docs[text_col])), "left")
    # The kept lines are the slices between removed ones, which takes one pass however many lines go.
    joined = joined.withColumn("__lines", F.when(F.col("__gone").isNotNull(), F.split(docs[text_col], "\n")))
    kept = F.expr(
        """array_join(flatten(transform(sequence(0, array_size(__gone)), i -> slice(
            __lines,
            coalesce(get(__gone, i - 1), 0) + 1,
            coalesce(get(__gone, i), array_size(__lines) + 1) - coalesce(get(__gone, i - 1), 0) - 1))), '\n')"""
    )
    columns = [
        F.when(F.col("__gone").isNull(), docs[c]).otherwise(kept).alias(c) if c == text_col else docs[c]
        for c in docs.columns
        if c != "removed_lines"
    ]
    return joined.select(*columns, F.coalesce(F.array_size("__gone"), F.lit(0)).cast("long").alias("removed_lines"))

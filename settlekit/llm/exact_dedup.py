"""Exact de-duplication with an extendible-hash index on shared files.

Two texts are equal when they are identical after every run of white space
became one space.  The index is a table of distinct texts in the cluster's
shared folder.  Its directory starts as one bucket and doubles: a bucket that
holds more than ``capacity`` rows is split by one more bit of the key until it
fits or the directory has ``MAX_DEPTH`` bits.  Tasks own ranges of keys; texts
whose 64-bit keys collide are chained inside their bucket and told apart by the
bytes of their SHA-256 digest, so texts themselves are never shuffled.

Copies are counted before the shuffle, so a text that a third of all rows share
reaches its bucket as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.runtime import materialize

# The directory has at most 2**MAX_DEPTH entries (65,536), small enough to broadcast.
MAX_DEPTH = 16
WHITE_SPACE = "[ \\t-\\r]+"


def normalised(text):
    """The text with each run of white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """Bucket of each key prefix: (prefix, bucket), where bucket is the first prefix of its range.

    ``keys`` has a ``prefix`` column of ``MAX_DEPTH`` bits.
    """
    counts = keys.groupBy("prefix").agg(F.count("*").alias("n"))
    levels = counts.select(
        "prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")
    ).withColumn("start", F.expr(f"shiftleft(shiftright(prefix, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)"))
    fitting = (
        levels.groupBy("depth", "start")
        .agg(F.sum("n").alias("held"))
        .filter((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH))
    )
    return (
        levels.join(fitting, ["depth", "start"])
        .groupBy("prefix")
        .agg(F.min_by("start", "depth").alias("bucket"))
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Columns: ``id_col``, keep_id (smallest id of the group), group_size, kept,
    text_sha256 (hex digest of the normalised text in UTF-8).  NULL texts count
    as empty, and empty texts are copies of each other.  Rows that repeat an id
    each give a row and each count; rows with a NULL id never stay unless all
    ids of their group are NULL.  An empty table gives an empty result.
    """
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"),
        )
        .withColumn("key", F.xxhash64("digest"))
        .withColumn("prefix", F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int"))
    )
    addressed = rows.join(F.broadcast(directory(rows, capacity)), "prefix")
    index = materialize(
        addressed.groupBy("bucket", "key", "digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key", "digest")
    )
    return rows.join(index.drop("bucket"), ["key", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position between 0 and 1.  A source
whose target is 1.4 times its size is taken once whole, and once more for the
documents below a threshold that holds 40% of its words.  The threshold comes
from a histogram of words by source and hash bucket; only the bucket in which
the budget runs out is refined, by the next bits of the hash.  No step sorts
documents, and the same input always gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.runtime import materialize

# Each level looks at BITS more bits of the hash; LEVELS * BITS bits tell documents apart.
BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    ``sizes`` has one row per source.  Sources ordered by code point, NULL
    last, take ``weights`` in turn and share the words of all sources; a target
    stops at ``most`` times the source's size and the rest is shared again by
    weight.  That is one common level: target = min(most * size, level *
    weight).  The level is found from running sums over the sources in the
    order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    from_here = filled.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        weighed.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(from_here))
        # The first source whose limit isn't reached at its level sets the level for all that follow.
        .withColumn("place", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.row_number().over(filled)))
        .withColumn("level", F.min_by("level", "place").over(everything))
    )
    return levels.select(
        "source", "source_size", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")
    )


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the number of whole passes and the hash below which a document is taken once more.

    ``sized`` has (source, size, position), position being a hash of
    ``BITS * LEVELS`` bits.
    """
    state = targets.select(
        "source",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("passes"),
        F.when(F.col("source_size") > 0, F.col("target") % F.col("source_size")).otherwise(0.0).alias("rest"),
        F.lit(0).cast("long").alias("threshold"),
    )
    for level in range(LEVELS):
        below = BITS * (LEVELS - level - 1)
        width = 1 << below
        # Level 0 reads every document, later ones only the bucket where the budget ran out.
        within = sized.join(state, sized["source"].eqNullSafe(state["source"])).filter(
            F.shiftright("position", below + BITS) == F.shiftright("threshold", below + BITS)
        )
        histogram = within.groupBy(state["source"], F.shiftright("position", below).alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("bucket")
        fits = (
            histogram.withColumnRenamed("source", "s")
            .join(state.select(F.col("source"), "rest"), F.col("s").eqNullSafe(F.col("source")))
            .drop("s")
            .withColumn("upto", F.sum("words").over(running))
            # The budget runs out in the first bucket that doesn't fit; buckets may be missing between those that do and it.
            .filter(F.col("upto") > F.col("rest"))
            .groupBy("source")
            .agg(F.min("bucket").alias("first"), F.min(F.col("upto") - F.col("words")).alias("used"), F.min_by("words", "bucket").alias("next"))
            .withColumnRenamed("source", "s")
        )
        state = materialize(
            state.drop("next").join(fits, F.col("s").eqNullSafe(F.col("source")), "left").select(
                "source",
                "passes",
                (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
                F.coalesce(F.col("first") * width, F.col("threshold")).alias("threshold"),
                "next",
            )
        )
    # The document at the threshold is more than what is left; it is taken too if that comes nearer to the target.
    nearer = F.coalesce(F.col("next") < 2 * F.col("rest"), F.lit(False)).cast("long")
    return state.select("source", "passes", (F.col("threshold") + nearer).alias("threshold"))


def mix_position(id_col: Column) -> Column:
    """Fixed pseudo-random position of a document in its source."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit("mix")), 64 - BITS * LEVELS)


def sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(id, source, size, position) of every row, written once: texts are read a single time."""
    return materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            mix_position(F.col(id_col)).alias("position"),
        )
    )


def mix_plan(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """One row per source: (from_source, source_size, target, passes, threshold)."""
    # Its number of rows is bounded by the sources, not by the documents.
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    chosen = thresholds(sized, targets).withColumnRenamed("source", "from_source")
    return materialize(targets.join(chosen, F.col("from_source").eqNullSafe(F.col("source"))).drop("source"))


def times_taken(position: Column, plan: str, most: int) -> Column:
    """How often a source's plan takes a document at a position."""
    once_more = (position < F.col(f"{plan}.threshold")).cast("long")
    return F.least(F.col(f"{plan}.passes") + once_more, F.lit(most).cast("long"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Columns: ``id_col``, size (words), source_size, target (words wanted from
    the source), times (0 to ``most``), taken (size * times).  A source's taken
    words miss its target by half a document at most.  A NULL source is a source
    of its own, the last one; NULL and empty texts have size 0.  Rows that
    repeat an id share one hash position and are taken alike.
    """
    sized = sizes(docs, id_col, text_col, source_col)
    plan = mix_plan(sized, weights, most)
    return (
        sized.join(plan.alias("plan"), F.col("from_source").eqNullSafe(F.col("source")))
        .withColumn("times", times_taken(F.col("position"), "plan", most))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"))
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated; columns unchanged.

    Only the plan of the sources is joined, so texts aren't shuffled.
    """
    plan = mix_plan(sizes(docs, id_col, text_col, source_col), weights, most).select(
        F.struct("from_source", "passes", "threshold").alias("__plan")
    )
    source = docs[source_col].cast("string")
    taken = times_taken(mix_position(docs[id_col]), "__plan", most)
    return (
        docs.join(plan, F.col("__plan.from_source").eqNullSafe(source))
        .withColumn("__copies", F.array_repeat(F.lit(1), taken.cast("int")))
        .select(*[docs[c] for c in docs.columns], F.explode("__copies").alias("__copy"))
        .drop("__copy")
    )

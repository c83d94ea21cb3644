"""Prepares a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns documents with the same
columns; the last one returns token ids.  ``run`` writes every stage's result to
the cluster's shared folder and reads it back as the next one's input, so a lost
executor costs at most one stage.

Odd rows: a NULL or empty text has no language and goes in the first stage.  Rows
that repeat a doc_id are one document from the third stage on, until the mix takes
it more than once.  Rows without a doc_id stay unless their text equals another
document's.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import language_id, line_dedup, near_dedup, piece_encoding, source_mix
from settlekit.llm.jobs import piece_model
from settlekit.runtime import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language.

    These are texts without letters, and texts that no labelled language helps
    to write (see ``identify``).  Without labels, all texts with letters stay.
    """
    samples = language_id.language_samples(docs)
    if not samples:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    found = language_id.identify(docs, samples, reject=True)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sources share out of the texts; documents with nothing else go."""
    cleaned = line_dedup.remove_boilerplate(docs)
    changed = F.col("removed_lines") > 0
    return (
        cleaned.filter(~changed | F.col("text").rlike("[^ \\t-\\r]"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of a document that repeats."""
    groups = materialize(near_dedup.near_duplicates(docs))
    dropped = groups.filter(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = piece_encoding.encode_texts(docs, piece_model(), keep=("doc_id", "lang", "source", "text"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("language", known_language),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

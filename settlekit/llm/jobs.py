"""Corpus jobs: each applies one operator, with production settings, to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    main_text,
    near_dedup,
    phrases,
    piece_encoding,
    pii,
    ranked_search,
    repeated_passages,
    source_mix,
    topk_search,
)

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def boilerplate_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share, and how many lines went."""
    return line_dedup.remove_boilerplate(table(spark, folder, "documents"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by integer inner product."""
    vectors = topk_search.integer_vectors(table(spark, folder, "embeddings"), 256)
    return topk_search.top_k(vectors.filter("id % 50 = 0"), vectors, 5)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: plain identifiers counted and digested, all of them listed."""
    found = pii.find_identifiers(table(spark, folder, "documents"))
    listed = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    plain = F.filter("identifiers", lambda s: ~s.disguised)
    of_kind = lambda kind: F.filter(plain, lambda s: s.kind == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("identifiers")).alias("spans"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by 80% or more."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix weighed by source takes."""
    return source_mix.mix_sources(table(spark, folder, "documents"))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is kept out of the samples to measure accuracy."""
    docs = table(spark, folder, "documents").withColumn("held_out", language_id.held_out())
    samples = language_id.language_samples(docs.filter(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages")
    return main_text.extract(pages, main_text.page_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with the passages."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def piece_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces of every document, and digests of its ids and of the text they decode to."""
    encoded = piece_encoding.encode_texts(table(spark, folder, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return phrases.phrases(table(spark, folder, "documents"))


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the text of every benchmark item best."""
    return ranked_search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

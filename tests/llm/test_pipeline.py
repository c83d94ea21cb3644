"""The corpus pipeline, stage by stage and as a whole, with odd rows."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages, with copies, near copies, a line of many sites, repeated, NULL and empty rows."""
    rng = random.Random(4)
    words = {"en": "the of and to in is that for it was on are with his they".split(), "de": "der die und in den von zu das mit sich des auf für ist im".split()}
    found = []
    for i in range(80):
        lang = "en" if i % 3 else "de"
        text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(40, 120)))
        found.append((i, f"{text}\nAll rights reserved here", lang, f"site{i % 16}", len(text) + 25))
    copy = found[5]
    near = copy[1].split(" ")
    near[20] = "changed"
    found += [(100, copy[1], "en", "site2", copy[4]), (101, " ".join(near), None, "site3", copy[4]), copy, copy]
    return [*found, (200, None, "en", "site1", None), (201, "", None, None, 0), (202, "12 + 3", "en", "site1", 6), (None, found[7][1] + " more", None, None, None)]


def test_stages(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, "")
    assert known.columns == COLUMNS
    assert {r[0] for r in rows} - {r.doc_id for r in known.collect()} == {200, 201, 202}

    plain = stages["line dedup"](spark, known, "")
    assert plain.columns == COLUMNS and plain.count() == known.count()
    # One document keeps the line that all sites share.
    assert sum(r.text.endswith("reserved here") for r in plain.dropDuplicates(["doc_id"]).collect()) == 1

    single = stages["near duplicates"](spark, plain, "")
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == COLUMNS and len(ids) == len(set(ids))
    assert set(range(80)) <= set(ids) and not {100, 101} & set(ids)

    mixed = stages["source mix"](spark, single, "")
    assert mixed.columns == COLUMNS and {r.doc_id for r in mixed.collect()} <= set(ids)

    tokens = stages["tokens"](spark, mixed, "").collect()
    assert len(tokens) == mixed.count() and all(r.n_tokens == len(r.token_ids) > 0 for r in tokens)


def test_whole_run(spark, rows, scratch_dir):
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert found and {r.doc_id for r in found} <= {r[0] for r in rows} - {100, 101, 200, 201, 202}


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []

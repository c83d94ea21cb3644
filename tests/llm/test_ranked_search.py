"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from settlekit.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs, queries, count):
    """Scores of all documents for each query, sorted."""
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for query, text in queries:
        scores = []
        for i, c in held:
            m = 100 - 75 + 75 * sum(c.values()) * total // words
            score = 0
            for t in terms_of(text):
                if t in c:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                    score += weight * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, i))
        rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with common and rare words, copies that tie, marks, NULLs and a long text."""
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Été", "naïve", "x_y", "日本"]
    text = lambda size: " ".join(rng.choice(words) for _ in range(size))
    docs = [(i, text(rng.randint(1, 80))) for i in range(600)]
    docs += [(1000 + i, docs[i % 7][1].upper()) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, text(30_000)), (2004, "w1 " * 500)]
    queries = [(i, text(rng.randint(1, 40))) for i in range(25)] + [(30, docs[3][1]), (31, None), (32, "unheard of"), (33, "w1 w1 W1 w2")]
    return docs, queries


@pytest.mark.parametrize("postings", [300, 2_000_000])
@pytest.mark.parametrize("per_pass", [7, 1000])
def test_equals_scoring_everything(spark, monkeypatch, tables, postings, per_pass):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERIES", per_pass)
    monkeypatch.setattr(ranked_search, "DEPTH", 4)
    docs, queries = tables
    held = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score long, item_id string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, doc_id int")
    found = ranked_search.ranked_search(held, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, queries, 10)


def test_stops_before_the_end_of_long_lists(monkeypatch):
    """A query with one clear winner reads only the tops of its lists."""
    documents = 20_000
    impact = np.tile([3, 2], documents)
    impact[:2] = 100
    block = ranked_search.build_block(np.full(documents, 2), np.tile([0, 1], documents), impact, 2)
    read = []
    ranges = ranked_search.ranges
    monkeypatch.setattr(ranked_search, "ranges", lambda starts, sizes: read.append(sizes.sum()) or ranges(starts, sizes))
    found, scores = ranked_search.best_documents(block, np.array([0, 1]), np.array([1, 1]), 1, 0)
    assert (found.tolist(), scores.tolist()) == ([0], [200])
    assert sum(read) < 500


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "fox"), ("q", "blue"), (None, "red")], "item_id string, text string")
    found = sorted((tuple(r)[:3] for r in ranked_search.ranked_search(docs, asked).collect()), key=str)
    ranked = [(1, 1), (2, 1), (3, None)]
    assert found == sorted([("q", *r) for r in ranked] + [("q", 1, 2)] + [(None, *r) for r in ranked], key=str)
    assert ranked_search.ranked_search(docs.limit(0), asked).collect() == []
    assert ranked_search.ranked_search(docs, asked.limit(0)).collect() == []

"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from settlekit.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, w1 string"


def plain_phrases(rows, longest, least, top):
    """All phrases counted, scored and ranked without any bound."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        found = counts[lang or "und"]
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, found in counts.items():
        total = sum(c for p, c in found.items() if len(p) == 1)
        frequent = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        inside = Counter()
        for phrase, count in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    part = phrase[i : i + size]
                    inside[part] = max(inside[part], count)
        ranked = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] >= 80 * a:
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases, repeated words, marks, NULLs and a long text."""
    rng = random.Random(5)
    words = ["ab", "Cd", "ef", "é", "Ünd", "gh", "ij", "kl", "mn", "op", "qr", "st", "日本"]
    fixed = ["in spite of", "New York City council", "ab ab ab ab", "as well as", "kl mn", "per se"]
    text = lambda size: "".join(
        (rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words)) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " , "]) for _ in range(size)
    )
    found = [(lang, text(rng.randint(0, 60))) for lang in ["en", "de", None, "und"] for _ in range(40)]
    return [*found, *found[:9], ("en", None), ("en", ""), ("fr", " .\n"), ("en", text(5000)), ("de", "no break " * 40)]


@pytest.mark.parametrize("top, reach", [(5, 2), (20, 2), (2000, 4)])
def test_equals_plain_count(spark, monkeypatch, rows, top, reach):
    monkeypatch.setattr(phrases, "REACH", reach)
    docs = spark.createDataFrame([(i, t, l, i, "x") for i, (l, t) in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.phrases(docs, least=8, top=top).collect()
    assert {tuple(r) for r in found} == plain_phrases(rows, 4, 8, top)
    assert len({(r.lang, r.rank) for r in found}) == len(found)


def test_chunks_and_empty_table(spark, monkeypatch, rows):
    docs = spark.createDataFrame([(i, t, l, i, "x") for i, (l, t) in enumerate(rows)], SCHEMA).coalesce(1)
    assert phrases.phrases(docs.limit(0)).collect() == []
    monkeypatch.setattr(phrases, "CHUNK", 50)
    assert {tuple(r) for r in phrases.phrases(docs, least=8, top=10).collect()} == plain_phrases(rows, 4, 8, 10)


def test_phrase_inside_one_that_goes_on_with_a_common_word(spark, monkeypatch):
    """Made-up texts: 'alpha the omega' always goes on with 'and', and nothing else would extend 'the omega' that far."""
    monkeypatch.setattr(phrases, "REACH", 2)
    rows = [("en", "alpha the omega and.")] * 10 + [("en", f"the x{i} and y{i}") for i in range(300)]
    rows += [("en", f"{a}{b} {b}{a}") for a in "pqrs" for b in "tuvw" for _ in range(10)]
    docs = spark.createDataFrame([(i, t, l, i, "x") for i, (l, t) in enumerate(rows)], SCHEMA)
    assert {tuple(r) for r in phrases.phrases(docs, least=8, top=5).collect()} == plain_phrases(rows, 4, 8, 5)

"""Corpus operators against brute-force versions, with odd rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settlekit.llm import (
    exact_dedup,
    jobs,
    language_id,
    line_dedup,
    main_text,
    near_dedup,
    piece_encoding,
    pii,
    repeated_passages,
    source_mix,
    topk_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "ash bay cod dew elm fig gum hop ivy jet kit log mud nut oak pea rye sap tar urn vat web yew zip".split()


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeated lines, empty, NULL and long ones."""
    rng = random.Random(3)
    passage = prose(rng, 60)
    found = [None, "", " \n\t", "one", "One", "one two", "ONE  two", "x " * 300]
    for _ in range(25):
        base = prose(rng, rng.randint(5, 300))
        found += [base, base, base.replace(" ", "\n", 3), base.title()]
        words = base.split()
        for place in rng.sample(range(len(words)), len(words) // 40):
            words[place] = "changed"
        found.append(" ".join(words))
        found.append(f"{prose(rng, 30)} {passage} {prose(rng, 30)}")
    found.append(prose(rng, 20_000))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"site{i % 7}" if i % 11 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_exact_copies(docs, texts):
    key = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    groups = defaultdict(list)
    for i, k in enumerate(key):
        groups[k].append(i)
    for capacity in (1, 20_000):
        rows = exact_dedup.exact_copies(docs, capacity=capacity).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == {
            i: (groups[k][0], len(groups[k]), groups[k][0] == i, hashlib.sha256(k.encode()).hexdigest()) for i, k in enumerate(key)
        }


def brute_groups(texts, size):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    rows = near_dedup.near_duplicates(docs, shingle_words=size).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_groups(texts, size)


@pytest.mark.parametrize("block", [50, 1024])
def test_near_duplicates_in_a_large_family(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    # Made-up texts from one template: any two are 0.78 alike, and each is 0.82 alike with one other.
    template = [f"t{i}" for i in range(350)]
    texts = [" ".join([*template, *(f"p{i // 2}.{k}" for k in range(10)), *(f"o{i}.{k}" for k in range(40))]) for i in range(240)]
    order = random.Random(8).sample(range(len(texts)), len(texts))
    texts = [texts[i] for i in order]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=1).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_groups(texts, 1)


def test_similarity_is_estimated_from_registers():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for left, right in ((slice(0, 2000), slice(500, 2500)), (slice(0, 2900), slice(0, 3000)), (slice(0, 1000), slice(1000, 3000))):
        a, b = items[left], items[right]
        common = len(np.intersect1d(a, b))
        rows = [near_dedup.registers(x)[None, :] for x in (a, b)]
        assert (np.maximum(*rows) == near_dedup.registers(np.union1d(a, b))).all()
        guess = near_dedup.estimated_similarity(*rows, np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(guess - common / (len(a) + len(b) - common)) < near_dedup.MARGIN


def test_repeated_passages(docs, texts):
    least = 50
    where = defaultdict(set)
    words = [words_of(t) for t in texts]
    for i, w in enumerate(words):
        for at in range(len(w) - least + 1):
            where[tuple(w[at : at + least])].add(i)
    expected = {}
    for i, w in enumerate(words):
        spans = []
        for at in range(len(w) - least + 1):
            if len(where[tuple(w[at : at + least])]) > 1:
                if spans and at <= spans[-1][1]:
                    spans[-1][1] = at + least
                else:
                    spans.append([at, at + least])
        if spans:
            expected[i] = [tuple(s) for s in spans]
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in rows} == expected
    assert all(r.doc_id not in r.shared_with and r.shared_with for r in rows)


def test_boilerplate_lines(spark):
    # Made-up pages: "menu" is on every site, "rare" on two, "near" on just enough.
    rows = []
    for i in range(60):
        lines = [f"text {i}", " menu ", "", f"more {i}", "menu"]
        lines += ["rare"] * (i % 12 < 2) + ["near"] * (i % 12 < 10) + ["under"] * (i % 12 < 9)
        rows.append((i, "\n".join(lines), "en", f"site{i % 12}", 0))
    rows += [(100, None, None, None, None), (101, "", None, None, None), (102, "menu\nmenu", None, None, None), (None, "menu\nx", "en", "site1", 1)]
    result = line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=10).collect()
    assert len(result) == len(rows)
    got = {r.doc_id: r for r in result}
    for doc_id, text, *_ in rows:
        lines = None if text is None else text.split("\n")
        if doc_id != 0 and lines is not None:
            lines = [line for line in lines if line.strip() not in ("menu", "near")]
        assert got[doc_id].text == (None if lines is None else "\n".join(lines)), doc_id
    assert got[1].removed_lines == 3 and got[0].removed_lines == 0


def test_top_k(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.01, -0.5, 0.25, 1.0]) for _ in range(6)]) for i in range(700)]
    # Repeated vectors tie; the last ones take no part.
    rows += [(800 + i, rows[i][1]) for i in range(50)]
    odd = [(900, None), (901, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), 256)
    weights = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in rows}
    expected = []
    for query in (i for i in weights if i % 50 == 0):
        scores = sorted((-int(weights[query] @ w), i) for i, w in weights.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    queries = vectors.filter("id % 50 = 0")
    assert sorted(map(tuple, topk_search.top_k(queries, vectors, 5).collect())) == sorted(expected)
    assert len(topk_search.top_k(queries, vectors.filter("id < 3"), 5).filter("query_id = 0").collect()) == 2
    assert topk_search.top_k(queries.limit(0), vectors, 5).collect() == []
    assert topk_search.top_k(queries, vectors.limit(0), 5).collect() == []


def test_top_k_of_repeated_ids_and_empty_vectors(spark):
    rows = [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [0.0, 1.0]), (1, [0.5, 0.25]), (2, [])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 4)
    found = topk_search.top_k(vectors.filter("id = 50"), vectors, 5).select("rank", "vec_id", "score").collect()
    # Two equal queries see each other; the third sees both of them.
    first = [(1, 50, 16), (2, 1, 8), (3, 2, 0), (4, 50, 0)]
    third = [(1, 1, 4), (2, 2, 0), (3, 50, 0), (4, 50, 0)]
    assert sorted(map(tuple, found)) == sorted(first + first + third)


def test_pieces_equal_the_library(spark, docs, texts):
    # Made-up strings with markers, runs of spaces, control and rare characters.
    odd = ["▁", "▁▁x y", "   a", "a  b\n\n c  ", "ﬁ ①\x00q​ é  ", "日本語 テキスト", "\t \t", "<s> </s> <0x0A>", "😀😀 😀", " "]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    rows = {r.doc_id: r for r in piece_encoding.encode_texts(frame, jobs.piece_model()).collect()}
    library = piece_encoding.ChunkTable(jobs.piece_model()).pieces
    for i, text in [*enumerate(texts), *((10_000 + i, t) for i, t in enumerate(odd))]:
        ids = library.encode(text or "")
        assert list(rows[i].token_ids) == ids, text
        assert rows[i].decoded_text == library.decode(ids)


@pytest.mark.parametrize("name", ["sf0.01"])
def test_languages_of_held_out_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.languages_job(spark, folder).join(truth, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = docs.filter("lang IS NOT NULL").withColumn("held_out", language_id.held_out())
    samples = language_id.language_samples(clean.filter("NOT held_out"))
    kept = language_id.identify(clean.filter("held_out"), samples, reject=True).groupBy((F.col("lang_pred") == "und").alias("und")).count()
    assert {r.und for r in kept.collect()} == {False}
    # Made-up text of random letters, which is in no language.
    rng = random.Random(9)
    noise = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8)) for _ in range(100))
    odd = [(-1, noise), (-2, "123 !?"), (-3, None), (-4, "Yes")]
    added = spark.createDataFrame(odd, "doc_id long, text string")
    labelled = docs.unionByName(added, allowMissingColumns=True)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, labelled, folder).filter("doc_id < 0").collect()} == {-4}
    unlabelled = labelled.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, folder).filter("doc_id < 0").collect()} == {-1, -4}


def test_suffix_automaton_knows_all_substrings():
    rng = random.Random(2)
    text = [rng.randint(1, 3) for _ in range(60)]
    edges = language_id.suffix_automaton(text)

    def known(run):
        state = 1
        for symbol in run:
            state = edges[state].get(symbol, 0)
            if not state:
                return False
        return True

    inside = {tuple(text[a:b]) for a in range(60) for b in range(a + 1, min(60, a + 7) + 1)}
    runs = [tuple(rng.randint(1, 3) for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    assert all(known(r) == (r in inside) for r in runs) and all(map(known, inside))


@pytest.mark.parametrize("table", [0, 20_000_000])
def test_pieces_equal_a_plain_parser(monkeypatch, table):
    monkeypatch.setattr(language_id, "TABLE", table)
    rng = random.Random(7)
    write = lambda alphabet, size: "".join(rng.choice(alphabet) for _ in range(size))
    samples = (("aa", write("abc ", 400)), ("bb", write("abcdé", 400)), ("zh", write([chr(0x4E00 + i) for i in range(300)], 900)))
    parser = language_id.Parser(samples)
    texts = [write("abcdé xyz", rng.randint(1, 90)) for _ in range(40)] + [samples[2][1][100:160] + write("ab一丁", 30)]
    texts = sorted((t for t in texts if language_id.points(t).any()), key=lambda t: -len(language_id.points(t)))
    found = parser.pieces([language_id.points(t) for t in texts])
    spell = lambda text: "".join(chr(c) if c else " " for c in language_id.points(text).tolist())
    for row, (_, sample) in zip(found, samples):
        known = spell(sample)
        for count, text in zip(row, map(spell, texts)):
            pieces, start = 1, 0
            for end in range(len(text)):
                if text[start : end + 1] not in known:
                    # A letter that the sample lacks stands for itself and begins nothing.
                    pieces, start = pieces + 1, end if text[end] in known else end + 1
            assert count == pieces


def test_large_alphabets_fit_in_memory():
    rng = random.Random(3)
    write = lambda first, size: "".join(chr(first + int(size * rng.random() ** 3)) for _ in range(language_id.SAMPLE_CHARS))
    parser = language_id.Parser((("zh", write(0x4E00, 2500)), ("ko", write(0xAC00, 1200)), ("en", write(97, 26))))
    assert parser.table is None and parser.keys.nbytes + parser.values.nbytes < 20_000_000


def test_language_of_odd_texts(spark):
    samples = (("aa", "abab abba baab"), ("bb", "cdcd dccd cddc"))
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "abba"), (5, "CDDC"), (6, "xyz"), (7, "abab " * 5000)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(frame, samples).collect()}
    assert [found[i][0] for i in range(1, 8)] == ["und", "und", "und", "aa", "bb", "aa", "aa"]
    assert found[1][1] == 0 and found[6][1] == 0
    assert {r.lang_pred for r in language_id.identify(frame, ()).collect()} == {"und"}


def brute_identifiers(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 12 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return pii.in_order(found)


def test_plain_identifiers():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("ab@..--1234+ ()é%_") for _ in range(rng.randint(0, 40)))
        assert pii.plain_identifiers(text) == brute_identifiers(text), text


@pytest.mark.parametrize(
    # Made-up addresses and numbers; the card number is a well-known test number.
    "text, kind, found",
    [
        ("write to john dot smith at example dot com now", "email", "john dot smith at example dot com"),
        ("mail jo (at) example.com!", "email", "jo (at) example.com"),
        ("x [at] example [dot] org", "email", "x [at] example [dot] org"),
        ("call plus one five five five one two three four five six seven", "phone", "plus one five five five one two three four five six seven"),
        ("ＪＯ@ｅxample．com", "email", "ＪＯ@ｅxample．com"),
        ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
        ("to jоhn@example.com", "email", "jоhn@example.com"),
        ("call +1 555 123 456７", "phone", "+1 555 123 456７"),
        ("plus one 5 5 5 1 2 3 4 5 6 7", "phone", "plus one 5 5 5 1 2 3 4 5 6 7"),
        ("plus four 4 two 0 seven 9 four 6 zero 9 five 8", "phone", "plus four 4 two 0 seven 9 four 6 zero 9 five 8"),
        ("ask jane.doe at example.com.", "email", "jane.doe at example.com"),
        ("ask jane42 at mail.example.com", "email", "jane42 at mail.example.com"),
        ("pay 4111​1111 1111 1111 now", "card", "4111​1111 1111 1111"),
        ("host 10 dot 0 dot 0 dot 1.", "ip", "10 dot 0 dot 0 dot 1"),
    ],
)
def test_disguised_identifiers(text, kind, found):
    plain = pii.plain_identifiers(text)
    assert [(k, text[a:b]) for k, a, b in pii.disguised_identifiers(text, plain)] == [(kind, found)]


@pytest.mark.parametrize("text", ["look at example.com", "since 2024 at example.com", "COVID-19 at example.com", "It ended. Meet at example.com"])
def test_prose_before_a_host_is_no_address(text):
    assert pii.disguised_identifiers(text, []) == []


@pytest.mark.parametrize("text", ["1" * 400_000, "a dot b " * 50_000, "a dot b at " * 40_000, "1 dot " * 60_000, "a." * 200_000 + " at b"], ids=range(5))
def test_long_texts_take_no_longer_than_their_length(text):
    start = time.process_time()
    pii.disguised_identifiers(text, pii.plain_identifiers(text))
    assert time.process_time() - start < 3


def test_identifiers_of_rows(spark):
    rows = [(1, None), (2, ""), (3, "a@b.co and a@b.co"), (4, "é a at b dot co 1.2.3.4"), (4, "é a at b dot co 1.2.3.4")]
    found = pii.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = Counter((r.doc_id, *(f"{s.kind}:{s.start}:{s.end}:{s.disguised}" for s in r.identifiers)) for r in found)
    assert spans == {
        (1,): 1, (2,): 1, (3, "email:0:6:False", "email:11:17:False"): 1, (4, "email:2:15:True", "ip:16:23:False"): 2,
    }


def test_source_mix(spark):
    rng = random.Random(6)
    # Source c is tiny for its weight, d has one long text, and NULL is a source too.
    rows = [(i, "w " * rng.randint(0, 40), "en", rng.choice(["a", "a", "a", "b", "d", None]), 0) for i in range(3000)]
    rows += [(5000 + i, "w w", "en", "c", 0) for i in range(5)] + [(6000, None, None, "empty", None), (6001, "w " * 3000, "en", "d", 0)]
    frame = spark.createDataFrame(rows, DOCS)
    result = source_mix.mix_sources(frame).collect()
    size, taken, target = Counter(), Counter(), {}
    source = {r[0]: r[3] for r in rows}
    for r in result:
        assert r.size == len(words_of(next(x[1] for x in rows if x[0] == r.doc_id))) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    names = sorted((s for s in size if s is not None)) + [None]
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, open_, expected = float(sum(size.values())), set(names), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 3 * size[s]}
        for s in full or open_:
            expected[s] = 3.0 * size[s] if full else weights[s] * level
            left -= expected[s]
        open_ -= full or open_
    assert target == pytest.approx(expected)
    for s in names:
        assert abs(taken[s] - target[s]) <= (1500 if s == "d" else 20)
    copies = Counter(r.doc_id for r in source_mix.mixed_documents(frame).collect())
    assert copies == {r.doc_id: r.times for r in result if r.times}


def test_source_mix_of_few_documents(spark):
    # Most hash buckets are empty here, and still each source misses its target by half a word at most.
    rows = [(i, "w", "en", f"s{i % 5}", 0) for i in range(400)]
    taken, target = Counter(), {}
    for r in source_mix.mix_sources(spark.createDataFrame(rows, DOCS)).collect():
        taken[r.doc_id % 5] += r.taken
        target[r.doc_id % 5] = r.target
    assert all(abs(target[s] - taken[s]) <= 0.5 for s in target)


@pytest.mark.parametrize("first", [0, 1000, 2000, 3000])
def test_source_mix_around_one_long_text(spark, first):
    # Half the words of source a are in one text, which may come anywhere in the order of hashes.
    rows = [(first + i, "w " * 10, "en", "a", 0) for i in range(300)] + [(first + 500, "w " * 3000, "en", "a", 0), (first + 501, "w " * 3000, "en", "b", 0)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    taken = sum(r.taken for r in found if r.doc_id != first + 501)
    assert abs(taken - found[0].target) <= 1500


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body class="page">
<header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div><nav><a href="/x>y">Menu</a></nav>{open}
<h2>A  title</h2><p>First <b>bold</b> &amp; <a href='#'>link</a><br>line<p>Second&nbsp;one<ul><li>item</ul>
<aside>Side words</aside><form>Name</form><p>Last.</p>{close}
<div class="comments"><p>Great post, thanks a lot for all of these words</p></div><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    marked = PAGE.format(open="<article>", close="</article>")
    weights = main_text.learn_weights([marked])
    expected = "A title\n\nFirst bold & link line\n\nSecond one\n\nitem\n\nLast."
    rows = [(1, marked), (2, PAGE.format(open='<div class="post">', close="</div>")), (3, None), (4, ""), (5, "<nav>only</nav>"), (6, "<p"), (7, "a<br>b")]
    frame = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract(frame, weights).collect()}
    assert found == {1: expected, 2: expected, 3: "", 4: "", 5: "", 6: "<p", 7: "a b"}


@pytest.mark.parametrize(
    "page",
    [
        '<div class="has-sidebar">{}<div class="sidebar">Side</div></div>',
        '<form id="page"><nav>Menu</nav>{}</form>',
        '<form><nav>Menu</nav><article>{}</article></form>',
        '<p>Skip</p><div class="widget">{}</div>',
    ],
)
def test_main_text_in_a_wrapper(page):
    body = " ".join(["word"] * 80)
    article = f'<div class="post-header"><h1>Headline</h1></div><p>{body}</p>'
    assert main_text.main_text(page.format(article), {}) == f"Headline\n\n{body}"


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><h2 class="section-header">Background</h2><p>One two.</p></article>', "Background\n\nOne two."),
        ('<p>the <span class="search-term">tax</span> rose</p>', "the tax rose"),
        ('<div class="widget"><p>' + "word " * 49 + "</p></div>", " ".join(["word"] * 49)),
        ("one <!-- two", "one"),
        ("<p>one</p> 1 < 2 <![CDATA[ two", "one\n\n1 < 2"),
    ],
)
def test_main_text_keeps_marked_words(page, text):
    assert main_text.main_text(page, {"p": -0.1, "/p": -0.1}) == text


def test_best_region_equals_trying_all():
    """Made-up pages of words and tags: no other run of blocks scores higher."""
    rng = random.Random(8)
    weights = {"p": -0.5, "/p": -0.2, "div": -3.0, "/div": -1.5}
    for _ in range(200):
        blocks = [(rng.choice(["p", "div"]), rng.randint(0, 4)) for _ in range(rng.randint(1, 12))]
        score, text, _ = main_text.best_region("".join(f"<{tag}>{'w ' * words}</{tag}>" for tag, words in blocks), weights)
        items = [x for tag, words in blocks for x in (weights[tag], words, weights[f"/{tag}"])]
        assert score == pytest.approx(max(sum(items[a:b]) for a in range(len(items)) for b in range(a, len(items) + 1)))
        assert len(text.split()) >= score


def test_unfinished_tags_take_no_longer_than_their_length():
    start = time.process_time()
    assert main_text.main_text("<a " * 140_000, {}).startswith("<a <a")
    assert time.process_time() - start < 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    results = [
        exact_dedup.exact_copies(none),
        near_dedup.near_duplicates(none),
        repeated_passages.repeated_passages(none),
        line_dedup.remove_boilerplate(none),
        source_mix.mix_sources(none),
        source_mix.mixed_documents(none),
        language_id.identify(none, language_id.language_samples(none)),
        piece_encoding.encode_texts(none, jobs.piece_model()),
        pii.find_identifiers(none),
    ]
    assert all(r.collect() == [] for r in results)

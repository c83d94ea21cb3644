"""Phrases whose words belong together, mined best first for every language.

A phrase's score compares how often it occurs with how often its two parts do,
at the cut where that looks worst.  An extension of a phrase occurs at most as
often as the phrase, which bounds its score: a phrase of count c that starts
with a word of count f has no extension to the right above c / (f + c), and the
same holds to the left for its last word.

* Words and pairs of words are counted in full.
* The frontier is taken best first: only phrases whose bound reaches the score
  of a language's best pairs are extended by a word, again and again.
* Every phrase above that score is then known, with all that decides whether it
  survives.  A language with too few survivors gets a lower score to reach.

Counting is one pass over the texts for each length.  Tasks know which phrases to
extend from bitmaps of a fixed size; a false hit costs a row and changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.llm.batch_words import batch_words
from settlekit.llm.batches import slices
from settlekit.llm.word_hashes import mixed
from settlekit.runtime import materialize

UNKNOWN = "und"
# Scores are whole numbers up to this one.
SCALE = 1_000_000
# A bitmap has 2**26 bits (8 MB), however many phrases it stands for.
BITS = 26
PART = 1 << 15
# A task works on texts of about this many bytes at once, and adds up so many phrases before it sends them on.
TEXT_BYTES = 1_000_000
CHUNK = 2_000_000
# The first frontier reaches down to the score of so many pairs for each phrase wanted, the next to as many times more.
REACH = 4

_MARKS = np.zeros(256, bool)
_MARKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_IN_WORD = ~_MARKS
_IN_WORD[[9, 32]] = False


def names(count: int, first: int = 1) -> list[str]:
    """Columns that hold the words of a phrase."""
    return [f"w{i}" for i in range(first, first + count)]


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(batch, words, ids, pieces) of slices of (lang, text) rows; a word has another id in every language."""
    for batch in slices(batches, "text", TEXT_BYTES):
        words = batch_words(batch.column("text"), _IN_WORD)
        langs = batch.column("lang").dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in langs.dictionary.to_pylist()]
        ids = mixed(words.hashes ^ np.array(seeds, np.uint64)[langs.indices.to_numpy()][words.rows]) if len(batch) else words.hashes
        yield batch, words, ids, np.cumsum(_MARKS[words.data])[words.starts] if len(words.starts) else words.starts


def word_counts(texts: DataFrame) -> DataFrame:
    """(w1, lang, word, n) for every word of every language."""
    schema = T.StructType().add("w1", "long").add("lang", "string").add("word", "string").add("n", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, ids, _ in read_words(batches):
            found, first, counts = np.unique(ids, return_index=True, return_counts=True)
            spelled = [bytes(words.data[a:b]) for a, b in zip(words.starts[first], words.ends[first])]
            langs = batch.column("lang").take(pa.array(words.rows[first]))
            columns = [pa.array(found.view(np.int64)), langs, pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts.mapInArrow(run, schema).groupBy("w1", "lang", "word").agg(F.sum("n").alias("n"))


def place(columns: list[str]) -> Column:
    """Bit of a phrase in a bitmap, from the ids of its words."""
    turned = lambda c, by: F.shiftleft(c, by).bitwiseOR(F.shiftrightunsigned(c, 64 - by)) if by else F.col(c)
    all_words = reduce(lambda a, b: a.bitwiseXOR(b), [turned(c, 21 * i) for i, c in enumerate(columns)])
    return F.shiftrightunsigned(all_words, 64 - BITS)


def places(ids: np.ndarray, count: int) -> np.ndarray:
    """The same for every run of ``count`` words."""
    size = max(0, len(ids) - count + 1)
    found = ids[:size].copy()
    for i in range(1, count):
        some, by = ids[i : i + size], np.uint64(21 * i)
        found ^= (some << by) | (some >> (np.uint64(64) - by))
    return found >> np.uint64(64 - BITS)


def bitmap(phrases: DataFrame, columns: list[str]) -> np.ndarray:
    """Bitmap of the phrases in ``columns``."""
    bit = place(columns) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(1 << (BITS - 3), np.uint8)
    for part, bits in parts.toLocalIterator():
        at = (part - 1) * PART // 8
        found[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_counts(texts: DataFrame, length: int, known: np.ndarray, openings: np.ndarray | None, endings: np.ndarray | None) -> DataFrame:
    """(w1, ..., n) of phrases of ``length`` words whose words, or pairs of words if there are more than two, are all ``known``.

    With ``openings`` and ``endings`` the part without the last word must be one
    of those, or the part without the first word one of these.  Nothing is asked
    of the other part: it may be of no interest itself.
    """
    columns = names(length)
    schema = reduce(lambda s, c: s.add(c, "long"), [*columns, "n"], T.StructType())

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        hashes = reduce(lambda h, i: mixed(h) ^ rows[:, i], range(1, length), rows[:, 0])
        _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows[first].view(np.int64).T.copy()), pa.array(counts)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, _, ids, pieces in read_words(batches):
            if len(ids) < length:
                continue
            size_known = min(length - 1, 2)
            frequent = has(known, places(ids, size_known))
            wanted = pieces[: len(ids) - length + 1] == pieces[length - 1 :]
            for i in range(length - size_known + 1):
                wanted &= frequent[i : i + len(wanted)]
            if openings is not None:
                parts = places(ids, length - 1)
                wanted &= has(openings, parts[:-1]) | has(endings, parts[1:])
            at = np.flatnonzero(wanted)
            held.append(np.stack([ids[at + i] for i in range(length)], axis=1))
            size += len(at)
            if size > CHUNK:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    return texts.mapInArrow(run, schema).groupBy(*columns).agg(F.sum("n").alias("n"))


def share(a: Column | str, whole: Column) -> Column:
    """Twice ``a`` of ``whole`` on the scale of scores, rounded down, in exact numbers."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return F.call_function("div", F.lit(2 * SCALE).cast("decimal(8,0)") * wide(a), wide(whole))


def part_of(counts: dict[int, DataFrame], first: int, count: int, name: str) -> DataFrame:
    """Counts of phrases of ``count`` words, to be found by the words from ``first`` on."""
    return counts[count].select(*[F.col(a).alias(b) for a, b in zip(names(count), names(count, first))], F.col("n").alias(name))


def scored(counts: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of one length with a, l, r and score of their worst cut."""
    found = counts[length].withColumnRenamed("n", "a")
    cuts = []
    for k in range(1, length):
        found = found.join(part_of(counts, 1, k, f"l{k}"), names(k)).join(part_of(counts, k + 1, length - k, f"r{k}"), names(length - k, k + 1))
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        cuts.append(F.struct(share("a", left + right).alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r")))
    worst = F.array_min(F.array(*cuts))
    return found.select(*names(length), "a", worst.alias("worst")).select(*names(length), "a", "worst.l", "worst.r", "worst.score")


def extensible(counts: dict[int, DataFrame], length: int, floors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phrases whose extensions to the right, and those whose extensions to the left, may reach the floor of their language."""
    words = counts[1].join(floors, "lang").select("w1", F.col("n").alias("f"), "floor")
    ends = lambda word: (
        counts[length].join(words.withColumnRenamed("w1", word), word).filter(share("n", F.col("f") + F.col("n")) >= F.col("floor")).select(*names(length))
    )
    return ends("w1"), ends(f"w{length}")


def without_parts(found: DataFrame, counts: dict[int, DataFrame], length: int, share_inside: float) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase.

    Looking one word further is enough: a longer phrase occurs no more often than its own parts.
    """
    sides = [counts[length + 1].select(*[F.col(c).alias(n) for c, n in zip(names(length, i), names(length))], "n") for i in (1, 2)]
    longest = sides[0].unionByName(sides[1]).groupBy(*names(length)).agg(F.max("n").alias("inside"))
    percent = round(100 * share_inside)
    return found.join(longest, names(length), "left").filter(f"inside IS NULL OR 100 * inside < {percent} * a").drop("inside")


def phrases(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4, least: int = 30, top: int = 2000, share_inside: float = 0.8
) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at punctuation and line ends into pieces, and those at blanks
    and tabs into words, with A-Z as a-z.  A phrase is a run of 2 to ``longest``
    words of a piece that occurs ``least`` times or more (``a``); ``l`` and ``r``
    count its parts at the worst cut and ``n`` all words of the language.  Phrases
    with ``share_inside`` of their occurrences inside one longer phrase go.  Equal
    scores are ordered by count, then by phrase.

    NULL counts as the language 'und', and as an empty text.  Repeated rows count
    again; other columns of ``docs`` are ignored, whatever their names.  A table
    without frequent phrases gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    every_word = materialize(word_counts(texts))
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = {1: materialize(every_word.filter(F.col("n") >= least))}
    known = bitmap(counts[1], names(1))
    counts[2] = materialize(phrase_counts(texts, 2, known, None, None).filter(F.col("n") >= least))
    lang_of = counts[1].select("w1", "lang")
    pairs = materialize(scored(counts, 2).join(lang_of, "w1"))
    known = bitmap(counts[2], names(2))

    best = lambda order: Window.partitionBy("lang").orderBy(*order)
    by_score = [F.desc("score"), F.desc("a")]
    settled, done, reach = [], None, top * REACH
    while True:
        ranked = pairs if done is None else pairs.join(done, "lang", "left_anti")
        ranked = ranked.withColumn("place", F.row_number().over(best(by_score))).filter(F.col("place") <= reach)
        # The lowest score to be settled now; 0 where all pairs are within reach.
        floors = materialize(
            ranked.groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).cast("long").alias("floor"))
        )
        for length in range(2, longest):
            openings, endings = (bitmap(side, names(length)) for side in extensible(counts, length, floors))
            counts[length + 1] = materialize(phrase_counts(texts, length + 1, known, openings, endings).filter(F.col("n") >= least))
        parts = []
        for length in range(2, longest + 1):
            found = scored(counts, length).join(lang_of, "w1").join(floors, "lang").filter("score >= floor")
            if length < longest:
                found = without_parts(found, counts, length, share_inside)
            parts.append(found)
        # More than ``top`` rows stay only where equal ones must be told apart by their words.
        survivors = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        survivors = materialize(survivors.withColumn("place", F.rank().over(best(by_score))).filter(F.col("place") <= top))
        enough = floors.join(survivors.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
        finished = materialize(enough.filter(f"floor = 0 OR found >= {top}").select("lang"))
        settled.append(survivors.join(finished, "lang"))
        done = finished if done is None else done.unionByName(finished)
        if finished.count() == floors.count():
            break
        reach *= REACH

    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), settled)
    spelled = counts[1].select("w1", "word")
    for name in names(longest):
        found = found.join(spelled.select(F.col("w1").alias(name), F.col("word").alias(f"{name}_word")), name, "left")
    phrase = F.concat_ws(" ", *[f"{name}_word" for name in names(longest)])
    order = Window.partitionBy("lang").orderBy(*by_score, "phrase")
    return (
        found.withColumn("phrase", phrase)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )

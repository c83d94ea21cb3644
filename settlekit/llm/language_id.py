"""Language identification by cross-parsing entropy.

For every language a suffix automaton of a labelled sample recognises all its
substrings.  A text is cut greedily into the longest pieces that occur in the
sample; the language that needs the fewest pieces, each weighed by the bits it
takes to name a place in its sample, wins.

Texts are parsed in lockstep: numpy advances all texts of a batch and all
languages by one character at a time.  Transitions stand in one dense table, or in
sorted arrays of those that exist where large alphabets would make it too large.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.llm.batches import slices

# The model is fitted on at most SAMPLE_DOCS documents and SAMPLE_CHARS characters of each language.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 40_000
# Texts are parsed in parts of this many characters side by side; a part costs one piece more at most.
PART = 2_048
# Bytes of text parsed at once.
TEXT_BYTES = 1_500_000
# Places in a dense table of transitions, 4 bytes each.
TABLE = 20_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def points(text: str) -> np.ndarray:
    """Lower-case code points of a text; everything that is no letter is 0, once between words."""
    found = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found = np.where(letters()[found], found, 0)
    return found[(found != 0) | (np.concatenate([[1], found[:-1]]) != 0)]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of every state of the suffix automaton of ``symbols``.

    State 0 stands for no match, state 1 is the start.
    """
    edges: list[dict[int, int]] = [{}, {}]
    link, longest, last = [0, 0], [0, 0], 1
    for symbol in symbols:
        edges.append({})
        link.append(1)
        longest.append(longest[last] + 1)
        new, state = len(edges) - 1, last
        while state and symbol not in edges[state]:
            edges[state][symbol] = new
            state = link[state]
        if state:
            after = edges[state][symbol]
            if longest[state] + 1 == longest[after]:
                link[new] = after
            else:
                edges.append(dict(edges[after]))
                link.append(link[after])
                longest.append(longest[state] + 1)
                copy = len(edges) - 1
                while state and edges[state].get(symbol) == after:
                    edges[state][symbol] = copy
                    state = link[state]
                link[after] = link[new] = copy
        last = new
    return edges


class Parser:
    """Parses texts against the samples of all languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        texts = [points(text) for _, text in samples]
        alphabet = np.unique(np.concatenate([np.zeros(1, np.uint32), *texts]))
        # Symbol 0 is for letters that no sample has; it has no transition.
        self.symbols = np.zeros(0x110000, np.uint16)
        self.symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self.width, self.starts = len(alphabet) + 1, []
        offset = 0
        keys, values = array("q"), array("i")
        for text in texts:
            edges = suffix_automaton(self.symbols[text].tolist())
            for state, row in enumerate(edges, offset):
                keys.extend(state * self.width + symbol for symbol in row)
                values.extend(after + offset for after in row.values())
            self.starts.append(offset + 1)
            offset += len(edges)
        self.keys, self.values = np.array(keys, np.int64), np.array(values, np.int32)
        self.table = None
        if offset * self.width <= TABLE:
            self.table = np.zeros(offset * self.width, np.int32)
            self.table[self.keys] = self.values
        else:
            order = self.keys.argsort()
            self.keys, self.values = self.keys[order], self.values[order]
        self.bits = np.log2([max(2, len(t)) for t in texts])
        # Bits to name one character of a language at random.
        self.spelling = np.log2([max(2, len(np.unique(t))) for t in texts])

    def follow(self, places: np.ndarray) -> np.ndarray:
        """States after transitions given as state * width + symbol; 0 where there is none."""
        if self.table is not None:
            return self.table[places]
        at = np.minimum(np.searchsorted(self.keys, places), len(self.keys) - 1)
        return np.where(self.keys[at] == places, self.values[at], 0)

    def pieces(self, parts: list[np.ndarray]) -> np.ndarray:
        """Number of pieces of each part in each language: (languages, parts). Parts come longest first."""
        lengths = np.array([len(p) for p in parts])
        grid = np.zeros((lengths[0], len(parts)), np.uint16)
        for i, part in enumerate(parts):
            grid[: len(part), i] = self.symbols[part]
        alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        starts = np.array(self.starts, np.int64)[:, None]
        state = np.repeat(starts, len(parts), axis=1)
        found = np.ones(state.shape, np.int64)
        for step, n in enumerate(alive):
            symbol, now = grid[step, :n].astype(np.int64), state[:, :n]
            after = self.follow(now * self.width + symbol)
            ended = after == 0
            # A piece ends before a character that it can't take; the next one begins with it.
            found[:, :n] += ended
            after = np.where(ended, self.follow(starts * self.width + symbol), after)
            state[:, :n] = np.where(after == 0, starts, after)
        return found

    def predict(self, texts: list[str | None], reject: bool = False) -> tuple[list[str], list[float]]:
        whole = [points(t) if t else np.zeros(0, np.uint32) for t in texts]
        parts = [(i, p[at : at + PART]) for i, p in enumerate(whole) if p.any() for at in range(0, len(p), PART)]
        cost = np.zeros((len(self.names), len(texts)))
        if parts and self.names:
            parts.sort(key=lambda x: -len(x[1]))
            owners = np.array([i for i, _ in parts])
            for language, found in enumerate(self.pieces([p for _, p in parts])):
                cost[language] = np.bincount(owners, found, len(texts)) * self.bits[language]
        names, scores = [], []
        for i, p in enumerate(whole):
            if not self.names or not p.any():
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(cost[:, i].argmin())
            # The last piece of each part is cut short by the end of the part, so it doesn't count against a text.
            ended = cost[best, i] - self.bits[best] * -(-len(p) // PART)
            if reject and ended >= self.spelling[best] * len(p):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            others = np.delete(cost[:, i], best)
            names.append(self.names[best])
            scores.append(float(1 - cost[best, i] / others.min()) if len(others) else 1.0)
        return names, scores


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def language_samples(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id"
) -> tuple[tuple[str, str], ...]:
    """A text sample of every language of ``docs``: (language, text), in order of language.

    Rows without a language or text give nothing.  The documents are those with
    the smallest hashes of their ids, so the sample doesn't depend on how the
    table is split.  Its size is at most ``SAMPLE_CHARS`` for each language.
    """
    share = F.substring(docs[text_col], 1, SAMPLE_CHARS)
    ranked = (
        docs.filter(docs[lang_col].isNotNull() & (F.length(text_col) > 0))
        .select(docs[lang_col].cast("string").alias("lang"), F.xxhash64(id_col).alias("order"), share.alias("text"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text")))
        .filter(F.col("rank") <= SAMPLE_DOCS)
    )
    texts: dict[str, list[str]] = {}
    for row in ranked.orderBy("lang", "rank").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = []
    for name, parts in texts.items():
        # An even share of every document, so that one long document isn't the whole sample.
        each = SAMPLE_CHARS // len(parts)
        samples.append((name, " ".join(p[:each] for p in parts)))
    return tuple(samples)


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text", reject: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1: how much cheaper the language is than the next best).

    Whole texts are read.  A text that is NULL or has no letter is ``und`` with
    score 0; so is every text if there are no samples.  Of equally cheap
    languages the first in code-point order wins, with score 0.  Columns
    already named lang_pred or score are replaced.

    With ``reject``, a text is also ``und`` if the best language's sample is no
    help in writing it: naming its pieces takes at least as many bits as naming
    its characters one by one at random.
    """
    kept = docs.select(*[docs[c] for c in docs.columns if c not in ("lang_pred", "score")])
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = parser(samples)
        for batch in slices(batches, text_col, TEXT_BYTES):
            names, scores = model.predict(batch.column(text_col).to_pylist(), reject)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return kept.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents by a checksum of the id, kept out of every sample."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))

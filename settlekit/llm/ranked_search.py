"""Ranked search over texts with impact lists and best positions.

A document's impact for a term is what the term adds to its score.  Documents are
searched in blocks, each in one task.  A block has a list of documents for every
term, highest impacts first, and the terms of every document for direct access.

A query reads its lists from the top.  Each new document gets its whole score by
direct access, which also tells its positions in the other lists.  A list's best
position is the end of the unbroken run of positions seen so far, by reading or
by direct access.  No unseen document can score above the sum of the impacts that
follow the best positions; once that is below the k-th best score, the query is
done.  Equal scores keep it going, so ties are settled by id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.llm.batch_words import batch_words
from settlekit.llm.batches import slices
from settlekit.runtime import materialize

# Queries answered in one pass over the texts, and postings searched at a time.
QUERIES = 1000
POSTINGS = 2_000_000
# Positions read from every list at first; each step reads twice as far.
DEPTH = 32
# Whole numbers stand for fractions: a term's weight in thousandths, the part of a document's
# length that counts against it in hundredths, and the impact of endless repetition in millionths.
WEIGHT, LENGTH, IMPACT = 1000, 75, 1_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def postings(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """(id, size, terms, counts) of every text: its number of terms, and those of the sorted hashes ``terms`` that it holds."""
    schema = texts.select("id").schema.add("size", "long").add("terms", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = batch_words(batch.column("text"), IN_TERM)
            at = np.searchsorted(terms, words.hashes)
            wanted = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words.hashes) if len(terms) else at[:0]
            # A row and a term as one number.
            found, counts = np.unique(words.rows[wanted] * (len(terms) + 1) + at[wanted], return_counts=True)
            edges = pa.array(np.searchsorted(found, np.arange(len(batch) + 1) * (len(terms) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (found % (len(terms) + 1), counts)]
            sizes = pa.array(np.bincount(words.rows, minlength=len(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, *lists], names=schema.names)

    return texts.mapInArrow(run, schema)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size says."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Block(NamedTuple):
    """Documents with their terms, and for every term its list in order of impact."""

    # Postings by document: where a document's begin, and each one's term, impact and place in the lists.
    first: np.ndarray
    term: np.ndarray
    impact: np.ndarray
    listed: np.ndarray
    # Postings by list: where a term's list begins, and each one's document and impact.
    head: np.ndarray
    document: np.ndarray
    falling: np.ndarray


def build_block(sizes: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> Block:
    """A block from the number of postings of each document, and the postings in order of document."""
    order = np.lexsort((-impact, term))
    listed = np.empty(len(order), np.int64)
    listed[order] = np.arange(len(order))
    first = np.concatenate([[0], np.cumsum(sizes)])
    head = np.searchsorted(term[order], np.arange(terms + 1))
    return Block(first, term, impact, listed, head, np.repeat(np.arange(len(sizes)), sizes)[order], impact[order])


def best_documents(block: Block, terms: np.ndarray, repeats: np.ndarray, count: int, beat: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best documents of a block for a query and their scores, best first; scores below ``beat`` may be missing."""
    start, end = block.head[terms], block.head[terms + 1]
    # Lists without documents add nothing.
    terms, repeats, start, end = (v[start < end] for v in (terms, repeats, start, end))
    factor = np.zeros(len(block.head), np.int64)
    factor[terms] = repeats
    seen, met = np.zeros(len(block.document), bool), np.zeros(len(block.first) - 1, bool)
    best = start.copy()
    read, depth = start.copy(), DEPTH
    documents = scores = np.zeros(0, np.int64)
    while len(terms):
        upto = np.minimum(start + depth, end)
        fresh = np.unique(block.document[ranges(read, upto - read)])
        fresh = fresh[~met[fresh]]
        read, depth = upto, 2 * depth
        if len(fresh):
            met[fresh] = True
            sizes = block.first[fresh + 1] - block.first[fresh]
            own = ranges(block.first[fresh], sizes)
            gained = factor[block.term[own]] * block.impact[own]
            seen[block.listed[own]] = True
            documents = np.concatenate([documents, fresh])
            scores = np.concatenate([scores, np.add.reduceat(gained, np.cumsum(sizes) - sizes)])
            keep = np.lexsort((documents, -scores))[:count]
            documents, scores = documents[keep], scores[keep]
        for i, (at, last) in enumerate(zip(best, end)):
            while at < last and seen[at]:
                run = seen[at : min(at + 4096, last)]
                at += len(run) if run.all() else run.argmin()
            best[i] = at
        open_lists = best < end
        limit = (repeats[open_lists] * block.falling[best[open_lists]]).sum()
        if not open_lists.any() or limit < max(beat, scores[-1] if len(scores) == count else 0):
            break
    return documents[scores > 0], scores[scores > 0]


def search_blocks(found: DataFrame, ids: pa.Array, queries: list[Counter], weights: np.ndarray, all_texts: int, all_terms: int, count: int) -> DataFrame:
    """(query, query_id, id, score): the best documents of every block for every query."""
    schema = T.StructType().add("query", "integer").add("query_id", "string")
    schema = schema.add("id", found.schema["id"].dataType).add("score", "long")
    asked = [(np.array(sorted(q), np.int64), np.array([q[t] for t in sorted(q)], np.int64)) for q in queries]

    def answers(held: list[pa.RecordBatch], beat: np.ndarray) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        # In order of id, so that the smaller place wins a tie.
        table = table.take(pc.sort_indices(table, sort_keys=[("id", "ascending")])).combine_chunks()
        terms, counts = (table.column(c).chunk(0) for c in ("terms", "counts"))
        sizes, term = pc.list_value_length(terms).to_numpy(), terms.flatten().to_numpy().astype(np.int64)
        length = 100 - LENGTH + LENGTH * table.column("size").to_numpy() * all_texts // max(1, all_terms)
        often = counts.flatten().to_numpy().astype(np.int64)
        impact = weights[term] * (1000 * IMPACT * often // (1000 * often + 8 * np.repeat(length, sizes)))
        block = build_block(sizes, term, impact, len(weights))
        rows = []
        for number, (wanted, repeats) in enumerate(asked):
            documents, scores = best_documents(block, wanted, repeats, count, beat[number])
            if len(scores) == count:
                beat[number] = max(beat[number], scores[-1])
            rows.append((np.full(len(scores), number), documents, scores))
        number, documents, scores = (np.concatenate(c) for c in zip(*rows))
        columns = [pa.array(number, pa.int32()), ids.take(pa.array(number)), table.column("id").chunk(0).take(pa.array(documents)), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, beat = [], 0, np.zeros(len(asked), np.int64)
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > POSTINGS:
                yield answers(held, beat)
                held, size = [], 0
        if size:
            yield answers(held, beat)

    return found.mapInArrow(run, schema)


def ranked_search(
    docs: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``count`` best documents for every row of ``queries``: ``query_id``, rank, ``id_col``, score.

    Terms are runs of letters and digits, A-Z as a-z.  A term weighs more the
    fewer documents hold it, and adds less for each repetition and in a long
    document; a query's repeated terms count again.  Scores are above 0, and equal
    ones are ordered by id, NULL last.

    Queries are read in blocks of a fixed number, each answered in one pass over
    all documents.  Query rows that repeat an id get a ranking each; repeated
    documents are ranked one by one.  NULL and empty texts find nothing and are
    never found.  Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = queries.select(F.col(query_id).cast("string").alias("id"), F.col(query_text).alias("text")).toLocalIterator()
    parts = []
    while block := list(islice(rows, QUERIES)):
        words = batch_words(pa.array([r.text for r in block], pa.string()), IN_TERM)
        terms, term = np.unique(words.hashes, return_inverse=True)
        asked = [Counter() for _ in block]
        for row, t in zip(words.rows.tolist(), term.tolist()):
            asked[row][t] += 1
        found = materialize(postings(texts, terms))
        all_texts, all_terms = found.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.zeros(len(terms), np.int64)
        for t, documents in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[t] = math.floor(WEIGHT * math.log((2 * all_texts + 2) / (2 * documents + 1)))
        parts.append(materialize(search_blocks(found, pa.array([r.id for r in block], pa.string()), asked, weights, all_texts, all_terms, count)))
    schema = T.StructType([queries.schema[query_id], T.StructField("rank", T.IntegerType()), docs.schema[id_col], T.StructField("score", T.LongType())])
    result = docs.sparkSession.createDataFrame([], schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    for part in parts:
        ranked = part.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
        result = result.union(ranked.select(F.col("query_id").cast(queries.schema[query_id].dataType), "rank", "id", "score"))
    return result

"""Exact top-k search by exhaustive term-at-a-time accumulation.

Vectors are rows of integer weights.  A block of queries meets a block of
candidates in one task: term after term, the candidates' postings are added, times
the queries' weights, to dense rows of scores.  Some terms are added together, as one
product of matrices; terms that no query has are skipped.  Scores are floating-point
numbers where those hold every sum exactly, which is checked, and integers elsewhere.
Each block keeps its k best, and the blocks' lists are merged.  No pair of rows ever
leaves a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.runtime import materialize

# Vectors in a block.  Candidates are sent once for each block of queries, so those blocks are large.
QUERIES = 8_192
CANDIDATES = 8_192
# Queries scored at a time; a task holds AT_ONCE * CANDIDATES scores of at most 8 bytes.
AT_ONCE = 256
# Terms added to the scores at a time.
TERMS = 64
# A row of scores is cut into so many parts, whose highest scores tell how low the k-th best can be.
PARTS = 256


def integer_vectors(rows: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, weights): floor(scale * x) of every component x, as double.

    Leaves out rows whose id or vector is NULL and vectors with a NULL or
    non-finite component.  An empty vector scores 0 against all others.
    """
    doubles = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.transform(doubles, lambda x: F.floor(x * scale)).alias("weights")
    )


def blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors packed into ``count`` rows: (block, ids, weights)."""
    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("id", "weights")).alias("vectors"))
        .select("block", F.col("vectors.id").alias("ids"), F.col("vectors.weights").alias("weights"))
    )


def each_of(count: int):
    """One row for every block number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The fastest type of number that holds every sum of products of two such vectors exactly."""
    longest = [np.sqrt((side.astype(float) ** 2).sum(1).max(initial=0)) for side in (queries, candidates)]
    # No partial sum is larger than the product of the lengths; a little is left for their own rounding.
    most = 1.001 * longest[0] * longest[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates for all queries, some terms after others; both hold a vector in each row."""
    scores = np.zeros((len(queries), len(candidates)), queries.dtype)
    having = np.flatnonzero(queries.any(0))
    for at in range(0, len(having), TERMS):
        terms = having[at : at + TERMS]
        scores += queries[:, terms] @ candidates[:, terms].T
    return scores


def lowest_wanted(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a score that k or more of its scores reach."""
    size = scores.shape[1] // PARTS
    if not size or k > PARTS:
        return scores.min(1, initial=0)
    highest = scores[:, : size * PARTS].reshape(len(scores), size, PARTS).max(1)
    return np.partition(highest, PARTS - k, 1)[:, PARTS - k]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (id, score) of one query's scores, ties to smaller ids."""
    if len(scores) > k:
        # Everything tied with the k-th best stays until ids decide.
        within = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[within], ids[within]
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].astype(np.int64).tolist()))


def ragged(weights: pa.Array) -> np.ndarray:
    """Rows of one length from an Arrow list of lists; shorter vectors end in zeros."""
    lengths = weights.value_lengths().to_numpy()
    flat = weights.flatten().to_numpy()
    if (lengths == lengths[0]).all():
        return flat.reshape(len(lengths), lengths[0])
    table = np.zeros((len(lengths), lengths.max()), flat.dtype)
    table[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
    return table


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query: (query_id, rank, vec_id, score).

    Both sides are (id, weights) of ``integer_vectors``.  A query passes over its
    own row, which is one candidate with its id and its vector; ties go to the
    smaller id.  A query with fewer than k candidates gets all of them.  Vectors
    of different lengths are compared as if the shorter ended in zeros.  Where an
    id repeats, each of its rows is a candidate, and a query with a ranking of
    its own.
    """
    largest = F.max(F.array_max(F.transform("weights", lambda w: F.greatest(w, -1 - w)))).alias("largest")
    (asked_rows, *sizes), (held_rows, *more) = (side.agg(F.count("*"), largest).first() for side in (queries, candidates))
    asked_blocks, held_blocks = max(1, -(-asked_rows // QUERIES)), max(1, -(-held_rows // CANDIDATES))
    # Vectors travel in the smallest integers that hold them.
    most = max(size or 0 for size in sizes + more)
    kind = "short" if most < 2**15 else "int" if most < 2**31 else "long"
    queries, candidates = (side.withColumn("weights", F.col("weights").cast(f"array<{kind}>")) for side in (queries, candidates))
    asked, held = materialize(blocks(queries, asked_blocks)), materialize(blocks(candidates, held_blocks))
    # Every pair of blocks is one small unit of work with a key of its own, so no task gets much more than another.
    pairs = asked.withColumn("other", each_of(held_blocks)).join(
        held.select(
            F.col("block").alias("other"), F.col("ids").alias("held_ids"), F.col("weights").alias("held_weights")
        ).withColumn("block", each_of(asked_blocks)),
        ["block", "other"],
    )

    def run(pair: pa.Table) -> pa.Table:
        ids, weights, other_ids, other_weights = (
            pair.column(name).combine_chunks().flatten() for name in ("ids", "weights", "held_ids", "held_weights")
        )
        mine, theirs = ragged(weights), ragged(other_weights)
        width = max(mine.shape[1], theirs.shape[1])
        mine, theirs = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (mine, theirs))
        numbers = other_ids.to_numpy()
        exact = exact_type(mine, theirs)
        mine, theirs = mine.astype(exact), theirs.astype(exact)
        found = []
        for at in range(0, len(mine), AT_ONCE):
            some = mine[at : at + AT_ONCE]
            scores = accumulate(some, theirs)
            # One more than k, since a query's own row may be among them.
            wanted = scores >= lowest_wanted(scores, k + 1)[:, None]
            for place, (query, vector, row, hits) in enumerate(zip(ids[at : at + AT_ONCE].to_pylist(), some, scores, wanted), at):
                hits = np.flatnonzero(hits)
                same = np.flatnonzero(numbers[hits] == query)
                own = same[(theirs[hits[same]] == vector).all(1)][:1]
                hits = np.delete(hits, own) if len(own) else hits
                found += [(place, query, *hit) for hit in best(row[hits], numbers[hits], k)]
        columns = list(zip(*found)) or [(), (), (), ()]
        rows = pa.table([pa.array(c, pa.int64()) for c in columns], names=["place", "query_id", "vec_id", "score"])
        return rows.append_column("block", pa.array([pair.column("block")[0].as_py()] * len(rows), pa.int32()))

    lists = pairs.groupBy("block", "other").applyInArrow(run, "place long, query_id long, vec_id long, score long, block int")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return (
        lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )

"""Long passages that occur in more than one document, found with a sparse suffix array.

Of all suffixes of all documents only those at minimiser positions are kept:
the content itself selects them, so two copies of a passage select the same
places.  The suffixes are sorted by a fingerprint of their first words, and
neighbours that agree are candidates.  Around each candidate the match is
extended to both sides: every run of ``min_words`` words that the shared start
can belong to is looked up by its own fingerprint.  Any run of ``min_words``
words holds a selected suffix whose compared start lies inside the run, so none
is missed.

Suffixes are sorted by range of (fingerprint, document, position), which spreads
a passage that a third of all documents share over many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.batches import slices
from settlekit.llm.id_filter import maybe_in
from settlekit.llm.word_hashes import run_hashes, shingle_hashes, word_hashes
from settlekit.runtime import materialize


def selected_positions(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the kept suffixes and the fingerprints of their starts.

    Half of ``min_words`` is the compared start; the smallest fingerprint among
    the starts inside each run of ``min_words`` words is kept.
    """
    if len(words) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = shingle_hashes(words, start_words(min_words))
    windows = np.lib.stride_tricks.sliding_window_view(starts, min_words - start_words(min_words) + 1)
    kept = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return kept, starts[kept]


def start_words(min_words: int) -> int:
    """How many first words of a suffix are compared."""
    return min_words // 2 + 1


def suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Kept suffixes of (id, text) rows: (start, id, position)."""
    schema = docs.select("id").schema.add("start", "long").add("position", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [selected_positions(word_hashes(t), min_words) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
            positions, starts = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(starts.view(np.int64)), pa.array(positions, pa.int32())],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)


def agreeing_neighbours(sorted_suffixes: DataFrame) -> DataFrame:
    """Suffixes that start like the one before or after them: (id, position).

    The first and the last suffix of a partition always pass, since their
    neighbours lie elsewhere; the extension settles them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, True
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            starts = table["start"].to_numpy()
            same = starts[1:] == starts[:-1]
            agree = np.concatenate([[before], same]) | np.concatenate([same, [True]])
            yield from table.slice(0, len(table) - 1).filter(pa.array(agree[:-1])).select(["id", "position"]).to_batches()
            held, before = batch.slice(len(batch) - 1), bool(same[-1]) if len(same) else before
        if held is not None:
            yield held.select(["id", "position"])

    return sorted_suffixes.mapInArrow(run, sorted_suffixes.select("id", "position").schema)


def extended(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of ``min_words`` words around the candidates of (id, text, positions) rows.

    Columns: id, known (start, other) of runs whose copy was found in another
    document of the same batch, and open (run, start) of those still to be looked
    up.  Of several copies in a batch one stays open for the rest of the corpus,
    so that a common passage is sent once for a batch and not once for a document.
    """
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, known array<struct<start:int,other:{kind}>>, open array<struct<run:bigint,start:int>>"
    before = min_words - start_words(min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, owners, starts, runs = batch.column("id").to_pylist(), [], [], []
            for row, (text, positions) in enumerate(zip(batch.column("text").to_pylist(), batch.column("positions").to_pylist())):
                words = word_hashes(text)
                first = np.unique(np.asarray(positions)[:, None] - np.arange(before + 1))
                first = first[(first >= 0) & (first + min_words <= len(words))]
                starts.append(first)
                runs.append(run_hashes(words, first, first + min_words))
                owners.append(np.full(len(first), row))
            owner, start, found = (np.concatenate(x) for x in (owners, starts, runs))
            # Ids in order, so that each run's first and last document are its smallest and largest.
            rank = np.empty(len(ids), np.int64)
            rank[sorted(range(len(ids)), key=ids.__getitem__)] = np.arange(len(ids))
            order = np.lexsort((start, owner, rank[owner], found))
            owner, start, found = owner[order], start[order], found[order]
            heads = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(heads, len(found)))
            lowest, highest = np.repeat(owner[heads], sizes), np.repeat(owner[heads + sizes - 1], sizes)
            by_id = lambda a, b: np.fromiter((ids[x] != ids[y] for x, y in zip(a, b)), bool, len(a))
            shared = lowest != highest
            shared[shared] = by_id(lowest[shared], highest[shared])
            known, still = defaultdict(list), defaultdict(list)
            for row, at, low, high in zip(*(x[shared].tolist() for x in (owner, start, lowest, highest))):
                known[row].append({"start": at, "other": ids[high if ids[row] == ids[low] else low]})
            witness = ~shared
            witness[heads] = True
            for row, at, value in zip(owner[witness].tolist(), start[witness].tolist(), found[witness].view(np.int64).tolist()):
                still[row].append({"run": value, "start": at})
            columns = [ids, [known[i] for i in range(len(ids))], [still[i] for i in range(len(ids))]]
            types = [batch.schema.field("id").type, *(pa.list_(pa.struct(x)) for x in (
                [("start", pa.int32()), ("other", batch.schema.field("id").type)], [("run", pa.int64()), ("start", pa.int32())]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "known", "open"])

    return docs.mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Documents that share a run of at least ``min_words`` words with another one.

    One row per such document: ``id_col``, passages (array of start and end, in
    words between ASCII white space, end exclusive, longest possible),
    repeated_words (their sum) and shared_with (ids of documents with the same
    passages: for each run the smallest id that has it, or for the smallest the
    largest).  Documents without such a run, with a NULL id or with a NULL or
    shorter text give no row.  Rows that repeat an id are one document: a
    passage that only they share isn't reported.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    kept = materialize(suffixes(texts, min_words))
    order = ["start", "id", "position"]
    candidates = materialize(
        agreeing_neighbours(kept.repartitionByRange(*order).sortWithinPartitions(*order))
        .groupBy("id")
        .agg(F.collect_set("position").alias("positions"))
    )
    runs = materialize(extended(maybe_in(texts, "id", candidates.select("id")).join(candidates, "id").select("id", "text", "positions"), min_words))
    same_run = Window.partitionBy("run")
    looked_up = (
        runs.select("id", F.explode("open").alias("at"))
        .select("id", "at.run", "at.start")
        .withColumn("low", F.min("id").over(same_run))
        .withColumn("high", F.max("id").over(same_run))
        .filter("low <> high")
        .select("id", "start", F.when(F.col("id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"))
    )
    found = (
        runs.select("id", F.explode("known").alias("at"))
        .select("id", "at.start", "at.other")
        .unionByName(looked_up)
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("start")).alias("starts"), F.array_sort(F.collect_set("other")).alias("shared_with"))
    )
    # A passage begins where the run before doesn't reach, and ends with the last run that continues it.
    heads = f"""filter(sequence(0, size(starts) - 1),
        i -> i = 0 OR starts[i] > starts[i - 1] + {min_words})"""
    return (
        found.withColumn("heads", F.expr(heads))
        .withColumn(
            "passages",
            F.expr(
                f"""transform(heads, (h, k) -> named_struct('start', starts[h],
                'end', starts[coalesce(get(heads, k + 1), size(starts)) - 1] + {min_words}))"""
            ),
        )
        .select(
            F.col("id").alias(id_col),
            "passages",
            F.expr("aggregate(passages, 0L, (n, p) -> n + p.end - p.start)").alias("repeated_words"),
            "shared_with",
        )
    )

"""Near-duplicate documents by SetSketch registers, joint estimation and verification.

A document is the set of its word shingles.  Each of ``REGISTERS`` registers
keeps the smallest of one exponential variable per shingle, truncated to a
power of ``STEP``, in one byte.  Registers of two sets merge by taking the
larger byte, and are equal about as often as the sets overlap.

* Documents with the same set collapse to the smallest id.
* Runs of ``BAND`` registers put sets into buckets.  A bucket's members first
  meet its first ``LEADERS`` members, which joins most large groups with a
  number of pairs in proportion to their size.
* The likelihood of a pair's larger, smaller and equal registers, given both
  sizes, estimates the similarity; clearly different pairs go.
* The rest is verified on the full sets, and links form components.
* Then all bucket mates that are still in different components meet, block by
  block inside tasks.  Likely pairs are verified there too, and only links that
  join components leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.llm.batches import hand_back_memory, slices, small_batches
from settlekit.llm.components import components
from settlekit.llm.id_filter import maybe_in
from settlekit.llm.word_hashes import mixed, shingle_hashes, word_hashes
from settlekit.runtime import materialize

BAND = 6
BANDS = 42
REGISTERS = BAND * BANDS
STEP = 1.1
# Register value of an exponential minimum of 1; larger minima count down to 0.
OFFSET = 24
LEADERS = 4
# Members of a large bucket are compared in blocks of about this many, and so many pairs at a time.
# Blocks of long documents are smaller, with about this many shingles.
BLOCK = 2048
SHINGLES = 1 << 20
PAIRS = 1 << 11
# More than five standard errors of the estimate at a similarity of 0.8.
MARGIN = 0.15

_SEEDS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
_FACTORS, _MASKS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def registers(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of shingle hashes."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    items = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(items), 256):
        values = (items[at : at + 256, None] ^ _MASKS) * _FACTORS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(OFFSET - np.log(exponential) / np.log(STEP)), 0, 255).astype(np.uint8)


def estimated_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of register rows, given the sizes of their sets."""
    share = (left_size / (left_size + right_size))[:, None]
    larger, smaller = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    equal = left.shape[1] - larger - smaller
    most = np.minimum(share / (1 - share), (1 - share) / share)
    similarity = most * np.linspace(0, 1, 101)

    def exceeds(x: np.ndarray) -> np.ndarray:
        """Probability that a register is larger on the side whose own part of the union is x."""
        return np.clip(-np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP), 1e-12, 1)

    up, down = exceeds(share - (1 - share) * similarity), exceeds(1 - share - share * similarity)
    likelihood = larger * np.log(up) + smaller * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return similarity[np.arange(len(similarity)), likelihood.argmax(1)]


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, size, low, high, registers) of (id, text) rows; low and high identify the set."""
    schema = docs.select("id").schema.add("size", "long").add("low", "long").add("high", "long").add("registers", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [np.unique(shingle_hashes(word_hashes(t, lower=True), shingle_words)) for t in batch.column("text").to_pylist()]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mixed(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([registers(s).tobytes() for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=schema.names)

    return docs.mapInArrow(run, schema)


def bucket_rows(sets: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of every set with band and bucket, once for each of its buckets."""
    rows = sets.select(*columns, "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    return rows.withColumn("bucket", F.xxhash64("band", F.expr(f"substring(registers, band * {BAND} + 1, {BAND})"))).drop("registers")


def candidate_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of distinct sets that share a bucket, b being one of its first members."""
    rows = bucket_rows(sets, F.struct("id", "size").alias("item"))
    so_far = Window.partitionBy("bucket").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    leaders = F.array(*[F.nth_value("item", i + 1).over(so_far) for i in range(LEADERS)])
    return (
        rows.select("item", leaders.alias("leaders"))
        .filter("leaders[0] IS NOT NULL")
        .select("item", F.explode(F.array_compact("leaders")).alias("leader"))
        # Sets of too different sizes can't be that similar.
        .filter(F.least("item.size", "leader.size") >= F.greatest("item.size", "leader.size") * similarity)
        .select(F.col("item.id").alias("a"), F.col("leader.id").alias("b"))
        .distinct()
    )


def likely_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose registers don't rule out the similarity."""
    side = lambda name: sets.select(
        F.col("id").alias(name), F.col("size").alias(f"{name}_size"), F.col("registers").alias(f"{name}_registers")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (
                    np.frombuffer(b"".join(batch.column(f"{n}_registers").to_pylist()), np.uint8).reshape(-1, REGISTERS) for n in "ab"
                )
                sizes = (batch.column(f"{n}_size").to_numpy().astype(float) for n in "ab")
                likely = estimated_similarity(left, right, *sizes) >= similarity - MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(likely))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, pairs.schema)


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit, from batches in order of unit."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1), len(unit)]):
            if start < end:
                if held and unit[start] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = unit[start]
    if held:
        yield pa.Table.from_batches(held)
        held = []
    hand_back_memory()


def meetings(table: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (i, j) of a unit that are in different components and likely to have the similarity."""
    names, families = (table.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("id", "root"))
    size, common, outside, inside = (table.column(c).to_numpy() for c in ("size", "common", "outside", "inside"))
    values = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint8).reshape(-1, REGISTERS)
    band = table.column("band")[0].as_py()
    # A band's registers as one number.
    runs = np.zeros((len(values), BANDS, 8), np.uint8)
    runs[:, :, :BAND] = values.reshape(-1, BANDS, BAND)
    runs = runs.view(np.uint64)[:, :, 0]
    left, right = np.flatnonzero(outside), np.flatnonzero(inside)
    step = max(1, PAIRS // max(1, len(right)))
    for at in range(0, len(left), step):
        some = left[at : at + step, None]
        # Two members outside the common component meet twice; the larger id reports them.
        meet = (families[some] != families[right]) & (common[right] | (names[some] > names[right]))
        meet &= np.minimum(size[some], size[right]) >= np.maximum(size[some], size[right]) * similarity
        i, j = np.nonzero(meet)
        i, j = some[i, 0], right[j]
        first = (runs[i] == runs[j]).argmax(1) == band
        i, j = i[first], j[first]
        if len(i):
            likely = estimated_similarity(values[i], values[j], size[i].astype(float), size[j].astype(float)) >= similarity - MARGIN
            yield i[likely], j[likely]


def joining_links(table: pa.Table, similarity: float) -> Iterator[tuple[int, int]]:
    """Rows (i, j) of a unit whose full sets have the similarity and whose components no earlier link joined."""
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    _, family = np.unique(table.column("root").combine_chunks().to_numpy(zero_copy_only=False), return_inverse=True)
    percent = round(100 * similarity)
    for left, right in meetings(table, similarity):
        # Pairs come in order of their left row.
        for i, mates in zip(np.unique(left), np.split(right, np.flatnonzero(np.diff(left)) + 1)):
            mates = mates[family[mates] != family[i]]
            if not len(mates):
                continue
            sizes = np.array([len(sets[j]) for j in mates])
            theirs = np.concatenate([sets[j] for j in mates])
            at = np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)
            shared = np.add.reduceat(sets[i][at] == theirs, np.cumsum(sizes) - sizes, dtype=np.int64)
            for j in mates[100 * shared >= percent * (len(sets[i]) + sizes - shared)]:
                if family[j] != family[i]:
                    family[family == family[j]] = family[i]
                    yield i, j


def separate_links(sets: DataFrame, roots: DataFrame, texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Links (a, b) that join components of ``roots``, from comparing all bucket mates in different ones.

    One side of such a pair is outside the bucket's most common component.  So
    blocks of those outside meet blocks of all members, and a large component
    with few others in its buckets costs no more than its size.  A pair that
    shares several buckets is looked at in the first one.

    Registers tell which members have a likely partner at all.  Only those get
    their full sets, and are compared in the same blocks again.  A block returns
    no more links than join its components, however many of its pairs are alike.
    """
    placed = materialize(
        sets.join(roots, F.col("id") == F.col("member"), "left").select("id", "size", "registers", F.coalesce("root", "id").alias("root"))
    )
    rows = bucket_rows(placed, "id", "root", "size")
    blocks = lambda count, size: F.ceil(F.greatest(count / BLOCK, size / SHINGLES)).cast("int")
    # In smaller buckets everybody has met everybody as a leader.
    mixed_buckets = (
        rows.groupBy("bucket", "root")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("all"), F.sum("size").alias("size"), F.max(F.struct("n", "root", "size")).alias("most"))
        .filter((F.col("all") > LEADERS + 1) & (F.col("most.n") < F.col("all")))
        .select(
            "bucket",
            F.col("most.root").alias("common"),
            blocks(F.col("all"), F.col("size")).alias("all"),
            blocks(F.col("all") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("others"),
        )
    )
    members = materialize(rows.drop("size").join(mixed_buckets, "bucket"))
    # A unit is a block of those outside and a block of all members.  Who is in both blocks of it has one row there.
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    common = (F.col("root") == F.col("common")).alias("common")
    unit = F.xxhash64("bucket", "other", "any").alias("unit")
    columns = ["unit", "id", "band", "common", "outside", "inside"]
    outside = members.filter("root <> common").select("*", own("others").alias("other"), every("all").alias("any"))
    inside = members.select("*", own("all").alias("any"), every("others").alias("other")).filter((F.col("root") == F.col("common")) | (F.col("other") != own("others")))
    sides = outside.select(unit, "id", "band", common, F.lit(True).alias("outside"), (F.col("any") == own("all")).alias("inside")).unionByName(
        inside.select(unit, "id", "band", common, F.lit(False).alias("outside"), F.lit(True).alias("inside"))
    )
    by_unit = lambda rows: rows.join(placed, "id").repartition("unit").sortWithinPartitions("unit")

    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in units(batches):
            found = [np.unique(np.concatenate(pair)) for pair in meetings(table, similarity)]
            if found:
                yield from table.select(columns).take(pa.array(np.unique(np.concatenate(found)))).to_batches()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in units(batches):
            if pairs := list(joining_links(table, similarity)):
                ids = table.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(side)) for side in zip(*pairs)], names=["a", "b"])

    likely = materialize(by_unit(sides).select(*columns, "size", "registers", "root").mapInArrow(partnered, sides.schema))
    shingles = full_sets(wanted_texts(texts, likely.select("id").distinct()), shingle_words)
    id_type = sets.schema["id"].dataType
    return by_unit(likely.join(shingles, "id")).mapInArrow(links, T.StructType().add("a", id_type).add("b", id_type))


def wanted_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the given distinct ids, one row for each."""
    return materialize(maybe_in(texts, "id", ids).join(ids, "id").groupBy("id").agg(F.min("text").alias("text")))


def full_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles) with the sorted 64-bit hashes of a text's shingles."""
    schema = texts.select("id").schema.add("shingles", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [np.unique(shingle_hashes(word_hashes(t, lower=True), shingle_words)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=schema.names)

    return texts.mapInArrow(run, schema)


def verified_links(pairs: DataFrame, texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Pairs whose full shingle sets have at least the similarity."""
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"{name}_text"))
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "a_text"):
            linked = []
            for texts in zip(batch.column("a_text").to_pylist(), batch.column("b_text").to_pylist()):
                left, right = (np.unique(shingle_hashes(word_hashes(t, lower=True), shingle_words)) for t in texts)
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, pairs.schema)


def links_of(pairs: DataFrame, texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The verified ones of ``pairs``, whose texts are looked up in ``texts``."""
    # Only texts that are in a pair are read again; one row for each id.
    needed = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    return verified_links(pairs, wanted_texts(texts, needed), similarity, shingle_words)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """The group of every row of ``docs``: ``id_col``, n_shingles, component_id, kept.

    Shingles are runs of ``shingle_words`` lower-cased words; a shorter text is
    one shingle, and a text without words (or NULL) has none and is linked with
    nothing.  component_id is the smallest id reachable over links of at least
    ``similarity``, and kept marks its row.  Rows that repeat an id are one
    document.  Rows with a NULL id join the group of an equal text but never
    lead one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        sketched = materialize(sketches(texts, shingle_words))
        same = ["low", "high", "size"]
        sets = materialize(
            sketched.filter("size > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("id"), F.any_value("registers").alias("registers"))
        )
        pairs = materialize(likely_pairs(candidate_pairs(sets, similarity), sets, similarity))
        roots = components(links_of(pairs, texts, similarity, shingle_words))
        missed = materialize(separate_links(sets, roots, texts, similarity, shingle_words))
        if not missed.isEmpty():
            stars = roots.select(F.col("member").alias("a"), F.col("root").alias("b"))
            roots = components(stars.unionByName(missed))
    groups = sets.join(roots, F.col("id") == F.col("member"), "left").select(*same, F.coalesce("root", "id").alias("component_id"))
    return sketched.join(groups, same, "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )

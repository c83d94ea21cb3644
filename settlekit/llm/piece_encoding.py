"""SentencePiece encoding and decoding through a table of distinct chunks.

In a vocabulary whose pieces never continue past a white-space marker, the
pieces of a text are those of its marked words one after another.  So each
distinct marked word is segmented once, and the ids of a text are joined back
by position from the table.  The table lives in the Python worker and is
emptied when it holds ``TABLE_WORDS`` words, which bounds its memory and
changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from settlekit.llm.batches import slices

MARK = "▁"
TABLE_WORDS = 400_000
# Bytes of text that are cut into words at a time; as Python strings they take some ten times as much.
TEXT_BYTES = 1_000_000
# White-space markers and what follows them up to the next marker.
CHUNK = re.compile(" +[^ ]*")


class ChunkTable:
    """Ids and decoded text of every distinct marked word seen so far."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        crossing = re.compile(f"[^{MARK}]{MARK}")
        if any(crossing.search(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())):
            raise ValueError("the vocabulary has pieces that continue past a white-space marker")
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        # Decoded texts of the chunks that don't decode to themselves.
        self.changed: dict[str, str] = {}

    def add(self, chunks: list[str]) -> None:
        # The model puts one marker before a text itself.
        encoded = self.pieces.encode([c[1:] for c in chunks], num_threads=1)
        if " " in chunks:
            # One bare marker leaves no text to encode: the marker's own piece stands for it.
            encoded[chunks.index(" ")] = [self.pieces.piece_to_id(MARK)]
        self.rows.update(zip(chunks, range(len(self.rows), len(self.rows) + len(chunks))))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum())
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        # All chunks are decoded at once; one by one only if something doesn't come back as it was.
        if self.pieces.decode(flat) != "".join(chunks)[1:]:
            decoded = ((c, " " + self.pieces.decode(ids)) for c, ids in zip(chunks, encoded))
            self.changed.update((c, text) for c, text in decoded if c != text)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All ids in a row, where each text's ids end, and the decoded texts."""
        marked = [" " + t.replace(MARK, " ") if t else "" for t in texts]
        split = [CHUNK.findall(t) for t in marked]
        if len(self.rows) > TABLE_WORDS:
            self.clear()
        if new := set().union(*split) - self.rows.keys():
            self.add(list(new))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        text_ends = np.concatenate([[0], ends])[np.cumsum(counts)]
        if self.changed:
            marked = ["".join(self.changed.get(c, c) for c in chunks) for chunks in split]
        return ids, text_ends, [t[1:] for t in marked]


@lru_cache(maxsize=1)
def chunk_table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with token_ids (array<int>) and decoded_text of every row.

    ``model`` is the content of a SentencePiece model file.  Ids equal those of
    the library's ``encode`` without begin or end ids, and decoded_text its
    ``decode`` of them.  NULL counts as the empty text, which has no ids.
    """
    kept = [docs.schema[c] for c in keep]
    schema = T.StructType(
        [*kept, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded_text", T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model)
        for batch in slices(batches, "__text", TEXT_BYTES):
            ids, ends, decoded = table.encode(batch.column("__text").to_pylist())
            arrays = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, arrays, pa.array(decoded, pa.string())], names=schema.names)

    return docs.select(*keep, docs[text_col].alias("__text")).mapInArrow(run, schema)

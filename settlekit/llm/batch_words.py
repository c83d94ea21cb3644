"""The words of all texts of an Arrow array at once, hashed with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlekit.llm.word_hashes import run_hashes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """``data`` holds the texts' bytes with A-Z as a-z; a word lies between its start and end there."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def batch_words(texts: pa.Array, in_word: np.ndarray) -> Words:
    """Words of every text in order; ``in_word`` tells for each byte value whether it belongs to words.

    A line feed is put behind every text, so it must not belong to words.  NULL is an empty text.
    """
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", "").cast(pa.large_string())
    _, places, values = closed.buffers()
    edges = np.frombuffer(places, np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = _LOWER[np.frombuffer(values, np.uint8)[edges[0] : edges[-1]]] if len(closed) else np.zeros(0, np.uint8)
    inside = np.concatenate([[False], in_word[data], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    hashes = run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(edges - edges[0], starts, "right") - 1)

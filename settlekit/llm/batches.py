"""Arrow batches of bounded size for functions that work on whole texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# A slice holds about this many bytes of text; a single longer text is a slice of its own.
SLICE_BYTES = 4_000_000


def hand_back_memory() -> None:
    """Return what finished work took to the system: Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    # Only glibc has this; NumPy's arrays and Python's longer strings come from there.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python in jobs that run inside the block.

    Spark fills a batch before it hands it over, and with whole texts or sets in
    its rows a batch of the usual size takes much memory on both sides.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, min(rows, int(usual)) if int(usual) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds at most ``most`` bytes, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held + length > most and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < len(lengths):
            yield batch.slice(start)
    hand_back_memory()

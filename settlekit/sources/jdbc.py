"""Copying the ledger from an operational database into the lake with parallel reads.

Two ways to split the read into parallel queries:

* :func:`read_ledger_slices` (used by :func:`ledger_source_extract`): one
  query per slice of posting time.  A busy account's legs spread over its
  time slices, so no reading task holds one account's whole history.
* :func:`read_ledger_ranges`: ranges of account id, for tables where time is
  not indexed; an account holding a large share of the rows then sits in one
  range.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from settlekit import schemas

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]


def _reader(spark: SparkSession) -> DataFrameReader:
    """A reader that takes the database's times as they are, without a zone, like the lake's."""
    return spark.read.option("preferTimestampNTZ", "true")


def account_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest account id, computed by the database (one pushed-down query)."""
    query = f"(SELECT MIN(account_id) AS lo, MAX(account_id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_ledger_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The ledger table read by ``partitions`` parallel queries over ranges of account_id.

    Spark splits [lower, upper] into equal strides; rows outside the bounds
    (and NULL ids) fall into the first or last range, so no row is lost.
    Values are read unchanged and projected onto the ledger schema's column
    order.
    """
    properties = dict(properties or {})
    lower, upper = bounds or account_bounds(spark, url, table, properties)
    df = _reader(spark).jdbc(
        url,
        table,
        column="account_id",
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=partitions,
        properties=properties,
    )
    return df.select(*LEDGER_COLUMNS)


def _ts(value: datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def time_slice_predicates(start: datetime, end: datetime, step: timedelta = timedelta(hours=1)) -> list[str]:
    """WHERE clauses that together select every ledger row exactly once.

    One clause per ``[t, t + step)`` slice of ``created_at`` from ``start`` up
    to ``end``, one for times before ``start`` or from ``end`` on, and one for
    NULL times.
    """
    if step <= timedelta(0):
        raise ValueError("step must be positive")
    clauses = []
    t = start
    while t < end:
        nxt = min(t + step, end)
        clauses.append(f"created_at >= {_ts(t)} AND created_at < {_ts(nxt)}")
        t = nxt
    clauses.append(f"created_at < {_ts(start)} OR created_at >= {_ts(end)}")
    clauses.append("created_at IS NULL")
    return clauses


def read_ledger_slices(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: list[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The ledger table read by one parallel query per predicate (see :func:`time_slice_predicates`)."""
    df = _reader(spark).jdbc(url, table, predicates=predicates, properties=dict(properties or {}))
    return df.select(*LEDGER_COLUMNS)


def ledger_source_extract(
    spark: SparkSession,
    url: str,
    table: str,
    out_path: str,
    start: datetime,
    end: datetime,
    step: timedelta = timedelta(hours=1),
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the ledger into Parquet at ``out_path`` by slices of posting time and return the copy as read back.

    Every row is copied: rows outside ``start`` .. ``end`` and rows without a
    time come through their own two queries.
    """
    predicates = time_slice_predicates(start, end, step)
    read_ledger_slices(spark, url, table, predicates, properties).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schemas.LEDGER).parquet(out_path)

"""Session-level helpers: recommended settings, shared work folders, written intermediates."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for.  AQE re-plans joins at run time
# (broadcasting sides measured small, splitting skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Folders that materialize wrote in this process and nobody deleted yet; a passing() block of a thread has its own list.
_written: list[str] = []
_scope = threading.local()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are planned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  Only a local-mode session without either may fall
    back to a local temporary folder, since there every task shares one disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's reliable checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="settlekit-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    Used for intermediate results that several parts of a plan read (for
    example operation groups, read by every statement line builder): later
    readers scan the table, with column pruning and size statistics, instead
    of recomputing it, and a lost executor does not force recomputation from
    the ledger.  The plan runs once (a reliable RDD checkpoint would run it
    twice unless cached).  The table stays until :func:`remove_intermediates`.
    """
    path = work_dir(df.sparkSession, "materialized")
    getattr(_scope, "written", _written).append(path)
    # Written once and read soon, mostly from disks that shuffles also fill: zstd takes less room there than the default.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialize` wrote in this process.

    Call it once the results built on them are written: DataFrames that still
    read such a table can't be computed any more.
    """
    _delete(spark, _written)


def _delete(spark: SparkSession, written: list[str]) -> None:
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    while written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(written.pop())
        folder.getFileSystem(settings).delete(folder, True)


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside the block when it ends.

    For work that stores its result elsewhere and runs again and again, such as
    the micro-batches of a stream.
    """
    outer = getattr(_scope, "written", None)
    _scope.written = []
    try:
        yield
    finally:
        _delete(spark, _scope.written)
        if outer is None:
            del _scope.written
        else:
            _scope.written = outer

"""What reaches the scans, and what stays on disk."""

import os

import pytest
from conftest import data_dir
from golden import PERIOD, GoldenTables
from pyspark.sql import functions as F

from settlekit import jobs, runtime
from settlekit.operators import groups, statement
from settlekit.operators.lines import StatementInputs


@pytest.mark.parametrize(
    "job",
    [
        jobs.payout_lines_job,
        jobs.payout_refund_lines_job,
        jobs.transfer_lines_job,
        jobs.adjustment_lines_job,
        jobs.card_request_lines_job,
    ],
)
def test_single_builders_filter_every_ledger_scan(spark, capsys, job):
    job(spark, data_dir("sf0.001")).explain("formatted")
    scans = [part for part in capsys.readouterr().out.split("\n\n") if "ledger.parquet" in part]
    assert scans
    for scan in scans:
        assert "EqualTo(document_type," in scan or "EqualTo(leg_type," in scan


def test_only_own_intermediates_are_removed(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_written", [])
    other = runtime.work_dir(spark, "other")
    spark.range(3).write.parquet(other)
    table = runtime.materialize(spark.range(5))
    (folder,) = runtime._written
    assert table.count() == 5 and os.path.isdir(folder)
    runtime.remove_intermediates(spark)
    assert not os.path.exists(folder) and os.path.isdir(other)


def test_first_legs_pair_like_all_legs_but_few_are_shuffled(spark, capsys):
    # Made-up legs: ties, repeats, a second group whose first time meets a later leg of the first one, and a missing type.
    legs = spark.createDataFrame(
        [
            (1, "d", "ORDER", "d", "SALES", 1), (1, "d", "ORDER", "d", "FEE", 1), (1, "d", "ORDER", "d", "FEE", 1), (1, "d", "ORDER", "d", "TAX", 3),
            (1, "d", "ORDER", "x", "SALES", 3), (1, "d", None, "x", "SALES", 3), (2, "d", "ORDER", "d", "SALES", 5), (2, "d", "ORDER", "d", "FEE", 6),
        ],
        "account_id long, document_id string, document_type string, related_id string, leg_type string, second int",
    ).withColumn("created_at", F.timestamp_seconds("second"))
    legs = legs.select("*", *[F.lit(0).alias(c) for c in groups.OPENING_COLUMNS])
    found = legs.groupBy(*groups.GROUP_KEY).agg(F.min("created_at").alias("first_ts"))
    first, every = groups.first_legs(found, legs), groups.opening_legs(found, legs)
    assert first.columns != [] and sorted(map(repr, first.select(*every.columns).collect())) == sorted(map(repr, every.collect()))
    first.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_builders_share_no_label_so_their_lines_are_distinct(spark):
    lines = statement.union_lines(StatementInputs(GoldenTables(spark), *PERIOD))
    assert lines.count() == lines.distinct().count()
    # The distinct step is done for each builder, not over the union.
    assert lines._jdf.queryExecution().analyzed().getClass().getSimpleName() == "Union"

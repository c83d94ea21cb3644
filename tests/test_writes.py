"""Jobs that write: export, ingest, rate sheets, incremental refresh and the two streams."""

import csv
import glob
import os
import shutil
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from conftest import data_dir
from golden import GOLDEN_LEGS, GoldenTables
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.functions.money import signed_amount
from settlekit.plans.ingest import ledger_ingest
from settlekit.plans.refresh import statement_period_refresh
from settlekit.streaming import hold_alerts
from settlekit.streaming.coverage_stream import stream_payout_coverage
from settlekit.streaming.ledger_stream import new_legs, stream_ledger_ingest


def _profiles(spark):
    return spark.createDataFrame(
        [(1, "ACME_", "", "none", "USD", Decimal("1.00"))],
        "account_id bigint, prefix string, label_suffix string, fx_mode string, remitted_currency string,"
        " tolerance decimal(18,2)",
    )


def test_ledger_ingest_outcomes_add_up(spark, scratch_dir):
    folder = data_dir("odd")
    ledger = spark.read.parquet(os.path.join(folder, "ledger.parquet"))
    counts = {r.outcome: r.rows for r in ledger_ingest(
        spark, os.path.join(folder, "ledger.parquet"), spark.read.parquet(os.path.join(folder, "accounts.parquet")),
        scratch_dir,
    ).collect()}
    assert sum(counts.values()) == ledger.count()
    valid = spark.read.parquet(os.path.join(scratch_dir, "valid"))
    assert "posting_date" in valid.columns
    assert valid.count() == counts["valid"] == valid.distinct().count()
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert quarantine.where("outcome = 'duplicate'").count() == counts.get("duplicate", 0)


def test_refresh_recomputes_only_changed_months(spark, scratch_dir):
    july = [(30, 5, "ADJ9", "DISCRETIONARY", "DISCRETIONARY", None, "NC", "1.00", "229.70", "0", "0")]
    tables = GoldenTables(spark, GOLDEN_LEGS)
    tables.adjustments = spark.createDataFrame(
        [("ADJ1", 1, "Ajuste"), ("ADJ9", 1, None)], "adjustment_id string, account_id bigint, description string"
    )
    first = {(r.period, r.lines) for r in statement_period_refresh(tables, scratch_dir).collect()}
    assert first == {("2018-06-01", 10)}
    again = {(r.period, r.lines) for r in statement_period_refresh(tables, scratch_dir).collect()}
    assert again == first
    prints = os.path.join(scratch_dir, "fingerprints")
    june_files = sorted(glob.glob(os.path.join(scratch_dir, "statements", "period=2018-06-01", "*", "*.parquet")))
    july_legs = GoldenTables(spark, july).ledger.withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 30 DAYS"))
    tables.ledger = tables.ledger.unionByName(july_legs)
    later = {(r.period, r.lines) for r in statement_period_refresh(tables, scratch_dir).collect()}
    assert later == {("2018-06-01", 10), ("2018-07-01", 1)}
    # June's files were not rewritten.
    assert sorted(glob.glob(os.path.join(scratch_dir, "statements", "period=2018-06-01", "*", "*.parquet"))) == june_files
    assert os.path.isdir(prints)


def test_refresh_follows_a_leg_that_moves_to_another_month(spark, scratch_dir):
    legs = [(30, 5, "ADJ9", "DISCRETIONARY", "DISCRETIONARY", None, "NC", "1.00", "229.70", "0", "0")]
    tables = GoldenTables(spark, legs)
    tables.adjustments = spark.createDataFrame([("ADJ9", 1, None)], "adjustment_id string, account_id bigint, description string")
    june = tables.ledger
    found = lambda: [(r.period, r.lines) for r in statement_period_refresh(tables, scratch_dir).collect()]
    assert found() == [("2018-06-01", 1)]
    tables.ledger = june.withColumn("created_at", F.col("created_at") + F.expr("INTERVAL 60 DAYS"))
    assert found() == found() == [("2018-08-01", 1)]
    left = os.path.join(spark.conf.get("spark.checkpoint.dir"), "materialized-*")
    before = glob.glob(left)
    tables.ledger = june
    assert found() == [("2018-06-01", 1)] and glob.glob(left) == before


def _split_ledger(spark, folder, target, parts=4):
    ledger = spark.read.schema(schemas.LEDGER).parquet(os.path.join(folder, "ledger.parquet"))
    ledger.repartition(parts).write.parquet(os.path.join(target, "split"))
    return sorted(glob.glob(os.path.join(target, "split", "*.parquet")))


def test_ledger_stream_restart_neither_loses_nor_double_counts(spark, scratch_dir):
    folder = data_dir("odd")
    files = _split_ledger(spark, folder, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    accounts = spark.read.parquet(os.path.join(folder, "accounts.parquet"))
    out = os.path.join(scratch_dir, "out")
    for f in files[:2]:
        shutil.copy(f, landing)
    stream_ledger_ingest(spark, landing, accounts, out)
    for f in files[2:]:
        shutil.copy(f, landing)
    # The first file arrives again under another name: its rows are repeats.
    shutil.copy(files[0], os.path.join(landing, "again-" + os.path.basename(files[0])))
    totals = stream_ledger_ingest(spark, landing, accounts, out)
    ledger = spark.read.parquet(os.path.join(folder, "ledger.parquet"))
    expected = (
        ledger.where("created_at IS NOT NULL AND amount IS NOT NULL AND direction IN ('NC', 'ND')")
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .distinct()
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum(signed_amount()).alias("net"), F.max("created_at").alias("last"))
    )
    got = {r.account_id: (r.legs, r.net, r.last_created_at) for r in totals.collect()}
    assert got == {r.account_id: (r.legs, r.net, r.last) for r in expected.collect()}


def test_new_legs_drops_earlier_repeats_null_safe_and_keeps_a_replayed_batch(spark, scratch_dir):
    from datetime import datetime

    def legs(rows):
        full = [
            (a, d, "ORDER", None, "SALES", desc, "NC", Decimal(v), None, None, None, datetime(2024, 1, day, 9))
            for a, d, desc, v, day in rows
        ]
        return spark.createDataFrame(full, schemas.LEDGER)

    stored_dir = os.path.join(scratch_dir, "legs")
    first = legs([(1, "t1", None, "5.00", 2), (1, "t2", "x", "7.00", 3)])
    new_legs(first, None, 0).withColumn("batch_id", F.lit(0)).write.partitionBy(
        "batch_id", "posting_date"
    ).parquet(stored_dir)
    stored = spark.read.parquet(stored_dir)
    # Batch 1 repeats t1 (NULL description included) twice and brings t3.
    second = legs([(1, "t1", None, "5.00", 2), (1, "t1", None, "5.00", 2), (1, "t3", None, "1.00", 2)])
    assert [r.document_id for r in new_legs(second, stored, 1).collect()] == ["t3"]
    # Replaying batch 0 itself: its own stored rows do not count as earlier.
    assert sorted(r.document_id for r in new_legs(first, stored, 0).collect()) == ["t1", "t2"]
    # Same row but another amount is a different leg.
    other = legs([(1, "t2", "x", "7.01", 3)])
    assert new_legs(other, stored, 1).count() == 1


def _ledger(spark, rows):
    """Made-up legs: (account, document, type, leg type, direction, amount, time)."""
    names = [f.name for f in schemas.LEDGER.fields]
    given = ["account_id", "document_id", "document_type", "leg_type", "direction", "amount", "created_at"]
    frame = spark.createDataFrame(rows, "account_id long, document_id string, document_type string, leg_type string,"
                                  " direction string, amount string, created_at string")
    return frame.select(*[(F.col(n) if n in given else F.lit(None)).cast(schemas.LEDGER[n].dataType).alias(n) for n in names])


def test_ingest_of_a_clean_and_of_a_bad_ledger(spark, scratch_dir):
    accounts = spark.createDataFrame([(1,)], "account_id long")
    good = (1, "a", "ORDER", "SALES", "NC", "5.00", "2024-01-02 00:00:00")
    for name, row, outcome in [("good", good, "valid"), ("bad", (*good[:4], "xx", *good[5:]), "bad_direction")]:
        path = os.path.join(scratch_dir, name)
        _ledger(spark, [row]).write.parquet(path)
        counts = ledger_ingest(spark, path, accounts, os.path.join(scratch_dir, name + "-out"))
        assert [tuple(r) for r in counts.collect()] == [(outcome, 1)]


def test_coverage_stream_without_payouts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "ledger.parquet")
    _ledger(spark, [(1, "a", "ORDER", "SALES", "NC", "5.00", "2024-01-02 00:00:00")]).write.parquet(source)
    accounts = spark.createDataFrame([(1,)], "account_id long")
    orders = spark.createDataFrame([], schemas.TABLES["payout_orders"])
    assert stream_payout_coverage(spark, source, accounts, orders, os.path.join(scratch_dir, "out")).collect() == []


def test_hold_alerts_survive_restarts_and_go_with_a_late_release(spark, scratch_dir):
    """Made-up holds: two are still held after 30 days; the release of one, posted in time, arrives last."""
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    accounts = spark.createDataFrame([(1, "A", "BRL")], schemas.ACCOUNTS)

    def arrive(*legs):
        rows = [(1, doc, "ORDER", None, kind, None, "NC", Decimal(amount), None, None, None, datetime(2024, 1, 1) + timedelta(days=day)) for doc, kind, amount, day in legs]
        spark.createDataFrame(rows, schemas.LEDGER).coalesce(1).write.mode("append").parquet(landing)
        return sorted((r.document_id, float(r.outstanding)) for r in hold_alerts.stream_hold_alerts(spark, landing, accounts, out).collect())

    held = [("a", "RESERVE_FUND", 10, 0), ("b", "RESERVE_FUND", 20, 1), ("b", "RELEASE_RESERVE_FUND", 5, 2)]
    assert arrive(*held) == []
    assert arrive(("c", "SALES", 1, 30)) == [("a", 10.0)]
    assert arrive(*held, ("c", "SALES", 1, 90)) == [("a", 10.0), ("b", 15.0)]
    assert arrive(("a", "RELEASE_RESERVE_FUND", 10, 30), ("b", "RELEASE_RESERVE_FUND", 15, 32)) == [("b", 15.0)]


def test_many_small_files_are_one_micro_batch(spark, scratch_dir):
    """Made-up legs in nine files; the legs of a date end up in few files again."""
    source, accounts = os.path.join(scratch_dir, "ledger.parquet"), spark.createDataFrame([(1, "A", "BRL")], schemas.ACCOUNTS)
    rows = [(1, f"d{i}", "ORDER", "RESERVE_FUND", "NC", "5.00", f"2024-0{1 + i % 3}-02 00:00:00") for i in range(90)]
    _ledger(spark, rows).repartition(9).write.parquet(source)
    orders = spark.createDataFrame([], schemas.TABLES["payout_orders"])
    runs = {"ingest": (stream_ledger_ingest, ()), "coverage": (stream_payout_coverage, (orders,)), "alerts": (hold_alerts.stream_hold_alerts, ())}
    found = {name: run(spark, source, accounts, *more, os.path.join(scratch_dir, name)).count() for name, (run, more) in runs.items()}
    assert found == {"ingest": 1, "coverage": 0, "alerts": 30}
    for name in runs:
        assert len(glob.glob(os.path.join(scratch_dir, name, "checkpoint", "commits", "[0-9]*"))) == 1
    assert len(glob.glob(os.path.join(scratch_dir, "ingest", "legs", "*", "*", "*.parquet"))) <= 3 * 8


def test_intermediate_tables_take_little_room(spark):
    """Made-up documents: the written table is smaller than with the session's usual compression."""
    from settlekit.runtime import materialize

    rows = spark.range(50_000, numPartitions=1).selectExpr("id", "concat('order ', id * 7919 % 50000, ' of the customer') AS text")
    stored = materialize(rows)
    assert stored.count() == 50_000
    folder = tempfile.mkdtemp(prefix="settlekit-case-")
    rows.write.parquet(os.path.join(folder, "usual"))
    size = lambda paths: sum(os.path.getsize(path) for path in paths)
    written = [path.removeprefix("file://") for path in stored.inputFiles()]
    assert size(written) < 0.8 * size(glob.glob(os.path.join(folder, "usual", "*.parquet")))

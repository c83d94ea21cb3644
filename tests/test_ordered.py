"""Bucketed running sums and carried values against a plain per-key computation."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from settlekit.operators.ordered import prior_values, running_sums, time_bucket


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # One hot key holds most rows; times collide often; some times are NULL.
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 9)
        ts = None if rnd.random() < 0.02 else base + timedelta(minutes=rnd.randint(0, 5000))
        value = None if rnd.random() < 0.1 else rnd.randint(-5, 5)
        rows.append((key, ts, i, value))
    return rows


def _brute(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or datetime.min, r[2]))
    sums, prev, last = {}, {}, {}
    totals, carried = {}, {}
    for key, ts, i, value in ordered:
        totals[i] = sums.get(key, 0) + (value or 0)
        sums[key] = totals[i]
        carried[i] = last.get(key)
        if value is not None:
            last[key] = value
        prev[i] = prev.get(("k", key))
        prev[("k", key)] = i
    return totals, carried, prev


def test_running_sums_and_prior_values_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, i bigint, v int").repartition(5)
    order = [F.col("ts").asc_nulls_last(), F.col("i")]
    summed = running_sums(df, ["k"], time_bucket("ts"), order, {"total": F.col("v")})
    carried = prior_values(
        df, ["k"], time_bucket("ts"), order, {"last_v": F.col("v"), "prev": F.struct(F.col("i").alias("i"))}
    )
    totals, last, prev = _brute(rows)
    assert {r.i: r.total for r in summed.collect()} == totals
    got = {r.i: (r.last_v, None if r.prev is None else r.prev.i) for r in carried.collect()}
    assert got == {i: (last[i], prev[i]) for i in totals}


def test_results_do_not_depend_on_partitioning(spark):
    rows = _rows(seed=11, n=800)
    order = [F.col("ts").asc_nulls_last(), F.col("i")]
    results = []
    for parts in (1, 3, 16):
        df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, i bigint, v int").repartition(parts)
        out = running_sums(df, ["k"], time_bucket("ts", "minute"), order, {"total": F.col("v")})
        results.append(sorted((r.i, r.total) for r in out.collect()))
    assert results[0] == results[1] == results[2]

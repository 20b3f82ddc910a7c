"""Operators against brute-force versions on small, partly adversarial inputs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from segmint.operators.ordering import positions, running_totals
from segmint.operators.sequences import gap_sessions, running_count
from segmint.operators.stats import exact_quantiles, unpivot


def test_running_totals_match_brute_force(spark):
    rng = random.Random(7)
    # One hot group holds most rows and many ties.
    rows = [(i, "hot" if i % 4 else f"g{i % 3}", rng.choice([1, 2, 2, 3, 5])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, grp string, v long")
    for buckets in (1, 3, 8):
        out = running_totals(df, [F.col("v").desc(), F.col("id").asc()],
                             {"pos": F.lit(1).cast("long"), "cum": F.col("v")}, ["grp"], buckets)
        got = {r.id: (r.pos, r.cum) for r in out.collect()}
        for g in {r[1] for r in rows}:
            members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))
            cum = 0
            for i, r in enumerate(members, 1):
                cum += r[2]
                assert got[r[0]] == (i, cum)


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") % 7)
    out = positions(df, [F.xxhash64(F.lit(3), F.col("id")).asc(), F.col("id").asc()], "p", buckets=5)
    assert sorted(r.p for r in out.collect()) == list(range(1, 1001))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.integers(0, 5, 200), [100.0, 3.5]]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    q = exact_quantiles(unpivot(df, [], ["x"]), ["column_name"], "value",
                        {"a": 0.25, "b": 0.5, "c": 0.75, "d": 0.9}).collect()[0]
    expected = np.percentile(vals, [25, 50, 75, 90])
    assert np.allclose([q.a, q.b, q.c, q.d], expected)


def test_gap_sessions_match_single_window(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(400):
        t += rng.choice([1, 30, 59, 60, 61, 200]) * 60_000_000
        rows.append(("hot" if i % 5 else "cold", t, f"s{rng.randint(0, 3)}"))
    df = spark.createDataFrame(rows, "device_id string, us long, screen string")
    out = gap_sessions(df, ["device_id"], "us", ["screen"], 60, bucket_seconds=600)
    got = sorted((r.device_id, r.us, r.screen, r.session_number) for r in out.collect())
    expected = []
    for dev in ("hot", "cold"):
        seq = sorted([r for r in rows if r[0] == dev], key=lambda r: (r[1], r[2]))
        n, prev = 0, None
        for r in seq:
            if prev is None or r[1] - prev > 60 * 60_000_000:
                n += 1
            prev = r[1]
            expected.append((dev, r[1], r[2], n))
    assert got == sorted(expected)


def test_tied_rows_share_a_running_count(spark):
    rows = [("d", 0, 1, 1), ("d", 0, 5, 0), ("d", 0, 5, 1), ("d", 0, 5, 0), ("d", 1, 9, 1)]
    df = spark.createDataFrame(rows, "device_id string, _seq_bucket long, us long, starts long")
    out = running_count(df, ["device_id"], ["us"], F.col("starts"), "n")
    assert sorted((r.us, r.n) for r in out.collect()) == [(1, 1), (5, 2), (5, 2), (5, 2), (9, 3)]

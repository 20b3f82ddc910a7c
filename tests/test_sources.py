"""Shard-family reads and report formatting helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from segmint.functions.formatting import label_levels, percent_text, round_half_even
from segmint.sources.tables import scan_shards


def test_scan_shards_reads_only_the_range(spark):
    root = tempfile.mkdtemp(prefix="shards-")
    for day in ("20260301", "20260302", "20260305"):
        spark.createDataFrame([(day,)], "v string").write.parquet(os.path.join(root, f"events_{day}"))
    df = scan_shards(spark, root, "events", dt.date(2026, 3, 2), dt.date(2026, 3, 5), schema=None)
    got = sorted((r.v, r.shard_date.isoformat()) for r in df.collect())
    assert got == [("20260302", "2026-03-02"), ("20260305", "2026-03-05")]


def test_formatting_helpers(spark):
    df = spark.createDataFrame([(0, 0.84126), (1, 0.125)], "code int, share double")
    out = df.select(label_levels(F.col("code"), {0: "no", 1: "yes"}).alias("l"),
                    round_half_even(F.col("share"), 2).alias("r"), percent_text(F.col("share")).alias("p")).collect()
    assert [(r.l, r.r, r.p) for r in out] == [("no", 0.84, "84.13%"), ("yes", 0.12, "12.50%")]

"""Written tables keep what earlier results read; readers see complete versions only."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pytest

from segmint import jobs
from segmint.plans.pipeline import ShopPipeline
from segmint.sources.sinks import latest_version, new_version, publish


@pytest.fixture()
def folder(data_root, tmp_path):
    """An input folder of its own, so that no saved model or log exists for it yet."""
    target = tmp_path / "shop"
    shutil.copytree(os.path.join(data_root, "sf0.001"), target)
    return str(target)


def test_rebuild_keeps_earlier_result_readable(spark, folder):
    first = jobs.run_training_set(spark, folder)
    ShopPipeline.forget()
    second = jobs.run_training_set(spark, folder)
    assert first.exceptAll(second).isEmpty()
    assert second.exceptAll(first).isEmpty()


def test_only_published_versions_are_read(spark, tmp_path):
    root = str(tmp_path / "table")
    assert latest_version(spark, root) is None
    done, unfinished = new_version(root), new_version(root)
    spark.range(3).write.parquet(done)
    publish(spark, done)
    spark.range(5).write.parquet(unfinished)
    assert spark.read.parquet(latest_version(spark, root)).count() == 3


def test_scoring_needs_a_saved_model(spark, folder):
    with pytest.raises(FileNotFoundError):
        jobs.score_day(spark, folder, dt.date(2026, 4, 30))


def test_reset_undoes_the_logged_activation_only(spark, folder):
    log = new_version(ShopPipeline(spark, folder).path("activation_log"))
    # Ids made up for the test, with a blank and an unreadable line.
    spark.createDataFrame([("7",), ("",), ("not an id",), ("3",)], "value string").coalesce(1).write.text(log)
    publish(spark, log)
    payloads = [r.asDict() for r in jobs.run_audience_reset(spark, folder).collect()]
    assert [int(x) for p in payloads for x in re.findall(r"\d+", p["payload"])] == [7, 3]


def test_stream_reads_tables_stored_as_folders(spark, folder, tmp_path):
    parts = tmp_path / "parts"
    for name in ("app_events", "web_sessions"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    whole = jobs.run_device_access_stream(spark, folder)
    dealt = jobs.run_device_access_stream(spark, str(parts))
    assert whole.count() > 0
    assert whole.exceptAll(dealt).isEmpty()
    assert dealt.exceptAll(whole).isEmpty()

"""The saved production model: reload gives the same scores; daily scoring replaces only its day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from segmint import jobs
from segmint.plans import models
from segmint.plans.pipeline import ShopPipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_reloaded_model_gives_same_probabilities(spark, folder):
    out = {r.device_id: r.probability for r in jobs.run_model_training(spark, folder).collect()}
    path = f"{jobs.saved_model(spark, folder)}/model"
    training = ShopPipeline(spark, folder).training_set().where(F.col("device_id").isin(list(out)))
    scored = models.score_with_saved(PipelineModel.load(path), training)
    again = {r.device_id: r._p for r in scored.collect()}
    assert set(again) == set(out)
    assert all(abs(again[k] - out[k]) < 1e-9 for k in out)
    assert all(0.0 <= v <= 1.0 for v in out.values())


def test_daily_scoring_replaces_only_its_day(spark, folder):
    day, other = dt.date(2026, 4, 30), dt.date(2026, 4, 29)
    first = jobs.run_daily_scoring(spark, folder, day)
    n = first.count()
    jobs.run_daily_scoring(spark, folder, other)
    again = jobs.run_daily_scoring(spark, folder, day)
    assert again.count() == n
    table = spark.read.parquet(ShopPipeline(spark, folder).path("predictions"))
    assert table.where(F.col("run_date") == F.lit(other)).count() == \
        ShopPipeline(spark, folder).scoring_set(other).count()
    keys = sorted(((r.device_id, r.push_id) for r in again.collect()), key=str)
    expected = sorted(((r.device_id, r.push_id) for r in ShopPipeline(spark, folder).scoring_set(day).collect()), key=str)
    assert keys == expected
    assert again.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0


def test_monitoring_scores_each_day_like_a_run_for_that_day(spark, folder):
    jobs.run_daily_scoring(spark, folder)
    days = {r.run_date: r for r in jobs.run_prediction_monitoring(spark, folder).collect()}
    assert all((r.retained is None) == (r.run_date > dt.date(2026, 4, 23)) and r.predicted <= r.devices for r in days.values())
    scored = lambda df, day: sorted(tuple(r)[:1] + tuple(r)[3:] for r in df.where(F.col("run_date") == F.lit(day)).collect())
    for day in (dt.date(2026, 4, 2), dt.date(2026, 4, 30)):
        together = scored(jobs.score_days(spark, folder, dt.date(2026, 4, 1), dt.date(2026, 4, 30)), day)
        assert together == scored(jobs.score_day(spark, folder, day), day)
        assert days[day].devices == len({r[0] for r in together}) if together else day not in days


def test_monitoring_without_a_saved_model_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.run_prediction_monitoring(spark, str(tmp_path))

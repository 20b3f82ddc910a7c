"""Refreshing the retention model: the measures, the choice between both models, and the versions left behind."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel

from segmint import jobs
from segmint.plans import models, refresh
from segmint.plans.pipeline import ShopPipeline


def test_quality_counts_certain_mistakes_and_ignores_row_order(spark):
    # Made-up probabilities, among them one certain mistake, an exact half and repeated rows.
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 1.0), (1, 0.3), (1, 0.3), (0, 0.1)]
    df = spark.createDataFrame(rows, "retained int, _p double")
    found = refresh.model_quality(df).first()
    loss = sum(-math.log(max(p if y else 1 - p, 1e-15)) for y, p in rows) / len(rows)
    assert (found.test_rows, found.accuracy) == (7, 3 / 7)
    assert found.log_loss == pytest.approx(loss, abs=1e-12)
    assert refresh.model_quality(df.repartition(5)).first() == found
    assert tuple(refresh.model_quality(df.limit(0)).first()) == (0, None, None)


def test_saved_model_stays_unless_the_refreshed_loses_less():
    assert refresh.refreshed_is_better(0.7, 0.6)
    assert not any(refresh.refreshed_is_better(*pair) for pair in ((0.6, 0.7), (0.6, 0.6), (None, None)))


def test_refresh_keeps_the_better_model_and_both_versions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    saved = jobs.train_production_model(spark, folder)
    held_out = {r.device_id for r in jobs.run_model_training(spark, folder).collect()}
    found = {r.model: r for r in jobs.run_model_refresh(spark, folder, rounds=5).collect()}
    current = jobs.current_model(spark, folder)
    assert sum(r.kept for r in found.values()) == 1
    assert (current == saved) == found["saved"].kept
    assert jobs.saved_model(spark, folder) == saved

    known = ShopPipeline(spark, folder).training_set(dt.date(2026, 3, 1), dt.date(2026, 4, 24))
    later = models.split_random(known).where("split = 'test'")
    assert held_out <= {r.device_id for r in later.collect()}
    scored = models.score_with_saved(PipelineModel.load(f"{saved}/model"), later).collect()
    loss = [-math.log(max(r._p if r.retained else 1 - r._p, 1e-15)) for r in scored]
    assert len(scored) == found["saved"].test_rows == found["refreshed"].test_rows == later.count()
    assert found["saved"].log_loss == pytest.approx(sum(loss) / len(loss), abs=1e-9)
    assert {r.model: r for r in jobs.run_model_refresh(spark, folder, rounds=5).collect()} == found


def test_refresh_without_a_saved_model_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.run_model_refresh(spark, str(tmp_path))

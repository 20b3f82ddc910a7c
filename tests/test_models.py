"""Model jobs: splits, folds, fitted-model laws and persistence.

Learners run with small round counts here; the production defaults are
exercised by the full jobs.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from segmint import jobs
from segmint.plans import evaluate, models


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return jobs._preprocessed(spark, os.path.join(data_root, "sf0.01")).cache()


def test_split_random_law(rows):
    n = rows.count()
    s = models.split_random(rows, 42, 0.2)
    test = s.where("split = 'test'").count()
    assert s.count() == n
    assert abs(test - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1
    again = models.split_random(rows.repartition(3), 42, 0.2)
    assert sorted(map(tuple, s.select("device_id", "split").collect())) == \
        sorted(map(tuple, again.select("device_id", "split").collect()))


def test_split_exact_counts(rows):
    n = rows.count()
    s = models.split_exact(rows, 42)
    assert sorted(r.position for r in s.collect()) == list(range(1, n + 1))
    assert s.where("split = 'train'").count() == math.floor(0.8 * n)


def test_stratified_folds_balance(rows):
    f = models.stratified_folds(rows, 5, 42)
    sizes = f.groupBy("retained", "fold").count().collect()
    for cls in (0, 1):
        counts = [r["count"] for r in sizes if r.retained == cls]
        assert max(counts) - min(counts) <= 1


def _planted(spark, rows, n=600):
    """Cohort rows with a planted signal: retention follows session_count (made up for the test)."""
    import random
    rng = random.Random(5)
    cols = [c for c in rows.columns if c not in ("device_id", "retained")]
    out = []
    for i in range(n):
        sessions = rng.randint(0, 8)
        retained = int(rng.random() < 0.15 + 0.09 * sessions)
        vals = {c: float(rng.randint(0, 3)) for c in cols}
        vals["session_count"] = float(sessions)
        out.append((f"dev{i}", retained, *[vals[c] for c in cols]))
    return spark.createDataFrame(out, rows.select("device_id", "retained", *cols).schema)


def test_boosted_trees_beat_chance_and_reload(spark, rows):
    s = models.split_random(_planted(spark, rows), 42, 0.2)
    train, test = s.where("split = 'train'"), s.where("split = 'test'")
    m = models.fit_classifier(train, models.gbt(20, 5, 42))
    scored = models.score_rows(m, test)
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = evaluate.roc_auc(scored.select(F.col("retained").alias("truth"), "score")).collect()[0].auc
    assert auc >= 0.55
    path = tempfile.mkdtemp(prefix="model-")
    m.write().overwrite().save(path)
    again = models.score_rows(PipelineModel.load(path), test)
    a = {r.device_id: r.score for r in scored.collect()}
    b = {r.device_id: r.score for r in again.collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_log_loss_per_round_matches_probabilities(spark, rows):
    s = models.split_random(rows, 42, 0.2)
    train, test = s.where("split = 'train'"), s.where("split = 'test'")
    m = models.fit_classifier(train, models.gbt(5, 3, 42))
    curve = models._log_loss_per_round(m.stages[-1], m.stages[0].transform(models._labelled(test)))
    scored = models.score_rows(m, test).collect()
    direct = sum(-math.log(r.score if r.retained == 1 else 1 - r.score) for r in scored) / len(scored)
    assert curve[-1] == pytest.approx(direct, rel=1e-6)


def test_grid_search_chooses_one(spark, rows):
    s = models.split_random(rows, 42, 0.2).where("split = 'train'")
    folds = models.stratified_folds(s, 3, 42)
    g = models.grid_search(s, folds, (3, 5), (2, 3)).collect()
    assert sum(r.chosen for r in g) == 1
    assert all(r.mean_log_loss > 0 and math.isfinite(r.mean_log_loss) for r in g)
    best = min(g, key=lambda r: (r.mean_log_loss, r.rounds, r.max_depth))
    assert best.chosen


def test_training_uses_no_more_tasks_than_cores_or_memory_need():
    assert [models.training_tasks(rows, 12) for rows in (0, 19_999, 100_000, 2_000_000, 60_000_000)] == [1, 1, 5, 12, 120]

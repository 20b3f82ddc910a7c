"""Preprocessing stages, stand-in evaluation rules and their persistence."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel

from segmint.plans import evaluate, preprocess


def test_outlier_rule_drops_rare_value_and_keeps_constant(spark):
    df = spark.createDataFrame([(f"d{i}", 1.0 if i == 19 else 0.0, 5.0) for i in range(20)],
                               "device_id string, x double, c double")
    model = preprocess.OutlierTest(columns=["x", "c"]).fit(df)
    kept = model.transform(df).where("NOT outlier")
    assert kept.count() == 19 and kept.where("x = 1").count() == 0


@pytest.mark.parametrize("views,total,ratio", [(0, 0, 0.0), (2, 0, 0.0), (1, 4, 0.25), (None, 3, 0.0)])
def test_first_party_ratio(spark, views, total, ratio):
    df = spark.createDataFrame([("d", views, total)], "device_id string, first_party_views long, cat_total long")
    assert preprocess.first_party_ratio(df).collect()[0].tt_ratio == ratio


def test_category_index_is_sorted_and_reused(spark):
    df = spark.createDataFrame([("a", "first_time"), ("b", "access_before"), ("c", None)],
                               "device_id string, visitor_type string")
    out = {r.device_id: r.visitor_type_index for r in preprocess.encode_visitor_type(df).collect()}
    assert out == {"a": 1.0, "b": 0.0, "c": None}


def test_preprocessing_saves_and_reloads(spark, data_root):
    import os
    from segmint import jobs
    training = jobs._training(spark, os.path.join(data_root, "sf0.001"))
    model, rows = preprocess.fit_preprocessing(training)
    path = tempfile.mkdtemp(prefix="prep-")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(training)
    a = sorted(map(tuple, preprocess.preprocessed_columns(model.transform(training)).collect()))
    b = sorted(map(tuple, preprocess.preprocessed_columns(again).collect()))
    assert a == b


def test_inclusive_threshold(spark):
    df = spark.createDataFrame([("d", 1, 0.35)], "device_id string, truth int, score double")
    assert evaluate.apply_threshold(df, 0.35, True).collect()[0].prediction == 1
    assert evaluate.apply_threshold(df, 0.35, False).collect()[0].prediction == 0


def test_auc_ties_and_missing_class(spark):
    tied = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.5)], "truth int, score double")
    assert evaluate.roc_auc(tied).collect()[0].auc == 0.5
    one = spark.createDataFrame([(1, 0.2), (1, 0.9)], "truth int, score double")
    assert evaluate.roc_auc(one).collect()[0].auc is None
    mixed = spark.createDataFrame([(1, 0.9), (0, 0.1), (1, 0.4), (0, 0.4)], "truth int, score double")
    assert evaluate.roc_auc(mixed).collect()[0].auc == pytest.approx(0.875)


def test_histogram_puts_one_in_last_bin(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.05,)], "score double")
    h = {r.bin: r.devices for r in evaluate.score_histogram(df).collect()}
    assert h[20] == 1 and h[1] == 1 and h[2] == 1 and sum(h.values()) == 3

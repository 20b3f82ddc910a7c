"""The radial kernel on rings of two classes, made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from segmint.plans.evaluate import roc_auc
from segmint.plans.kernel import radial_features, radial_svm_scores


def test_products_of_features_approach_the_kernel(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "i int, p array<double>")
    found = np.array([r[1] for r in sorted(df.select("i", radial_features(F.col("p"), 3, 0.3, 4000, 7)).collect())])
    exact = np.exp(-0.3 * ((points[:, None] - points[None]) ** 2).sum(axis=2))
    assert abs(found @ found.T - exact).max() < 0.08


def test_rings_need_the_radial_form(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        angle, inner = rng.uniform(0, 2 * math.pi), i % 2
        radius = rng.gauss(1 if inner else 3, 0.2)
        rows.append((f"d{i}", inner, radius * math.cos(angle), radius * math.sin(angle)))
    df = spark.createDataFrame(rows, "device_id string, retained int, x double, y double").coalesce(1)
    train, test = df.where("int(substr(device_id, 2)) < 450"), df.where("int(substr(device_id, 2)) >= 450")
    auc = lambda scored: roc_auc(scored.select(F.col("retained").alias("truth"), "score")).first().auc
    radial = radial_svm_scores(train, test, ["x", "y"], "device_id", "retained")
    flat = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    linear = LinearSVC(labelCol="retained").fit(flat.transform(train)).transform(flat.transform(test)).withColumn("score", vector_to_array("rawPrediction")[1])
    assert auc(radial) > 0.99 and auc(linear) < 0.7
    assert radial.where("prediction <> retained").count() <= 3
    assert sorted(radial.collect()) == sorted(radial_svm_scores(train, test, ["x", "y"], "device_id", "retained").collect())

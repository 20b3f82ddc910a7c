"""Pruning of a fitted tree and feature drift against brute force, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from segmint.plans import evaluate, models
from segmint.plans.drift import feature_drift
from segmint.plans.preprocess import model_features
from segmint.plans.pruning import Node, best_subtree


def _grown(rng, depth):
    if depth == 0 or rng.random() < 0.2:
        return Node(rng.randrange(12), rng.randrange(12))
    low, high = _grown(rng, depth - 1), _grown(rng, depth - 1)
    return Node(low.negatives + high.negatives, low.positives + high.positives, 0, 0.5, low, high)


def _forms(node):
    """Errors and splits of every subtree from ``node``."""
    yield node.wrong, 0
    if node.low is not None:
        for a, b in itertools.product(_forms(node.low), _forms(node.high)):
            yield a[0] + b[0], a[1] + b[1] + 1


def _size(node):
    return (node.wrong, 0) if node.low is None else tuple(a + b + c for a, b, c in zip(_size(node.low), _size(node.high), (0, 1), strict=True))


@pytest.mark.parametrize("complexity", [0.001, 0.05, 0.25])
def test_no_subtree_is_better_than_the_pruned_one(complexity):
    rng = random.Random(3)
    for _ in range(60):
        root = _grown(rng, 3)
        # Whole thousandths keep the costs exact.
        cost = lambda form: (1000 * form[0] + round(1000 * complexity) * root.wrong * form[1], form[1])
        assert cost(_size(best_subtree(root, complexity))) == min(map(cost, _forms(root)))


def _cohort(spark, n=500):
    rng = random.Random(8)
    names = model_features()
    rows = [(f"d{i}", *[float(rng.randrange(12)) for _ in names]) for i in range(n)]
    df = spark.createDataFrame(rows, ["device_id", *names])
    return df.withColumn("retained", (F.col("search_total") > 5.5).cast("int"))


def test_learners_find_a_plain_rule(spark):
    split = models.split_random(_cohort(spark), 42, 0.2)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    boosted = models.score_rows(models.fit_classifier(train, models.gbt(5, 9)), test)
    for scored in (models.pruned_tree_scores(train, test), boosted):
        assert evaluate.roc_auc(scored.select(F.col("retained").alias("truth"), "score")).first().auc >= 0.9
        assert scored.where("prediction <> int(score > 0.5)").count() == 0 and scored.count() == test.count()
    one_class = train.withColumn("retained", F.lit(0))
    assert {r.score for r in models.pruned_tree_scores(one_class, test).collect()} == {0.0}


def test_drift_matches_brute_force(spark):
    rng = random.Random(2)
    a = [(float(rng.randrange(5)), rng.random(), 1.0, 1.0) for _ in range(40)]
    b = [(float(rng.randrange(3, 9)), rng.random(), 1.0, 2.0) for _ in range(25)]
    names = ["w", "x", "same", "apart"]
    found = {r.feature: tuple(r)[1:] for r in feature_drift(spark.createDataFrame(a, names), spark.createDataFrame(b, names), names).collect()}
    for i, name in enumerate(names):
        left, right = [r[i] for r in a], [r[i] for r in b]
        share = lambda rows, x: sum(v <= x for v in rows) / len(rows)
        gap = max(abs(share(left, x) - share(right, x)) for x in left + right)
        assert found[name] == pytest.approx((sum(left) / 40, sum(right) / 25, gap))
    assert found["same"][2] == 0 and found["apart"][2] == 1


def test_drift_of_empty_cohorts(spark):
    some = spark.createDataFrame([(1.0,), (3.0,)], ["x"])
    assert [tuple(r) for r in feature_drift(some, some.limit(0), ["x"]).collect()] == [("x", 2.0, None, None)]
    assert [tuple(r) for r in feature_drift(some.limit(0), some.limit(0), ["x"]).collect()] == [("x", None, None, None)]

"""Retention models: splits, folds, training, tuning, scoring and model reports.

All learners are MLlib estimators. Independent fits (cross-validation
folds, grid settings) are submitted from a thread pool, as
``CrossValidator(parallelism=...)`` does, so the cluster runs them side by
side. The saved production model is one ``PipelineModel``: the fitted
preprocessing stages followed by the vector assembler and the classifier.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.operators.ordering import attach_scalars, running_totals
from segmint.plans.preprocess import LABEL, ID, OUTLIER_FLAG, model_features
from segmint.plans.pruning import best_subtree, fitted_tree, score_with_tree
from segmint.plans.tuning import tuning_losses

FEATURES = "features"


# ---------------------------------------------------------------- splits and folds

def _unit_hash(seed: int, col: str = ID) -> F.Column:
    """Uniform value in [0, 1) decided only by the id and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(1_000_003)) / F.lit(1_000_003.0)


def split_random(df: DataFrame, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Unstratified split: 'test' when the seeded id hash falls below ``test``."""
    return df.withColumn("split", F.when(_unit_hash(seed) < F.lit(test), F.lit("test")).otherwise(F.lit("train")))


def split_exact(df: DataFrame, seed: int = 42, train: float = 0.8) -> DataFrame:
    """Seeded permutation; the first floor(train * n) positions train."""
    order = [F.xxhash64(F.lit(seed), F.col(ID)).asc(), F.col(ID).asc()]
    pos = running_totals(df.select(ID), order, {"position": F.lit(1).cast("long")})
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    j = attach_scalars(pos, n)
    cut = F.floor(F.col("_n") * F.lit(train))
    return j.select(ID, "position",
                    F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Fold 0..k-1 dealt round-robin over a seeded order within each class."""
    order = [F.xxhash64(F.lit(seed), F.col(ID)).asc(), F.col(ID).asc()]
    pos = running_totals(df.select(ID, label), order, {"_p": F.lit(1).cast("long")}, [label])
    return pos.select(ID, F.col(label).cast("int").alias(label),
                      F.pmod(F.col("_p") - 1, F.lit(k)).cast("int").alias("fold"))


# ---------------------------------------------------------------- learners

def assembler(cfg: ShopConfig = DEFAULT_CONFIG) -> VectorAssembler:
    return VectorAssembler(inputCols=model_features(cfg), outputCol=FEATURES)


def gbt(rounds: int = 100, depth: int = 9, seed: int = 42, step: float = 0.1,
        min_leaf_fraction: float = 0.02) -> GBTClassifier:
    """Boosted trees; every leaf must hold ``min_leaf_fraction`` of the training rows.

    With depth-9 trees and a weak signal, one-row leaves fit noise (hold-out
    AUC about 0.52 on the sample cohort against 0.56 with a 2 % floor); the
    floor plays the part of a minimum child weight.
    """
    return GBTClassifier(labelCol=LABEL, featuresCol=FEATURES, maxIter=rounds, maxDepth=depth,
                         stepSize=step, seed=seed, minWeightFractionPerNode=min_leaf_fraction)


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col(LABEL).cast("double"))


#: Training rows that are worth a task of their own. Small tables train in one task, where each boosting step is one short job.
ROWS_PER_TASK = 20_000
#: Most training rows of one task, so that a task's share fits in memory.
MOST_ROWS_PER_TASK = 500_000


def training_tasks(rows: int, cores: int) -> int:
    """Tasks that a fit deals its rows to.

    Every step of a tree shuffles one set of statistics per task, so beyond
    one task per core more tasks only add shuffle and waiting.
    """
    return max(1, min(rows // ROWS_PER_TASK, cores), -(-rows // MOST_ROWS_PER_TASK))


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """Rows dealt and sorted by device, so that the same rows give the same fit on the same cluster."""
    tasks = training_tasks(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, F.col(ID)).sortWithinPartitions(ID)


def fit_classifier(train: DataFrame, estimator, cfg: ShopConfig = DEFAULT_CONFIG,
                   scale: bool = False) -> PipelineModel:
    stages = [assembler(cfg)]
    if scale:
        stages[0] = VectorAssembler(inputCols=model_features(cfg), outputCol="_raw")
        stages.append(StandardScaler(inputCol="_raw", outputCol=FEATURES, withMean=True, withStd=True))
    stages.append(estimator)
    rows = in_fixed_order(_labelled(train)).cache()
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def class1_probability(scored: DataFrame, col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def score_rows(model: PipelineModel, rows: DataFrame, margin: bool = False) -> DataFrame:
    """device_id, retained, score and prediction (score > 0.5, or margin > 0)."""
    out = model.transform(_labelled(rows))
    if margin:
        score = vector_to_array(F.col("rawPrediction"))[1]
        pred = (score > 0).cast("int")
    else:
        score = class1_probability(out)
        pred = (score > F.lit(0.5)).cast("int")
    return out.select(ID, F.col(LABEL).cast("int").alias(LABEL), score.alias("score"), pred.alias("prediction"))


def combine(prep: PipelineModel, classifier: PipelineModel) -> PipelineModel:
    """One reloadable model: preprocessing stages then assembler and classifier."""
    return PipelineModel(stages=list(prep.stages) + list(classifier.stages))


def fit_many(jobs: list, parallelism: int | None = None) -> list:
    """Run independent fits concurrently; each job is a zero-argument callable.

    Small fits are bound by job latency, so several run side by side; by
    default as many as the cluster has cores (more only oversubscribes them).
    """
    if parallelism is None:
        from pyspark import SparkContext
        sc = SparkContext._active_spark_context
        parallelism = sc.defaultParallelism if sc is not None else 8
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(lambda f: f(), jobs))


def accuracy_of(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"))


def learner(kind: str, seed: int = 42):
    if kind == "decision_tree":
        return DecisionTreeClassifier(labelCol=LABEL, featuresCol=FEATURES, seed=seed, maxDepth=10, minInstancesPerNode=7), False
    if kind == "random_forest":
        return RandomForestClassifier(labelCol=LABEL, featuresCol=FEATURES, numTrees=500, seed=seed), False
    if kind == "svm":
        return LinearSVC(labelCol=LABEL, featuresCol=FEATURES, maxIter=100, regParam=0.01), True
    if kind == "logistic":
        return LogisticRegression(labelCol=LABEL, featuresCol=FEATURES, maxIter=100), False
    raise ValueError(kind)


def pruned_tree_scores(train: DataFrame, test: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG, complexity: float = 0.001) -> DataFrame:
    """Test scores of a classification tree grown on the train rows and pruned at ``complexity``."""
    grown = fit_classifier(train, learner("decision_tree")[0], cfg).stages[-1]
    return score_with_tree(best_subtree(fitted_tree(grown), complexity), test, model_features(cfg), ID, LABEL)


# ---------------------------------------------------------------- tuning and curves

def _log_loss_per_round(model, rows: DataFrame) -> list[float]:
    """Mean log loss of class-1 probabilities after each boosting round.

    MLlib's per-iteration log loss is twice the mean negative log
    likelihood of the probability 1 / (1 + exp(-2F)); halve it.
    """
    return [v / 2.0 for v in model.evaluateEachIteration(rows)]


def cross_validate(train: DataFrame, folds: DataFrame, rounds: int = 100, depth: int = 9,
                   cfg: ShopConfig = DEFAULT_CONFIG, parallelism: int | None = None) -> DataFrame:
    """Per-fold hold-out accuracy of boosted trees fitted on the other folds."""
    data = train.join(folds.select(ID, "fold"), ID).cache()
    k = [r[0] for r in data.select("fold").distinct().orderBy("fold").collect()]

    def job(f):
        def run():
            m = fit_classifier(data.where(F.col("fold") != f), gbt(rounds, depth), cfg)
            s = score_rows(m, data.where(F.col("fold") == f))
            r = accuracy_of(s).collect()[0]
            return (int(f), int(r["test_rows"]), float(r["accuracy"]) if r["accuracy"] is not None else None)
        return run

    rows = fit_many([job(f) for f in k], parallelism)
    data.unpersist()
    return train.sparkSession.createDataFrame(rows, "fold int, test_rows bigint, accuracy double")


def grid_search(train: DataFrame, folds: DataFrame, rounds: tuple[int, ...] = (100, 150),
                depths: tuple[int, ...] = (3, 5, 7, 9), cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean held-out log loss of every (rounds, depth) over the folds; smallest is chosen.

    One fit per (depth, fold) with the largest round count, each in a task of
    its own: the losses at fewer rounds come from the same trees.
    """
    losses = tuning_losses(train.join(folds.select(ID, "fold"), ID), model_features(cfg), LABEL, rounds, depths)
    means = {(r["rounds"], r["max_depth"]): r["mean"] for r in losses.groupBy("rounds", "max_depth").agg(F.avg("log_loss").alias("mean")).collect()}
    best = min(means, key=lambda key: (means[key], key[0], key[1]), default=None)
    rows = [(r, d, loss, (r, d) == best) for (r, d), loss in sorted(means.items())]
    return train.sparkSession.createDataFrame(rows, "rounds int, max_depth int, mean_log_loss double, chosen boolean")


def boosting_curve(train: DataFrame, valid: DataFrame, rounds: int = 100, depth: int = 9,
                   patience: int = 10, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Train and validation log loss per round, cut by early stopping."""
    m = fit_classifier(train, gbt(rounds, depth), cfg)
    asm, model = m.stages[0], m.stages[-1]
    tr = _log_loss_per_round(model, asm.transform(_labelled(train)))
    va = _log_loss_per_round(model, asm.transform(_labelled(valid)))
    best_i, stop = 0, len(va)
    for i in range(1, len(va)):
        if va[i] < va[best_i]:
            best_i = i
        elif i - best_i >= patience:
            stop = i + 1
            break
    rows = [(i + 1, float(tr[i]), float(va[i]), i == best_i) for i in range(stop)]
    return train.sparkSession.createDataFrame(rows, "round int, train_loss double, validation_loss double, best boolean")


def feature_importance(spark, model: PipelineModel, cfg: ShopConfig = DEFAULT_CONFIG, top: int = 20) -> DataFrame:
    """Ranked importances of the model's features (ties by name), top ``top`` flagged."""
    imp = model.stages[-1].featureImportances.toArray()
    names = model_features(cfg)
    order = sorted(range(len(names)), key=lambda i: (-float(imp[i]), names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], float(imp[i]), rank[i], rank[i] <= top) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, top20 boolean")


def score_with_saved(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply the saved preprocessing (flagging outliers, never dropping) and the classifier."""
    out = model.transform(rows)
    p = class1_probability(out)
    return out.select("*", p.alias("_p")).withColumn("_pred", (F.col("_p") > F.lit(0.5)).cast("int")) \
        .withColumn("_outlier", F.coalesce(F.col(OUTLIER_FLAG), F.lit(False)) if OUTLIER_FLAG in out.columns
                    else F.lit(False))


def report_by_class(scored: DataFrame, truth: str = LABEL, pred: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class and overall ('all'), with accuracy on every row."""
    t, p = F.col(truth), F.col(pred)
    c = scored.agg(F.count(F.lit(1)).cast("double").alias("n"),
                   F.count_if((t == 1) & (p == 1)).cast("double").alias("tp"),
                   F.count_if((t == 0) & (p == 1)).cast("double").alias("fp"),
                   F.count_if((t == 0) & (p == 0)).cast("double").alias("tn"),
                   F.count_if((t == 1) & (p == 0)).cast("double").alias("fn"))
    def z(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    tp, fp, tn, fn, n = (F.col(k) for k in ("tp", "fp", "tn", "fn", "n"))
    p1, r1, p0, r0 = z(tp, tp + fp), z(tp, tp + fn), z(tn, tn + fn), z(tn, tn + fp)
    acc = z(tp + tn, n)
    s0, s1 = tn + fp, tp + fn

    def f(a, b):
        return z(F.lit(2.0) * a * b, a + b)

    def wavg(a, b):
        return z(a * s0 + b * s1, n)

    rows = [("0", p0, r0, f(p0, r0), s0), ("1", p1, r1, f(p1, r1), s1),
            ("all", wavg(p0, p1), wavg(r0, r1), wavg(f(p0, r0), f(p1, r1)), n)]
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("class"), a.alias("precision"), b.alias("recall"),
                                           c_.alias("f1"), s.cast("long").alias("support"),
                                           acc.alias("accuracy")) for k, a, b, c_, s in rows]))
    return c.select(stacked.alias("s")).select("s.*")

"""Classifier evaluation over any table of (truth, prediction, score).

Every metric is one aggregation over the scored rows (confusion counts),
so only a handful of numbers leave the executors. The ROC curve groups
rows by distinct score and takes running sums over the distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.operators.ordering import attach_scalars, running_totals


def stand_in_scores(training: DataFrame, threshold: float = 0.35, inclusive: bool = True) -> DataFrame:
    """Deterministic stand-in retention scores from search and session counts.

    score = min(1, (search_total + session_count) / 10), missing counts as 0;
    lets every evaluation result be checked exactly without a model.
    """
    score = F.least(F.lit(1.0), (F.coalesce(F.col("search_total"), F.lit(0))
                                 + F.coalesce(F.col("session_count"), F.lit(0))) / F.lit(10.0))
    scored = training.select("device_id", F.col("retained").cast("int").alias("truth"), score.alias("score"))
    return apply_threshold(scored, threshold, inclusive)


def apply_threshold(scored: DataFrame, threshold: float, inclusive: bool = True,
                    score: str = "score", out: str = "prediction") -> DataFrame:
    """Class 1 when the score reaches the threshold (or exceeds it when not inclusive)."""
    hit = F.col(score) >= F.lit(threshold) if inclusive else F.col(score) > F.lit(threshold)
    return scored.withColumn(out, F.when(hit, 1).otherwise(0).cast("int"))


def _counts(scored: DataFrame, truth: str, pred: str) -> DataFrame:
    t, p = F.col(truth), F.col(pred)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((t == 1) & (p == 1)).alias("tp"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 0) & (p == 0)).alias("tn"), F.count_if((t == 1) & (p == 0)).alias("fn"))


def _ratio(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def accuracy_score(scored: DataFrame, truth: str = "truth", pred: str = "prediction") -> DataFrame:
    c = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(truth) == F.col(pred)).alias("correct"))
    return c.select("rows", "correct", _ratio(F.col("correct"), F.col("rows")).alias("accuracy"))


def confusion_matrix(scored: DataFrame, truth: str = "truth", pred: str = "prediction") -> DataFrame:
    c = _counts(scored, truth, pred)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    stacked = F.explode(F.array(*[F.struct(F.lit(t).alias("truth"), F.lit(p).alias("prediction"),
                                           F.col(k).alias("count")) for t, p, k in cells]))
    return c.select(stacked.alias("s")).select("s.truth", "s.prediction", "s.count")


def _zero_div(a, b):
    return F.coalesce(_ratio(a, b), F.lit(0.0))


def classification_report(scored: DataFrame, truth: str = "truth", pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1, support and micro / macro / weighted averages (0/0 is 0)."""
    c = _counts(scored, truth, pred)
    tp, fp, tn, fn, n = (F.col(k) for k in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = _zero_div(tp, tp + fp), _zero_div(tp, tp + fn)
    p0, r0 = _zero_div(tn, tn + fn), _zero_div(tn, tn + fp)
    base = c.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                    (tn + fp).alias("s0"), (tp + fn).alias("s1"), n.alias("n"),
                    _zero_div(tp + tn, n).alias("acc"))

    def f(p, r):
        return _zero_div(F.lit(2.0) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    def w(a, b):
        return _zero_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    base = base.withColumn("f0", f("p0", "r0")).withColumn("f1", f("p1", "r1"))
    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        ("micro", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        ("macro", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        ("weighted", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    ]
    stacked = F.explode(F.array(*[F.struct(F.lit(lbl).alias("label"), p.cast("double").alias("precision"),
                                           r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                                           s.cast("long").alias("support"))
                                  for lbl, p, r, f1, s in rows]))
    return base.select(stacked.alias("s")).select("s.*")


def confusion_statistics(scored: DataFrame, truth: str = "truth", pred: str = "prediction",
                         positive: int = 1) -> DataFrame:
    """Kappa, sensitivity, specificity, predictive values and balanced accuracy."""
    t, p = F.col(truth), F.col(pred)
    pos = F.lit(positive)
    c = scored.agg(F.count(F.lit(1)).cast("double").alias("n"),
                   F.count_if((t == pos) & (p == pos)).cast("double").alias("tp"),
                   F.count_if((t != pos) & (p == pos)).cast("double").alias("fp"),
                   F.count_if((t != pos) & (p != pos)).cast("double").alias("tn"),
                   F.count_if((t == pos) & (p != pos)).cast("double").alias("fn"))
    tp, fp, tn, fn, n = (F.col(k) for k in ("tp", "fp", "tn", "fn", "n"))
    acc = F.try_divide(tp + tn, n)
    pe = F.try_divide((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    sens, spec = F.try_divide(tp, tp + fn), F.try_divide(tn, tn + fp)
    return c.select(acc.alias("accuracy"),
                    F.try_divide(acc - pe, F.lit(1.0) - pe).alias("kappa"),
                    sens.alias("sensitivity"), spec.alias("specificity"),
                    F.try_divide(tp, tp + fp).alias("ppv"), F.try_divide(tn, tn + fn).alias("npv"),
                    ((sens + spec) / 2).alias("balanced_accuracy"))


def roc_curve(scored: DataFrame, truth: str = "truth", score: str = "score") -> DataFrame:
    """TPR and FPR at every distinct score; tied scores enter together."""
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth) == 1).alias("_pos"), F.count_if(F.col(truth) == 0).alias("_neg"))
    cum = running_totals(per, [F.col("threshold").desc()], {"_cp": F.col("_pos"), "_cn": F.col("_neg")})
    totals = scored.agg(F.count_if(F.col(truth) == 1).alias("_P"), F.count_if(F.col(truth) == 0).alias("_N"))
    j = attach_scalars(cum, totals)
    valid = (F.col("_P") > 0) & (F.col("_N") > 0)
    return j.select("threshold",
                    F.when(valid, F.col("_cp") / F.col("_P")).alias("tpr"),
                    F.when(valid, F.col("_cn") / F.col("_N")).alias("fpr"))


def roc_auc(scored: DataFrame, truth: str = "truth", score: str = "score") -> DataFrame:
    """Area under the ROC curve with ties counted as half (trapezoids over distinct scores).

    Each distinct score contributes neg * (positives above + pos / 2);
    the sum over scores divided by P * N is the pairwise AUC.
    """
    per = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(truth) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(truth) == 0).cast("double").alias("_neg"))
    cum = running_totals(per, [F.col("s").desc()], {"_cp": F.col("_pos")})
    area = cum.agg(F.sum(F.col("_neg") * (F.col("_cp") - F.col("_pos") / 2)).alias("_a"),
                   F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return area.select(F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                              F.col("_a") / (F.col("_P") * F.col("_N"))).alias("auc"))


def baseline_comparison(scored: DataFrame, truth: str = "truth", pred: str = "prediction") -> DataFrame:
    """Model accuracy beside that of always predicting 'does not return'."""
    c = scored.agg(F.avg((F.col(pred) == F.col(truth)).cast("double")).alias("model_accuracy"),
                   F.avg((F.col(truth) == 0).cast("double")).alias("baseline_accuracy"))
    return c.withColumn("gain", F.col("model_accuracy") - F.col("baseline_accuracy"))


def score_histogram(scored: DataFrame, bins: int = 20, score: str = "score") -> DataFrame:
    """Equal-width histogram over [0, 1]; a score of 1.0 falls in the last bin."""
    spark: SparkSession = scored.sparkSession
    b = F.least(F.floor(F.col(score) * F.lit(bins)).cast("int") + 1, F.lit(bins))
    counts = scored.where(F.col(score).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("devices"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
                 .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
                         (F.col("bin") / F.lit(float(bins))).alias("upper"),
                         F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices")))


def monitor_predictions(scored: DataFrame, labels: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per run date: devices, mean probability, predicted and actual returns, and accuracy.

    A device counts once a day however many push ids it has. Outcomes that
    the logs don't reach yet are NULL.
    """
    once = scored.groupBy("run_date", "device_id").agg(F.min("probability").alias("probability"), F.min("prediction").alias("prediction"))
    returned = F.coalesce(F.col("return_gap") >= F.lit(cfg.retention_days), F.lit(False)).cast("int")
    known = F.date_add("run_date", cfg.retention_days) <= F.lit(cfg.last_log_date)
    days = once.join(labels.select("device_id", returned.alias("returned")), "device_id", "left").groupBy("run_date").agg(
        F.count("*").alias("devices"), F.avg("probability").alias("mean_probability"), F.sum("prediction").cast("long").alias("predicted"),
        F.sum("returned").cast("long").alias("_retained"), F.avg((F.col("prediction") == F.col("returned")).cast("double")).alias("_accuracy"))
    return days.select("run_date", "devices", "mean_probability", "predicted", F.when(known, F.col("_retained")).alias("retained"),
                       F.when(known, F.col("_accuracy")).alias("accuracy"))


def send_groups(scored: DataFrame, cutoffs: tuple[float, float], score: str = "probability") -> DataFrame:
    """Send list from scored devices: push id and group 2 / 1 / 0 by score cutoffs.

    Devices without a push id cannot be reached and are left out.
    """
    low, high = cutoffs
    g = (F.when(F.col(score) >= F.lit(high), 2).when(F.col(score) >= F.lit(low), 1).otherwise(0)).cast("int")
    return scored.where(F.col("push_id").isNotNull()).select(F.col("push_id").alias("device_id"), g.alias("_group"))


def assign_groups(scored: DataFrame, cutoffs: tuple[float, float], score: str = "score") -> DataFrame:
    """Send group 2 at or above the high cutoff, 1 at or above the low one, else 0."""
    low, high = cutoffs
    g = (F.when(F.col(score) >= F.lit(high), 2).when(F.col(score) >= F.lit(low), 1).otherwise(0)).cast("int")
    return scored.select("device_id", score, g.alias("group"))


SCORED_SCHEMA = T.StructType([T.StructField("truth", T.IntegerType()), T.StructField("prediction", T.IntegerType()),
                              T.StructField("score", T.DoubleType())])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the query of the same name returns, from
# the training table's reference SQL.

def _scores_sql(training_sql: str) -> str:
    return f"""
SELECT device_id, retained AS truth,
       least(1.0, (coalesce(search_total, 0) + coalesce(session_count, 0)) / 10.0) AS score,
       CAST(CASE WHEN least(1.0, (coalesce(search_total, 0) + coalesce(session_count, 0)) / 10.0) >= 0.35
                 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ({training_sql})"""


def evaluation_sql(training_sql: str) -> dict[str, str]:
    sc = _scores_sql(training_sql)
    counts = f"""SELECT count(*) AS n,
       count(*) FILTER (WHERE truth = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE truth = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE truth = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE truth = 1 AND prediction = 0) AS fn
       FROM ({sc})"""
    z = "CASE WHEN {b} = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / {b} END"
    per_class = f"""
WITH c AS ({counts}),
k AS (SELECT *, {z.format(a='tp', b='(tp + fp)')} AS p1, {z.format(a='tp', b='(tp + fn)')} AS r1,
             {z.format(a='tn', b='(tn + fn)')} AS p0, {z.format(a='tn', b='(tn + fp)')} AS r0,
             tn + fp AS s0, tp + fn AS s1, {z.format(a='(tp + tn)', b='n')} AS acc FROM c),
f AS (SELECT *, {z.format(a='2 * p0 * r0', b='(p0 + r0)')} AS f0, {z.format(a='2 * p1 * r1', b='(p1 + r1)')} AS f1 FROM k)"""
    return {
        "apply_threshold": sc,
        "accuracy_score": f"""SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = truth) AS correct,
            CASE WHEN count(*) = 0 THEN NULL
                 ELSE CAST(count(*) FILTER (WHERE prediction = truth) AS DOUBLE) / count(*) END AS accuracy
            FROM ({sc})""",
        "confusion_matrix": f"""WITH c AS ({counts})
            SELECT 0 AS truth, 0 AS prediction, tn AS count FROM c UNION ALL SELECT 0, 1, fp FROM c
            UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c""",
        "classification_report": per_class + """
            SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
            UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
            UNION ALL SELECT 'micro', acc, acc, acc, n FROM f
            UNION ALL SELECT 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
            UNION ALL SELECT 'weighted', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
                             CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
                             CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f""",
        "confusion_statistics": f"""WITH c AS (SELECT CAST(n AS DOUBLE) n, CAST(tp AS DOUBLE) tp, CAST(fp AS DOUBLE) fp,
                                              CAST(tn AS DOUBLE) tn, CAST(fn AS DOUBLE) fn FROM ({counts})),
            k AS (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n END AS acc,
                         CASE WHEN n > 0 THEN ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) END AS pe,
                         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sens,
                         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec FROM c)
            SELECT acc AS accuracy, CASE WHEN pe <> 1 THEN (acc - pe) / (1 - pe) END AS kappa,
                   sens AS sensitivity, spec AS specificity,
                   CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
                   CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
                   (sens + spec) / 2 AS balanced_accuracy FROM k""",
        "roc_curve": f"""WITH s AS ({sc}),
            t AS (SELECT count(*) FILTER (WHERE truth = 1) AS P, count(*) FILTER (WHERE truth = 0) AS N FROM s)
            SELECT d.score AS threshold,
                   CASE WHEN t.P > 0 AND t.N > 0 THEN
                     CAST((SELECT count(*) FROM s WHERE truth = 1 AND score >= d.score) AS DOUBLE) / t.P END AS tpr,
                   CASE WHEN t.P > 0 AND t.N > 0 THEN
                     CAST((SELECT count(*) FROM s WHERE truth = 0 AND score >= d.score) AS DOUBLE) / t.N END AS fpr
            FROM (SELECT DISTINCT score FROM s) d, t""",
        "roc_auc": f"""WITH s AS ({sc}),
            pos AS (SELECT score FROM s WHERE truth = 1), neg AS (SELECT score FROM s WHERE truth = 0)
            SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
                     (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
                      FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc""",
        "baseline_comparison": f"""SELECT avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS model_accuracy,
              avg(CASE WHEN truth = 0 THEN 1.0 ELSE 0.0 END) AS baseline_accuracy,
              avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END)
                - avg(CASE WHEN truth = 0 THEN 1.0 ELSE 0.0 END) AS gain FROM ({sc})""",
        "score_histogram": f"""WITH b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)),
            c AS (SELECT CAST(least(floor(score * 20) + 1, 20) AS INTEGER) AS bin, count(*) AS n FROM ({sc}) GROUP BY 1)
            SELECT b.bin, (b.bin - 1) / 20.0 AS lower, b.bin / 20.0 AS upper, coalesce(c.n, 0) AS devices
            FROM b LEFT JOIN c ON c.bin = b.bin""",
        "assign_groups": f"""SELECT device_id, score,
              CAST(CASE WHEN score >= 0.7 THEN 2 WHEN score >= 0.4 THEN 1 ELSE 0 END AS INTEGER) AS "group"
              FROM ({sc})""",
    }

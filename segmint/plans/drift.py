"""How far a later cohort's features have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.ordering import running_totals


def feature_drift(before: DataFrame, later: DataFrame, features: list[str]) -> DataFrame:
    """Per feature both means and the largest distance between the two cumulative distributions.

    Rows are counted per feature and different value first; running counts over
    the ordered values then give both distributions exactly, however many rows
    share a value. If either cohort is empty, its mean and all distances are NULL.
    """
    def values(rows: DataFrame, cohort: str) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return rows.select(each.alias("v")).select("v.*", F.lit(cohort).alias("cohort"))

    rows = values(before, "before").unionByName(values(later, "later"))
    cohorts = ("before", "later")
    counted = rows.groupBy("feature", "value").agg(*[F.count_if(F.col("cohort") == c).alias(c) for c in cohorts])
    upto = running_totals(counted, [F.col("value").asc()], {f"upto_{c}": F.col(c) for c in cohorts}, ["feature"])
    sizes = upto.groupBy("feature").agg(*[F.max(f"upto_{c}").alias(f"all_{c}") for c in cohorts])
    share = lambda c: F.try_divide(f"upto_{c}", f"all_{c}")
    mean = lambda c: F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c))
    moved = upto.join(sizes, "feature").groupBy("feature").agg(
        mean("before").alias("train_mean"), mean("later").alias("later_mean"), F.max(F.abs(share("before") - share("later"))).alias("distance"))
    names = before.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(moved, "feature", "left")

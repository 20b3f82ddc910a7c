"""A support-vector classifier with a radial kernel that trains like a linear one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def radial_features(values: Column, width: int, gamma: float, size: int, seed: int) -> Column:
    """Random Fourier features: their dot products approach exp(-gamma * squared distance).

    ``values`` is an array of ``width`` numbers, the result one of ``size``. The
    error falls with the square root of ``size``, whatever the number of rows,
    so no matrix of all pairs of rows is ever needed.
    """
    rng = np.random.default_rng(seed)
    waves, phases = rng.normal(scale=np.sqrt(2 * gamma), size=(width, size)), rng.uniform(0, 2 * np.pi, size)

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(np.sqrt(2 / size) * np.cos(np.vstack(batch) @ waves + phases)))

    return project(values)


def radial_svm_scores(train: DataFrame, test: DataFrame, features: list[str], id_column: str, label: str, gamma: float | None = None,
                      size: int = 512, seed: int = 42) -> DataFrame:
    """Signed margins of the test rows and predictions (1 above zero) of a classifier fitted on the train rows.

    Features are standardised with the train rows' statistics. ``gamma`` is
    one over the number of features unless given.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True).fit(assembler.transform(train))

    def mapped(rows: DataFrame) -> DataFrame:
        scaled = scaler.transform(assembler.transform(rows.withColumn(label, F.col(label).cast("double"))))
        waves = radial_features(vector_to_array("_scaled"), len(features), gamma or 1 / len(features), size, seed)
        return scaled.select(id_column, label, array_to_vector(waves).alias("_features"))

    rows = mapped(train).cache()
    model = LinearSVC(labelCol=label, featuresCol="_features", maxIter=100, regParam=0.001).fit(rows)
    rows.unpersist()
    score = vector_to_array(F.col("rawPrediction"))[1]
    return model.transform(mapped(test)).select(id_column, F.col(label).cast("int").alias(label), score.alias("score"), (score > 0).cast("int").alias("prediction"))

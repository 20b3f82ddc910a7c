"""Comparison of a retrained model with the one in use, on devices that neither was fitted on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.plans.preprocess import LABEL

#: Smallest probability that a true class is credited with, so that one certain mistake keeps the loss finite.
MIN_PROBABILITY = 1e-15


def model_quality(scored: DataFrame, probability: str = "_p") -> DataFrame:
    """One row: number of rows, accuracy at a probability above 0.5, and mean log loss.

    Losses are added as decimals, so the mean doesn't depend on the order of
    the rows. Without rows both measures are NULL.
    """
    p, retained = F.col(probability), F.col(LABEL) == 1
    loss = -F.log(F.greatest(F.when(retained, p).otherwise(1 - p), F.lit(MIN_PROBABILITY)))
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg((retained == (p > 0.5)).cast("int")).alias("accuracy"),
                      F.avg(loss.cast("decimal(20,15)")).cast("double").alias("log_loss"))


def refreshed_is_better(saved_loss: float | None, refreshed_loss: float | None) -> bool:
    """Whether the refreshed model replaces the saved one: only for a smaller loss, so not on a tie or without test rows."""
    return (math.inf if refreshed_loss is None else refreshed_loss) < (math.inf if saved_loss is None else saved_loss)

"""Preprocessing of the cohort table as MLlib pipeline stages.

The stages are written with Column expressions (they run in the JVM) and
persist with ``DefaultParamsWritable``: the fitted category index and the
outlier statistics are saved with the model and reused unchanged when
scoring, where rows are flagged instead of dropped.

Order: visitor-type index -> missing-value handling -> outlier test ->
first-party ratio.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.operators.stats import moments
from segmint.plans.cohort import feature_columns

ID, LABEL, CATEGORY = "device_id", "retained", "visitor_type"
NEAR_EMPTY = ("reward", "fixed_price", "freegift", "cat_deposits")
OUTLIER_FLAG = "outlier"


def kept_features(cfg: ShopConfig = DEFAULT_CONFIG) -> list[str]:
    """Training-table features after dropping the near-empty ones (visitor_type included)."""
    return [c for c in feature_columns(cfg) if c not in NEAR_EMPTY]


def numeric_features(cfg: ShopConfig = DEFAULT_CONFIG) -> list[str]:
    return [c for c in kept_features(cfg) if c != CATEGORY]


def model_features(cfg: ShopConfig = DEFAULT_CONFIG) -> list[str]:
    """The 41 model inputs: kept features with visitor_type as its index, then tt_ratio."""
    return kept_features(cfg) + ["tt_ratio"]


def tested_columns(cfg: ShopConfig = DEFAULT_CONFIG) -> list[str]:
    """Columns of the outlier test: every feature but the label, visitor_type as its index."""
    return numeric_features(cfg) + [CATEGORY]


class _Cols(Params):
    inputCol = Param(Params._dummy(), "inputCol", "input column", typeConverter=TypeConverters.toString)
    columns = Param(Params._dummy(), "columns", "columns", typeConverter=TypeConverters.toListString)


class CategoryIndexer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Index of a text column among its sorted (code point) distinct values."""

    @keyword_only
    def __init__(self, inputCol: str = CATEGORY):
        super().__init__()
        self._set(inputCol=inputCol)

    def _fit(self, df: DataFrame) -> "CategoryIndexerModel":
        col = self.getOrDefault(self.inputCol)
        levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
        return CategoryIndexerModel(inputCol=col, labels=levels)


class CategoryIndexerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    labels = Param(Params._dummy(), "labels", "sorted levels", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = CATEGORY, labels: list[str] | None = None):
        super().__init__()
        self._set(inputCol=inputCol, labels=labels or [])

    def index_column(self) -> F.Column:
        col = self.getOrDefault(self.inputCol)
        levels = self.getOrDefault(self.labels)
        if not levels:
            return F.lit(None).cast("double")
        pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
        return F.when(pos > 0, (pos - 1).cast("double"))

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        return df.withColumn("_idx", self.index_column()).drop(col).withColumnRenamed("_idx", col)


class MissingHandler(Transformer, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Drop near-empty columns and fill the remaining features with 0 as doubles."""

    dropCols = Param(Params._dummy(), "dropCols", "columns to drop", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None, dropCols: list[str] | None = None):
        super().__init__()
        self._set(columns=columns or [], dropCols=dropCols or list(NEAR_EMPTY))

    def _transform(self, df: DataFrame) -> DataFrame:
        fill = set(self.getOrDefault(self.columns))
        drop = set(self.getOrDefault(self.dropCols))
        out = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in fill else F.col(c)
               for c in df.columns if c not in drop]
        return df.select(*out)


class OutlierTest(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean and population deviation of each tested column."""

    z = Param(Params._dummy(), "z", "deviations", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, columns: list[str] | None = None, z: float = 3.0):
        super().__init__()
        self._set(columns=columns or [], z=z)

    def _fit(self, df: DataFrame) -> "OutlierTestModel":
        cols = self.getOrDefault(self.columns)
        m = moments(df, cols)
        return OutlierTestModel(columns=cols, z=self.getOrDefault(self.z),
                                means=[float(m[c][0] or 0.0) for c in cols],
                                stds=[float(m[c][1] or 0.0) for c in cols])


class OutlierTestModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outlier``: some column with positive deviation lies beyond z deviations."""

    z = Param(Params._dummy(), "z", "deviations", typeConverter=TypeConverters.toFloat)
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, columns=None, z: float = 3.0, means=None, stds=None):
        super().__init__()
        self._set(columns=columns or [], z=z, means=means or [], stds=stds or [])

    def flag(self) -> F.Column:
        z = self.getOrDefault(self.z)
        tests = [F.abs(F.col(c) - F.lit(m)) > F.lit(z * s)
                 for c, m, s in zip(self.getOrDefault(self.columns), self.getOrDefault(self.means),
                                    self.getOrDefault(self.stds)) if s > 0]
        out = F.lit(False)
        for t in tests:
            out = out | F.coalesce(t, F.lit(False))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(OUTLIER_FLAG, self.flag())


class RatioAdder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """tt_ratio = first-party views / categorised views, 0 where undefined."""

    def _transform(self, df: DataFrame) -> DataFrame:
        ratio = F.try_divide(F.col("first_party_views").cast("double"), F.col("cat_total").cast("double"))
        return df.withColumn("tt_ratio", F.coalesce(ratio, F.lit(0.0)))


def encode_visitor_type(training: DataFrame) -> DataFrame:
    model = CategoryIndexer().fit(training)
    return training.select(ID, CATEGORY, model.index_column().alias("visitor_type_index"))


def handle_missing(training: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    return MissingHandler(columns=numeric_features(cfg)).transform(training)


def _outlier_input(training: DataFrame, cfg: ShopConfig) -> DataFrame:
    """handle_missing rows with visitor_type replaced by its index (moved last)."""
    enc = CategoryIndexer().fit(training).transform(training)
    return MissingHandler(columns=numeric_features(cfg) + [CATEGORY]).transform(enc)


def outlier_input(training: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    return _outlier_input(training, cfg)


def remove_outliers(training: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG, z: float = 3.0) -> DataFrame:
    inp = _outlier_input(training, cfg)
    model = OutlierTest(columns=tested_columns(cfg), z=z).fit(inp)
    return model.transform(inp).where(~F.col(OUTLIER_FLAG)).drop(OUTLIER_FLAG)


def first_party_ratio(rows: DataFrame) -> DataFrame:
    return RatioAdder().transform(rows).select(ID, "tt_ratio")


def preprocessing_pipeline(cfg: ShopConfig = DEFAULT_CONFIG, z: float = 3.0,
                           with_outliers: bool = True) -> Pipeline:
    stages = [CategoryIndexer(),
              MissingHandler(columns=numeric_features(cfg) + [CATEGORY])]
    if with_outliers:
        stages.append(OutlierTest(columns=tested_columns(cfg), z=z))
    stages.append(RatioAdder())
    return Pipeline(stages=stages)


def preprocessed_columns(df: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(ID, LABEL, *[F.col(c).cast("double").alias(c) for c in model_features(cfg)], *keep)


def fit_preprocessing(training: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG,
                      with_outliers: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training table; return the model and the kept, preprocessed rows."""
    model = preprocessing_pipeline(cfg, with_outliers=with_outliers).fit(training)
    out = model.transform(training)
    if OUTLIER_FLAG in out.columns:
        out = out.where(~F.col(OUTLIER_FLAG))
    return model, preprocessed_columns(out, cfg)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Functions of the training table's reference SQL that state in SQL what the
# query of the same name returns.

def _levels_sql(t: str) -> str:
    return f"(SELECT list_sort(list_distinct(list(visitor_type))) FROM ({t}))"


def encode_visitor_type_sql(t: str) -> str:
    return f"""SELECT device_id, visitor_type,
        CAST(list_position({_levels_sql(t)}, visitor_type) - 1 AS DOUBLE) AS visitor_type_index FROM ({t})"""


def handle_missing_sql(t: str, cfg: ShopConfig = DEFAULT_CONFIG) -> str:
    cols = ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in numeric_features(cfg))
    return f"SELECT device_id, {cols}, visitor_type, retained FROM ({t})"


def outlier_input_sql(t: str, cfg: ShopConfig = DEFAULT_CONFIG) -> str:
    cols = ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in numeric_features(cfg))
    return f"""SELECT device_id, {cols}, retained,
        CAST(coalesce(list_position({_levels_sql(t)}, visitor_type) - 1, 0) AS DOUBLE) AS visitor_type FROM ({t})"""


def remove_outliers_sql(t: str, cfg: ShopConfig = DEFAULT_CONFIG, z: float = 3.0) -> str:
    cols = tested_columns(cfg)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols)
    out = " OR ".join(f"(s_{c} > 0 AND abs(x.{c} - m_{c}) > {z} * s_{c})" for c in cols)
    keep = ", ".join(f"x.{c}" for c in ["device_id"] + numeric_features(cfg) + ["retained", CATEGORY])
    return f"""WITH x AS ({outlier_input_sql(t, cfg)}), st AS (SELECT {stats} FROM x)
        SELECT {keep} FROM x, st WHERE NOT ({out})"""


def first_party_ratio_sql(t: str, cfg: ShopConfig = DEFAULT_CONFIG) -> str:
    return f"""SELECT device_id,
        coalesce(CASE WHEN cat_total <> 0 THEN first_party_views / cat_total END, 0.0) AS tt_ratio
        FROM ({remove_outliers_sql(t, cfg)})"""


def preprocess_training_sql(t: str, cfg: ShopConfig = DEFAULT_CONFIG) -> str:
    cols = ", ".join(kept_features(cfg))
    return f"""SELECT device_id, retained, {cols},
        coalesce(CASE WHEN cat_total <> 0 THEN first_party_views / cat_total END, 0.0) AS tt_ratio
        FROM ({remove_outliers_sql(t, cfg)})"""

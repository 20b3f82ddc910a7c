"""Profiles of the cohort table: types, missing values, distributions, outliers, correlation.

Wide tables are unpivoted to (column_name, value) so one aggregation covers
every column; quantiles are exact and distributed (see operators.stats).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.ordering import attach_scalars
from segmint.operators.stats import exact_quantiles, moments, unpivot

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def table_profile(df: DataFrame) -> DataFrame:
    """Columns per simple type name, with the row count on every row."""
    spark = df.sparkSession
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
    types = spark.createDataFrame([(k, v) for k, v in counts.items()],
                                  "data_type string, column_count bigint")
    return attach_scalars(types, df.agg(F.count(F.lit(1)).alias("row_count")))


def describe_columns(df: DataFrame, cols: list[str], id_cols: list[str] = (), approx: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max per column."""
    long = unpivot(df, list(id_cols), cols)
    base = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    if approx:
        q = long.groupBy("column_name").agg(
            F.percentile_approx("value", list(_QUARTILES.values()), accuracy).alias("_q"))
        q = q.select("column_name", *[F.col("_q")[i].alias(k) for i, k in enumerate(_QUARTILES)])
    else:
        q = exact_quantiles(long, ["column_name"], "value", _QUARTILES)
    return (base.join(q, "column_name", "left")
                .select("column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"))


def missing_report(df: DataFrame) -> DataFrame:
    """NULL count and share of every column."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = agg.unpivot(["_n"], df.columns, "column_name", "null_count")
    return long.select("column_name", "null_count",
                       F.coalesce(F.try_divide(F.col("null_count").cast("double"), F.col("_n").cast("double")),
                                  F.lit(0.0)).alias("null_share"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row count per combination of NULL columns (names sorted, comma-joined)."""
    names = sorted(df.columns)
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in names])
    width = sum((F.col(c).isNull().cast("int") for c in names), F.lit(0))
    return (df.select(pattern.alias("pattern"), width.cast("int").alias("null_columns"))
              .groupBy("pattern", "null_columns").agg(F.count(F.lit(1)).alias("rows")))


def _stats_row(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m__{c}"), F.stddev_pop(c).alias(f"s__{c}")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("mean"),
                                           F.col(f"s__{c}").alias("stddev_pop")) for c in cols]))
    return one.select(stacked.alias("s")).select("s.*")


def outlier_report(df: DataFrame, cols: list[str], z: float = 3.0) -> DataFrame:
    """Per column: mean, population deviation and rows beyond z deviations."""
    stats = _stats_row(df, cols)
    long = unpivot(df, [], cols)
    j = long.join(F.broadcast(stats), "column_name")
    beyond = (F.col("stddev_pop") > 0) & (F.abs(F.col("value") - F.col("mean")) > F.lit(z) * F.col("stddev_pop"))
    return (j.groupBy("column_name").agg(F.first("mean").alias("mean"), F.first("stddev_pop").alias("stddev_pop"),
                                         F.count_if(beyond).alias("outlier_rows")))


def zscores(df: DataFrame, cols: list[str], id_col: str = "device_id") -> DataFrame:
    """Absolute z-score of every row in every column; NULL for a constant column."""
    stats = _stats_row(df, cols)
    long = unpivot(df, [id_col], cols)
    j = long.join(F.broadcast(stats), "column_name")
    z = F.when(F.col("stddev_pop") > 0, F.abs(F.col("value") - F.col("mean")) / F.col("stddev_pop"))
    return j.select(id_col, "column_name", "value", z.alias("z"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered column pair; NULL when either column is constant.

    MLlib computes the covariance matrix in one distributed pass; only the
    k x k matrix of the k columns reaches the driver.
    """
    spark = df.sparkSession
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in cols]))
    std = df.agg(*[F.stddev_pop(c).alias(c) for c in cols]).collect()[0]
    m = Correlation.corr(vec, "_v", "pearson").collect()[0][0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = bool(std[a]) and bool(std[b])
            r = float(m[i][j]) if ok else None
            if r is not None and r != r:
                r = None
            if ok and i == j:
                r = 1.0
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "column_a string, column_b string, r double")


def class_balance(df: DataFrame, label: str = "retained") -> DataFrame:
    counts = df.groupBy(F.col(label).alias("retained")).agg(F.count(F.lit(1)).alias("devices"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return attach_scalars(counts, total).select("retained", "devices",
                                                (F.col("devices") / F.col("_n")).alias("share"))


def summary_by_label(df: DataFrame, cols: list[str], label: str = "retained") -> DataFrame:
    long = unpivot(df, [label], cols)
    base = long.groupBy(label, "column_name").agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                                                  F.max("value").alias("max"))
    q = exact_quantiles(long, [label, "column_name"], "value", _QUARTILES)
    return (base.join(q, [label, "column_name"], "left")
                .select(F.col(label).cast("int").alias("retained"), "column_name", "min", "q25", "q50",
                        "mean", "q75", "max"))


def box_statistics(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the rows beyond them, per column."""
    long = unpivot(df, [], cols)
    q = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    j = long.where(F.col("value").isNotNull()).join(F.broadcast(q), "column_name")  # one row per column
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    return (j.groupBy("column_name", "q1", "q3", "iqr")
              .agg(F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
                   F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
                   F.count_if(~inside).alias("beyond")))


def feature_screening(missing: DataFrame, corr: DataFrame, cols: list[str],
                      max_null: float = 0.8, max_corr: float = 0.9) -> DataFrame:
    """Flag mostly-missing columns and columns strongly correlated with another."""
    spark = corr.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    others = corr.where((F.col("column_a") != F.col("column_b")) & F.col("r").isNotNull())
    best = (others.groupBy(F.col("column_a").alias("column_name"))
                  .agg(F.min(F.struct((-F.abs(F.col("r"))).alias("k"), F.col("column_b").alias("b"))).alias("_b"))
                  .select("column_name", F.col("_b.b").alias("best_partner"), (-F.col("_b.k")).alias("best_abs_r")))
    j = (names.join(missing.select("column_name", "null_share"), "column_name", "left")
              .join(best, "column_name", "left"))
    return j.select("column_name", F.coalesce(F.col("null_share"), F.lit(0.0)).alias("null_share"),
                    "best_partner", "best_abs_r",
                    (F.coalesce(F.col("null_share"), F.lit(0.0)) > F.lit(max_null)).alias("mostly_missing"),
                    F.coalesce(F.col("best_abs_r") > F.lit(max_corr), F.lit(False)).alias("correlated"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Functions of a table's reference SQL that state in SQL what the profile
# query of the same name returns.

def _long_sql(t: str, cols: list[str], ids: list[str] = (), nulls: bool = False) -> str:
    inner = f"SELECT {', '.join(list(ids) + [f'CAST({c} AS DOUBLE) AS {c}' for c in cols])} FROM ({t})"
    keep = " INCLUDE NULLS" if nulls else ""
    return f"SELECT * FROM ({inner}) UNPIVOT{keep} (value FOR column_name IN ({', '.join(cols)}))"


def _long_all_sql(t: str, cols: list[str], ids: list[str] = ()) -> str:
    return _long_sql(t, cols, ids, nulls=True)


def describe_columns_sql(t: str, cols: list[str]) -> str:
    return f"""SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
        min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
        quantile_cont(value, 0.75) AS q75, max(value) AS max
        FROM ({_long_all_sql(t, cols)}) GROUP BY column_name"""


def missing_report_sql(t: str, cols: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in cols)
    return f"""WITH n AS (SELECT count(*) AS n FROM ({t})),
        u AS (UNPIVOT (SELECT {counts} FROM ({t})) ON {', '.join(cols)} INTO NAME column_name VALUE null_count)
        SELECT column_name, null_count, CASE WHEN n = 0 THEN 0.0 ELSE CAST(null_count AS DOUBLE) / n END AS null_share
        FROM u, n"""


def missing_patterns_sql(t: str, cols: list[str]) -> str:
    names = sorted(cols)
    pattern = "concat_ws(',', " + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in names) + ")"
    width = " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in names)
    return f"""SELECT {pattern} AS pattern, CAST({width} AS INTEGER) AS null_columns, count(*) AS rows
        FROM ({t}) GROUP BY 1, 2"""


def _with_stats_sql(t: str, cols: list[str], ids: list[str]) -> str:
    return f"""WITH l AS ({_long_all_sql(t, cols, ids)}),
        st AS (SELECT column_name, avg(value) AS mean, stddev_pop(value) AS stddev_pop FROM l GROUP BY column_name)"""


def outlier_report_sql(t: str, cols: list[str], z: float = 3.0) -> str:
    return _with_stats_sql(t, cols, []) + f"""
        SELECT l.column_name, min(st.mean) AS mean, min(st.stddev_pop) AS stddev_pop,
               count(*) FILTER (WHERE st.stddev_pop > 0 AND abs(l.value - st.mean) > {z} * st.stddev_pop)
                 AS outlier_rows
        FROM l JOIN st ON st.column_name = l.column_name GROUP BY l.column_name"""


def zscores_sql(t: str, cols: list[str]) -> str:
    return _with_stats_sql(t, cols, ["device_id"]) + """
        SELECT l.device_id, l.column_name, l.value,
               CASE WHEN st.stddev_pop > 0 THEN abs(l.value - st.mean) / st.stddev_pop END AS z
        FROM l JOIN st ON st.column_name = l.column_name"""


def class_balance_sql(t: str) -> str:
    return f"""SELECT retained, count(*) AS devices, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM ({t})) AS share
        FROM ({t}) GROUP BY retained"""


def summary_by_label_sql(t: str, cols: list[str]) -> str:
    return f"""SELECT CAST(retained AS INTEGER) AS retained, column_name, min(value) AS min,
        quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, avg(value) AS mean,
        quantile_cont(value, 0.75) AS q75, max(value) AS max
        FROM ({_long_all_sql(t, cols, ['retained'])}) GROUP BY retained, column_name"""


def box_statistics_sql(t: str, cols: list[str]) -> str:
    return f"""WITH l AS ({_long_sql(t, cols)}),
        q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
              FROM l GROUP BY column_name)
        SELECT q.column_name, q.q1, q.q3, q.q3 - q.q1 AS iqr,
               min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1))
                 AS lower_whisker,
               max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1))
                 AS upper_whisker,
               count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS beyond
        FROM l JOIN q ON q.column_name = l.column_name GROUP BY q.column_name, q.q1, q.q3"""


def correlation_matrix_sql(t: str, cols: list[str]) -> str:
    return f"""WITH l AS ({_long_all_sql(t, cols, ['device_id'])}),
        st AS (SELECT column_name, stddev_pop(value) AS s FROM l GROUP BY column_name)
        SELECT a.column_name AS column_a, b.column_name AS column_b,
               CASE WHEN sa.s > 0 AND sb.s > 0 THEN
                 CASE WHEN a.column_name = b.column_name THEN 1.0 ELSE corr(a.value, b.value) END END AS r
        FROM l a JOIN l b ON a.device_id = b.device_id
        JOIN st sa ON sa.column_name = a.column_name JOIN st sb ON sb.column_name = b.column_name
        GROUP BY a.column_name, b.column_name, sa.s, sb.s"""


def feature_screening_sql(raw: str, outlier_input: str, cols: list[str],
                          max_null: float = 0.8, max_corr: float = 0.9) -> str:
    raw_cols = [c for c in cols]
    return f"""WITH m AS ({missing_report_sql(raw, raw_cols)}),
        c AS ({correlation_matrix_sql(outlier_input, cols)}),
        best AS (
          SELECT column_a AS column_name, arg_min(column_b, (-abs(r), column_b)) AS best_partner,
                 max(abs(r)) AS best_abs_r
          FROM c WHERE column_a <> column_b AND r IS NOT NULL GROUP BY column_a),
        names AS (SELECT unnest([{', '.join(repr(c) for c in cols)}]) AS column_name)
        SELECT n.column_name, coalesce(m.null_share, 0.0) AS null_share, b.best_partner, b.best_abs_r,
               coalesce(m.null_share, 0.0) > {max_null} AS mostly_missing,
               coalesce(b.best_abs_r > {max_corr}, false) AS correlated
        FROM names n LEFT JOIN m ON m.column_name = n.column_name LEFT JOIN best b ON b.column_name = n.column_name"""

"""Column statistics computed as distributed aggregates.

Wide tables are unpivoted to (column_name, value) so that one aggregation
covers every column. Exact quantiles avoid gathering a column in one task:
values are reduced to (value, count) pairs, positioned with a running count
(see ``ordering.running_totals``) and the order statistics at the wanted
ranks are picked with an equi-join on the column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.ordering import running_totals


def unpivot(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form (ids..., column_name, value) with values cast to double."""
    cast = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return cast.unpivot(list(id_cols), list(value_cols), name, value)


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population deviation) of every column, in one pass.

    Only the 2 x len(cols) numbers reach the driver.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c)).alias(f"m_{c}"), F.stddev_pop(F.col(c)).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For each group with n non-NULL values and each p, the result is the
    value at 0-based position p*(n-1), interpolated between its floor and
    ceiling ranks. One row per group with one column per entry of ``probs``.
    The wanted ranks are broadcast, so groups must be few, such as column names.
    """
    group_cols = list(group_cols)
    vals = long_df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, [F.col(value).asc()], {"_cum": F.col("_c")}, group_cols)
    cum = cum.withColumn("_lo_rank", F.col("_cum") - F.col("_c"))  # ranks [_lo_rank, _cum-1]
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))

    targets = []
    for name, p in probs.items():
        pos = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        targets.append(sizes.select(*group_cols, F.lit(name).alias("_q"),
                                    F.floor(pos).cast("long").alias("_r"), F.lit("lo").alias("_side"),
                                    (pos - F.floor(pos)).alias("_frac")))
        targets.append(sizes.select(*group_cols, F.lit(name).alias("_q"),
                                    F.ceil(pos).cast("long").alias("_r"), F.lit("hi").alias("_side"),
                                    (pos - F.floor(pos)).alias("_frac")))
    tgt = targets[0]
    for t in targets[1:]:
        tgt = tgt.unionByName(t)
    picked = (cum.join(F.broadcast(tgt), on=group_cols, how="inner")
                 .where((F.col("_r") >= F.col("_lo_rank")) & (F.col("_r") < F.col("_cum")))
                 .groupBy(*group_cols, "_q")
                 .agg(F.first(F.when(F.col("_side") == "lo", F.col(value)), ignorenulls=True).alias("_lo"),
                      F.first(F.when(F.col("_side") == "hi", F.col(value)), ignorenulls=True).alias("_hi"),
                      F.first("_frac").alias("_frac")))
    interp = picked.select(*group_cols, "_q",
                           (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("_v"))
    return (interp.groupBy(*group_cols).pivot("_q", list(probs)).agg(F.first("_v")))

"""Global orderings without a single-partition window.

A window with no PARTITION BY (or one whose partition is a hot key) runs in
one task. These helpers instead range-partition the rows on the full sort
key, freeze that assignment with a reliable checkpoint, take per-partition
sums (a table of at most ``buckets`` x groups rows), turn them into offsets
and finish with a window inside each range partition. Work stays spread
over ``buckets`` tasks however skewed the data is, provided the sort key is
a total order (end it with a unique column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.sources.sinks import cut_lineage

_PID = "_range_part"


def _default_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def running_totals(df: DataFrame, order: Sequence[Column], sums: dict[str, Column],
                   group_cols: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order`` within ``group_cols``.

    ``order`` must be a total order of the rows in each group (ties make the
    running value of tied rows depend on their placement). A running count
    of ``F.lit(1)`` is the 1-based position.
    """
    buckets = buckets or _default_buckets(df)
    group_cols = list(group_cols)
    names = list(sums)
    staged = df.select("*", *[sums[n].alias(f"_v_{n}") for n in names])
    sort_key = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ranged = cut_lineage(staged.repartitionByRange(buckets, *sort_key)
                         .withColumn(_PID, F.spark_partition_id()))

    stats = ranged.groupBy(_PID, *group_cols).agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in names])
    w_off = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    w_off = w_off.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(_PID, *group_cols,
                           *[F.coalesce(F.sum(f"_s_{n}").over(w_off), F.lit(0)).alias(f"_o_{n}")
                             for n in names])

    w_in = (Window.partitionBy(_PID, *group_cols).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = ranged.join(offsets, on=[_PID, *group_cols], how="inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(w_in)).alias(n) for n in names],
    )
    return out


def positions(df: DataFrame, order: Sequence[Column], name: str = "position",
              group_cols: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """1-based row number in ``order`` (a total order) within ``group_cols``."""
    out = running_totals(df, order, {name: F.lit(1).cast("long")}, group_cols, buckets)
    return out


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row as typed literals.

    The aggregate runs as its own small job and only its handful of values
    reach the driver; ``df`` is neither shuffled nor joined.
    """
    row = one_row.collect()[0]
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in one_row.schema.fields])

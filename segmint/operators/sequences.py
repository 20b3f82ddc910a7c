"""Per-key time sequences: neighbours, gap sessions and runs.

A per-device window over all of a device's rows puts a hot device (a shared
test phone can hold a tenth of the log) into one task. Here rows are first
split into (key, time bucket) window partitions; the row before the first
row of a bucket, or after its last, comes from a small per-bucket summary
with one row per (key, bucket), and running counts get per-bucket offsets
the same way. The result equals a per-key window, with every window
partition bounded by the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   bucket: Column, prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for each column in ``order`` + ``carry``.

    ``order`` (ascending) must be compatible with ``bucket``: rows of an
    earlier bucket sort before rows of a later one.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    fields = order + [c for c in carry if c not in order]
    pack = F.struct(*[F.col(c) for c in fields])
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if prev:
        b = b.withColumn("_prev_in", F.lag(pack).over(w))
    if nxt:
        b = b.withColumn("_next_in", F.lead(pack).over(w))

    summary = b.groupBy(*keys, _B).agg(F.min(pack).alias("_first"), F.max(pack).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(_B)
    cols = [*keys, _B]
    if prev:
        cols.append(F.lag("_last").over(ws).alias("_prev_b"))
    if nxt:
        cols.append(F.lead("_first").over(ws).alias("_next_b"))
    summary = summary.select(*cols)

    j = b.join(summary, on=[*keys, _B], how="inner")
    out_cols = [F.col(c) for c in df.columns]
    if prev:
        p = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
        out_cols += [p[c].alias(f"prev_{c}") for c in fields]
    if nxt:
        n = F.coalesce(F.col("_next_in"), F.col("_next_b"))
        out_cols += [n[c].alias(f"next_{c}") for c in fields]
    out_cols.append(F.col(_B))
    return j.select(*out_cols)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: Column,
                  name: str) -> DataFrame:
    """Inclusive running count of ``flag`` per key, in ``order`` (bucketed by ``_seq_bucket``).

    Rows that tie in ``order`` share a count that includes all of their flags,
    so exact duplicates stay together however they are sorted.
    Expects the ``_seq_bucket`` column left by :func:`with_neighbors`.
    """
    keys, order = list(keys), list(order)
    f = df.withColumn("_flag", flag.cast("long"))
    w = (Window.partitionBy(*keys, _B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    f = f.withColumn("_in", F.sum("_flag").over(w))
    per_bucket = f.groupBy(*keys, _B).agg(F.sum("_flag").alias("_cnt"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, _B, F.coalesce(F.sum("_cnt").over(wb), F.lit(0)).alias("_off"))
    j = f.join(per_bucket, on=[*keys, _B], how="inner")
    return j.withColumn(name, F.col("_off") + F.col("_in")).drop("_flag", "_in", "_off")


def time_bucket(micros: Column, seconds: int) -> Column:
    """Coarse bucket of an epoch-microsecond time, for :func:`with_neighbors`."""
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("long")


def gap_sessions(df: DataFrame, keys: Sequence[str], ts_micros: str, tiebreak: Sequence[str],
                 gap_minutes: int, bucket_seconds: int = 3600, name: str = "session_number") -> DataFrame:
    """Number sessions per key: a new one at the first row and after a gap > ``gap_minutes``.

    Rows with equal times share a session. Numbers run from 1 per key in
    time order, across days.
    """
    order = [ts_micros, *tiebreak]
    n = with_neighbors(df, keys, order, [], time_bucket(F.col(ts_micros), bucket_seconds), nxt=False)
    gap = F.lit(gap_minutes * 60_000_000)
    starts = F.col(f"prev_{ts_micros}").isNull() | ((F.col(ts_micros) - F.col(f"prev_{ts_micros}")) > gap)
    s = running_count(n, keys, order, starts, name)
    return s.drop(*[c for c in s.columns if c.startswith("prev_")], _B)


def sessions_per_day(df: DataFrame, key: str, ts_micros: str, day: str, gap_minutes: int, bucket_seconds: int = 3600) -> DataFrame:
    """``day, key, session_count``: how many of a key's sessions have rows on each day.

    Sessions are those of :func:`gap_sessions`. Rows are first joined into
    stretches without a gap inside their time bucket; only these few stretches
    of a key are then ordered together, so no row is shuffled twice.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    inside = Window.partitionBy(key, _B).orderBy(ts_micros)
    rows = df.select(key, day, ts_micros, time_bucket(F.col(ts_micros), bucket_seconds).alias(_B))
    after_gap = rows.withColumn("_new", F.when(F.col(ts_micros) - F.lag(ts_micros).over(inside) > gap, 1))
    stretches = (after_gap.withColumn("_stretch", F.count("_new").over(inside))
                 .groupBy(key, _B, "_stretch", day).agg(F.min(ts_micros).alias("_from"), F.max(ts_micros).alias("_to")))

    ordered = Window.partitionBy(key).orderBy("_from", "_to")
    before = F.max("_to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.withColumn("_start", F.when(before.isNull() | (F.col("_from") - before > gap), 1))
    numbered = starts.withColumn("_session", F.count("_start").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(day, key).agg(F.count_distinct("_session").alias("session_count"))

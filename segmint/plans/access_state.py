"""Per-device access state, kept by daily merges.

State: one row per device_id with account_id (smallest non-NULL account),
first_seen and last_seen (local wall-clock). A day's run writes one row for
each device active that day, as a new layer; nothing written before is
touched. Reading the state folds the layers' rows per device with min / max
/ min. Eight layers of one size are folded into a larger one, so there are
never many, and a row is rewritten only as often as the layers grow eightfold.

A commit log records the merged days and each snapshot's layers: a
committed day is skipped, so replays are no-ops, and since folding is
commutative and idempotent, days can arrive in any order. A restart resumes
after the last committed day.

Layout under ``root``: ``layers/v<n>`` (Parquet) and ``_commits/<n>.json``.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.time import local_wallclock
from segmint.plans.labels import access_rows
from segmint.sources.sinks import create_file, cut_lineage, new_version
from segmint.sources.tables import scan_dates

STATE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
])
#: A layer also knows the first log day on which it saw each device.
LAYER_SCHEMA = T.StructType([*STATE_SCHEMA.fields, T.StructField("first_day", T.DateType())])
#: Layers of one size that are folded into the next size.
FOLD = 8


def summarize(rows: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-device state of a set of activity rows."""
    g = rows.groupBy("device_id").agg(F.min("account_id").alias("account_id"),
                                      F.min("micros").alias("_lo"), F.max("micros").alias("_hi"))
    return g.select("device_id", "account_id",
                    local_wallclock(F.col("_lo"), cfg.utc_offset_hours).alias("first_seen"),
                    local_wallclock(F.col("_hi"), cfg.utc_offset_hours).alias("last_seen"))


def fold(rows: DataFrame) -> DataFrame:
    """One row per device: smallest account, earliest first and latest last time, first day."""
    return rows.groupBy("device_id").agg(F.min("account_id").alias("account_id"), F.min("first_seen").alias("first_seen"),
                                         F.max("last_seen").alias("last_seen"), F.min("first_day").alias("first_day"))


class AccessStateTable:
    """Layered table of the device access state at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None

    # The log is a folder of small JSON files, read through Spark so that any
    # Hadoop-compatible store works. It is read once per table object and
    # extended in memory as this object commits.
    def commits(self) -> list[dict]:
        if self._log is None:
            self._log = self._read_log()
        return list(self._log)

    def _read_log(self) -> list[dict]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return []
        return sorted((json.loads(r[0]) for r in self.spark.read.text(path.toString()).collect()), key=lambda r: r["version"])

    def active_devices(self) -> dict[str, int]:
        """Number of active devices of each merged day."""
        return {day: n for c in self.commits() for day, n in c["days"].items()}

    def committed_days(self) -> set[str]:
        return set(self.active_devices())

    def layers(self) -> list[dict]:
        log = self.commits()
        return log[-1]["layers"] if log else []

    def _rows(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], LAYER_SCHEMA)
        return self.spark.read.schema(LAYER_SCHEMA).parquet(*[layer["path"] for layer in layers])

    def state(self) -> DataFrame:
        """The state with each device's first day."""
        return fold(self._rows(self.layers()))

    def current(self) -> DataFrame:
        return self.state().select(*STATE_SCHEMA.names)

    def _write(self, rows: DataFrame, size: int) -> dict:
        path = new_version(f"{self.root}/layers")
        rows.select(*LAYER_SCHEMA.names).write.parquet(path)
        return {"path": path, "size": size}

    def commit(self, changes: DataFrame, days: dict[str, int] | None = None) -> None:
        """Add a layer of changed devices as a new snapshot, and record the days it merges with their active devices.

        Without ``days`` the layer belongs to no whole day. For a single day, None stands for the number of rows written.
        """
        layers = [*self.layers(), self._write(changes, 0)]
        days = {day: self._rows(layers[-1:]).count() if n is None else n for day, n in (days or {}).items()}
        while len(layers) >= FOLD and layers[-FOLD]["size"] == layers[-1]["size"]:
            layers[-FOLD:] = [self._write(fold(self._rows(layers[-FOLD:])), layers[-1]["size"] + 1)]
        record = {"version": len(self.commits()) + 1, "days": days, "layers": layers}
        create_file(self.spark, f"{self.root}/_commits/{record['version']:012d}.json", json.dumps(record))
        self._log = [*self.commits(), record]


def _day_logs(app: DataFrame, web: DataFrame, start: _dt.date, end: _dt.date) -> tuple[DataFrame, DataFrame]:
    return scan_dates(app, "event_date", start, end), scan_dates(web, "date", f"{start:%Y%m%d}", f"{end:%Y%m%d}")


def upsert_day(table: AccessStateTable, app: DataFrame, web: DataFrame, day: _dt.date,
               cfg: ShopConfig = DEFAULT_CONFIG) -> bool:
    """Merge one day into the state; returns False when the day was already committed.

    The run reads that day's logs and writes its active devices only.
    """
    key = day.isoformat()
    if key in table.committed_days():
        return False
    active = summarize(access_rows(*_day_logs(app, web, day, day), cfg), cfg)
    table.commit(active.withColumn("first_day", F.lit(day)), {key: None})
    return True


def catch_up(table: AccessStateTable, app: DataFrame, web: DataFrame, days: list[_dt.date],
             cfg: ShopConfig = DEFAULT_CONFIG) -> None:
    """Merge several missing days as one snapshot, in one pass over their logs."""
    wanted = [day for day in days if day.isoformat() not in table.committed_days()]
    if not wanted:
        return
    rows = access_rows(*_day_logs(app, web, min(wanted), max(wanted)), cfg).where(F.col("log_day").isin(wanted))
    daily = cut_lineage(rows.groupBy("log_day", "device_id").agg(F.min("account_id").alias("account_id"), F.min("micros").alias("lo"), F.max("micros").alias("hi")))
    active = {r["log_day"].isoformat(): r["count"] for r in daily.groupBy("log_day").count().collect()}
    at = [local_wallclock(F.col(c), cfg.utc_offset_hours).alias(name) for c, name in (("lo", "first_seen"), ("hi", "last_seen"))]
    table.commit(fold(daily.select("device_id", "account_id", *at, F.col("log_day").alias("first_day"))), {d.isoformat(): active.get(d.isoformat(), 0) for d in wanted})


def merge_run_date(table: AccessStateTable, app: DataFrame, web: DataFrame, run_date: _dt.date,
                   cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge ``run_date``, after all earlier days that are missing; report each day merged up to it.

    Returns ``day, inserted, updated, devices``: devices new that day, its
    other active devices, and all devices known after it. Days merged later or out of order don't shift the numbers,
    since the state knows each device's first day. Days without active devices have no row.
    """
    if run_date.isoformat() not in table.committed_days():
        catch_up(table, app, web, [d for d in activity_days(scan_dates(app, "event_date", end=run_date), scan_dates(web, "date", end=f"{run_date:%Y%m%d}")) if d < run_date], cfg)
        upsert_day(table, app, web, run_date, cfg)
    new = {r["first_day"].isoformat(): r["count"] for r in table.state().groupBy("first_day").count().collect()}
    report, known = [], 0
    for day, active in sorted(table.active_devices().items()):
        if active and day <= run_date.isoformat():
            known += new.get(day, 0)
            report.append((_dt.date.fromisoformat(day), new.get(day, 0), active - new.get(day, 0), known))
    return table.spark.createDataFrame(report, "day date, inserted bigint, updated bigint, devices bigint")


def activity_days(app: DataFrame, web: DataFrame) -> list[_dt.date]:
    """Distinct run days present in either log (one value per calendar day)."""
    a = app.select(F.col("event_date").alias("d"))
    w = web.select(F.to_date(F.col("date"), "yyyyMMdd").alias("d"))
    return sorted(r[0] for r in a.unionByName(w).distinct().collect() if r[0] is not None)


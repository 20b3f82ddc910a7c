"""Device access state kept current from the app and web logs read as streams.

Both logs are read as file streams with declared schemas, reduced to
(device, account, instant) rows, unioned and aggregated per device in
update mode: the state store keeps one row per device and no row is ever
dropped for lateness (there is no watermark; a late row still widens its
device). Each micro-batch of updated devices becomes a layer of the state
table by ``foreachBatch``, so a batch writes no more than it changed.
Layers are folded with min / max, so a replayed batch after a restart
changes nothing, and the checkpoint makes the file sources resume where
they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.plans.access_state import AccessStateTable
from segmint.plans.labels import access_rows
from segmint.sources.schemas import APP_EVENTS, WEB_SESSIONS
from segmint.sources.sinks import is_folder


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """File stream over ``path``: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder for that name.
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def access_stream(spark: SparkSession, app_path: str, web_path: str, cfg: ShopConfig = DEFAULT_CONFIG,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-device aggregate of both logs (account, first and last micros)."""
    app = _file_stream(spark, app_path, APP_EVENTS, max_files_per_trigger)
    web = _file_stream(spark, web_path, WEB_SESSIONS, max_files_per_trigger)
    rows = access_rows(app, web, cfg)
    return rows.groupBy("device_id").agg(F.min("account_id").alias("account_id"),
                                         F.min("micros").alias("_lo"), F.max("micros").alias("_hi"))


def _to_state(batch: DataFrame, cfg: ShopConfig) -> DataFrame:
    from segmint.functions.time import local_wallclock
    return batch.select("device_id", "account_id",
                        local_wallclock(F.col("_lo"), cfg.utc_offset_hours).alias("first_seen"),
                        local_wallclock(F.col("_hi"), cfg.utc_offset_hours).alias("last_seen"))


def run_access_stream(spark: SparkSession, app_path: str, web_path: str, root: str,
                      cfg: ShopConfig = DEFAULT_CONFIG, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start (and, with ``available_now``, finish) the stream into the state table at ``root``.

    A batch replayed after a stop adds its devices a second time, which
    changes nothing. The checkpoint lives at ``root/_checkpoint``.
    """
    agg = access_stream(spark, app_path, web_path, cfg, max_files_per_trigger)
    state_root = root.rstrip("/")

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        changed = _to_state(batch, cfg).withColumn("first_day", F.lit(None).cast("date"))
        AccessStateTable(batch.sparkSession, state_root).commit(changed)

    writer = (agg.writeStream.outputMode("update")
                 .option("checkpointLocation", f"{state_root}/_checkpoint")
                 .foreachBatch(merge_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The state after the last complete batch; no rows before the first."""
    return AccessStateTable(spark, root).current()

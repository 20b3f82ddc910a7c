"""Readers for the shop's tables.

Each table lives as Parquet at ``<data_dir>/<name>.parquet`` (a file or a
folder of part files). Reads always use the declared schema.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def scan_dates(df: DataFrame, column: str, start: _dt.date | str | None = None,
               end: _dt.date | str | None = None) -> DataFrame:
    """Keep rows whose date column lies in [start, end] (inclusive); bounds are text where the column is.

    On a date-partitioned table this prunes partitions; on plain Parquet
    the bounds become pushed filters.
    """
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def scan_shards(spark: SparkSession, root: str, prefix: str, start: _dt.date, end: _dt.date,
                schema: T.StructType | None = None) -> DataFrame:
    """Read a family of daily shard folders ``<root>/<prefix>_yyyyMMdd`` for days in [start, end].

    Only the shards of the range are listed and read (one brace glob), and
    each row carries ``shard_date`` taken from its folder name.
    """
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    if not days:
        raise ValueError("empty shard range")
    glob = f"{root.rstrip('/')}/{prefix}_{{{','.join(d.strftime('%Y%m%d') for d in days)}}}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(glob)
    suffix = F.regexp_extract(F.col("_metadata.file_path"), rf"{prefix}_(\d{{8}})/", 1)
    return df.withColumn("shard_date", F.to_date(suffix, "yyyyMMdd"))


@dataclass(frozen=True)
class ShopTables:
    """Lazy handles on every input table of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV export with a declared schema (no inference)."""
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(schema).csv(path))


def read_id_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a text log of decimal ids, one per line, keeping file order.

    Blank or non-numeric lines are skipped. ``line_order`` is the position
    of the line in the log: with ``_file`` and ``_block`` (the split start)
    it orders lines as they appear in the log, without collecting it.
    """
    raw = (spark.read.text(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_block", F.col("_metadata.file_block_start"))
           .withColumn("_offset", F.monotonically_increasing_id()))
    ids = raw.select(
        F.col("_file"), F.col("_block"), F.col("_offset"),
        F.trim(F.col("value")).try_cast("bigint").alias("id"),
    )
    return ids.where(F.col("id").isNotNull())

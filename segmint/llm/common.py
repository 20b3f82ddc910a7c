"""Reading corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.sources.sinks import ensure_checkpoint_dir
from segmint.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table; ``<data_dir>/<name>.parquet`` is a file or a folder."""
    return spark.read.parquet(table_path(data_dir, name))


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """Name a fresh folder below the shared checkpoint folder.

    The folder is removed when the Spark application ends, so results that
    read it stay valid for as long as the session does.
    """
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet into shared storage and return the written table.

    This cuts the lineage: whatever reads the result survives lost executors,
    and work used more than once runs only once.
    """
    path = new_shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time.

    Inside array functions Spark may otherwise evaluate it again for every element.
    """
    return F.transform(F.array(value), lambda v: use(v))[0]

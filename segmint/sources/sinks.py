"""Table sinks and the job workspace.

Jobs write their tables under a workspace root taken from the session:
``segmint.output.dir`` when set, else the session's ``spark.sql.warehouse.dir``.
Each input folder gets its own sub-folder, so runs over different inputs do
not overwrite each other. Lineage is cut with ``checkpoint()`` into the
folder named by ``spark.checkpoint.dir``; when the session has none, one is
placed under the workspace root (never a machine-local temporary folder).
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get("segmint.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/segmint"
    return root.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder for the tables derived from one input folder."""
    norm = os.path.normpath(data_dir) if "://" not in data_dir else data_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{workspace_root(spark)}/{tag}-{digest}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{job_dir(spark, data_dir)}/{name}"


def new_version(path: str) -> str:
    """A folder below ``path`` that no other run has written or reads."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version as complete; readers only see published ones."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/_PUBLISHED")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it exists, so of two writers only one succeeds."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(text.encode()))
    out.close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest published version below ``path``, or None."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v*/_PUBLISHED")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    return max((f.getPath().getParent().toString() for f in files), default=None)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it whole, and read it back.

    The written table is the result: later steps read it instead of
    recomputing the plan, and it survives the loss of executors.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def write_day(df: DataFrame, path: str, date_column: str) -> None:
    """Replace only the partitions of the dates present in ``df``.

    Uses dynamic partition overwrite, so other days of the table stay as
    they are and rerunning a day replaces it instead of appending.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_column)
       .parquet(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as headered CSV (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_id_log(df: DataFrame, column: str, path: str) -> None:
    """Write one decimal id per line, in ascending id order across part files."""
    (df.select(F.col(column)).orderBy(F.col(column))
       .select(F.col(column).cast("string").alias("value"))
       .write.mode("overwrite").text(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON-lines files, replacing the folder whole."""
    df.write.mode("overwrite").json(path)

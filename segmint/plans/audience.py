"""Audience activation: segments, fifty-record JSON payloads, activation and reset.

Batches are cut from a per-segment position computed with range-partitioned
running counts (no single-partition window even when one segment holds most
rows); each batch then gathers at most ``size`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.operators.ordering import positions


def segment_audiences(send_list: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Name the send groups; rows without a device id or a known group are dropped."""
    seg = None
    for group, name in cfg.segment_names:
        cond = F.col("_group") == F.lit(group)
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
    return (send_list.where(F.col("device_id").isNotNull())
                     .select("device_id", seg.alias("segment"))
                     .where(F.col("segment").isNotNull()))


def batch_records(records: DataFrame, order: list, size: int, group_cols: list[str],
                  record: F.Column) -> DataFrame:
    """Cut ordered records into numbered batches of at most ``size``.

    Returns one row per batch: group columns, batch, records and the
    ordered list of record structs.
    """
    pos = positions(records.withColumn("_rec", record), order, "_pos", group_cols)
    batched = pos.withColumn("batch", ((F.col("_pos") - 1) / F.lit(size)).cast("int") + 1)
    return (batched.groupBy(*group_cols, "batch")
                   .agg(F.array_sort(F.collect_list(F.struct("_pos", "_rec"))).alias("_items"))
                   .select(*group_cols, "batch", F.size("_items").cast("int").alias("records"),
                           F.transform("_items", lambda s: s["_rec"]).alias("_records")))


def batch_payloads(audience: DataFrame, size: int = DEFAULT_CONFIG.payload_size) -> DataFrame:
    """JSON payloads of at most ``size`` (device_ids, AB_test) records per segment."""
    rec = F.struct(F.col("device_id").alias("device_ids"), F.col("segment").alias("AB_test"))
    b = batch_records(audience, [F.col("device_id").asc()], size, ["segment"], rec)
    return b.select("segment", "batch", "records",
                    F.to_json(F.struct(F.col("_records").alias("customers"))).alias("payload"))


def customer_payloads(ids: DataFrame, id_col: str, order: list, segment: str,
                      size: int = DEFAULT_CONFIG.payload_size) -> DataFrame:
    """Payloads of (customer_id, buy_segment) records, ids as JSON numbers."""
    rec = F.struct(F.col(id_col).cast("long").alias("customer_id"), F.lit(segment).alias("buy_segment"))
    b = batch_records(ids, order, size, [], rec)
    return b.select("batch", "records",
                    F.to_json(F.struct(F.col("_records").alias("customers"))).alias("payload"))


def activate_customers(customers: DataFrame, size: int = DEFAULT_CONFIG.payload_size) -> DataFrame:
    """Mark every customer 'active': payloads ordered by customer id."""
    ids = customers.select(F.col("id").alias("customer_id"))
    return customer_payloads(ids, "customer_id", [F.col("customer_id").asc()], "active", size)


def reset_customers(log_ids: DataFrame, size: int = DEFAULT_CONFIG.payload_size) -> DataFrame:
    """Give every logged id an empty segment, in log order."""
    order = [F.col("_file").asc(), F.col("_block").asc(), F.col("_offset").asc()]
    return customer_payloads(log_ids, "id", order, "", size)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SEGMENT_AUDIENCES_SQL = "SELECT device_id, CASE _group " + " ".join(
    f"WHEN {g} THEN '{n}'" for g, n in DEFAULT_CONFIG.segment_names) + """ END AS segment
FROM send_list WHERE device_id IS NOT NULL AND _group IN (0, 1, 2)"""

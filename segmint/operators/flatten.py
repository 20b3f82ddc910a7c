"""Flattening of the nested logs and exact-row deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG
from segmint.functions.params import custom_dimension
from segmint.functions.platforms import web_platform
from segmint.functions.time import hit_micros, instant, local_date


def hit_arrays(fields: dict[str, str]) -> F.Column:
    """The session's hits reduced to the named fields (name -> path inside a hit).

    Field extraction from the hits array (``hits.time``) lets Parquet read
    only those leaves; exploding or mapping over whole hits would read every
    field of every hit.
    """
    return F.arrays_zip(*[F.col(f"hits.{path}").alias(name) for name, path in fields.items()])


def explode_hits(web: DataFrame, fields: dict[str, str], keep: list) -> DataFrame:
    """One row per hit with the ``keep`` session columns and a struct ``h`` of the named fields."""
    return web.select(*keep, F.explode(hit_arrays(fields)).alias("h"))


def app_event_params(app: DataFrame) -> DataFrame:
    """One row per element of ``event_params``, with its event's columns.

    Events with an empty or NULL array give no row; repeated rows and
    repeated keys each give their own row.
    """
    return app.select(
        "event_date", "event_timestamp", "event_name",
        F.col("user_pseudo_id").alias("device_id"),
        F.posexplode("event_params").alias("_pos", "_p"),
    ).select(
        "event_date", "event_timestamp", "event_name", "device_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_p.key").alias("param_key"),
        F.col("_p.value.string_value").alias("string_value"),
        F.col("_p.value.int_value").alias("int_value"),
    )


def web_hits(web: DataFrame, offset_hours: int, account_dimension: int = 1) -> DataFrame:
    """One row per web hit with its instant, local day, platform and account."""
    h = web.select("fullVisitorId", "visitId", "visitStartTime", "date", "device",
                   F.explode("hits").alias("h"))
    us = hit_micros(F.col("visitStartTime"), F.col("h.time"))
    return h.select(
        F.col("fullVisitorId").alias("device_id"),
        F.col("visitId").alias("visit_id"),
        F.col("date").alias("session_date"),
        F.col("h.hitNumber").alias("hit_number"),
        instant(us).alias("hit_ts"),
        local_date(us, offset_hours).alias("local_date"),
        web_platform(F.col("device")).alias("platform"),
        F.col("h.dataSource").alias("data_source"),
        F.col("h.eventInfo.eventCategory").alias("event_category"),
        F.col("h.eventInfo.eventAction").alias("event_action"),
        custom_dimension(F.col("h.customDimensions"), account_dimension).alias("account_id"),
        F.when(F.col("h.product").isNull(), 0).otherwise(F.size("h.product")).cast("int").alias("product_count"),
    )


def web_hit_product_dims(web: DataFrame) -> DataFrame:
    """One row per custom dimension of each product of each hit."""
    h = web.select("fullVisitorId", "visitId", F.explode("hits").alias("h"))
    p = h.select("fullVisitorId", "visitId", F.col("h.hitNumber").alias("hit_number"),
                 F.posexplode("h.product").alias("_pp", "_p"))
    d = p.select("fullVisitorId", "visitId", "hit_number", "_pp",
                 F.col("_p.isImpression").alias("is_impression"),
                 F.explode("_p.customDimensions").alias("_d"))
    return d.select(
        F.col("fullVisitorId").alias("device_id"),
        F.col("visitId").alias("visit_id"),
        "hit_number",
        (F.col("_pp") + 1).cast("int").alias("product_position"),
        "is_impression",
        F.col("_d.index").alias("dim_index"),
        F.col("_d.value").alias("dim_value"),
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over every column, nested values compared element-wise."""
    return df.distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns.

APP_EVENT_PARAMS_SQL = """
SELECT e.event_date, e.event_timestamp, e.event_name, e.user_pseudo_id AS device_id,
       CAST(x.i AS INTEGER) AS position, e.event_params[x.i].key AS param_key,
       e.event_params[x.i].value.string_value AS string_value, e.event_params[x.i].value.int_value AS int_value
FROM app_events e, LATERAL (SELECT unnest(range(1, len(e.event_params) + 1)) AS i) x
"""

WEB_HITS_SQL = f"""
SELECT s.fullVisitorId AS device_id, s.visitId AS visit_id, s.date AS session_date, u.h.hitNumber AS hit_number,
       make_timestamp((s.visitStartTime * 1000 + u.h.time) * 1000) AS hit_ts,
       CAST(make_timestamp((s.visitStartTime * 1000 + u.h.time) * 1000 + {DEFAULT_CONFIG.utc_offset_hours * 3_600_000_000}) AS DATE) AS local_date,
       CASE WHEN s.device.deviceCategory IN ('mobile', 'tablet') THEN 'mobile'
            WHEN s.device.deviceCategory = 'desktop' THEN 'desktop' END AS platform,
       u.h.dataSource AS data_source, u.h.eventInfo.eventCategory AS event_category,
       u.h.eventInfo.eventAction AS event_action,
       list_max(list_transform(list_filter(u.h.customDimensions, lambda d: d.index = {DEFAULT_CONFIG.account_dimension}),
                               lambda d: d.value)) AS account_id,
       CAST(coalesce(len(u.h.product), 0) AS INTEGER) AS product_count
FROM web_sessions s, unnest(s.hits) AS u(h)
"""

WEB_HIT_PRODUCT_DIMS_SQL = """
SELECT s.fullVisitorId AS device_id, s.visitId AS visit_id, u.h.hitNumber AS hit_number,
       CAST(x.i AS INTEGER) AS product_position, u.h.product[x.i].isImpression AS is_impression,
       d.dim.index AS dim_index, d.dim.value AS dim_value
FROM web_sessions s, unnest(s.hits) AS u(h),
     LATERAL (SELECT unnest(range(1, coalesce(len(u.h.product), 0) + 1)) AS i) x,
     LATERAL (SELECT unnest(u.h.product[x.i].customDimensions) AS dim) d
"""

APP_EVENT_DEDUPE_SQL = "SELECT DISTINCT * FROM app_events"

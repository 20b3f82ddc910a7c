"""Weekly retention of the devices that were first seen in the same week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.time import local_date
from segmint.plans.labels import access_rows


def retention_cohorts(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active devices per source, week of first activity and number of weeks since a device's first day.

    A device's activity becomes one set of days, which is small however many
    events it has, so the logs are shuffled once and pre-aggregated.
    """
    rows = access_rows(app, web, cfg).select("source", "device_id", local_date(F.col("micros"), cfg.utc_offset_hours).alias("day"))
    devices = (rows.groupBy("source", "device_id").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
               .select("source", F.to_date(F.date_trunc("week", "first")).alias("cohort_week"),
                       F.array_distinct(F.transform("days", lambda d: F.floor(F.datediff(d, F.col("first")) / 7).cast("int"))).alias("weeks")))
    active = devices.select("source", "cohort_week", F.explode("weeks").alias("week")).groupBy("source", "cohort_week", "week").agg(F.count("*").alias("active"))
    # Every device is active in its week 0, so that row has the cohort's size.
    sizes = active.where("week = 0").select("source", "cohort_week", F.col("active").alias("devices"))
    return active.join(sizes, ["source", "cohort_week"]).select(
        "source", "cohort_week", "week", "devices", "active", (F.col("active") / F.col("devices")).alias("share"))


#: What ``retention_cohorts`` returns, in DuckDB SQL over the shop's tables.
RETENTION_COHORTS_SQL = """
WITH seen AS (
  SELECT 'app' AS source, user_pseudo_id AS device_id, event_timestamp AS us FROM app_events
  UNION ALL
  SELECT 'web', fullVisitorId, (visitStartTime * 1000 + h.time) * 1000
  FROM (SELECT fullVisitorId, visitStartTime, unnest(hits) AS h FROM web_sessions)
  WHERE h.dataSource IS NOT NULL AND h.dataSource <> 'app'
),
days AS (SELECT DISTINCT source, device_id, CAST(make_timestamp(us + 7 * 3600000000) AS DATE) AS day FROM seen),
firsts AS (SELECT source, device_id, min(day) AS first FROM days GROUP BY source, device_id),
weeks AS (SELECT DISTINCT d.source, d.device_id, CAST(date_trunc('week', f.first) AS DATE) AS cohort_week,
                 CAST((d.day - f.first) // 7 AS INTEGER) AS week
          FROM days d JOIN firsts f ON f.source = d.source AND f.device_id = d.device_id),
sizes AS (SELECT source, cohort_week, count(DISTINCT device_id) AS devices FROM weeks GROUP BY source, cohort_week)
SELECT w.source, w.cohort_week, w.week, s.devices, count(*) AS active, count(*) / CAST(s.devices AS DOUBLE) AS share
FROM weeks w JOIN sizes s ON s.source = w.source AND s.cohort_week = w.cohort_week
GROUP BY w.source, w.cohort_week, w.week, s.devices
"""

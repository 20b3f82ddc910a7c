"""Cross-device identity: app devices and web visitors linked to accounts.

Pairs are reduced with grouped aggregates (no per-device window), so a
shared device with many rows is pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.params import anonymous_to_null, custom_dimension
from segmint.functions.platforms import web_platform
from segmint.functions.time import parse_yyyymmdd
from segmint.operators.components import smallest_connected
from segmint.operators.flatten import hit_arrays
from segmint.sources.sinks import cut_lineage


def _keep_pairs(pairs: DataFrame, max_ids: int) -> DataFrame:
    """Pairs of devices with at most ``max_ids`` of them, with the device's ``pair_count`` and ``first_date``.

    The pairs are written out first, so that the log behind them is read once.
    """
    pairs = cut_lineage(pairs)
    per_device = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("pair_count"), F.min("_pair_first").alias("first_date"))
    j = pairs.join(per_device, "device_id", "inner")
    return j.where((F.col("pair_count") <= max_ids)
                   & ((F.col("pair_count") == 1) | F.col("account_id").isNotNull()))


def app_identity(app: DataFrame, max_ids: int = 3) -> DataFrame:
    """First record per (device, account) of the app log, devices with at most ``max_ids`` pairs."""
    rows = app.select(F.lower(F.col("user_pseudo_id")).alias("device_id"),
                      anonymous_to_null(F.col("user_id")).alias("account_id"), "event_date")
    pairs = rows.groupBy("device_id", "account_id").agg(F.min("event_date").alias("_pair_first"))
    kept = _keep_pairs(pairs, max_ids)
    return kept.select("device_id", "account_id",
                       F.lower(F.coalesce(F.col("account_id"), F.col("device_id"))).alias("user_key"),
                       "first_date", "pair_count")


def web_identity(web: DataFrame, max_ids: int = 3, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """First record per (visitor, account) from hit dimension 1, visitors with at most ``max_ids`` pairs."""
    hits = web.select("fullVisitorId", parse_yyyymmdd(F.col("date")).alias("date"),
                      web_platform(F.col("device")).alias("_web"),
                      F.explode(hit_arrays({"dataSource": "dataSource", "customDimensions": "customDimensions"}))
                      .alias("h"))
    cat = F.when(F.col("h.dataSource") == F.lit("app"), F.lit("app")).otherwise(F.col("_web"))
    rows = (hits.select(F.col("fullVisitorId").alias("device_id"), "date", cat.alias("category"),
                        anonymous_to_null(custom_dimension(F.col("h.customDimensions"), cfg.account_dimension))
                        .alias("account_id"))
                .where(F.col("category").isNotNull() & (F.col("category") != F.lit("app"))))
    pairs = rows.groupBy("device_id", "account_id").agg(
        F.min(F.struct("date", "category")).alias("_first_hit"), F.min("date").alias("_pair_first"))
    kept = _keep_pairs(pairs, max_ids)
    return kept.select("device_id", "account_id",
                       F.lower(F.coalesce(F.col("account_id"), F.col("device_id"))).alias("user_key"),
                       F.col("_first_hit.category").alias("platform"), "first_date", "pair_count")


def platform_journey(app_ids: DataFrame, web_ids: DataFrame) -> DataFrame:
    """Per user: platforms in order of first use, joined with ', ', and the first day."""
    rows = (app_ids.select("user_key", F.lit("app").alias("platform"), "first_date")
            .unionByName(web_ids.select("user_key", "platform", "first_date")))
    per = rows.groupBy("user_key", "platform").agg(F.min("first_date").alias("d"))
    return (per.groupBy("user_key")
               .agg(F.array_sort(F.collect_list(F.struct("d", "platform"))).alias("_j"),
                    F.min("d").alias("first_date"))
               .select("user_key",
                       F.array_join(F.transform("_j", lambda s: s["platform"]), ", ").alias("journey"),
                       "first_date"))


def user_platforms(journey: DataFrame, app_ids: DataFrame, web_ids: DataFrame) -> DataFrame:
    """Each user's journey with every app device and web visitor of that user."""
    a = app_ids.select("user_key", F.col("device_id").alias("app_device_id"),
                       F.col("first_date").alias("app_first_date"))
    w = web_ids.select("user_key", F.col("device_id").alias("web_device_id"),
                       F.col("first_date").alias("web_first_date"))
    return (journey.join(a, "user_key", "left").join(w, "user_key", "left")
                   .select("user_key", "journey", "first_date", "app_device_id", "app_first_date",
                           "web_device_id", "web_first_date"))


def person_devices(app_ids: DataFrame, web_ids: DataFrame) -> DataFrame:
    """Each device with the person it belongs to and that person's numbers of devices and accounts.

    Devices that share a user key belong together, over any number of steps.
    Only devices with several keys link keys, so the graph has no more links
    than such devices have keys; the smallest key of a group names the person.
    """
    rows = app_ids.select("device_id", "user_key", "account_id").unionByName(web_ids.select("device_id", "user_key", "account_id"))
    keys = rows.groupBy("device_id").agg(F.min("user_key").alias("least"))
    linked = smallest_connected(rows.join(keys, "device_id").where("user_key <> least").select("least", "user_key"))
    named = rows.join(linked.withColumnRenamed("name", "user_key"), "user_key", "left").select(
        "device_id", F.coalesce("smallest", "user_key").alias("person_id"), F.when(F.col("account_id").isNotNull(), F.col("user_key")).alias("account"))
    sizes = named.groupBy("person_id").agg(F.count_distinct("device_id").alias("device_count"), F.count_distinct("account").alias("account_count"))
    return (named.groupBy("device_id").agg(F.min("person_id").alias("person_id")).join(sizes, "person_id")
            .select("device_id", "person_id", "device_count", "account_count"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns.

APP_IDENTITY_SQL = """
WITH r AS (
  SELECT lower(user_pseudo_id) AS device_id, CASE WHEN user_id <> '0' THEN user_id END AS account_id, event_date
  FROM app_events
), pairs AS (
  SELECT DISTINCT device_id, account_id FROM r
), per_device AS (
  SELECT device_id, count(*) AS pair_count FROM pairs GROUP BY device_id
), firsts AS (
  SELECT device_id, min(event_date) AS first_date FROM r GROUP BY device_id
)
SELECT p.device_id, p.account_id, lower(coalesce(p.account_id, p.device_id)) AS user_key, f.first_date,
       d.pair_count
FROM pairs p JOIN per_device d ON d.device_id = p.device_id JOIN firsts f ON f.device_id = p.device_id
WHERE d.pair_count <= 3 AND (d.pair_count = 1 OR p.account_id IS NOT NULL)
"""

WEB_IDENTITY_SQL = """
WITH h AS (
  SELECT s.fullVisitorId AS device_id, CAST(strptime(s.date, '%Y%m%d') AS DATE) AS date,
         CASE WHEN u.h.dataSource = 'app' THEN 'app'
              WHEN s.device.deviceCategory IN ('mobile', 'tablet') THEN 'mobile'
              WHEN s.device.deviceCategory = 'desktop' THEN 'desktop' END AS category,
         list_max(list_transform(list_filter(u.h.customDimensions, lambda d: d.index = 1), lambda d: d.value)) AS acct
  FROM web_sessions s, unnest(s.hits) AS u(h)
), r AS (
  SELECT device_id, date, category, CASE WHEN acct <> '0' THEN acct END AS account_id
  FROM h WHERE category IS NOT NULL AND category <> 'app'
), pairs AS (
  SELECT device_id, account_id, min({'d': date, 'c': category}).c AS platform FROM r GROUP BY device_id, account_id
), per_device AS (
  SELECT device_id, count(*) AS pair_count FROM pairs GROUP BY device_id
), firsts AS (
  SELECT device_id, min(date) AS first_date FROM r GROUP BY device_id
)
SELECT p.device_id, p.account_id, lower(coalesce(p.account_id, p.device_id)) AS user_key, p.platform,
       f.first_date, d.pair_count
FROM pairs p JOIN per_device d ON d.device_id = p.device_id JOIN firsts f ON f.device_id = p.device_id
WHERE d.pair_count <= 3 AND (d.pair_count = 1 OR p.account_id IS NOT NULL)
"""

PLATFORM_JOURNEY_SQL = f"""
WITH r AS (
  SELECT user_key, 'app' AS platform, first_date FROM ({APP_IDENTITY_SQL})
  UNION ALL
  SELECT user_key, platform, first_date FROM ({WEB_IDENTITY_SQL})
), per AS (
  SELECT user_key, platform, min(first_date) AS d FROM r GROUP BY user_key, platform
)
SELECT user_key, string_agg(platform, ', ' ORDER BY d, platform) AS journey, min(d) AS first_date
FROM per GROUP BY user_key
"""

USER_PLATFORMS_SQL = f"""
SELECT j.user_key, j.journey, j.first_date, a.device_id AS app_device_id, a.first_date AS app_first_date,
       w.device_id AS web_device_id, w.first_date AS web_first_date
FROM ({PLATFORM_JOURNEY_SQL}) j
LEFT JOIN ({APP_IDENTITY_SQL}) a ON a.user_key = j.user_key
LEFT JOIN ({WEB_IDENTITY_SQL}) w ON w.user_key = j.user_key
"""

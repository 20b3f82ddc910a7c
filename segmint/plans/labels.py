"""Device access spans, account widening and per-device labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.params import anonymous_to_null, custom_dimension
from segmint.functions.platforms import web_platform
from segmint.functions.time import hit_micros, local_wallclock, parse_yyyymmdd
from segmint.operators.flatten import explode_hits
from segmint.plans.purchases import PURCHASE_SUMMARY_SQL
from segmint.sources.tables import scan_dates


def access_rows(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG, platform: bool = False) -> DataFrame:
    """(source, device_id, account_id, micros, log_day) for every app event and every non-app web hit.

    ``cfg.access_since`` leaves out log days before it; both scans skip them.
    With ``platform`` a last column tells 'app', 'mobile' or 'desktop'.
    """
    if cfg.access_since is not None:
        app = scan_dates(app, "event_date", cfg.access_since)
        web = web.where(F.col("date") >= F.lit(f"{cfg.access_since:%Y%m%d}"))
    a = app.select(F.lit("app").alias("source"), F.col("user_pseudo_id").alias("device_id"),
                   anonymous_to_null(F.col("user_id")).alias("account_id"),
                   F.col("event_timestamp").alias("micros"), F.col("event_date").alias("log_day"),
                   *([F.lit("app").alias("platform")] if platform else []))
    hits = explode_hits(web, {"time": "time", "dataSource": "dataSource", "customDimensions": "customDimensions"},
                        ["fullVisitorId", "visitStartTime", "date", *(["device"] if platform else [])])
    w = (hits.where(F.col("h.dataSource").isNotNull() & (F.col("h.dataSource") != F.lit("app")))
             .select(F.lit("web").alias("source"), F.col("fullVisitorId").alias("device_id"),
                     anonymous_to_null(custom_dimension(F.col("h.customDimensions"), cfg.account_dimension))
                     .alias("account_id"),
                     hit_micros(F.col("visitStartTime"), F.col("h.time")).alias("micros"),
                     parse_yyyymmdd(F.col("date")).alias("log_day"),
                     *([web_platform(F.col("device")).alias("platform")] if platform else [])))
    return a.unionByName(w)


def device_access_spans(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last local time of every (device, account) pair, NULL account its own group."""
    rows = access_rows(app, web, cfg)
    agg = rows.groupBy("device_id", "account_id").agg(F.min("micros").alias("_lo"), F.max("micros").alias("_hi"))
    return agg.select("device_id", "account_id",
                      local_wallclock(F.col("_lo"), cfg.utc_offset_hours).alias("first_seen"),
                      local_wallclock(F.col("_hi"), cfg.utc_offset_hours).alias("last_seen"))


def account_access(spans: DataFrame, summary: DataFrame) -> DataFrame:
    """Widen each pair's span to its account's span and attach the first purchase day.

    Anonymous rows skip the join, so the NULL account never forms a hot key.
    """
    named = spans.where(F.col("account_id").isNotNull())
    acct = named.groupBy("account_id").agg(F.min("first_seen").alias("account_first"),
                                           F.max("last_seen").alias("account_last"))
    buyers = (summary.where(F.col("customer_id").isNotNull())
                     .select(F.col("customer_id").cast("string").alias("account_id"), "first_buy_date"))
    acct = acct.join(buyers, "account_id", "left")
    widened = named.join(acct, "account_id", "inner").select(
        "device_id", "account_id",
        F.col("first_seen").alias("device_first"), F.col("last_seen").alias("device_last"),
        F.least("account_first", "first_seen").alias("access_first"),
        F.greatest("account_last", "last_seen").alias("access_last"),
        "first_buy_date")
    anon = spans.where(F.col("account_id").isNull()).select(
        "device_id", "account_id",
        F.col("first_seen").alias("device_first"), F.col("last_seen").alias("device_last"),
        F.col("first_seen").alias("access_first"), F.col("last_seen").alias("access_last"),
        F.lit(None).cast("date").alias("first_buy_date"))
    return widened.unionByName(anon)


def device_labels(access: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per device: first days, visitor type, day gaps and purchase labels."""
    g = access.groupBy("device_id").agg(
        F.min("device_first").alias("d0"), F.min("access_first").alias("a0"),
        F.max("access_last").alias("a1"), F.min("first_buy_date").alias("b"))
    d0, a0, a1 = F.to_date("d0"), F.to_date("a0"), F.to_date("a1")
    purchase_gap = F.datediff(F.col("b"), d0)
    labels = [F.when(purchase_gap <= F.lit(h), 1).otherwise(0).cast("int").alias(f"bought_{h}d")
              for h in cfg.purchase_horizons]
    return g.select(
        "device_id",
        d0.alias("first_device_date"), a0.alias("first_access_date"), a1.alias("last_access_date"),
        F.col("b").alias("first_purchase_date"),
        F.when(F.col("a0") < F.col("d0"), F.lit("access_before")).otherwise(F.lit("first_time"))
         .alias("visitor_type"),
        F.datediff(d0, a0).alias("access_gap"),
        purchase_gap.alias("purchase_gap"),
        F.datediff(a1, d0).alias("return_gap"),
        *labels)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns.


_OFFSET_US = DEFAULT_CONFIG.utc_offset_hours * 3_600_000_000

ACCESS_ROWS_SQL = """
SELECT user_pseudo_id AS device_id, CASE WHEN user_id <> '0' THEN user_id END AS account_id,
       event_timestamp AS us, 'app' AS platform
FROM app_events
UNION ALL
SELECT device_id, CASE WHEN acct <> '0' THEN acct END, us, platform FROM (
  SELECT s.fullVisitorId AS device_id,
         list_max(list_transform(list_filter(u.h.customDimensions, lambda d: d.index = 1), lambda d: d.value)) AS acct,
         (s.visitStartTime * 1000 + u.h.time) * 1000 AS us,
         CASE WHEN s.device.deviceCategory IN ('mobile', 'tablet') THEN 'mobile'
              WHEN s.device.deviceCategory = 'desktop' THEN 'desktop' END AS platform
  FROM web_sessions s, unnest(s.hits) AS u(h)
  WHERE u.h.dataSource IS NOT NULL AND u.h.dataSource <> 'app')
"""

DEVICE_ACCESS_SPANS_SQL = f"""
SELECT device_id, account_id, make_timestamp(min(us) + {_OFFSET_US}) AS first_seen,
       make_timestamp(max(us) + {_OFFSET_US}) AS last_seen
FROM ({ACCESS_ROWS_SQL}) GROUP BY device_id, account_id
"""

ACCOUNT_ACCESS_SQL = f"""
WITH spans AS ({DEVICE_ACCESS_SPANS_SQL}),
acct AS (
  SELECT account_id, min(first_seen) AS af, max(last_seen) AS al FROM spans
  WHERE account_id IS NOT NULL GROUP BY account_id
), buyers AS (
  SELECT CAST(customer_id AS VARCHAR) AS account_id, first_buy_date FROM ({PURCHASE_SUMMARY_SQL})
  WHERE customer_id IS NOT NULL
)
SELECT s.device_id, s.account_id, s.first_seen AS device_first, s.last_seen AS device_last,
       CASE WHEN s.account_id IS NULL THEN s.first_seen ELSE least(a.af, s.first_seen) END AS access_first,
       CASE WHEN s.account_id IS NULL THEN s.last_seen ELSE greatest(a.al, s.last_seen) END AS access_last,
       b.first_buy_date
FROM spans s LEFT JOIN acct a ON a.account_id = s.account_id LEFT JOIN buyers b ON b.account_id = s.account_id
"""

DEVICE_LABELS_SQL = f"""
WITH g AS (
  SELECT device_id, min(device_first) AS d0, min(access_first) AS a0, max(access_last) AS a1,
         min(first_buy_date) AS b
  FROM ({ACCOUNT_ACCESS_SQL}) GROUP BY device_id
)
SELECT device_id, CAST(d0 AS DATE) AS first_device_date, CAST(a0 AS DATE) AS first_access_date,
       CAST(a1 AS DATE) AS last_access_date, b AS first_purchase_date,
       CASE WHEN a0 < d0 THEN 'access_before' ELSE 'first_time' END AS visitor_type,
       CAST(CAST(d0 AS DATE) - CAST(a0 AS DATE) AS INTEGER) AS access_gap,
       CAST(b - CAST(d0 AS DATE) AS INTEGER) AS purchase_gap,
       CAST(CAST(a1 AS DATE) - CAST(d0 AS DATE) AS INTEGER) AS return_gap,
       CAST(CASE WHEN b - CAST(d0 AS DATE) <= 14 THEN 1 ELSE 0 END AS INTEGER) AS bought_14d,
       CAST(CASE WHEN b - CAST(d0 AS DATE) <= 7 THEN 1 ELSE 0 END AS INTEGER) AS bought_7d
FROM g
"""

DEVICE_ACCESS_STATE_SQL = f"""
SELECT device_id, min(account_id) AS account_id, make_timestamp(min(us) + {_OFFSET_US}) AS first_seen,
       make_timestamp(max(us) + {_OFFSET_US}) AS last_seen
FROM ({ACCESS_ROWS_SQL}) GROUP BY device_id
"""

#: What a run for the last log date reports, in DuckDB SQL.
DEVICE_ACCESS_DAY_SQL = f"""
WITH seen AS (
  SELECT event_date AS day, user_pseudo_id AS device_id FROM app_events
  UNION
  SELECT strptime(date, '%Y%m%d')::DATE, fullVisitorId
  FROM web_sessions WHERE len(list_filter(hits, lambda h: h.dataSource IS NOT NULL AND h.dataSource <> 'app')) > 0
),
ranked AS (SELECT day, row_number() OVER (PARTITION BY device_id ORDER BY day) AS n FROM seen),
days AS (SELECT day, count(*) FILTER (n = 1) AS inserted, count(*) FILTER (n > 1) AS updated FROM ranked GROUP BY day)
SELECT day, inserted, updated, CAST(sum(inserted) OVER (ORDER BY day) AS BIGINT) AS devices FROM days
WHERE day <= DATE '{DEFAULT_CONFIG.last_log_date.isoformat()}'
"""

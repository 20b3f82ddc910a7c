"""The daily way from a search to a purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.params import has_param_value, non_empty
from segmint.functions.platforms import web_platform
from segmint.functions.time import hit_micros, local_date
from segmint.operators.flatten import explode_hits
from segmint.operators.sequences import time_bucket

STEPS = ("searched", "viewed", "carted", "bought")
_APP_EVENTS = ("search_submission", "ecom_product_view", "add_to_cart", "purchase")


def funnel_steps(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """``source, platform, device_id, micros, step`` of every log entry that is a step (1 to 4) of the funnel."""
    name = F.col("event_name")
    searched = (name != _APP_EVENTS[0]) | has_param_value(F.col("event_params"), "keyword")
    a = (app.where(name.isin(*_APP_EVENTS) & non_empty(F.col("event_params")) & searched)
         .select(F.lit("app").alias("source"), F.col("device.operating_system").alias("platform"), F.col("user_pseudo_id").alias("device_id"),
                 F.col("event_timestamp").alias("micros"), F.array_position(F.array(*map(F.lit, _APP_EVENTS)), name).cast("int").alias("step")))
    hits = explode_hits(web, {"time": "time", "source": "dataSource", "category": "eventInfo.eventCategory", "action": "eventInfo.eventAction"},
                        ["fullVisitorId", "visitStartTime", "device"])
    action = F.col("h.action")
    step = (F.when((F.col("h.category") == cfg.web_search_category) & (action == cfg.web_search_action), 1)
            .when(action == cfg.web_view_action, 2).when(action == cfg.web_cart_action, 3))
    w = hits.where(F.col("h.source") != "app").select(
        F.lit("web").alias("source"), web_platform(F.col("device")).alias("platform"), F.col("fullVisitorId").alias("device_id"),
        hit_micros(F.col("visitStartTime"), F.col("h.time")).alias("micros"), step.alias("step"))
    return a.unionByName(w.where("step is not null"))


def _advance(reached: Column, step: Column) -> Column:
    return F.when(step == reached + 1, step).otherwise(reached)


def conversion_funnel(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Devices per day and platform that searched, then viewed, then carted, then bought, each at a later instant.

    A device's entries are first folded minute by minute into a small table:
    where each step reached before the minute leads by its end. The day then
    chains these tables, so no task holds a busy device's whole day.
    """
    steps = funnel_steps(app, web, cfg).withColumn("day", local_date(F.col("micros"), cfg.utc_offset_hours))
    device = ("day", "source", "platform", "device_id")
    start = F.array(*[F.lit(i) for i in range(len(STEPS) + 1)])
    # Of entries at one instant the later step comes first, so that none follows another of the same instant.
    entries = F.array_sort(F.collect_set(F.struct("micros", (-F.col("step")).alias("back"))))
    minutes = (steps.groupBy(*device, time_bucket(F.col("micros"), 60).alias("minute")).agg(entries.alias("entries"))
               .select(*device, "minute", F.aggregate("entries", start, lambda ends, e: F.transform(ends, lambda r: _advance(r, -e["back"]))).alias("ends")))
    reached = F.aggregate(F.array_sort(F.collect_list(F.struct("minute", "ends"))), F.lit(0), lambda r, m: F.get(m["ends"], r))
    days = minutes.groupBy(*device).agg(reached.alias("reached")).where("reached > 0")
    counts = days.groupBy("day", "source", "platform").agg(*[F.count_if(F.col("reached") > i).alias(name) for i, name in enumerate(STEPS)])
    return counts.withColumn("bought", F.when(F.col("source") == "app", F.col("bought")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEYS = "day, source, platform, device_id"


def _next_sql(step: int) -> str:
    """First entry of ``step`` after the first fitting one of the step before."""
    same = " AND ".join(f"s.{k} IS NOT DISTINCT FROM p.{k}" for k in _KEYS.split(", "))
    return f"SELECT {', '.join('s.' + k for k in _KEYS.split(', '))}, min(s.us) AS us FROM s JOIN s{step - 1} p ON {same} AND s.us > p.us WHERE s.step = {step} GROUP BY ALL"


#: What ``conversion_funnel`` returns, over the shop's logs.
CONVERSION_FUNNEL_SQL = f"""
WITH raw AS (
  SELECT 'app' AS source, device.operating_system AS platform, user_pseudo_id AS device_id, event_timestamp AS us,
         CASE event_name WHEN 'search_submission' THEN 1 WHEN 'ecom_product_view' THEN 2 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END AS step
  FROM app_events WHERE len(event_params) > 0 AND (event_name <> 'search_submission' OR
       len(list_filter(event_params, lambda p: p.key = 'keyword' AND p.value.string_value IS NOT NULL)) > 0)
  UNION ALL
  SELECT 'web', CASE WHEN s.device.deviceCategory IN ('mobile', 'tablet') THEN 'mobile' WHEN s.device.deviceCategory = 'desktop' THEN 'desktop' END,
         s.fullVisitorId, (s.visitStartTime * 1000 + u.h.time) * 1000,
         CASE WHEN u.h.eventInfo.eventCategory = 'Search' AND u.h.eventInfo.eventAction = 'Engagement' THEN 1
              WHEN u.h.eventInfo.eventAction = 'Product Detail' THEN 2 WHEN u.h.eventInfo.eventAction = 'Add To Cart - Primary' THEN 3 END
  FROM web_sessions s, unnest(s.hits) AS u(h) WHERE u.h.dataSource <> 'app'
),
s AS (SELECT *, CAST(make_timestamp(us + {DEFAULT_CONFIG.utc_offset_hours * 3_600_000_000}) AS DATE) AS day FROM raw WHERE step IS NOT NULL),
s1 AS (SELECT {_KEYS}, min(us) AS us FROM s WHERE step = 1 GROUP BY ALL),
s2 AS ({_next_sql(2)}), s3 AS ({_next_sql(3)}), s4 AS ({_next_sql(4)}),
reached AS (SELECT *, 1 AS n FROM s1 UNION ALL SELECT *, 2 FROM s2 UNION ALL SELECT *, 3 FROM s3 UNION ALL SELECT *, 4 FROM s4)
SELECT day, source, platform, count(*) FILTER (n = 1) AS searched, count(*) FILTER (n = 2) AS viewed, count(*) FILTER (n = 3) AS carted,
       CASE WHEN source = 'app' THEN count(*) FILTER (n = 4) END AS bought
FROM reached GROUP BY day, source, platform
"""

"""App screen activity: screen rows, sessions, dwell times, runs and daily screen features.

Per-device sequences use the bucketed neighbour operators, so a hot device
is spread over many window partitions instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.time import instant
from segmint.operators.sequences import gap_sessions, running_count, sessions_per_day, time_bucket, with_neighbors

_BUCKET_SECONDS = 3600


def screen_rows(app: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per screen parameter (Android and iOS keys), splash screen removed.

    Columns: event_date, event_timestamp, device_id, screen. Repeated rows
    stay. The parameter array is filtered before exploding, so only screen
    parameters are materialised.
    """
    def is_screen(p):
        key_ok = (((F.col("platform") == F.lit("ANDROID")) & (p["key"] == F.lit(cfg.android_screen_key)))
                  | ((F.col("platform") == F.lit("IOS")) & (p["key"] == F.lit(cfg.ios_screen_key))))
        v = p["value"]["string_value"]
        return key_ok & v.isNotNull() & (v != F.lit(cfg.splash_screen))

    return (app.select("event_date", "event_timestamp", F.col("user_pseudo_id").alias("device_id"),
                       F.explode(F.filter("event_params", is_screen)).alias("p"))
               .select("event_date", "event_timestamp", "device_id",
                       F.col("p.value.string_value").alias("screen")))


def sessionized_screens(app: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Screen rows with a per-device session number (gap strictly over the limit)."""
    return gap_sessions(screen_rows(app, cfg), ["device_id"], "event_timestamp", ["screen"],
                        cfg.session_gap_minutes, _BUCKET_SECONDS)


def app_screen_features(app: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct screens, distinct sessions touching the day and the sorted screen list."""
    rows = (screen_rows(app, cfg).where(F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .withColumnRenamed("event_date", "date"))
    seen = (rows.repartition("date", "device_id").groupBy("date", "device_id")
                .agg(F.count_distinct("screen").alias("screen_count"),
                     F.array_join(F.array_sort(F.collect_set("screen")), ",").alias("screens")))
    sessions = sessions_per_day(rows, "device_id", "event_timestamp", "date", cfg.session_gap_minutes, _BUCKET_SECONDS)
    return seen.join(sessions, ["date", "device_id"]).select("date", "device_id", "screen_count", "session_count", "screens")


def web_page_features(pages: DataFrame) -> DataFrame:
    """Distinct page paths, distinct visits and the sorted list of paths without query.

    Sets are counted instead of distinct values, as several distinct counts would shuffle every row once more.
    """
    return (pages.repartition("date_key", "fullVisitorId")
                 .groupBy(F.col("date_key").alias("date"), F.col("fullVisitorId").alias("device_id"))
                 .agg(F.size(F.collect_set("pagePath")).cast("long").alias("page_count"),
                      F.size(F.collect_set("visitId")).cast("long").alias("visit_count"),
                      F.array_join(F.array_sort(F.collect_set("pagePath_remove_param")), ",").alias("pages")))


def screen_view_features(app: DataFrame, pages: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """App screen features stacked over web page features, tagged by source."""
    a = app_screen_features(app, cfg).select("date", "device_id", F.lit("app").alias("source"),
                                             "screen_count", "session_count", "screens")
    w = web_page_features(pages).select("date", "device_id", F.lit("web").alias("source"),
                                        F.col("page_count").alias("screen_count"),
                                        F.col("visit_count").alias("session_count"),
                                        F.col("pages").alias("screens"))
    return a.unionByName(w)


def screen_dwell(app: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Next screen of the device and the minutes until it, 0 beyond the gap limit."""
    rows = screen_rows(app, cfg)
    n = with_neighbors(rows, ["device_id"], ["event_timestamp", "screen"], [],
                       time_bucket(F.col("event_timestamp"), _BUCKET_SECONDS), prev=False)
    minutes = (F.col("next_event_timestamp") - F.col("event_timestamp")) / F.lit(60_000_000.0)
    return n.select(
        "device_id",
        instant(F.col("event_timestamp")).alias("event_ts"),
        "screen",
        instant(F.col("next_event_timestamp")).alias("next_ts"),
        F.col("next_screen"),
        F.when(minutes > F.lit(float(cfg.session_gap_minutes)), F.lit(0.0)).otherwise(minutes)
         .alias("dwell_minutes"))


def screen_runs(app: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consecutive rows on the same screen grouped into numbered runs per device."""
    rows = screen_rows(app, cfg)
    order = ["event_timestamp", "screen"]
    n = with_neighbors(rows, ["device_id"], order, [],
                       time_bucket(F.col("event_timestamp"), _BUCKET_SECONDS), nxt=False)
    starts = F.col("prev_screen").isNull() | (F.col("prev_screen") != F.col("screen")) \
        | F.col("prev_event_timestamp").isNull()
    r = running_count(n, ["device_id"], order, starts, "run_number")
    return (r.groupBy("device_id", "run_number")
             .agg(F.first("screen").alias("screen"),
                  instant(F.min("event_timestamp")).alias("run_start"),
                  instant(F.max("event_timestamp")).alias("run_end"),
                  F.count(F.lit(1)).alias("event_count")))


def device_sessions(app: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Span, row count and distinct screens of every gap session of every device."""
    s = sessionized_screens(app, cfg)
    return (s.groupBy("device_id", "session_number")
             .agg(instant(F.min("event_timestamp")).alias("session_start"),
                  instant(F.max("event_timestamp")).alias("session_end"),
                  F.count(F.lit(1)).alias("event_count"),
                  F.count_distinct("screen").alias("screen_count")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns.

_C = DEFAULT_CONFIG
SCREEN_ROWS_SQL = f"""
SELECT e.event_date, e.event_timestamp, e.user_pseudo_id AS device_id, x.p.value.string_value AS screen
FROM app_events e, LATERAL (SELECT unnest(e.event_params) AS p) x
WHERE ((e.platform = 'ANDROID' AND x.p.key = '{_C.android_screen_key}')
       OR (e.platform = 'IOS' AND x.p.key = '{_C.ios_screen_key}'))
  AND x.p.value.string_value IS NOT NULL AND x.p.value.string_value <> '{_C.splash_screen}'
"""

SESSIONIZED_SCREENS_SQL = f"""
SELECT *, sum(CASE WHEN prev_ts IS NULL OR event_timestamp - prev_ts > {_C.session_gap_minutes * 60_000_000}
                   THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY event_timestamp, screen ROWS UNBOUNDED PRECEDING) AS session_number
FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY device_id ORDER BY event_timestamp, screen) AS prev_ts
      FROM ({SCREEN_ROWS_SQL}))
"""

APP_SCREEN_FEATURES_SQL = f"""
SELECT event_date AS date, device_id, count(DISTINCT screen) AS screen_count,
       count(DISTINCT session_number) AS session_count,
       array_to_string(list_sort(list_distinct(list(screen))), ',') AS screens
FROM ({SESSIONIZED_SCREENS_SQL}) GROUP BY event_date, device_id
"""

WEB_PAGE_FEATURES_SQL = """
SELECT date_key AS date, fullVisitorId AS device_id, count(DISTINCT pagePath) AS page_count,
       count(DISTINCT visitId) AS visit_count,
       array_to_string(list_sort(list_distinct(list(pagePath_remove_param))), ',') AS pages
FROM web_pages GROUP BY date_key, fullVisitorId
"""

SCREEN_VIEW_FEATURES_SQL = f"""
SELECT date, device_id, 'app' AS source, screen_count, session_count, screens FROM ({APP_SCREEN_FEATURES_SQL})
UNION ALL
SELECT date, device_id, 'web', page_count, visit_count, pages FROM ({WEB_PAGE_FEATURES_SQL})
"""

SCREEN_DWELL_SQL = f"""
SELECT device_id, make_timestamp(event_timestamp) AS event_ts, screen, make_timestamp(next_ts) AS next_ts,
       next_screen,
       CASE WHEN (next_ts - event_timestamp) / 60000000.0 > {float(_C.session_gap_minutes)} THEN 0.0
            ELSE (next_ts - event_timestamp) / 60000000.0 END AS dwell_minutes
FROM (SELECT *, lead(event_timestamp) OVER w AS next_ts, lead(screen) OVER w AS next_screen
      FROM ({SCREEN_ROWS_SQL}) WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp, screen))
"""

SCREEN_RUNS_SQL = f"""
WITH flagged AS (
  SELECT *, CASE WHEN lag(screen) OVER w IS NULL OR lag(screen) OVER w <> screen THEN 1 ELSE 0 END AS start
  FROM ({SCREEN_ROWS_SQL}) WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp, screen)
), numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY device_id ORDER BY event_timestamp, screen
                             ROWS UNBOUNDED PRECEDING) AS run_number
  FROM flagged
)
SELECT device_id, CAST(run_number AS BIGINT) AS run_number, min(screen) AS screen,
       make_timestamp(min(event_timestamp)) AS run_start, make_timestamp(max(event_timestamp)) AS run_end,
       count(*) AS event_count
FROM numbered GROUP BY device_id, run_number
"""

DEVICE_SESSIONS_SQL = f"""
SELECT device_id, CAST(session_number AS BIGINT) AS session_number,
       make_timestamp(min(event_timestamp)) AS session_start, make_timestamp(max(event_timestamp)) AS session_end,
       count(*) AS event_count, count(DISTINCT screen) AS screen_count
FROM ({SESSIONIZED_SCREENS_SQL}) GROUP BY device_id, session_number
"""

"""First-day cohort tables: the 46-column training table and the daily scoring input."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.params import param_string
from segmint.plans import features as _features, labels as _labels, screens as _screens
from segmint.sources.tables import scan_dates

_KEY = ["device_id", "date"]


@dataclass(frozen=True)
class FeatureTables:
    """The daily feature tables joined into the cohort, each keyed by (date, device_id).

    One DataFrame may serve as several of them; it is then computed once.
    """

    screens: DataFrame
    cart: DataFrame
    category: DataFrame
    coupon: DataFrame
    urban: DataFrame
    search: DataFrame
    first_party: DataFrame
    tier: DataFrame
    fast: DataFrame
    review: DataFrame


def _total(cols: list[str]) -> Column:
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out + F.col(c)
    return out


def daily_columns(cfg: ShopConfig = DEFAULT_CONFIG) -> list[str]:
    """The feature columns that a device has for each day, in order."""
    return (["screen_count", "session_count", "cart_total"]
            + [n for n, _ in cfg.category_columns] + ["cat_total"]
            + list(cfg.coupon_types)
            + ["urban", "search_total", "first_party_views", "first_party"]
            + [n for n, _ in cfg.price_tiers]
            + ["fast_total", "avg_review_verified", "avg_rating"])


def feature_columns(cfg: ShopConfig = DEFAULT_CONFIG) -> list[str]:
    """The 43 feature columns of the training table, in order (visitor_type last)."""
    return [*daily_columns(cfg), "visitor_type"]


def daily_features(f: FeatureTables, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (date, device_id) in any feature table, with the columns of all; NULL where a table has no row.

    The tables are stacked and each key's rows folded into one, which takes
    a single shuffle however many tables there are.
    """
    platforms = ("android", "ios", "mobile", "desktop")
    wanted = [
        (f.screens, ["screen_count", "session_count"]),
        (f.cart, [_total([f"{p}_cart" for p in platforms]).alias("cart_total")]),
        (f.category, [*[n for n, _ in cfg.category_columns], "cat_total"]),
        (f.coupon, [*cfg.coupon_types]),
        (f.urban, ["urban"]),
        (f.search, [_total([f"{p}_search" for p in platforms]).alias("search_total")]),
        (f.first_party, ["first_party_views", "first_party"]),
        (f.tier, [n for n, _ in cfg.price_tiers]),
        (f.fast, [_total([f"{p}_fast" for p in platforms]).alias("fast_total")]),
        (f.review, ["avg_review_verified", "avg_rating"]),
    ]
    columns: dict[int, tuple[DataFrame, list]] = {}
    for frame, cols in wanted:
        columns.setdefault(id(frame), (frame, []))[1].extend(cols)
    frames = [frame.select(*_KEY, *cols) for frame, cols in columns.values()]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.groupBy("date", "device_id").agg(*[F.max(c).alias(c) for c in daily_columns(cfg)])


def training_set(labels: DataFrame, daily: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG,
                 start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """First-day features of new, searching devices with the retention label."""
    start = start or cfg.cohort_start
    end = end or cfg.cohort_end
    spine = (labels.where((F.col("purchase_gap").isNull() | (F.col("purchase_gap") > 0))
                          & (F.col("first_access_date") == F.col("first_device_date"))
                          & (F.col("first_access_date") >= F.lit(start))
                          & (F.col("first_access_date") < F.lit(end)))
                   .select("device_id", F.col("first_device_date").alias("date"), "visitor_type",
                           "return_gap"))
    searched = daily.where((F.col("search_total") > 0) & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    retained = F.when(F.col("return_gap") >= F.lit(cfg.retention_days), 1).otherwise(0).cast("int")
    return spine.join(searched, _KEY).select("device_id", *feature_columns(cfg), retained.alias("retained"))


def scoring_set(labels: DataFrame, daily: DataFrame, app: DataFrame, start: _dt.date,
                end: _dt.date | None = None, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Devices first seen from ``start`` to ``end`` with their first-day features, OS and push id.

    ``end`` is inclusive and by default the start day.
    """
    end = end or start
    devices = (labels.where(F.col("first_device_date").between(F.lit(start), F.lit(end)))
                     .select("device_id", F.col("first_device_date").alias("date"), "visitor_type"))
    push = (scan_dates(app, "event_date", start, end)
            .select(F.col("user_pseudo_id").alias("device_id"), F.col("event_date").alias("date"),
                    param_string(F.col("user_properties"), "device_id").alias("push_id"),
                    F.col("device.operating_system").alias("operating_system"))
            .distinct())
    out = devices.join(push, _KEY, "left").join(scan_dates(daily, "date", start, end), _KEY, "left")
    return out.select("device_id", "push_id", "operating_system",
                      F.col("date").alias("first_device_date"), *feature_columns(cfg))


def retention_by_platform(training: DataFrame, search: DataFrame, labels: DataFrame) -> DataFrame:
    """Cohort devices and retained share by their main search platform that day."""
    day = labels.select("device_id", F.col("first_device_date").alias("date"))
    s = search.select("device_id", "date", "android_search", "ios_search", "mobile_search", "desktop_search")
    rows = training.select("device_id", "retained").join(day, "device_id").join(s, _KEY, "inner")
    best = F.greatest("android_search", "ios_search", "mobile_search", "desktop_search")
    platform = (F.when(F.col("android_search") == best, F.lit("ANDROID"))
                 .when(F.col("ios_search") == best, F.lit("IOS"))
                 .when(F.col("mobile_search") == best, F.lit("mobile"))
                 .otherwise(F.lit("desktop")))
    return (rows.groupBy(platform.alias("platform"))
                .agg(F.count(F.lit(1)).alias("devices"), F.sum("retained").cast("long").alias("retained"))
                .withColumn("share", F.col("retained") / F.col("devices")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns.

def _feature_ctes_sql(start: _dt.date, end: _dt.date) -> str:
    f, lb, sc = _features, _labels, _screens
    win = f"date >= DATE '{start.isoformat()}' AND date < DATE '{end.isoformat()}'"
    return f"""
labels AS ({lb.DEVICE_LABELS_SQL}),
search AS (SELECT date, device_id, android_search + ios_search + mobile_search + desktop_search AS search_total
           FROM ({f.SEARCH_FEATURES_SQL}) WHERE {win}),
screens AS (SELECT date, device_id, screen_count, session_count FROM ({sc.SCREEN_VIEW_FEATURES_SQL}) WHERE {win}),
cart AS (SELECT date, device_id, android_cart + ios_cart + mobile_cart + desktop_cart AS cart_total
         FROM ({f.ADD_TO_CART_FEATURES_SQL}) WHERE {win}),
category AS (SELECT * FROM ({f.CATEGORY_VIEW_FEATURES_SQL}) WHERE {win}),
coupon AS (SELECT * FROM ({f.COUPON_FEATURES_SQL}) WHERE {win}),
urban AS (SELECT * FROM ({f.URBAN_FEATURES_SQL}) WHERE {win}),
first_party AS (SELECT * FROM ({f.FIRST_PARTY_FEATURES_SQL}) WHERE {win}),
tier AS (SELECT * FROM ({f.PRICE_TIER_FEATURES_SQL}) WHERE {win}),
fast AS (SELECT date, device_id, android_fast + ios_fast + mobile_fast + desktop_fast AS fast_total
         FROM ({f.FAST_DELIVERY_FEATURES_SQL}) WHERE {win}),
review AS (SELECT * FROM ({f.REVIEW_FEATURES_SQL}) WHERE {win})"""


_FEATURE_JOINS_SQL = """
LEFT JOIN screens sc ON sc.device_id = s.device_id AND sc.date = s.date
LEFT JOIN cart ca ON ca.device_id = s.device_id AND ca.date = s.date
LEFT JOIN category cv ON cv.device_id = s.device_id AND cv.date = s.date
LEFT JOIN coupon co ON co.device_id = s.device_id AND co.date = s.date
LEFT JOIN urban ur ON ur.device_id = s.device_id AND ur.date = s.date
LEFT JOIN first_party fp ON fp.device_id = s.device_id AND fp.date = s.date
LEFT JOIN tier ti ON ti.device_id = s.device_id AND ti.date = s.date
LEFT JOIN fast fa ON fa.device_id = s.device_id AND fa.date = s.date
LEFT JOIN review rv ON rv.device_id = s.device_id AND rv.date = s.date"""


def _feature_select_sql() -> str:
    c = DEFAULT_CONFIG
    cols = (["sc.screen_count", "sc.session_count", "ca.cart_total"]
            + [f"cv.{n}" for n, _ in c.category_columns] + ["cv.cat_total"]
            + [f"co.{t}" for t in c.coupon_types]
            + ["ur.urban", "se.search_total", "fp.first_party_views", "fp.first_party"]
            + [f"ti.{n}" for n, _ in c.price_tiers]
            + ["fa.fast_total", "rv.avg_review_verified", "rv.avg_rating", "s.visitor_type"])
    return ", ".join(cols)


def training_set_sql(start: _dt.date, end: _dt.date) -> str:
    return f"""
WITH {_feature_ctes_sql(start, end)},
spine AS (
  SELECT device_id, first_device_date AS date, visitor_type, return_gap FROM labels
  WHERE (purchase_gap IS NULL OR purchase_gap > 0) AND first_access_date = first_device_date
    AND first_access_date >= DATE '{start.isoformat()}' AND first_access_date < DATE '{end.isoformat()}'
)
SELECT s.device_id, {_feature_select_sql()},
       CAST(CASE WHEN s.return_gap >= {DEFAULT_CONFIG.retention_days} THEN 1 ELSE 0 END AS INTEGER) AS retained
FROM spine s JOIN search se ON se.device_id = s.device_id AND se.date = s.date AND se.search_total > 0
{_FEATURE_JOINS_SQL}
"""


TRAINING_SET_SQL = training_set_sql(DEFAULT_CONFIG.cohort_start, DEFAULT_CONFIG.cohort_end)

_TABLES = ["search", "screens", "cart", "category", "coupon", "urban", "first_party", "tier", "fast", "review"]
DAILY_FEATURES_SQL = f"""
WITH {_feature_ctes_sql(_dt.date(1970, 1, 1), _dt.date(9999, 12, 31))},
s AS ({" UNION ".join(f"SELECT date, device_id FROM {t}" for t in _TABLES)})
SELECT s.date, s.device_id, {_feature_select_sql().removesuffix(", s.visitor_type")}
FROM s LEFT JOIN search se ON se.device_id = s.device_id AND se.date = s.date
{_FEATURE_JOINS_SQL}
"""

_RUN = DEFAULT_CONFIG.scoring_date
SCORING_SET_SQL = f"""
WITH {_feature_ctes_sql(_RUN, _RUN + _dt.timedelta(days=1))},
s AS (SELECT device_id, first_device_date AS date, visitor_type FROM labels
      WHERE first_device_date = DATE '{_RUN.isoformat()}'),
push AS (
  SELECT DISTINCT user_pseudo_id AS device_id,
         list_filter(user_properties, lambda p: p.key = 'device_id')[1].value.string_value AS push_id,
         device.operating_system AS operating_system
  FROM app_events WHERE event_date = DATE '{_RUN.isoformat()}'
)
SELECT s.device_id, pu.push_id, pu.operating_system, s.date AS first_device_date, {_feature_select_sql()}
FROM s LEFT JOIN push pu ON pu.device_id = s.device_id
LEFT JOIN search se ON se.device_id = s.device_id AND se.date = s.date
{_FEATURE_JOINS_SQL}
"""

RETENTION_BY_PLATFORM_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
lb AS ({_labels.DEVICE_LABELS_SQL}),
sf AS ({_features.SEARCH_FEATURES_SQL}),
r AS (
  SELECT t.retained, sf.*,
         greatest(sf.android_search, sf.ios_search, sf.mobile_search, sf.desktop_search) AS best
  FROM t JOIN lb ON lb.device_id = t.device_id
  JOIN sf ON sf.device_id = t.device_id AND sf.date = lb.first_device_date
)
SELECT CASE WHEN android_search = best THEN 'ANDROID' WHEN ios_search = best THEN 'IOS'
            WHEN mobile_search = best THEN 'mobile' ELSE 'desktop' END AS platform,
       count(*) AS devices, CAST(sum(retained) AS BIGINT) AS retained,
       CAST(sum(retained) AS DOUBLE) / count(*) AS share
FROM r GROUP BY 1
"""

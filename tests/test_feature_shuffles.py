"""The feature build moves each log row once or twice, however many feature tables there are, and gives the same rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG
from segmint.operators.sequences import gap_sessions, sessions_per_day
from segmint.plans import features
from segmint.plans.pipeline import ShopPipeline
from segmint.sources.tables import ShopTables
from tests.builders import BASE, US, app_event, hit, param, product, session, write_folder

KEY = ["date", "device_id"]


def _shop(spark) -> ShopTables:
    """Made-up views: repeats, an unknown and a missing reference, and one SKU that three catalogue rows share."""
    refs = ["1", "1", "2", "9", None]
    app = [app_event("ecom_product_view", BASE + n // 2 * US, f"D{n % 2}", params=[param("spid", s=ref)]) for n, ref in enumerate(refs * 3)]
    web = [session("V1", BASE // US, [hit(n, products=[product(sku)]) for n, sku in enumerate(["S1", "S2", "S2", "S8"])])]
    seller = DEFAULT_CONFIG.first_party_seller
    products = [{"product_key": k, "sku": sku, "product_name": "p", "pmaster_id": k, "cate1": cate, "cate2": cate2, "tier_price": "0-50k", "seller_name": s}
                for k, sku, cate, cate2, s in [(1, "S1", "Books - x", "a", seller), (2, "S2", "Books - x", "a", seller),
                                               (3, "S2", "Books - x", "b", "other"), (4, "S2", None, "b", seller)]]
    reviews = [{"pmaster_id": k, "number_of_review": 1, "number_review_helpful": 0, "number_review_verified": k, "rating": r} for k, r in [(1, 4.0), (3, None), (4, 2.0)]]
    return ShopTables(spark, write_folder(spark, {"app_events": app, "web_sessions": web, "products": products, "product_reviews": reviews}))


def test_viewed_product_features_equal_the_single_tables(spark):
    t = _shop(spark)
    views = features.product_views(t.app_events, t.web_sessions, t.products)
    single = (features.category_view_features(views).join(features.price_tier_features(views), KEY, "full")
              .join(features.first_party_features(views, t.products), KEY, "full")
              .join(features.review_features(views, t.products, t.product_reviews), KEY, "full"))
    together = features.viewed_product_features(t.app_events, t.web_sessions, t.products, t.product_reviews)
    assert sorted(together.columns) == sorted(single.columns)
    expected = sorted(map(tuple, single.select(*together.columns).collect()), key=str)
    assert len(expected) == 3
    assert sorted(map(tuple, together.collect()), key=str) == expected


def test_sessions_per_day_match_numbered_sessions(spark):
    minute = 60 * US
    rows = spark.range(600).select(
        (F.col("id") % 7).cast("string").alias("device_id"), F.lit("s").alias("screen"),
        (F.lit(BASE) + F.floor(F.pmod(F.xxhash64("id"), F.lit(4000))) * minute).alias("us"))
    # Days that lag behind the clock, as of rows logged late.
    rows = rows.withColumn("day", F.floor((F.col("us") - F.pmod(F.xxhash64("us"), F.lit(2)) * 600 * minute) / (1440 * minute)))
    numbered = gap_sessions(rows, ["device_id"], "us", ["screen"], 30, 3600)
    expected = numbered.groupBy("day", "device_id").agg(F.count_distinct("session_number")).collect()
    got = sessions_per_day(rows, "device_id", "us", "day", 30, 3600).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_only_days_not_built_yet_are_built(spark, monkeypatch):
    built = []
    pipeline = ShopPipeline(spark, _shop(spark).data_dir)
    build = ShopPipeline.build_daily_features
    monkeypatch.setattr(ShopPipeline, "build_daily_features", lambda self, start, end: (built.append((start, end)), build(self, start, end)))
    first, last = dt.date(2026, 3, 9), dt.date(2026, 3, 12)
    pipeline.features_from(first, dt.date(2026, 3, 10))
    assert pipeline.features_from(first, last).count() == 3
    pipeline.features_from(dt.date(2026, 3, 10), dt.date(2026, 3, 11))
    assert built == [(first, dt.date(2026, 3, 10)), (dt.date(2026, 3, 11), last)]

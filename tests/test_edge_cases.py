"""Hand-built boundary cases for the feature, session, identity and label rules.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmint.plans import features, identity, labels, purchases, screens
from segmint.plans.cohort import FeatureTables, daily_features, training_set
from tests.builders import BASE, US, app_event, hit, param, product, session, write_folder
from segmint.sources.tables import ShopTables

MIN = 60 * US


def _screen(ts, device="D1", name="Home", platform="ANDROID"):
    key = "firebase_screen_class" if platform == "ANDROID" else "page_view"
    return app_event("screen_view", ts, device, params=[param(key, s=name)], platform=platform)


def test_session_gap_boundaries(spark):
    rows = [_screen(BASE), _screen(BASE + 60 * MIN, name="A"), _screen(BASE + 120 * MIN + 1, name="B"),
            _screen(BASE + 120 * MIN + 1, name="C")]
    t = ShopTables(spark, write_folder(spark, {"app_events": rows}))
    s = screens.device_sessions(t.app_events).orderBy("session_number").collect()
    assert [(r.session_number, r.event_count) for r in s] == [(1, 2), (2, 2)]


def test_dwell_minutes(spark):
    rows = [_screen(BASE, name="A"), _screen(BASE + 30 * MIN, name="B"), _screen(BASE + 91 * MIN, name="C")]
    t = ShopTables(spark, write_folder(spark, {"app_events": rows}))
    d = {r.screen: r.dwell_minutes for r in screens.screen_dwell(t.app_events).collect()}
    assert d == {"A": 30.0, "B": 0.0, "C": None}


def test_session_across_midnight_counts_on_both_days(spark):
    late = BASE + 13 * 60 * MIN + 50 * MIN  # 23:50 local on 2026-03-10
    rows = [_screen(late, name="A"), _screen(late + 20 * MIN, name="B")]
    t = ShopTables(spark, write_folder(spark, {"app_events": rows}))
    out = sorted((r.date.isoformat(), r.session_count) for r in screens.app_screen_features(t.app_events).collect())
    assert out == [("2026-03-10", 1), ("2026-03-11", 1)]


def test_screen_runs_split_on_change(spark):
    rows = [_screen(BASE, name="A"), _screen(BASE + MIN, name="A"), _screen(BASE + 2 * MIN, name="B"),
            _screen(BASE + 3 * MIN, name="A")]
    t = ShopTables(spark, write_folder(spark, {"app_events": rows}))
    out = [(r.run_number, r.screen, r.event_count)
           for r in screens.screen_runs(t.app_events).orderBy("run_number").collect()]
    assert out == [(1, "A", 2), (2, "B", 1), (3, "A", 1)]


def test_cart_duplicates_empty_params_and_web(spark):
    e = app_event("add_to_cart", BASE, "D1")
    rows = [e, dict(e), app_event("add_to_cart", BASE + US, "D1", params=[])]
    web = [session("V1", BASE // US, [hit(1000, action="Add To Cart - Primary")], category="tablet")]
    t = ShopTables(spark, write_folder(spark, {"app_events": rows, "web_sessions": web}))
    out = {r.device_id: (r.android_cart, r.mobile_cart)
           for r in features.add_to_cart_features(t.app_events, t.web_sessions).collect()}
    assert out == {"D1": (1, 0), "V1": (0, 1)}


def test_web_search_counts_sessions(spark):
    searches = [hit(i * 1000, category="Search", action="Engagement", number=i) for i in range(3)]
    web = [session("V1", BASE // US, searches, category="desktop")]
    app = [app_event("search_submission", BASE + i * US, "D1", params=[param("keyword", s="tv")]) for i in range(3)]
    t = ShopTables(spark, write_folder(spark, {"app_events": app, "web_sessions": web}))
    out = {r.device_id: r.android_search + r.desktop_search
           for r in features.search_features(t.app_events, t.web_sessions).collect()}
    assert out == {"D1": 3, "V1": 1}


def test_coupon_lookup_rules(spark):
    app = [app_event("coupon_delivery", BASE + i * US, "D1", params=[param("coupon", s=c)])
           for i, c in enumerate(["UNKNOWN", "TWO", "NORULE"])]
    coupons = [{"code": "TWO", "rule_id": 1, "shard_date": dt.date(2026, 3, 1)},
               {"code": "TWO", "rule_id": 2, "shard_date": dt.date(2026, 3, 5)},
               {"code": "NORULE", "rule_id": 99, "shard_date": dt.date(2026, 3, 1)}]
    rules = [{"id": 1, "simple_action": "reward"}, {"id": 2, "simple_action": "by_percent"}]
    t = ShopTables(spark, write_folder(spark, {"app_events": app, "coupons": coupons, "coupon_rules": rules}))
    r = features.coupon_features(t.app_events, t.coupons, t.coupon_rules).collect()
    assert len(r) == 1 and (r[0].reward, r[0].by_percent) == (0, 1)


def test_fast_only_option(spark):
    app = [app_event("pdp_shipping_method", BASE, "D1", params=[param("method", s="standard")])]
    t = ShopTables(spark, write_folder(spark, {"app_events": app}))
    assert features.fast_delivery_features(t.app_events, t.web_sessions).collect()[0].android_fast == 1
    assert features.fast_delivery_features(t.app_events, t.web_sessions, fast_only=True).count() == 0


def test_two_sku_hit_matches_nothing(spark):
    web = [session("V1", BASE // US, [hit(0, products=[product("S1"), product("S2")])])]
    prods = [{"product_key": 1, "sku": "S1", "product_name": "a", "cate1": "Books - x"}]
    t = ShopTables(spark, write_folder(spark, {"web_sessions": web, "products": prods}))
    v = features.product_views(t.app_events, t.web_sessions, t.products).collect()
    assert [(r.product_ref, r.category1) for r in v] == [("S1,S2", None)]


def test_review_mean_counts_null_rating_as_zero(spark):
    app = [app_event("ecom_product_view", BASE + i * US, "D1", params=[param("spid", s=str(k))])
           for i, k in enumerate([1, 2, 3])]
    prods = [{"product_key": k, "sku": f"S{k}", "product_name": "p", "pmaster_id": k} for k in (1, 2, 3)]
    reviews = [{"pmaster_id": 1, "number_of_review": 1, "number_review_helpful": 0, "rating": 4.0},
               {"pmaster_id": 2, "number_of_review": 1, "number_review_helpful": 0, "rating": None}]
    t = ShopTables(spark, write_folder(spark, {"app_events": app, "products": prods, "product_reviews": reviews}))
    views = features.product_views(t.app_events, t.web_sessions, t.products)
    r = features.review_features(views, t.products, t.product_reviews).collect()
    assert r[0].avg_rating == 2.0


@pytest.mark.parametrize("accounts,expected", [
    ([None], 1), ([None, "A", "B"], 2), ([None, "A", "B", "C"], 0)])
def test_app_identity_pair_limits(spark, accounts, expected):
    app = [app_event("screen_view", BASE + i * US, "D1", user=a) for i, a in enumerate(accounts)]
    t = ShopTables(spark, write_folder(spark, {"app_events": app}))
    assert identity.app_identity(t.app_events).count() == expected


def test_user_with_two_app_and_two_web_devices(spark):
    app = [app_event("screen_view", BASE + i * US, d, user="U1") for i, d in enumerate(["D1", "D2"])]
    web = [session(v, BASE // US, [hit(0, account="U1")]) for v in ("V1", "V2")]
    t = ShopTables(spark, write_folder(spark, {"app_events": app, "web_sessions": web}))
    a, w = identity.app_identity(t.app_events), identity.web_identity(t.web_sessions)
    out = identity.user_platforms(identity.platform_journey(a, w), a, w)
    assert out.where(F.col("user_key") == "u1").count() == 4


def test_placed_line_cancelled_later_is_dropped(spark):
    base = {"order_code": "O1", "original_code": "O1", "customer_key": 7, "product_key": 1, "platform_key": 1,
            "value": 10, "discount": 0, "handling_fee": 0, "shipping_value": 0, "shipping_discount_value": 0}
    from decimal import Decimal
    lines = []
    for ts, kind in ((dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 1),
                     (dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 2)):
        row = {k: (Decimal(v) if k in ("value", "discount", "handling_fee", "shipping_value",
                                       "shipping_discount_value") else v) for k, v in base.items()}
        lines.append({**row, "order_type": kind, "date_at": ts})
    t = ShopTables(spark, write_folder(spark, {"order_lines": lines}))
    assert purchases.current_order_lines(t.order_lines, t.customers, t.products, t.platforms).count() == 0


def test_anonymous_account_zero_is_not_linked(spark):
    app = [app_event("screen_view", BASE, "D1", user="0"), app_event("screen_view", BASE - 86400 * US, "D2", user="0")]
    t = ShopTables(spark, write_folder(spark, {"app_events": app}))
    spans = labels.device_access_spans(t.app_events, t.web_sessions)
    acc = labels.account_access(spans, spark.createDataFrame([], "customer_id bigint, first_buy_date date"))
    r = {x.device_id: x.access_first for x in acc.collect()}
    assert r["D1"] > r["D2"]


@pytest.mark.parametrize("gap,b14,b7", [(-1, 1, 1), (7, 1, 1), (8, 1, 0), (14, 1, 0), (15, 0, 0), (None, 0, 0)])
def test_purchase_labels(spark, gap, b14, b7):
    first = dt.datetime(2026, 3, 10, 9, 0)
    buy = None if gap is None else first.date() + dt.timedelta(days=gap)
    acc = spark.createDataFrame([("D1", "A", first, first, first, first, buy)],
                                "device_id string, account_id string, device_first timestamp_ntz, "
                                "device_last timestamp_ntz, access_first timestamp_ntz, access_last timestamp_ntz, "
                                "first_buy_date date")
    r = labels.device_labels(acc).collect()[0]
    assert (r.bought_14d, r.bought_7d) == (b14, b7)


def test_local_day_boundary(spark):
    from segmint.functions.time import local_date
    a = int(dt.datetime(2026, 3, 1, 16, 59, 59, tzinfo=dt.timezone.utc).timestamp()) * US
    df = spark.createDataFrame([(a,), (a + US,)], "us long")
    days = [r[0] for r in df.select(local_date(F.col("us"), 7)).collect()]
    assert days == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]


def test_cohort_rules(spark):
    d0 = dt.date(2026, 3, 10)
    lab = spark.createDataFrame(
        [("G6", d0, d0, "first_time", None, 6), ("G7", d0, d0, "first_time", None, 7),
         ("BUY", d0, d0, "first_time", 0, 9), ("NOSEARCH", d0, d0, "first_time", None, 9)],
        "device_id string, first_device_date date, first_access_date date, visitor_type string, "
        "purchase_gap int, return_gap int")
    search = spark.createDataFrame([(d0, d, 1, 0, 0, 0) for d in ("G6", "G7", "BUY")],
                                   "date date, device_id string, android_search long, ios_search long, "
                                   "mobile_search long, desktop_search long")
    empty = {
        "screens": "date date, device_id string, screen_count long, session_count long",
        "cart": "date date, device_id string, android_cart long, ios_cart long, mobile_cart long, desktop_cart long",
        "urban": "date date, device_id string, urban int",
        "first_party": "date date, device_id string, first_party_views long, first_party int",
        "fast": "date date, device_id string, android_fast long, ios_fast long, mobile_fast long, desktop_fast long",
        "review": "date date, device_id string, avg_review_verified double, avg_rating double",
    }
    from segmint.config import DEFAULT_CONFIG as C
    cat = ", ".join([f"{n} long" for n, _ in C.category_columns] + ["cat_null long", "cat_total long"])
    tier = ", ".join([f"{n} long" for n, _ in C.price_tiers] + ["tier_null long"])
    cou = ", ".join(f"{t} long" for t in C.coupon_types)
    f = FeatureTables(search=search,
                      category=spark.createDataFrame([], f"date date, device_id string, {cat}"),
                      tier=spark.createDataFrame([], f"date date, device_id string, {tier}"),
                      coupon=spark.createDataFrame([], f"date date, device_id string, {cou}"),
                      **{k: spark.createDataFrame([], v) for k, v in empty.items()})
    out = {r.device_id: r.retained for r in training_set(lab, daily_features(f)).collect()}
    assert out == {"G6": 0, "G7": 1}

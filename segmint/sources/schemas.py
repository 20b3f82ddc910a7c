"""Declared schemas of every input table.

Inputs are always read with these schemas: no inference, stable types, and
nested schema pruning can drop unused struct fields at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


PARAM = T.StructType([
    _f("key", _S),
    _f("value", T.StructType([_f("string_value", _S), _f("int_value", _L)])),
])

APP_EVENTS = T.StructType([
    _f("event_date", T.DateType()),
    _f("event_timestamp", _L),
    _f("event_name", _S),
    _f("user_pseudo_id", _S),
    _f("user_id", _S),
    _f("platform", _S),
    _f("device", T.StructType([_f("operating_system", _S), _f("mobile_brand_name", _S)])),
    _f("geo", T.StructType([_f("city", _S), _f("country", _S)])),
    _f("event_params", T.ArrayType(PARAM)),
    _f("user_properties", T.ArrayType(PARAM)),
])

CUSTOM_DIMENSION = T.StructType([_f("index", _L), _f("value", _S)])

HIT = T.StructType([
    _f("hitNumber", _L),
    _f("time", _L),
    _f("dataSource", _S),
    _f("eventInfo", T.StructType([_f("eventCategory", _S), _f("eventAction", _S)])),
    _f("customDimensions", T.ArrayType(CUSTOM_DIMENSION)),
    _f("product", T.ArrayType(T.StructType([
        _f("isImpression", _B),
        _f("customDimensions", T.ArrayType(CUSTOM_DIMENSION)),
    ]))),
])

WEB_SESSIONS = T.StructType([
    _f("fullVisitorId", _S),
    _f("visitId", _L),
    _f("visitNumber", _L),
    _f("visitStartTime", _L),
    _f("date", _S),
    _f("device", T.StructType([_f("isMobile", _B), _f("deviceCategory", _S)])),
    _f("geoNetwork", T.StructType([_f("city", _S)])),
    _f("hits", T.ArrayType(HIT)),
])

WEB_PAGES = T.StructType([
    _f("date_key", T.DateType()),
    _f("fullVisitorId", _S),
    _f("visitId", _L),
    _f("pagePath", _S),
    _f("pagePath_remove_param", _S),
    _f("type", _S),
])

PRODUCTS = T.StructType([
    _f("product_key", _L), _f("sku", _S), _f("pmaster_id", _L), _f("psuper_id", _L),
    _f("product_name", _S), _f("productset_name", _S), _f("cate1", _S), _f("cate2", _S),
    _f("sub_cate_report", _S), _f("tier_price", _S), _f("seller_name", _S),
])

PRODUCT_REVIEWS = T.StructType([
    _f("pmaster_id", _L), _f("number_of_review", _L), _f("number_review_verified", _L),
    _f("number_review_helpful", _L), _f("rating", _D), _f("rating_score_group", _L),
])

COUPONS = T.StructType([_f("code", _S), _f("rule_id", _L), _f("shard_date", T.DateType())])

COUPON_RULES = T.StructType([_f("id", _L), _f("simple_action", _S)])

_MONEY = T.DecimalType(18, 2)
ORDER_LINES = T.StructType([
    _f("order_code", _S), _f("original_code", _S), _f("order_type", _I),
    _f("date_at", T.TimestampType()), _f("customer_key", _L), _f("product_key", _L),
    _f("platform_key", _L), _f("value", _MONEY), _f("discount", _MONEY),
    _f("handling_fee", _MONEY), _f("shipping_value", _MONEY),
    _f("shipping_discount_value", _MONEY),
])

PLATFORMS = T.StructType([_f("platform_key", _L), _f("platform_group", _S)])

CUSTOMERS = T.StructType([_f("id", _L), _f("backend_id", _L), _f("full_name", _S)])

SEND_LIST = T.StructType([_f("device_id", _S), _f("_group", _I)])

TABLES: dict[str, T.StructType] = {
    "app_events": APP_EVENTS,
    "web_sessions": WEB_SESSIONS,
    "web_pages": WEB_PAGES,
    "products": PRODUCTS,
    "product_reviews": PRODUCT_REVIEWS,
    "coupons": COUPONS,
    "coupon_rules": COUPON_RULES,
    "order_lines": ORDER_LINES,
    "platforms": PLATFORMS,
    "customers": CUSTOMERS,
    "send_list": SEND_LIST,
}

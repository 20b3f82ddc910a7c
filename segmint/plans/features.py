"""Daily behavioural features keyed by (date, device_id).

Each feature reads the raw logs with only the columns it needs (nested
schema pruning keeps the scans narrow), reduces events to a dedupe key,
takes the distinct keys and counts them per platform with conditional
counts. A (date, device) with no qualifying event has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.params import (
    custom_dimension, has_param_value, hit_skus, non_empty, param_string,
)
from segmint.functions.platforms import (
    PLATFORM_PREFIX, platform_counts, web_platform, web_platform_by_flag,
)
from segmint.functions.time import hit_micros, instant, local_date, parse_yyyymmdd
from segmint.operators.flatten import explode_hits, hit_arrays

_KEY = ["date", "device_id"]


def _app_items(app: DataFrame, event_name: str, extra: list[Column] | None = None) -> DataFrame:
    """App events of one name with parameters, as (date, ts, device, platform, ...)."""
    return (app.where((F.col("event_name") == F.lit(event_name)) & non_empty(F.col("event_params")))
               .select(F.col("event_date").alias("date"),
                       F.col("event_timestamp").alias("item"),
                       F.col("user_pseudo_id").alias("device_id"),
                       F.col("device.operating_system").alias("platform"),
                       *(extra or [])))


def _web_session_rows(web: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Session key columns and the hits reduced to ``fields``."""
    return web.select(parse_yyyymmdd(F.col("date")).alias("date"),
                      F.col("fullVisitorId").alias("device_id"),
                      web_platform(F.col("device")).alias("platform"),
                      "visitStartTime", hit_arrays(fields).alias("hits"))


def _platform_table(items: DataFrame, suffix: str) -> DataFrame:
    """Distinct items counted per platform, one row per (date, device).

    Rows are dealt out by day and device first, so that removing repeats and counting need no further shuffle.
    """
    return (items.select(*_KEY, "platform", "item").repartition(*_KEY).distinct()
                 .groupBy(*_KEY).agg(*platform_counts(F.col("platform"), PLATFORM_PREFIX, suffix)))


def add_to_cart_features(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct add-to-cart events per platform (android/ios/mobile/desktop_cart)."""
    a = _app_items(app, "add_to_cart")
    hits = (_web_session_rows(web, {"time": "time", "action": "eventInfo.eventAction"})
            .select(*_KEY, "platform", "visitStartTime", F.explode("hits").alias("h"))
            .where(F.col("h.action") == F.lit(cfg.web_cart_action))
            .select(*_KEY, "platform", hit_micros(F.col("visitStartTime"), F.col("h.time")).alias("item")))
    return _platform_table(a.unionByName(hits), "cart")


_SEARCH_FIELDS = {"category": "eventInfo.eventCategory", "action": "eventInfo.eventAction", "source": "dataSource"}


def _web_search_hit(h: Column, cfg: ShopConfig) -> Column:
    return ((h["category"] == F.lit(cfg.web_search_category))
            & (h["action"] == F.lit(cfg.web_search_action))
            & h["source"].isNotNull() & (h["source"] != F.lit("app")))


def app_search_items(app: DataFrame) -> DataFrame:
    return (app.where((F.col("event_name") == F.lit("search_submission"))
                      & has_param_value(F.col("event_params"), "keyword"))
               .select(F.col("event_date").alias("date"), F.col("event_timestamp").alias("item"),
                       F.col("user_pseudo_id").alias("device_id"),
                       F.col("device.operating_system").alias("platform")))


def web_search_sessions(web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Web sessions with at least one non-app search hit; the session start is the item."""
    return (_web_session_rows(web, _SEARCH_FIELDS)
            .where(F.exists(F.col("hits"), lambda h: _web_search_hit(h, cfg)))
            .select(*_KEY, "platform", F.col("visitStartTime").alias("item")))


def search_features(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct app searches and searching web sessions per platform."""
    return _platform_table(app_search_items(app).unionByName(web_search_sessions(web, cfg)), "search")


def impression_features(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct impression events and web hits with an impression product, per platform."""
    a = _app_items(app, "product_impression")
    hits = (_web_session_rows(web, {"time": "time", "product": "product"})
            .select(*_KEY, "platform", "visitStartTime", F.explode("hits").alias("h"))
            .where(F.exists(F.col("h.product"), lambda p: p["isImpression"]))
            .select(*_KEY, "platform", hit_micros(F.col("visitStartTime"), F.col("h.time")).alias("item")))
    return _platform_table(a.unionByName(hits), "impression")


def latest_coupon_rules(coupons: DataFrame) -> DataFrame:
    """One row per coupon code: the rule of its latest shard."""
    return coupons.groupBy("code").agg(F.max_by("rule_id", "shard_date").alias("rule_id"))


def coupon_events(app: DataFrame, coupons: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct coupon deliveries with a known code, with the rule's action (or NULL) and the ``keep`` columns of the log."""
    ev = (_app_items(app, "coupon_delivery", [param_string(F.col("event_params"), "coupon").alias("code"), *map(F.col, keep)])
          .distinct())
    known = ev.join(latest_coupon_rules(coupons), on="code", how="inner")
    return (known.join(rules.select(F.col("id").alias("rule_id"), "simple_action"), on="rule_id", how="left")
                 .select(*_KEY, "platform", "item", "code", "simple_action", *keep))


def coupon_features(app: DataFrame, coupons: DataFrame, rules: DataFrame,
                    cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept coupon deliveries per rule action (reward, fixed_price, ...)."""
    ev = coupon_events(app, coupons, rules)
    return ev.groupBy(*_KEY).agg(*[F.count_if(F.col("simple_action") == F.lit(t)).alias(t)
                                   for t in cfg.coupon_types])


def urban_features(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """1 when any app event or web session of the day came from a major city."""
    a = app.select(F.col("event_date").alias("date"), F.col("user_pseudo_id").alias("device_id"),
                   F.col("geo.city").alias("city"))
    w = web.select(parse_yyyymmdd(F.col("date")).alias("date"), F.col("fullVisitorId").alias("device_id"),
                   F.col("geoNetwork.city").alias("city"))
    major = F.col("city").isin(*cfg.major_cities)
    return (a.unionByName(w).groupBy(*_KEY)
             .agg(F.max(F.when(major, 1).otherwise(0)).cast("int").alias("urban")))


def fast_delivery_features(app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG,
                           fast_only: bool = False) -> DataFrame:
    """Shipping-method items in the app and two-hour product dimensions on the web.

    App items are the distinct (day, time, device, platform, fast) of every
    'method' parameter; all count unless ``fast_only``. Web dimensions are
    counted without deduplication, summed inside each session row with
    array aggregates instead of a three-level explode.
    """
    methods = (app.where(F.col("event_name") == F.lit("pdp_shipping_method"))
                  .select(F.col("event_date").alias("date"), F.col("event_timestamp").alias("item"),
                          F.col("user_pseudo_id").alias("device_id"),
                          F.col("device.operating_system").alias("platform"),
                          F.explode(F.filter("event_params", lambda p: p["key"] == F.lit("method"))).alias("p"))
                  .select(*_KEY, "platform", "item",
                          F.col("p.value.string_value").contains(cfg.fast_method_marker).alias("fast"))
                  .repartition(*_KEY).distinct())
    if fast_only:
        methods = methods.where(F.col("fast"))
    app_counts = methods.groupBy(*_KEY).agg(
        *platform_counts(F.col("platform"), PLATFORM_PREFIX, "fast"))

    def _two_hour(p):
        return F.size(F.filter(F.coalesce(p["customDimensions"], F.array()),
                               lambda d: (d["index"] == F.lit(cfg.delivery_dimension))
                               & (d["value"] == F.lit(cfg.two_hour_marker))))

    per_session = F.aggregate(
        F.coalesce(F.col("hits"), F.array()), F.lit(0).cast("long"),
        lambda acc, h: acc + F.aggregate(F.coalesce(h["product"], F.array()), F.lit(0).cast("long"),
                                         lambda a2, p: a2 + _two_hour(p)))
    web_counts = (_web_session_rows(web, {"product": "product"}).select(*_KEY, "platform", per_session.alias("n"))
                  .where(F.col("n") > 0)
                  .groupBy(*_KEY)
                  .agg(*[F.sum(F.when(F.col("platform") == F.lit(p), F.col("n")).otherwise(0))
                         .cast("long").alias(f"{name}_fast") for p, name in PLATFORM_PREFIX.items()]))
    both = app_counts.unionByName(web_counts)
    return both.groupBy(*_KEY).agg(*[F.sum(f"{name}_fast").cast("long").alias(f"{name}_fast")
                                     for name in PLATFORM_PREFIX.values()])


# ---------------------------------------------------------------- product views

VIEW_COLUMNS = ["date", "ts", "device_id", "platform", "product_ref", "price_tier", "product_set",
                "category1", "category2", "subcategory"]


def product_keys(products: DataFrame) -> DataFrame:
    """Products reachable by reference: app rows use the key as text, web rows the SKU.

    One equi-join key (ref_kind, product_ref) replaces a disjunctive join
    condition, which would become a nested-loop join.
    """
    cols = [c for c in products.columns]
    by_key = products.select(F.lit("app").alias("ref_kind"),
                             F.col("product_key").cast("string").alias("product_ref"), *cols)
    by_sku = products.select(F.lit("web").alias("ref_kind"), F.col("sku").alias("product_ref"), *cols)
    return by_key.unionByName(by_sku)


def _view_candidates(app: DataFrame, web: DataFrame, cfg: ShopConfig) -> DataFrame:
    a = (app.where((F.col("event_name") == F.lit("ecom_product_view")) & non_empty(F.col("event_params")))
            .select(F.col("event_date").alias("date"), instant(F.col("event_timestamp")).alias("ts"),
                    F.col("user_pseudo_id").alias("device_id"),
                    F.col("device.operating_system").alias("platform"),
                    param_string(F.col("event_params"), "spid").alias("product_ref"),
                    F.lit("app").alias("ref_kind")))
    w = (explode_hits(web, {"time": "time", "product": "product"}, ["fullVisitorId", "visitStartTime", "device"])
            .select(local_date(hit_micros(F.col("visitStartTime"), F.col("h.time")), cfg.utc_offset_hours)
                    .alias("date"),
                    F.timestamp_seconds(F.col("visitStartTime")).alias("ts"),
                    F.col("fullVisitorId").alias("device_id"),
                    web_platform_by_flag(F.col("device")).alias("platform"),
                    hit_skus(F.col("h.product"), cfg.sku_dimension).alias("product_ref"),
                    F.lit("web").alias("ref_kind"))
            .where(F.col("product_ref").isNotNull() & (F.col("product_ref") != F.lit("0"))))
    return a.unionByName(w)


def product_views(app: DataFrame, web: DataFrame, products: DataFrame,
                  cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct app and web product views with catalogue attributes."""
    keys = product_keys(products).select(
        "ref_kind", "product_ref", F.col("tier_price").alias("price_tier"),
        F.col("productset_name").alias("product_set"), F.col("cate1").alias("category1"),
        F.col("cate2").alias("category2"), F.col("sub_cate_report").alias("subcategory"))
    return _with_reference(_view_candidates(app, web, cfg), keys).select(*VIEW_COLUMNS).distinct()


def _with_reference(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Views with the columns of ``keys`` for their product reference, NULL if unknown."""
    # Views without a reference match nothing; a key of their own spreads them over the join's tasks.
    apart = F.concat(F.lit("\0"), F.xxhash64("device_id", "ts").cast("string"))
    return (candidates.withColumn("_ref", F.coalesce("product_ref", apart))
            .join(keys.withColumnRenamed("product_ref", "_ref"), on=["ref_kind", "_ref"], how="left"))


def _platform_kind() -> Column:
    """How views of a platform refer to products: 'app' by key text, 'web' by SKU."""
    return (F.when(F.col("platform").isin("ANDROID", "IOS"), F.lit("app"))
             .when(F.col("platform").isin("mobile", "desktop"), F.lit("web")))


def _match_views(views: DataFrame, products: DataFrame) -> DataFrame:
    """Inner match of views to products: app platforms by key text, web by SKU."""
    v = views.select(*_KEY, "product_ref", _platform_kind().alias("ref_kind")).where(F.col("ref_kind").isNotNull())
    return v.join(product_keys(products), on=["ref_kind", "product_ref"], how="inner")


def category_view_features(views: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """View counts per top-category group (prefix match), NULL category and total."""
    cat = F.col("category1")
    counts = [F.count_if(cat.startswith(g)).alias(name) for name, g in cfg.category_columns]
    counts.append(F.count_if(cat.isNull()).alias("cat_null"))
    agg = views.groupBy(*_KEY).agg(*counts)
    total = sum((F.col(c) for c in [n for n, _ in cfg.category_columns] + ["cat_null"]), F.lit(0))
    return agg.withColumn("cat_total", total.cast("long"))


def price_tier_features(views: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """View counts per price-tier label and for NULL tier."""
    tier = F.col("price_tier")
    counts = [F.count_if(tier == F.lit(label)).alias(name) for name, label in cfg.price_tiers]
    counts.append(F.count_if(tier.isNull()).alias("tier_null"))
    return views.groupBy(*_KEY).agg(*counts)


def first_party_features(views: DataFrame, products: DataFrame,
                         cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Matched views of first-party products, and a 0/1 flag."""
    m = _match_views(views, products)
    return (m.groupBy(*_KEY)
             .agg(F.count_if(F.col("seller_name") == F.lit(cfg.first_party_seller)).alias("first_party_views"))
             .withColumn("first_party", (F.col("first_party_views") > 0).cast("int")))


def review_features(views: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """View-weighted mean verified-review count and rating of the viewed products."""
    m = _match_views(views, products).where(F.col("pmaster_id").isNotNull())
    r = reviews.select("pmaster_id", "number_review_verified", "rating")
    j = m.select(*_KEY, "pmaster_id").join(r, on="pmaster_id", how="inner")
    return j.groupBy(*_KEY).agg(
        F.avg(F.coalesce(F.col("number_review_verified").cast("double"), F.lit(0.0))).alias("avg_review_verified"),
        F.avg(F.coalesce(F.col("rating"), F.lit(0.0))).alias("avg_rating"))


def _reference_summary(products: DataFrame, reviews: DataFrame, cfg: ShopConfig) -> DataFrame:
    """What a view of each product reference counts for, one row per reference, category and price tier.

    ``variants`` is the number of different catalogue rows that a view is
    listed with; the other numbers cover all products of the reference.
    """
    keys = product_keys(products).where(F.col("product_ref").isNotNull())
    rated = reviews.groupBy("pmaster_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.coalesce(F.col("number_review_verified").cast("double"), F.lit(0.0))).alias("verified"),
        F.sum(F.coalesce(F.col("rating"), F.lit(0.0))).alias("rating"))
    matched = keys.join(rated, "pmaster_id", "left").groupBy("ref_kind", "product_ref").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("seller_name") == F.lit(cfg.first_party_seller)).alias("own"),
        *[F.sum(c).alias(c) for c in ("reviews", "verified", "rating")])
    listed = keys.groupBy("ref_kind", "product_ref", F.col("tier_price").alias("price_tier"), F.col("cate1").alias("category1")).agg(
        F.count_distinct(F.struct("productset_name", "cate2", "sub_cate_report")).alias("variants"))
    return listed.join(matched, ["ref_kind", "product_ref"])


def viewed_product_features(app: DataFrame, web: DataFrame, products: DataFrame, reviews: DataFrame,
                            cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Category, price-tier, first-party and review features of every (date, device) in one table.

    Equals the four feature functions over ``product_views``. Products are
    summed up per reference before the one join with the views, so a view
    carries only numbers and two labels to its device's day. First-party and
    review columns are NULL where those tables have no row.
    """
    measures = ("matches", "own", "reviews", "verified", "rating")
    views = _with_reference(_view_candidates(app, web, cfg), _reference_summary(products, reviews, cfg))
    known = F.col("ref_kind") == _platform_kind()
    once = (views.select(*_KEY, "ts", "platform", "product_ref", "price_tier", "category1", F.coalesce("variants", F.lit(1)).alias("variants"),
                         *[F.when(known, F.col(m)).alias(m) for m in measures])
                 .repartition(*_KEY).distinct())

    def times(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("variants"))), F.lit(0))

    cat, tier = F.col("category1"), F.col("price_tier")
    groups = {name: cat.startswith(g) for name, g in cfg.category_columns} | {"cat_null": cat.isNull()}
    tiers = {name: tier == F.lit(label) for name, label in cfg.price_tiers} | {"tier_null": tier.isNull()}
    out = once.groupBy(*_KEY).agg(*[times(c).alias(name) for name, c in (groups | tiers).items()],
                                  *[F.sum(F.col(m) * F.col("variants")).alias(f"_{m}") for m in measures])
    return out.select(*_KEY, *groups, sum((F.col(c) for c in groups), F.lit(0)).cast("long").alias("cat_total"), *tiers,
                      F.when(F.col("_matches") > 0, F.col("_own")).alias("first_party_views"),
                      F.when(F.col("_matches") > 0, (F.col("_own") > 0).cast("int")).alias("first_party"),
                      F.try_divide("_verified", "_reviews").alias("avg_review_verified"), F.try_divide("_rating", "_reviews").alias("avg_rating"))


# ---------------------------------------------------------------- period summary

def device_period_summary(app: DataFrame, web: DataFrame, coupons: DataFrame, rules: DataFrame,
                          cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole-period counts per device: searches, carts, and coupons per OS and type."""
    devices = (app.select(F.col("user_pseudo_id").alias("device_id"))
               .unionByName(web.select(F.col("fullVisitorId").alias("device_id"))).distinct())

    def per_platform(items: DataFrame, suffix: str) -> DataFrame:
        return (items.select("device_id", "platform", "item").distinct().groupBy("device_id")
                     .agg(*platform_counts(F.col("platform"), PLATFORM_PREFIX, suffix)))

    search = per_platform(
        app_search_items(app).select("device_id", "platform", F.struct("date", "item").alias("item"))
        .unionByName(web_search_sessions(web, cfg)
                     .select("device_id", "platform", F.struct("date", "item").alias("item"))),
        "search")
    app_cart = _app_items(app, "add_to_cart").select("device_id", "platform",
                                                     F.struct("date", "item").alias("item"))
    web_cart = (web.where(F.exists(F.col("hits.eventInfo.eventAction"), lambda a: a == F.lit(cfg.web_cart_action)))
                   .select(F.col("fullVisitorId").alias("device_id"), web_platform(F.col("device")).alias("platform"),
                           F.struct(F.lit(None).cast("date").alias("date"), F.col("visitStartTime").alias("item"))
                           .alias("item")))
    cart = per_platform(app_cart.unionByName(web_cart), "cart")

    ev = coupon_events(app, coupons, rules)
    coupon_cols = []
    for os_name, prefix in (("ANDROID", "android"), ("IOS", "ios")):
        for t in cfg.coupon_types:
            coupon_cols.append(F.count_if((F.col("platform") == F.lit(os_name))
                                          & (F.col("simple_action") == F.lit(t))).alias(f"{prefix}_{t}"))
    coupon = ev.groupBy("device_id").agg(*coupon_cols)

    out = devices.join(search, "device_id", "left").join(cart, "device_id", "left").join(coupon, "device_id", "left")
    count_cols = [c for c in out.columns if c != "device_id"]
    return out.select("device_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns,
# over the input tables registered as views; tests compare the two.

_C = DEFAULT_CONFIG
WEB_PLATFORM_SQL = ("CASE WHEN s.device.deviceCategory IN ('mobile', 'tablet') THEN 'mobile' "
                    "WHEN s.device.deviceCategory = 'desktop' THEN 'desktop' END")
WEB_DATE_SQL = "CAST(strptime(s.date, '%Y%m%d') AS DATE)"


def _platform_counts_sql(suffix: str) -> str:
    return ", ".join(f"CAST(count(*) FILTER (WHERE platform = '{p}') AS BIGINT) AS {n}_{suffix}"
                     for p, n in PLATFORM_PREFIX.items())


ADD_TO_CART_FEATURES_SQL = f"""
WITH items AS (
  SELECT event_date AS date, user_pseudo_id AS device_id, device.operating_system AS platform,
         event_timestamp AS item
  FROM app_events WHERE event_name = 'add_to_cart' AND len(event_params) > 0
  UNION
  SELECT {WEB_DATE_SQL}, s.fullVisitorId, {WEB_PLATFORM_SQL}, (s.visitStartTime * 1000 + h.time) * 1000
  FROM web_sessions s, unnest(s.hits) AS u(h)
  WHERE h.eventInfo.eventAction = '{_C.web_cart_action}'
)
SELECT date, device_id, {_platform_counts_sql('cart')} FROM items GROUP BY date, device_id
"""

SEARCH_ITEMS_SQL = f"""
SELECT event_date AS date, user_pseudo_id AS device_id, device.operating_system AS platform,
       event_timestamp AS item
FROM app_events
WHERE event_name = 'search_submission'
  AND len(list_filter(event_params, lambda p: p.key = 'keyword' AND p.value.string_value IS NOT NULL)) > 0
UNION
SELECT {WEB_DATE_SQL}, s.fullVisitorId, {WEB_PLATFORM_SQL}, s.visitStartTime
FROM web_sessions s
WHERE len(list_filter(s.hits, lambda h: h.eventInfo.eventCategory = '{_C.web_search_category}'
                      AND h.eventInfo.eventAction = '{_C.web_search_action}'
                      AND h.dataSource IS NOT NULL AND h.dataSource <> 'app')) > 0
"""

SEARCH_FEATURES_SQL = f"""
SELECT date, device_id, {_platform_counts_sql('search')} FROM ({SEARCH_ITEMS_SQL}) GROUP BY date, device_id
"""

IMPRESSION_FEATURES_SQL = f"""
WITH items AS (
  SELECT event_date AS date, user_pseudo_id AS device_id, device.operating_system AS platform,
         event_timestamp AS item
  FROM app_events WHERE event_name = 'product_impression' AND len(event_params) > 0
  UNION
  SELECT {WEB_DATE_SQL}, s.fullVisitorId, {WEB_PLATFORM_SQL}, (s.visitStartTime * 1000 + h.time) * 1000
  FROM web_sessions s, unnest(s.hits) AS u(h)
  WHERE len(list_filter(h.product, lambda p: p.isImpression)) > 0
)
SELECT date, device_id, {_platform_counts_sql('impression')} FROM items GROUP BY date, device_id
"""

COUPON_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_date AS date, user_pseudo_id AS device_id, device.operating_system AS platform,
         event_timestamp AS item, list_filter(event_params, lambda p: p.key = 'coupon')[1].value.string_value AS code
  FROM app_events WHERE event_name = 'coupon_delivery' AND len(event_params) > 0
), latest AS (
  SELECT code, arg_max(rule_id, shard_date) AS rule_id FROM coupons GROUP BY code
)
SELECT ev.date, ev.device_id, ev.platform, ev.item, ev.code, r.simple_action
FROM ev JOIN latest l ON ev.code = l.code LEFT JOIN coupon_rules r ON r.id = l.rule_id
"""

COUPON_FEATURES_SQL = f"""
SELECT date, device_id,
       {", ".join(f"CAST(count(*) FILTER (WHERE simple_action = '{t}') AS BIGINT) AS {t}" for t in _C.coupon_types)}
FROM ({COUPON_EVENTS_SQL}) GROUP BY date, device_id
"""

URBAN_FEATURES_SQL = f"""
WITH r AS (
  SELECT event_date AS date, user_pseudo_id AS device_id, geo.city AS city FROM app_events
  UNION ALL
  SELECT {WEB_DATE_SQL}, s.fullVisitorId, s.geoNetwork.city FROM web_sessions s
)
SELECT date, device_id,
       CAST(max(CASE WHEN city IN ({", ".join(repr(c) for c in _C.major_cities)}) THEN 1 ELSE 0 END) AS INTEGER)
         AS urban
FROM r GROUP BY date, device_id
"""

FAST_DELIVERY_FEATURES_SQL = f"""
WITH app_items AS (
  SELECT DISTINCT e.event_date AS date, e.user_pseudo_id AS device_id, e.device.operating_system AS platform,
         e.event_timestamp AS item, contains(m.p.value.string_value, '{_C.fast_method_marker}') AS fast
  FROM app_events e, LATERAL (SELECT unnest(list_filter(e.event_params, lambda p: p.key = 'method')) AS p) m
  WHERE e.event_name = 'pdp_shipping_method'
), web_items AS (
  SELECT {WEB_DATE_SQL} AS date, s.fullVisitorId AS device_id, {WEB_PLATFORM_SQL} AS platform
  FROM web_sessions s, unnest(s.hits) AS u1(h), unnest(h.product) AS u2(p), unnest(p.customDimensions) AS u3(d)
  WHERE d.index = {_C.delivery_dimension} AND d.value = '{_C.two_hour_marker}'
), both_items AS (
  SELECT date, device_id, platform FROM app_items
  UNION ALL SELECT date, device_id, platform FROM web_items
)
SELECT date, device_id, {_platform_counts_sql('fast')} FROM both_items GROUP BY date, device_id
"""

PRODUCT_KEYS_SQL = """
SELECT 'app' AS ref_kind, CAST(product_key AS VARCHAR) AS product_ref, * FROM products
UNION ALL
SELECT 'web' AS ref_kind, sku AS product_ref, * FROM products
"""

PRODUCT_VIEWS_SQL = f"""
WITH cand AS (
  SELECT event_date AS date, make_timestamp(event_timestamp) AS ts, user_pseudo_id AS device_id,
         device.operating_system AS platform,
         list_filter(event_params, lambda p: p.key = 'spid')[1].value.string_value AS product_ref,
         'app' AS ref_kind
  FROM app_events WHERE event_name = 'ecom_product_view' AND len(event_params) > 0
  UNION ALL
  SELECT * FROM (
    SELECT CAST(make_timestamp((s.visitStartTime * 1000 + h.time) * 1000 + {_C.utc_offset_hours} * 3600000000) AS DATE),
           make_timestamp(s.visitStartTime * 1000000), s.fullVisitorId,
           CASE WHEN s.device.isMobile THEN 'mobile' WHEN NOT s.device.isMobile THEN 'desktop' END,
           nullif(array_to_string(flatten(list_transform(coalesce(h.product, []), lambda p:
                    list_transform(list_filter(coalesce(p.customDimensions, []), lambda d: d.index = {_C.sku_dimension}),
                                   lambda d: d.value))), ','), '') AS product_ref,
           'web'
    FROM web_sessions s, unnest(s.hits) AS u(h)
  ) WHERE product_ref IS NOT NULL AND product_ref <> '0'
)
SELECT DISTINCT c.date, c.ts, c.device_id, c.platform, c.product_ref, k.tier_price AS price_tier,
       k.productset_name AS product_set, k.cate1 AS category1, k.cate2 AS category2, k.sub_cate_report AS subcategory
FROM cand c LEFT JOIN ({PRODUCT_KEYS_SQL}) k ON c.ref_kind = k.ref_kind AND c.product_ref = k.product_ref
"""

_CAT_COLS = [n for n, _ in _C.category_columns] + ["cat_null"]
CATEGORY_VIEW_FEATURES_SQL = f"""
SELECT date, device_id,
       {", ".join(f"CAST(count(*) FILTER (WHERE starts_with(category1, '{g}')) AS BIGINT) AS {n}" for n, g in _C.category_columns)},
       CAST(count(*) FILTER (WHERE category1 IS NULL) AS BIGINT) AS cat_null,
       CAST({" + ".join(f"count(*) FILTER (WHERE starts_with(category1, '{g}'))" for _, g in _C.category_columns)}
            + count(*) FILTER (WHERE category1 IS NULL) AS BIGINT) AS cat_total
FROM ({PRODUCT_VIEWS_SQL}) GROUP BY date, device_id
"""

PRICE_TIER_FEATURES_SQL = f"""
SELECT date, device_id,
       {", ".join(f"CAST(count(*) FILTER (WHERE price_tier = '{t}') AS BIGINT) AS {n}" for n, t in _C.price_tiers)},
       CAST(count(*) FILTER (WHERE price_tier IS NULL) AS BIGINT) AS tier_null
FROM ({PRODUCT_VIEWS_SQL}) GROUP BY date, device_id
"""

MATCHED_VIEWS_SQL = f"""
SELECT v.date, v.device_id, k.seller_name, k.pmaster_id
FROM ({PRODUCT_VIEWS_SQL}) v
JOIN ({PRODUCT_KEYS_SQL}) k
  ON k.ref_kind = CASE WHEN v.platform IN ('ANDROID', 'IOS') THEN 'app'
                       WHEN v.platform IN ('mobile', 'desktop') THEN 'web' END
 AND k.product_ref = v.product_ref
"""

FIRST_PARTY_FEATURES_SQL = f"""
SELECT date, device_id,
       CAST(count(*) FILTER (WHERE seller_name = '{_C.first_party_seller}') AS BIGINT) AS first_party_views,
       CAST(CASE WHEN count(*) FILTER (WHERE seller_name = '{_C.first_party_seller}') > 0 THEN 1 ELSE 0 END AS INTEGER) AS first_party
FROM ({MATCHED_VIEWS_SQL}) GROUP BY date, device_id
"""

REVIEW_FEATURES_SQL = f"""
SELECT m.date, m.device_id,
       avg(CAST(coalesce(r.number_review_verified, 0) AS DOUBLE)) AS avg_review_verified,
       avg(coalesce(r.rating, 0.0)) AS avg_rating
FROM ({MATCHED_VIEWS_SQL}) m JOIN product_reviews r ON r.pmaster_id = m.pmaster_id
GROUP BY m.date, m.device_id
"""

DEVICE_PERIOD_SUMMARY_SQL = f"""
WITH devices AS (
  SELECT user_pseudo_id AS device_id FROM app_events UNION SELECT fullVisitorId FROM web_sessions
), search_items AS (
  SELECT DISTINCT device_id, platform, date, item FROM ({SEARCH_ITEMS_SQL})
), search AS (
  SELECT device_id, {_platform_counts_sql('search')} FROM search_items GROUP BY device_id
), cart_items AS (
  SELECT DISTINCT user_pseudo_id AS device_id, device.operating_system AS platform, event_date AS date,
         event_timestamp AS item
  FROM app_events WHERE event_name = 'add_to_cart' AND len(event_params) > 0
  UNION
  SELECT DISTINCT s.fullVisitorId, {WEB_PLATFORM_SQL}, NULL, s.visitStartTime FROM web_sessions s
  WHERE len(list_filter(s.hits, lambda h: h.eventInfo.eventAction = '{_C.web_cart_action}')) > 0
), cart AS (
  SELECT device_id, {_platform_counts_sql('cart')} FROM cart_items GROUP BY device_id
), coupon AS (
  SELECT device_id,
         {", ".join(f"CAST(count(*) FILTER (WHERE platform = '{os}' AND simple_action = '{t}') AS BIGINT) AS {pre}_{t}"
                    for os, pre in (("ANDROID", "android"), ("IOS", "ios")) for t in _C.coupon_types)}
  FROM ({COUPON_EVENTS_SQL}) GROUP BY device_id
)
SELECT d.device_id,
       {", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in
                  [f"{n}_search" for n in PLATFORM_PREFIX.values()] + [f"{n}_cart" for n in PLATFORM_PREFIX.values()]
                  + [f"{pre}_{t}" for pre in ("android", "ios") for t in _C.coupon_types])}
FROM devices d LEFT JOIN search USING (device_id) LEFT JOIN cart USING (device_id) LEFT JOIN coupon USING (device_id)
"""

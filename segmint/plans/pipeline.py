"""The derived-table pipeline of one input folder.

``ShopPipeline`` builds each derived table (product views, every feature
table, order lines, labels, the cohort) at most once per Spark application
and input folder: it writes the table under the workspace, each time into a
folder of its own so that earlier results stay readable, and hands later
steps the written table. Writing cuts lineage, lets the
downstream jobs share one result, and survives executor loss.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.plans import cohort, features, identity, labels, purchases, screens
from segmint.sources.sinks import job_dir, new_version, replace_table, write_csv, write_day
from segmint.sources.tables import ShopTables, scan_dates

_BUILT: dict[tuple, dict[str, str]] = {}
#: Date ranges of the dated feature table that this application has built, with their settings.
_DATED: dict[tuple, list[tuple[_dt.date, _dt.date, ShopConfig]]] = {}
_LOCK = threading.RLock()


class ShopPipeline:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: ShopConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.tables = ShopTables(spark, data_dir)
        self.root = job_dir(spark, data_dir)
        self._key = (spark.sparkContext.applicationId, data_dir, cfg)

    @staticmethod
    def forget() -> None:
        """Drop the record of built tables (they are rebuilt on next use)."""
        with _LOCK:
            _BUILT.clear()
            _DATED.clear()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with _LOCK:
            built = _BUILT.setdefault(self._key, {})
            if name not in built:
                target = new_version(self.path(name))
                replace_table(build(), target)
                built[name] = target
            return self.spark.read.parquet(built[name])

    # ------------------------------------------------------------ features
    def product_views(self) -> DataFrame:
        t = self.tables
        return self.table("product_views", lambda: features.product_views(
            self.tables.app_events, t.web_sessions, t.products, self.cfg))

    def add_to_cart_features(self) -> DataFrame:
        t = self.tables
        return self.table("add_to_cart_features", lambda: features.add_to_cart_features(
            self.tables.app_events, t.web_sessions, self.cfg))

    def search_features(self) -> DataFrame:
        t = self.tables
        return self.table("search_features", lambda: features.search_features(
            self.tables.app_events, t.web_sessions, self.cfg))

    def coupon_features(self) -> DataFrame:
        t = self.tables
        return self.table("coupon_features", lambda: features.coupon_features(
            self.tables.app_events, t.coupons, t.coupon_rules, self.cfg))

    def urban_features(self) -> DataFrame:
        t = self.tables
        return self.table("urban_features", lambda: features.urban_features(
            self.tables.app_events, t.web_sessions, self.cfg))

    def fast_delivery_features(self) -> DataFrame:
        t = self.tables
        return self.table("fast_delivery_features", lambda: features.fast_delivery_features(
            self.tables.app_events, t.web_sessions, self.cfg))

    def category_view_features(self) -> DataFrame:
        return self.table("category_view_features", lambda: features.category_view_features(
            self.product_views(), self.cfg))

    def price_tier_features(self) -> DataFrame:
        return self.table("price_tier_features", lambda: features.price_tier_features(
            self.product_views(), self.cfg))

    def first_party_features(self) -> DataFrame:
        return self.table("first_party_features", lambda: features.first_party_features(
            self.product_views(), self.tables.products, self.cfg))

    def review_features(self) -> DataFrame:
        return self.table("review_features", lambda: features.review_features(
            self.product_views(), self.tables.products, self.tables.product_reviews))

    def screen_view_features(self) -> DataFrame:
        t = self.tables
        return self.table("screen_view_features", lambda: screens.screen_view_features(
            self.tables.app_events, t.web_pages, self.cfg))

    def _features_of(self, start: _dt.date | None, end: _dt.date | None) -> cohort.FeatureTables:
        """Feature tables of the days from ``start`` to ``end``, read from no more log days than they need."""
        t, cfg = self.tables, self.cfg

        def day(date: _dt.date | None, more: int) -> _dt.date | None:
            return date and date + _dt.timedelta(days=more)

        def visits(first: _dt.date | None) -> DataFrame:
            return scan_dates(t.web_sessions, "date", first and f"{first:%Y%m%d}", end and f"{end:%Y%m%d}")

        app, web = scan_dates(t.app_events, "event_date", start, end), visits(start)
        around = scan_dates(t.app_events, "event_date", day(start, -cfg.app_slack_days), day(end, cfg.app_slack_days))
        viewed = scan_dates(features.viewed_product_features(app, visits(day(start, -cfg.visit_slack_days)), t.products, t.product_reviews, cfg),
                            "date", start, end)
        return cohort.FeatureTables(
            screens=scan_dates(screens.screen_view_features(around, scan_dates(t.web_pages, "date_key", start, end), cfg), "date", start, end),
            cart=features.add_to_cart_features(app, web, cfg), category=viewed, first_party=viewed, tier=viewed, review=viewed,
            coupon=features.coupon_features(app, t.coupons, t.coupon_rules, cfg), urban=features.urban_features(app, web, cfg),
            search=features.search_features(app, web, cfg), fast=features.fast_delivery_features(app, web, cfg))

    def build_daily_features(self, start: _dt.date | None = None, end: _dt.date | None = None) -> None:
        """Build the feature table's dates from ``start`` to ``end`` (both inclusive) anew; other dates stay as they are."""
        with _LOCK:
            rows = cohort.daily_features(self._features_of(start, end), self.cfg)
            write_day(rows.hint("rebalance", "date"), self.path("daily_features"), "date")
            mine = [built for built in _DATED.get(self._key[:2], []) if built[2] == self.cfg]
            _DATED[self._key[:2]] = [*mine, (start or _dt.date.min, end or _dt.date.max, self.cfg)]

    def daily_features(self) -> DataFrame:
        """The whole dated feature table as it is now. Read it again after building dates."""
        table = self.spark.read.parquet(self.path("daily_features"))
        return table.select(F.col("date").cast("date").alias("date"), "device_id", *cohort.daily_columns(self.cfg))

    def features_from(self, start: _dt.date, end: _dt.date) -> DataFrame:
        """Features of the days from ``start`` to ``end``; those that this application hasn't built yet are built first."""
        with _LOCK:
            built = [(first, last) for first, last, cfg in _DATED.get(self._key[:2], []) if cfg == self.cfg]
            days = (start + _dt.timedelta(days=n) for n in range((end - start).days + 1))
            missing = [day for day in days if not any(first <= day <= last for first, last in built)]
            if missing:
                self.build_daily_features(missing[0], missing[-1])
        return scan_dates(self.daily_features(), "date", start, end)

    # ------------------------------------------------------------ identity
    def app_identity(self) -> DataFrame:
        return self.table("app_identity", lambda: identity.app_identity(self.tables.app_events))

    def web_identity(self) -> DataFrame:
        return self.table("web_identity", lambda: identity.web_identity(
            self.tables.web_sessions, cfg=self.cfg))

    def platform_journey(self) -> DataFrame:
        return identity.platform_journey(self.app_identity(), self.web_identity())

    def user_platforms(self) -> DataFrame:
        return self.table("user_platforms", lambda: identity.user_platforms(
            self.platform_journey(), self.app_identity(), self.web_identity()))

    def person_devices(self) -> DataFrame:
        return self.table("person_devices", lambda: identity.person_devices(self.app_identity(), self.web_identity()))

    # ------------------------------------------------------------ purchases and labels
    def current_order_lines(self) -> DataFrame:
        t = self.tables
        return self.table("current_order_lines", lambda: purchases.current_order_lines(
            t.order_lines, t.customers, t.products, t.platforms, self.cfg.order_cutoff))

    def purchase_summary(self) -> DataFrame:
        return self.table("purchase_summary", lambda: purchases.purchase_summary(self.current_order_lines()))

    def device_access_spans(self) -> DataFrame:
        t = self.tables
        return self.table("device_access_spans", lambda: labels.device_access_spans(
            self.tables.app_events, t.web_sessions, self.cfg))

    def account_access(self) -> DataFrame:
        return self.table("account_access", lambda: labels.account_access(
            self.device_access_spans(), self.purchase_summary()))

    def device_labels(self) -> DataFrame:
        return self.table("device_labels", lambda: labels.device_labels(self.account_access(), self.cfg))

    # ------------------------------------------------------------ cohort
    def training_set(self, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        start = start or self.cfg.cohort_start
        end = end or self.cfg.cohort_end
        name = "training_set" if (start, end) == (self.cfg.cohort_start, self.cfg.cohort_end) \
            else f"training_set_{start:%Y%m%d}_{end:%Y%m%d}"
        return self.table(name, lambda: cohort.training_set(
            self.device_labels(), self.features_from(start, end - _dt.timedelta(days=1)), self.cfg, start, end))

    def training_csv(self) -> str:
        """Export the training table as headered CSV for modelling; returns its path."""
        with _LOCK:
            built = _BUILT.setdefault(self._key, {})
            if "training_set_csv" not in built:
                target = new_version(self.path("training_set_csv"))
                write_csv(self.training_set(), target)
                built["training_set_csv"] = target
            return built["training_set_csv"]

    def scoring_set(self, run_date: _dt.date | None = None, until: _dt.date | None = None) -> DataFrame:
        """Scoring input of ``run_date``, or of every day from it to ``until``."""
        start = run_date or self.cfg.scoring_date
        end = until or start
        return self.table(f"scoring_set_{start:%Y%m%d}_{end:%Y%m%d}", lambda: cohort.scoring_set(
            self.device_labels(), self.features_from(start, end), self.tables.app_events, start, end, self.cfg))

"""Business literals of the shop, gathered in one frozen object.

Every shop-specific value (time zone, cities, seller, category groups,
price tiers, coupon types, event names, the cohort window) lives here so
that jobs take them as parameters instead of hard-coding them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


def _column_suffix(name: str) -> str:
    """'Mom & Baby' -> 'mom_baby', 'Women Fashion' -> 'women_fashion'."""
    return name.lower().replace("& ", "").replace(" ", "_")


@dataclass(frozen=True)
class ShopConfig:
    # Shop local time is a fixed UTC+7 offset (no daylight saving).
    utc_offset_hours: int = 7
    # The two major cities used by the urban flag, compared exactly.
    major_cities: tuple[str, ...] = ("Lanmoor", "Port Averly")
    # Seller name of the first-party shop.
    first_party_seller: str = "Northgate Retail"
    # Top-level category groups, matched as case-sensitive prefixes of cate1.
    category_groups: tuple[str, ...] = (
        "Books", "Phones", "Laptops", "Cameras", "Audio", "Appliances", "Home",
        "Kitchen", "Beauty", "Health", "Women Fashion", "Men Fashion", "Shoes",
        "Bags", "Watches", "Toys", "Mom & Baby", "Sports", "Grocery", "Deposits",
    )
    # Price-tier labels on the product and their feature column names.
    price_tiers: tuple[tuple[str, str], ...] = (
        ("tier_0_50k", "0-50k"),
        ("tier_50k_100k", "50k-100k"),
        ("tier_100k_200k", "100k-200k"),
        ("tier_200k_500k", "200k-500k"),
        ("tier_500k_2m", "500k-2M"),
        ("tier_2m_5m", "2M-5M"),
        ("tier_5m_plus", "5M+"),
    )
    # Coupon rule actions counted as features, in column order.
    coupon_types: tuple[str, ...] = ("reward", "fixed_price", "by_percent", "freegift", "cart_fixed")
    # App screen parameters: Android and iOS log the screen under different keys.
    android_screen_key: str = "firebase_screen_class"
    ios_screen_key: str = "page_view"
    splash_screen: str = "SplashActivity"
    session_gap_minutes: int = 60
    # Web markers.
    web_search_category: str = "Search"
    web_search_action: str = "Engagement"
    web_view_action: str = "Product Detail"
    web_cart_action: str = "Add To Cart - Primary"
    account_dimension: int = 1
    sku_dimension: int = 15
    delivery_dimension: int = 25
    two_hour_marker: str = "2-hour"
    fast_method_marker: str = "fast_delivery"
    # Cohort window of the training table: [start, end).
    cohort_start: _dt.date = _dt.date(2026, 3, 1)
    cohort_end: _dt.date = _dt.date(2026, 4, 1)
    retention_days: int = 7
    purchase_horizons: tuple[int, ...] = (14, 7)
    order_cutoff: _dt.date = _dt.date(2026, 5, 15)
    scoring_date: _dt.date = _dt.date(2026, 4, 30)
    #: First log day that counts for access spans; None reads the whole logs.
    access_since: _dt.date | None = None
    #: Log days around a day that can hold app rows of its sessions: rows are logged up to three days late.
    app_slack_days: int = 4
    #: Log days before a day that can hold web visits reaching into it.
    visit_slack_days: int = 1
    #: Last day of activity in the logs; outcomes that need later days aren't known.
    last_log_date: _dt.date = _dt.date(2026, 4, 30)
    # Audience segment names of send groups 2, 1 and 0.
    segment_names: tuple[tuple[int, str], ...] = (
        (2, "stage2_high_customer"),
        (1, "stage2_medium_customer"),
        (0, "stage2_low_customer"),
    )
    payload_size: int = 50
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def utc_offset(self) -> str:
        sign = "+" if self.utc_offset_hours >= 0 else "-"
        return f"{sign}{abs(self.utc_offset_hours):02d}:00"

    @property
    def category_columns(self) -> list[tuple[str, str]]:
        return [("cat_" + _column_suffix(g), g) for g in self.category_groups]


DEFAULT_CONFIG = ShopConfig()

"""Platform labels of app and web activity.

App rows use the operating system (ANDROID / IOS). Web rows are 'mobile'
or 'desktop'; tablets fold into mobile. One vocabulary is used throughout,
so every platform count can be non-zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANDROID, IOS, MOBILE, DESKTOP = "ANDROID", "IOS", "mobile", "desktop"
PLATFORMS = (ANDROID, IOS, MOBILE, DESKTOP)


def web_platform(device: Column) -> Column:
    """'mobile' for mobile or tablet devices, 'desktop' for desktop, else NULL."""
    cat = device["deviceCategory"]
    return (F.when(cat.isin("mobile", "tablet"), F.lit(MOBILE))
             .when(cat == F.lit("desktop"), F.lit(DESKTOP)))


def web_platform_by_flag(device: Column) -> Column:
    """'mobile' when the mobile flag is true, 'desktop' when false, else NULL."""
    flag = device["isMobile"]
    return F.when(flag, F.lit(MOBILE)).when(~flag, F.lit(DESKTOP))


def platform_counts(platform: Column, prefix_by_platform: dict[str, str], suffix: str) -> list[Column]:
    """One conditional count per platform: <prefix>_<suffix>."""
    return [F.count_if(platform == F.lit(p)).alias(f"{name}_{suffix}")
            for p, name in prefix_by_platform.items()]


PLATFORM_PREFIX = {ANDROID: "android", IOS: "ios", MOBILE: "mobile", DESKTOP: "desktop"}

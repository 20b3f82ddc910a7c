"""Tiny hand-built input folders for edge-case tests.

Rows are made up for the tests; every table not given is written empty, so
jobs can run over the folder like over a real sample.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from segmint.sources.schemas import TABLES

US = 1_000_000
BASE = int(dt.datetime(2026, 3, 10, 3, 0, tzinfo=dt.timezone.utc).timestamp()) * US


def param(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i}}


def app_event(name, ts, device, *, params=None, user=None, platform="ANDROID", city="Halden",
              date=None, props=None):
    local = dt.datetime.fromtimestamp(ts / US, dt.timezone.utc) + dt.timedelta(hours=7)
    return {"event_date": date or local.date(), "event_timestamp": ts, "event_name": name,
            "user_pseudo_id": device, "user_id": user, "platform": platform,
            "device": {"operating_system": platform, "mobile_brand_name": "Pexa"},
            "geo": {"city": city, "country": "VN"},
            "event_params": params if params is not None else [param("ga_session_id", i=1)],
            "user_properties": props or []}


def hit(time_ms, *, source="web", category=None, action=None, account=None, products=None, number=1):
    dims = [{"index": 1, "value": account}] if account is not None else []
    info = {"eventCategory": category, "eventAction": action} if (category or action) else None
    return {"hitNumber": number, "time": time_ms, "dataSource": source, "eventInfo": info,
            "customDimensions": dims, "product": products or []}


def product(sku=None, impression=False, delivery=None):
    dims = []
    if sku is not None:
        dims.append({"index": 15, "value": sku})
    if delivery is not None:
        dims.append({"index": 25, "value": delivery})
    return {"isImpression": impression, "customDimensions": dims}


def session(visitor, start_s, hits, *, category="mobile", visit_id=1, city="Halden"):
    local = dt.datetime.fromtimestamp(start_s, dt.timezone.utc) + dt.timedelta(hours=7)
    return {"fullVisitorId": visitor, "visitId": visit_id, "visitNumber": 1, "visitStartTime": start_s,
            "date": local.strftime("%Y%m%d"),
            "device": {"isMobile": category in ("mobile", "tablet"), "deviceCategory": category},
            "geoNetwork": {"city": city}, "hits": hits}


def write_folder(spark, tables: dict[str, list[dict]], root: str | None = None) -> str:
    root = root or tempfile.mkdtemp(prefix="segmint-case-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root

"""Time conversions for the three epoch units of the logs.

App events carry epoch microseconds, web sessions epoch seconds and hits a
millisecond offset from the session start. Local shop time is a fixed UTC
offset. All helpers are independent of the session time zone: local
wall-clock values are built as ``timestamp_ntz`` from epoch arithmetic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def hit_micros(visit_start_seconds: Column, hit_offset_ms: Column) -> Column:
    """Epoch microseconds of a web hit: visitStartTime*1000 + time (ms)."""
    return (visit_start_seconds * F.lit(1000) + hit_offset_ms) * F.lit(1000)


def instant(micros: Column) -> Column:
    """UTC instant (timestamp) from epoch microseconds."""
    return F.timestamp_micros(micros)


def local_wallclock(micros: Column, offset_hours: int) -> Column:
    """Local wall-clock ``timestamp_ntz`` of an epoch-microsecond instant."""
    shifted = micros + F.lit(offset_hours * 3_600_000_000)
    secs = (shifted / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), secs)


def local_date(micros: Column, offset_hours: int) -> Column:
    """Local calendar day of an epoch-microsecond instant."""
    shifted = micros + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def parse_yyyymmdd(text: Column) -> Column:
    """Date from 'yyyyMMdd' text."""
    return F.to_date(text, "yyyyMMdd")

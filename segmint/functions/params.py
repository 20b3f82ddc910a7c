"""Lookups inside the nested key/value arrays of the logs.

Parameters and custom dimensions are arrays of structs used as multimaps:
a key may be missing or repeated, so lookups go through higher-order
functions instead of ``map_from_entries`` (which fails on repeated keys).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_string(params: Column, key: str) -> Column:
    """String value of the first parameter named ``key``; NULL if absent."""
    return F.get(F.filter(params, lambda p: p["key"] == F.lit(key)), 0)["value"]["string_value"]


def has_param_value(params: Column, key: str) -> Column:
    """True when some parameter ``key`` carries a non-NULL string value."""
    return F.exists(params, lambda p: (p["key"] == F.lit(key)) & p["value"]["string_value"].isNotNull())


def non_empty(arr: Column) -> Column:
    """True for an array with at least one element (NULL arrays are empty)."""
    return F.coalesce(F.size(arr) > 0, F.lit(False))


def custom_dimension(dims: Column, index: int) -> Column:
    """Largest string value among the custom dimensions at ``index``; NULL if none."""
    return F.array_max(F.transform(F.filter(dims, lambda d: d["index"] == F.lit(index)),
                                   lambda d: d["value"]))


def anonymous_to_null(account: Column) -> Column:
    """Account ids: NULL and the anonymous id '0' both become NULL."""
    return F.when(account != F.lit("0"), account)


def hit_skus(products: Column, index: int) -> Column:
    """Comma-joined index-``index`` dimension values of all products of a hit.

    NULL when the hit has no such value, so callers can drop it with the
    same test as an empty or '0' reference.
    """
    values = F.flatten(F.transform(
        F.coalesce(products, F.array()),
        lambda p: F.transform(F.filter(F.coalesce(p["customDimensions"], F.array()),
                                       lambda d: d["index"] == F.lit(index)),
                              lambda d: d["value"])))
    joined = F.array_join(values, ",")
    return F.when(joined != F.lit(""), joined)

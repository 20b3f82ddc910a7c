"""Small presentation helpers for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_levels(code: Column, names: dict[int, str]) -> Column:
    """Name 0/1 (or other small integer) codes with a literal lookup; unknown codes stay NULL."""
    out = None
    for k, v in names.items():
        cond = code == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out


def round_half_even(x: Column, digits: int) -> Column:
    """Round half to even (banker's rounding), as statistical reports print numbers."""
    return F.bround(x, digits)


def percent_text(share: Column, digits: int = 2) -> Column:
    """A share in [0, 1] as percent text, e.g. 0.8412 -> '84.12%'."""
    return F.concat(F.format_number(share * F.lit(100.0), digits), F.lit("%"))

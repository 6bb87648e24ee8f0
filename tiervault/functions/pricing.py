"""Tier prices and revenue arithmetic.

A tier is priced only when its text is exactly one of the paid tier names (case, spaces and
Unicode matter); every other text, NULL included, is free. Money is summed as
``DECIMAL`` so totals are exact, then rounded half up to cents and returned as ``DOUBLE``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiervault.functions._cols import as_col

# Monthly list price of each paid tier, keyed by the exact tier text.
TIER_PRICES: Mapping[str, float] = {"Basic": 9.99, "Premium": 19.99, "Ultra": 29.99}

MONEY = "decimal(12,2)"


def tier_price(tier: Column | str, prices: Mapping[str, float] = TIER_PRICES) -> Column:
    """Price of a tier text as ``DOUBLE``; unknown or NULL tiers cost 0.00."""
    c = as_col(tier)
    expr = None
    for name, price in prices.items():
        cond = c == F.lit(name)
        expr = F.when(cond, F.lit(float(price))) if expr is None else expr.when(cond, F.lit(float(price)))
    if expr is None:
        return F.lit(0.0)
    return expr.otherwise(F.lit(0.0))


def tier_price_exact(tier: Column | str, prices: Mapping[str, float] = TIER_PRICES) -> Column:
    """Price of a tier text as an exact ``DECIMAL`` for summing."""
    return tier_price(tier, prices).cast(MONEY)


def cents(amount: Column) -> Column:
    """Round a money amount half up to cents and return it as ``DOUBLE``."""
    return F.round(amount, 2).cast("double")


def priced_total(users: Column | str, tier: Column | str, prices: Mapping[str, float] = TIER_PRICES) -> Column:
    """``users × price`` rounded half up to cents, computed exactly."""
    return cents(as_col(users).cast("decimal(20,0)") * tier_price_exact(tier, prices))

"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tiervault.functions.dates import event_day, hours_since_day_start, utc_day
from tiervault.functions.jsonlines import DECLARED_FIELDS, is_blank
from tiervault.functions.pricing import TIER_PRICES, cents, priced_total, tier_price, tier_price_exact

__all__ = [
    "DECLARED_FIELDS",
    "TIER_PRICES",
    "cents",
    "event_day",
    "hours_since_day_start",
    "is_blank",
    "priced_total",
    "tier_price",
    "tier_price_exact",
    "utc_day",
]

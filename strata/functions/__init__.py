"""Column expressions: safe casts, calendar parts and derived measures."""

from strata.functions.calendar import calendar, calendar_attributes, date_spine
from strata.functions.casts import (
    apply_cast,
    is_blank,
    normalize_code,
    safe_cast_decimal,
    safe_cast_double,
    safe_cast_integer,
    safe_cast_smallint,
    safe_cast_timestamp,
)
from strata.functions.measures import delivery_metrics, item_total_value, product_volume

__all__ = [
    "apply_cast",
    "calendar",
    "calendar_attributes",
    "date_spine",
    "delivery_metrics",
    "is_blank",
    "item_total_value",
    "normalize_code",
    "product_volume",
    "safe_cast_decimal",
    "safe_cast_double",
    "safe_cast_integer",
    "safe_cast_smallint",
    "safe_cast_timestamp",
]

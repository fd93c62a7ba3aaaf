"""Scalar and aggregate column expressions."""

from quarry.functions.aggregates import (
    any_value,
    count_distinct,
    count_where,
    indicator_rate,
    sum_or_zero,
)
from quarry.functions.scalar import (
    PAYMENT_LOOKUP_ROWS,
    SURROGATE_KEY_NULL,
    base_id,
    cents_to_dollars,
    clean_text,
    decode_json,
    encode_json,
    epoch_millis,
    month_start,
    month_start_date,
    ntz_literal,
    null_fallback,
    payment_description,
    safe_divide,
    safe_parse_date,
    strict_surrogate_key,
    surrogate_key,
    to_day,
    vendor_name,
    week_start,
)

__all__ = [
    "PAYMENT_LOOKUP_ROWS", "SURROGATE_KEY_NULL", "any_value", "base_id", "cents_to_dollars",
    "clean_text", "count_distinct", "count_where", "decode_json", "encode_json", "epoch_millis",
    "indicator_rate", "month_start", "month_start_date", "ntz_literal", "null_fallback", "payment_description",
    "safe_divide", "safe_parse_date", "strict_surrogate_key", "sum_or_zero", "surrogate_key",
    "to_day", "vendor_name", "week_start",
]

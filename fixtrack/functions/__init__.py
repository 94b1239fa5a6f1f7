"""Scalar column expressions."""

from fixtrack.functions.columns import (
    DEFAULT_SINCE,
    FIXED_RESOLUTION,
    FIXED_STATUSES,
    NULL_MARKER,
    day_of,
    day_text,
    email_domain,
    escape_field,
    micros_between,
    nulls_last_key,
    parse_id,
    start_of_day,
    strict_day,
    strip_outer_space,
    unescape_field,
    whole_days_between,
    with_label,
)

__all__ = [
    "DEFAULT_SINCE",
    "FIXED_RESOLUTION",
    "FIXED_STATUSES",
    "NULL_MARKER",
    "day_of",
    "day_text",
    "email_domain",
    "escape_field",
    "micros_between",
    "nulls_last_key",
    "parse_id",
    "start_of_day",
    "strict_day",
    "strip_outer_space",
    "unescape_field",
    "whole_days_between",
    "with_label",
]

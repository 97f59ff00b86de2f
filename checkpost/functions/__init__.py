"""Column expressions shared by the operators; all are built-in Spark functions."""

from checkpost.functions.expressions import (
    CLOCK_PATTERN,
    MISSING_TOKENS,
    age_band_five,
    age_band_seven,
    arrest_flag,
    contains_ignoring_case,
    duration_tenths,
    equals_ignoring_case,
    exactly_one,
    history_gender_key,
    hour_of_day,
    is_missing,
    is_whole_number,
    mean_tenths_rounded,
    missing_to_null,
    parse_age,
    parse_ymd_date,
    rate_percent,
    request_gender_key,
    strict_flag,
    strip_whitespace,
    time_period,
    twelve_hour_clock,
    vehicle_key,
)

__all__ = [
    "CLOCK_PATTERN",
    "MISSING_TOKENS",
    "age_band_five",
    "age_band_seven",
    "arrest_flag",
    "contains_ignoring_case",
    "duration_tenths",
    "equals_ignoring_case",
    "exactly_one",
    "history_gender_key",
    "hour_of_day",
    "is_missing",
    "is_whole_number",
    "mean_tenths_rounded",
    "missing_to_null",
    "parse_age",
    "parse_ymd_date",
    "rate_percent",
    "request_gender_key",
    "strict_flag",
    "strip_whitespace",
    "time_period",
    "twelve_hour_clock",
    "vehicle_key",
]

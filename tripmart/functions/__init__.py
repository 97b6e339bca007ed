"""Column expressions used across the warehouse; all are built-in Spark
functions, so they stay inside whole-stage code generation."""

from tripmart.functions.bands import band_label, band_ordinal
from tripmart.functions.numeric import (
    exact_mean,
    is_missing,
    is_present,
    rounded_quotient,
    to_fixed,
)
from tripmart.functions.text import MISSING_TOKENS, null_if_missing_token
from tripmart.functions.timeparts import (
    duration_minutes,
    iso_day_of_week,
    pickup_date,
    pickup_hour,
)

__all__ = [
    "MISSING_TOKENS",
    "band_label",
    "band_ordinal",
    "duration_minutes",
    "exact_mean",
    "is_missing",
    "is_present",
    "iso_day_of_week",
    "null_if_missing_token",
    "pickup_date",
    "pickup_hour",
    "rounded_quotient",
    "to_fixed",
]

"""Column expressions shared by the operators."""

from scadalake.functions.dates import date_key, event_date, load_date, unix_day
from scadalake.functions.checks import (
    any_nan,
    critical_null,
    invalid_date,
    out_of_range,
)

__all__ = [
    "date_key",
    "event_date",
    "load_date",
    "unix_day",
    "any_nan",
    "critical_null",
    "invalid_date",
    "out_of_range",
]

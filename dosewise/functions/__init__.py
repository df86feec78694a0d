"""Column expressions used by the normaliser and the reports."""

from dosewise.functions.age import age_band, parse_age, AGE_BANDS, UNKNOWN_BAND
from dosewise.functions.dates import weekday_number, weekday_name, WEEKDAY_NAMES

__all__ = [
    "age_band", "parse_age", "AGE_BANDS", "UNKNOWN_BAND",
    "weekday_number", "weekday_name", "WEEKDAY_NAMES",
]

"""Column expressions shared by the cleansing rules and reports."""

from vitrine.functions.text import WHITESPACE, clean_text, lower_clean, upper_clean
from vitrine.functions.numeric import round_half_away, is_positive, is_non_negative
from vitrine.functions.dates import utc_date, month_start, days_between
from vitrine.functions.labels import value_tier, stock_band

__all__ = [
    "WHITESPACE", "clean_text", "lower_clean", "upper_clean",
    "round_half_away", "is_positive", "is_non_negative",
    "utc_date", "month_start", "days_between",
    "value_tier", "stock_band",
]

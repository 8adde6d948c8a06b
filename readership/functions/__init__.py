"""Column helpers shared by the operators."""

from readership.functions.arith import ratio, relative_change
from readership.functions.dates import (
    LOOKBACK_DAYS, add_months, as_date, history_scope, is_monday, monday_guard, mondays,
    month_start, previous_month, utc_date, week_end, weekly_window, year_month,
)
from readership.functions.text import count_matching, first_letter_run, like_rules

__all__ = [
    "ratio", "relative_change", "LOOKBACK_DAYS", "add_months", "as_date", "history_scope",
    "is_monday", "monday_guard", "mondays", "month_start", "previous_month", "utc_date",
    "week_end", "weekly_window", "year_month", "count_matching", "first_letter_run", "like_rules",
]

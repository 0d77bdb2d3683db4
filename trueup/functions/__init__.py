"""Column expressions shared by the jobs: money, period keys, key text, mismatch tests."""

from trueup.functions.money import money_sum, money_total, zero
from trueup.functions.periods import (
    financial_month, first_day_after_month, period_date, period_start_ts, day_key_text,
    month_text,
)
from trueup.functions.text import concat_null_as_empty, truncate
from trueup.functions.predicates import any_differs, any_gap_at_least, any_nonzero, any_null

__all__ = [
    "money_sum", "money_total", "zero", "financial_month", "first_day_after_month",
    "period_date", "period_start_ts", "day_key_text", "month_text",
    "concat_null_as_empty", "truncate", "any_differs", "any_gap_at_least",
    "any_nonzero", "any_null",
]

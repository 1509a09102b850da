"""Column expressions shared by all models. They use only built-in Spark functions, so they run entirely in the JVM."""

from tallyhouse.functions.dates import (
    elapsed_days,
    month_label,
    months_apart,
    quarter_label,
    start_of_day,
    sunday_week,
    utc_day,
    whole_days,
)
from tallyhouse.functions.numbers import (
    cents,
    growth_pct,
    money_avg,
    money_sum,
    or_zero,
    percent,
    percent_where,
    ratio,
    settled,
    weighted_avg,
)
from tallyhouse.functions.rules import above, at_least, below, first_match, holds
from tallyhouse.functions.text import set_digest, surrogate_key, trim_whitespace

__all__ = [
    "above",
    "at_least",
    "below",
    "cents",
    "elapsed_days",
    "first_match",
    "growth_pct",
    "holds",
    "money_avg",
    "money_sum",
    "month_label",
    "months_apart",
    "or_zero",
    "percent",
    "percent_where",
    "quarter_label",
    "ratio",
    "set_digest",
    "settled",
    "start_of_day",
    "sunday_week",
    "surrogate_key",
    "trim_whitespace",
    "utc_day",
    "weighted_avg",
    "whole_days",
]

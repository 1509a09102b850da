"""Date and duration expressions. Day boundaries are in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

MICROS_PER_DAY = 86_400_000_000


def _micros_to_days(micros: Column) -> Column:
    return F.call_function("div", micros, F.lit(MICROS_PER_DAY))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(_micros_to_days(midnight_micros).cast("int"))


def start_of_day(day: date) -> Column:
    """Return midnight UTC on `day` as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, UTC))


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods between two timestamps, truncating toward zero (+/-23 hours gives 0)."""
    return _micros_to_days(F.unix_micros(end) - F.unix_micros(start))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time between two timestamps in fractional 24-hour days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )


def sunday_week(date_col: ColumnOrName) -> Column:
    """Return the week of the year (0-53), where week 1 starts on the year's first Sunday."""
    return F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7)


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. '2017-03'."""
    return F.date_format(date_col, "yyyy-MM")


def quarter_label(date_col: ColumnOrName) -> Column:
    """Format a date as year and quarter, e.g. '2017-Q1'."""
    return F.date_format(date_col, "yyyy-'Q'Q")

"""Expressions for monetary amounts, ratios and averages.

Amounts are summed as whole cents. A double represents integers exactly up to 2**53, so these sums don't depend
on partition order, and they can't overflow the way integer or decimal sums can.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, rounded to the nearest whole cent."""
    return F.rint(as_column(amount) * 100)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum, exact to the cent, or null if there are no non-null amounts."""
    return F.sum(cents(amount)) / 100


def money_avg(amount: ColumnOrName) -> Column:
    """Aggregate function: return the average amount, computed from an exact sum of cents."""
    return F.avg(cents(amount)) / 100


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is zero."""
    return F.try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_where(condition: ColumnOrName) -> Column:
    """Aggregate function: return the percentage of rows where `condition` is true."""
    return percent(F.count_if(condition), F.count("*"))


def growth_pct(current: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percentage change from `baseline`, or null if `baseline` is null or zero."""
    return percent(as_column(current) - as_column(baseline), baseline)


def weighted_avg(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the average of `value` weighted by `weight`, ignoring nulls."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def settled(value: ColumnOrName) -> Column:
    """Round to nine decimals so floating-point error from summation order doesn't affect threshold checks or ties."""
    return F.rint(as_column(value) * 1e9) / 1e9

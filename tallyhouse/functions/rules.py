"""CASE WHEN builders for ordered business rules. The first match applies, and comparisons with null never match."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

Outcome = str | int | float


def holds(condition: Column) -> Column:
    """Return `condition` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def first_match(rules: Iterable[tuple[Column, Outcome]], default: Outcome) -> Column:
    """Return the outcome of the first matching rule, or `default`. The result is bigint if `default` is an int."""
    case_expr = None
    for condition, outcome in rules:
        case_expr = (
            F.when(condition, outcome)
            if case_expr is None
            else case_expr.when(condition, outcome)
        )
    result = F.lit(default) if case_expr is None else case_expr.otherwise(default)
    return result.cast("long") if isinstance(default, int) else result


def at_least(
    value: ColumnOrName, thresholds: Mapping[float, Outcome], default: Outcome
) -> Column:
    """Return the outcome of the first threshold where `value >= threshold`, or `default`."""
    value = as_column(value)
    return first_match(
        ((value >= threshold, outcome) for threshold, outcome in thresholds.items()),
        default,
    )


def above(
    value: ColumnOrName, thresholds: Mapping[float, Outcome], default: Outcome
) -> Column:
    """Return the outcome of the first threshold where `value > threshold`, or `default`."""
    value = as_column(value)
    return first_match(
        ((value > threshold, outcome) for threshold, outcome in thresholds.items()),
        default,
    )


def below(
    value: ColumnOrName, thresholds: Mapping[float, Outcome], default: Outcome
) -> Column:
    """Return the outcome of the first threshold where `value < threshold`, or `default`."""
    value = as_column(value)
    return first_match(
        ((value < threshold, outcome) for threshold, outcome in thresholds.items()),
        default,
    )

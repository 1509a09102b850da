"""Data quality check types. A check passes if it finds no violations; nulls fail only `NotNull`."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns

PASS, WARN, FAIL = "pass", "warn", "fail"

# Resolves a raw table or model name to its DataFrame.
TableLookup = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Severity:
    """Failure count thresholds above which a check warns or fails. With `fail_above=None`, it never fails."""

    warn_above: int = 0
    fail_above: int | None = 0

    def grade(self, failure_count: int) -> str:
        if self.fail_above is not None and failure_count > self.fail_above:
            return FAIL
        return WARN if failure_count > self.warn_above else PASS


WARN_ONLY = Severity(fail_above=None)


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for a column, identified within a model by its column and check type name.

    Failures are counted per failing row, or per distinct failing value if `counts_values` is set.
    """

    name: ClassVar[str]
    counts_values: ClassVar[bool] = False
    column: str
    severity: Severity = field(default=Severity(), kw_only=True)

    def value(self) -> Column:
        """Return the checked value as a string column."""
        return F.col(self.column).cast("string")

    @abstractmethod
    def offending_values(self, df: DataFrame, lookup: TableLookup) -> DataFrame:
        """Return one row per `offending_value`, with its row count in `failing_rows`."""

    def _value_counts(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.value().alias("offending_value")).agg(
            F.count("*").alias("failing_rows")
        )


Suite = Mapping[str, Sequence[Check]]


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that evaluates each row independently, so all row-level checks on a table share one scan."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def may_offend(self) -> Column:
        """Return a prefilter matching a superset of the failing rows, suitable for predicate pushdown if possible."""
        return self.offends()

    def offending_values(self, df: DataFrame, lookup: TableLookup) -> DataFrame:
        return self._value_counts(df.where(self.offends()))


@dataclass(frozen=True)
class NotNull(RowCheck):
    name = "not_null"

    def offends(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Range(RowCheck):
    """Checks that values are between `low` and `high`, to six decimal places, in rows matching the SQL `where`."""

    name = "range"
    low: float | None = None
    high: float | None = None
    where: str | None = None
    inclusive: bool = True

    def offends(self) -> Column:
        out_of_range = self.may_offend() & self._outside(
            F.rint(F.col(self.column) * 1e6) / 1e6
        )
        return out_of_range & F.expr(self.where) if self.where else out_of_range

    def may_offend(self) -> Column:
        return self._outside(F.col(self.column))

    def _outside(self, value: Column) -> Column:
        is_below, is_above = (
            (operator.lt, operator.gt) if self.inclusive else (operator.le, operator.ge)
        )
        too_low = F.lit(False) if self.low is None else is_below(value, self.low)
        return too_low if self.high is None else too_low | is_above(value, self.high)


@dataclass(frozen=True)
class Expression(RowCheck):
    """Checks that the SQL `condition` is true or null for every row."""

    name = "expression"
    condition: str

    def offends(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that every non-null value exactly matches one of `values`."""

    name = "accepted_values"
    counts_values = True
    values: tuple[str, ...]

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique(Check):
    """Checks that the column, or its composite key with `together_with`, is unique.

    Nulls compare equal in a composite key.
    """

    name = "unique"
    counts_values = True
    together_with: tuple[str, ...] = ()

    def value(self) -> Column:
        return (
            F.to_json(F.struct(self.column, *self.together_with))
            if self.together_with
            else super().value()
        )

    def offending_values(self, df: DataFrame, lookup: TableLookup) -> DataFrame:
        duplicates_df = (
            df.groupBy(self.column, *self.together_with)
            .count()
            .where(F.col("count") > 1)
        )
        return duplicates_df.select(
            alias_columns(offending_value=self.value(), failing_rows=F.col("count"))
        ).dropna()


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity: every non-null value must exist in the `parent` column of the same name."""

    name = "relationship"
    parent: str

    def offending_values(self, df: DataFrame, lookup: TableLookup) -> DataFrame:
        parent_counts_df = self._value_counts(lookup(self.parent)).withColumnRenamed(
            "failing_rows", "parents"
        )
        # Avoid an anti join: Spark may push it below the aggregation, where it would process every row of a skewed key.
        joined_df = self._value_counts(df.dropna(subset=self.column)).join(
            parent_counts_df, "offending_value", "left"
        )
        return joined_df.where(F.isnull("parents")).drop("parents")

"""Cast string columns to their declared types, or infer the narrowest type that fits all values."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tallyhouse.sources import csv_text

# Inferable types in order of preference, with the regex their values must match. Numeric patterns reject leading
# zeros, so codes such as the zip prefix '01310' remain strings.
TYPE_INFERENCE_PATTERNS = {
    LongType(): r"\A-?(0|[1-9][0-9]{0,17})\z",
    DoubleType(): r"\A-?(0|[1-9][0-9]{0,17})(\.[0-9]++)?\z",
    BooleanType(): r"(?i)\A(true|false)\z",
    DateType(): r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    TimestampType(): csv_text.TIMESTAMP_PATTERN,
}


class CastFailures(NamedTuple):
    """A summary of the values in a column that can't be cast to its target type."""

    column_name: str
    data_type: str
    unfit_values: int
    example: str

    def __str__(self) -> str:
        return f"{self.unfit_values} in {self.column_name} ({self.data_type}), such as {self.example!r}"


def cast_columns(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named string columns to the given types. Values that fail to cast become null."""
    return df.withColumns(
        {
            name: _cast_column(name, data_type)
            for name, data_type in column_types.items()
        }
    )


def unfit_values(
    df: DataFrame, column_types: Mapping[str, DataType]
) -> list[CastFailures]:
    """Count the values in each column that `cast_columns` would convert to null, in a single scan."""
    invalid_values = {
        name: F.when(_cast_column(name, data_type).isNull(), _quoted_column(name))
        for name, data_type in column_types.items()
        if data_type != StringType()
    }
    failure_stats = (
        df.agg(
            *(
                F.struct(F.count(value), F.min(value))
                for value in invalid_values.values()
            )
        ).first()
        if invalid_values
        else ()
    )
    return [
        CastFailures(name, column_types[name].simpleString(), *stats)
        for name, stats in zip(invalid_values, failure_stats)
        if stats[0]
    ]


def infer_column_types(df: DataFrame) -> dict[str, DataType]:
    """Infer the type of each string column from all of its values."""
    return dict(
        zip(
            df.columns,
            map(
                first_fitting,
                df.agg(*map(fitting, map(_quoted_column, df.columns))).first(),
            ),
        )
    )


def fitting(value: Column) -> Column:
    """Aggregate to a bitmask of the `TYPE_INFERENCE_PATTERNS` types compatible with all non-null values.

    The result is null if there are no non-null values.
    """
    type_bits = [
        F.when(
            value.rlike(pattern) & csv_text.cast_field(value, data_type).isNotNull(),
            1 << bit_index,
        ).otherwise(0)
        for bit_index, (data_type, pattern) in enumerate(
            TYPE_INFERENCE_PATTERNS.items()
        )
    ]
    return F.bit_and(F.when(value.isNotNull(), sum(type_bits)))


def first_fitting(type_mask: int | None) -> DataType:
    return next(
        (
            data_type
            for bit_index, data_type in enumerate(TYPE_INFERENCE_PATTERNS)
            if (type_mask or 0) >> bit_index & 1
        ),
        StringType(),
    )


def _cast_column(name: str, data_type: DataType) -> Column:
    return csv_text.cast_field(
        _quoted_column(name), data_type, csv_text.FRACTIONAL_TIMESTAMP_PATTERN
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since names come from file headers and may contain dots."""
    return F.col(f"`{name.replace('`', '``')}`")

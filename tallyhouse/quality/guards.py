"""Preconditions that fail a job with a clear error. Each returns its input DataFrame, so it can wrap a read."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_rows(df: DataFrame, table_name: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"{table_name} is empty")
    return df


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    if missing_columns := [column for column in columns if column not in df.columns]:
        raise ValueError(
            f"{table_name} lacks the required columns {', '.join(missing_columns)}"
        )
    return df


def require_no_nulls(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    null_counts = (
        require_columns(df, columns, table_name)
        .agg(*(F.count_if(F.isnull(column)) for column in columns))
        .first()
    )
    if violations := [
        f"{column} ({count})" for column, count in zip(columns, null_counts) if count
    ]:
        raise ValueError(f"{table_name} has nulls in {', '.join(violations)}")
    return df

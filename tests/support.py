"""Test helpers for comparing DataFrames with SQL results or each other, and for writing small raw tables."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import plain_sql
from tallyhouse.sources.raw import SOURCE_SCHEMAS


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file using a raw table's schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table])), path
    )


def write_tables(raw_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each raw table as a single-file directory and return `raw_dir`. Omitted tables are written empty."""
    for table in SOURCE_SCHEMAS:
        write_rows(
            raw_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, []),
        )
    return str(raw_dir)


def read_tables(raw_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{raw_dir}/{table}.parquet").to_pylist()
        for table in SOURCE_SCHEMAS
    }


def run_sql(
    statement: str, raw_dir: str, tables: Iterable[str] = SOURCE_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for table in tables:
            path = Path(raw_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_reference_rows(query_name: str, raw_dir: str) -> list[dict]:
    return run_sql(plain_sql.build_statement(query_name), raw_dir).to_pylist()


def rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""

    def row_sort_key(row: Mapping) -> list:
        fields = sorted(
            row.items(), key=lambda field: (isinstance(field[1], float), field[0])
        )
        return [(name, _sort_key(value)) for name, value in fields]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_frame_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the DataFrame has the expected column names, types and rows."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual).items()
    ) ^ set(_get_column_types(expected).items())
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_matches_sql(df: DataFrame, query_name: str, raw_dir: str) -> None:
    assert_frame_equal(df, run_sql(plain_sql.build_statement(query_name), raw_dir))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _sort_key(value) -> str:
    if isinstance(value, float):
        return f"{round(value, 5) + 0.0:.5f}"
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected

"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import get_args, get_type_hints

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

REPORT_TYPES = {str: StringType(), int: LongType(), float: DoubleType()}


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def explode_records(*records: Sequence[Column]) -> Column:
    """Explode each input row into one row per record. Column names come from the first record."""
    return F.inline(F.array(*(F.struct(*record) for record in records)))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, as a local relation whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def report_frame(
    spark: SparkSession, record_type: type[tuple], records: Iterable[tuple]
) -> DataFrame:
    """Create a `literal_frame` from named tuples, deriving the schema from the annotations of `record_type`."""
    schema = StructType()
    for name, annotation in get_type_hints(record_type).items():
        schema.add(name, REPORT_TYPES[next(iter(get_args(annotation)), annotation)])
    return literal_frame(spark, records, schema)

"""Load delivered CSV files that have no declared schema into tables, inferring column types from the values."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tallyhouse.operators.frames import literal_frame
from tallyhouse.operators.joins import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources import column_types, csv_text, landing
from tallyhouse.sources.ledger import table_name_column
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

REPORT_SCHEMA = (
    "table_name string, ordinal bigint, column_name string, data_type string, "
    "row_count bigint, null_count bigint, value_sum double"
)
# The type each numeric type is cast to before summing, to avoid overflow.
SUM_TYPES = {LongType(): "decimal(28, 0)", DoubleType(): "double"}


def load_with_inferred_types(
    files: DataFrame,
    get_table: Callable[[str], Table],
    rejects_table: Table,
    skip_leading_rows: int = 1,
) -> DataFrame:
    """Overwrite each table with the records from all its '.csv' files and return per-column statistics.

    A table's columns come from the most common header among its files, with ties broken by lowest `file_id`.
    Malformed files and files with a different header are written to `rejects_table` with the rejection reason.
    Type inference considers every value, so casting loses no data.
    """
    files = files.where(F.col("source_file").endswith(".csv")).withColumns(
        {
            "table_name": table_name_column("source_file"),
            "content": csv_text.content_from_header(skip_leading_rows),
        }
    )
    header = F.when(F.isnull("problem"), csv_text.parse_header()).alias("header")
    file_metadata = materialize(
        csv_text.validate_files(files).select(
            "file_id", "source_file", "table_name", "problem", header
        )
    )
    table_headers = materialize(
        file_metadata.where(F.isnull("problem"))
        .groupBy("table_name", "header")
        .agg(F.struct(-F.count("*"), F.min("file_id")).alias("precedence"))
        .groupBy("table_name")
        .agg(F.min_by("header", "precedence").alias("usual"))
    )
    reason = F.coalesce(
        "problem",
        F.when(F.col("header") != F.col("usual"), "not the table's usual header"),
    )
    validation_results = skew_join(
        file_metadata, table_headers, "table_name", "left"
    ).select("file_id", "source_file", reason.alias("reason"))
    rejects_table.replace(validation_results.dropna(subset="reason"))

    valid_files = files.join(rejects_table.read(), "file_id", "left_anti")
    records = landing.materialize_records(valid_files.select("table_name", "content"))
    values = records.where("record_number > 0").select(
        "table_name", F.posexplode("record").alias("index", "value")
    )
    type_masks_df = values.groupBy("table_name", "index").agg(
        column_types.fitting(F.col("value"))
    )
    type_masks = {
        (table_name, index): mask for table_name, index, mask in type_masks_df.collect()
    }

    def load_table(spec: Row) -> list[tuple]:
        columns = [
            csv_text.cast_field(
                F.get("record", index),
                column_types.first_fitting(type_masks.get((spec.table_name, index))),
            )
            for index in range(len(spec.names))
        ]
        table = get_table(spec.table_name)
        table.replace(
            records.where(landing.is_record_of(spec.table_name))
            .select(columns)
            .toDF(*spec.names)
        )
        column_stats = enumerate(
            zip(spec.usual, _compute_column_stats(table.read())), start=1
        )
        return [
            (spec.table_name, ordinal, column_name or "", *stats)
            for ordinal, (column_name, stats) in column_stats
        ]

    table_specs = landing.with_column_names(
        table_headers.withColumn("names", F.col("usual"))
    ).collect()
    reports = run_concurrently(files.sparkSession, load_table, table_specs)
    return literal_frame(
        files.sparkSession, [row for report in reports for row in report], REPORT_SCHEMA
    )


def _compute_column_stats(df: DataFrame) -> Row:
    """Return each column's data type, row count, null count and, for numeric columns, sum."""
    aggregations = []
    for field in df.schema:
        column = F.col(field.name)
        total = (
            F.sum(column.cast(SUM_TYPES[field.dataType]))
            if field.dataType in SUM_TYPES
            else F.lit(None)
        )
        data_type = F.lit(field.dataType.simpleString())
        aggregations.append(
            F.struct(
                data_type,
                F.count("*"),
                F.count_if(column.isNull()),
                total.cast("double"),
            )
        )
    return df.agg(*aggregations).first()

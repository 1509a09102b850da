"""Ingestion of landing CSV files, given as rows of (`file_id`, `source_file`, `arrived_at`, `content`).

There may be millions of files, so they are hashed, validated and parsed as rows. The only loop is over tables, and
records are first partitioned by table, so that each write scans only its own partition.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions import holds
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_text
from tallyhouse.sources.ledger import (
    CONTENT_KEY,
    FAILED,
    SKIPPED,
    SUCCESS,
    Ledger,
    table_name_column,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table


def identify_csv_files(files_df: DataFrame) -> DataFrame:
    """Filter to '.csv' files and add `table_name` and `file_hash`."""
    key_cols = {
        "table_name": table_name_column("source_file"),
        "file_hash": F.md5(F.coalesce("content", F.lit(""))),
    }
    return files_df.where(F.col("source_file").endswith(".csv")).withColumns(key_cols)


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return metadata for each '.csv' file, including its table, hash, and expected load status and row count."""
    is_valid = F.isnull("problem")
    return csv_text.validate_files(identify_csv_files(files_df)).select(
        "file_id",
        "source_file",
        "arrived_at",
        *CONTENT_KEY,
        *alias_columns(
            status=F.when(is_valid, SUCCESS).otherwise(FAILED),
            rows_loaded=F.when(is_valid, F.col("record_count")).otherwise(0),
        ),
    )


def ingest_files(files_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Ingest files in arrival order, skipping duplicate content, and return a per-file load report.

    Each new well-formed file would overwrite its table, so only the latest successful file per table, marked
    `is_current`, is written.
    """
    metadata_df = materialize(describe_files(files_df))
    arrival_order = F.struct("arrived_at", "file_id")
    loaded_df = ledger.loaded().withColumn("known", F.lit(True))
    first_seen_df = (
        metadata_df.groupBy(*CONTENT_KEY, "status")
        .agg(F.min(arrival_order).alias("first"))
        .join(loaded_df, list(CONTENT_KEY), "left")
    )
    latest_df = (
        first_seen_df.where(F.isnull("known") & (F.col("status") == SUCCESS))
        .groupBy("table_name")
        .agg(F.max("first").alias("newest"))
    )
    is_duplicate = F.isnotnull("known") | (
        (F.col("status") == SUCCESS) & (F.col("file_id") != F.col("first.file_id"))
    )
    joined_df = skew_join(
        skew_join(metadata_df, first_seen_df.drop("status"), CONTENT_KEY),
        latest_df,
        "table_name",
        "left",
    )
    report_df = materialize(
        joined_df.select(
            "file_id",
            "source_file",
            *CONTENT_KEY,
            *alias_columns(
                status=F.when(is_duplicate, SKIPPED).otherwise(F.col("status")),
                rows_loaded=F.when(is_duplicate, 0).otherwise(F.col("rows_loaded")),
                is_current=holds(F.col("file_id") == F.col("newest.file_id")),
            ),
        )
    )
    current_ids_df = materialize(report_df.where("is_current").select("file_id"))
    table_dfs = parse_records_by_table(
        files_df.join(current_ids_df, "file_id", "left_semi")
    )
    run_concurrently(
        ledger.spark,
        lambda name: ledger.table(name).replace(table_dfs[name]),
        table_dfs,
    )
    ledger.record(report_df.where(F.col("status") != SKIPPED))
    return report_df


def parse_records_by_table(files_df: DataFrame) -> dict[str, DataFrame]:
    """Parse well-formed files into one DataFrame per table, with string columns named from the file headers."""
    with_headers_df = files_df.select(
        "content",
        *alias_columns(
            table_name=table_name_column("source_file"), names=csv_text.parse_header()
        ),
    )
    records_df = materialize_records(with_column_names(with_headers_df))
    is_header = F.col("record_number") == 0
    positions_df = (
        records_df.where(is_header)
        .select("table_name", F.posexplode("names").alias("position", "name"))
        .groupBy("table_name", "name")
        .agg(F.min("position").alias("position"))
    )

    columns_by_table = defaultdict(list)
    for _, name, table_name in sorted(
        positions_df.select("position", "name", "table_name").collect()
    ):
        position = F.nullif(F.array_position("names", name), F.lit(0)).cast("int")
        columns_by_table[table_name].append(
            F.try_element_at("record", position).alias(name)
        )
    return {
        name: records_df.where(is_record_of(name)).select(columns)
        for name, columns in columns_by_table.items()
    }


def materialize_records(files_df: DataFrame) -> DataFrame:
    """Parse the `content` of well-formed files into `record` arrays and materialize them, partitioned by table."""
    records_df = csv_text.split_records(
        files_df.withColumn("table_key", F.xxhash64("table_name")), "table_key"
    )
    return materialize(
        records_df.withColumn("record", csv_text.fields("record")),
        partition_by="table_key",
    )


def is_record_of(table_name: str) -> Column:
    """Return a predicate that selects a table's non-header rows from the output of `materialize_records`."""
    partition_filter = F.col("table_key") == F.xxhash64(F.lit(table_name))
    return (
        partition_filter
        & (F.col("table_name") == table_name)
        & (F.col("record_number") > 0)
    )


def with_column_names(df: DataFrame) -> DataFrame:
    """Normalize and deduplicate the header fields in `names` so that they are valid column names."""
    normalized_df = df.withColumn("names", F.transform("names", _normalize_column_name))
    return normalized_df.withColumn("names", _deduplicate_column_names(F.col("names")))


def _normalize_column_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), r"(?U)\W", "_")


def _deduplicate_column_names(names: Column) -> Column:
    """Append the 1-based position to each empty or duplicate name."""

    def make_unique(name: Column, index: Column) -> Column:
        is_valid = (name != "") & (F.array_position(names, name) == index + 1)
        return F.when(is_valid, name).otherwise(F.concat_ws("__", name, index + 1))

    return F.transform(names, make_unique)


def append_typed_records(
    files_df: DataFrame, schema: StructType, target: Table, rejects: Table
) -> None:
    """Cast records to `schema` by position and append them to `target` with their `file_id` and `record_number`.

    One invalid record fails its whole file, which is recorded in `rejects` with the first error. Files already in
    either table are skipped, so an interrupted job can safely be rerun.
    """
    for table in (target, rejects):
        if table.exists():
            files_df = files_df.join(
                table.read().select("file_id").distinct(), "file_id", "left_anti"
            )

    raw_cols = [F.get("fields", index) for index in range(len(schema))]
    typed_cols = [
        csv_text.cast_field(raw_col, field.dataType).alias(field.name)
        for raw_col, field in zip(raw_cols, schema)
    ]
    error = F.when(~csv_text.has_valid_quoting("record"), "broken quoting")
    error = error.when(F.size("fields") != len(schema), f"not {len(schema)} fields")
    error = error.when(F.col("record_number") == 0, None)
    for raw_col, field in zip(raw_cols, schema):
        if field.dataType != StringType():
            error = error.when(
                raw_col.isNotNull() & F.isnull(field.name),
                f"{field.name} doesn't parse",
            )
    records_df = materialize(
        csv_text.split_records(files_df.select("file_id", "content"))
        .withColumn("fields", csv_text.fields("record"))
        .select("*", *typed_cols)
        .select(
            "file_id",
            F.col("record_number").cast("long"),
            *schema.names,
            error.alias("problem"),
        )
    )

    first_error = F.min(
        F.when(F.isnotnull("problem"), F.struct("record_number", "problem"))
    )
    validation_df = records_df.groupBy("file_id").agg(
        first_error.alias("first"), F.count("*").alias("records")
    )
    failed_df = (
        files_df.select("file_id", "source_file")
        .join(validation_df, "file_id", "left")
        .where(F.isnull("records") | F.isnotnull("first"))
    )
    reason = F.coalesce("first.problem", F.lit("no header")).alias("reason")
    rejects.append(
        failed_df.select("file_id", "source_file", "first.record_number", reason)
    )
    valid_df = records_df.where(F.col("record_number") > 0).join(
        rejects.read(), "file_id", "left_anti"
    )
    target.append(valid_df.drop("problem"))

"""Loading, backup and profiling jobs. Output is written under `warehouse_dir`, never to `raw_dir`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import money_sum, or_zero
from tallyhouse.operators.frames import (
    literal_frame,
    alias_columns,
    report_frame,
    union_all,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.checks import NotNull
from tallyhouse.quality.declarations import SOURCE_CHECKS
from tallyhouse.quality.guards import require_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources import exports, landing, undeclared
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.profile import profile_columns
from tallyhouse.sources.raw import RAW_SCHEMAS, read_source

log = logging.getLogger(__name__)


def load_landing_files(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load landing CSV files into `loaded/` and report each status. Duplicates are skipped; malformed files fail."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    ledger = Ledger(
        spark, f"{warehouse.root}/loaded", earlier=warehouse.frame("load_metadata")
    )
    return landing.ingest_files(warehouse.frame("landing_files"), ledger).drop(
        "source_file"
    )


def load_review_files(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the delivered review files into `delivered_reviews_raw`; bad files go to `rejected_review_files`."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    files_df = warehouse.frame("landing_files").where(
        F.col("source_file").endswith("/order_reviews.csv")
    )
    reviews = warehouse.table("delivered_reviews_raw")
    rejects = warehouse.table("rejected_review_files")
    landing.append_typed_records(
        files_df, RAW_SCHEMAS["order_reviews_raw"], reviews, rejects
    )
    return reviews.read()


def load_inferred_types(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    skip_leading_rows: int = 1,
) -> DataFrame:
    """Load all landing CSV files into `typed/` with inferred types, and describe every column."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    get_table = Ledger(spark, f"{warehouse.root}/typed").table
    files_df = warehouse.frame("landing_files")
    rejects = warehouse.table("files_left_out")
    return undeclared.load_with_inferred_types(
        files_df, get_table, rejects, skip_leading_rows
    )


def load_write_modes(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    modes: tuple[str, ...] = ("empty", "append", "empty", "truncate"),
) -> DataFrame:
    """Load payments into one table using each write mode in turn, and report table metrics after every step."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    target = warehouse.table("loaded_payments")
    step_reports = []
    for step, mode in enumerate(modes, start=1):
        accepted = target.load(warehouse.frame("order_payments_raw"), mode)
        status_cols = alias_columns(
            step=F.lit(step).cast("long"), mode=F.lit(mode), accepted=F.lit(accepted)
        )
        metric_cols = alias_columns(
            row_count=F.count("*"), payment_total=or_zero(money_sum("payment_value"))
        )
        step_reports.append(target.read().agg(*status_cols, *metric_cols))
    return union_all(step_reports)


def backup_tables(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Back up the raw tables as gzip CSV and report restore metrics, which are null for failed tables."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    backups = exports.back_up(
        spark,
        warehouse.frame,
        RAW_SCHEMAS,
        warehouse.new_output_folder("backups"),
        "raw",
    )
    return report_frame(spark, exports.BackupResult, backups).drop("path", "error")


def raw_table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the rows, nulls and distinct values of every raw column.

    A missing table or column is an error. Empty tables and nulls in required columns are logged as warnings.
    """

    def profile_table(name: str) -> DataFrame:
        df = require_columns(
            read_source(spark, raw_dir, name, as_found=True),
            RAW_SCHEMAS[name].names,
            name,
        )
        profile_df = profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        column_stats = profile_df.collect()
        if column_stats[0].row_count == 0:
            log.warning("%s is empty", name)
        for stats in column_stats:
            if stats.null_count and NotNull(stats.column_name) in SOURCE_CHECKS.get(
                name, []
            ):
                log.warning(
                    "%s has %d nulls in the required column %s",
                    name,
                    stats.null_count,
                    stats.column_name,
                )
        return literal_frame(spark, column_stats, profile_df.schema)

    return union_all(run_concurrently(spark, profile_table, RAW_SCHEMAS))

"""Data quality jobs. Check failures are written to `<warehouse_dir>/check_failures/<job>`."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.catalog import MART_INPUT_COLUMNS
from tallyhouse.plans.warehouse import BUILD_TIME_COLUMN, Warehouse
from tallyhouse.quality import declarations, expectations, freshness, source_audit
from tallyhouse.quality.checks import FAIL, PASS, AcceptedValues, Relationship, Suite
from tallyhouse.quality.runner import SuiteResult, run_suite
from tallyhouse.settings import EXTRACT_TIMESTAMP, Settings
from tallyhouse.sources.raw import RAW_SCHEMAS

CHECK_FAILURES_DIR = "check_failures"

# Tables that dashboards depend on, mapped to the timestamp column used to measure freshness.
CRITICAL_TABLES = {
    "fact_orders": "order_purchase_timestamp",
    "dim_customer": BUILD_TIME_COLUMN,
    "mart_executive_summary": BUILD_TIME_COLUMN,
    "mart_churn_prediction": BUILD_TIME_COLUMN,
}
STALE_AFTER_DAYS = 30


def run_checks(warehouse: Warehouse, suite: Suite, suite_name: str) -> SuiteResult:
    """Run a check suite against a warehouse and persist its failures under `suite_name`."""
    return run_suite(
        warehouse.spark,
        warehouse.frame,
        suite,
        f"{warehouse.root}/{CHECK_FAILURES_DIR}/{suite_name}",
    )


def _persist_failures(
    warehouse: Warehouse, job_name: str, failures_df: DataFrame
) -> DataFrame:
    table = warehouse.table(f"{CHECK_FAILURES_DIR}/{job_name}")
    table.replace(failures_df)
    return table.read()


def dq_not_null(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the nulls in every required source column."""
    suite_result = run_checks(
        Warehouse(spark, raw_dir, warehouse_dir),
        source_audit.get_not_null_checks(),
        "dq_not_null",
    )
    results_df = suite_result.frame().withColumnRenamed("model", "table_name")
    return results_df.select(
        "table_name", "column_name", "checked_rows", "failures", "status"
    )


def dq_duplicate_keys(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List duplicate source keys, distinguishing exact duplicates from conflicting records."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return _persist_failures(
        warehouse,
        "dq_duplicate_keys",
        source_audit.find_duplicate_keys(warehouse.frame),
    )


def dq_accepted_values(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List order statuses and payment types that are not among the accepted values."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    invalid_values_df = source_audit.offending_values(
        warehouse.frame, AcceptedValues, "bad_value"
    )
    return _persist_failures(warehouse, "dq_accepted_values", invalid_values_df)


def dq_orphan_keys(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List customer, order, product and seller foreign keys with no matching parent row."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return _persist_failures(
        warehouse,
        "dq_orphan_keys",
        source_audit.offending_values(warehouse.frame, Relationship, "orphan_id"),
    )


def dq_range_violations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List source rows with an out-of-range delivery time, weight or amount."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return _persist_failures(
        warehouse,
        "dq_range_violations",
        source_audit.find_range_violations(warehouse.frame),
    )


def payment_reconciliation(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    tolerance: float = 10.0,
) -> DataFrame:
    """List orders overpaid or underpaid by at least `tolerance`, with an error status if there are too many."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    unreconciled_df = source_audit.find_unreconciled_orders(
        warehouse.frame("fact_orders"), tolerance
    )
    return _persist_failures(warehouse, "payment_reconciliation", unreconciled_df)


def warehouse_checks(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the keys, relationships, statuses and amounts of the star schema."""
    suite_result = run_checks(
        Warehouse(spark, raw_dir, warehouse_dir),
        declarations.STAR_SCHEMA_CORE_CHECKS,
        "warehouse_checks",
    )
    return suite_result.frame().select(
        "model", "column_name", "check_name", "failures", "status"
    )


def mart_range_checks(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the materialized marts for out-of-range revenue, rates and scores. Missing marts are built first."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    warehouse.precompute(**MART_INPUT_COLUMNS).build_missing(
        *declarations.MART_RANGE_CHECKS
    )
    suite_result = run_checks(
        warehouse, declarations.MART_RANGE_CHECKS, "mart_range_checks"
    )
    return suite_result.frame().select(
        "model", "column_name", "checked_rows", "failures", "status"
    )


def full_check_suite(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared checks, from sources to marts, and add the overall status. Missing tables are built first."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir).build_missing("all")
    suite_result = run_checks(warehouse, declarations.ALL_CHECKS, "full_check_suite")
    return suite_result.frame().withColumn(
        "suite_verdict", F.lit(PASS if suite_result.passed else FAIL)
    )


def fact_expectations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate `fact_orders` against its statistical expectations, some of which tolerate a few failing rows."""
    fact_df = Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    return expectations.evaluate(fact_df, expectations.SUITES["fact_orders"])


def source_freshness(
    spark: SparkSession, raw_dir: str, as_of: datetime = EXTRACT_TIMESTAMP
) -> DataFrame:
    """Report the time since each raw table was loaded, with a warning after 24 hours and an error after 48."""
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    return freshness.load_freshness(
        Warehouse(spark, raw_dir).frame("load_metadata"), RAW_SCHEMAS, as_of
    )


def freshness_30_days(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2018, 11, 17),
    built_at: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Report whether each critical table is over 30 days old. Missing tables are built with timestamp `built_at`."""
    warehouse = Warehouse(
        spark, raw_dir, warehouse_dir, Settings(built_at=built_at)
    ).build_missing(*CRITICAL_TABLES)
    return freshness.staleness(
        warehouse.frame, CRITICAL_TABLES, as_of, STALE_AFTER_DAYS
    )

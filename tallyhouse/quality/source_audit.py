"""Data quality reports on the raw tables, for the upstream teams that produce them."""

from collections.abc import Iterator
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models import status
from tallyhouse.models.fact import overpaid_cents
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.plans.catalog import STAGING
from tallyhouse.quality.checks import (
    FAIL,
    Check,
    TableLookup,
    NotNull,
    Range,
    Severity,
    Suite,
)
from tallyhouse.quality.declarations import SOURCE_CHECKS, STAGING_CHECKS
from tallyhouse.sources.raw import RAW_SCHEMAS
from tallyhouse.sources.scratch import materialize

Kind = TypeVar("Kind", bound=Check)

# The expected natural key of each table: an ID column and an optional sequence number column.
NATURAL_KEYS = {
    "orders_raw": ("order_id", None),
    "customers_raw": ("customer_id", None),
    "products_raw": ("product_id", None),
    "sellers_raw": ("seller_id", None),
    "order_reviews_raw": ("review_id", None),
    "order_items_raw": ("order_id", "order_item_id"),
    "order_payments_raw": ("order_id", "payment_sequential"),
}

RECONCILIATION_SEVERITY = Severity(warn_above=10, fail_above=50)


def _iter_staging_checks(check_type: type[Kind]) -> Iterator[tuple[str, str, Kind]]:
    """Yield (raw table, staging model, check) for each staging check of the given type."""
    for model, checks in STAGING_CHECKS.items():
        (table,) = STAGING[model].inputs
        yield from (
            (table, model, check) for check in checks if isinstance(check, check_type)
        )


def get_not_null_checks() -> Suite:
    """Return the source not-null checks, plus the staging not-null checks on columns present in the source."""
    suite = {
        table: [check for check in checks if isinstance(check, NotNull)]
        for table, checks in SOURCE_CHECKS.items()
    }
    for table, _, check in _iter_staging_checks(NotNull):
        if check.column in RAW_SCHEMAS[table].names and check not in suite[table]:
            suite[table].append(check)
    return suite


def offending_values(
    lookup: TableLookup, check_type: type[Check], value_column: str
) -> DataFrame:
    """Return the values that fail staging checks of the given type, with row counts, by raw table and column."""
    return union_all(
        check.offending_values(lookup(model), lookup).select(
            *alias_columns(table_name=F.lit(table), column_name=F.lit(check.column)),
            F.col("offending_value").alias(value_column),
            "failing_rows",
        )
        for table, model, check in _iter_staging_checks(check_type)
    )


def find_range_violations(lookup: TableLookup) -> DataFrame:
    """Return one row per source row and column whose value is outside its declared range."""
    return union_all(
        lookup(model)
        .where(check.offends())
        .select(
            alias_columns(
                table_name=F.lit(table),
                column_name=F.lit(check.column),
                row_id=F.col(NATURAL_KEYS[table][0]),
                bad_value=F.col(check.column).cast("double"),
            )
        )
        for table, model, check in _iter_staging_checks(Range)
    )


def find_duplicate_keys(lookup: TableLookup) -> DataFrame:
    """Return duplicate natural keys. `distinct_rows` is 1 for exact duplicates and higher for conflicting records."""
    return union_all(
        lookup(table)
        .groupBy(
            *alias_columns(
                table_name=F.lit(table),
                key_id=F.col(id_column),
                key_sequence=(
                    F.col(sequence_column)
                    if sequence_column
                    else F.lit(None).cast("long")
                ),
            )
        )
        .agg(
            *alias_columns(
                occurrences=F.count("*"),
                distinct_rows=F.count_distinct(F.struct(*RAW_SCHEMAS[table].names)),
            )
        )
        .where(F.col("occurrences") > 1)
        for table, (id_column, sequence_column) in NATURAL_KEYS.items()
    )


def find_unreconciled_orders(
    fact_df: DataFrame,
    tolerance: float = 10.0,
    severity: Severity = RECONCILIATION_SEVERITY,
) -> DataFrame:
    """Return fulfillable orders overpaid or underpaid by at least `tolerance`, with a status based on their count."""
    difference = (F.abs(overpaid_cents()) / 100).alias("difference")
    orders_df = fact_df.where(status.is_fulfillable()).select(
        "order_id", "total_order_value", "total_payment_value", difference
    )
    unreconciled_df = materialize(orders_df.where(F.col("difference") >= tolerance))
    check_status = severity.grade(unreconciled_df.count())
    return unreconciled_df.withColumn(
        "check_status", F.lit("error" if check_status == FAIL else check_status)
    )

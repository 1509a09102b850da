"""Jobs for the staging views and the star schema.

A job named after a table overwrites that table under `warehouse_dir` and returns its main columns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse import BUILD_TIME_COLUMN, Warehouse
from tallyhouse.settings import EXTRACT_DAY, FIRST_TRADING_DAY, Settings

ORDERS_IN_PERIOD_SQL = """
    select order_id, order_purchase_date, customer_key, total_order_value
    from {fact_orders}
    where order_purchase_date between :from_date and :to_date and order_status = :status
"""


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the orders: add delivery durations and quality flags."""
    return Warehouse(spark, raw_dir).frame("stg_orders")


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the customers: clean city and state names."""
    return Warehouse(spark, raw_dir).frame("stg_customers")


def stg_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the sellers: clean city and state names."""
    return Warehouse(spark, raw_dir).frame("stg_sellers")


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the products: add a default category, the volume and completeness flags."""
    return Warehouse(spark, raw_dir).frame("stg_products")


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the order lines: add the line total and flag negative amounts."""
    return Warehouse(spark, raw_dir).frame("stg_order_items")


def stg_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the payments: clean payment types and flag invalid values."""
    return Warehouse(spark, raw_dir).frame("stg_payments")


def stg_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the reviews: add sentiment and comment length, and flag invalid scores."""
    return Warehouse(spark, raw_dir).frame("stg_reviews")


def dim_customer(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension: lifetime order and review metrics and a loyalty segment."""
    return (
        Warehouse(spark, raw_dir, warehouse_dir)
        .rebuild("dim_customer")
        .drop(BUILD_TIME_COLUMN)
    )


def dim_product(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the product dimension: lifetime sales and review metrics and a sales tier."""
    products = Warehouse(spark, raw_dir, warehouse_dir).rebuild("dim_product")
    return products.select(
        "product_id",
        "product_key",
        "product_category_name_en",
        "product_weight_g",
        "product_volume_cm3",
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "avg_price",
        "min_price",
        "max_price",
        "total_freight",
        "avg_review_score",
        "total_reviews",
        "sales_tier",
    )


def dim_seller(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the seller dimension: lifetime sales metrics and a volume tier."""
    return (
        Warehouse(spark, raw_dir, warehouse_dir)
        .rebuild("dim_seller")
        .drop(BUILD_TIME_COLUMN)
    )


def dim_date(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    calendar_start: date = FIRST_TRADING_DAY,
    calendar_end: date = EXTRACT_DAY,
) -> DataFrame:
    """Build the date dimension up to `calendar_end` (exclusive), with daily order counts."""
    settings = Settings(calendar_start=calendar_start, calendar_end=calendar_end)
    return (
        Warehouse(spark, raw_dir, warehouse_dir, settings)
        .rebuild("dim_date")
        .drop(BUILD_TIME_COLUMN)
    )


def fact_orders(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the order fact table: line, payment, review and delivery measures per order."""
    fact = Warehouse(spark, raw_dir, warehouse_dir).rebuild("fact_orders")
    return fact.select(
        "order_id",
        "order_key",
        "customer_key",
        "order_status",
        "order_purchase_date",
        "delivery_days",
        "delivery_delay_days",
        "is_delivered",
        "total_products",
        "total_sellers",
        "total_price",
        "total_freight",
        "total_order_value",
        "payment_methods_count",
        "max_installments",
        "total_payment_value",
        "payment_types",
        "review_score",
        "review_sentiment",
        "has_review_comment",
        "is_on_time_delivery",
        "is_late_delivery",
        "has_payment_mismatch",
        "has_data_quality_issue",
    )


def fact_orders_slice(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    from_date: date = date(2018, 8, 1),
    to_date: date = date(2018, 8, 31),
    status: str = "delivered",
    limit: int | None = None,
) -> DataFrame:
    """Read orders from the stored fact table by status and date range, scanning only the files for those dates.

    Raises `MissingTableError` if `warehouse_dir` has no fact table. Without `warehouse_dir`, the table is built first.
    """
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fact = (
        warehouse.read("fact_orders")
        if warehouse_dir
        else warehouse.rebuild("fact_orders")
    )
    parameters = {"from_date": from_date, "to_date": to_date, "status": status}
    orders = spark.sql(ORDERS_IN_PERIOD_SQL, parameters, fact_orders=fact)
    return orders if limit is None else orders.limit(limit)

"""Order filters used by the metrics. Statuses match exactly, and a null status satisfies no status predicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_delivered() -> Column:
    return F.col("order_status") == "delivered"


def is_canceled() -> Column:
    return F.col("order_status") == "canceled"


def is_not_canceled() -> Column:
    """Match orders that are not canceled. Used for sales and monthly cohort metrics."""
    return ~is_canceled()


def is_fulfillable() -> Column:
    """Match orders that are neither canceled nor unavailable. Used for category, basket and quarterly metrics."""
    return ~F.col("order_status").isin("canceled", "unavailable")


def filter_dated_orders(fact_orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null purchase date."""
    return fact_orders.where(F.isnotnull("order_purchase_date"))

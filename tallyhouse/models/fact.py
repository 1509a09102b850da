"""The order fact table: one row per order of a known customer, with line, payment, review and delivery measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cents, holds, money_sum, surrogate_key, utc_day
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.models.staging import sentiment
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.table import Layout

FACT_LAYOUT = Layout("order_purchase_date", ("customer_key", "order_status"))

# Allowed difference between total payments and order value, to cover rounding when an amount is split.
PAYMENT_TOLERANCE_CENTS = 1


def overpaid_cents() -> Column:
    """Return total payments minus order value in cents; negative if the order is underpaid."""
    return cents("total_payment_value") - cents("total_order_value")


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build the full order fact table from the staging tables.

    Lines, payments and reviews are each aggregated to one row per order first, so the three joins are one-to-one
    and co-partitioned, and Spark prunes any join whose columns a query doesn't use.
    """
    enriched_orders = with_line_measures(
        with_customer(orders, customers),
        aggregate_line_measures(lines.repartition("order_id")),
    )
    return with_dimension_keys(
        _with_reviews(_with_payments(enriched_orders, payments), reviews)
    )


def with_dimension_keys(orders: DataFrame) -> DataFrame:
    """Add the dimension keys and the on-time and late delivery flags. Keys are wide, so apply this last."""
    delay_days = F.col("delivery_delay_days")
    purchase_day = utc_day("order_purchase_timestamp")
    return orders.withColumns(
        {
            "order_key": surrogate_key("order_id"),
            "customer_key": surrogate_key("customer_id"),
            "order_purchase_date": purchase_day,
            "purchase_date_key": surrogate_key(purchase_day),
            "approved_date_key": surrogate_key(utc_day("order_approved_at")),
            "delivered_date_key": surrogate_key(
                utc_day("order_delivered_customer_date")
            ),
            "is_on_time_delivery": holds(status.is_delivered() & (delay_days <= 0)),
            "is_late_delivery": holds(status.is_delivered() & (delay_days > 0)),
        }
    )


def aggregate_line_measures(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into product counts, seller counts and monetary totals per order.

    Sellers are counted in a separate narrow aggregation, since a second distinct count would triple the input rows.
    """
    measures = alias_columns(
        total_products=F.count_distinct("product_id"),
        total_price=money_sum("price"),
        total_freight=money_sum("freight_value"),
        total_order_value=money_sum("total_item_value"),
    )
    seller_counts = lines.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("total_sellers")
    )
    return (
        lines.groupBy("order_id").agg(*measures).join(seller_counts, "order_id", "left")
    )


def with_line_measures(orders: DataFrame, measures: DataFrame) -> DataFrame:
    """Join the output of `aggregate_line_measures` to orders, defaulting to zero for orders without lines."""
    return orders.join(measures, "order_id", "left").fillna(
        0, measures.drop("order_id").columns
    )


def _with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    payment_types = F.sort_array(F.collect_set("payment_type"))
    payment_measures = payments.groupBy("order_id").agg(
        *alias_columns(
            payment_methods_count=F.size(payment_types).cast("long"),
            max_installments=F.max("payment_installments"),
            total_payment_value=money_sum("payment_value"),
            payment_types=F.when(
                F.size(payment_types) > 0, F.array_join(payment_types, ", ")
            ),
        )
    )
    return (
        orders.join(payment_measures, "order_id", "left")
        .fillna(
            {
                "payment_methods_count": 0,
                "max_installments": 1,
                "total_payment_value": 0.0,
            }
        )
        .withColumn(
            "has_payment_mismatch", F.abs(overpaid_cents()) > PAYMENT_TOLERANCE_CENTS
        )
    )


def _with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    review_measures = reviews.groupBy("order_id").agg(
        *alias_columns(
            review_score=F.avg("review_score"),
            review_sentiment=sentiment(F.max("review_score")),
            has_review_comment=F.bool_or("has_comment"),
        )
    )
    return orders.join(review_measures, "order_id", "left")


def get_latest_updates(updates: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each order's latest update, by `updated_at` then `update_id`, with `aggregates` over all its updates.

    Supports both batch and streaming DataFrames.
    """
    payload_cols = [
        name
        for name in updates.columns
        if name not in ("order_id", "updated_at", "update_id")
    ]
    latest_update = F.max(F.struct("updated_at", "update_id", *payload_cols))
    return (
        updates.groupBy("order_id")
        .agg(latest_update.alias("newest"), *aggregates)
        .select("*", "newest.*")
        .drop("newest")
    )


def apply_updates(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw orders with each order's latest update upserted."""
    latest_updates = get_latest_updates(updates).select(*raw_orders.columns)
    return raw_orders.join(latest_updates, "order_id", "left_anti").unionByName(
        latest_updates
    )

"""Delivery performance and data quality metrics for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    below,
    elapsed_days,
    first_match,
    percent,
    percent_where,
)
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.models.places import build_shipments
from tallyhouse.operators.frames import alias_columns, explode_records

# Bucket labels keyed by upper bound: delivery time in whole days (inclusive) and distance in kilometres (exclusive).
DELIVERY_BUCKETS = {7: "≤7 days", 14: "8-14 days", 21: "15-21 days", 30: "22-30 days"}
DISTANCE_BANDS = {100: "<100", 500: "100-499", 1000: "500-999", 2000: "1000-1999"}

DELIVERY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def compute_data_health(fact_orders: DataFrame) -> DataFrame:
    """Return one row per issue type with the number of affected orders and the percentage unaffected."""
    issue_conditions = {
        "Quality Issues": F.col("has_data_quality_issue"),
        "Payment Mismatches": F.col("has_payment_mismatch"),
        "Missing Reviews": F.isnull("review_score"),
        "Not Delivered": ~F.col("is_delivered"),
    }
    counts = fact_orders.agg(
        *(
            F.count_if(condition).alias(issue)
            for issue, condition in issue_conditions.items()
        ),
        *alias_columns(
            total_orders=F.count("*"), avg_delivery_days=F.avg("delivery_days")
        ),
    )
    issue_rows = explode_records(
        *(
            alias_columns(issue_type=F.lit(issue), issue_count=F.col(issue))
            for issue in issue_conditions
        )
    )
    score = percent(F.col("total_orders") - F.col("issue_count"), "total_orders").alias(
        "score_pct"
    )
    return counts.select("*", issue_rows).select(
        "issue_type", "issue_count", "total_orders", score, "avg_delivery_days"
    )


def count_data_quality_issues(fact_orders: DataFrame) -> DataFrame:
    """Return the `compute_data_health` counts for invalid or missing data, omitting "Not Delivered", which is neither."""
    return (
        compute_data_health(fact_orders)
        .where(F.col("issue_type") != "Not Delivered")
        .select("issue_type", "issue_count")
    )


def summarize_reviews_by_delivery_time(fact_orders: DataFrame) -> DataFrame:
    """Return the order count and average review score for each delivery time bucket."""
    bucket_conditions = [
        F.col("delivery_days") <= max_days for max_days in DELIVERY_BUCKETS
    ]
    bucket_columns = alias_columns(
        bucket_order=first_match(
            zip(bucket_conditions, range(1, len(bucket_conditions) + 1)),
            len(bucket_conditions) + 1,
        ),
        delivery_bucket=first_match(
            zip(bucket_conditions, DELIVERY_BUCKETS.values()), ">30 days"
        ),
    )
    metrics = alias_columns(orders=F.count("*"), avg_review=F.avg("review_score"))
    return (
        fact_orders.dropna(subset="delivery_days")
        .groupBy(*bucket_columns)
        .agg(*metrics)
        .orderBy("bucket_order")
    )


def estimate_delivery_percentiles(
    fact_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery time per state, using mergeable sketches with 0.01 percent rank error."""
    duration = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    quantiles = F.percentile_approx(
        duration, list(DELIVERY_QUANTILES.values()), accuracy=10_000
    )
    return (
        with_customer(
            fact_orders.where(status.is_delivered() & duration.isNotNull()),
            customers,
            "customer_state",
        )
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELIVERY_QUANTILES)
            ),
        )
    )


def summarize_delivery_by_distance(
    fact_orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Summarize shipment delivery time and late delivery rate by distance band.

    Only delivered orders with purchase, actual delivery and estimated delivery timestamps are included.
    """
    delivered_orders = fact_orders.where(status.is_delivered()).dropna(
        subset=["delivery_days", "delivery_delay_days"]
    )
    distance_band = F.when(F.isnull("km"), "unknown").otherwise(
        below("km", DISTANCE_BANDS, "2000+")
    )
    return (
        build_shipments(delivered_orders, order_items, customers, sellers, geolocation)
        .groupBy(distance_band.alias("distance_band"))
        .agg(
            *alias_columns(
                shipments=F.count("*"),
                avg_km=F.avg("km"),
                avg_delivery_days=F.avg("delivery_days"),
                late_pct=percent_where("is_late_delivery"),
            )
        )
    )

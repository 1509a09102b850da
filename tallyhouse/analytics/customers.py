"""Customer analytics: segmentation, purchase frequency and review sentiment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cents, first_match, money_sum, percent
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.models.staging import SENTIMENTS
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import quantile_scores, summary_total, top_n
from tallyhouse.sources.scratch import materialize

# Assumed order value, used for a rough estimate of each segment's lifetime value.
TYPICAL_ORDER_VALUE = 150

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent and use at most 16 KB.
SKETCH_PRECISION = 14


def _filter_customers_with_orders(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("total_orders") > 0)


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Return the size, order frequency, estimated lifetime value and average rating of each loyalty segment."""
    metrics = alias_columns(
        customers=F.count("*"),
        customer_share_pct=percent(F.count("*"), summary_total(F.count("*"))),
        avg_orders=F.avg("total_orders"),
        estimated_ltv=F.avg("total_orders") * TYPICAL_ORDER_VALUE,
        avg_rating=F.avg("avg_review_score"),
    )
    return (
        _filter_customers_with_orders(customers)
        .groupBy("customer_segment")
        .agg(*metrics)
        .orderBy(F.desc("customers"))
    )


def get_top_states(customers: DataFrame, count: int) -> DataFrame:
    """Return the top `count` states by number of customers with at least one order."""
    metrics = alias_columns(
        customers=F.count("*"), avg_orders_per_customer=F.avg("total_orders")
    )
    state_metrics = (
        _filter_customers_with_orders(customers).groupBy("customer_state").agg(*metrics)
    )
    return top_n(
        state_metrics, count, F.desc("customers"), F.asc_nulls_last("customer_state")
    )


def get_top_customers(customers: DataFrame, count: int) -> DataFrame:
    """Return the top `count` customers by number of orders."""
    profiles = _filter_customers_with_orders(customers).select(
        "customer_id",
        "customer_city",
        "customer_state",
        "total_orders",
        "delivered_orders",
        "avg_review_score",
        "customer_segment",
    )
    return top_n(profiles, count, F.desc("total_orders"), "customer_id")


def count_orders_by_review_score(
    fact_orders: DataFrame, round_scores: bool = True
) -> DataFrame:
    """Count orders by average review score. If `round_scores` is true, round half up, so 2.5 counts as 3."""
    score = (
        F.round("review_score").cast("long") if round_scores else F.col("review_score")
    )
    return (
        fact_orders.dropna(subset="review_score")
        .groupBy(score.alias("review_score"))
        .agg(F.count("*").alias("orders"))
        .orderBy("review_score")
    )


def summarize_sentiment(fact_orders: DataFrame) -> DataFrame:
    """Return the count, percentage and average score of reviewed orders by sentiment."""
    return (
        fact_orders.dropna(subset="review_sentiment")
        .groupBy("review_sentiment")
        .agg(
            *alias_columns(
                sort_order=F.array_position(
                    F.lit(list(SENTIMENTS)), F.col("review_sentiment")
                ),
                orders=F.count("*"),
                percentage=percent(F.count("*"), summary_total(F.count("*"))),
                avg_score=F.avg("review_score"),
            )
        )
        .orderBy("sort_order")
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last order, order count and total spend per customer, ignoring undated orders."""
    return (
        status.filter_dated_orders(orders)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                recency_days=F.datediff(
                    F.lit(as_of), F.max("order_purchase_date")
                ).cast("long"),
                frequency=F.count("*"),
                monetary=money_sum("total_order_value"),
            )
        )
    )


def compute_rfm_scores(fact_orders: DataFrame, as_of: date) -> DataFrame:
    """Score customers by exact quintile (5 is best) of recency, frequency and spend. Ties get the same score."""
    rfm_metrics = materialize(
        compute_rfm_metrics(fact_orders.where(status.is_not_canceled()), as_of)
    )
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": cents("monetary"),
    }
    scored = rfm_metrics.withColumns(quantile_scores(rfm_metrics, measures, levels=5))
    return scored.withColumn("rfm_segment", F.concat_ws("", *measures))


def estimate_active_customers(
    fact_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count orders and estimate distinct buyers per month and state, with subtotals and a grand total.

    One HyperLogLog sketch is built per month and state. Subtotals merge those sketches instead of rescanning orders.
    """
    month_state_sketches = (
        with_customer(
            status.filter_dated_orders(fact_orders).where(status.is_not_canceled()),
            customers,
            "customer_state",
        )
        .groupBy(
            F.trunc("order_purchase_date", "month").alias("month_date"),
            "customer_state",
        )
        .agg(
            *alias_columns(
                orders=F.count("*"),
                buyers=F.hll_sketch_agg("customer_id", SKETCH_PRECISION),
            )
        )
    )
    by_month = F.grouping("month_date") == 0
    by_state = F.grouping("customer_state") == 0
    grouping_levels = [
        (by_month & by_state, "month_state"),
        (by_month, "month"),
        (by_state, "state"),
    ]
    return (
        month_state_sketches.cube("month_date", "customer_state")
        .agg(
            *alias_columns(
                level=first_match(grouping_levels, "total"),
                orders=F.sum("orders"),
                approx_customers=F.hll_sketch_estimate(F.hll_union_agg("buyers")),
            )
        )
        .select("level", "month_date", "customer_state", "orders", "approx_customers")
    )

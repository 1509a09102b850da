"""Cohort analysis: customers grouped by the month or quarter of their first order and tracked over time.

The fact table is scanned once and pre-aggregated to one row per customer and period. Even the most active customer
then has at most one row per period, so windows partitioned by customer are safe from skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    cents,
    money_sum,
    month_label,
    months_apart,
    percent,
    quarter_label,
    ratio,
)
from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.models import status
from tallyhouse.models.dimensions import CUSTOMER_SEGMENTS
from tallyhouse.operators.frames import alias_columns

QUARTERLY_COHORT_KEY = ("cohort_quarter_start", "customer_state", "customer_city")


def aggregate_period_activity(
    orders: DataFrame, customer_col: str, period_unit: str, **measures: Column
) -> DataFrame:
    """Aggregate orders by `customer_col` and `period` (month or quarter); `cohort` is the customer's first period."""
    return (
        status.filter_dated_orders(orders)
        .groupBy(
            customer_col, F.trunc("order_purchase_date", period_unit).alias("period")
        )
        .agg(
            *alias_columns(
                orders=F.count("*"), revenue=money_sum("total_order_value"), **measures
            )
        )
        .withColumn("cohort", F.min("period").over(Window.partitionBy(customer_col)))
    )


def _aggregate_monthly_activity(customers: DataFrame, fact: DataFrame) -> DataFrame:
    monthly_activity = aggregate_period_activity(
        fact.where(status.is_not_canceled()),
        "customer_id",
        "month",
        score_sum=F.sum("review_score"),
        scored=F.count("review_score"),
        praised=F.count_if(F.col("review_sentiment") == "positive"),
        transit_days=F.sum("delivery_days"),
        delivered=F.count_if("is_delivered"),
        on_time=F.count_if("is_on_time_delivery"),
    )
    return monthly_activity.join(
        customers.select("customer_id", "customer_state", "customer_segment"),
        "customer_id",
    )


def _sum_where(condition: Column, value: ColumnOrName) -> Column:
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def lifetime(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute size, lifetime value and segment mix per cohort month and state, excluding canceled orders.

    The segment columns count the orders of loyal, repeat and one-time customers, so their shares can exceed 100%.
    """
    is_first_month = F.col("period") == F.col("cohort")
    segments = CUSTOMER_SEGMENTS.values()
    cohorts = (
        _aggregate_monthly_activity(customers, fact)
        .groupBy(F.col("cohort").alias("cohort_month"), "customer_state")
        .agg(
            *alias_columns(
                cohort_size=F.count_if(is_first_month),
                total_orders=F.sum("orders"),
                total_revenue=money_sum("revenue"),
                avg_review_score=ratio(F.sum("score_sum"), F.sum("scored")),
                first_month_orders=_sum_where(is_first_month, "orders"),
                first_month_revenue=_sum_where(is_first_month, cents("revenue")) / 100,
                **{
                    f"{name}_customers": _sum_where(
                        F.col("customer_segment") == name, "orders"
                    )
                    for name in segments
                },
                positive_reviews=F.sum("praised"),
                avg_delivery_days=ratio(F.sum("transit_days"), F.sum("delivered")),
                on_time_deliveries=F.sum("on_time"),
                delivered_orders=F.sum("delivered"),
            )
        )
    )
    return cohorts.withColumns(
        {
            "cohort_year": F.year("cohort_month").cast("long"),
            "cohort_month_number": F.month("cohort_month").cast("long"),
            "cohort_month_name": month_label("cohort_month"),
            "avg_order_value": ratio("total_revenue", "total_orders"),
            "customer_ltv": ratio("total_revenue", "cohort_size"),
            "avg_orders_per_customer": ratio("total_orders", "cohort_size"),
            "revenue_per_customer_first_month": ratio(
                "first_month_revenue", "cohort_size"
            ),
            "orders_per_customer_first_month": ratio(
                "first_month_orders", "cohort_size"
            ),
            **{
                f"{name}_pct": percent(f"{name}_customers", "cohort_size")
                for name in segments
            },
            "on_time_delivery_pct": percent("on_time_deliveries", "delivered_orders"),
            "positive_review_pct": percent("positive_reviews", "total_orders"),
        }
    )


def monthly_retention(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute monthly retention and running totals per cohort and state. Months without orders are omitted."""
    monthly_metrics = (
        _aggregate_monthly_activity(customers, fact)
        .groupBy(
            F.col("cohort").alias("cohort_month"),
            "customer_state",
            F.col("period").alias("activity_month"),
        )
        .agg(
            *alias_columns(
                active_customers=F.count("*"),
                total_orders=F.sum("orders"),
                total_revenue=money_sum("revenue"),
                avg_review_score=F.avg(ratio("score_sum", "scored")),
            )
        )
    )
    cohort_window = Window.partitionBy("cohort_month", "customer_state").orderBy(
        "activity_month"
    )
    cohort_size = F.first("active_customers").over(cohort_window)
    return monthly_metrics.withColumns(
        {
            "cohort_month_name": month_label("cohort_month"),
            "activity_month_name": month_label("activity_month"),
            "months_since_cohort": months_apart("cohort_month", "activity_month"),
            "cohort_size": cohort_size,
            "avg_revenue_per_customer": ratio("total_revenue", "active_customers"),
            "avg_orders_per_customer": ratio("total_orders", "active_customers"),
            "retention_rate_pct": percent("active_customers", cohort_size),
            "mom_retention_pct": percent(
                "active_customers", F.lag("active_customers").over(cohort_window)
            ),
            "cumulative_revenue": F.sum(cents("total_revenue")).over(cohort_window)
            / 100,
            "cumulative_orders": F.sum("total_orders").over(cohort_window),
        }
    )


def quarterly_retention(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute retention and lifetime value to date per cohort quarter, city and quarter with orders.

    A customer's "first order value" is the value of their smallest order. Every customer in a cohort is active in
    its first quarter, so cohort-level metrics are taken from that quarter's row and propagated to later rows.
    """
    customer_attributes = customers.select(
        "customer_id", "customer_state", "customer_city", "customer_segment"
    ).dropna()
    quarterly_activity = (
        aggregate_period_activity(
            fact.where(status.is_fulfillable()),
            "customer_id",
            "quarter",
            smallest=F.min("total_order_value"),
        )
        .withColumn(
            "smallest", F.min("smallest").over(Window.partitionBy("customer_id"))
        )
        .withColumnRenamed("cohort", "cohort_quarter_start")
        .join(customer_attributes, "customer_id")
    )
    cohort_aggregates = {
        "cohort_size": F.count("*"),
        "total_first_order_revenue": money_sum("smallest"),
        **{
            f"{segment}_customers_at_cohort": F.count_if(
                F.col("customer_segment") == segment
            )
            for segment in CUSTOMER_SEGMENTS.values()
        },
    }
    quarters_since_cohort = F.floor(
        months_apart("cohort_quarter_start", "period") / 3
    ).alias("quarters_since_cohort")
    quarterly_metrics = quarterly_activity.groupBy(
        *QUARTERLY_COHORT_KEY, quarters_since_cohort
    ).agg(
        *alias_columns(
            active_customers=F.count("*"),
            total_orders=F.sum("orders"),
            total_revenue=money_sum("revenue"),
        ),
        *alias_columns(**cohort_aggregates),
    )
    cohort_window = Window.partitionBy(*QUARTERLY_COHORT_KEY).orderBy(
        "quarters_since_cohort"
    )
    return quarterly_metrics.withColumns(
        {
            **{name: F.first(name).over(cohort_window) for name in cohort_aggregates},
            "cumulative_revenue": F.sum(cents("total_revenue")).over(cohort_window)
            / 100,
            "cumulative_orders": F.sum("total_orders").over(cohort_window),
        }
    ).withColumns(
        {
            "cohort_quarter_label": quarter_label("cohort_quarter_start"),
            "cohort_year": F.year("cohort_quarter_start").cast("long"),
            "cohort_quarter": F.quarter("cohort_quarter_start").cast("long"),
            "avg_first_order_value": ratio("total_first_order_revenue", "cohort_size"),
            "avg_order_value": ratio("total_revenue", "total_orders"),
            "avg_orders_per_customer": ratio("total_orders", "active_customers"),
            "retention_rate_pct": percent("active_customers", "cohort_size"),
            "ltv_to_date": ratio("cumulative_revenue", "cohort_size"),
        }
    )

"""Daily and monthly sales by location, category and product tier.

An order contributes its full value once per order line (once if it has none), so totals across rows overstate
actual sales. `kpi_overview` and the executive summary count each order only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    cents,
    growth_pct,
    money_sum,
    percent,
    ratio,
    weighted_avg,
)
from tallyhouse.models import status
from tallyhouse.models.dimensions import day_attributes, is_within, with_customer
from tallyhouse.models.staging import SENTIMENTS
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.settings import Period

DAILY_GRAIN = (
    "order_date",
    "customer_state",
    "customer_city",
    "product_category",
    "product_tier",
)
MONTHLY_GRAIN = ("month_date", "customer_state", "product_category", "product_tier")
DAY_ATTRIBUTES = ("year", "quarter", "month", "month_name", "day_of_week", "day_name")

SERVICE_COUNTS = (
    "delivered_orders",
    "on_time_deliveries",
    "positive_reviews",
    "neutral_reviews",
    "negative_reviews",
    "payment_mismatches",
    "quality_issues",
)
DAILY_AVERAGE_COLUMNS = (
    "avg_order_value",
    "avg_review_score",
    "avg_delivery_days",
    "avg_installments",
)


def daily(
    fact: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    calendar: Period,
) -> DataFrame:
    """Aggregate sales and service metrics by `DAILY_GRAIN` for non-canceled orders placed within `calendar`.

    To avoid join fan-out, each order's lines are counted per category and tier and the count is used as a
    weight. Each order then appears once per group, so only customers need a distinct count.
    """
    product_attributes = products.select(
        "product_id",
        F.col("product_category_name_en").alias("product_category"),
        F.col("sales_tier").alias("product_tier"),
    )
    line_counts = (
        skew_join(lines, product_attributes, "product_id", "left")
        .repartition("order_id")
        .groupBy("order_id", "product_category", "product_tier")
        .agg(F.count("*").alias("weight"))
    )
    in_calendar = is_within(F.col("order_purchase_date"), calendar)
    orders = fact.where(status.is_not_canceled() & in_calendar).withColumnRenamed(
        "order_purchase_date", "order_date"
    )
    weighted_orders = orders.join(line_counts, "order_id", "left").fillna(1, "weight")
    enriched_orders = with_customer(
        weighted_orders, customers, "customer_state", "customer_city"
    )
    date_columns = day_attributes(F.col("order_date"))
    # Repartition first: groups are small, so partial aggregates would be larger than the input and be shuffled twice.
    metrics = (
        enriched_orders.repartition(*DAILY_GRAIN)
        .groupBy(*DAILY_GRAIN)
        .agg(*_daily_measures(F.col("weight")))
    )
    return metrics.withColumns(
        {
            **{name: date_columns[name] for name in DAY_ATTRIBUTES},
            "revenue_per_order": ratio("total_revenue", "total_orders"),
            "delivery_rate_pct": _capped_percent("delivered_orders", "total_orders"),
            "on_time_rate_pct": _capped_percent(
                "on_time_deliveries", "delivered_orders"
            ),
            "positive_review_rate_pct": percent("positive_reviews", "total_orders"),
            "payment_mismatch_rate_pct": percent("payment_mismatches", "total_orders"),
            "quality_issue_rate_pct": percent("quality_issues", "total_orders"),
        }
    )


def _daily_measures(weight: Column) -> list[Column]:
    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    return alias_columns(
        total_orders=F.count("*"),
        unique_customers=F.count_distinct("customer_id"),
        total_revenue=F.sum(cents("total_order_value") * weight) / 100,
        avg_order_value=weighted_avg(cents("total_order_value"), weight) / 100,
        min_order_value=F.min("total_order_value"),
        max_order_value=F.max("total_order_value"),
        total_payments=F.sum(cents("total_payment_value") * weight) / 100,
        avg_installments=weighted_avg("max_installments", weight.cast("double")),
        avg_delivery_days=weighted_avg("delivery_days", weight.cast("double")),
        avg_review_score=weighted_avg("review_score", weight),
        delivered_orders=count_lines_if(F.col("is_delivered")),
        on_time_deliveries=count_lines_if(F.col("is_on_time_delivery")),
        payment_mismatches=count_lines_if(F.col("has_payment_mismatch")),
        quality_issues=count_lines_if(F.col("has_data_quality_issue")),
        **{
            f"{sentiment}_reviews": count_lines_if(
                F.col("review_sentiment") == sentiment
            )
            for sentiment in SENTIMENTS
        },
    )


def _capped_percent(numerator: str, denominator: str) -> Column:
    return percent(F.least(numerator, denominator), denominator)


def monthly(daily_sales: DataFrame) -> DataFrame:
    """Roll up the daily mart to `MONTHLY_GRAIN`, summing counts and taking the unweighted mean of daily averages.

    Growth uses a lag of 1 or 12 rows within each state and category, regardless of the lagged row's month or
    tier. Each window partition has at most a few rows per month.
    """
    monthly_metrics = (
        daily_sales.withColumn("month_date", F.trunc("order_date", "month"))
        .groupBy(*MONTHLY_GRAIN)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_orders", "unique_customers", *SERVICE_COUNTS)
            ),
            *(
                money_sum(name).alias(name)
                for name in ("total_revenue", "total_payments")
            ),
            *(F.avg(name).alias(name) for name in DAILY_AVERAGE_COLUMNS),
            *alias_columns(
                min_order_value=F.min("min_order_value"),
                max_order_value=F.max("max_order_value"),
            ),
        )
    )
    growth_window = Window.partitionBy("customer_state", "product_category").orderBy(
        "month_date", "product_tier"
    )
    revenue = cents("total_revenue")
    days_in_month = F.dayofmonth(F.last_day("month_date")).cast("long")
    return monthly_metrics.withColumns(
        {
            "year": F.year("month_date").cast("long"),
            "quarter": F.quarter("month_date").cast("long"),
            "month_number": F.month("month_date").cast("long"),
            "month_name": F.date_format("month_date", "MMMM"),
            "days_in_month": days_in_month,
            "revenue_per_order": ratio("total_revenue", "total_orders"),
            "revenue_per_customer": ratio("total_revenue", "unique_customers"),
            "avg_daily_orders": ratio("total_orders", days_in_month),
            "avg_daily_revenue": ratio("total_revenue", days_in_month),
            "delivery_rate_pct": percent("delivered_orders", "total_orders"),
            "on_time_rate_pct": percent("on_time_deliveries", "delivered_orders"),
            "positive_review_rate_pct": percent("positive_reviews", "total_orders"),
            "mom_revenue_growth_pct": growth_pct(
                revenue, F.lag(revenue).over(growth_window)
            ),
            "mom_order_growth_pct": growth_pct(
                "total_orders", F.lag("total_orders").over(growth_window)
            ),
            "yoy_revenue_growth_pct": growth_pct(
                revenue, F.lag(revenue, 12).over(growth_window)
            ),
        }
    )

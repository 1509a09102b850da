"""The executive summary: one row per quarter with growth, concentration, retention, churn and a health score."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    at_least,
    below,
    cents,
    growth_pct,
    money_sum,
    percent,
    percent_where,
    quarter_label,
    ratio,
    settled,
)
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_category, with_customer
from tallyhouse.operators.frames import alias_columns


def _with_quarter_start(fact: DataFrame) -> DataFrame:
    return status.filter_dated_orders(fact).withColumn(
        "quarter_start", F.trunc("order_purchase_date", "quarter")
    )


def quarter_kpis(fact: DataFrame) -> DataFrame:
    """Compute quarterly KPIs in one pass: revenue and growth for fulfillable orders, service levels for all orders."""

    def when_fulfillable(column: str) -> Column:
        return F.when(status.is_fulfillable(), F.col(column))

    quarterly_metrics = (
        _with_quarter_start(fact)
        .groupBy("quarter_start")
        .agg(
            *alias_columns(
                total_orders=F.count_if(status.is_fulfillable()),
                unique_customers=F.count_distinct(when_fulfillable("customer_id")),
                total_revenue=money_sum(when_fulfillable("total_order_value")),
                total_products_sold=F.sum(when_fulfillable("total_products")),
                avg_review_score=F.avg("review_score"),
                avg_delivery_days=F.avg("delivery_days"),
                positive_review_pct=percent_where(F.col("review_score") >= 4),
                cancellation_rate_pct=percent_where(status.is_canceled()),
                on_time_delivery_pct=percent_where("is_on_time_delivery"),
            )
        )
        .where(F.col("total_orders") > 0)
    )
    quarter_window = Window.orderBy("quarter_start")
    revenue = cents("total_revenue")
    return quarterly_metrics.withColumns(
        {
            "quarter_label": quarter_label("quarter_start"),
            "year": F.year("quarter_start").cast("long"),
            "quarter": F.quarter("quarter_start").cast("long"),
            "avg_order_value": ratio("total_revenue", "total_orders"),
            "revenue_per_customer": ratio("total_revenue", "unique_customers"),
            "avg_products_per_order": ratio("total_products_sold", "total_orders"),
            "revenue_growth_qoq_pct": growth_pct(
                revenue, F.lag(revenue).over(quarter_window)
            ),
            "customer_growth_qoq_pct": growth_pct(
                "unique_customers", F.lag("unique_customers").over(quarter_window)
            ),
        }
    )


def concentration(
    fact: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the revenue share of each quarter's top city and top category.

    Each order line attributes the full order value to its category, so order values are weighted by line count.
    """
    orders = (
        _with_quarter_start(fact)
        .where(status.is_fulfillable())
        .select(
            "order_id",
            "customer_id",
            "quarter_start",
            cents("total_order_value").alias("value"),
        )
    )
    largest_share = percent(F.max("value"), F.sum("value"))
    geographic_concentration = (
        with_customer(orders, customers, "customer_state", "customer_city")
        .groupBy("quarter_start", "customer_state", "customer_city")
        .agg(F.sum("value").alias("value"))
        .groupBy("quarter_start")
        .agg(
            *alias_columns(
                active_states=F.count_distinct("customer_state"),
                active_cities=F.count_distinct("customer_city"),
                geographic_concentration_pct=largest_share,
            )
        )
    )
    category_concentration = (
        with_category(lines, products)
        .groupBy("order_id", "product_category")
        .count()
        .join(orders, "order_id")
        .groupBy("quarter_start", "product_category")
        .agg(F.sum(F.col("value") * F.col("count")).alias("value"))
        .groupBy("quarter_start")
        .agg(
            *alias_columns(
                active_categories=F.count("*"), category_concentration_pct=largest_share
            )
        )
    )
    return geographic_concentration.join(
        category_concentration, "quarter_start", "left"
    )


def summary(
    kpis: DataFrame,
    concentrations: DataFrame,
    quarterly_retention: DataFrame,
    churn: DataFrame,
) -> DataFrame:
    """Join quarterly KPIs with concentration, retention and churn metrics, and add a health score.

    Retention is grouped by cohort quarter, and churn by the quarter of each customer's last order.
    """

    def at_cohort_age(quarters: int, column: str) -> Column:
        return F.when(F.col("quarters_since_cohort") == quarters, F.col(column))

    cohort_metrics = quarterly_retention.groupBy(
        F.col("cohort_quarter_start").alias("quarter_start")
    ).agg(
        *alias_columns(
            new_customers_acquired=F.sum(at_cohort_age(0, "cohort_size")),
            quarterly_retention_rate_pct=F.avg(at_cohort_age(1, "retention_rate_pct")),
            avg_ltv_after_4_quarters=F.avg(at_cohort_age(4, "ltv_to_date")),
        )
    )
    churn_metrics = churn.groupBy(
        F.trunc("last_order_date", "quarter").alias("quarter_start")
    ).agg(
        *alias_columns(
            churned_customers=F.count_if(F.col("churn_status") == "Churned"),
            critical_risk_customers=F.count_if(
                F.col("churn_risk_segment") == "Critical Risk"
            ),
            high_risk_customers=F.count_if(F.col("churn_risk_segment") == "High Risk"),
            avg_churn_risk_score=F.avg("churn_risk_score"),
        )
    )
    for metrics in (concentrations, cohort_metrics, churn_metrics):
        kpis = kpis.join(metrics, "quarter_start", "left")
    return kpis.withColumn("strategic_health_score", health_score())


def health_score() -> Column:
    """Score growth, retention, satisfaction, city and category concentration, and on-time delivery out of 100."""
    return (
        at_least("revenue_growth_qoq_pct", {20: 20, 10: 15, 5: 10}, 5)
        + at_least(
            settled("quarterly_retention_rate_pct"), {50: 25, 40: 20, 30: 15}, 10
        )
        + at_least(settled("avg_review_score"), {4.5: 20, 4: 15, 3.5: 10}, 5)
        + below("geographic_concentration_pct", {30: 15, 40: 12, 50: 8}, 5)
        + below("category_concentration_pct", {20: 10, 30: 7}, 5)
        + at_least("on_time_delivery_pct", {90: 10, 80: 7, 70: 5}, 3)
    )

"""Jobs for the marts.

A job named after a mart overwrites that table under `warehouse_dir` and returns its main columns. The other jobs
return a different subset of a mart's columns, read from its table if it exists or computed from the raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import cohorts, geography, products, sales
from tallyhouse.marts.churn import SIGNAL_WEIGHTS, aggregate_customer_activity
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import (
    EXTRACT_DAY,
    FIRST_TRADING_DAY,
    CostAssumptions,
    Settings,
)


def mart_sales_daily(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    calendar_start: date = FIRST_TRADING_DAY,
    calendar_end: date = EXTRACT_DAY,
) -> DataFrame:
    """Build the daily sales mart: orders, customers and revenue by day, city, category and product tier."""
    settings = Settings(calendar_start=calendar_start, calendar_end=calendar_end)
    mart = Warehouse(spark, raw_dir, warehouse_dir, settings).rebuild(
        "mart_sales_daily"
    )
    return mart.select(
        *sales.DAILY_GRAIN,
        "total_orders",
        "unique_customers",
        "total_revenue",
        "avg_order_value",
        "min_order_value",
        "max_order_value",
        "total_payments",
        "avg_review_score",
        "revenue_per_order",
    )


def sales_daily_service(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    calendar_start: date = FIRST_TRADING_DAY,
    calendar_end: date = EXTRACT_DAY,
) -> DataFrame:
    """Return the daily sales mart's delivery, review, payment and data quality metrics."""
    settings = Settings(calendar_start=calendar_start, calendar_end=calendar_end)
    mart = Warehouse(spark, raw_dir, warehouse_dir, settings).frame("mart_sales_daily")
    return mart.select(
        *sales.DAILY_GRAIN,
        "total_orders",
        "delivered_orders",
        "on_time_deliveries",
        "quality_issues",
        "payment_mismatches",
        "positive_reviews",
        "neutral_reviews",
        "negative_reviews",
        "avg_delivery_days",
        "avg_installments",
        "delivery_rate_pct",
        "on_time_rate_pct",
        "positive_review_rate_pct",
        "payment_mismatch_rate_pct",
        "quality_issue_rate_pct",
    )


def mart_sales_monthly(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    calendar_start: date = FIRST_TRADING_DAY,
    calendar_end: date = EXTRACT_DAY,
) -> DataFrame:
    """Build the monthly sales mart from the stored daily mart, with daily averages and growth rates."""
    settings = Settings(calendar_start=calendar_start, calendar_end=calendar_end)
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, settings)
    mart = warehouse.build_missing("mart_sales_daily").rebuild("mart_sales_monthly")
    return mart.select(
        *sales.MONTHLY_GRAIN,
        "total_orders",
        "unique_customers",
        "total_revenue",
        "total_payments",
        "avg_order_value",
        "min_order_value",
        "max_order_value",
        *sales.SERVICE_COUNTS,
        "avg_review_score",
        "avg_delivery_days",
        "avg_installments",
        "revenue_per_order",
        "revenue_per_customer",
        "avg_daily_orders",
        "avg_daily_revenue",
        "delivery_rate_pct",
        "on_time_rate_pct",
        "positive_review_rate_pct",
        "mom_revenue_growth_pct",
        "mom_order_growth_pct",
        "yoy_revenue_growth_pct",
    )


def mart_product_performance(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the product mart: monthly sales, freight, review and delivery metrics by product, seller state and tier."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).rebuild("mart_product_performance")
    return mart.select(
        *products.GRAIN,
        "product_category",
        "weight_category",
        "total_orders",
        "unique_customers",
        "unique_sellers",
        "total_revenue",
        "avg_item_value",
        "total_price",
        "total_freight",
        "total_items_sold",
        "avg_review_score",
        "revenue_per_customer",
        "freight_pct",
        "on_time_delivery_pct",
    )


def product_monthly_ranks(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the product mart's ranks within month and category, and each product's growth rates."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).frame("mart_product_performance")
    return mart.select(
        *products.GRAIN,
        "product_category",
        "category_revenue_rank",
        "category_orders_rank",
        "category_rating_rank",
        "overall_revenue_rank",
        "mom_revenue_growth_pct",
        "mom_orders_growth_pct",
    )


def mart_category_performance(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the category mart: volume, market share, seller diversity and reviews per category."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).rebuild("mart_category_performance")
    return mart.select(
        "category",
        "total_orders",
        "unique_products",
        "unique_customers",
        "unique_sellers",
        "total_revenue",
        "avg_product_price",
        "total_freight",
        "avg_freight_per_item",
        "revenue_share_pct",
        "order_share_pct",
        "orders_per_customer",
        "revenue_per_customer",
        "products_per_seller",
        "avg_review_score",
        "total_reviews",
        "positive_review_pct",
        "negative_review_pct",
    )


def category_strategy(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each category's ranks, strategic tier, performance status, opportunity and risk flags."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).frame("mart_category_performance")
    return mart.select(
        "category",
        "revenue_rank",
        "order_rank",
        "satisfaction_rank",
        "strategic_tier",
        "performance_status",
        "opportunity",
        "supplier_concentration_risk",
        "quality_risk",
        "logistics_risk",
    )


def mart_geographic_performance(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the geographic mart: customers, revenue, service levels and market shares per city."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).rebuild(
        "mart_geographic_performance"
    )
    return mart.select(
        *geography.GRAIN,
        "total_customers",
        "loyal_customers",
        "repeat_customers",
        "one_time_customers",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_review_score",
        "avg_delivery_days",
        "positive_review_pct",
        "cancellation_rate_pct",
        "on_time_delivery_pct",
        "late_delivery_pct",
        "revenue_share_pct",
        "order_share_pct",
        "customer_share_pct",
        "city_share_of_state_revenue_pct",
        "retention_rate_pct",
        "revenue_per_customer",
        "orders_per_customer",
    )


def city_expansion_priority(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each city's ranks, market maturity, expansion priority and risk flags."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).frame("mart_geographic_performance")
    return mart.select(
        *geography.GRAIN,
        "city_revenue_rank_in_state",
        "city_customer_rank_in_state",
        "city_revenue_rank_overall",
        "market_maturity",
        "expansion_priority",
        "high_cancellation_risk",
        "delivery_risk",
        "satisfaction_risk",
    )


def mart_customer_cohorts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the cohort mart: size, lifetime value and segment mix by first-order month and state."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).rebuild("mart_customer_cohorts")
    return mart.select(
        "cohort_month",
        "customer_state",
        "cohort_size",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_review_score",
        "first_month_orders",
        "first_month_revenue",
        "loyal_customers",
        "repeat_customers",
        "one_time_customers",
        "customer_ltv",
        "avg_orders_per_customer",
        "revenue_per_customer_first_month",
        "orders_per_customer_first_month",
        "loyal_pct",
        "repeat_pct",
        "one_time_pct",
        "on_time_delivery_pct",
        "positive_review_pct",
    )


def mart_customer_retention(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the monthly retention mart: active customers and retention rates by cohort and activity month."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).rebuild("mart_customer_retention")
    return mart.select(
        "cohort_month",
        "customer_state",
        "activity_month",
        "months_since_cohort",
        "cohort_size",
        "active_customers",
        "total_orders",
        "total_revenue",
        "avg_revenue_per_customer",
        "avg_orders_per_customer",
        "avg_review_score",
        "retention_rate_pct",
        "mom_retention_pct",
        "cumulative_revenue",
        "cumulative_orders",
    )


def mart_customer_retention_quarterly(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the quarterly retention mart: repeat purchases and lifetime value to date per cohort and city."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).rebuild(
        "mart_customer_retention_quarterly"
    )
    return mart.select(
        *cohorts.QUARTERLY_COHORT_KEY,
        "quarters_since_cohort",
        "cohort_quarter_label",
        "cohort_size",
        "loyal_customers_at_cohort",
        "repeat_customers_at_cohort",
        "one_time_customers_at_cohort",
        "avg_first_order_value",
        "active_customers",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_orders_per_customer",
        "retention_rate_pct",
        "cumulative_revenue",
        "cumulative_orders",
        "ltv_to_date",
    )


def mart_unit_economics(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    costs: CostAssumptions | None = None,
) -> DataFrame:
    """Build the unit economics mart (LTV vs. CAC) from the stored quarterly retention mart."""
    warehouse = Warehouse(
        spark, raw_dir, warehouse_dir, Settings(costs=costs or CostAssumptions())
    )
    mart = warehouse.build_missing("mart_customer_retention_quarterly").rebuild(
        "mart_unit_economics"
    )
    return mart.select(
        *cohorts.QUARTERLY_COHORT_KEY,
        "quarters_since_cohort",
        "ltv_to_date",
        "cac",
        "customer_profit",
        "ltv_cac_ratio",
        "has_paid_back_cac",
        "estimated_gross_profit",
        "contribution_margin_per_customer",
        "payback_quarter",
        "cohort_health_score",
        "unit_economics_status",
    )


def unit_economics_from_spend(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    costs: CostAssumptions | None = None,
) -> DataFrame:
    """Build unit economics with CAC from recorded marketing spend, falling back to `costs` where there is none."""
    warehouse = Warehouse(
        spark, raw_dir, warehouse_dir, Settings(costs=costs or CostAssumptions())
    )
    mart = warehouse.build_missing("mart_customer_retention_quarterly").rebuild(
        "unit_economics_from_spend"
    )
    return mart.select(
        *cohorts.QUARTERLY_COHORT_KEY,
        "quarters_since_cohort",
        "ltv_to_date",
        "state_spend",
        "state_customers_acquired",
        "cac",
        "cac_data_source",
        "customer_profit",
        "ltv_cac_ratio",
        "has_paid_back_cac",
        "estimated_gross_profit",
        "contribution_margin_per_customer",
        "payback_quarter",
        "cohort_health_score",
        "unit_economics_status",
    )


def churn_activity(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Return the recency, frequency, spend, trend and service metrics used to score each customer's churn risk."""
    fact = Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    return aggregate_customer_activity(fact, as_of).drop(
        "late_deliveries", "canceled_orders"
    )


def mart_churn_prediction(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Build the churn mart: six risk signals per customer, their weighted score, a segment and a status."""
    mart = Warehouse(spark, raw_dir, warehouse_dir, Settings(as_of)).rebuild(
        "mart_churn_prediction"
    )
    return mart.select(
        "customer_id",
        *SIGNAL_WEIGHTS,
        "churn_risk_score",
        "churn_probability",
        "churn_risk_segment",
        "churn_status",
    )


def churn_retention_actions(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each customer's value tier, retention priority and recommended campaign."""
    mart = Warehouse(spark, raw_dir, warehouse_dir).frame("mart_churn_prediction")
    return mart.select(
        "customer_id", "customer_value_tier", "retention_priority", "recommended_action"
    )


def executive_quarter_kpis(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each quarter's revenue, customer, growth, satisfaction and delivery metrics."""
    quarters = Warehouse(spark, raw_dir, warehouse_dir).part("quarter_kpis")
    return quarters.select(
        "quarter_start",
        "quarter_label",
        "total_orders",
        "unique_customers",
        "total_revenue",
        "avg_order_value",
        "revenue_per_customer",
        "total_products_sold",
        "revenue_growth_qoq_pct",
        "customer_growth_qoq_pct",
        "avg_review_score",
        "avg_delivery_days",
        "positive_review_pct",
        "cancellation_rate_pct",
        "on_time_delivery_pct",
    )


def executive_concentration(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the revenue share of each quarter's top city and top category."""
    quarters = Warehouse(spark, raw_dir, warehouse_dir).part("quarter_concentration")
    return quarters.select(
        "quarter_start",
        "active_states",
        "active_cities",
        "geographic_concentration_pct",
        "active_categories",
        "category_concentration_pct",
    )


def mart_executive_summary(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the executive summary from the stored fact, retention and churn tables, with a health score."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    warehouse.build_missing(
        "fact_orders", "mart_customer_retention_quarterly", "mart_churn_prediction"
    )
    return warehouse.rebuild("mart_executive_summary").select(
        "quarter_start",
        "new_customers_acquired",
        "quarterly_retention_rate_pct",
        "avg_ltv_after_4_quarters",
        "churned_customers",
        "critical_risk_customers",
        "high_risk_customers",
        "avg_churn_risk_score",
        "strategic_health_score",
    )

"""Report jobs. Each reads the materialized tables in `warehouse_dir` and derives any missing ones from `raw_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import (
    baskets,
    cohorts,
    conversion,
    customers,
    operations,
    overview,
    sales,
)
from tallyhouse.marts.sales import MONTHLY_GRAIN
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import EXTRACT_DAY, Settings
from tallyhouse.sources.exports import export
from tallyhouse.sources.scratch import materialize

# Cohort reports start with the first full year of sales; the few earlier cohorts are too small to compare.
FIRST_COHORT = date(2017, 1, 1)
LAST_CURVE_COHORT = date(2017, 6, 1)
LAST_REVENUE_COHORT = date(2017, 3, 1)


def _load_fact_and_customers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return warehouse.frame("fact_orders"), warehouse.attributes("dim_customer")


def kpi_overview(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the headline KPIs for delivered orders and the date range they cover."""
    return overview.compute_headline_kpis(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def kpi_scorecard(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the six main KPIs with their targets."""
    return overview.build_kpi_scorecard(
        *_load_fact_and_customers(spark, raw_dir, warehouse_dir)
    )


def monthly_revenue_trend(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate delivered orders and revenue by month."""
    return overview.aggregate_revenue_by_month(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def order_status_share(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distribution of orders by status."""
    return overview.compute_status_shares(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def share_below_order_value(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    threshold: float = 200.0,
) -> DataFrame:
    """Return the share of orders below a value threshold, such as the free shipping minimum."""
    return overview.compute_share_below_threshold(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders"), threshold
    )


def monthly_sales_growth(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Return the company-wide sales trend from the monthly mart, with growth since the first month."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, Settings(as_of))
    return overview.compute_monthly_growth(warehouse.frame("mart_sales_monthly"), as_of)


def recent_months(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
    months: int = 12,
) -> DataFrame:
    """Return revenue and orders from the monthly mart for the most recent months."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, Settings(as_of))
    return overview.compute_recent_totals(
        warehouse.frame("mart_sales_monthly"), as_of, months
    )


def monthly_sales_detail(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    since: date = FIRST_COHORT,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Return sales by month, state, category and tier. No join is needed if the monthly mart is materialized."""
    warehouse = Warehouse(
        spark, raw_dir, warehouse_dir, Settings(as_of, calendar_start=since)
    )
    monthly_sales = warehouse.frame("mart_sales_monthly").where(
        F.col("month_date") >= since
    )
    return monthly_sales.select(
        *MONTHLY_GRAIN, "total_orders", "total_revenue", "avg_review_score"
    )


def concentration_metrics(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Measure how concentrated the business is in loyal customers and in its top categories and states."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, Settings(as_of))
    return overview.compute_concentration_metrics(
        customers.summarize_segments(warehouse.frame("dim_customer")),
        sales.rank_categories_by_revenue(warehouse.part("product_months")),
        sales.rank_states_by_revenue(warehouse.frame("mart_sales_daily")),
    )


def summary_metrics_export(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    formats: tuple[str, ...] = ("csv", "parquet"),
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Write the seven headline metrics to `exports/` in each format, log the paths, and return the metrics."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, Settings(as_of))
    fact_orders, daily_sales = warehouse.frames("fact_orders", "mart_sales_daily")
    metrics = materialize(
        overview.compute_summary_metrics(
            fact_orders, warehouse.part("product_months"), daily_sales
        )
    )
    export(
        metrics.coalesce(1),
        warehouse.new_output_folder("exports"),
        "summary_metrics",
        formats,
    )
    return metrics


def top_categories(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 15
) -> DataFrame:
    """List the top categories by delivered order value."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fact_orders, order_items = warehouse.frames("fact_orders", "stg_order_items")
    return sales.get_top_categories(
        fact_orders, order_items, warehouse.attributes("dim_product"), count
    )


def monthly_category_state(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate delivered sales by month, category and state without using a mart."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fact_orders, order_items = warehouse.frames("fact_orders", "stg_order_items")
    dim_customer = warehouse.attributes("dim_customer")
    dim_product = warehouse.attributes("dim_product")
    return sales.aggregate_by_month_category_and_state(
        fact_orders, dim_customer, order_items, dim_product
    )


def sales_by_state(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the customer states by delivered revenue."""
    return sales.aggregate_by_state(
        *_load_fact_and_customers(spark, raw_dir, warehouse_dir)
    )


def english_category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate revenue by English category name."""
    table_names = (
        "stg_orders",
        "stg_order_items",
        "stg_products",
        "product_category_translation_raw",
    )
    return sales.aggregate_by_english_category(
        *Warehouse(spark, raw_dir).frames(*table_names)
    )


def payment_mix(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 10
) -> DataFrame:
    """List the most common payment methods for delivered orders."""
    return sales.compute_payment_mix(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders"), count
    )


def top_sellers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 20
) -> DataFrame:
    """List the top sellers by revenue."""
    return sales.get_top_sellers(
        Warehouse(spark, raw_dir, warehouse_dir).frame("dim_seller"), count
    )


def seller_tier_distribution(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count sellers by volume tier."""
    return sales.count_sellers_by_tier(
        Warehouse(spark, raw_dir, warehouse_dir).frame("dim_seller")
    )


def state_leaders(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """List the top states by revenue from the daily mart, with the combined share of the top three."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir, Settings(as_of))
    return sales.rank_states_by_revenue(warehouse.frame("mart_sales_daily"), count)


def category_leaders(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 15
) -> DataFrame:
    """List the top categories by revenue from the product mart, with the combined share of the top three."""
    return sales.rank_categories_by_revenue(
        Warehouse(spark, raw_dir, warehouse_dir).part("product_months"), count
    )


def top_products_per_category(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    month: date = date(2018, 8, 1),
    count: int = 10,
) -> DataFrame:
    """List each category's best-selling products for the given month."""
    return sales.get_top_products(
        Warehouse(spark, raw_dir, warehouse_dir).part("product_months"), month, count
    )


def customer_segments(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the size and estimated customer lifetime value of each loyalty segment."""
    return customers.summarize_segments(
        Warehouse(spark, raw_dir, warehouse_dir).frame("dim_customer")
    )


def customers_by_state(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 15
) -> DataFrame:
    """List the top states by number of customers with at least one order."""
    return customers.get_top_states(
        Warehouse(spark, raw_dir, warehouse_dir).frame("dim_customer"), count
    )


def top_customers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 25
) -> DataFrame:
    """List the top customers by number of orders."""
    return customers.get_top_customers(
        Warehouse(spark, raw_dir, warehouse_dir).frame("dim_customer"), count
    )


def review_score_distribution(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    whole: bool = True,
) -> DataFrame:
    """Count scored orders by review score, rounded to the nearest integer unless `whole` is false."""
    return customers.count_orders_by_review_score(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders"), whole
    )


def sentiment_breakdown(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize reviewed orders by sentiment."""
    return customers.summarize_sentiment(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def rfm_segments(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders"), as_of
    )


def approx_active_customers(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month and state, a non-additive metric that can't be summed from the sales marts."""
    return customers.estimate_active_customers(
        *_load_fact_and_customers(spark, raw_dir, warehouse_dir)
    )


def cohort_detail(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    since: date = FIRST_COHORT,
) -> DataFrame:
    """Return size, lifetime value and segment mix for each cohort and state."""
    return cohorts.get_cohort_detail(
        Warehouse(spark, raw_dir, warehouse_dir).frame("mart_customer_cohorts"), since
    )


def cohort_summary(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    since: date = FIRST_COHORT,
) -> DataFrame:
    """Aggregate monthly cohorts across all states and rank them by lifetime value."""
    return cohorts.summary(
        Warehouse(spark, raw_dir, warehouse_dir).frame("mart_customer_cohorts"), since
    )


def top_ltv_cohorts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, count: int = 5
) -> DataFrame:
    """List the cohorts with the highest lifetime value."""
    top_cohorts = cohort_summary(spark, raw_dir, warehouse_dir).where(
        F.col("ltv_rank") <= count
    )
    return top_cohorts.select(
        "ltv_rank", "cohort_month_name", "customer_ltv", "cohort_size"
    ).orderBy("ltv_rank")


def retention_heatmap(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    since: date = FIRST_COHORT,
    state: str | None = None,
) -> DataFrame:
    """Pivot retention by cohort (rows) and age in months (columns)."""
    return cohorts.build_retention_heatmap(
        Warehouse(spark, raw_dir, warehouse_dir).frame("mart_customer_retention"),
        since,
        state,
    )


def retention_curves(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    first_cohort: date = FIRST_COHORT,
    last_cohort: date = LAST_CURVE_COHORT,
) -> DataFrame:
    """Return the average retention curve for a range of cohorts."""
    retention = Warehouse(spark, raw_dir, warehouse_dir).frame(
        "mart_customer_retention"
    )
    return cohorts.compute_retention_curve(retention, first_cohort, last_cohort)


def cohort_cumulative_revenue(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    first_cohort: date = FIRST_COHORT,
    last_cohort: date = LAST_REVENUE_COHORT,
) -> DataFrame:
    """Return cumulative revenue per acquired customer over the first year for a range of cohorts."""
    retention = Warehouse(spark, raw_dir, warehouse_dir).frame(
        "mart_customer_retention"
    )
    return cohorts.compute_cumulative_revenue(retention, first_cohort, last_cohort)


def cohort_recommendations(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive the top cohort, a lifetime value target and recommended campaigns from the cohort reports."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return cohorts.recommendations(
        cohorts.summary(warehouse.frame("mart_customer_cohorts"), FIRST_COHORT),
        cohorts.compute_retention_curve(
            warehouse.frame("mart_customer_retention"), FIRST_COHORT, LAST_CURVE_COHORT
        ),
    )


def person_retention(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure retention by person, so that a buyer who returns under a new account isn't counted as churned."""
    return cohorts.compute_person_retention(
        *_load_fact_and_customers(spark, raw_dir, warehouse_dir)
    )


def second_purchase_conversion(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
) -> DataFrame:
    """Return conversion rates and days to second purchase by first-purchase week, for timing win-back campaigns."""
    return conversion.compute_second_purchase_conversion(
        *_load_fact_and_customers(spark, raw_dir, warehouse_dir), as_of
    )


def data_health(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score the orders fact table on each type of data quality issue."""
    return operations.compute_data_health(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def dq_issue_breakdown(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orders with inconsistent delivery data, mismatched payments or no review."""
    return operations.count_data_quality_issues(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def delivery_buckets(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize review scores by delivery time bucket to show the impact of slow deliveries."""
    return operations.summarize_reviews_by_delivery_time(
        Warehouse(spark, raw_dir, warehouse_dir).frame("fact_orders")
    )


def delivery_days_percentiles(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery time in each state."""
    return operations.estimate_delivery_percentiles(
        *_load_fact_and_customers(spark, raw_dir, warehouse_dir)
    )


def delivery_distance(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize delivery time and late delivery rate by seller-to-customer distance."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fact_orders, order_items, geolocation = warehouse.frames(
        "fact_orders", "stg_order_items", "geolocation_raw"
    )
    dim_customer = warehouse.attributes("dim_customer")
    dim_seller = warehouse.attributes("dim_seller")
    return operations.summarize_delivery_by_distance(
        fact_orders, order_items, dim_customer, dim_seller, geolocation
    )


def _load_basket_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.build_basket_items(
        *Warehouse(spark, raw_dir).frames(
            "stg_orders", "stg_order_items", "stg_products"
        )
    )


def bought_together(spark: SparkSession, raw_dir: str, count: int = 5) -> DataFrame:
    """List the products most often bought with each product, for cross-selling at checkout."""
    return baskets.get_top_copurchased_products(
        _load_basket_items(spark, raw_dir), count
    )


def product_bundle_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group products connected directly or transitively by repeated co-purchases."""
    return baskets.find_product_components(_load_basket_items(spark, raw_dir))


def category_bundles(
    spark: SparkSession,
    raw_dir: str,
    max_size: int = 4,
    min_orders: int = 3,
    support_denominator: int = 2000,
) -> DataFrame:
    """List the sets of categories that are ordered together often enough to be sold as a bundle."""
    return baskets.find_frequent_category_sets(
        _load_basket_items(spark, raw_dir), max_size, min_orders, support_denominator
    )

"""The customer, product, seller and date dimensions. They hold current state only, with no history (SCD Type 1)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    at_least,
    money_avg,
    money_sum,
    month_label,
    quarter_label,
    sunday_week,
    surrogate_key,
    utc_day,
)
from tallyhouse.models import status
from tallyhouse.models.review_figures import aggregate_review_metrics
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.settings import Period

# Labels keyed by the minimum number of orders (customers) or order lines (products and sellers).
CUSTOMER_SEGMENTS = {3: "loyal", 2: "repeat", 1: "one_time"}
PRODUCT_TIERS = {100: "best_seller", 50: "popular", 10: "moderate", 1: "low_volume"}
SELLER_TIERS = {
    100: "high_volume",
    50: "medium_volume",
    10: "low_volume",
    1: "occasional",
}


def _with_surrogate_key(dimension: DataFrame, entity: str) -> DataFrame:
    """Add the surrogate key, and order the columns: keys, then attributes and metrics, then quality flags."""
    natural_key = f"{entity}_id"
    non_key_cols = sorted(
        dimension.drop(natural_key).columns, key=lambda name: name.startswith("has_")
    )
    return dimension.select(
        natural_key, surrogate_key(natural_key).alias(f"{entity}_key"), *non_key_cols
    )


def customer(customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per customer account, with lifetime metrics over orders of any status and a loyalty segment."""
    order_metrics = orders.groupBy("customer_id").agg(
        *alias_columns(
            total_orders=F.count("*"),
            first_order_date=F.min("order_purchase_timestamp"),
            last_order_date=F.max("order_purchase_timestamp"),
            avg_delivery_days=F.avg("delivery_days"),
            delivered_orders=F.count_if(status.is_delivered()),
            canceled_orders=F.count_if(status.is_canceled()),
        )
    )
    review_metrics = (
        skew_join(reviews, orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                avg_review_score=F.avg("review_score"),
                total_reviews=F.count_distinct("review_id"),
            )
        )
    )
    return (
        customers.join(order_metrics, "customer_id", "left")
        .join(review_metrics, "customer_id", "left")
        .fillna(
            0, ["total_orders", "delivered_orders", "canceled_orders", "total_reviews"]
        )
        .withColumn(
            "customer_segment", at_least("total_orders", CUSTOMER_SEGMENTS, "unknown")
        )
        .transform(_with_surrogate_key, "customer")
    )


def product(products: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per product, with lifetime metrics over all its order lines and a sales tier."""
    sales_metrics = lines.groupBy("product_id").agg(
        *alias_columns(
            total_orders=F.count_distinct("order_id"),
            total_items_sold=F.count("*"),
            total_revenue=money_sum("price"),
            avg_price=money_avg("price"),
            min_price=F.min("price"),
            max_price=F.max("price"),
            total_freight=money_sum("freight_value"),
        )
    )
    review_metrics = aggregate_review_metrics(lines, reviews, "product_id").select(
        "product_id", "avg_review_score", "total_reviews"
    )
    return (
        products.join(sales_metrics, "product_id", "left")
        .join(review_metrics, "product_id", "left")
        .fillna(
            0,
            [
                "total_orders",
                "total_items_sold",
                "total_revenue",
                "total_freight",
                "total_reviews",
            ],
        )
        .withColumn(
            "sales_tier", at_least("total_items_sold", PRODUCT_TIERS, "no_sales")
        )
        .transform(_with_surrogate_key, "product")
    )


def seller(sellers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per seller, with lifetime metrics over all their order lines and a volume tier."""
    sales_metrics = lines.groupBy("seller_id").agg(
        *alias_columns(
            total_orders=F.count_distinct("order_id"),
            total_items_sold=F.count("*"),
            total_revenue=money_sum("price"),
            avg_item_price=money_avg("price"),
            total_freight=money_sum("freight_value"),
            unique_products_sold=F.count_distinct("product_id"),
        )
    )
    return (
        sellers.join(sales_metrics, "seller_id", "left")
        .fillna(
            0,
            [
                "total_orders",
                "total_items_sold",
                "total_revenue",
                "total_freight",
                "unique_products_sold",
            ],
        )
        .withColumn(
            "seller_tier", at_least("total_items_sold", SELLER_TIERS, "no_sales")
        )
        .transform(_with_surrogate_key, "seller")
    )


def calendar(orders: DataFrame, period: Period) -> DataFrame:
    """Return one row per day of the period, with its order count so that gaps in the extract are visible."""
    offsets = orders.sparkSession.range(
        0, (period.end - period.start).days, numPartitions=1
    )
    days = offsets.select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("date_day")
    )
    daily_counts = orders.groupBy(
        utc_day("order_purchase_timestamp").alias("date_day")
    ).count()
    day = F.col("date_day")
    columns = alias_columns(
        date_key=surrogate_key(day),
        date_day=day,
        **day_attributes(day),
        total_orders=F.col("count"),
    )
    return days.join(daily_counts, "date_day", "left").fillna(0).select(columns)


def is_within(day: Column, period: Period) -> Column:
    return (day >= period.start) & (day < period.end)


def day_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension attributes for `day`. Weeks start on Sunday, which is day 1."""
    date_parts = {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "week_of_year": sunday_week(day),
        "day_of_week": F.dayofweek(day),
        "day_of_year": F.dayofyear(day),
        "day_of_month": F.dayofmonth(day),
    }
    is_weekend = F.weekday(day) >= 5
    return {name: part.cast("long") for name, part in date_parts.items()} | {
        "month_name": F.date_format(day, "MMMM"),
        "month_name_short": F.date_format(day, "MMM"),
        "day_name": F.date_format(day, "EEEE"),
        "day_name_short": F.date_format(day, "EEE"),
        "year_month": month_label(day),
        "year_quarter": quarter_label(day),
        "is_weekend": is_weekend,
        "is_weekday": ~is_weekend,
        "is_month_start": day == F.trunc(day, "month"),
        "is_month_end": day == F.last_day(day),
        "previous_day": F.date_sub(day, 1),
        "next_day": F.date_add(day, 1),
        "same_day_last_week": F.date_sub(day, 7),
        "same_day_last_month": F.add_months(day, -1),
        "same_day_last_year": F.add_months(day, -12),
    }


def with_category(
    lines: DataFrame, products: DataFrame, output_col: str = "product_category"
) -> DataFrame:
    """Add the product category to order lines as `output_col`, dropping lines with no matching product."""
    categories = products.select(
        "product_id", F.col("product_category_name_en").alias(output_col)
    )
    return skew_join(lines, categories, "product_id")


def with_customer(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Add the given customer attributes to orders, dropping orders with no matching customer."""
    return skew_join(
        orders, customers.select("customer_id", *attributes), "customer_id"
    )

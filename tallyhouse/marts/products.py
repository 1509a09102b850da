"""Monthly product performance by seller state and seller tier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    below,
    cents,
    growth_pct,
    money_avg,
    money_sum,
    month_label,
    percent,
    ratio,
    settled,
)
from tallyhouse.marts.buyers import (
    buyer_count_aggregates,
    is_first_in_group,
    join_orders,
)
from tallyhouse.models import status
from tallyhouse.models.staging import SENTIMENTS
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import Ranking, with_row_numbers

GRAIN = ("month_date", "product_id", "seller_state", "seller_tier")

# Weight class labels, keyed by exclusive upper bound in grams.
WEIGHT_CLASSES = {500: "light", 2000: "medium", 10000: "heavy"}


def monthly_figures(
    fact: DataFrame, lines: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate sales, review and delivery metrics by `GRAIN`, excluding canceled orders and unknown products.

    `total_items_sold` sums `order_item_id` (the line's position in its order) rather than counting lines. Product
    attributes are joined after aggregation, when even a best seller has only a few rows. Groups are small, so
    repartitioning the raw lines once shuffles less data than their partial aggregates would.
    """
    orders = (
        status.filter_dated_orders(fact)
        .where(status.is_not_canceled())
        .select(
            "order_id",
            "customer_id",
            F.trunc("order_purchase_date", "month").alias("month_date"),
            "review_score",
            "review_sentiment",
            "delivery_days",
            "is_delivered",
            "is_on_time_delivery",
        )
    )
    seller_attributes = sellers.select("seller_id", "seller_state", "seller_tier")
    sales = join_orders(
        skew_join(lines, seller_attributes, "seller_id", "left"), orders, GRAIN
    ).repartition(*GRAIN)
    sales = sales.withColumn(
        "counts_seller",
        is_first_in_group(*GRAIN, "seller_id") & F.isnotnull("seller_id"),
    )
    metrics = sales.groupBy(*GRAIN).agg(
        *alias_columns(
            unique_sellers=F.count_if("counts_seller"),
            total_revenue=money_sum("total_item_value"),
            avg_item_value=money_avg("total_item_value"),
            total_price=money_sum("price"),
            total_freight=money_sum("freight_value"),
            total_items_sold=F.sum("order_item_id"),
            avg_items_per_order=F.avg("order_item_id"),
            avg_review_score=F.avg("review_score"),
            **{
                f"{sentiment}_reviews": F.count_if(
                    F.col("review_sentiment") == sentiment
                )
                for sentiment in SENTIMENTS
            },
            avg_delivery_days=F.avg("delivery_days"),
            on_time_deliveries=F.count_if("is_on_time_delivery"),
            delivered_orders=F.count_if("is_delivered"),
        ),
        *buyer_count_aggregates(),
    )
    product_attributes = products.select(
        "product_id",
        F.col("product_category_name_en").alias("product_category"),
        "product_category_name_pt",
        "sales_tier",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_volume_cm3",
        below("product_weight_g", WEIGHT_CLASSES, "very_heavy").alias(
            "weight_category"
        ),
    )
    return metrics.join(product_attributes, "product_id").withColumns(
        {
            "year": F.year("month_date").cast("long"),
            "month": F.month("month_date").cast("long"),
            "month_name": month_label("month_date"),
            "revenue_per_customer": ratio("total_revenue", "unique_customers"),
            "freight_pct": percent(cents("total_freight"), cents("total_revenue")),
            "positive_review_pct": percent("positive_reviews", "total_orders"),
            "negative_review_pct": percent("negative_reviews", "total_orders"),
            "on_time_delivery_pct": percent("on_time_deliveries", "delivered_orders"),
            "items_per_order": ratio("total_items_sold", "total_orders"),
        }
    )


def ranking_order(*metrics: Column) -> list[Column | str]:
    """Return sort keys for ranking within a month: `metrics` descending with nulls last, ties broken by the grain."""
    return [*(metric.desc() for metric in metrics), *GRAIN[1:]]


def performance(monthly_metrics: DataFrame) -> DataFrame:
    """Add ranks within each month and category, and growth relative to the product's previous row."""
    revenue = cents("total_revenue")
    order_count = F.col("total_orders")
    category_keys = ("month_date", "product_category")
    # Compute growth before ranking, while the rows are still partitioned by product.
    product_window = Window.partitionBy("product_id").orderBy(
        "month_date", "seller_state", "seller_tier"
    )
    growth_columns = {
        "mom_revenue_growth_pct": growth_pct(
            revenue, F.lag(revenue).over(product_window)
        ),
        "mom_orders_growth_pct": growth_pct(
            order_count, F.lag(order_count).over(product_window)
        ),
    }
    ranked = with_row_numbers(
        monthly_metrics.withColumns(growth_columns),
        {
            "category_revenue_rank": Ranking(ranking_order(revenue), category_keys),
            "category_orders_rank": Ranking(ranking_order(order_count), category_keys),
            "category_rating_rank": Ranking(
                ranking_order(settled("avg_review_score"), order_count), category_keys
            ),
            "overall_revenue_rank": Ranking(ranking_order(revenue), ["month_date"]),
        },
    )
    return ranked.select(*ranked.drop(*growth_columns).columns, *growth_columns)

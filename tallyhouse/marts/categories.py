"""Product category performance metrics and strategy recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    at_least,
    cents,
    first_match,
    holds,
    money_avg,
    money_sum,
    percent,
    ratio,
    settled,
)
from tallyhouse.marts.buyers import buyer_count_aggregates, join_orders
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_category
from tallyhouse.models.review_figures import aggregate_review_metrics
from tallyhouse.models.staging import UNCATEGORIZED
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import Ranking, with_row_numbers

# Tier labels keyed by minimum percentage of total revenue.
STRATEGIC_TIERS = {10: "Core Category", 5: "Growth Category", 2: "Emerging Category"}


def performance(
    lines: DataFrame, products: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per category with sales: volume, shares, review metrics, ranks and strategy labels.

    Inputs are staging tables, so orders from unknown customers are included. Review metrics cover all of the
    category's order lines, regardless of order status.
    """
    categorized_lines = with_category(lines, products, "category")
    fulfillable_orders = orders.where(status.is_fulfillable()).select(
        "order_id", "customer_id"
    )
    sales = _aggregate_category_sales(
        join_orders(categorized_lines, fulfillable_orders, ["category"])
    )
    revenue = cents("total_revenue")
    ranked = with_row_numbers(
        sales.join(
            aggregate_review_metrics(categorized_lines, reviews, "category"),
            "category",
            "left",
        ),
        {
            "revenue_rank": Ranking([revenue.desc(), "category"]),
            "order_rank": Ranking([F.desc("total_orders"), "category"]),
            "satisfaction_rank": Ranking([F.desc("avg_review_score"), "category"]),
        },
    )
    metrics = ranked.withColumns(
        {
            "category_pt": F.when(
                F.col("category") != UNCATEGORIZED, F.col("category")
            ),
            "revenue_share_pct": percent(revenue, ranked.agg(F.sum(revenue)).scalar()),
            "order_share_pct": percent(
                "total_orders", ranked.agg(F.sum("total_orders")).scalar()
            ),
            "orders_per_customer": ratio("total_orders", "unique_customers"),
            "revenue_per_customer": ratio("total_revenue", "unique_customers"),
            "products_per_seller": ratio("unique_products", "unique_sellers"),
        }
    )
    return metrics.withColumns(strategy_labels())


def _aggregate_category_sales(order_lines: DataFrame) -> DataFrame:
    """Compute product, seller, sales and buyer metrics per category in one aggregation, so lines are joined once."""
    return order_lines.groupBy("category").agg(
        *alias_columns(
            unique_products=F.count_distinct("product_id"),
            unique_sellers=F.count_distinct("seller_id"),
            total_revenue=money_sum("price"),
            avg_product_price=money_avg("price"),
            total_freight=money_sum("freight_value"),
            avg_freight_per_item=money_avg("freight_value"),
        ),
        *buyer_count_aggregates(),
    )


def strategy_labels() -> dict[str, Column]:
    """Return the category tier, performance status, opportunity and risk columns, using the agreed thresholds."""
    revenue_share = F.col("revenue_share_pct")
    review_score = F.col("avg_review_score")
    seller_count = F.col("unique_sellers")
    avg_price = F.col("avg_product_price")
    negative_review_pct = F.col("negative_review_pct")
    performance_rules = [
        ((review_score >= 4) & (revenue_share >= 5), "Star Performer"),
        ((review_score >= 3.8) & (revenue_share >= 2), "Solid Performer"),
        ((review_score < 3.5) | (negative_review_pct > 20), "Needs Improvement"),
        (revenue_share < 1, "Under Development"),
    ]
    opportunity_rules = [
        (
            (F.col("unique_customers") > 1000) & (F.col("orders_per_customer") < 1.5),
            "High Repeat Potential",
        ),
        (
            (avg_price < 50) & (F.col("revenue_per_customer") < 100),
            "Upsell Opportunity",
        ),
        ((seller_count < 5) & (F.col("total_orders") > 500), "Expand Seller Base"),
        (
            (F.col("positive_review_pct") > 80) & (revenue_share < 3),
            "Marketing Opportunity",
        ),
    ]
    return {
        "strategic_tier": at_least(revenue_share, STRATEGIC_TIERS, "Niche Category"),
        "performance_status": first_match(performance_rules, "Stable"),
        "opportunity": first_match(opportunity_rules, "Optimize Operations"),
        "supplier_concentration_risk": seller_count < 3,
        "quality_risk": holds(negative_review_pct > 15),
        "logistics_risk": holds(
            settled(F.col("avg_freight_per_item") - avg_price * 0.3) > 0
        ),
    }

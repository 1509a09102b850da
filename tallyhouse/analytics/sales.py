"""Sales analytics by product, category, state, seller and payment type."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    cents,
    money_avg,
    money_sum,
    or_zero,
    percent,
    weighted_avg,
)
from tallyhouse.marts.products import ranking_order
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_category, with_customer
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import Ranking, summary_total, top_n, top_n_per_group


def _count_lines_by_order_and_category(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    return (
        with_category(order_lines, products)
        .groupBy("order_id", "product_category")
        .agg(F.count("*").alias("lines"))
    )


def get_top_categories(
    fact: DataFrame, order_lines: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` categories by delivered revenue. An order's full value counts toward each of its categories."""
    category_totals = (
        _count_lines_by_order_and_category(order_lines, products)
        .join(fact.where(status.is_delivered()), "order_id")
        .groupBy(F.col("product_category").alias("category"))
        .agg(
            *alias_columns(
                orders=F.count("*"),
                revenue=money_sum("total_order_value"),
                avg_order_value=money_avg("total_order_value"),
            )
        )
    )
    return top_n(category_totals, n, F.desc("revenue"), "category")


def aggregate_by_month_category_and_state(
    fact: DataFrame, customers: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered orders directly from the star schema. Order value and review score count once per line."""
    orders = fact.where(status.is_delivered()).join(
        _count_lines_by_order_and_category(order_lines, products), "order_id"
    )
    return (
        with_customer(orders, customers, "customer_state")
        .groupBy(
            F.trunc("order_purchase_date", "month").alias("month_date"),
            "product_category",
            "customer_state",
        )
        .agg(
            *alias_columns(
                orders=F.count("*"),
                revenue=F.sum(cents("total_order_value") * F.col("lines")) / 100,
                avg_review=weighted_avg("review_score", "lines"),
            )
        )
    )


def aggregate_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate delivered orders and revenue by customer state, ranked by revenue."""
    return (
        with_customer(fact.where(status.is_delivered()), customers, "customer_state")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            *alias_columns(orders=F.count("*"), revenue=money_sum("total_order_value"))
        )
        .withColumn(
            "rank", Ranking([F.desc("revenue"), F.asc_nulls_last("state")]).by_window()
        )
        .orderBy("rank")
    )


def aggregate_by_english_category(
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    translations: DataFrame,
) -> DataFrame:
    """Aggregate the lines of fulfillable orders by English category name, falling back to the original name.

    Translations are deduplicated to the alphabetically first name per category to prevent join fan-out.
    """
    deduped_translations = translations.groupBy(
        F.col("product_category_name").alias("product_category_name_pt")
    ).agg(F.min("product_category_name_english").alias("english"))
    product_categories = skew_join(
        products, deduped_translations, "product_category_name_pt", "left"
    ).select(
        "product_id",
        *alias_columns(
            category_en=F.coalesce("english", "product_category_name_en"),
            is_translated=F.isnotnull("english"),
        ),
    )
    fulfillable_lines = skew_join(
        order_lines, orders.where(status.is_fulfillable()), "order_id", "left_semi"
    )
    return (
        skew_join(fulfillable_lines, product_categories, "product_id")
        .groupBy("category_en")
        .agg(
            *alias_columns(
                total_orders=F.count_distinct("order_id"),
                total_lines=F.count("*"),
                total_revenue=or_zero(money_sum("price")),
                is_translated=F.bool_or("is_translated"),
            )
        )
    )


def compute_payment_mix(fact: DataFrame, n: int) -> DataFrame:
    """Return the `n` most common payment type combinations among delivered orders."""
    combinations = (
        fact.where(status.is_delivered() & F.isnotnull("payment_types"))
        .groupBy("payment_types")
        .agg(
            *alias_columns(
                orders=F.count("*"),
                total_paid=money_sum("total_payment_value"),
                avg_installments=F.avg("max_installments"),
            )
        )
    )
    return top_n(combinations, n, F.desc("orders"), "payment_types")


def get_top_sellers(sellers: DataFrame, n: int) -> DataFrame:
    """Return the top `n` sellers by revenue, excluding sellers with no orders."""
    active_sellers = sellers.where(F.col("total_orders") > 0).select(
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        "total_revenue",
        "unique_products_sold",
        "seller_tier",
    )
    return top_n(active_sellers, n, F.desc("total_revenue"), "seller_id")


def count_sellers_by_tier(sellers: DataFrame) -> DataFrame:
    """Count the sellers in each volume tier."""
    return sellers.groupBy("seller_tier").agg(F.count("*").alias("sellers"))


def rank_states_by_revenue(daily_sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the daily mart's top `n` states by revenue, with the top 3's share of the top-`n` total."""
    state_totals = daily_sales.groupBy("customer_state").agg(
        *alias_columns(
            orders=F.sum("total_orders"),
            revenue=money_sum("total_revenue"),
            cities=F.count_distinct("customer_city"),
        )
    )
    return _rank_by_revenue(state_totals, "customer_state", n)


def rank_categories_by_revenue(product_months: DataFrame, n: int = 15) -> DataFrame:
    """Return the product mart's top `n` categories by revenue, with the top 3's share of the top-`n` total."""
    category_totals = product_months.groupBy("product_category").agg(
        *alias_columns(
            orders=F.sum("total_orders"),
            revenue=money_sum("total_revenue"),
            avg_rating=F.avg("avg_review_score"),
        )
    )
    return _rank_by_revenue(category_totals, "product_category", n)


def _rank_by_revenue(totals: DataFrame, group_col: str, n: int) -> DataFrame:
    revenue_cents = cents("revenue")
    top3_cents = summary_total(F.when(F.col("rank") <= 3, revenue_cents))
    ranked = top_n(totals, n, F.desc("revenue"), F.asc_nulls_last(group_col))
    return ranked.withColumn(
        "top3_share_pct", percent(top3_cents, summary_total(revenue_cents))
    )


def get_top_products(product_months: DataFrame, month: date, n: int) -> DataFrame:
    """Return each category's top `n` product mart rows by revenue in `month`. A product has one row per seller type."""
    month_rows = product_months.where(F.col("month_date") == month.replace(day=1))
    revenue_ranking = Ranking(
        ranking_order(F.col("total_revenue")), ["product_category"]
    )
    top_products = top_n_per_group(
        month_rows, n, revenue_ranking, "category_revenue_rank"
    )
    return top_products.select(
        "product_category", "category_revenue_rank", "product_id", "total_revenue"
    )

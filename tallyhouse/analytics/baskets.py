"""Market basket analysis for cross-selling and bundles. A basket holds the known products of a fulfillable order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ratio
from tallyhouse.models import status
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import find_links
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.itemsets import count_distinct_baskets, find_frequent_itemsets
from tallyhouse.operators.joins import skew_join


def build_basket_items(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per basket line item: `basket` (order id), `item` (product id) and `label` (nullable category)."""
    fulfillable_items = skew_join(
        order_items, orders.where(status.is_fulfillable()), "order_id", "left_semi"
    )
    matched_items = skew_join(fulfillable_items, products, "product_id")
    return matched_items.select(
        "order_id", "product_id", "product_category_name_pt"
    ).toDF("basket", "item", "label")


def get_top_copurchased_products(basket_items: DataFrame, count: int) -> DataFrame:
    """Return each product's top `count` co-purchased products, among pairs that share at least two baskets.

    `confidence` is the fraction of the product's baskets that also contain the partner. `lift` is the confidence
    divided by the partner's support (the fraction of all baskets that contain it).
    """
    links = find_links(basket_items)
    total_baskets = links.held.agg(F.count_distinct("basket")).scalar()
    item_counts = links.items.select("item", "baskets")
    pairs = links.top_partners(count).join(item_counts, "item")
    pairs = skew_join(pairs, item_counts.toDF("partner", "reach"), "partner")
    confidence = ratio("together", "baskets")
    return pairs.select(
        F.col("item").alias("product_id"),
        "rank",
        *alias_columns(
            partner_id=F.col("partner"),
            orders_together=F.col("together"),
            confidence=confidence,
            lift=ratio(confidence * total_baskets, "reach"),
        ),
    )


def find_product_components(basket_items: DataFrame) -> DataFrame:
    """Find connected components of the co-purchase graph, whose edges link products sharing at least two baskets."""
    links = find_links(basket_items).computed()
    components = connected_components(links.spanning_edges()).withColumnRenamed(
        "node", "item"
    )
    members = links.counts().join(components, "item")
    component_stats = members.groupBy("component").agg(
        *alias_columns(group_id=F.min("item"), group_size=F.count("*"))
    )
    members_with_stats = skew_join(members, component_stats, "component")
    return members_with_stats.select(
        F.col("item").alias("product_id"), "group_id", "group_size", "links"
    )


def find_frequent_category_sets(
    basket_items: DataFrame, max_size: int, min_orders: int, support_denominator: int
) -> DataFrame:
    """Find sets of 2 to `max_size` categories with at least `min_orders` baskets and 1/`support_denominator` support."""
    baskets = count_distinct_baskets(basket_items.dropna(subset="label"))
    total_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets,
        max(min_orders, math.ceil(total_baskets / support_denominator)),
        max_size,
    )
    return itemsets.where(F.size("itemset") >= 2).select(
        alias_columns(
            bundle=F.array_join("itemset", " + "),
            bundle_size=F.size("itemset").cast("long"),
            orders=F.col("baskets"),
            support=ratio("baskets", F.lit(total_baskets)),
        )
    )

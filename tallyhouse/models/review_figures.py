"""Attribute order-level reviews to the products or categories in each order.

Joining every line to every review of its order would fan out quadratically for bulk orders. Instead, both sides are
pre-aggregated per order and the counts are multiplied. Distinct review counts are also additive across orders,
except for the few review ids shared by several orders. To deduplicate these, each is assigned a primary order
(`home`). It counts for a product through a secondary order only if the primary order doesn't contain that product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import percent, ratio, set_digest
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join


def aggregate_review_metrics(
    lines: DataFrame, reviews: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate review metrics by `group_col` of `lines`, weighting scores and percentages by order line count."""
    score = F.col("review_score")
    aggregates = {
        "rows": F.count("*"),
        "scored": F.count(score),
        "points": F.sum(score),
        "positive": F.count_if(score >= 4),
        "negative": F.count_if(score <= 2),
    }
    # On secondary orders, all reviews shared by exactly the same set of orders collapse into one group (`party`).
    shared_group = F.when(F.col("order_id") != F.col("home"), F.col("order_set")).alias(
        "party"
    )
    review_counts = (
        skew_join(reviews, _find_shared_review_ids(reviews), "review_id", "left")
        .repartition("order_id")
        .groupBy("order_id", "home", shared_group)
        .agg(*alias_columns(ids=F.count_distinct("review_id"), **aggregates))
    )
    # Both sides are partitioned by order_id before aggregating, so the join needs no further shuffle.
    grouped_lines = lines.repartition("order_id").groupBy("order_id", group_col)
    line_counts = grouped_lines.agg(F.count("*").cast("double").alias("lines"))

    is_primary = F.isnull("party")
    deduplicated_count = F.when(is_primary, F.sum("ids")).otherwise(F.max("ids"))
    primary_or_secondary_count = F.coalesce(
        F.sum(F.when(is_primary, F.col("ids"))), F.sum("ids")
    )
    return (
        line_counts.join(review_counts, "order_id")
        .groupBy(group_col, "home", "party")
        .agg(
            deduplicated_count.alias("ids"),
            *(F.sum(F.col(name) * F.col("lines")).alias(name) for name in aggregates)
        )
        .groupBy(group_col, "home")
        .agg(
            primary_or_secondary_count.alias("ids"),
            *(F.sum(name).alias(name) for name in aggregates)
        )
        .groupBy(group_col)
        .agg(
            *alias_columns(
                avg_review_score=ratio(F.sum("points"), F.sum("scored")),
                total_reviews=F.sum("ids"),
                positive_review_pct=percent(F.sum("positive"), F.sum("rows")),
                negative_review_pct=percent(F.sum("negative"), F.sum("rows")),
            )
        )
    )


def _find_shared_review_ids(reviews: DataFrame) -> DataFrame:
    """Return review ids shared by several orders, with a digest of those orders (`order_set`) and a primary order.

    The primary order (`home`) is the one with the most shared review ids.
    """
    order_hash = F.xxhash64("order_id")
    shared_ids = (
        reviews.groupBy("review_id")
        .agg((F.min(order_hash) != F.max(order_hash)).alias("is_shared"))
        .where("is_shared")
    )
    review_order_pairs = (
        skew_join(reviews, shared_ids, "review_id")
        .select("review_id", "order_id")
        .distinct()
    )
    return (
        skew_join(
            review_order_pairs,
            review_order_pairs.groupBy("order_id").count(),
            "order_id",
        )
        .groupBy("review_id")
        .agg(
            *alias_columns(
                order_set=set_digest("order_id"),
                home=F.max(F.struct("count", "order_id"))["order_id"],
            )
        )
    )

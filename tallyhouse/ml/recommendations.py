"""Item-to-item product recommendations based on consecutive purchases.

Each purchase is linked to the same customer's next one. Compared with linking all pairs, this keeps the cost linear
in history length, even for resellers, and is as accurate on held-out purchases. No links are pruned.
A candidate's score is its strongest link to any product the customer has purchased. A customer's top N candidates
are therefore among the first N unpurchased neighbours of some purchased product, so the scan can stop there.
Any remaining slots are filled from the global popularity ranking.

Customer and product ids are replaced by integer indexes until the end, because the ids would dominate shuffle size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.ml.fitted import Fitted, Quality
from tallyhouse.models import status
from tallyhouse.operators.frames import alias_columns, explode_records
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import Ranking, top_n_per_group, with_row_numbers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

CUSTOMER_PRODUCT_KEY = ["customer", "product"]

# Weights are fixed-point with six decimal places, so sums and ties are deterministic.
SCORE_SCALE = 1_000_000

# Rankings are scanned in blocks of this many positions, to spread a reseller's scan across many tasks.
PLACES_PER_BLOCK = 1000

# Histories of up to this many products are collected into one row, so candidates are filtered before the shuffle.
SHORT_HISTORY = 20

# The `list` id of the global popularity ranking. Neighbour lists use their product's index, starting at 1.
BEST_SELLERS_LIST_ID = 0


def fit(
    fact: DataFrame, lines: DataFrame, products: DataFrame, cut_off: date, top_n: int
) -> Fitted:
    """Train on purchases through `cut_off` and recommend `top_n` unpurchased products to each of those buyers."""
    # Index products in id order, so ties are broken by product id.
    index_spec = {"product": Ranking(["product_id"])}
    product_index = materialize(
        with_row_numbers(products.select("product_id").distinct(), index_spec)
    )
    buyers, purchases = _get_buyers_and_purchases(
        fact, skew_join(lines, product_index, "product_id"), cut_off
    )
    history = purchases.where("is_history")
    neighbours = _score_neighbours(history)
    popularity = _score_best_sellers(history)

    is_short = F.col("owned") <= SHORT_HISTORY
    short_recs, short_baseline = _recommend_for_short_histories(
        history.where(is_short), neighbours, popularity, top_n
    )
    long_recs, long_baseline = _recommend_for_long_histories(
        history.where(~is_short), neighbours, popularity, top_n
    )
    predictions = materialize(short_recs.unionByName(long_recs).drop("score"))

    def count_converted_customers(recommendations: DataFrame) -> float:
        hits = recommendations.join(
            purchases.where(~F.col("is_history")), CUSTOMER_PRODUCT_KEY
        )
        return float(hits.select("customer").distinct().count())

    def with_product_id(df: DataFrame, index_col: str = "product") -> DataFrame:
        return skew_join(
            df, product_index.toDF(f"{index_col}_id", index_col), index_col
        )

    conversions = run_concurrently(
        fact.sparkSession,
        count_converted_customers,
        [predictions, short_baseline.unionByName(long_baseline)],
    )
    neighbours_with_ids = with_product_id(with_product_id(neighbours), "list")
    return Fitted(
        with_product_id(predictions)
        .join(buyers, "customer")
        .select("customer_id", "rank", "product_id"),
        {
            "neighbours": neighbours_with_ids.select(
                F.col("list_id").alias("list"), "place", "product_id", "score"
            ),
            "popularity": with_product_id(popularity).selectExpr(
                "product_id", "buyers", "place", "'' as list", "score"
            ),
        },
        [
            Quality(
                "customers who went on to buy an offer, against offering the best sellers",
                *conversions,
            )
        ],
    )


def _get_buyers_and_purchases(
    fact: DataFrame, lines: DataFrame, cut_off: date
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed customers with a purchase history, and their `first` purchase of each product.

    `owned` is the number of distinct products the customer purchased through `cut_off`.
    """
    purchases = materialize(
        skew_join(
            lines,
            status.filter_dated_orders(fact).where(status.is_fulfillable()),
            "order_id",
        )
        .groupBy("customer_id", "product")
        .agg(
            F.min(F.struct("order_purchase_timestamp", "order_item_id")).alias("first"),
            F.bool_or(F.col("order_purchase_date") <= cut_off).alias("is_history"),
        )
    )
    product_counts = (
        purchases.where("is_history")
        .groupBy("customer_id")
        .agg(F.count("*").alias("owned"))
    )
    buyers = materialize(
        with_row_numbers(product_counts, {"customer": Ranking(["customer_id"])})
    )
    return buyers, materialize(
        skew_join(purchases, buyers, "customer_id").drop("customer_id")
    )


def _score_neighbours(history: DataFrame) -> DataFrame:
    """Rank the neighbours of each product (`list`) by their share of its link weight, down-weighting heavy buyers."""
    sequenced = with_row_numbers(
        history, {"step": Ranking(["first", "product"], ["customer"])}
    )
    next_purchases = sequenced.select(
        "customer",
        *alias_columns(step=F.col("step") - 1, next_product=F.col("product")),
    )
    product = F.col("product")
    next_product = F.col("next_product")
    links = (
        sequenced.join(next_purchases, ["customer", "step"])
        .select(
            explode_records(
                alias_columns(list=product, product=next_product),
                alias_columns(list=next_product, product=product),
            ),
            "owned",
        )
        .groupBy("list", "product")
        .agg(F.sum(F.rint(SCORE_SCALE / F.sqrt("owned"))).alias("weight"))
    )
    links = with_row_numbers(
        links, {"place": Ranking([F.desc("weight"), "product"], ["list"])}
    )
    total_weights = links.groupBy("list").agg(F.sum("weight").alias("total"))
    # Smooth the denominator by one unit so that a product's only link does not score 1.0.
    score = F.col("weight") / (F.col("total") + SCORE_SCALE)
    return materialize(
        skew_join(links, total_weights, "list").select(
            "list", "place", "product", score.alias("score")
        )
    )


def _score_best_sellers(history: DataFrame) -> DataFrame:
    """Rank all products by buyer count in a single `list`. Scores are negative, so they rank below any neighbour."""
    buyer_counts = history.groupBy("product").agg(F.count("*").alias("buyers"))
    ranked = with_row_numbers(
        buyer_counts, {"place": Ranking([F.desc("buyers"), "product"])}
    )
    return materialize(
        ranked.withColumns(
            {
                "list": F.lit(BEST_SELLERS_LIST_ID),
                "score": -F.col("place").cast("double"),
            }
        )
    )


def _recommend_for_short_histories(
    history: DataFrame, neighbours: DataFrame, popularity: DataFrame, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations and the best-seller baseline for customers with at most `SHORT_HISTORY` products."""

    def collect_top_candidates(rankings: DataFrame, *group_cols: str) -> DataFrame:
        sorted_candidates = F.sort_array(
            F.collect_list(F.struct("place", "product", "score"))
        )
        return (
            rankings.where(F.col("place") <= SHORT_HISTORY + top_n)
            .groupBy(*group_cols)
            .agg(sorted_candidates.alias("head"))
        )

    def is_unpurchased(candidate: Column) -> Column:
        return ~F.array_contains("products", candidate["product"])

    def select_top_unpurchased(df: DataFrame) -> DataFrame:
        return df.select(
            "customer", F.inline(F.slice(F.filter("head", is_unpurchased), 1, top_n))
        ).drop("place")

    customer_products = history.groupBy("customer").agg(
        F.collect_list("product").alias("products")
    )
    related = select_top_unpurchased(
        skew_join(
            customer_products.withColumn("list", F.explode("products")),
            collect_top_candidates(neighbours, "list"),
            "list",
        )
    )
    best_sellers = select_top_unpurchased(
        customer_products.withColumn(
            "head", collect_top_candidates(popularity).scalar()
        )
    )
    return _select_top_recommendations(
        related.union(best_sellers).repartition("customer"), top_n
    ), best_sellers.select(CUSTOMER_PRODUCT_KEY)


def _recommend_for_long_histories(
    history: DataFrame, neighbours: DataFrame, popularity: DataFrame, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations and the best-seller baseline without collecting a customer's history into one task."""
    neighbour_lists = history.select(
        "customer", "owned", F.col("product").alias("list")
    )
    related = _get_unpurchased_candidates(neighbour_lists, neighbours, history, top_n)
    best_seller_lists = (
        history.select("customer", "owned")
        .distinct()
        .withColumn("list", F.lit(BEST_SELLERS_LIST_ID))
    )
    best_sellers = materialize(
        _get_unpurchased_candidates(best_seller_lists, popularity, history, top_n)
    )
    return _select_top_recommendations(
        related.union(best_sellers), top_n
    ), _select_top_recommendations(best_sellers, top_n).select(CUSTOMER_PRODUCT_KEY)


def _get_unpurchased_candidates(
    customer_lists: DataFrame, rankings: DataFrame, history: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of the first `top_n` unpurchased products for each customer and `list` in `customer_lists`.

    The first `2 * top_n` positions are nearly always enough. Otherwise the scan extends to `owned + top_n`.
    """

    def lookup_unpurchased(positions: DataFrame) -> DataFrame:
        candidates = skew_join(
            positions.select("customer", "list", "place"), rankings, ["list", "place"]
        )
        return candidates.join(history, CUSTOMER_PRODUCT_KEY, "left_anti").select(
            *CUSTOMER_PRODUCT_KEY, "score", "list"
        )

    initial_candidates = materialize(
        lookup_unpurchased(
            customer_lists.withColumn(
                "place", F.explode(F.sequence(F.lit(1), F.lit(2 * top_n)))
            )
        )
    )
    filled = (
        initial_candidates.groupBy("customer", "list")
        .count()
        .where(F.col("count") >= top_n)
    )
    unfilled = customer_lists.where(F.col("owned") > top_n).join(
        filled, ["customer", "list"], "left_anti"
    )
    unfilled = skew_join(
        unfilled, rankings.groupBy("list").agg(F.count("*").alias("length")), "list"
    )
    scan_end = F.least("length", F.col("owned") + top_n)
    block_start = F.col("first")
    block_starts = F.explode(
        F.sequence(F.lit(2 * top_n + 1), scan_end, F.lit(PLACES_PER_BLOCK))
    )
    remaining_blocks = (
        unfilled.where(scan_end > 2 * top_n)
        .withColumn("first", block_starts)
        .hint("rebalance")
    )
    block_positions = F.explode(
        F.sequence(block_start, F.least(block_start + PLACES_PER_BLOCK - 1, scan_end))
    )
    return initial_candidates.union(
        lookup_unpurchased(remaining_blocks.withColumn("place", block_positions))
    ).drop("list")


def _select_top_recommendations(candidates: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's `top_n` highest-scoring products with their `rank`."""
    scored = candidates.groupBy(CUSTOMER_PRODUCT_KEY).agg(F.max("score").alias("score"))
    return top_n_per_group(
        scored, top_n, Ranking([F.desc("score"), "product"], ["customer"])
    )

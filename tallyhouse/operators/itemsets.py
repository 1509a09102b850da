"""Size-limited frequent itemset mining over low-cardinality labels, such as product categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.sources.scratch import materialize


def count_distinct_baskets(basket_labels: DataFrame) -> DataFrame:
    """Aggregate (`basket`, `label`) rows into distinct sorted `labels` sets, with their basket counts as `copies`.

    Set size is bounded by label cardinality, regardless of how many rows a basket has.
    """
    baskets = basket_labels.groupBy("basket").agg(
        F.sort_array(F.collect_set("label")).alias("labels")
    )
    return materialize(baskets.groupBy("labels").agg(F.count("*").alias("copies")))


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return every sorted `itemset` of up to `max_size` labels that occurs in at least `min_baskets` baskets.

    `baskets` is the output of `count_distinct_baskets`. Each level extends only the frequent itemsets by one label
    (Apriori). FP-growth isn't used because it has no size limit: three bulk orders that share thirty categories
    would produce 2**30 itemsets. Candidates are rebalanced and materialized between levels, so the many itemsets
    of one large basket are extended in different tasks.
    """
    candidates = baskets.select(
        F.array().cast("array<string>").alias("itemset"), "labels", "copies"
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = candidates.select(
            "*", F.posexplode("labels").alias("index", "label")
        ).select(
            "copies",
            *alias_columns(
                itemset=F.array_append("itemset", F.col("label")),
                labels=F.slice("labels", F.col("index") + 2, F.size("labels")),
            ),
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(
            materialize(support_counts.where(F.col("baskets") >= min_baskets))
        )
        if size < max_size:
            candidates = candidates.where(F.size("labels") > 0).join(
                levels[-1], "itemset", "left_semi"
            )
            candidates = materialize(candidates.hint("rebalance"))
    return union_all(levels)

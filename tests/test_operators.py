"""Test the distributed operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.baskets import find_product_components
from tallyhouse.models.review_figures import aggregate_review_metrics
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import find_links
from tallyhouse.operators.frames import literal_frame, alias_columns
from tallyhouse.operators.itemsets import count_distinct_baskets, find_frequent_itemsets
from tallyhouse.operators.ranking import Ranking, quantile_scores, with_row_numbers
from tests.support import assert_same_rows, configured, rows, collect_tuples


def reference_connected_components(edges):
    groups = []
    for edge in map(set, edges):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    return sorted(map(sorted, groups))


def random_baskets(seed):
    rng = Random(seed)
    items = [f"i{n:02}" for n in range(90)]
    baskets = [
        set(rng.sample(items, rng.choice([1, 2, 2, 3, 4, 6, 9, 14]))) for _ in range(45)
    ]
    return baskets + rng.sample(baskets, 4)


def make_baskets_df(spark, baskets, item_col):
    records = [
        (f"b{number}", item) for number, basket in enumerate(baskets) for item in basket
    ]
    return literal_frame(
        spark, records + records[:9], f"basket string, {item_col} string"
    )


def test_distributed_row_numbers_match_window_function(spark):
    rng = Random(1)
    values = [
        (n, rng.choice(["hot"] * 6 + ["cold", None]), rng.choice([1, 1, 1, 2, 3, None]))
        for n in range(600)
    ]
    df = literal_frame(spark, values, "id bigint, shelf string, sold bigint")
    order = [F.desc("sold"), "id"]
    rankings = {
        "on_shelf": Ranking(order, ["shelf"]),
        "overall": Ranking(order),
        "alone": Ranking(order, ["id"]),
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(with_row_numbers(df, rankings, rows_per_window=10))
    assert_same_rows(
        actual,
        rows(
            df.withColumns({name: rank.by_window() for name, rank in rankings.items()})
        ),
    )


def test_quantile_scores_count_strictly_smaller_values(spark):
    rng = Random(2)
    values = [
        rng.choice(
            [0, 0, 0, 1, -5, rng.randrange(-(10**9), 10**9), 10**6 + rng.randrange(99)]
        )
        for _ in range(503)
    ]
    df = literal_frame(spark, [(value,) for value in values], "value bigint")
    scored_df = df.withColumns(
        quantile_scores(df, {"score": F.col("value"), "flat": F.lit(3)}, levels=5)
    )
    expected = [
        {"value": v, "score": 1 + 5 * sum(w < v for w in values) // 503, "flat": 1}
        for v in values
    ]
    assert_same_rows(rows(scored_df), expected)


def test_connected_components_of_long_chain_star_and_isolated_pair(spark):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(150)] + [
        ("hub", f"s{n}") for n in range(40)
    ]
    edges += [("x", "y"), ("y", "x")]
    components = defaultdict(list)
    for node, component in connected_components(
        literal_frame(spark, edges, "node string, neighbour string")
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == reference_connected_components(
        edges
    )


@pytest.mark.parametrize("bulk_size", [0, 4, 100, None])
def test_links_match_brute_force_for_any_bulk_threshold(spark, monkeypatch, bulk_size):
    monkeypatch.setattr("tallyhouse.operators.cooccurrence.BULK_SIZES", (1, 3, 8))
    monkeypatch.setattr("tallyhouse.operators.cooccurrence.ITEMS_PER_SALT", 5)
    baskets = random_baskets(7 if bulk_size is None else bulk_size)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    partners = defaultdict(list)
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= 2:
            partners[item].append((partner, count))

    links = find_links(make_baskets_df(spark, baskets, "item"), bulk_size).computed()
    assert_same_rows(
        rows(links.top_partners(3)),
        [
            {"item": item, "partner": partner, "together": count, "rank": rank}
            for item in partners
            for rank, (partner, count) in enumerate(partners[item][:3], start=1)
        ],
    )
    assert dict(links.counts().collect()) == {
        item: len(linked) for item, linked in partners.items()
    }
    components = (
        [node for node in group if node in partners]
        for group in reference_connected_components(links.spanning_edges().collect())
    )
    assert sorted(filter(None, components)) == reference_connected_components(
        pair for pair, count in pair_counts.items() if count >= 2
    )


def test_duplicate_large_baskets_avoid_pair_explosion(spark):
    """Enumerating the item pairs in these three baskets would produce 30 billion rows."""
    baskets_df = spark.range(300_000).selectExpr(
        "string(id % 3) as basket", "format_string('%06d', id div 3) as item"
    )
    components_df = (
        find_product_components(baskets_df)
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert collect_tuples(components_df) == [("000000", 100_000, 99_999, 100_000)]


def test_single_purchase_products_do_not_split_shared_bulk_block(spark):
    shared_items = [f"p{number}" for number in range(300)]
    per_item_baskets = [
        {item, *(f"{item}-{filler}" for filler in range(32))} for item in shared_items
    ]
    assert (
        find_links(
            make_baskets_df(
                spark, [shared_items, shared_items, *per_item_baskets], "item"
            )
        ).blocks.count()
        == 1
    )


def test_baskets_just_above_bulk_threshold_do_not_split_shared_bulk_block(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.cooccurrence.BULK_SIZES", (4, 8, 16))
    shared_items = [f"p{number}" for number in range(300)]
    per_item_baskets = [
        {item, *(f"{item}-{filler}" for filler in range(4))} for item in shared_items
    ]
    links = find_links(
        make_baskets_df(spark, [shared_items, *per_item_baskets] * 2, "item")
    ).computed()
    assert (links.blocks.count(), links.pairs.count()) == (1, 300 * 5 * 4)
    assert dict(links.counts().groupBy("links").count().collect()) == {
        299 + 4: 300,
        4: 300 * 4,
    }


def test_frequent_itemsets_match_brute_force(spark):
    baskets = [{item[:2] for item in basket} for basket in random_baskets(3)]
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(sorted(basket), size)
    )
    itemsets = find_frequent_itemsets(
        count_distinct_baskets(make_baskets_df(spark, baskets, "label")),
        min_baskets=7,
        max_size=3,
    )
    assert {tuple(items): n for items, n in itemsets.collect()} == {
        items: n for items, n in counts.items() if n >= 7
    }


def test_review_ids_shared_across_orders_count_once_per_product(spark):
    rng = Random(4)
    lines = [(f"o{rng.randrange(12)}", f"p{rng.randrange(15)}") for _ in range(50)]
    reviews = [
        (f"r{rng.randrange(25)}", f"o{rng.randrange(14)}", rng.choice([1, 3, 5, None]))
        for _ in range(60)
    ]
    lines = literal_frame(spark, lines, "order_id string, product_id string")
    reviews = literal_frame(
        spark, reviews, "review_id string, order_id string, review_score bigint"
    )
    grouped = lines.join(reviews, "order_id").groupBy("product_id")
    expected = grouped.agg(
        *alias_columns(
            avg_review_score=F.avg("review_score"),
            total_reviews=F.count_distinct("review_id"),
        )
    )
    assert_same_rows(
        rows(
            aggregate_review_metrics(lines, reviews, "product_id").select(
                expected.columns
            )
        ),
        rows(expected),
    )


def test_review_metrics_avoid_join_fan_out_for_bulk_orders(spark):
    """Two orders share 100,000 products and 100,000 review IDs, so a direct join would produce 20 billion rows."""
    base_df = spark.range(200_000).selectExpr(
        "string(id % 2) as order_id", "string(id div 2) as number"
    )
    lines = base_df.withColumnRenamed("number", "product_id")
    reviews = base_df.selectExpr(
        "order_id", "number as review_id", "4L as review_score"
    )
    metrics = (
        aggregate_review_metrics(lines, reviews, "product_id")
        .groupBy("avg_review_score", "total_reviews")
        .count()
    )
    assert collect_tuples(metrics) == [(4.0, 100_000, 100_000)]

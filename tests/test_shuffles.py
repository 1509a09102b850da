"""Test how often the models shuffle order lines, which accounts for most of a build's disk writes."""

import re

from tests.support import configured


def get_plan_without_broadcast(df) -> str:
    """Return the physical plan with automatic broadcast joins disabled, to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with configured(df.sparkSession, conf):
        return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[list[str]]:
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)", get_plan_without_broadcast(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_product_mart_joins_order_lines_once(built):
    assert (
        get_plan_without_broadcast(built.derive("product_months")).count(
            "order_items_raw"
        )
        == 1
    )


def test_category_mart_scans_order_lines_once_each_for_sales_and_reviews(
    built, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        "tallyhouse.operators.ranking.materialize",
        lambda df: captured_dfs.append(df) or df,
    )
    built.derive("mart_category_performance")
    assert get_plan_without_broadcast(captured_dfs[0]).count("order_items_raw") == 2


def test_order_lines_and_reviews_are_shuffled_by_order_id_without_composite_keys(built):
    order_shuffles = [
        keys
        for keys in get_shuffle_keys(built.derive("dim_product"))
        if keys[0].endswith("order_id")
    ]
    assert order_shuffles.count(["order_id"]) >= 2 and all(
        len(keys) == 1 for keys in order_shuffles
    )


def test_daily_mart_is_shuffled_to_its_grain_once(built):
    assert (
        sum(
            "order_date" in keys
            for keys in get_shuffle_keys(built.derive("mart_sales_daily"))
        )
        == 1
    )


def test_fact_orders_does_not_shuffle_partial_line_aggregates(built):
    shuffles = {tuple(keys) for keys in get_shuffle_keys(built.derive("fact_orders"))}
    assert shuffles == {("order_id",), ("_joining_customer_id",)}

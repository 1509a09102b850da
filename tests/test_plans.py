"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import jobs as reports
from tallyhouse.models.jobs import fact_orders_slice
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans import catalog
from tests.support import configured, get_final_plan, write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    range_df = spark.range(0, 60_000, numPartitions=8)
    skewed_df = range_df.selectExpr(
        "string(if(id % 3 = 0, 0, id)) as key", "md5(string(id)) as pad"
    )
    lookup_df = skewed_df.groupBy("key").count()
    with configured(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max("pad"), F.max("count"))
            for joined_df in (
                skewed_df.join(lookup_df, "key"),
                skew_join(skewed_df, lookup_df, "key"),
            )
        )
        assert "skew=true" not in get_final_plan(plain_join_df)
        assert "skew=true" in get_final_plan(skew_join_df)
        assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())


def test_jobs_split_hot_keys_on_externally_created_session(spark, tmp_path):
    range_df = spark.range(0, 90_000, numPartitions=8)
    key = "md5(string(id))"
    hot_key = "md5(string(if(id % 3 = 0, 0, id)))"
    tables = {
        "orders_raw": [
            f"{key} as order_id",
            f"{hot_key} as customer_id",
            "'delivered' as order_status",
        ],
        "order_items_raw": [f"{key} as order_id", f"{hot_key} as product_id"],
        "customers_raw": [f"{key} as customer_id"],
        "products_raw": [f"{key} as product_id"],
    }
    write_tables(tmp_path)
    for name, columns in tables.items():
        range_df.selectExpr(*columns).write.parquet(
            f"{tmp_path}/{name}.parquet", mode="append"
        )
    external_session = spark.newSession()
    size_conf = {
        name: value
        for name, value in SMALL_PARTITIONS_CONF.items()
        if name.endswith("Bytes")
    }
    with configured(
        external_session,
        NO_BROADCAST_CONF | size_conf | {"spark.sql.shuffle.partitions": "12"},
    ):
        plan = get_final_plan(reports.top_categories(external_session, str(tmp_path)))
    assert {"customer_id", "product_id"} <= set(
        re.findall(r"Join\(skew=true\) \[_joining_(\w+)", plan)
    )


@pytest.mark.parametrize("name", ["fact_orders", "product_months"])
def test_distinct_counts_do_not_expand_order_lines(built, name):
    assert (
        "Expand"
        not in built.derive(name)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("name", catalog.TABLES)
def test_models_avoid_forced_broadcasts_cross_joins_and_python_udfs(spark, built, name):
    with configured(spark, NO_BROADCAST_CONF):
        plan = built.derive(name)._jdf.queryExecution().executedPlan()
    assert not re.search(
        "BroadcastExchange|NestedLoop|Cartesian|EvalPython", plan.toString()
    )


def test_report_scans_only_required_tables_and_columns(spark, odd_dir):
    plan = get_final_plan(reports.monthly_revenue_trend(spark, odd_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,customer_id:string,order_status:string,order_purchase_timestamp:timestamp",
        "customer_id:string",
        "order_id:string,price:double,freight_value:double",
    }
    assert "EqualTo(order_status,delivered)" in plan


def test_fact_slice_prunes_partitions_and_pushes_down_status_filter(spark, built):
    plan = get_final_plan(fact_orders_slice(spark, built.raw_dir, built.root))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2018-08-01[^]]*<= 2018-08-31", plan)
    assert "EqualTo(order_status,delivered)" in plan and "Exchange" not in plan


def test_top_n_reports_apply_limit_before_shuffle(spark, built):
    assert "TakeOrderedAndProject(limit=25" in get_final_plan(
        reports.top_customers(spark, built.raw_dir, built.root)
    )
    plan = get_final_plan(
        reports.top_products_per_category(spark, built.raw_dir, built.root)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import jobs as reports
from tallyhouse.marts.jobs import churn_activity, mart_sales_daily, mart_unit_economics
from tallyhouse.models.fact import FACT_LAYOUT
from tallyhouse.models.jobs import dim_date, fact_orders_slice
from tallyhouse.plans import catalog
from tallyhouse.plans.information import describe_tables
from tallyhouse.plans.warehouse import BUILD_TIME_COLUMN, Warehouse
from tallyhouse.settings import EXTRACT_TIMESTAMP, CostAssumptions, Settings
from tallyhouse.sources.raw import RAW_SCHEMAS
from tallyhouse.sources.table import MissingTableError, SchemaChangeError
from tests.support import Stopped, at, rows, collect_tuples, write_tables

PAYMENTS_STRING_SCHEMA = ", ".join(
    f"{name} string" for name in RAW_SCHEMAS["order_payments_raw"].names
)


def write_order_tables(raw_dir, *orders):
    """Write raw tables for one customer, with an order worth 30 per (order ID, status, purchase time) tuple."""
    return write_tables(
        raw_dir,
        customers_raw=[
            {
                "customer_id": "c",
                "customer_unique_id": "u",
                "customer_city": "rio",
                "customer_state": "RJ",
            }
        ],
        orders_raw=[
            {
                "order_id": order_id,
                "customer_id": "c",
                "order_status": status,
                "order_purchase_timestamp": at(timestamp),
            }
            for order_id, status, timestamp in orders
        ],
        order_items_raw=[
            {"order_id": order_id, "price": 25.0, "freight_value": 5.0}
            for order_id, *_ in orders
        ],
    )


@pytest.fixture
def next_night(spark, tmp_path):
    """Return a warehouse whose raw tables have changed since fact_orders was materialized."""
    initial_orders = [
        ("old", "shipped", "2018-01-01"),
        ("moved", "shipped", "2018-01-08"),
        ("last", "shipped", "2018-01-10"),
    ]
    updated_orders = [
        ("old", "delivered", "2018-01-01"),
        ("moved", "delivered", "2018-01-09"),
        ("last", "delivered", "2018-01-10"),
        ("tie", "created", "2018-01-10"),
        ("new", "created", "2018-01-11"),
    ]
    initial_warehouse = Warehouse(
        spark,
        write_order_tables(tmp_path / "before", *initial_orders),
        tmp_path / "warehouse",
    ).build("fact_orders")
    return Warehouse(
        spark,
        write_order_tables(tmp_path / "after", *updated_orders),
        initial_warehouse.root,
    )


def read_orders(warehouse):
    orders_df = warehouse.read("fact_orders").select(
        "order_id", "order_status", F.day("order_purchase_date")
    )
    return sorted(collect_tuples(orders_df))


def test_incremental_run_inserts_only_orders_after_watermark(
    next_night, stop_before_commit
):
    table = next_night.table("fact_orders")
    initial_folders = set(table.folders())
    stop_before_commit("fact_orders")
    with pytest.raises(Stopped):
        next_night.build("fact")

    expected = [
        ("last", "shipped", 10),
        ("moved", "shipped", 8),
        ("new", "created", 11),
        ("old", "shipped", 1),
    ]
    assert read_orders(next_night.build("fact")) == expected
    merged_folders = table.folders()
    assert initial_folders < set(merged_folders)
    assert next_night.build("fact").table("fact_orders").folders() == merged_folders


def test_lookback_upserts_recent_orders_and_full_refresh_reloads_all(next_night):
    recent_orders = [
        ("last", "delivered", 10),
        ("moved", "delivered", 9),
        ("new", "created", 11),
        ("tie", "created", 10),
    ]
    lookback_warehouse = replace(next_night, settings=Settings(lookback_days=3))
    assert read_orders(lookback_warehouse.build("fact")) == sorted(
        [*recent_orders, ("old", "shipped", 1)]
    )
    assert read_orders(next_night.build("fact", full_refresh=True)) == sorted(
        [*recent_orders, ("old", "delivered", 1)]
    )


def test_incremental_run_fails_on_schema_change(next_night):
    table = next_night.table("fact_orders")
    table.replace(table.read().drop("payment_types"), FACT_LAYOUT)
    folders = table.folders()
    with pytest.raises(SchemaChangeError, match="payment_types"):
        next_night.build("fact")
    assert table.folders() == folders


def test_jobs_respect_date_dimension_bounds(spark, tmp_path):
    raw_dir = write_order_tables(
        tmp_path / "raw",
        *((day, "shipped", day) for day in ("2018-09-10", "2018-09-12", "2019-03-01")),
    )
    assert (
        dim_date(spark, raw_dir, str(tmp_path)).where("total_orders > 0").count() == 2
    )
    assert mart_sales_daily(spark, raw_dir, str(tmp_path)).count() == 2
    bounds = date(2018, 9, 11), date(2019, 3, 2)
    assert (
        mart_sales_daily(spark, raw_dir, str(tmp_path), *bounds)
        .agg(F.max("order_date"))
        .first()[0]
        .year
        == 2019
    )
    assert reports.recent_months(spark, raw_dir, as_of=date(2019, 6, 1)).count() == 2


def test_describe_tables_returns_metadata_for_materialized_tables(next_night):
    (before,) = rows(describe_tables(next_night))
    (after,) = rows(describe_tables(next_night.build("fact"), "fact_orders"))
    columns = ("table_name", "layer", "row_count", "changed_since_creation")
    assert [before[name] for name in columns] == ["fact_orders", "warehouse", 3, False]
    assert [after[name] for name in columns] == ["fact_orders", "warehouse", 4, True]
    assert before["modified_at"] == after["created_at"] < after["modified_at"]
    assert (
        0 < before["size_bytes"] < after["size_bytes"]
        and "order_purchase_date date" in after["column_types"]
    )
    with pytest.raises(MissingTableError, match="dim_seller"):
        describe_tables(next_night, "dim_seller")


def test_tables_include_build_time_and_staging_is_not_materialized(built):
    for name in catalog.TABLES:
        assert rows(built.read(name).select(BUILD_TIME_COLUMN).distinct()) == [
            {BUILD_TIME_COLUMN: EXTRACT_TIMESTAMP}
        ]
    assert not any(built.table(name).exists() for name in catalog.STAGING)


@pytest.mark.parametrize(
    "name", [name for name, model in catalog.TABLES.items() if model.layout.cluster_by]
)
def test_files_are_partitioned_and_sorted_according_to_layout(built, name):
    layout = catalog.TABLES[name].layout
    table = built.table(name)
    for folder in table.folders():
        assert layout.partition_by is None or f"/{layout.partition_by}=" in folder
        for path in Path(table.path, folder).glob("*.parquet"):
            file_rows = pq.ParquetFile(path).read().to_pylist()
            sort_keys = [
                [(row[column] is not None, row[column]) for column in layout.cluster_by]
                for row in file_rows
            ]
            assert sort_keys == sorted(sort_keys)


def test_marts_read_materialized_tables_without_recomputing(built):
    model = catalog.MARTS["mart_executive_summary"]
    input_files = model.define(*built.frames(*model.inputs)).inputFiles()
    assert not any("orders_raw" in path for path in input_files)
    for name in (
        "fact_orders",
        "mart_customer_retention_quarterly",
        "mart_churn_prediction",
    ):
        assert any(f"/{name}/" in path for path in input_files)


def test_fact_date_keys_match_date_dimension(built):
    fact_df, dim_date_df = built.frames("fact_orders", "dim_date")
    for key_column, timestamp_column in [
        ("purchase_date_key", "order_purchase_timestamp"),
        ("approved_date_key", "order_approved_at"),
        ("delivered_date_key", "order_delivered_customer_date"),
    ]:
        joined_df = fact_df.join(
            dim_date_df, F.to_date(timestamp_column) == dim_date_df.date_day
        )
        assert collect_tuples(
            joined_df.select(F.col(key_column) == dim_date_df.date_key).distinct()
        ) == [(True,)]


def test_catalog_resolves_model_selectors():
    assert len(catalog.select(["all"])) == 23
    assert catalog.select(["fact", "dim_date"]) == ["dim_date", "fact_orders"]
    assert catalog.select(["dim_seller"], with_upstream=True) == [
        "stg_order_items",
        "stg_sellers",
        "dim_seller",
    ]
    assert "fact_orders" in catalog.select(
        ["mart_product_performance"], with_upstream=True
    )
    with pytest.raises(ValueError, match="marts"):
        catalog.select(["marts"])


def test_slice_treats_parameters_as_literals_and_requires_fact_table(
    spark, built, tmp_path
):
    assert fact_orders_slice(spark, built.raw_dir, built.root, limit=2).count() == 2
    assert fact_orders_slice(
        spark, built.raw_dir, built.root, status="x' or '1' = '1"
    ).isEmpty()
    with pytest.raises(MissingTableError, match="fact_orders"):
        fact_orders_slice(spark, built.raw_dir, str(tmp_path))


def test_ad_hoc_sql_over_models_and_views(spark, built):
    query = "select count(*) from {fact_orders} join {stg_customers} using (customer_id) where customer_state = :state"
    built.create_views("fact", "staging")
    view_result_df = spark.sql(query.replace("{", "").replace("}", ""), {"state": "SP"})
    assert built.sql(query, state="SP").first()[0] == view_result_df.first()[0] > 0
    assert built.read("dim_seller", limit=3).count() == 3


def test_payback_quarter_is_first_quarter_to_recover_cac(spark, tmp_path):
    raw_dir = write_order_tables(
        tmp_path,
        *((day, "shipped", day) for day in ("2017-01-05", "2017-07-05", "2017-10-05")),
    )
    costs = CostAssumptions({"RJ": 45}, default_cac=1, gross_margin=0.5)
    mart_df = mart_unit_economics(spark, raw_dir, costs=costs).orderBy(
        "quarters_since_cohort"
    )
    payback_df = mart_df.select(
        "cac",
        "has_paid_back_cac",
        "payback_quarter",
        "contribution_margin_per_customer",
    )
    assert collect_tuples(payback_df) == [
        (45, False, None, -30),
        (45, True, 2, -15),
        (45, True, None, 0),
    ]


def test_churn_windows_are_relative_to_as_of_date(spark, tmp_path):
    raw_dir = write_order_tables(tmp_path, ("a", "canceled", "2018-01-01 23:00:00"))
    columns = (
        "days_since_last_order",
        "orders_last_90_days",
        "orders_previous_90_days",
        "avg_orders_per_month",
    )
    as_of_dates = [date(2018, 1, 1), date(2018, 4, 1), date(2018, 5, 1)]
    actual = [
        tuple(churn_activity(spark, raw_dir, as_of=day).select(*columns).first())
        for day in as_of_dates
    ]
    assert actual == [(0, 1, 0, None), (90, 1, 0, 1 / 3), (120, 0, 1, 0.25)]


def test_reports_support_unrounded_scores_and_state_filter(spark, built):
    unrounded_df = reports.review_score_distribution(
        spark, built.raw_dir, built.root, whole=False
    )
    score_counts_df = (
        built.read("fact_orders")
        .dropna(subset="review_score")
        .groupBy("review_score")
        .count()
    )
    assert collect_tuples(unrounded_df) == sorted(collect_tuples(score_counts_df))

    heatmap_df = reports.retention_heatmap(
        spark, built.raw_dir, built.root, state="RJ"
    ).dropna(subset="m1")
    retention_df = built.read("mart_customer_retention").where(
        "customer_state = 'RJ' and year(cohort_month) >= 2017"
    )
    first_month_df = retention_df.where("months_since_cohort = 1").select(
        "cohort_month_name", "retention_rate_pct"
    )
    *cohort_rows, mean_row = collect_tuples(
        heatmap_df.select("cohort_month_name", "m1")
    )
    assert (
        cohort_rows == sorted(collect_tuples(first_month_df)) and mean_row[0] == "mean"
    )

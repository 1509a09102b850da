"""Test each stream with dirty, out-of-order data across several micro-batches and a mid-batch failure."""

from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.sources.raw import stream_source
from tallyhouse.sources.table import Table
from tallyhouse.streaming import jobs
from tallyhouse.streaming.lookup import Lookup
from tallyhouse.streaming.runtime import Feed
from tests.marketplace import generate_dirty_marketplace
from tests.support import (
    assert_matches_sql,
    at,
    get_final_plan,
    write_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)


@pytest.fixture
def interrupted(spark, tmp_path, stop_before_commit):
    def run(job, source_tables, failing_table):
        tables = generate_dirty_marketplace()
        for name in source_tables:
            Random(name).shuffle(tables[name])
        raw_dir = write_tables(
            tmp_path / "raw",
            **tables | {name: tables[name][::3] for name in source_tables},
        )
        warehouse_dir = str(tmp_path / "warehouse")
        assert_matches_sql(job(spark, raw_dir, warehouse_dir), job.__name__, raw_dir)

        for name in source_tables:
            for part in (1, 2):
                write_rows(
                    tmp_path / "raw" / f"{name}.parquet" / f"part-{part}.parquet",
                    name,
                    tables[name][part::3],
                )
        stop_before_commit(failing_table)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, raw_dir, warehouse_dir)
        result = job(spark, raw_dir, warehouse_dir)
        assert_matches_sql(result, job.__name__, raw_dir)
        return result

    return run


def test_fact_upsert(spark, interrupted, tmp_path):
    interrupted(jobs.stream_fact_upsert, ["order_updates"], "live_fact_orders")
    partitions = [
        folder.split("/")[1]
        for folder in Table(spark, f"{tmp_path}/warehouse/live_fact_orders").folders()
    ]
    assert len(partitions) == len(set(partitions)) and all(
        p.startswith("order_purchase_date=") for p in partitions
    )


def test_daily_revenue(interrupted):
    interrupted(jobs.stream_daily_revenue, ["order_items_raw"], "live_daily_revenue")


@pytest.mark.parametrize("batches_per_rewrite", [2, 40])
def test_payment_reconciliation(interrupted, monkeypatch, batches_per_rewrite):
    monkeypatch.setattr(
        "tallyhouse.streaming.payments.BATCHES_PER_REWRITE", batches_per_rewrite
    )
    interrupted(
        jobs.stream_payment_reconciliation,
        ["order_items_raw", "order_payments_raw"],
        "open_payment_problems",
    )


def test_review_sentiment(interrupted):
    interrupted(
        jobs.stream_review_sentiment, ["order_reviews_raw"], "weekly_review_sentiment"
    )


def test_batch_replay_after_table_commit_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_replace = Table.replace

    def replace_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise RuntimeError("stopped before the stream recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Table, "replace", replace_then_fail)
        jobs.stream_daily_revenue(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        jobs.stream_daily_revenue(spark, odd_dir, str(tmp_path)),
        "stream_daily_revenue",
        odd_dir,
    )


def test_late_update_does_not_restore_deleted_order(spark, tmp_path):
    def make_update(update_id, customer_id):
        updated_at = at(f"2018-11-0{update_id}")
        return {
            "update_id": update_id,
            "updated_at": updated_at,
            "order_id": "o",
            "customer_id": customer_id,
        }

    raw_dir = write_tables(
        tmp_path / "raw",
        customers_raw=[{"customer_id": "c"}],
        orders_raw=[{"order_id": "o", "customer_id": "c"}],
        order_updates=[make_update(2, "unknown")],
    )
    assert jobs.stream_fact_upsert(spark, raw_dir, str(tmp_path)).isEmpty()
    write_rows(
        tmp_path / "raw" / "order_updates.parquet" / "part-1.parquet",
        "order_updates",
        [make_update(1, "c")],
    )
    assert jobs.stream_fact_upsert(spark, raw_dir, str(tmp_path)).isEmpty()


def test_batches_preserve_unaffected_partitions_and_vacuum_superseded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "Feed", partial(Feed, retention=timedelta(0)))
    dates = {"old": "2017-01-05", "new": "2018-01-05"}
    raw_dir = write_tables(
        tmp_path / "raw",
        products_raw=[{"product_id": "p"}],
        orders_raw=[
            {
                "order_id": key,
                "order_status": "shipped",
                "order_purchase_timestamp": at(dates[key]),
            }
            for key in dates
        ],
        order_items_raw=[{"order_id": "old", "product_id": "p"}],
    )
    jobs.stream_daily_revenue(spark, raw_dir, str(tmp_path))
    table = Table(spark, f"{tmp_path}/live_daily_revenue")
    initial_folders = set(table.folders())

    for part in (1, 2, 3):
        path = tmp_path / "raw" / "order_items_raw.parquet" / f"part-{part}.parquet"
        write_rows(path, "order_items_raw", [{"order_id": "new", "product_id": "p"}])
    totals_df = jobs.stream_daily_revenue(spark, raw_dir, str(tmp_path))
    assert sorted(row.total_lines for row in totals_df.collect()) == [1, 3]
    assert initial_folders < set(table.folders()) and table.superseded_folders() == []


def test_lookup_pushes_down_small_key_sets_and_joins_large_ones(spark):
    lookup = Lookup(spark.range(5000), "id")
    small_df = lookup.matching(spark.range(-1, 2))
    large_df = lookup.matching(spark.range(3000, 9000))
    assert "PushedFilters: [In(id" in get_final_plan(small_df) and (
        small_df.count(),
        large_df.count(),
    ) == (2, 2000)


@pytest.mark.parametrize("output_mode", ["append", "update"])
def test_batches_are_applied_with_adaptive_execution(
    spark, odd_dir, tmp_path, output_mode
):
    stream_df = stream_source(spark, odd_dir, "order_items_raw", files_per_batch=1)
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_final_plan(batch_df.select("order_id").distinct()))

    output_df = (
        stream_df if output_mode == "append" else stream_df.groupBy("order_id").count()
    )
    Feed("lines", str(tmp_path)).start(
        output_df, output_mode, capture_plan
    ).awaitTermination()
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]

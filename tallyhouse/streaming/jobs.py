"""Streaming jobs.

Each job reads a raw table's files as a stream, updates a table under `warehouse_dir`, and returns that table once
all available input is processed. Rerunning with the same `warehouse_dir` resumes from the checkpoint and processes
only new files. Given a trigger `interval`, such as '1 minute', the job runs indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.raw import stream_source
from tallyhouse.streaming import deliveries, orders, payments, revenue, reviews
from tallyhouse.streaming.runtime import Feed

FILES_PER_BATCH = 1000


def _create_feed(warehouse: Warehouse, name: str, interval: str | None) -> Feed:
    return Feed(name, f"{warehouse.root}/checkpoints/{name}", interval)


def _read_stream(warehouse: Warehouse, table_name: str) -> DataFrame:
    return stream_source(
        warehouse.spark, warehouse.raw_dir, table_name, FILES_PER_BATCH
    )


def stream_landing_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV files into `streamed/` as they arrive, deduplicated by content, and return a load summary."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    ledger = Ledger(
        spark, f"{warehouse.root}/streamed", earlier=warehouse.frame("load_metadata")
    )
    arrivals = warehouse.table("content_arrivals")
    feed = _create_feed(warehouse, arrivals.name, interval)
    deliveries.ingest_file_stream(
        _read_stream(warehouse, "landing_files"), ledger, arrivals, feed
    ).awaitTermination()
    return deliveries.summarize_arrivals(arrivals.read())


def stream_fact_upsert(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each order's latest version into `live_fact_orders`, handling late and duplicate updates."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    target = warehouse.table("live_fact_orders")
    static_dfs = warehouse.frames("orders_raw", "stg_customers", "stg_order_items")
    feed = _create_feed(warehouse, target.name, interval)
    orders.upsert_orders(
        _read_stream(warehouse, "order_updates"), *static_dfs, target, feed
    ).awaitTermination()
    return target.read().select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_date",
        "is_on_time_delivery",
        "last_update_id",
        "total_order_value",
    )


def stream_daily_revenue(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep `live_daily_revenue`, by purchase day and category, up to date as order lines arrive."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    target = warehouse.table("live_daily_revenue")
    static_dfs = warehouse.frames("stg_orders", "stg_products")
    feed = _create_feed(warehouse, target.name, interval)
    revenue.track_daily_revenue(
        _read_stream(warehouse, "order_items_raw"), *static_dfs, target, feed
    ).awaitTermination()
    return target.read().drop(revenue.PARTITION_COLUMN)


def stream_payment_reconciliation(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Reconcile order lines with payments as both arrive, tracking discrepancies in `open_payment_problems`."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    target = warehouse.table("open_payment_problems")
    streams = _read_stream(warehouse, "order_items_raw"), _read_stream(
        warehouse, "order_payments_raw"
    )
    payments.reconcile_payments(
        *streams, target, _create_feed(warehouse, target.name, interval)
    ).awaitTermination()
    return payments.get_open_discrepancies(target.read()).drop("batch")


def stream_review_sentiment(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update `weekly_review_sentiment` as reviews arrive, ignoring duplicates."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    target = warehouse.table("weekly_review_sentiment")
    feed = _create_feed(warehouse, target.name, interval)
    reviews.track_weekly_sentiment(
        _read_stream(warehouse, "order_reviews_raw"), target, feed
    ).awaitTermination()
    return target.read()

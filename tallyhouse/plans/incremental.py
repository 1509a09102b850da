"""Incremental loading of the order fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_DAY
from tallyhouse.models.fact import order_fact
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table


def build_fact_increment(
    fact_table: Table,
    orders: DataFrame,
    customers: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    lookback_days: int = 0,
) -> DataFrame:
    """Build fact rows for orders purchased strictly after the watermark minus `lookback_days`.

    The watermark is the latest purchase timestamp in `fact_table`. If there is none, every order with a purchase
    timestamp is loaded. Changes to older orders are missed until a full refresh. The watermark is passed as a
    literal to allow predicate pushdown, and order items, payments and reviews are filtered to the new orders
    before aggregation.
    """
    purchased_at = F.col("order_purchase_timestamp")
    watermark = (
        fact_table.read_last_day().agg(F.unix_micros(F.max(purchased_at))).first()[0]
    )
    orders = orders.where(purchased_at.isNotNull())
    if watermark is not None:
        orders = orders.where(
            purchased_at
            > F.timestamp_micros(F.lit(watermark - lookback_days * MICROS_PER_DAY))
        )
    # Materialize the new orders so Spark knows their size and, if they are few, avoids shuffling the large tables.
    orders = materialize(orders)
    detail_dfs = (
        skew_join(df, orders, "order_id", "left_semi")
        for df in (order_items, payments, reviews)
    )
    return materialize(order_fact(orders, customers, *detail_dfs))

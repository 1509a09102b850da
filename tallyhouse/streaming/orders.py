"""Streaming upserts of order updates into the order fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import utc_day
from tallyhouse.models import fact, staging
from tallyhouse.models.dimensions import with_customer
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Batch, Table
from tallyhouse.streaming.lookup import Lookup
from tallyhouse.streaming.runtime import Feed


def upsert_orders(
    updates: DataFrame,
    raw_orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    target: Table,
    feed: Feed,
) -> StreamingQuery:
    """Upsert each order's latest version into `target`, initializing it from `raw_orders` if it doesn't exist.

    The streaming state holds the latest update per order, and each batch emits that instead of the incoming rows.
    A late or duplicate update therefore can't overwrite a newer one, or reinsert an order that was deleted because
    its latest version references an unknown customer.

    A batch scans neither the order lines nor unaffected fact partitions. Line measures and each order's initial date
    partition come from a lookup built at startup, and the state tracks every partition an update has moved it to.
    """
    partition_column = fact.FACT_LAYOUT.partition_by
    line_measures = fact.aggregate_line_measures(lines)

    def build_fact_rows(
        orders_df: DataFrame, customers_df: DataFrame, measures_df: DataFrame
    ) -> DataFrame:
        return fact.with_dimension_keys(
            fact.with_line_measures(
                with_customer(staging.orders(orders_df), customers_df), measures_df
            )
        )

    if not target.exists():
        initial_orders = raw_orders.withColumn(
            "last_update_id", F.lit(None).cast("long")
        )
        target.replace(
            build_fact_rows(initial_orders, customers, line_measures), fact.FACT_LAYOUT
        )
    initial_partitions = target.read().select(
        "order_id", F.struct(partition_column).alias("stored")
    )
    order_lookup = Lookup(
        line_measures.join(initial_partitions, "order_id", "full"), "order_id"
    )
    customer_lookup = Lookup(customers.select("customer_id"), "customer_id")

    def upsert_batch(latest_updates: DataFrame, batch: Batch) -> None:
        updated_orders = latest_updates.select(
            *raw_orders.columns, F.col("update_id").alias("last_update_id")
        )
        matched_orders = materialize(order_lookup.matching(updated_orders))
        fact_rows = materialize(
            build_fact_rows(
                updated_orders,
                customer_lookup.matching(updated_orders),
                matched_orders.drop("stored"),
            )
        )
        previous_partitions = (
            matched_orders.dropna(subset="stored")
            .select("stored.*")
            .union(latest_updates.select(F.inline("days")))
        )
        target.merge(
            fact_rows,
            ["order_id"],
            batch,
            displaced=updated_orders,
            former_partitions=previous_partitions,
        )

    # The struct stops collect_set from dropping null dates. The set size is bounded by the number of calendar days.
    purchase_dates = F.collect_set(F.struct(utc_day("order_purchase_timestamp"))).alias(
        "days"
    )
    return feed.start(
        fact.get_latest_updates(updates, purchase_dates),
        "update",
        upsert_batch,
        [target],
    )

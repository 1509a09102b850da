"""Incremental aggregation of daily revenue per category from a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import money_sum, or_zero, utc_day
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_category
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Batch, Layout, Table
from tallyhouse.streaming.lookup import Lookup
from tallyhouse.streaming.runtime import Feed

GRAIN = ("order_date", "product_category")
# Partition by month: daily partitions would be too small, with only one row per category.
PARTITION_COLUMN = "order_month"


def track_daily_revenue(
    lines: DataFrame, orders: DataFrame, products: DataFrame, target: Table, feed: Feed
) -> StreamingQuery:
    """Add incoming order lines to the running totals per purchase date and category.

    Only lines with a known product and a fulfillable order that has a purchase date are counted. The totals are the
    only state, and each batch rewrites only the affected month partitions. Orders come from a narrow lookup table
    built at startup. The joins run inside `foreachBatch`, where adaptive query execution can handle skewed product
    or order keys.
    """
    order_dates = orders.where(status.is_fulfillable()).select(
        "order_id", utc_day("order_purchase_timestamp").alias(GRAIN[0])
    )
    order_date_lookup = Lookup(order_dates.dropna(), "order_id")

    def update_totals(new_lines: DataFrame, batch: Batch) -> None:
        amounts = with_category(
            skew_join(new_lines, order_date_lookup.matching(new_lines), "order_id"),
            products,
        ).select(
            *GRAIN,
            *alias_columns(
                total_lines=F.lit(1),
                total_revenue=F.col("price"),
                total_freight=F.col("freight_value"),
            ),
        )
        if not target.exists():
            target.replace(
                _aggregate_daily_totals(amounts), Layout(PARTITION_COLUMN), batch
            )
            return
        batch_totals = materialize(_aggregate_daily_totals(amounts))
        affected_months = batch_totals.select(PARTITION_COLUMN)
        updated_totals = _aggregate_daily_totals(
            batch_totals.unionByName(target.read_partitions(affected_months))
        )
        target.merge(updated_totals, GRAIN, batch, former_partitions=affected_months)

    return feed.start(
        lines.select("order_id", "product_id", "price", "freight_value"),
        "append",
        update_totals,
        [target],
    )


def _aggregate_daily_totals(amounts: DataFrame) -> DataFrame:
    totals = amounts.groupBy(*GRAIN).agg(
        F.sum("total_lines").alias("total_lines"),
        *(
            or_zero(money_sum(name)).alias(name)
            for name in ("total_revenue", "total_freight")
        ),
    )
    return totals.withColumn(PARTITION_COLUMN, F.trunc("order_date", "month"))

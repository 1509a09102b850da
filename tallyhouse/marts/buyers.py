"""Count distinct orders and customers when aggregating order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns


def is_first_in_group(*columns: str) -> Column:
    """Flag one row per combination of `columns`. Needs no shuffle if the data is partitioned by a subset of them."""
    return F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0])) == 1


def join_orders(lines: DataFrame, orders: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Join order lines to `orders` and prepare them for `buyer_count_aggregates` at the given `grain`.

    The join co-locates each order's lines, so flagging one per order and group avoids a distinct count of orders.
    """
    return lines.join(orders, "order_id").withColumn(
        "_counts_order", is_first_in_group("order_id", "customer_id", *grain)
    )


def buyer_count_aggregates() -> list[Column]:
    """Return the `total_orders` and `unique_customers` aggregate expressions for the output of `join_orders`."""
    return alias_columns(
        total_orders=F.count_if("_counts_order"),
        unique_customers=F.count_distinct("customer_id"),
    )

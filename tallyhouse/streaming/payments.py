"""Streaming reconciliation of order lines against payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import money_sum, or_zero
from tallyhouse.models import staging
from tallyhouse.models.fact import PAYMENT_TOLERANCE_CENTS, overpaid_cents
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.table import Batch, Table
from tallyhouse.streaming.runtime import Feed

BATCHES_PER_REWRITE = 40


def reconcile_payments(
    raw_lines: DataFrame, raw_payments: DataFrame, target: Table, feed: Feed
) -> StreamingQuery:
    """Track orders in `target` that have no lines or no payments, or are underpaid or overpaid.

    A stream-stream join would buffer every row indefinitely, so the streams are unioned and aggregated, keeping
    only four values of state per order. Each batch appends only the changed orders, and `get_open_discrepancies`
    reads the latest row per order. The table is periodically compacted to just the open discrepancies.
    """
    charges = staging.order_items(raw_lines).select(
        "order_id", F.lit(True).alias("is_line"), "total_item_value"
    )
    payments = raw_payments.select(
        "order_id", F.lit(False).alias("is_line"), "payment_value"
    )
    aggregations = {
        "line_count": F.count_if("is_line"),
        "payment_count": F.count_if(~F.col("is_line")),
        "total_order_value": or_zero(money_sum("total_item_value")),
        "total_payment_value": or_zero(money_sum("payment_value")),
    }
    order_totals = (
        charges.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*alias_columns(**aggregations))
    )
    discrepancy = (
        F.when(F.col("line_count") == 0, "no_lines")
        .when(F.col("payment_count") == 0, "no_payments")
        .when(overpaid_cents() < -PAYMENT_TOLERANCE_CENTS, "underpaid")
        .when(overpaid_cents() > PAYMENT_TOLERANCE_CENTS, "overpaid")
    )

    def write_batch(changed_orders: DataFrame, batch: Batch) -> None:
        changed_orders = changed_orders.withColumn(
            "batch", F.lit(batch.number).cast("long")
        )
        if batch.number % BATCHES_PER_REWRITE:
            target.append(changed_orders, batch)
        else:
            changelog = (
                changed_orders.unionByName(target.read())
                if target.exists()
                else changed_orders
            )
            target.replace(get_open_discrepancies(changelog), batch=batch)

    return feed.start(
        order_totals.select("order_id", discrepancy.alias("problem"), *aggregations),
        "update",
        write_batch,
        [target],
    )


def get_open_discrepancies(changelog: DataFrame) -> DataFrame:
    """Return the orders whose latest row has a discrepancy, including the `batch` that wrote that row."""
    latest_row = F.max_by(F.struct(*changelog.drop("order_id").columns), "batch").alias(
        "last"
    )
    return (
        changelog.groupBy("order_id")
        .agg(latest_row)
        .select("order_id", "last.*")
        .dropna(subset="problem")
    )

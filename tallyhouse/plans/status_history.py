"""Order status history as validity periods (SCD Type 2), with support for late-arriving updates."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import utc_day
from tallyhouse.functions.dates import elapsed_days
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize, working_space
from tallyhouse.sources.table import Layout, Table

# Updates mostly affect recent orders, so a merge rewrites only a few purchase month partitions.
PARTITION_COLUMN = "purchase_month"
HISTORY_LAYOUT = Layout(PARTITION_COLUMN, ("order_id",))

# To limit skew, a window partition holds either one minute of an order's versions or one row per minute of that order.
ORDER_MINUTE_KEY = ["order_id", "minute"]


def merge(
    orders: DataFrame, updates: DataFrame, history_table: Table, processed_table: Table
) -> None:
    """Upsert status periods into `history_table` for the orders and updates not yet in `processed_table`.

    Each affected order's periods are recomputed from all its versions, so arrival order doesn't matter. Versions
    are marked as processed only after the history is written, so an interrupted run is safe to retry.
    """
    purchase_month = F.trunc(utc_day("order_purchase_timestamp"), "month").alias(
        PARTITION_COLUMN
    )
    versions = updates.unionByName(orders, allowMissingColumns=True)
    new_versions = versions.select(
        "order_id", "update_id", "updated_at", "order_status", purchase_month
    ).distinct()
    with working_space():
        if processed_table.exists():
            new_versions = materialize(new_versions.subtract(processed_table.read()))
            existing_versions = skew_join(
                processed_table.read(),
                new_versions.select("order_id").distinct(),
                "order_id",
                "left_semi",
            )
            history_table.merge(
                materialize(
                    build_status_periods(new_versions.unionByName(existing_versions))
                ),
                ["order_id"],
            )
        else:
            new_versions = materialize(new_versions)
            history_table.replace(build_status_periods(new_versions), HISTORY_LAYOUT)
        processed_table.append(new_versions)


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Collapse each order's consecutive versions with the same status into one validity period.

    The version from the orders extract has a null `updated_at` and sorts first.
    """
    changes = materialize(_find_status_changes(versions))
    minute_stats = changes.groupBy(ORDER_MINUTE_KEY).agg(
        *alias_columns(
            starts=F.count("*"),
            first=F.min("updated_at"),
            month=F.min(PARTITION_COLUMN),
        )
    )
    minute_stats = minute_stats.select(
        *ORDER_MINUTE_KEY,
        (F.sum("starts").over(_across_minutes_window()) - F.col("starts")).alias(
            "earlier_starts"
        ),
        F.lead("first").over(_across_minutes_window()).alias("next_start"),
        F.min("month").over(Window.partitionBy("order_id")).alias(PARTITION_COLUMN),
    )
    valid_to = F.coalesce(
        F.lead("updated_at").over(_within_minute_window()), "next_start"
    )
    periods = (
        changes.drop(PARTITION_COLUMN)
        .join(minute_stats, ORDER_MINUTE_KEY)
        .select(
            "order_id",
            (
                F.col("earlier_starts") + F.row_number().over(_within_minute_window())
            ).alias("period_number"),
            "order_status",
            *alias_columns(valid_from=F.col("updated_at"), valid_to=valid_to),
            "update_id",
            PARTITION_COLUMN,
        )
    )
    hours_in_status = 24 * elapsed_days("valid_from", "valid_to")
    return periods.withColumns(
        {"is_current": F.isnull("valid_to"), "hours_in_status": hours_in_status}
    )


def _find_status_changes(versions: DataFrame) -> DataFrame:
    """Return the versions that change an order's status, keeping the highest `update_id` per timestamp.

    The status is wrapped in a struct to distinguish a null status from a missing previous version.
    """
    latest_update = F.max(
        F.struct("update_id", "order_status", PARTITION_COLUMN)
    ).alias("last")
    minute_bucket = F.coalesce(
        F.floor(F.unix_seconds("updated_at") / 60), F.lit(-(1 << 62))
    )
    deduped_df = (
        versions.groupBy("order_id", "updated_at")
        .agg(latest_update)
        .select("order_id", "updated_at", "last.*")
    )
    deduped_df = deduped_df.withColumns(
        {"minute": minute_bucket, "state": F.struct("order_status")}
    )

    closing_states = deduped_df.groupBy(ORDER_MINUTE_KEY).agg(
        F.max(F.struct("updated_at", "state"))["state"].alias("ending")
    )
    opening_states = closing_states.select(
        *ORDER_MINUTE_KEY,
        F.lag("ending").over(_across_minutes_window()).alias("opening"),
    )
    previous_state = F.coalesce(F.lag("state").over(_within_minute_window()), "opening")
    flagged_df = deduped_df.join(opening_states, ORDER_MINUTE_KEY).withColumn(
        "is_change", ~F.col("state").eqNullSafe(previous_state)
    )
    return flagged_df.where("is_change").drop("state", "opening", "is_change")


def _within_minute_window() -> WindowSpec:
    return Window.partitionBy(ORDER_MINUTE_KEY).orderBy("updated_at")


def _across_minutes_window() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("minute")

"""Forecast daily orders per state as the national weekly level times the state share times the weekday share.

Each factor is an exponentially weighted mean. The level decays quickly to track recent weeks; the two shares
are more stable and decay slowly, which avoids overfitting to noise in small states. The more orders a state
has on a weekday, the less noisy its latest count is, and the more weight it gets relative to the pooled estimate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import or_zero, ratio
from tallyhouse.ml.fitted import Fitted, Quality
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import summary_total
from tallyhouse.sources.scratch import materialize

# The weight of a week relative to the week after it.
LEVEL_DECAY = 0.7
SHARE_DECAY = 0.97

# A count of this size has about 3 percent sampling error and gets the same weight as the pooled estimate.
SHRINKAGE_ORDERS = 1000


def fit(
    fact: DataFrame, customers: DataFrame, cut_off: date, horizon_days: int
) -> Fitted:
    """Train on orders placed through `cut_off` and forecast the days after it. The baseline repeats the last week."""
    day_offset = F.datediff("order_purchase_date", F.lit(cut_off)).alias("day")
    customer_counts = (
        status.filter_dated_orders(fact)
        .where(status.is_not_canceled())
        .groupBy("customer_id", day_offset)
        .count()
    )
    daily_counts = materialize(
        with_customer(customer_counts, customers, "customer_state")
        .dropna(subset="customer_state")
        .groupBy("customer_state", "day")
        .agg(F.sum("count").alias("orders"))
    )
    weekly_profile = materialize(
        _estimate_weekly_profile(daily_counts.where(F.col("day") <= 0))
    )

    forecast_days = F.explode(
        F.sequence(F.col("phase"), F.lit(horizon_days + 7), F.lit(7))
    ).alias("day")
    predictions = (
        weekly_profile.select("*", forecast_days)
        .where(F.col("day").between(1, horizon_days))
        .join(daily_counts, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            *alias_columns(
                order_date=F.date_add(F.lit(cut_off), "day"),
                actual_orders=or_zero("orders"),
            ),
            "baseline_orders",
            "forecast_orders",
        )
    )
    squared_errors = (
        F.sum((F.col(name) - F.col("actual_orders")) ** 2)
        for name in ("forecast_orders", "baseline_orders")
    )
    quality = Quality(
        "summed squared error, against repeating the last week",
        *predictions.agg(*squared_errors).first(),
    )
    weekday = F.date_format(F.date_add(F.lit(cut_off), "phase"), "EEEE").alias(
        "weekday"
    )
    return Fitted(
        predictions,
        {"model": weekly_profile.select("customer_state", weekday, "forecast_orders")},
        [quality],
    )


def _estimate_weekly_profile(history: DataFrame) -> DataFrame:
    """Estimate orders per state and `phase`, the offset in days (0-6) from the cut-off's weekday."""
    weeks_ago = F.floor(-F.col("day") / 7)

    def weighted_orders(decay: float) -> Column:
        return F.col("orders") * F.pow(decay, weeks_ago)

    def sum_by_phase(value: Column) -> Column:
        return F.array(
            *(
                or_zero(F.sum(F.when(F.pmod("day", F.lit(7)) == phase, value)))
                for phase in range(7)
            )
        )

    state_totals = history.groupBy("customer_state").agg(
        *alias_columns(
            recent=F.sum(weighted_orders(LEVEL_DECAY)),
            weeks=F.max(weeks_ago) + 1,
            usual=sum_by_phase(weighted_orders(SHARE_DECAY)),
            last_week=sum_by_phase(F.when(weeks_ago == 0, F.col("orders"))),
        )
    )
    total_weight = (
        1 - F.pow(LEVEL_DECAY, F.max("weeks").over(Window.partitionBy()))
    ) / (1 - LEVEL_DECAY)
    state_phases = state_totals.withColumn(
        "level", summary_total("recent") / total_weight
    ).select(
        "customer_state",
        "level",
        "last_week",
        F.posexplode("usual").alias("phase", "usual"),
    )

    def share_by(column: str) -> Column:
        return ratio(
            F.sum("usual").over(Window.partitionBy(column)), summary_total("usual")
        )

    pooled_estimate = or_zero(
        F.col("level") * share_by("customer_state") * share_by("phase")
    )
    last_week_orders = F.get("last_week", "phase")
    weight = pooled_estimate / (pooled_estimate + SHRINKAGE_ORDERS)
    estimates = alias_columns(
        baseline_orders=last_week_orders,
        forecast_orders=weight * last_week_orders + (1 - weight) * pooled_estimate,
    )
    return state_phases.select("customer_state", "phase", *estimates)

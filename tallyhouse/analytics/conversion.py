"""Second-purchase conversion rates and time to second purchase for first-time buyers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import percent, percent_where
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import Ranking, top_n_per_group

HORIZON_DAYS = (30, 60, 90)


def compute_second_purchase_conversion(
    fact_orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute conversion per `cohort_week`, the week (starting Sunday) of a person's first non-canceled order.

    All of a person's accounts count as one buyer, and two orders on the same day have a gap of 0 days. The conversion
    rate for a horizon is null until that many days have elapsed since the last day of the cohort week.
    """
    gap_days = F.col("gap")
    cohort_week = F.col("cohort_week")

    def conversion_pct_within(days: int) -> Column:
        return F.when(
            F.date_add(cohort_week, 6 + days) <= as_of, percent_where(gap_days <= days)
        )

    metrics = alias_columns(
        new_persons=F.count("*"),
        converted_persons=F.count(gap_days),
        conversion_pct=percent(F.count(gap_days), F.count("*")),
        returned_0_30=F.count_if(gap_days <= 30),
        returned_31_60=F.count_if(gap_days.between(31, 60)),
        returned_61_90=F.count_if(gap_days.between(61, 90)),
        returned_after_90=F.count_if(gap_days > 90),
        **{
            f"conversion_{days}d_pct": conversion_pct_within(days)
            for days in HORIZON_DAYS
        },
        avg_days_to_second=F.avg(gap_days),
        # The exact median is cheap here: it stores one count per distinct value, and the date range bounds cardinality.
        median_days_to_second=F.median(gap_days),
    )
    return (
        _compute_days_to_second_purchase(fact_orders, customers, as_of)
        .groupBy(cohort_week)
        .agg(*metrics)
    )


def _compute_days_to_second_purchase(
    fact_orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return each person's cohort week and days to second order, pre-aggregating by day to limit reseller skew."""
    order_date = F.col("order_purchase_date")
    daily_account_orders = (
        fact_orders.where(status.is_not_canceled() & (order_date <= as_of))
        .groupBy("customer_id", order_date)
        .count()
    )
    with_person_id = with_customer(
        daily_account_orders, customers, "customer_unique_id"
    )
    daily_person_orders = with_person_id.groupBy("customer_unique_id", order_date).agg(
        F.sum("count").alias("orders")
    )
    first_two_days = top_n_per_group(
        daily_person_orders, 2, Ranking([order_date], ["customer_unique_id"])
    )
    first_date = F.min(order_date)
    second_date = F.min(
        F.when((F.col("rank") == 2) | (F.col("orders") > 1), order_date)
    )
    return first_two_days.groupBy("customer_unique_id").agg(
        *alias_columns(
            cohort_week=F.date_sub(first_date, F.dayofweek(first_date) - 1),
            gap=F.datediff(second_date, first_date),
        )
    )

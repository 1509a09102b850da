"""Queries on the cohort and retention marts. Averages across states are not weighted by cohort size."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    cents,
    holds,
    money_sum,
    months_apart,
    percent,
    ratio,
    settled,
)
from tallyhouse.marts.cohorts import aggregate_period_activity
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import Ranking
from tallyhouse.quality.guards import require_columns

RETENTION_MONTHS = 12
LTV_TARGET_FACTOR = 1.2
SEGMENT_SHARE_COLUMNS = ("loyal_pct", "repeat_pct", "one_time_pct")
COHORT_MEAN_COLUMNS = (
    "customer_ltv",
    "avg_orders_per_customer",
    "avg_review_score",
    *SEGMENT_SHARE_COLUMNS,
)


def get_cohort_detail(cohorts: DataFrame, since: date) -> DataFrame:
    """Return size, value and segment mix per cohort and state, for cohort months on or after `since`."""
    columns = (
        "cohort_month",
        "cohort_month_name",
        "customer_state",
        "cohort_size",
        "loyal_customers",
        "repeat_customers",
        "one_time_customers",
        "total_revenue",
        *COHORT_MEAN_COLUMNS,
    )
    return (
        require_columns(cohorts, columns, "The cohort mart")
        .where(F.col("cohort_month") >= since)
        .select(*columns)
    )


def summary(cohorts: DataFrame, since: date) -> DataFrame:
    """Return one row per cohort month on or after `since`, ranked by lifetime value."""
    return (
        get_cohort_detail(cohorts, since)
        .groupBy("cohort_month_name")
        .agg(
            *alias_columns(
                cohort_size=F.sum("cohort_size"),
                total_revenue=money_sum("total_revenue"),
            ),
            *(F.avg(name).alias(name) for name in COHORT_MEAN_COLUMNS),
        )
        .withColumn(
            "ltv_rank",
            Ranking([settled("customer_ltv").desc(), "cohort_month_name"]).by_window(),
        )
        .withColumn("is_top_five", F.col("ltv_rank") <= 5)
        .orderBy("cohort_month_name")
    )


def _filter_first_year(
    retention: DataFrame, first_cohort: date, last_cohort: date = date.max
) -> DataFrame:
    in_cohort_range = F.col("cohort_month").between(first_cohort, last_cohort)
    return retention.where(
        in_cohort_range & (F.col("months_since_cohort") <= RETENTION_MONTHS)
    )


def build_retention_heatmap(
    retention: DataFrame, since: date, state: str | None = None
) -> DataFrame:
    """Pivot retention by cohort (rows) and age in months (columns), adding a 'mean' row. Optionally filter by state."""
    first_year = _filter_first_year(
        (
            retention
            if state is None
            else retention.where(F.col("customer_state") == state)
        ),
        since,
    )
    month_columns = [f"m{age}" for age in range(RETENTION_MONTHS + 1)]
    pivoted = (
        first_year.withColumn("age", F.concat(F.lit("m"), "months_since_cohort"))
        .groupBy("cohort_month_name")
        .pivot("age", month_columns)
        .avg("retention_rate_pct")
    )
    return pivoted.union(
        pivoted.agg(F.lit("mean"), *(F.avg(month) for month in month_columns))
    ).orderBy("cohort_month_name")


def compute_retention_curve(
    retention: DataFrame, first_cohort: date, last_cohort: date
) -> DataFrame:
    """Average retention by cohort age in months. A cohort's inactive months have no row and don't count as zero."""
    return (
        _filter_first_year(retention, first_cohort, last_cohort)
        .groupBy("months_since_cohort")
        .agg(
            *alias_columns(
                avg_retention_pct=F.avg("retention_rate_pct"),
                cohort_rows=F.count("*"),
                active_customers=F.sum("active_customers"),
            )
        )
        .orderBy("months_since_cohort")
    )


def compute_cumulative_revenue(
    retention: DataFrame, first_cohort: date, last_cohort: date
) -> DataFrame:
    """Compute cumulative revenue per acquired customer, active or not, over each cohort's first year."""
    return _filter_first_year(retention, first_cohort, last_cohort).select(
        "cohort_month_name",
        "customer_state",
        "months_since_cohort",
        "cohort_size",
        "cumulative_revenue",
        ratio("cumulative_revenue", "cohort_size").alias("revenue_per_customer"),
    )


def recommendations(cohort_summary: DataFrame, retention_curve: DataFrame) -> DataFrame:
    """Return one row with the top cohort, a lifetime value target and flags for recommended retention campaigns."""
    month3_retention = (
        retention_curve.where(F.col("months_since_cohort") == 3)
        .select("avg_retention_pct")
        .scalar()
    )
    metrics = cohort_summary.agg(
        *alias_columns(
            best_cohort=F.min_by("cohort_month_name", "ltv_rank"),
            best_cohort_ltv=F.min_by("customer_ltv", "ltv_rank"),
            avg_loyal_pct=F.avg("loyal_pct"),
            avg_one_time_pct=F.avg("one_time_pct"),
            avg_ltv=F.avg("customer_ltv"),
            target_ltv=F.avg("customer_ltv") * LTV_TARGET_FACTOR,
        )
    )
    return metrics.withColumn("month3_retention_pct", month3_retention).withColumns(
        {
            "needs_loyalty_program": holds(settled("avg_loyal_pct") < 30),
            "needs_win_back": holds(settled("month3_retention_pct") < 50),
            "needs_second_purchase_campaign": holds(settled("avg_one_time_pct") > 50),
        }
    )


def compute_person_retention(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and lifetime value to date, counting all of a person's accounts as one buyer."""
    orders = with_customer(
        fact_orders.where(status.is_not_canceled()), customers, "customer_unique_id"
    )
    monthly_activity = (
        aggregate_period_activity(orders, "customer_unique_id", "month")
        .groupBy(
            *alias_columns(
                cohort_month=F.col("cohort"),
                months_since_cohort=months_apart("cohort", "period"),
            )
        )
        .agg(
            *alias_columns(
                active_persons=F.count("*"), total_revenue=money_sum("revenue")
            )
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy(
        "months_since_cohort"
    )
    cohort_size = F.first("active_persons").over(cumulative_window)
    return monthly_activity.select(
        "cohort_month",
        "months_since_cohort",
        cohort_size.alias("cohort_size"),
        "active_persons",
        percent("active_persons", cohort_size).alias("retention_rate_pct"),
        "total_revenue",
        ratio(
            F.sum(cents("total_revenue")).over(cumulative_window) / 100, cohort_size
        ).alias("ltv_to_date"),
    )

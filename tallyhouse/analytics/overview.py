"""Business overview: headline KPIs, monthly trends and performance against targets."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import (
    cents,
    growth_pct,
    holds,
    money_avg,
    money_sum,
    month_label,
    or_zero,
    percent,
    percent_where,
    ratio,
    settled,
)
from tallyhouse.models import status
from tallyhouse.models.dimensions import with_customer
from tallyhouse.operators.frames import alias_columns, explode_records, union_all
from tallyhouse.operators.ranking import Ranking, summary_total

# KPI name -> (6-month target, 12-month target).
KPI_TARGETS = {
    "repeat_customer_rate": (40.0, 50.0),
    "avg_order_value": (180.0, 200.0),
    "customer_ltv": (200.0, 250.0),
    "top3_state_share": (60.0, 50.0),
    "avg_review_score": (4.15, 4.25),
    "on_time_pct": (94.5, 95.0),
}
LOWER_IS_BETTER = ("top3_state_share",)


def compute_headline_kpis(fact: DataFrame) -> DataFrame:
    """Return a single row with the totals, averages and date range of delivered orders."""
    first_date = F.min("order_purchase_date")
    last_date = F.max("order_purchase_date")
    return fact.where(status.is_delivered()).agg(
        *alias_columns(
            total_orders=F.count("*"),
            total_customers=F.count_distinct("customer_id"),
            total_revenue=money_sum("total_order_value"),
            avg_order_value=money_avg("total_order_value"),
            avg_review_score=F.avg("review_score"),
            on_time_pct=percent_where("is_on_time_delivery"),
            first_order_date=first_date,
            last_order_date=last_date,
            days_of_data=F.datediff(last_date, first_date).cast("long"),
        )
    )


def aggregate_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate delivered orders and revenue by purchase month. Undated orders are grouped under a null month."""
    return (
        fact.where(status.is_delivered())
        .groupBy(F.trunc("order_purchase_date", "month").alias("month"))
        .agg(
            *alias_columns(orders=F.count("*"), revenue=money_sum("total_order_value"))
        )
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def compute_status_shares(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per status. Status values are not normalized."""
    counts = fact.groupBy("order_status").agg(F.count("*").alias("orders"))
    return counts.withColumn(
        "percentage", percent("orders", summary_total("orders"))
    ).orderBy(F.desc("orders"))


def compute_share_below_threshold(fact: DataFrame, threshold: float) -> DataFrame:
    """Return a single row with the count and percentage of orders whose value is below `threshold`."""
    is_below = F.col("total_order_value") < threshold
    return fact.agg(
        *alias_columns(
            total_orders=F.count("*"),
            orders_below=F.count_if(is_below),
            share_below_pct=percent_where(is_below),
        )
    )


def compute_monthly_totals(monthly_sales: DataFrame) -> DataFrame:
    """Roll up the monthly mart across states, categories and tiers. `aov` is an unweighted average of averages."""
    return monthly_sales.groupBy("month_date").agg(
        *alias_columns(
            revenue=money_sum("total_revenue"),
            orders=F.sum("total_orders"),
            aov=F.avg("avg_order_value"),
        )
    )


def compute_monthly_growth(monthly_sales: DataFrame, as_of: date) -> DataFrame:
    """Return monthly totals with growth since the first month, flagging months from a year before `as_of` onward."""
    revenue_cents = cents("revenue")
    return (
        compute_monthly_totals(monthly_sales)
        .withColumns(
            {
                "growth_since_first_pct": growth_pct(
                    revenue_cents,
                    F.first(revenue_cents).over(Window.orderBy("month_date")),
                ),
                "in_last_12_months": F.col("month_date")
                >= F.add_months(F.lit(as_of), -12),
            }
        )
        .orderBy("month_date")
    )


def compute_recent_totals(
    monthly_sales: DataFrame, as_of: date, lookback_months: int
) -> DataFrame:
    """Return revenue and orders for each month starting at most `lookback_months` before `as_of`."""
    recent_sales = monthly_sales.where(
        F.col("month_date") >= F.add_months(F.lit(as_of), -lookback_months)
    )
    return compute_monthly_totals(recent_sales).drop("aov").orderBy("month_date")


def build_kpi_scorecard(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each KPI in `KPI_TARGETS` over delivered orders and return it alongside its targets.

    Orders are aggregated by customer and state, then by state, so the fact table is scanned once. Customers are
    identified by `customer_unique_id`; one with accounts in several states is counted in the state that sorts first.
    """
    customer_totals = (
        with_customer(
            fact.where(status.is_delivered()),
            customers,
            "customer_unique_id",
            "customer_state",
        )
        .groupBy("customer_unique_id", "customer_state")
        .agg(
            *alias_columns(
                orders=F.count("*"),
                cents=F.sum(cents("total_order_value")),
                score_sum=F.sum("review_score"),
                scored=F.count("review_score"),
                on_time=F.count_if("is_on_time_delivery"),
            )
        )
    )
    customer_window = Window.partitionBy("customer_unique_id")
    is_first_state = F.row_number().over(customer_window.orderBy("customer_state")) == 1
    state_totals = (
        customer_totals.withColumn(
            "own_orders", F.when(is_first_state, F.sum("orders").over(customer_window))
        )
        .groupBy("customer_state")
        .agg(
            *(F.sum(name).alias(name) for name in customer_totals.columns[2:]),
            *alias_columns(
                persons=F.count("own_orders"),
                returning=F.count_if(F.col("own_orders") >= 2),
            ),
        )
        .withColumn(
            "place", Ranking([F.isnull("customer_state"), F.desc("cents")]).by_window()
        )
    )
    is_top3_state = F.isnotnull("customer_state") & (F.col("place") <= 3)
    kpi_exprs = {
        "repeat_customer_rate": percent(F.sum("returning"), F.sum("persons")),
        "avg_order_value": ratio(F.sum("cents"), F.sum("orders")) / 100,
        "customer_ltv": ratio(F.sum("cents"), F.sum("persons")) / 100,
        "top3_state_share": percent(
            or_zero(F.sum(F.when(is_top3_state, F.col("cents")))), F.sum("cents")
        ),
        "avg_review_score": ratio(F.sum("score_sum"), F.sum("scored")),
        "on_time_pct": percent(F.sum("on_time"), F.sum("orders")),
    }
    kpi_rows = explode_records(
        *(
            alias_columns(
                kpi=F.lit(kpi),
                current_value=F.col(kpi),
                target_6m=F.lit(target_6m),
                target_12m=F.lit(target_12m),
            )
            for kpi, (target_6m, target_12m) in KPI_TARGETS.items()
        )
    )
    value = settled("current_value")
    target = F.col("target_6m")
    meets_target = F.when(
        F.col("kpi").isin(*LOWER_IS_BETTER), value <= target
    ).otherwise(value >= target)
    return (
        state_totals.agg(*alias_columns(**kpi_exprs))
        .select(kpi_rows)
        .withColumn("meets_6m_target", holds(meets_target))
    )


def compute_summary_metrics(
    fact: DataFrame, product_months: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Return one row per `metric`: five headline KPIs (`number`) and the top category and state by revenue (`label`)."""
    metric_exprs = {
        "Total Revenue": or_zero("total_revenue"),
        "Total Orders": F.col("total_orders"),
        "Avg Order Value": F.col("avg_order_value"),
        "Total Customers": F.col("total_customers"),
        "Avg Review Score": F.col("avg_review_score"),
    }
    metric_records = [
        alias_columns(
            metric=F.lit(metric),
            number=expr.cast("double"),
            label=F.lit(None).cast("string"),
        )
        for metric, expr in metric_exprs.items()
    ]

    def get_top_by_revenue(metric: str, mart: DataFrame, group_col: str) -> DataFrame:
        totals = (
            mart.dropna(subset=group_col)
            .groupBy(group_col)
            .agg(money_sum("total_revenue").alias("revenue"))
        )
        top_group = totals.orderBy(F.desc("revenue"), group_col).limit(1)
        return top_group.agg(
            *alias_columns(
                metric=F.lit(metric),
                number=F.lit(None).cast("double"),
                label=F.max(group_col),
            )
        )

    return union_all(
        [
            compute_headline_kpis(fact).select(explode_records(*metric_records)),
            get_top_by_revenue(
                "Top Product Category", product_months, "product_category"
            ),
            get_top_by_revenue("Top State", daily_sales, "customer_state"),
        ]
    )


def compute_concentration_metrics(
    segments: DataFrame, ranked_categories: DataFrame, ranked_states: DataFrame
) -> DataFrame:
    """Return a single row with the loyal customer share, highest-LTV segment and top-3 category and state shares."""
    loyal_share = F.sum(
        F.when(F.col("customer_segment") == "loyal", F.col("customer_share_pct"))
    )
    return segments.agg(
        *alias_columns(
            loyal_share_pct=loyal_share,
            highest_ltv_segment=F.max_by("customer_segment", "estimated_ltv"),
        )
    ).withColumns(
        {
            "top3_category_share_pct": ranked_categories.agg(
                F.max("top3_share_pct")
            ).scalar(),
            "top3_state_share_pct": ranked_states.agg(F.max("top3_share_pct")).scalar(),
        }
    )

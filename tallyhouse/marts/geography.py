"""City-level performance metrics and expansion priorities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    cents,
    first_match,
    holds,
    money_avg,
    money_sum,
    percent,
    percent_where,
    ratio,
    settled,
)
from tallyhouse.models import status
from tallyhouse.models.dimensions import CUSTOMER_SEGMENTS, with_customer
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import Ranking, summary_total, with_row_numbers

GRAIN = ("customer_state", "customer_city")


def performance(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute customer counts, service levels, shares, ranks and priorities per city with an order of any status.

    The number of cities grows with the data, so shares use state totals to avoid an unpartitioned window over cities.
    """
    revenue = cents("total_revenue")
    cities = with_row_numbers(
        _aggregate_city_metrics(customers.dropna(subset=list(GRAIN)), fact),
        {
            "city_revenue_rank_in_state": Ranking(
                [revenue.desc(), "customer_city"], ["customer_state"]
            ),
            "city_customer_rank_in_state": Ranking(
                [F.desc("total_customers"), "customer_city"], ["customer_state"]
            ),
            "city_revenue_rank_overall": Ranking([revenue.desc(), *GRAIN]),
        },
    )
    states = cities.groupBy("customer_state").agg(
        *alias_columns(
            state_revenue=F.sum(revenue),
            orders=F.sum("total_orders"),
            customers=F.sum("total_customers"),
        )
    )
    totals = F.struct(
        "state_revenue",
        *(summary_total(name).alias(f"all_{name}") for name in states.columns[1:]),
    )
    metrics = skew_join(
        cities,
        states.select("customer_state", totals.alias("totals")),
        "customer_state",
    ).withColumns(
        {
            "revenue_share_pct": percent(revenue, "totals.all_state_revenue"),
            "order_share_pct": percent("total_orders", "totals.all_orders"),
            "customer_share_pct": percent("total_customers", "totals.all_customers"),
            "city_share_of_state_revenue_pct": percent(revenue, "totals.state_revenue"),
            "retention_rate_pct": percent(
                F.col("loyal_customers") + F.col("repeat_customers"), "total_customers"
            ),
            "revenue_per_customer": ratio("total_revenue", "total_customers"),
            "orders_per_customer": ratio("total_orders", "total_customers"),
        }
    )
    return metrics.drop("totals").withColumns(priority_labels())


def _aggregate_city_metrics(customers: DataFrame, fact: DataFrame) -> DataFrame:
    customer_counts = customers.groupBy(*GRAIN).agg(
        F.count("*").alias("total_customers"),
        *(
            F.count_if(F.col("customer_segment") == segment).alias(
                f"{segment}_customers"
            )
            for segment in CUSTOMER_SEGMENTS.values()
        ),
    )
    order_metrics = (
        with_customer(fact, customers, *GRAIN)
        .groupBy(*GRAIN)
        .agg(
            *alias_columns(
                total_orders=F.count("*"),
                total_revenue=money_sum("total_order_value"),
                avg_order_value=money_avg("total_order_value"),
                total_products_sold=F.sum("total_products"),
                avg_products_per_order=F.avg("total_products"),
                avg_delivery_days=F.avg("delivery_days"),
                on_time_delivery_pct=percent_where("is_on_time_delivery"),
                late_delivery_pct=percent_where("is_late_delivery"),
                avg_review_score=F.avg("review_score"),
                positive_review_pct=percent_where(F.col("review_score") >= 4),
                avg_payment_methods=F.avg("payment_methods_count"),
                avg_installments=F.avg("max_installments"),
                delivered_orders=F.count_if(status.is_delivered()),
                canceled_orders=F.count_if(status.is_canceled()),
                cancellation_rate_pct=percent_where(status.is_canceled()),
            )
        )
    )
    return customer_counts.join(order_metrics, list(GRAIN))


def priority_labels() -> dict[str, Column]:
    """Return the market maturity, expansion priority and risk flag columns, using the agreed business thresholds."""
    avg_spend = F.col("revenue_per_customer")
    customer_count = F.col("total_customers")
    retention_pct = F.col("retention_rate_pct")
    on_time_pct = F.col("on_time_delivery_pct")
    review_score = settled("avg_review_score")
    maturity_rules = [
        ((avg_spend < 100) & (customer_count > 50), "High Potential"),
        ((avg_spend >= 200) & (customer_count > 100), "Established"),
        ((avg_spend >= 150) & (customer_count < 50), "Premium Niche"),
        ((avg_spend < 100) & (customer_count < 50), "Developing"),
    ]
    priority_rules = [
        (
            (retention_pct > 50) & (on_time_pct > 80) & (review_score > 4),
            "Expand Aggressively",
        ),
        ((retention_pct > 30) & (on_time_pct > 70), "Expand Cautiously"),
        ((retention_pct < 30) | (on_time_pct < 60), "Fix Operations First"),
    ]
    return {
        "market_maturity": first_match(maturity_rules, "Mature"),
        "expansion_priority": first_match(priority_rules, "Monitor"),
        "high_cancellation_risk": F.col("cancellation_rate_pct") > 5,
        "delivery_risk": F.col("late_delivery_pct") > 20,
        "satisfaction_risk": holds(review_score < 3.5),
    }

"""Rule-based churn risk: customer activity, six risk signals, their weighted score and recommended actions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    above,
    at_least,
    below,
    first_match,
    money_avg,
    money_sum,
    percent_where,
    ratio,
    settled,
)
from tallyhouse.models import status
from tallyhouse.operators.frames import alias_columns

TREND_DAYS = 90

# Each signal's weight in the risk score, in percent. Integers keep the score exact at the thresholds.
SIGNAL_WEIGHTS = {
    "recency_risk_score": 35,
    "engagement_risk_score": 20,
    "spend_risk_score": 20,
    "satisfaction_risk_score": 15,
    "service_risk_score": 5,
    "cancellation_risk_score": 5,
}

# Labels keyed by lower bound: risk score (inclusive) and days since last order (exclusive), respectively.
RISK_SEGMENTS = {
    80: "Critical Risk",
    60: "High Risk",
    40: "Medium Risk",
    20: "Low Risk",
}
CHURN_STATUS_THRESHOLDS = {180: "Churned", 90: "At Risk", 60: "Declining"}


def aggregate_customer_activity(fact: DataFrame, as_of: date) -> DataFrame:
    """Aggregate recency, frequency, spend, trend and service metrics per customer over dated orders of any status."""
    order_age_days = F.datediff(F.lit(as_of), "order_purchase_date").cast("long")
    in_recent_period = order_age_days <= TREND_DAYS
    in_previous_period = order_age_days.between(TREND_DAYS + 1, 2 * TREND_DAYS)
    order_value = F.col("total_order_value")
    return (
        status.filter_dated_orders(fact)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                first_order_date=F.min("order_purchase_date"),
                last_order_date=F.max("order_purchase_date"),
                customer_lifetime_days=F.max(order_age_days),
                days_since_last_order=F.min(order_age_days),
                total_orders=F.count("*"),
                avg_orders_per_month=ratio(F.count("*") * 30, F.max(order_age_days)),
                total_revenue=money_sum(order_value),
                avg_order_value=money_avg(order_value),
                orders_last_90_days=F.count_if(in_recent_period),
                orders_previous_90_days=F.count_if(in_previous_period),
                revenue_last_90_days=money_sum(
                    F.when(in_recent_period, order_value).otherwise(0)
                ),
                revenue_previous_90_days=money_sum(
                    F.when(in_previous_period, order_value).otherwise(0)
                ),
                avg_review_score=F.avg("review_score"),
                negative_reviews=F.count_if(F.col("review_score") <= 2),
                late_deliveries=F.count_if("is_late_delivery"),
                late_delivery_rate_pct=percent_where("is_late_delivery"),
                canceled_orders=F.count_if(status.is_canceled()),
                cancellation_rate_pct=percent_where(status.is_canceled()),
            )
        )
    )


def prediction(customers: DataFrame, fact: DataFrame, as_of: date) -> DataFrame:
    """Return one row per customer with orders: activity, churn risk, value tier and recommended campaign."""
    customer_attributes = customers.select(
        "customer_id",
        "customer_key",
        "customer_state",
        "customer_city",
        "customer_segment",
    )
    weighted_sum = sum(
        F.col(signal) * weight for signal, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        customer_attributes.join(
            aggregate_customer_activity(fact, as_of), "customer_id"
        )
        .withColumns(risk_signals())
        .withColumns(
            {
                "churn_risk_score": weighted_sum / 100,
                "churn_probability": weighted_sum / 10_000,
            }
        )
        .withColumns(retention_action_labels())
    )


def risk_signals() -> dict[str, Column]:
    """Return a score column from 0 to 100 for each risk signal, using the agreed thresholds."""
    recent_orders = F.col("orders_last_90_days")
    previous_orders = F.col("orders_previous_90_days")
    recent_spend = F.col("revenue_last_90_days")
    previous_spend = F.col("revenue_previous_90_days")
    engagement_rules = [
        ((recent_orders == 0) & (previous_orders > 0), 100),
        (recent_orders < previous_orders, 60),
        (recent_orders == previous_orders, 30),
    ]
    spend_rules = [
        ((recent_spend == 0) & (previous_spend > 0), 100),
        (recent_spend * 2 < previous_spend, 70),
        (recent_spend < previous_spend, 40),
    ]
    return {
        "recency_risk_score": above(
            "days_since_last_order", {180: 100, 120: 80, 90: 60, 60: 40, 30: 20}, 0
        ),
        "engagement_risk_score": first_match(engagement_rules, 0),
        "spend_risk_score": first_match(spend_rules, 0),
        "satisfaction_risk_score": below(
            settled("avg_review_score"), {2.5: 80, 3.5: 50, 4: 20}, 0
        ),
        "service_risk_score": above(
            "late_delivery_rate_pct", {50: 70, 30: 40, 15: 20}, 0
        ),
        "cancellation_risk_score": above("cancellation_rate_pct", {20: 60, 10: 30}, 0),
    }


def retention_action_labels() -> dict[str, Column]:
    """Return the churn, value tier, retention priority and campaign label columns, using the agreed thresholds."""
    risk_score = F.col("churn_risk_score")
    days_inactive = F.col("days_since_last_order")
    revenue = F.col("total_revenue")
    order_count = F.col("total_orders")
    value_tier_rules = [
        ((revenue >= 1000) & (order_count >= 5), "VIP"),
        ((revenue >= 500) & (order_count >= 3), "High Value"),
        (revenue >= 200, "Medium Value"),
    ]
    priority_rules = [
        ((risk_score >= 60) & (revenue >= 500), "URGENT: High-value at risk"),
        (risk_score >= 60, "High: At risk customer"),
        ((risk_score >= 40) & (revenue >= 300), "Medium: Monitor closely"),
    ]
    campaign_rules = [
        (days_inactive > 180, "Win-back campaign"),
        (
            (days_inactive > 90) & (F.col("negative_reviews") > 0),
            "Satisfaction recovery",
        ),
        ((days_inactive > 90) & (F.col("avg_order_value") < 100), "Incentive offer"),
        ((days_inactive > 60) & (order_count == 1), "Second purchase campaign"),
        (days_inactive > 60, "Re-engagement email"),
    ]
    return {
        "churn_risk_segment": at_least(risk_score, RISK_SEGMENTS, "Healthy"),
        "churn_status": above(days_inactive, CHURN_STATUS_THRESHOLDS, "Active"),
        "customer_value_tier": first_match(value_tier_rules, "Low Value"),
        "retention_priority": first_match(priority_rules, "Low: Standard monitoring"),
        "recommended_action": first_match(campaign_rules, "Standard nurture"),
    }

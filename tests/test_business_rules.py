"""Boundary tests for every mart label, with hand-computed expected values at and near each threshold."""

from tallyhouse.marts import categories, churn, executive, geography
from tallyhouse.operators.frames import literal_frame


def assert_rule(spark, rule, input_columns, cases):
    """Check `rule` against cases that list a value for each space-separated input column, then the expected result."""
    schema = ", ".join(f"{name} double" for name in input_columns.split())
    results = (
        literal_frame(spark, [case[:-1] for case in cases], schema)
        .select(rule)
        .collect()
    )
    assert [(*case[:-1], result) for case, (result,) in zip(cases, results)] == cases


def test_category_labels(spark):
    labels = categories.strategy_labels()
    tier_cases = [
        (10, "Core Category"),
        (5, "Growth Category"),
        (2, "Emerging Category"),
        (1.99, "Niche Category"),
    ]
    assert_rule(spark, labels["strategic_tier"], "revenue_share_pct", tier_cases)
    performance_cases = [
        (4, 5, 30, "Star Performer"),
        (3.8, 2, 30, "Solid Performer"),
        (3.49, 9, 0, "Needs Improvement"),
        (4.5, 1.9, 20.1, "Needs Improvement"),
        (None, 0.9, None, "Under Development"),
        (3.5, 1, 20, "Stable"),
    ]
    input_columns = "avg_review_score revenue_share_pct negative_review_pct"
    assert_rule(spark, labels["performance_status"], input_columns, performance_cases)
    opportunity_cases = [
        (1001, 1.49, 49, 99, 4, 501, 81, 2, "High Repeat Potential"),
        (1000, 1.49, 49, 99, 4, 501, 81, 2, "Upsell Opportunity"),
        (1001, 1.5, 50, 99, 4, 501, 81, 2, "Expand Seller Base"),
        (1001, 1.5, 49, 100, 5, 501, 81, 2, "Marketing Opportunity"),
        (1001, 1.5, 50, 100, 4, 500, 80, 2, "Optimize Operations"),
    ]
    input_columns = (
        "unique_customers orders_per_customer avg_product_price revenue_per_customer unique_sellers total_orders "
        "positive_review_pct revenue_share_pct"
    )
    assert_rule(spark, labels["opportunity"], input_columns, opportunity_cases)


def test_freight_of_exactly_thirty_percent_is_not_flagged_despite_float_error(spark):
    assert 0.9 > 3 * 0.3
    cases = [(0.9, 3, False), (0.91, 3, True), (None, 3, False)]
    assert_rule(
        spark,
        categories.strategy_labels()["logistics_risk"],
        "avg_freight_per_item avg_product_price",
        cases,
    )


def test_city_labels(spark):
    labels = geography.priority_labels()
    maturity_cases = [
        (99, 51, "High Potential"),
        (200, 101, "Established"),
        (150, 49, "Premium Niche"),
        (99, 49, "Developing"),
        (99, 50, "Mature"),
        (200, 100, "Mature"),
        (100, 51, "Mature"),
    ]
    assert_rule(
        spark,
        labels["market_maturity"],
        "revenue_per_customer total_customers",
        maturity_cases,
    )
    priority_cases = [
        (51, 81, 4.01, "Expand Aggressively"),
        (51, 81, 4.000000000000001, "Expand Cautiously"),
        (31, 71, None, "Expand Cautiously"),
        (29, 99, 5, "Fix Operations First"),
        (99, 59, 5, "Fix Operations First"),
        (30, 60, 5, "Monitor"),
    ]
    input_columns = "retention_rate_pct on_time_delivery_pct avg_review_score"
    assert_rule(spark, labels["expansion_priority"], input_columns, priority_cases)


def test_churn_signals(spark):
    signals = churn.risk_signals()
    recency_cases = [(181, 100), (180, 80), (120, 60), (90, 40), (60, 20), (30, 0)]
    assert_rule(
        spark, signals["recency_risk_score"], "days_since_last_order", recency_cases
    )
    engagement_cases = [(0, 1, 100), (1, 2, 60), (0, 0, 30), (2, 1, 0)]
    assert_rule(
        spark,
        signals["engagement_risk_score"],
        "orders_last_90_days orders_previous_90_days",
        engagement_cases,
    )
    spend_cases = [
        (0, 0.01, 100),
        (49.99, 100, 70),
        (50, 100, 40),
        (100, 100, 0),
        (-5, 0, 70),
    ]
    assert_rule(
        spark,
        signals["spend_risk_score"],
        "revenue_last_90_days revenue_previous_90_days",
        spend_cases,
    )
    satisfaction_cases = [
        (2.49, 80),
        (2.5, 50),
        (3.5, 20),
        (3.9999999999999996, 0),
        (None, 0),
    ]
    assert_rule(
        spark,
        signals["satisfaction_risk_score"],
        "avg_review_score",
        satisfaction_cases,
    )
    assert_rule(
        spark,
        signals["service_risk_score"],
        "late_delivery_rate_pct",
        [(51, 70), (50, 40), (30, 20), (15, 0)],
    )
    assert_rule(
        spark,
        signals["cancellation_risk_score"],
        "cancellation_rate_pct",
        [(21, 60), (20, 30), (10, 0)],
    )


def test_retention_action_labels(spark):
    labels = churn.retention_action_labels()
    tier_cases = [
        (1000, 5, "VIP"),
        (1000, 4, "High Value"),
        (500, 2, "Medium Value"),
        (199.99, 9, "Low Value"),
    ]
    assert_rule(
        spark, labels["customer_value_tier"], "total_revenue total_orders", tier_cases
    )
    priority_cases = [
        (60, 500, "URGENT: High-value at risk"),
        (60, 499, "High: At risk customer"),
        (40, 300, "Medium: Monitor closely"),
        (59.5, 299, "Low: Standard monitoring"),
    ]
    assert_rule(
        spark,
        labels["retention_priority"],
        "churn_risk_score total_revenue",
        priority_cases,
    )
    action_cases = [
        (181, 1, 99, 1, "Win-back campaign"),
        (180, 1, 99, 1, "Satisfaction recovery"),
        (91, 0, 99, 1, "Incentive offer"),
        (91, 0, 100, 1, "Second purchase campaign"),
        (90, 1, 99, 2, "Re-engagement email"),
        (60, 1, 99, 1, "Standard nurture"),
    ]
    input_columns = (
        "days_since_last_order negative_reviews avg_order_value total_orders"
    )
    assert_rule(spark, labels["recommended_action"], input_columns, action_cases)


def test_health_score(spark):
    input_columns = (
        "revenue_growth_qoq_pct quarterly_retention_rate_pct avg_review_score geographic_concentration_pct "
        "category_concentration_pct on_time_delivery_pct"
    )
    cases = [
        (20, 50, 4.5, 29, 19, 90, 100),
        (10, 40, 4, 30, 20, 80, 15 + 20 + 15 + 12 + 7 + 7),
        (5, 30, 3.5, 40, 30, 70, 10 + 15 + 10 + 8 + 5 + 5),
        (None, None, None, None, None, None, 5 + 10 + 5 + 5 + 5 + 3),
    ]
    assert_rule(spark, executive.health_score(), input_columns, cases)

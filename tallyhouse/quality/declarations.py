"""Data quality check suites for the sources, staging views, star schema and marts."""

from tallyhouse.quality.checks import (
    WARN_ONLY,
    AcceptedValues,
    Check,
    Expression,
    NotNull,
    Range,
    Relationship,
    Suite,
    Unique,
)

# Values expected from the marketplace's source systems.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def not_null_checks(*columns: str) -> list[Check]:
    """Return a not-null check for each column."""
    return [NotNull(column) for column in columns]


def with_not_null_checks(*checks: Check) -> list[Check]:
    """Return the given checks plus a not-null check for each of their columns."""
    return [*not_null_checks(*(check.column for check in checks)), *checks]


def unique_key_checks(*columns: str) -> list[Check]:
    """Return not-null and uniqueness checks for each column individually."""
    return with_not_null_checks(*(Unique(column) for column in columns))


def non_negative_checks(*columns: str) -> list[Check]:
    return [Range(column, 0) for column in columns]


def percentage_checks(*columns: str) -> list[Check]:
    return [Range(column, 0, 100) for column in columns]


SOURCE_CHECKS: Suite = {
    "orders_raw": unique_key_checks("order_id"),
    "customers_raw": [
        *unique_key_checks("customer_id"),
        *not_null_checks("customer_unique_id"),
    ],
    "products_raw": unique_key_checks("product_id"),
    "order_items_raw": not_null_checks("order_id", "order_item_id"),
    "order_payments_raw": not_null_checks("order_id"),
    "order_reviews_raw": not_null_checks("review_id", "order_id"),
    "sellers_raw": unique_key_checks("seller_id"),
}

STAGING_CHECKS: Suite = {
    "stg_orders": [
        *unique_key_checks("order_id"),
        *with_not_null_checks(
            Relationship("customer_id", "stg_customers"),
            AcceptedValues("order_status", ORDER_STATUSES),
        ),
        *not_null_checks("order_purchase_timestamp"),
        Range("delivery_days", 0, 365, where="is_delivered"),
    ],
    "stg_customers": [
        *unique_key_checks("customer_id"),
        *not_null_checks("customer_unique_id", "customer_state"),
    ],
    "stg_products": [
        *unique_key_checks("product_id"),
        *not_null_checks("product_category_name_en"),
        Range("product_weight_g", 0, 100_000),
    ],
    "stg_order_items": [
        Unique("order_id", ("order_item_id",)),
        *not_null_checks("order_item_id"),
        *with_not_null_checks(
            Relationship("order_id", "stg_orders"),
            Relationship("product_id", "stg_products"),
            Relationship("seller_id", "stg_sellers"),
            Range("price", 0, 10_000),
            Range("freight_value", 0, 1_000),
        ),
    ],
    "stg_payments": [
        Unique("order_id", ("payment_sequential",)),
        *not_null_checks("payment_sequential"),
        *with_not_null_checks(
            Relationship("order_id", "stg_orders"),
            AcceptedValues("payment_type", PAYMENT_TYPES),
            Range("payment_value", 0, 100_000),
        ),
    ],
    "stg_sellers": [*unique_key_checks("seller_id"), *not_null_checks("seller_state")],
    "stg_reviews": [
        *not_null_checks("review_id", "review_score"),
        *with_not_null_checks(
            Relationship("order_id", "stg_orders"),
            AcceptedValues("review_sentiment", ("positive", "neutral", "negative")),
        ),
    ],
}

# The accepted values below are labels that dashboards and campaigns depend on. They are hardcoded
# rather than imported from the models, so that changing a label in a model fails its check.
WAREHOUSE_CHECKS: Suite = {
    "dim_customer": [
        *unique_key_checks("customer_key", "customer_id"),
        *with_not_null_checks(
            AcceptedValues("customer_segment", ("loyal", "repeat", "one_time")),
            Range("total_orders", 0, 1_000),
        ),
    ],
    "dim_product": [
        *unique_key_checks("product_key", "product_id"),
        *not_null_checks("product_category_name_en"),
        *with_not_null_checks(
            AcceptedValues(
                "sales_tier",
                ("best_seller", "popular", "moderate", "low_volume", "no_sales"),
            )
        ),
    ],
    "dim_seller": [
        *unique_key_checks("seller_key", "seller_id"),
        *with_not_null_checks(
            AcceptedValues(
                "seller_tier",
                (
                    "high_volume",
                    "medium_volume",
                    "low_volume",
                    "occasional",
                    "no_sales",
                ),
            )
        ),
    ],
    "dim_date": [
        *unique_key_checks("date_key", "date_day"),
        *not_null_checks("year", "is_weekend"),
    ],
    "fact_orders": [
        *unique_key_checks("order_key", "order_id"),
        *not_null_checks("purchase_date_key"),
        *with_not_null_checks(
            Relationship("customer_key", "dim_customer"),
            AcceptedValues("order_status", ORDER_STATUSES),
            Range("total_order_value", 0, 100_000),
            Range("total_payment_value", 0, 100_000),
        ),
        Range("review_score", 1, 5),
        Expression(
            "has_payment_mismatch",
            "abs(total_payment_value - total_order_value) < 10 or has_payment_mismatch",
            severity=WARN_ONLY,
        ),
    ],
}

MART_CHECKS: Suite = {
    "mart_sales_daily": [
        *not_null_checks("order_date"),
        *with_not_null_checks(*non_negative_checks("total_orders", "total_revenue")),
        *percentage_checks("delivery_rate_pct", "on_time_rate_pct"),
    ],
    "mart_sales_monthly": [
        *not_null_checks("month_date"),
        *with_not_null_checks(*non_negative_checks("total_orders", "total_revenue")),
        *non_negative_checks("avg_daily_orders", "avg_daily_revenue"),
    ],
    "mart_customer_cohorts": [
        *not_null_checks("cohort_month"),
        *with_not_null_checks(Range("cohort_size", 0, inclusive=False)),
        *non_negative_checks("customer_ltv", "avg_orders_per_customer"),
        *percentage_checks("loyal_pct", "repeat_pct", "one_time_pct"),
    ],
    "mart_customer_retention": [
        *not_null_checks("cohort_month", "activity_month"),
        *with_not_null_checks(
            Range("cohort_size", 0, inclusive=False),
            *non_negative_checks("months_since_cohort", "active_customers"),
            *percentage_checks("retention_rate_pct"),
        ),
        *percentage_checks("mom_retention_pct"),
        *non_negative_checks("cumulative_revenue"),
    ],
    "mart_product_performance": [
        *not_null_checks("month_date", "product_id"),
        *with_not_null_checks(*non_negative_checks("total_orders", "total_revenue")),
        Range("avg_review_score", 1, 5),
        Range("category_revenue_rank", 0, inclusive=False),
        Range("overall_revenue_rank", 0, inclusive=False),
        *percentage_checks("on_time_delivery_pct", "freight_pct"),
    ],
    "mart_customer_retention_quarterly": [
        Unique(
            "cohort_quarter_start",
            ("customer_state", "customer_city", "quarters_since_cohort"),
        ),
        *not_null_checks("cohort_quarter_start", "customer_state", "customer_city"),
        *with_not_null_checks(
            Range("quarters_since_cohort", 0, 20),
            *percentage_checks("retention_rate_pct"),
        ),
        Range("ltv_to_date", 0, 100_000),
    ],
    "mart_geographic_performance": [
        Unique("customer_state", ("customer_city",)),
        *not_null_checks("customer_state", "customer_city"),
        *percentage_checks("retention_rate_pct"),
        *with_not_null_checks(
            *non_negative_checks("total_revenue"),
            AcceptedValues(
                "expansion_priority",
                (
                    "Expand Aggressively",
                    "Expand Cautiously",
                    "Fix Operations First",
                    "Monitor",
                ),
            ),
            AcceptedValues(
                "market_maturity",
                (
                    "High Potential",
                    "Established",
                    "Premium Niche",
                    "Developing",
                    "Mature",
                ),
            ),
        ),
    ],
    "mart_unit_economics": [
        Range("ltv_cac_ratio", 0, 100),
        *with_not_null_checks(
            Range("cac", 0, 1_000),
            Range("cohort_health_score", 0, 100),
            AcceptedValues(
                "unit_economics_status",
                (
                    "CRITICAL: Not recovering CAC",
                    "WARNING: Low margins",
                    "ACCEPTABLE: Room for improvement",
                    "GOOD: Healthy unit economics",
                    "EXCELLENT: Strong unit economics",
                ),
            ),
        ),
    ],
    "mart_churn_prediction": [
        *unique_key_checks("customer_key"),
        *not_null_checks("retention_priority"),
        *with_not_null_checks(
            Range("churn_risk_score", 0, 100),
            Range("churn_probability", 0, 1),
            AcceptedValues(
                "churn_status", ("Churned", "At Risk", "Declining", "Active")
            ),
            AcceptedValues(
                "churn_risk_segment",
                ("Critical Risk", "High Risk", "Medium Risk", "Low Risk", "Healthy"),
            ),
        ),
    ],
    "mart_category_performance": [
        *unique_key_checks("category"),
        *percentage_checks("revenue_share_pct"),
        *with_not_null_checks(
            *non_negative_checks("total_revenue"),
            AcceptedValues(
                "strategic_tier",
                (
                    "Core Category",
                    "Growth Category",
                    "Emerging Category",
                    "Niche Category",
                ),
            ),
            AcceptedValues(
                "performance_status",
                (
                    "Star Performer",
                    "Solid Performer",
                    "Needs Improvement",
                    "Under Development",
                    "Stable",
                ),
            ),
        ),
    ],
    "mart_executive_summary": [
        *unique_key_checks("quarter_start"),
        *percentage_checks("quarterly_retention_rate_pct"),
        *with_not_null_checks(
            *non_negative_checks("total_revenue"),
            Range("strategic_health_score", 0, 100),
        ),
    ],
}

ALL_CHECKS: Suite = {
    **SOURCE_CHECKS,
    **STAGING_CHECKS,
    **WAREHOUSE_CHECKS,
    **MART_CHECKS,
}


def _select_checks(
    model: str, check_types: tuple[type[Check], ...], *columns: str
) -> list[Check]:
    return [
        check
        for check in ALL_CHECKS[model]
        if isinstance(check, check_types) and check.column in columns
    ]


_RULE_CHECK_TYPES = (AcceptedValues, Range, Relationship, Expression)

# The subset of warehouse checks that protects joins and monetary values: keys, relationships, statuses and amounts.
STAR_SCHEMA_CORE_CHECKS: Suite = {
    "dim_customer": [
        *unique_key_checks("customer_key", "customer_id"),
        *_select_checks(
            "dim_customer", _RULE_CHECK_TYPES, "customer_segment", "total_orders"
        ),
    ],
    "dim_product": unique_key_checks("product_key", "product_id"),
    "dim_seller": unique_key_checks("seller_key", "seller_id"),
    "fact_orders": [
        *unique_key_checks("order_key", "order_id"),
        *not_null_checks("order_status"),
        *(
            check
            for check in ALL_CHECKS["fact_orders"]
            if isinstance(check, _RULE_CHECK_TYPES)
        ),
    ],
}

# Range checks for the mart metrics where bad source data surfaces as impossible revenue, rates and scores.
MART_RANGE_CHECKS: Suite = {
    model: _select_checks(model, (Range,), *columns)
    for model, columns in {
        "mart_sales_daily": ["total_revenue"],
        "mart_sales_monthly": ["total_revenue"],
        "mart_product_performance": [
            "total_revenue",
            "freight_pct",
            "avg_review_score",
        ],
        "mart_geographic_performance": ["total_revenue"],
        "mart_customer_cohorts": [
            "customer_ltv",
            "loyal_pct",
            "repeat_pct",
            "one_time_pct",
        ],
        "mart_customer_retention": [
            "cumulative_revenue",
            "retention_rate_pct",
            "mom_retention_pct",
        ],
        "mart_customer_retention_quarterly": ["ltv_to_date"],
        "mart_unit_economics": ["ltv_cac_ratio"],
        "mart_churn_prediction": ["churn_risk_score"],
    }.items()
}

"""Catalog of all models, with their inputs and storage layouts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.marts import (
    categories,
    churn,
    cohorts,
    economics,
    executive,
    geography,
    products,
    sales,
)
from tallyhouse.models import dimensions, fact, staging
from tallyhouse.sources.table import Layout


@dataclass(frozen=True)
class Model:
    """A model definition. `define` is called with the DataFrames of `inputs`, then the values of `parameters`.

    Each entry in `parameters` names an attribute of `Settings`.
    """

    define: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    parameters: tuple[str, ...] = ()
    layout: Layout = Layout()


STAGING = {
    "stg_orders": Model(staging.orders, ("orders_raw",)),
    "stg_customers": Model(staging.customers, ("customers_raw",)),
    "stg_products": Model(staging.products, ("products_raw",)),
    "stg_order_items": Model(staging.order_items, ("order_items_raw",)),
    "stg_payments": Model(staging.payments, ("order_payments_raw",)),
    "stg_sellers": Model(staging.sellers, ("sellers_raw",)),
    "stg_reviews": Model(staging.reviews, ("order_reviews_raw",)),
}

DIMENSIONS = {
    "dim_customer": Model(
        dimensions.customer, ("stg_customers", "stg_orders", "stg_reviews")
    ),
    "dim_product": Model(
        dimensions.product, ("stg_products", "stg_order_items", "stg_reviews")
    ),
    "dim_seller": Model(dimensions.seller, ("stg_sellers", "stg_order_items")),
    "dim_date": Model(dimensions.calendar, ("stg_orders",), ("calendar",)),
}

FACTS = {
    "fact_orders": Model(
        fact.order_fact,
        (
            "stg_orders",
            "stg_customers",
            "stg_order_items",
            "stg_payments",
            "stg_reviews",
        ),
        layout=fact.FACT_LAYOUT,
    ),
}

MARTS = {
    "mart_sales_daily": Model(
        sales.daily,
        ("fact_orders", "dim_customer", "stg_order_items", "dim_product"),
        ("calendar",),
        Layout("order_date", ("product_category", "customer_state")),
    ),
    "mart_sales_monthly": Model(sales.monthly, ("mart_sales_daily",)),
    "mart_product_performance": Model(products.performance, ("product_months",)),
    "mart_category_performance": Model(
        categories.performance,
        ("stg_order_items", "stg_products", "stg_orders", "stg_reviews"),
    ),
    "mart_geographic_performance": Model(
        geography.performance,
        ("dim_customer", "fact_orders"),
        layout=Layout(cluster_by=geography.GRAIN),
    ),
    "mart_customer_cohorts": Model(cohorts.lifetime, ("dim_customer", "fact_orders")),
    "mart_customer_retention": Model(
        cohorts.monthly_retention, ("dim_customer", "fact_orders")
    ),
    "mart_customer_retention_quarterly": Model(
        cohorts.quarterly_retention,
        ("dim_customer", "fact_orders"),
        layout=Layout("cohort_quarter_start", geography.GRAIN),
    ),
    "mart_unit_economics": Model(
        economics.unit_economics, ("mart_customer_retention_quarterly",), ("costs",)
    ),
    "mart_churn_prediction": Model(
        churn.prediction,
        ("dim_customer", "fact_orders"),
        ("as_of",),
        Layout(cluster_by=("churn_risk_segment", "customer_state")),
    ),
    "mart_executive_summary": Model(
        executive.summary,
        (
            "quarter_kpis",
            "quarter_concentration",
            "mart_customer_retention_quarterly",
            "mart_churn_prediction",
        ),
    ),
}

# All columns that the marts read from their two most common input tables.
MART_INPUT_COLUMNS = {
    "fact_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_date",
        "total_products",
        "total_order_value",
        "total_payment_value",
        "payment_methods_count",
        "max_installments",
        "has_payment_mismatch",
        "review_score",
        "review_sentiment",
        "delivery_days",
        "is_delivered",
        "is_on_time_delivery",
        "is_late_delivery",
        "has_data_quality_issue",
    ),
    "dim_customer": (
        "customer_id",
        "customer_key",
        "customer_state",
        "customer_city",
        "customer_segment",
    ),
}

# Intermediate models that are useful on their own. Not persisted, since their marts contain all their rows and columns.
INTERMEDIATE_MODELS = {
    "product_months": Model(
        products.monthly_figures,
        ("fact_orders", "stg_order_items", "dim_product", "dim_seller"),
    ),
    "quarter_kpis": Model(executive.quarter_kpis, ("fact_orders",)),
    "quarter_concentration": Model(
        executive.concentration,
        ("fact_orders", "dim_customer", "stg_order_items", "stg_products"),
    ),
}

# Marketing spend isn't part of the nightly extract, so its models are in no group and must be selected by name.
ON_DEMAND_STAGING = {
    "stg_marketing_spend": Model(staging.marketing_spend, ("marketing_spend_raw",))
}
ON_DEMAND_MARTS = {
    "unit_economics_from_spend": Model(
        economics.from_spend,
        ("mart_customer_retention_quarterly", "stg_marketing_spend"),
        ("costs",),
    ),
}

TABLES = DIMENSIONS | FACTS | MARTS
MATERIALIZABLE_MODELS = TABLES | ON_DEMAND_MARTS
SELECTABLE_MODELS = STAGING | ON_DEMAND_STAGING | MATERIALIZABLE_MODELS
MODELS = SELECTABLE_MODELS | INTERMEDIATE_MODELS
LAYERS = {"staging": STAGING, "warehouse": DIMENSIONS | FACTS, "mart": MARTS}
GROUPS = LAYERS | {"dimension": DIMENSIONS, "fact": FACTS, "all": STAGING | TABLES}


def get_upstream_models(name: str) -> set[str]:
    """Return all models that `name` depends on, directly or transitively."""
    direct_deps = {dep for dep in MODELS[name].inputs if dep in MODELS}
    return direct_deps.union(*(get_upstream_models(dep) for dep in direct_deps))


def select(selection: Iterable[str], with_upstream: bool = False) -> list[str]:
    """Resolve model names and `GROUPS` names to staging view and table names, in catalog order."""
    selected: set[str] = set()
    for name in selection:
        if name not in GROUPS and name not in SELECTABLE_MODELS:
            raise ValueError(
                f"{name!r} is neither a model nor one of the groups {', '.join(GROUPS)}"
            )
        selected.update(GROUPS.get(name, [name]))
    if with_upstream:
        selected = selected.union(*(get_upstream_models(name) for name in selected))
    return [name for name in SELECTABLE_MODELS if name in selected]

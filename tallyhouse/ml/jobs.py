"""Training jobs. Each saves its model and metrics under `<warehouse_dir>/models/<job>/` and returns its predictions.

The default cut-offs hold out the last months of the marketplace extract.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import compute_rfm_metrics
from tallyhouse.ml import (
    churn,
    clusters,
    delivery,
    forecast,
    recommendations,
    sentiment,
)
from tallyhouse.ml.fitted import Fitted
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import EXTRACT_DAY


def _save_model(warehouse: Warehouse, name: str, fitted: Fitted) -> DataFrame:
    return fitted.save(warehouse.new_output_folder(f"models/{name}")).predictions


def churn_model(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2018, 7, 19),
    horizon_days: int = 90,
) -> DataFrame:
    """Train a model to predict each customer's churn probability, as a check on the rule-based churn score."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fitted = churn.fit(
        *warehouse.frames("fact_orders", "stg_reviews"), cut_off, horizon_days
    )
    return _save_model(warehouse, "churn_model", fitted)


def review_sentiment_model(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2018, 6, 1),
) -> DataFrame:
    """Train a sentiment classifier on review messages, for feedback that has no score."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    return _save_model(
        warehouse,
        "review_sentiment_model",
        sentiment.fit(warehouse.frame("stg_reviews"), cut_off),
    )


def daily_orders_forecast(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2018, 9, 18),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each state's daily orders for the `horizon_days` days after `cut_off`."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fitted = forecast.fit(
        *warehouse.frames("fact_orders", "stg_customers"), cut_off, horizon_days
    )
    return _save_model(warehouse, "daily_orders_forecast", fitted)


def delivery_days_model(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2018, 6, 1),
) -> DataFrame:
    """Train a model to predict delivery time at checkout."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    table_names = (
        "fact_orders",
        "stg_order_items",
        "stg_products",
        "stg_customers",
        "stg_sellers",
        "geolocation_raw",
    )
    return _save_model(
        warehouse,
        "delivery_days_model",
        delivery.fit(*warehouse.frames(*table_names), cut_off),
    )


def product_recommendations(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2018, 7, 19),
    count: int = 5,
) -> DataFrame:
    """Recommend products each customer has not yet purchased, for cross-sell and win-back campaigns."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    fitted = recommendations.fit(
        *warehouse.frames("fact_orders", "stg_order_items", "stg_products"),
        cut_off,
        count,
    )
    return _save_model(warehouse, "product_recommendations", fitted)


def customer_clusters(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = EXTRACT_DAY,
    count: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    warehouse = Warehouse(spark, raw_dir, warehouse_dir)
    rfm_metrics = compute_rfm_metrics(warehouse.frame("fact_orders"), as_of)
    return _save_model(warehouse, "customer_clusters", clusters.fit(rfm_metrics, count))

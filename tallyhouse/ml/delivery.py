"""Predict an order's delivery time in days from features available at purchase time.

Delivery times are skewed, so the target is log-transformed. The regression then estimates the median, which
minimises absolute error and is robust to outliers such as a parcel lost for a year.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import elapsed_days, or_zero, start_of_day
from tallyhouse.ml.fitted import Fitted, Quality, constant_model
from tallyhouse.models.places import build_shipments
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize

MAX_DELIVERY_DAYS = 365

PREDICTED_DAYS_SQL = f"select *, least(greatest(expm1(prediction), 0), {MAX_DELIVERY_DAYS}) as predicted_days from __THIS__"


def _features() -> dict[str, Column]:
    """Build feature columns, imputing numeric nulls with 0 and flagging them so the model can learn their effect."""
    promised_days = elapsed_days(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    numeric_features = {
        "log_promised_days": F.log1p(
            F.when(promised_days.between(0, MAX_DELIVERY_DAYS), promised_days)
        ),
        "km": F.col("km"),
        "root_km": F.sqrt("km"),
        "crosses_states": F.col("crosses_states").cast("double"),
        "log_heaviest_g": F.log1p("heaviest_g"),
        "log_lines": F.log("lines"),
    }
    return {
        **{name: or_zero(value) for name, value in numeric_features.items()},
        **{f"no_{name}": value.isNull() for name, value in numeric_features.items()},
        **{
            f"weekday_{day}": F.weekday("order_purchase_date") == day
            for day in range(1, 7)
        },
    }


def fit(
    fact: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    cutoff: date,
) -> Fitted:
    """Train on orders delivered before `cutoff` and predict delivery times for orders placed on or after it."""
    shipment_metrics = (
        build_shipments(fact, lines, customers, sellers, geolocation)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                km=F.max("km"),
                crosses_states=F.bool_or(
                    F.col("seller_state") != F.col("customer_state")
                ),
            )
        )
    )
    line_metrics = (
        skew_join(lines, products, "product_id", "left")
        .groupBy("order_id")
        .agg(*alias_columns(lines=F.count("*"), heaviest_g=F.max("product_weight_g")))
    )
    features = _features()
    orders = materialize(
        fact.where(F.col("delivery_days").between(0, MAX_DELIVERY_DAYS))
        .join(shipment_metrics, "order_id", "left")
        .join(line_metrics, "order_id", "left")
        .select(
            "order_id",
            "delivery_days",
            (F.col("order_delivered_customer_date") < start_of_day(cutoff)).alias(
                "is_past"
            ),
            (F.col("order_purchase_date") >= cutoff).alias("is_future"),
            *alias_columns(**features),
        )
    )

    # An order recorded as delivered before its purchase can have both flags; exclude it to avoid label leakage.
    train_df = orders.where(F.col("is_past") & ~F.col("is_future"))
    # An exact median is cheap: it needs only a count per distinct value, and `MAX_DELIVERY_DAYS` bounds cardinality.
    median = train_df.agg(F.median("delivery_days")).first()[0]
    model = (
        constant_model("double(0)", "predicted_days")
        if median is None
        else _train(train_df, list(features))
    )
    predictions = model.transform(orders.where("is_future")).select(
        "order_id", "delivery_days", "predicted_days"
    )
    mae_exprs = (
        F.avg(F.abs(F.col("delivery_days") - pred))
        for pred in (F.col("predicted_days"), F.lit(median))
    )
    quality = Quality(
        "mean absolute error in days, against the median",
        *predictions.agg(*mae_exprs).first(),
    )
    return Fitted(predictions, {"model": model}, [quality])


def _train(train_df: DataFrame, feature_columns: list[str]) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LinearRegression(solver="normal", regParam=0.001),
        SQLTransformer(statement=PREDICTED_DAYS_SQL),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.log1p("delivery_days"))
    )

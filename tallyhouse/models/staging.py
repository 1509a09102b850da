"""Staging views that clean and flag the raw tables. Nothing is persisted, and only duplicate bookings are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import at_least, holds, or_zero, trim_whitespace, whole_days
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.models import status

UNCATEGORIZED = "uncategorized"
SENTIMENTS = ("positive", "neutral", "negative")


def sentiment(score: ColumnOrName) -> Column:
    """Map a review score to a sentiment label. A null score counts as negative."""
    return at_least(score, {4: "positive", 3: "neutral"}, "negative")


def _clean_location(df: DataFrame, city_col: str, state_col: str) -> DataFrame:
    return df.withColumns(
        {
            city_col: F.lower(trim_whitespace(city_col)),
            state_col: F.upper(trim_whitespace(state_col)),
            "has_missing_location": F.isnull(city_col) | F.isnull(state_col),
        }
    )


def orders(raw: DataFrame) -> DataFrame:
    """Add delivery time and delay in whole days, and flag orders marked delivered that have no delivery date."""
    delivered_at = F.col("order_delivered_customer_date")
    return raw.withColumns(
        {
            "delivery_days": whole_days("order_purchase_timestamp", delivered_at),
            "delivery_delay_days": whole_days(
                "order_estimated_delivery_date", delivered_at
            ),
            "is_delivered": delivered_at.isNotNull(),
            "has_data_quality_issue": holds(
                status.is_delivered() & delivered_at.isNull()
            ),
        }
    )


def customers(raw: DataFrame) -> DataFrame:
    """Normalize customer city and state, and flag missing locations."""
    return _clean_location(raw, "customer_city", "customer_state")


def sellers(raw: DataFrame) -> DataFrame:
    """Normalize seller city and state, and flag missing locations."""
    return _clean_location(raw, "seller_city", "seller_state")


def products(raw: DataFrame) -> DataFrame:
    """Add product volume and a non-null category. The '_en' name is not translated."""
    category = F.col("product_category_name")
    volume = (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    return raw.select(
        "product_id",
        category.alias("product_category_name_pt"),
        F.coalesce(category, F.lit(UNCATEGORIZED)).alias("product_category_name_en"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        volume.alias("product_volume_cm3"),
        category.isNull().alias("has_missing_category"),
        (volume.isNull() | F.isnull("product_weight_g")).alias(
            "has_missing_dimensions"
        ),
    )


def order_items(raw: DataFrame) -> DataFrame:
    """Add the item total, which is null if price or freight is null, and flag negative amounts."""
    return raw.withColumns(
        {
            "total_item_value": F.col("price") + F.col("freight_value"),
            "has_negative_values": holds(F.least("price", "freight_value") < 0),
        }
    )


def payments(raw: DataFrame) -> DataFrame:
    """Normalize the payment type, and flag negative amounts and invalid installment counts."""
    return raw.select(
        "order_id",
        "payment_sequential",
        "payment_installments",
        "payment_value",
        F.lower(trim_whitespace("payment_type")).alias("payment_type"),
        holds(F.col("payment_value") < 0).alias("has_negative_value"),
        holds(F.col("payment_installments") < 1).alias("has_invalid_installments"),
    )


def reviews(raw: DataFrame) -> DataFrame:
    """Add review sentiment and comment length, and flag scores outside 1 to 5."""
    return raw.withColumns(
        {
            "review_sentiment": sentiment("review_score"),
            "comment_length": or_zero(F.length("review_comment_message")).cast("long"),
            "has_comment": holds(F.col("review_comment_message") != ""),
            "has_invalid_score": holds(~F.col("review_score").between(1, 5)),
        }
    )


def marketing_spend(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates of campaign bookings, then normalize state and channel."""
    state = F.upper(trim_whitespace("customer_state"))
    channel = F.lower(trim_whitespace("channel"))
    return raw.distinct().withColumns({"customer_state": state, "channel": channel})

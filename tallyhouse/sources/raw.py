"""Schemas and readers for the raw tables.

Schemas are declared rather than inferred, because inference turns the zip prefix '01310' into the number 1310.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.sources.column_types import CastFailures, unfit_values, cast_columns
from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.table import Table

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "orders_raw": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=INSTANT,
        order_approved_at=INSTANT,
        order_delivered_carrier_date=INSTANT,
        order_delivered_customer_date=INSTANT,
        order_estimated_delivery_date=INSTANT,
    ),
    "customers_raw": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "order_items_raw": _build_schema(
        order_id=TEXT,
        order_item_id=WHOLE,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=INSTANT,
        price=NUMBER,
        freight_value=NUMBER,
    ),
    "order_payments_raw": _build_schema(
        order_id=TEXT,
        payment_sequential=WHOLE,
        payment_type=TEXT,
        payment_installments=WHOLE,
        payment_value=NUMBER,
    ),
    "order_reviews_raw": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=WHOLE,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=INSTANT,
        review_answer_timestamp=INSTANT,
    ),
    "products_raw": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=NUMBER,
        product_description_lenght=NUMBER,
        product_photos_qty=WHOLE,
        product_weight_g=NUMBER,
        product_length_cm=NUMBER,
        product_height_cm=NUMBER,
        product_width_cm=NUMBER,
    ),
    "sellers_raw": _build_schema(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    "geolocation_raw": _build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=NUMBER,
        geolocation_lng=NUMBER,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "product_category_translation_raw": _build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

# Inputs that feed, describe or supplement the raw tables.
FEED_SCHEMAS = {
    "order_updates": StructType(
        [
            *_build_schema(update_id=WHOLE, updated_at=INSTANT),
            *RAW_SCHEMAS["orders_raw"],
        ]
    ),
    "landing_files": _build_schema(
        file_id=WHOLE, source_file=TEXT, arrived_at=INSTANT, content=TEXT
    ),
    "load_metadata": _build_schema(
        load_id=TEXT,
        table_name=TEXT,
        source_file=TEXT,
        rows_loaded=WHOLE,
        load_timestamp=INSTANT,
        file_hash=TEXT,
        status=TEXT,
    ),
    "marketing_spend_raw": _build_schema(
        spend_id=WHOLE,
        month=DateType(),
        channel=TEXT,
        customer_state=TEXT,
        spend=NUMBER,
        customers_acquired=WHOLE,
    ),
}

SOURCE_SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS


def read_source(
    spark: SparkSession, raw_dir: str, name: str, *, as_found: bool = False
) -> DataFrame:
    """Read `<raw_dir>/<name>.parquet`, falling back to the table that a loader wrote to `<raw_dir>/<name>`.

    The result has the declared schema, or the stored schema if `as_found` is set. Where a loader stored
    unvalidated strings, values that fail to cast are read as null; `find_source_cast_failures` counts them.
    """
    schema = SOURCE_SCHEMAS[name]
    if Folder(spark, raw_dir).exists(f"{name}.parquet"):
        reader = spark.read if as_found else spark.read.schema(schema)
        return reader.parquet(escape_glob(f"{raw_dir}/{name}.parquet"))
    df = Table(spark, f"{raw_dir}/{name}").read()
    return (
        df
        if as_found
        else cast_columns(df, _get_string_column_casts(df, schema)).select(schema.names)
    )


def find_source_cast_failures(
    spark: SparkSession, raw_dir: str, name: str
) -> list[CastFailures]:
    """Return the per-column cast failures that `read_source` reads as null. Already typed tables aren't scanned."""
    df = read_source(spark, raw_dir, name, as_found=True)
    return unfit_values(df, _get_string_column_casts(df, SOURCE_SCHEMAS[name]))


def _get_string_column_casts(df: DataFrame, schema: StructType) -> dict[str, DataType]:
    string_cols = {column for column, dtype in df.dtypes if dtype == "string"}
    return {field.name: field.dataType for field in schema if field.name in string_cols}


def stream_source(
    spark: SparkSession, raw_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read `<raw_dir>/<name>.parquet` as a stream. It may be a single file or a folder that receives new files."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file only as a glob, so wrap the name in braces.
    return reader.parquet(f"{escape_glob(str(raw_dir))}/{{{name}}}.parquet")

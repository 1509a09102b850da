"""Customer and seller geolocation, and the shipping distances between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join

EARTH_RADIUS_KM = 6371

# Bounding box of the country the marketplace serves. Points outside it have a wrong sign or are otherwise invalid.
LATITUDE_BOUNDS = (-34, 6)
LONGITUDE_BOUNDS = (-74, -34)


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return each `zip_prefix` with its centroid as `position`, the mean of its distinct in-bounds coordinates."""
    return (
        geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
        .toDF("zip_prefix", "lat", "lng")
        .where(
            F.col("lat").between(*LATITUDE_BOUNDS)
            & F.col("lng").between(*LONGITUDE_BOUNDS)
        )
        .distinct()
        .groupBy("zip_prefix")
        .agg(
            F.struct(*alias_columns(lat=F.avg("lat"), lng=F.avg("lng"))).alias(
                "position"
            )
        )
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two positions, or null if either is null."""

    def haversine(axis: str) -> Column:
        return F.sin(F.radians(destination[axis] - origin[axis]) / 2) ** 2

    half_chord_squared = haversine("lat") + F.cos(F.radians(origin["lat"])) * F.cos(
        F.radians(destination["lat"])
    ) * haversine("lng")
    return F.asin(F.sqrt(half_chord_squared)) * (2 * EARTH_RADIUS_KM)


def build_shipments(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return one row per order and known seller, with seller and customer states and the distance in `km`, if known."""
    centroids = compute_zip_centroids(geolocation)

    def geocode(df: DataFrame, entity: str) -> DataFrame:
        zip_col = f"{entity}_zip_code_prefix"
        geocoded = skew_join(
            df, centroids.toDF(zip_col, f"{entity}_position"), zip_col, "left"
        )
        return geocoded.select(f"{entity}_id", f"{entity}_state", f"{entity}_position")

    origins = skew_join(
        lines.select("order_id", "seller_id").distinct(),
        geocode(sellers, "seller"),
        "seller_id",
    )
    destinations = skew_join(orders, geocode(customers, "customer"), "customer_id")
    distance = great_circle_km(F.col("seller_position"), F.col("customer_position"))
    return skew_join(origins, destinations, "order_id").withColumn("km", distance)

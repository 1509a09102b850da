"""Joins for data skewed by a hot key, such as a best seller, a reseller account or a bulk order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyhouse.session import configure_skew_handling


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an equi-join that lets Spark split the hot keys of `skewed_df` across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle
    and no downstream operator relies on the join's partitioning. A lookup that was just aggregated by the join
    key, or a second join on that key, silently disables this. Joining on a temporary copy of the key gives the
    join its own shuffles, so it is always eligible for splitting. No broadcast is forced: Spark chooses one when
    it finds `lookup_df` small enough.
    """
    join_keys = [on] if isinstance(on, str) else on
    configure_skew_handling(skewed_df.sparkSession)

    def encode_key(key: str) -> Column:
        if (
            skewed_df.schema[key].dataType
            == lookup_df.schema[key].dataType
            == LongType()
        ):
            return F.bitwise_not(key)
        return F.col(key).cast("string").cast("binary")

    temp_keys = {f"_joining_{key}": encode_key(key) for key in join_keys}
    return (
        skewed_df.withColumns(temp_keys)
        .join(lookup_df.withColumns(temp_keys).drop(*join_keys), list(temp_keys), how)
        .drop(*temp_keys)
    )

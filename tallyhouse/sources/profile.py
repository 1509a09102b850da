"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and exact row, null and distinct counts, in a single scan."""
    column_stats = [
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                ordinal=F.lit(position).cast("long"),
                row_count=F.count("*"),
                null_count=F.count("*") - F.count(name),
                distinct_count=F.count_distinct(name),
            )
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))

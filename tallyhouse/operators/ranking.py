"""Exact row numbers, top-N queries and quantile scores that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import at_least
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.frames import alias_columns, explode_records
from tallyhouse.sources.scratch import materialize

# One task sorts this many rows in about a second; splitting smaller groups costs more than it saves.
ROWS_PER_WINDOW = 500_000


@dataclass(frozen=True)
class Ranking:
    """A sort order without ties, partitioned by the `within` columns."""

    order: Sequence[ColumnOrName]
    within: Sequence[str] = ()

    def by_window(self) -> Column:
        """Return the 1-based row number. One task sorts each group, so groups must be small or limited to a top N."""
        return (
            F.row_number()
            .over(Window.partitionBy(*self.within).orderBy(*self.order))
            .cast("long")
        )


def summary_total(column: ColumnOrName) -> Column:
    """Return the grand total on each row of a small summary, such as one row per status, state, category or month."""
    return F.sum(column).over(Window.partitionBy())


def top_n(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top `n` rows with their `rank`. Each task keeps only its local top `n` before the shuffle."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(Ranking(order_by).by_window().alias("rank"), "*")
    )


def top_n_per_group(
    df: DataFrame, n: int, ranking: Ranking, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows per group. Spark also applies the limit before the shuffle, which prevents skew."""
    row_number = F.row_number().over(
        Window.partitionBy(*ranking.within).orderBy(*ranking.order)
    )
    return (
        df.withColumn(rank_col, row_number)
        .where(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def with_row_numbers(
    df: DataFrame,
    rankings: Mapping[str, Ranking],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a 1-based row number column for each ranking, for groups of any size.

    Full rows are materialized once. Rankings with oversized groups sort only their partition and sort keys, and
    the resulting row numbers are joined back by row ID.
    """
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    groupings = (
        {tuple(ranking.within) for ranking in rankings.values()}
        if df.count() > rows_per_window
        else ()
    )
    oversized_groupings = {
        group_cols
        for group_cols in groupings
        if _get_max_group_size(df, group_cols) > rows_per_window
    }
    ranked_df, window_cols = df, {}
    for rank_col, ranking in rankings.items():
        if tuple(ranking.within) in oversized_groupings:
            ranked_df = ranked_df.join(
                _number_rows_by_range_partition(df, rank_col, ranking), "_row"
            )
        else:
            window_cols[rank_col] = ranking.by_window()
    return ranked_df.withColumns(window_cols).drop("_row")


def _get_max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def _number_rows_by_range_partition(
    df: DataFrame, rank_col: str, ranking: Ranking
) -> DataFrame:
    """Number the rows of each sorted range partition, offset by the group's row count in earlier partitions.

    Range boundaries are sampled, so the numbered rows are materialized before anything is derived from them.
    """
    sort_keys = [*ranking.within, *ranking.order]
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("_row", *ranking.within)
    )
    segment_key = F.struct(F.spark_partition_id().alias("_slice"), *ranking.within)
    numbered_df = materialize(
        sorted_df.select(
            "_row",
            *alias_columns(_piece=segment_key, _serial=F.monotonically_increasing_id()),
        )
    )

    segment_stats = numbered_df.groupBy("_piece").agg(
        *alias_columns(_rows=F.count("*"), _last=F.max("_serial"))
    )
    cumulative_window = Window.partitionBy(
        *(f"_piece.{column}" for column in ranking.within)
    ).orderBy("_piece._slice")
    offsets = segment_stats.select(
        "_piece",
        (F.sum("_rows").over(cumulative_window) - F.col("_last")).alias("_shift"),
    )
    return numbered_df.join(offsets, "_piece").select(
        "_row", (F.col("_serial") + F.col("_shift")).alias(rank_col)
    )


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> dict[str, Column]:
    """Return the exact score `1 + floor(levels * rows with a smaller value / all rows)` for each non-null measure.

    Input rows are never sorted. They are counted per value, the values are bucketed into logarithmic bands, and
    cumulative counts are computed within and across bands. Only each score's lower bound is collected to the driver.
    """
    measure_values = explode_records(
        *(
            alias_columns(measure=F.lit(name), value=value.cast("double"))
            for name, value in measures.items()
        )
    )
    band = F.floor(F.signum("value") * F.log1p(F.abs("value")) * 256)
    histogram = (
        df.select(measure_values)
        .groupBy("measure", "value")
        .count()
        .withColumn("band", band)
    )

    measure_window = Window.partitionBy("measure")
    bands = histogram.groupBy("measure", "band").agg(F.sum("count").alias("rows"))
    bands = bands.select(
        "measure",
        "band",
        (F.sum("rows").over(measure_window.orderBy("band")) - F.col("rows")).alias(
            "in_lower_bands"
        ),
        F.sum("rows").over(measure_window).alias("all_rows"),
    )
    preceding_in_band = F.sum("count").over(
        Window.partitionBy("measure", "band").orderBy("value")
    ) - F.col("count")
    score = (
        F.call_function(
            "div",
            (F.col("in_lower_bands") + preceding_in_band) * levels,
            F.col("all_rows"),
        )
        + 1
    )
    scored_df = histogram.join(bands, ["measure", "band"]).withColumn("score", score)
    lower_bounds = (
        scored_df.groupBy("score", "measure")
        .agg(F.min("value").alias("value"))
        .collect()
    )

    thresholds: dict[str, dict[float, int]] = {name: {} for name in measures}
    for bound in sorted(lower_bounds, reverse=True):
        thresholds[bound.measure][bound.value] = bound.score
    return {
        name: at_least(value, thresholds[name], 1) for name, value in measures.items()
    }

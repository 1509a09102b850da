"""Pack document pieces into as few training sequences as possible, without splitting any piece.

Only the length histogram is collected to the driver. The packing plan built from it places each piece by its rank
among pieces of the same length, and the ranks are computed in Spark.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.packing_plan import PackingPattern, plan_sequences
from tallyhouse.llm.runtime import store
from tallyhouse.operators.frames import literal_frame, alias_columns

PLACEMENT_SCHEMA = "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, first_offset long"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` so that its `length` tokens are packed without gaps.

    Existing columns with those two names are replaced and all others are preserved. Duplicate rows are placed
    separately. Rows whose length is null, below 1 or above `capacity` get nulls. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    length = F.col("length").cast("long")
    valid_length = F.when(length.between(1, capacity), length).otherwise(0)
    rows = alias_columns(
        piece=F.struct("*"), length=valid_length, serial=F.monotonically_increasing_id()
    )
    rows = store(pieces.drop("sequence_id", "offset").select(*rows))
    valid_rows = rows.where("length > 0")

    histogram = dict(valid_rows.groupBy("length").count().collect())
    # Safe to broadcast: the capacity bounds the plan's size, regardless of the number of pieces.
    placements = F.broadcast(
        literal_frame(
            spark,
            _generate_placements(plan_sequences(histogram, capacity)),
            PLACEMENT_SCHEMA,
        )
    )
    packed = (
        _rank_within_length(valid_rows, histogram)
        .join(placements, "length")
        .where("from_rank <= rank and rank < to_rank")
    )
    packed = packed.selectExpr(
        "piece",
        "first_sequence + (rank - from_rank) div per_sequence as sequence_id",
        "first_offset + (rank - from_rank) % per_sequence * length as offset",
    )
    packed = packed.unionByName(
        rows.where("length = 0").select("piece"), allowMissingColumns=True
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the binary `ids` of packed pieces into one row per `sequence_id`, with the pieces' `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = (
        packed.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", *alias_columns(ids=ids, offsets=F.col("parts.offset"))
    )


def _generate_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the n rows of each length from 0, salting into sqrt(n) blocks to keep window partitions near sqrt(n) rows."""
    totals = literal_frame(
        df.sparkSession, histogram.items(), "length long, total long"
    )
    block = F.pmod(F.xxhash64("serial"), F.ceil(F.sqrt("total")))
    df = df.join(F.broadcast(totals), "length").withColumn("block", block)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    block_offsets = (
        df.groupBy("length", "block")
        .count()
        .select("length", "block", preceding_count.alias("earlier"))
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy("length", "block").orderBy("serial")) - 1
    )
    return df.join(block_offsets, ["length", "block"]).select(
        "piece", "length", (F.col("earlier") + rank_in_block).alias("rank")
    )

"""Apply deduplication decisions to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import row_key, store
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `decisions`, which has one row per input row, keyed by `row_key`.

    Rows with the same ID and text share a key. All are retained if all are marked `kept`, and just one if only some are.
    """
    key_decisions = decisions.groupBy("row_key").agg(
        *alias_columns(every=F.bool_and("kept"), some=F.bool_or("kept"))
    )
    key_decisions = store(key_decisions.where("some"))
    keyed_docs = docs.select(*alias_columns(document=F.struct("*"), row_key=row_key()))
    retained_docs = skew_join(
        keyed_docs, key_decisions.where("every"), "row_key", "left_semi"
    )
    dedup_keys = key_decisions.where("not every")
    if not dedup_keys.isEmpty():
        retained_docs = retained_docs.union(
            skew_join(keyed_docs, dedup_keys, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return retained_docs.select("document.*")


def mark_first_per_group(groups: DataFrame) -> DataFrame:
    """Mark the row with the smallest `doc_id` per `group_key` as `kept`. Rows with a null key are always kept."""
    indexed_rows = store(
        groups.select(
            "row_key",
            "doc_id",
            "group_key",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "serial")
    first_per_group = indexed_rows.groupBy("group_key").agg(
        F.min(sort_key)["serial"].alias("first")
    )
    is_kept = F.coalesce(F.col("serial") == F.col("first"), F.lit(True))
    return skew_join(indexed_rows, first_per_group, "group_key", "left").select(
        "row_key", is_kept.alias("kept")
    )

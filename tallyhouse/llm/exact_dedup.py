"""Exact deduplication as a stateful streaming query over incoming Parquet files.

State is stored in RocksDB and never expires. For each digest it holds the id and *locator* (file path and row
index) of the first document seen. A later document with the same digest is a duplicate candidate: both texts are
fetched by locator and compared in full to rule out a hash collision. Every result is appended to a log table, from
which the duplicate groups can be read at any time.
"""

import hashlib
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.llm.runtime import (
    select_id_and_text,
    map_column,
    row_key,
    store,
    stores_result,
    text_or_empty,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join
from tallyhouse.session import tuned
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.scratch import new_temp_folder
from tallyhouse.sources.table import Batch, Table
from tallyhouse.streaming.runtime import Feed

UNLOAD_STATE_CONF = "spark.sql.streaming.stateStore.unloadOnCommit"


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds texts that are identical after ASCII lowercasing. Null text is treated as an empty string.

    Attributes:
        folder: Shared directory for the checkpoint and the log. Reusing it resumes the stream where it stopped.
        digest: Hash function for the state key. Any function gives the same groups; a weak one only costs more
            comparisons.
    """

    spark: SparkSession
    folder: str
    digest: Callable[[bytes], str] = sha256

    @cached_property
    def log(self) -> Table:
        """The log table, with one row per processed document.

        Columns include `doc_id`, `locator`, `digest`, and the `first_id` and `first_locator` of the first document
        with that digest. `is_copy` is true for a later document whose text matches the first. On a hash collision,
        `other_text` holds the document's own lowercased text, which `groups` uses to tell such documents apart.
        """
        return Table(self.spark, f"{self.folder}/log")

    def start(
        self,
        source_path: str,
        interval: str | None = None,
        max_files_per_trigger: int = 10_000,
    ) -> StreamingQuery:
        """Start streaming documents from a Parquet file or directory. Source files must not be moved or modified.

        Without an `interval`, the query stops after processing all available data and each task unloads its state
        store. Spark would otherwise keep one RocksDB instance open per partition, holding off-heap memory while
        downstream steps run.
        """
        schema = (
            self.spark.read.parquet(escape_glob(source_path))
            .select("doc_id", "text")
            .schema
        )
        parent, name = posixpath.split(source_path.rstrip("/"))
        # The streaming file source only accepts a single file as a glob, so wrap the name in braces.
        pattern = posixpath.join(
            escape_glob(parent), "{" + escape_glob(name).replace(",", r"\,") + "}"
        )
        docs = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern)
        )

        digest = map_column(
            partial(_compute_digests, self.digest), "string", F.col("text")
        )
        new_docs = (
            _add_row_locators(docs)
            .withColumns({"digest": digest, "arrived": F.current_timestamp()})
            .drop("text")
        )
        state = new_docs.groupBy("digest").agg(
            F.min(F.struct("arrived", "locator", "doc_id")).alias("first")
        )
        docs_and_state = new_docs.drop("arrived").unionByName(
            state, allowMissingColumns=True
        )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.log.append(
                _classify_duplicates(batch_df, self.spark.read.schema(schema).parquet),
                batch=batch,
            )

        feed = Feed("documents", f"{self.folder}/checkpoint", interval)
        with tuned(self.spark, UNLOAD_STATE_CONF, not interval):
            return feed.start(docs_and_state, "update", write_batch, [self.log])

    def groups(self) -> DataFrame:
        """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `locator` and `row_key`.

        Each duplicate group keeps the row with the largest id, with null ids sorting lowest. Ties are broken by
        taking the last row in file order, so exactly one row per group is `kept`.
        """
        text_key = F.to_json(F.struct("first_locator", "other_text")).alias("text_key")
        docs = self.log.read().select(
            "doc_id", "digest", "locator", "row_key", text_key
        )
        canonical_docs = docs.groupBy("text_key").agg(
            *alias_columns(
                keeper=F.max(F.struct("doc_id", "locator")), group_size=F.count("*")
            )
        )
        keep_id, is_kept = alias_columns(
            keep_id=F.col("keeper.doc_id"),
            kept=F.col("locator") == F.col("keeper.locator"),
        )
        joined = skew_join(docs, canonical_docs, "text_key")
        return joined.select(
            "doc_id", keep_id, "group_size", is_kept, "digest", "locator", "row_key"
        )


@stores_result
def duplicate_groups(spark: SparkSession, source_path: str) -> DataFrame:
    """Run a new `ExactDeduplicator` over an entire Parquet file or directory and return its `groups`."""
    deduplicator = ExactDeduplicator(spark, new_temp_folder(spark))
    deduplicator.start(source_path).awaitTermination()
    return deduplicator.groups()


@stores_result
def duplicate_groups_of(docs: DataFrame) -> DataFrame:
    """Run `duplicate_groups` on a DataFrame, first staging it as Parquet for the stream to read."""
    staging_path = f"{new_temp_folder(docs.sparkSession)}/documents"
    select_id_and_text(docs).write.parquet(staging_path)
    return duplicate_groups(docs.sparkSession, staging_path).drop("locator")


def _add_row_locators(docs: DataFrame) -> DataFrame:
    locator = F.struct(
        *alias_columns(
            file=F.col("_metadata.file_path"), row=F.col("_metadata.row_index")
        )
    )
    return docs.select(
        F.col("doc_id").cast("long"),
        *alias_columns(row_key=row_key(), locator=locator, text=text_or_empty()),
    )


def _compute_digests(digest: Callable[[bytes], str], texts: pa.Array) -> pa.Array:
    return pa.array(
        map(digest, pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()),
        pa.string(),
    )


def _classify_duplicates(
    batch_df: DataFrame, read_files: Callable[..., DataFrame]
) -> DataFrame:
    """Join a micro-batch's new documents to the state by digest, and verify duplicate candidates by full text."""
    state = batch_df.where(F.col("first").isNotNull()).select(
        "digest",
        *alias_columns(
            first_id=F.col("first.doc_id"), first_locator=F.col("first.locator")
        ),
    )
    new_docs = store(
        skew_join(
            batch_df.where(F.col("first").isNull()).drop("first"), state, "digest"
        )
    )
    is_candidate = F.col("locator") != F.col("first_locator")
    verified_docs = new_docs.join(
        _find_hash_collisions(new_docs.where(is_candidate), read_files),
        "locator",
        "left",
    )
    return verified_docs.withColumn(
        "is_copy", is_candidate & F.col("other_text").isNull()
    )


def _find_hash_collisions(
    candidates: DataFrame, read_files: Callable[..., DataFrame]
) -> DataFrame:
    """Return the `locator` and `other_text` of hash collisions. Only files containing a text to compare are read."""
    locators = store(
        candidates.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        ).distinct()
    )
    files = [
        escape_glob(unquote(row.file))
        for row in locators.select("locator.file").distinct().collect()
    ]
    if not files:
        return candidates.select(
            "locator", F.lit(None).cast("string").alias("other_text")
        )
    fetched_docs = _add_row_locators(read_files(*files)).join(
        locators, "locator", "left_semi"
    )
    texts = store(
        fetched_docs.select(
            "locator", map_column(pc.ascii_lower, "string", F.col("text")).alias("text")
        )
    )
    pairs = candidates.select("locator", "first_locator").join(texts, "locator")
    pairs = skew_join(pairs, texts.toDF("first_locator", "first_text"), "first_locator")
    return pairs.where("text != first_text").select(
        "locator", F.col("text").alias("other_text")
    )

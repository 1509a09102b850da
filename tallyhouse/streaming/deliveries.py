"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import alias_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources import landing
from tallyhouse.sources.ledger import CONTENT_KEY, SUCCESS, Ledger
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Batch, Table
from tallyhouse.streaming.lookup import Lookup
from tallyhouse.streaming.runtime import Feed


def ingest_file_stream(
    files: DataFrame, ledger: Ledger, arrivals: Table, feed: Feed
) -> StreamingQuery:
    """Deduplicate files by content, append their records to their tables, and log each load or failure in the ledger.

    The streaming state counts deliveries per content key, so a batch identifies new files without scanning history
    and gets the same result on replay. Content that the ledger showed as loaded at stream startup is skipped. The
    ledger is written last, so a batch's files only count as loaded once all its other writes have completed.
    """
    already_loaded = Lookup(ledger.loaded(), "file_hash")

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_files = batch_df.where(F.isnull("so_far"))
        batch_arrivals = materialize(
            _build_arrivals(
                batch_files, batch_df.dropna(subset="so_far"), already_loaded
            )
        )
        new_arrivals = batch_arrivals.where("is_new")
        records_by_table = landing.parse_records_by_table(
            batch_files.join(
                new_arrivals.where(F.col("status") == SUCCESS), "file_id", "left_semi"
            )
        )
        run_concurrently(
            ledger.spark,
            lambda name: ledger.table(name).append(
                records_by_table[name], batch, add_columns=True
            ),
            records_by_table,
        )
        arrivals.append(batch_arrivals, batch)
        ledger.record(new_arrivals, batch)
        ledger.discard_replaced(feed.retention)

    files = landing.identify_csv_files(files)
    delivery_counts = files.groupBy(*CONTENT_KEY).agg(F.count("*").alias("so_far"))
    return feed.start(
        files.unionByName(delivery_counts, allowMissingColumns=True),
        "update",
        load_batch,
        [arrivals],
    )


def summarize_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the delivery count and load result for each table and file hash that the stream tried to load."""
    aggregations = alias_columns(
        deliveries=F.sum("deliveries"),
        status=F.max("status"),
        rows_loaded=F.max("rows_loaded"),
    )
    return (
        arrivals.groupBy(*CONTENT_KEY)
        .agg(*aggregations, F.bool_or("is_new").alias("taken"))
        .where("taken")
        .drop("taken")
    )


def _build_arrivals(
    files: DataFrame, delivery_counts: DataFrame, already_loaded: Lookup
) -> DataFrame:
    first_file = F.min(F.struct("file_id", "source_file", "status", "rows_loaded"))
    arrivals = (
        landing.describe_files(files)
        .groupBy(*CONTENT_KEY)
        .agg(*alias_columns(deliveries=F.count("*"), file=first_file))
    )
    is_new = (F.col("so_far") == F.col("deliveries")) & F.isnull("in_ledger")
    return (
        arrivals.join(delivery_counts.select(*CONTENT_KEY, "so_far"), list(CONTENT_KEY))
        .join(
            already_loaded.matching(delivery_counts).withColumn(
                "in_ledger", F.lit(True)
            ),
            list(CONTENT_KEY),
            "left",
        )
        .select(*CONTENT_KEY, "deliveries", "file.*", is_new.alias("is_new"))
    )

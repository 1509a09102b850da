"""Configure and start streaming queries that write their micro-batches to tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import set_if_unset
from tallyhouse.sources.scratch import materialize, working_space
from tallyhouse.sources.table import Batch, Table

# State is kept per order or review and never expires, so it must be stored on disk rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Feed:
    """Run configuration for a streaming query.

    Attributes:
        name: The name under which tables record the last committed batch. Must be used with only one checkpoint.
        checkpoint_dir: A shared directory for the query's offsets and state.
        interval: The trigger interval, such as '1 minute'. If None, the query stops after processing available input.
        retention: How long data that the stream wrote and later replaced stays on disk for concurrent readers.
    """

    name: str
    checkpoint_dir: str
    interval: str | None = None
    retention: timedelta = timedelta(hours=1)

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_handler: Callable[[DataFrame, Batch], None],
        tables: Iterable[Table] = (),
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` for each micro-batch. After each batch, delete the data it
        materialized, along with data the stream wrote to `tables` that was replaced more than `retention` ago.

        Aggregation batches are materialized first. This evaluates them exactly once, as their state requires, and
        moves them out of the stream's own session, where Spark disables adaptive query execution.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with working_space():
                if output_mode != "append":
                    batch_df = materialize(batch_df, stream_df.sparkSession)
                batch_handler(batch_df, Batch(self.name, batch_id))
            for table in tables:
                table.discard_replaced(self.retention)

        for key, value in STATE_STORE_CONF.items():
            set_if_unset(stream_df.sparkSession, key, value)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

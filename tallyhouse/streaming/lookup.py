"""Static lookup tables for streaming queries, laid out to minimize the data scanned per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Maximum number of keys to push down as a scan filter. Beyond this, most row groups would match anyway.
MAX_FILTER_KEYS = 1000


class Lookup:
    """A snapshot of `rows` sorted by `key`, materialized at stream startup and never refreshed."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._rows = materialize(rows.repartitionByRange(key).sortWithinPartitions(key))

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `batch_df`. Small batches use predicate pushdown to skip row groups."""
        keys_df = materialize(
            batch_df.select(self._key).distinct(), self._rows.sparkSession
        )
        filter_keys = [key for (key,) in keys_df.take(MAX_FILTER_KEYS + 1)]
        if len(filter_keys) <= MAX_FILTER_KEYS:
            return self._rows.where(F.col(self._key).isin(filter_keys))
        return self._rows.join(keys_df, self._key, "left_semi")

"""Report exports and table backups."""

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import summarize
from tallyhouse.functions import or_zero
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "csv": write_csv,
    "parquet": lambda df, path: df.write.parquet(path),
}


class BackupResult(NamedTuple):
    """A table's backup path and restore metrics, or the error if the backup failed."""

    table_name: str
    path: str
    row_count: int | None = None
    distinct_rows: int | None = None
    null_cells: int | None = None
    error: str | None = None


def export(
    df: DataFrame, folder: str, name: str, formats: Iterable[str] = tuple(WRITERS)
) -> dict[str, str]:
    """Write `<folder>/<name>.<format>` for each supported format, and return the paths by format."""
    paths = {}
    for file_format in formats:
        if file_format not in WRITERS:
            log.warning("Skipping the unknown export format %r", file_format)
            continue
        paths[file_format] = f"{folder}/{name}.{file_format}"
        WRITERS[file_format](df, paths[file_format])
        log.info("Exported %s to %s", name, paths[file_format])
    return paths


def back_up(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    table_names: Iterable[str],
    root: str,
    dataset: str,
) -> list[BackupResult]:
    """Write each table to `<root>/<dataset>/<table>/` as gzip CSV, and verify the backup by reading it back.

    A table that fails is reported with its error and doesn't stop the others.
    """

    def back_up_table(name: str) -> BackupResult:
        path = f"{root}/{dataset}/{name}"
        try:
            return BackupResult(name, path, *_write_and_verify(read_table(name), path))
        except Exception as error:
            log.warning("Could not back up %s: %s", name, summarize(error))
            return BackupResult(name, path, error=summarize(error))

    return run_concurrently(spark, back_up_table, table_names)


def _write_and_verify(df: DataFrame, path: str) -> list[int]:
    """Write a backup, read it back, and return its row, distinct row and null cell counts.

    Raises ValueError if its checksum (the sum of the row hashes) differs from the source's.
    """
    null_flags = [F.isnull(name).cast("long") for name in df.columns]
    row_hash = F.xxhash64(*df.columns, *null_flags).cast("decimal(28, 0)")
    write_csv(df, path, compression="gzip")

    restored_df = (
        read_csv(df.sparkSession, path, df.schema)
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    row_count, null_cells, checksum = (
        or_zero(F.sum(expr * F.col("_copies")))
        for expr in (1, sum(null_flags), row_hash)
    )
    *metrics, restored_checksum = restored_df.agg(
        row_count, F.count("*"), null_cells, checksum
    ).first()
    if restored_checksum != df.agg(or_zero(F.sum(row_hash))).first()[0]:
        raise ValueError("the restored rows differ from those that were written")
    return metrics

"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder, escape_glob

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def working_space() -> Iterator[None]:
    """On exit, delete the data this thread materialized inside the block. Required for long-running streams."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def new_temp_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder, deleted when the enclosing `working_space` (or the application) exits."""
    return Folder(spark, get_shared_folder(spark)).new_transient_folder(
        _cleanup_stack.get()
    )


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute `df` once and truncate its lineage, using shared storage so the result survives executor loss.

    The data is written to Parquet rather than an RDD checkpoint, so downstream queries keep column pruning and
    accurate size statistics. The files are deleted when the enclosing `working_space` (or the application) exits.
    They are read back with `spark`, which defaults to the DataFrame's session. Setting `partition_by` enables
    partition pruning on that column.
    """
    spark = spark or df.sparkSession
    path = f"{new_temp_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(escape_glob(path))

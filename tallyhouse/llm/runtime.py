"""Run Arrow batch functions on executors and limit the disk usage of multi-step jobs."""

import io
import posixpath
from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import cache, wraps
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import set_if_unset
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, get_shared_folder, working_space

# Keep batches small: batch functions need tens of bytes of working memory per byte of text.
BATCH_BYTES = 2 << 20
ROW_BYTES = 1 << 10
MAX_MODEL_FILE_BYTES = 256 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Only rows with the same ID and text share a key."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("long"), F.hex(F.xxhash64(text_or_empty()))
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Like `map_batches`, but over a partition's rows. Output is batched by size, as rows may hold large binaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            rows.append(row)
            buffered_bytes += ROW_BYTES + sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(df, process_partition, schema)


def map_column(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF.

    The UDF is marked nondeterministic only so that the optimizer evaluates it once and doesn't inline it into filters.
    """
    prepare_executors(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), result_type).asNondeterministic()(
        *columns
    )


def prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and distribute this library to the executors so they don't need it installed."""
    set_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _distribute_library(spark.sparkContext.applicationId)


@cache
def _distribute_library(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(
        spark, Folder(spark, get_shared_folder(spark)).new_transient_folder()
    )
    name = f"{package_dir.name}-{application_id}.zip"
    folder.create_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file, read from local disk or any file system that Spark can access."""
    parent, name = posixpath.split(
        f"file://{Path(path).absolute()}" if Path(path).exists() else path
    )
    folder = Folder(spark, parent or ".")
    if folder.size(name) > MAX_MODEL_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_MODEL_FILE_BYTES} bytes, which is too large for a vocabulary"
        )
    return spark.sparkContext.broadcast(folder.read_bytes(name))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` with eager shuffle file cleanup by default, since the stored rows replace those files."""
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and clean up any intermediate results it stored."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with working_space():
            return caller_context.run(store, step(*args, **kwargs))

    return wrapper

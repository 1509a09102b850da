"""Folder listing and small metadata file I/O on any Hadoop-compatible file system."""

import re
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession

# On local disk, two defaults slow down tables with many small files: Hadoop spawns a process to set the
# permissions of each .crc checksum file, and Parquet dispatches every read to a thread pool. Sessions that
# don't need checksums can disable both with this setting.
LOCAL_DISK_TUNING_KEY = "spark.tallyhouse.localDiskTuning"
LOCAL_DISK_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def escape_glob(path: str) -> str:
    """Escape wildcard characters in `path`, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A handle to a folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._fs = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def parquet_options(self) -> dict[str, str]:
        """Return the Parquet reader and writer options for this folder's file system."""
        tuning_enabled = self._spark.conf.get(LOCAL_DISK_TUNING_KEY, "false") == "true"
        return LOCAL_DISK_OPTIONS if tuning_enabled and self.is_local() else {}

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._locate(name))
        )

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising FileExistsError if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a folder. Use only for folders that the caller created in this run."""
        self._fs.delete(self._locate(name), True)

    def new_transient_folder(self, cleanup_stack: ExitStack | None = None) -> str:
        """Create a unique temporary folder and return its path.

        It is deleted when `cleanup_stack` closes, or at exit if no stack is given.
        """
        name = f"transient-{uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        if cleanup_stack is None:
            self._fs.deleteOnExit(self._locate(name))
        else:
            cleanup_stack.callback(self.remove, name)
        return f"{self.path}/{name}"

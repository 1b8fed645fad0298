"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, concat_ws, unix_millis, xxhash64


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has_entry_like(self, pattern: str) -> bool:
        """Return whether this is a directory with an entry matching the glob ``pattern``."""
        glob_path = self._path.suffix(f"/{pattern}")
        return not self.is_file() and bool(self._system.globStatus(glob_path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def files(self) -> DataFrame:
        """List data files recursively, with each ``path`` and a ``stamp`` of its size and mtime."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        stamp = concat_ws(" ", "length", unix_millis("modificationTime"))
        return files_df.select(
            col("_metadata.file_path").alias("path"), stamp.alias("stamp")
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, removed or replaced."""
        digest = self.files().agg(bit_xor(xxhash64("path", "stamp"))).first()[0]
        return f"{self.uri}|{digest}"

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self.path} exists; is another job writing to the same folder?"
            )

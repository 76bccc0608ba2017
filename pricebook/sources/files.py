"""Read and write small files on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class AtomicFolder:
    """A directory with atomic file writes: each file is written to a hidden temporary path and then renamed."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._new_path(path)
        fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = fs.getUri().getScheme() == "file"
        # Use the raw local file system, because a file and its checksum file cannot be renamed together atomically.
        self._files = fs.getRawFileSystem() if self._is_local else fs
        self._spark = spark

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._new_path(self._folder, name))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._folder):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._folder).getLength()
            if self._files.exists(self._folder)
            else 0
        )

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        stream = self._files.open(self._new_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, content: bytes) -> None:
        """Create a new file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._write_hidden(content)
        target = self._new_path(self._folder, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def replace(self, name: str, content: bytes) -> None:
        """Write a file, overwriting it if it already exists."""
        temp_path = self._write_hidden(content)
        target = self._new_path(self._folder, name)
        if self._is_local and self._files.rename(temp_path, target):
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        ).rename(temp_path, target, options)

    def _write_hidden(self, content: bytes):
        temp_path = self._new_path(self._folder, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path

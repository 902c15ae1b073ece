"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, given as a local path or as a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_content(self) -> bool:
        """Return whether this is a file or a non-empty directory."""
        return self.exists() and self._fs.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """List the names of the directory's entries. Intended for small directories only."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def fingerprint(self) -> list[int]:
        """Return the file count, total size and modification time, for cheap change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")


class TempDirectory(Location):
    """A new, randomly named directory under ``parent``. This is the only ``Location`` that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/gridtally-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists() or not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create a new folder at {self.path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class JsonMarker:
    """A small JSON marker file. It is committed and retracted by rename, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, path: str):
        self._posted = Location(spark, f"{path}.json")
        self._draft = Location(spark, f"{path}.draft")

    def read(self) -> dict | None:
        return json.loads(self._posted.read_text()) if self._posted.exists() else None

    def post(self, content: dict) -> None:
        self.withdraw()
        self._draft.write_text(json.dumps(content))
        self._draft.rename(self._posted)

    def withdraw(self) -> None:
        if self._posted.exists():
            self._posted.rename(self._draft)

"""Metadata operations on any file system accessible to the Spark session."""

import copy
import uuid

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


def paths_to_strings(spark: SparkSession, paths: JavaArray) -> list[str]:
    """Convert a Java array of paths to strings in bulk, avoiding several Py4J calls per path."""
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return listing.split("\0") if listing else []


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def draft(self) -> "Location":
        """Return a unique sibling path for staging writes, hidden from readers until renamed."""
        parent, separator, name = self.path.rpartition("/")
        return Location(
            self.spark, f"{parent}{separator}_{name}-draft-{uuid.uuid4().hex}"
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI, including scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which caps its scan parallelism."""
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._files.getConf(), self._path).getBlocks().size()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        return sorted(
            path.rpartition("/")[2] for path in paths_to_strings(self.spark, paths)
        )

    def partitions(self) -> list[str]:
        """Return the entry names that are Hive-style partitions (``column=value``)."""
        return [name for name in self.names() if "=" in name]

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small metadata file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete a directory created by this application, if it still exists."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)

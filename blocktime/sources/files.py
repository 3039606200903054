"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_INVALID_PATH_CHAR = "\0"


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._path
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> "Location":
        """Return this location with a fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def matches(self) -> list["Location"]:
        """Expand this URI as a glob pattern and return the matching files and directories."""
        fs, path = self._resolve()
        statuses = fs.globStatus(path)
        if not statuses:
            return []
        # Fetch all URIs as a single string to avoid a JVM round trip per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_uris = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_INVALID_PATH_CHAR)
        )
        return [
            Location(self.spark, uri) for uri in joined_uris.split(_INVALID_PATH_CHAR)
        ]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file by writing a temporary file and renaming it, so readers never see a partial write."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        fs, path = self._resolve()
        fs.mkdirs(target.parent._path)
        if not fs.rename(path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


class ManagedDirectories:
    """Track the directories created by this run so that only those can be deleted."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def make(self, folder: Location) -> Location:
        """Create the folder. One that exists already stays somebody else's."""
        fs, path = folder._resolve()
        if not fs.exists(path) and fs.mkdirs(path):
            self._made.add(folder.uri)
        return folder

    def remove(self, folder: Location) -> None:
        """Recursively delete the directory if this run created it; otherwise do nothing."""
        if folder.uri in self._made:
            fs, path = folder._resolve()
            fs.delete(path, True)
            self._made.discard(folder.uri)

"""Access small files on shared storage through the same Hadoop connectors and credentials that Spark uses."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can access, used for small files stored alongside the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._path_type(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, independent of the working directory."""
        return self._location.toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def empty_files(self) -> list[tuple[str, int]]:
        """Recursively list the URI and modification time in milliseconds of each non-hidden zero-byte file."""
        listing = self._files.listFiles(self._location, True)
        prefix = self.uri
        zero_byte_files = []
        while listing.hasNext():
            entry = listing.next()
            if entry.getLen() == 0:
                zero_byte_files.append(
                    (entry.getPath().toString(), entry.getModificationTime())
                )
        return [
            (path, mtime)
            for path, mtime in zero_byte_files
            if not re.search("/[._]", path.removeprefix(prefix))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by this run."""
        self._files.delete(self._location, True)

    def _child(self, name: str):
        return self._path_type(self._location, name)

"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted and relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or ()
        return sorted(
            "/".join(s.getPath().toString().split("/")[-depth:]) for s in statuses
        )

    def last(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last match in a subfolder, without fetching all names."""
        statuses = self._fs.globStatus(self._at(f"{folder}/{pattern}"))
        return f"{folder}/{statuses[-1].getPath().getName()}" if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        target = self._at(name)
        staging_path = self._hadoop_path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(staging_path, target):
            self._fs.delete(staging_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def create_folder(self, name: str, write_fn: Callable[[str], object]) -> bool:
        """Atomically create a subfolder from the output ``write_fn`` writes to a staging path.

        If nothing is written, return False without creating the folder. The staging folder's
        name starts with an underscore, so readers ignore it.
        """
        target = self._at(name)
        staging_name = f"_draft-{uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        if not self._fs.exists(self._at(staging_name)):
            return False
        if self._fs.exists(target) or not self._fs.rename(
            self._at(staging_name), target
        ):
            raise FileExistsError(f"{self.path}/{name}")
        return True

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"workspace-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)

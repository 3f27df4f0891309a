"""File system operations that the DataFrame API does not provide. They work on any storage Spark can read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

_CHECKPOINT_FILE_MANAGER_CLASS = (
    "org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager"
)


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._hadoop_path).toString()

    @property
    def uri_path(self) -> str:
        """The absolute path without scheme and host, percent-encoded to match the file paths Spark reports."""
        return (
            self._system.makeQualified(self._hadoop_path)
            .toUri()
            .getRawPath()
            .rstrip("/")
        )

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self) -> Iterator[str]:
        """Yield a directory's entry names or a file's own name. Yield nothing if the path does not exist."""
        if self.exists():
            for status in self._system.listStatus(self._hadoop_path):
                yield status.getPath().getName()

    def any_content(self) -> str | None:
        """Return the first non-hidden entry name, if any, without iterating over a potentially large listing."""
        return next(
            (name for name in self.names() if not name.startswith(("_", "."))), None
        )

    def parts(self) -> list[Location]:
        """Return the part files that a single Spark job wrote to this directory, in row order."""
        names = [name for name in self.names() if name.startswith("part-")]
        return [
            self / name
            for name in sorted(
                names, key=lambda name: (int(name.split("-")[1]), len(name), name)
            )
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        self.write_joined(text, [])

    def replace_text(self, text: str) -> None:
        """Like ``write_text``, but atomic: an interrupted write leaves the previous content intact."""
        manager_class = getattr(self._spark._jvm, _CHECKPOINT_FILE_MANAGER_CLASS)
        manager = manager_class.create(
            self._hadoop_path.getParent(), self._spark._jsc.hadoopConfiguration()
        )
        manager.mkdirs(self._hadoop_path.getParent())
        stream = manager.createAtomic(self._hadoop_path, True)
        stream.write(text.encode())
        stream.close()

    def write_joined(self, header: str, files: Iterable[Location]) -> None:
        """Create or overwrite a file with a short header followed by the contents of ``files``, streamed in order."""
        output_stream = self._system.create(self._hadoop_path, True)
        try:
            output_stream.write(header.encode())
            for file in files:
                with closing(file._system.open(file._hadoop_path)) as input_stream:
                    input_stream.transferTo(output_stream)
        finally:
            output_stream.close()

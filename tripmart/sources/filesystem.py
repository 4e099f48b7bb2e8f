"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def require(self) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if it doesn't exist."""
        if not self.exists():
            raise FileNotFoundError(f"no input at {self.path}")
        return self

    def byte_count(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def empty_files(self) -> dict[str, int]:
        """Map the path of each non-hidden zero-byte file in this directory to its modification time in milliseconds."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        empty_files = (
            entry for entry in entries if entry.getLen() == 0 and entry.isFile()
        )
        visible_files = (
            entry
            for entry in empty_files
            if not entry.getPath().getName().startswith(("_", "."))
        )
        return {
            entry.getPath().toString(): entry.getModificationTime()
            for entry in visible_files
        }

    def has_child(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._hadoop_path))

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting any existing content."""
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        self.write_bytes(text.encode())

    def create_text(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self.path.removesuffix(self.name)}_draft-{uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)


class OwnedFolder(Location):
    """A directory created and owned by the current run. It is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)

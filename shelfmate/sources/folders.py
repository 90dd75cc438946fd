"""Directory operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Marker file that flags a directory as complete. It is always written last.
SUCCESS_MARKER = "_SUCCESS"


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips ``_SUCCESS``, so the caller must mark the output complete."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


class Folder:
    """A path on a Hadoop-compatible file system, for listings and small metadata files only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, without URI escaping."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def refuse_existing(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def create_until_exit(self) -> "Folder":
        """Create the directory, which must not exist, and delete it on application exit."""
        self.refuse_existing()
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")
        self._files.deleteOnExit(self._path)
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the directory, failing if ``target`` exists."""
        target.refuse_existing()
        moved = self._files.rename(self._path, target._path)
        # If the target was created after the check, the rename nests the source inside it.
        if not moved or (target / self._path.getName()).exists():
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_into(self, parent: "Folder") -> None:
        """Copy a small directory into ``parent``, overwriting files from any earlier attempt."""
        if not parent._files.mkdirs(parent._path):
            raise OSError(f"could not create {parent.path}")
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        conf = self.spark._jsc.hadoopConfiguration()
        if not file_util.copy(
            self._files, self._path, parent._files, parent._path, False, conf
        ):
            raise OSError(f"could not copy {self.path} into {parent.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically, even on an object store."""
        temp_name = f"_partial-{uuid.uuid4().hex}"
        try:
            self.write_bytes(temp_name, text.encode())
            (self / temp_name).move_to(self / name)
        finally:
            (self / temp_name).remove()

    def read_note(self, name: str) -> str:
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on paths the caller created and populated."""
        self._files.delete(self._path, True)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a unique subdirectory path and delete anything left at that path on exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            child.remove()

    def finish(self, **metadata) -> None:
        """Mark the directory complete, storing metadata for readers in the success marker."""
        self.write_note(SUCCESS_MARKER, json.dumps(metadata))

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def facts(self) -> dict:
        """Return the metadata stored by ``finish``. Raise if output is missing or incomplete."""
        if not self.is_finished():
            raise FileNotFoundError(f"{self.path} holds no finished output")
        return json.loads(self.read_note(SUCCESS_MARKER) or "{}")

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a temporary directory to write to, then rename it to this path.

        Partial output is deleted if the block fails. Directory renames are not atomic on object
        stores, so readers should trust the output only after the caller has called ``finish``.
        """
        self.refuse_existing()
        parent = Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )
        with parent.temporary_child("_draft") as temp_dir:
            yield temp_dir
            temp_dir.move_to(self)

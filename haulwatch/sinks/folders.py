"""Atomic directory writes on any Hadoop file system.

Output is written to a hidden staging path and renamed into place. Readers never see partial
writes, retries are idempotent, and published output is never overwritten.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        names = (name for name in self.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def write_rows(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to this new folder as Parquet and return a DataFrame that reads it back."""
        df.write.partitionBy(*partition_by).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path).select(*df.columns)

    def publish(self, name: str, write_fn: Callable[["Draft"], object]) -> "Folder":
        """Run ``write_fn`` on a staging path and rename it to ``name``, unless ``name`` exists."""
        target = self / name
        if not target.exists():
            with Draft(self / "_drafts") as staging:
                write_fn(staging)
                staging.move_to(target)
        return target

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file to this folder, unless it already exists."""

        def write_file(staging: Draft) -> None:
            stream = self._files.create(staging._hadoop_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_file)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file in this folder."""
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class Draft(Folder):
    """A staging folder. Its unique random name makes it the only kind that is safe to delete.

    As a context manager, it deletes anything left at the staging path on exit.
    """

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._hadoop_path, True)

    def move_to(self, target: Folder) -> None:
        """Atomically rename the staging path to ``target``."""
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

"""Outputs written as full, versioned snapshots. The highest version is the current one."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from haulwatch.sinks.folders import Draft, Folder

VERSION_PREFIX = "version="


def latest_version(folder: Folder) -> Folder | None:
    """Return the latest published version in a folder, or None if there is none."""
    versions = folder.numbers(VERSION_PREFIX)
    return folder / f"{VERSION_PREFIX}{versions[-1]}" if versions else None


def publish_version(folder: Folder, write_fn: Callable[[Draft], object]) -> Folder:
    """Publish a new version. If ``write_fn`` fails, the previous version remains current."""
    next_version = max(folder.numbers(VERSION_PREFIX), default=-1) + 1
    return folder.publish(f"{VERSION_PREFIX}{next_version}", write_fn)


class SnapshotTable:
    """A Parquet table where each write is a new snapshot, so it can read the table it replaces."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return latest_version(self.folder) is not None

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        version = latest_version(self.folder)
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return self.folder.spark.read.parquet(version.path)

    def read_or_create(self, initial_df: DataFrame) -> DataFrame:
        """Read the latest snapshot, creating the table from ``initial_df`` if it does not exist."""
        return self.read() if self.exists() else self.replace(initial_df)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish and return a snapshot. ``verify`` checks the staged rows and raises to abort."""

        def write_and_verify(staging: Draft) -> None:
            staged_df = staging.write_rows(df, partition_by)
            if verify is not None:
                verify(staged_df)

        version = publish_version(self.folder, write_and_verify)
        reader = self.folder.spark.read.schema(df.schema)
        return reader.parquet(version.path).select(*df.columns)

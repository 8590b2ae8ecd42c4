"""Versioned outputs: each release is staged in its own folder and then published atomically."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from officine.sources.files import Files

_COMPLETE = "complete"


class ReleaseStore:
    """Versioned releases of an output under one root folder.

    `<root>/published/<version>` points to the folder of a published release, and the highest version is current.
    Earlier releases are retained until cleanup because readers may still be using them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = Files(spark)
        self._root = root

    def last_number(self) -> int:
        """Return the current release's version number, or -1 if nothing has been published."""
        return max(map(int, self._files.names(f"{self._root}/published")), default=-1)

    def current(self) -> str | None:
        """Return the current release's folder, or `None` if nothing has been published."""
        version = self.last_number()
        return self._folder(version) if version >= 0 else None

    def history(self) -> list[str]:
        """Return the folders of all published releases, oldest first."""
        return [
            self._folder(int(name))
            for name in self._files.names(f"{self._root}/published")
        ]

    def superseded(self, num_retained: int = 1) -> list[str]:
        """Return the folders safe to delete: superseded complete releases, except the latest `num_retained`."""
        if num_retained < 0:
            raise ValueError(f"keep must not be negative, got {num_retained}")
        snapshots = [
            folder
            for folder in self.history()
            if posixpath.basename(folder).startswith(_COMPLETE)
        ]
        return [
            folder
            for folder in snapshots[: -1 - num_retained]
            if self._files.exists(folder)
        ]

    def read(self, schema: StructType | str, table: str = "") -> DataFrame:
        """Read the current release, or one `table` in it, as Parquet. The result is empty if there is no release."""
        folder = self.current()
        return self._spark.read.schema(schema).parquet(
            *([f"{folder}/{table}"] if folder else [])
        )

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all releases of an incremental output as Parquet."""
        return self._spark.read.schema(schema).parquet(*self.history())

    @contextmanager
    def publishing(
        self, version: int | None = None, complete: bool = False
    ) -> Iterator[str]:
        """Yield a new output folder and publish it if the block exits without an error.

        A `complete` release is a full snapshot of the output. Other releases are incremental and never superseded.
        """
        if version is None:
            version = self.last_number() + 1
        folder = self._files.new_folder(
            self._root, _COMPLETE if complete else "release"
        )
        yield folder
        self._files.create_text(self._pointer(version), posixpath.basename(folder))

    def _pointer(self, version: int) -> str:
        return f"{self._root}/published/{version:012d}"

    def _folder(self, version: int) -> str:
        return f"{self._root}/{self._files.read_text(self._pointer(version))}"

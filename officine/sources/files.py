"""Utilities for small control files on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Persistent folders created by this run, keyed by absolute path.
_own_folders: dict[str, ManagedFolder] = {}


def make_unique_path(folder: str, prefix: str) -> str:
    """Return a unique path under `folder` that will not collide with other runs or retries."""
    return posixpath.join(folder, f"{prefix}-{uuid.uuid4().hex}")


class Files:
    """A Hadoop Files wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def identity(self, path: str) -> str:
        """Return a fingerprint (path, size and modification time) to detect when a file or folder is replaced."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return self.absolute(path)
        size_bytes = fs.getContentSummary(hadoop_path).getLength()
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        return f"{self.absolute(path)} {size_bytes} {modified_at}"

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or `[]` if it is missing. Skip hidden entries, as Spark does."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            make_unique_path(posixpath.dirname(path), ".draft")
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique folder path under `parent`. The folder persists unless this run calls `free` on it."""
        path = make_unique_path(parent, prefix)
        _own_folders[self.absolute(path)] = ManagedFolder(path, *self._locate(path))
        return path

    def free(self, path: str) -> bool:
        """Delete a folder only if `new_folder` allocated it in this run, and return whether it was deleted."""
        folder = _own_folders.pop(self.absolute(path), None)
        if folder:
            folder.remove()
        return folder is not None

    def temporary_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a temporary folder under `parent` that is deleted when the Spark application exits."""
        path = make_unique_path(parent, prefix)
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return ManagedFolder(path, fs, hadoop_path)


class ManagedFolder:
    """A folder created by this run. These are the only folders that the library deletes."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._located = hadoop_path

    def remove(self) -> None:
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)

"""A minimal wrapper around the Hadoop FileSystem API."""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# File systems that support atomic create-if-absent. Object stores are excluded because they emulate rename by copying.
_EXCLUSIVE_CREATE_SCHEMES = ("file", "hdfs", "swebhdfs", "webhdfs")


def uri_to_hadoop_path(uri: str) -> str:
    """Convert a URI from Spark's ``_metadata.file_path`` to the path format used in Hadoop listings."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


class FileSystem:
    """Wrapper for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern))
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Map each file Spark would read at ``path`` (a file or directory, non-recursive) to its size in bytes."""
        files = (
            status
            for status in self._fs.listStatus(self._path(path))
            if status.isFile()
        )
        sizes = {status.getPath().toString(): status.getLen() for status in files}
        return {
            file: size
            for file, size in sizes.items()
            if not file.rpartition("/")[2].startswith(("_", "."))
        }

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and directories that match a path or glob."""
        matches = self._fs.globStatus(self._path(pattern))
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @property
    def is_exclusive(self) -> bool:
        """Whether :meth:`create_exclusive` guarantees that exactly one concurrent caller succeeds."""
        return self._fs.getUri().getScheme() in _EXCLUSIVE_CREATE_SCHEMES

    def create_exclusive(self, path: str, text: str) -> bool:
        """Atomically create a file if it does not exist, and return whether it was created.

        This relies on rename failing when the target exists, as on HDFS. Rename overwrites on the local file system,
        so a hard link is used there instead.
        """
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if self._fs.getUri().getScheme() != "file":
                return self._fs.rename(temp_path, target)
            os.link(temp_path.toUri().getPath(), target.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(temp_path, False)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a handle to a uniquely named directory under ``parent``, without creating it."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        return ManagedFolder(path, self._fs, self._path(path))


class ManagedFolder:
    """A directory owned by this process. The library never deletes any other directory."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

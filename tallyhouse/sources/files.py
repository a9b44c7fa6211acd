"""Directory listing and small-file I/O on any file system Spark supports: local, HDFS or object storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

READ_CHUNK_BYTES = 16 << 10
SUCCESS_MARKER = "_SUCCESS"


class FileEntry(NamedTuple):
    name: str
    path: str
    size: int
    modified: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI that resolves consistently across sessions."""
        return self._fs.makeQualified(self._path(path)).toString()

    def count(self, directory: str) -> int:
        """Count the files and subdirectories in a directory, including hidden ones."""
        return len(self._fs.listStatus(self._path(directory)))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding the hidden ones that Spark also skips."""
        return (
            list(filter(_is_visible, self.matching(directory, "*")))
            if self.exists(directory)
            else []
        )

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted entry names in a directory that match a glob pattern."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory), glob_filter)
        )

    def entries(self, path: str) -> list[FileEntry]:
        """List the non-hidden files at ``path``, which may be a directory or a single file."""
        entries = []
        for status in (
            self._fs.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            file_path = status.getPath().toString()
            name = file_path.rpartition("/")[2]
            if _is_visible(name) and status.isFile():
                entries.append(
                    FileEntry(
                        name, file_path, status.getLen(), status.getModificationTime()
                    )
                )
        return sorted(entries)

    def read(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def lines(self, path: str) -> Iterator[bytes]:
        """Lazily yield a file's lines, including line endings. Compression is inferred from the file extension."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
        codec = codec_factory.getCodec(self._path(path))
        raw_stream = self._fs.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            remainder = b""
            while chunk := bytes(stream.readNBytes(READ_CHUNK_BYTES)):
                *complete_lines, remainder = (remainder + chunk).splitlines(
                    keepends=True
                )
                yield from complete_lines
            yield remainder

    def write(self, path: str, content: bytes) -> None:
        """Create a file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write(staging_path, content)
        self.move(staging_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_into(self, source: str, target: str) -> None:
        """Like :meth:`move`, but merge recursively into an existing target directory."""
        if not self._fs.isDirectory(self._path(target)):
            self.move(source, target)
            return
        for name in self.matching(source, "*"):
            if name != SUCCESS_MARKER:
                self.move_into(f"{source}/{name}", f"{target}/{name}")

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path under ``parent`` and delete anything left there on exit."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def make_temporary(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir


def _is_visible(name: str) -> bool:
    return bool(name) and not name.startswith(("_", "."))

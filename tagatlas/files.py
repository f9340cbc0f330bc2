"""Hadoop file system helpers for operations that the DataFrame API does not cover."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\{},*?\[\]])", r"\\\1", path)


def uris_to_paths(uris: Iterable[str]) -> list[str]:
    """Convert ``DataFrame.inputFiles`` URIs to paths that a DataFrameReader accepts."""
    return [escape_glob(unquote(uri)) for uri in uris]


class StorageDirectory:
    """A directory on cluster storage. Names are relative to it; "" is the directory itself."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._to_path(self.location).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return a file's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._to_path(self / name)).toUri().toString()

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._system.exists(self._to_path(self / name))

    def names(self, subdir: str) -> list[str]:
        """List a subdirectory's entries in sorted order, excluding hidden and marker files."""
        if not self.has(subdir):
            return []
        statuses = self._system.listStatus(self._to_path(self / subdir))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, which may span directory levels."""
        depth = pattern.strip("/").count("/") + 1
        statuses = self._system.globStatus(
            self._to_path(f"{escape_glob(self.location)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def size(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._to_path(self / name)).getLen()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._to_path(self / name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        tmp_path = self._to_path(self / f".{uuid.uuid4().hex}")
        target = self._to_path(self / name)
        stream = self._system.create(tmp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(tmp_path, target):
            raise FileExistsError(f"another writer has made {self / name}")

    def replace(self, name: str, parts: Iterable[bytes | tuple[str, int]]) -> None:
        """Concatenate parts into a file, atomically replacing any existing one.

        Each part is bytes or a ``(path, offset)`` pair. Files are streamed, never fully buffered.
        """
        hadoop = self._jvm.org.apache.hadoop
        is_local = self._system.getUri().getScheme() == "file"
        # Bypass local checksums: a checksum file cannot be replaced atomically with its data file.
        fs = self._system.getRawFileSystem() if is_local else self._system
        tmp_path = self._to_path(self / f".{uuid.uuid4().hex}")
        target = self._to_path(self / name)
        try:
            with closing(fs.create(tmp_path, False)) as output:
                for part in parts:
                    if isinstance(part, bytes):
                        output.write(part)
                        continue
                    path = self._to_path(part[0])
                    with closing(
                        path.getFileSystem(self._settings).open(path)
                    ) as source:
                        source.seek(part[1])
                        hadoop.io.IOUtils.copyBytes(
                            source, output, self._settings, False
                        )
            if not is_local:
                rename_options = self._gateway.new_array(hadoop.fs.Options.Rename, 1)
                rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
                context = hadoop.fs.FileContext.getFileContext(
                    fs.getUri(), self._settings
                )
                context.rename(tmp_path, target, rename_options)
            elif fs.isDirectory(target) or not fs.rename(tmp_path, target):
                raise OSError(f"{self / name} cannot be replaced")
        finally:
            fs.delete(tmp_path, False)

    def move(self, name: str, destination: str) -> None:
        """Move a file to a new location on the same file system."""
        target = self._to_path(destination)
        if not self._system.exists(parent_dir := target.getParent()):
            self._system.mkdirs(parent_dir)
        if not self._system.rename(self._to_path(self / name), target):
            raise OSError(f"{self / name} cannot be moved to {destination}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Callers must only pass names they generated."""
        self._system.delete(self._to_path(self / name), True)

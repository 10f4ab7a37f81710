"""Hadoop file system operations that the DataFrame API does not provide."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_FIRST_LINE_LENGTH = 1 << 16


def join(base_path: str, *names: str) -> str:
    """Join path components onto a base path."""
    return "/".join([base_path.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper for a path's Hadoop file system, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file; fails if the destination exists."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"could not rename {path} to {new_path}")

    def create_marker(self, path: str) -> None:
        """Create an empty file; fails if the file exists."""
        self._hadoop.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; fails if the file exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small text file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a possibly compressed text file, or None if it is empty."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        codec = codec_factory(self._hadoop.getConf()).getCodec(self._path(path))
        raw_stream = self._hadoop.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            lines = stream.readNBytes(_MAX_FIRST_LINE_LENGTH).splitlines()
        return lines[0].decode("utf-8-sig", "replace") if lines else None

    def make_own_folder(self, path: str, temporary: bool = False) -> None:
        """Create and track a directory; fails if it exists. If temporary, it is deleted on exit."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        self.make_folder(path)
        self._own.add(path)
        if temporary:
            self._hadoop.deleteOnExit(self._path(path))

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory owned by this instance. Other paths raise ``PermissionError``."""
        if path not in self._own:
            raise PermissionError(f"{path} was not created by this run")
        self._own.remove(path)
        self._hadoop.delete(self._path(path), True)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that the job fails fast."""
    if FileSystem(spark, path).exists(path):
        raise FileExistsError(f"{path} exists already and is not replaced")

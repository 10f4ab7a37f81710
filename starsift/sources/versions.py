"""Versioned output that is committed atomically and never overwrites earlier versions."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starsift.sources.filesystem import FileSystem, escape_glob, join

_COMMIT_MARKER = "_COMMITTED"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. Nothing was changed, so it is safe to retry."""


class VersionedFolder:
    """A folder of numbered versions, each visible only once it contains a commit marker.

    A writer populates a new subfolder and creates the marker last. An interrupted write leaves an
    uncommitted folder that readers and later writers skip. Creating one empty file is atomic even
    on object stores, where renaming a folder is not.

    Designed for one writer at a time. If two runs do overlap, the later commit is rejected,
    unless both commit at the same instant.
    """

    def __init__(self, spark: SparkSession, path: str, label: str = "version"):
        self.path = path
        self._label = label
        self._files = FileSystem(spark, path)
        self._own: list[str] = []

    def committed(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return [
            self._subfolder(number) for number in self._numbers(f"/{_COMMIT_MARKER}")
        ]

    def find_latest(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        for subfolder in map(self._subfolder, reversed(self._numbers())):
            if self._files.exists(join(subfolder, _COMMIT_MARKER)):
                return subfolder
        return None

    def latest(self) -> str:
        """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
        latest = self.find_latest()
        if latest is None:
            raise FileNotFoundError(f"{self.path} holds no finished {self._label}")
        return latest

    def require_unchanged(self, since: str | None) -> None:
        """Raise ``ConcurrentWriteError`` unless ``find_latest`` still returns ``since``."""
        if self.find_latest() != since:
            raise ConcurrentWriteError(
                f"another run has written to {self.path} in the meantime"
            )

    def is_started(self) -> bool:
        """Return whether any version subfolder exists, committed or not."""
        return bool(self._numbers())

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new, empty subfolder, and commit it if the ``with`` block succeeds."""
        latest = self.find_latest()
        subfolder = self._subfolder(max(self._numbers(), default=0) + 1)
        self._files.make_own_folder(subfolder)
        yield subfolder
        self.require_unchanged(since=latest)
        self._files.create_marker(join(subfolder, _COMMIT_MARKER))
        self._own.append(subfolder)

    def discard_own(self, keep: int) -> None:
        """Delete all but the latest ``keep`` of the versions published by this instance."""
        while len(self._own) > max(keep, 1):
            self._files.remove_own_folder(self._own.pop(0))

    def _subfolder(self, number: int) -> str:
        return join(self.path, f"{self._label}-{number:06d}")

    def _numbers(self, suffix: str = "") -> list[int]:
        paths = self._files.glob(
            join(escape_glob(self.path), f"{self._label}-*{suffix}")
        )
        matches = (
            re.search(rf"/{self._label}-([0-9]+){suffix}$", path) for path in paths
        )
        return sorted(int(match[1]) for match in matches if match)

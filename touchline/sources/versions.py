"""Versioned output directories that make plain Spark writes atomic and safe to retry.

Overwriting a path in place deletes the old data before the new data exists, and fails outright when the plan
reads that same path. Each write therefore goes to a new directory, ``<number>-<kind>[-<tag>]``, and is committed by
a ``_SUCCESS`` marker. A full write may retain earlier files in place by listing them in a ``_KEPT`` manifest.
Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from touchline.sources import files

FULL = "full"
DELTA = "delta"

_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-({FULL}|{DELTA})(?:-([\w.-]+))?")

# Version directories created by this process. It may only delete files from these directories.
written_in_this_run: set[str] = set()


class Version(NamedTuple):
    """A table version: either a ``full`` snapshot or a ``delta`` on top of earlier versions."""

    number: int
    kind: str
    tag: str | None
    path: str


class VersionedFolder:
    """The version history of a single table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def live(self) -> list[Version]:
        """Return the latest committed snapshot and all deltas committed after it, oldest first."""
        versions = []
        for version in filter(self._is_finished, reversed(self._started())):
            versions.append(version)
            if version.kind == FULL:
                break
        return versions[::-1]

    def paths(self) -> list[str]:
        """Return the live data files and directories, oldest first, or an empty list if nothing is committed."""
        version_dirs = [version.path for version in self.live()]
        if not version_dirs or not files.exists(
            self.spark, manifest := f"{version_dirs[0]}/_KEPT"
        ):
            return version_dirs
        return [
            *(
                f"{self.path}/{name}"
                for name in files.read_file(self.spark, manifest).splitlines()
            ),
            *version_dirs,
        ]

    def obsolete_files(self) -> list[str]:
        """Return data files that new readers no longer need. Their directories record the tags and must be kept."""
        latest = max((version.number for version in self.live()), default=0)
        older_files = files.parquet_sizes(
            self.spark, [v.path for v in self._started() if v.number < latest]
        )
        return sorted(
            older_files.keys() - files.parquet_sizes(self.spark, self.paths())
        )

    def has(self, tag: str) -> bool:
        """Return whether a version with this tag has been committed."""
        return any(
            version.tag == tag and self._is_finished(version)
            for version in self._started()
        )

    def tags(self, prefix: str = "") -> Iterator[str]:
        """Return the tags of committed versions, newest first, optionally filtered by ``prefix``."""
        tagged = [
            version
            for version in self._started()
            if version.tag and version.tag.startswith(prefix)
        ]
        return (
            version.tag for version in reversed(tagged) if self._is_finished(version)
        )

    def next_version(self, kind: str, tag: str | None = None) -> Version:
        """Return the version for the next write. Directories from failed writes are never reused."""
        number = 1 + max((version.number for version in self._started()), default=0)
        name = f"{number:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        return Version(number, kind, tag, f"{self.path}/{name}")

    def write(
        self,
        kind: str,
        tag: str | None,
        write_fn: Callable[[Version], None],
        keep_paths: Sequence[str] = (),
    ) -> bool:
        """Write a new version with ``write_fn`` and commit it. Skip and return False if the tag is already committed."""
        if tag and self.has(tag):
            return False
        version = self.next_version(kind, tag)
        write_fn(version)
        written_in_this_run.add(version.path)
        if keep_paths:
            relative_paths = (path.removeprefix(f"{self.path}/") for path in keep_paths)
            files.create_file(
                self.spark, f"{version.path}/_KEPT", "\n".join(relative_paths)
            )
        files.create_file(self.spark, f"{version.path}/_SUCCESS")
        return True

    def _started(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
            ),
        )
        return [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_finished(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")

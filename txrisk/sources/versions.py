"""Atomic outputs: a directory of numbered versions, each committed by a marker file.

    v000001-start/           data of a published version
    v000002-delivery-7/      in progress or left by an interrupted run; not visible to readers
    _published/v000001-start
    _begun/1, _begun/2       let one existence check detect a stale cached marker listing

Commits do not rely on renames, so they are as safe on an object store as on HDFS. Each directory
supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from txrisk.sources import files

_PUBLISHED_MARKER_DIR = "_published"
_STARTED_MARKER = "_begun"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-([\w.-]+)")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str


class VersionedFolder:
    """Publishes versions of a job's output and lists the published ones."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)
        self._made: dict[str, files.ManagedFolder] = {}
        self._known: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        if self._known is None or files.exists(
            self._spark, self._begun(self._next_number())
        ):
            marker_names = files.list_names(
                self._spark, files.join_path(self._path, _PUBLISHED_MARKER_DIR)
            )
            self._known = sorted(
                Version(int(match[1]), match[2], files.join_path(self._path, match[0]))
                for match in map(_VERSION_NAME_PATTERN.fullmatch, marker_names)
                if match
            )
        return list(self._known)

    def latest(self) -> Version | None:
        return max(self.versions(), default=None)

    def publish(
        self, write_fn: Callable[[str], object], label: str | None = None
    ) -> Version:
        """Call `write_fn` with the next version's directory, then commit that version.

        Retrying an interrupted run with the same label reuses the directory, so `write_fn` can resume.
        """
        previous_versions = self.versions()
        number = self._next_number()
        label = label or uuid.uuid4().hex[:12]
        version_name = f"v{number:06d}-{label}"
        if not _VERSION_NAME_PATTERN.fullmatch(version_name):
            raise ValueError(
                f"a label takes letters, digits, '.', '_' and '-' only: {label!r}"
            )
        path = files.join_path(self._path, version_name)
        if not files.exists(self._spark, path):
            self._made[path] = files.ManagedFolder(self._spark, path)
        write_fn(path)
        files.write_text(self._spark, self._begun(number))
        files.write_text(
            self._spark,
            files.join_path(self._path, _PUBLISHED_MARKER_DIR, version_name),
        )
        self._known = [*previous_versions, Version(number, label, path)]
        return self._known[-1]

    def release(self, version: Version) -> None:
        """Delete a superseded version's data, but only if this instance created it."""
        if version.path in self._made:
            self._made.pop(version.path).remove()

    def _next_number(self) -> int:
        return self._known[-1].number + 1 if self._known else 1

    def _begun(self, number: int) -> str:
        return files.join_path(self._path, _STARTED_MARKER, str(number))

"""Atomic writes to a directory on any file system that Spark can access.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure loses both. Instead, each
write goes to a new subdirectory and is then committed with an empty marker file. Nothing is deleted, so in-flight
readers keep a consistent snapshot. Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from platewatch.sources.folders import HadoopFolder

_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
_MARKER_PATTERN = re.compile(rf"([0-9]+)\.([0-9]+)\.([0-9a-f]+)\.({_LABEL_PATTERN})")
_KIND_PREFIX = "kind."
_log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Commit:
    """A committed write. Supersedes all earlier commits numbered ``replaces_from`` or higher."""

    number: int
    replaces_from: int
    label: str
    path: str


class TableKindError(ValueError):
    """Raised when a directory's table kind differs from the requested one, so reading it would return wrong rows."""


def get_active_commits(history: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active_commits: list[Commit] = []
    for commit in history:
        while active_commits and active_commits[-1].number >= commit.replaces_from:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def get_next_commit_number(history: Sequence[Commit]) -> int:
    """Return the next commit number, starting at 1."""
    return history[-1].number + 1 if history else 1


def read_table_kind(spark: SparkSession, root: str) -> str | None:
    """Return the table kind recorded in a directory's commit log, if any."""
    return _parse_table_kind(
        HadoopFolder(spark, f"{root.rstrip('/')}/_commits").names()
    )


def _parse_table_kind(markers: Sequence[str]) -> str | None:
    return next(
        (
            name.removeprefix(_KIND_PREFIX)
            for name in markers
            if name.startswith(_KIND_PREFIX)
        ),
        None,
    )


class CommitFolder:
    """A table directory whose data consists of the subdirectories of its active commits.

    ``kind`` determines how commits combine into a table. It is recorded on first commit and validated on every read.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str = "table"):
        self.root = root.rstrip("/")
        self.kind = kind
        self._markers = HadoopFolder(spark, f"{self.root}/_commits")

    def history(self) -> list[Commit]:
        """Return the full commit history, oldest first."""
        marker_names = self._markers.names()
        if (kind := _parse_table_kind(marker_names)) not in (None, self.kind):
            raise TableKindError(
                f"{self.root} holds a table of the kind {kind!r}, not {self.kind!r}"
            )
        matches = map(_MARKER_PATTERN.fullmatch, marker_names)
        return sorted(
            Commit(
                int(number),
                int(replaces_from),
                label,
                f"{self.root}/{number}-{write_id}",
            )
            for number, replaces_from, write_id, label in (
                match.groups() for match in matches if match
            )
        )

    def live(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        return get_active_commits(self.history())

    def published(self) -> list[Commit]:
        """Return the active commits, raising ``FileNotFoundError`` if there are none."""
        if not (active_commits := self.live()):
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return active_commits

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits. New readers do not need them, so a retention policy may delete them."""
        active_commits = set(self.live())
        return [
            commit.path for commit in self.history() if commit not in active_commits
        ]

    def has(self, label: str) -> bool:
        """Return whether a write with this label was ever committed."""
        return any(commit.label == label for commit in self.history())

    @contextmanager
    def commit(
        self,
        label: str = "write",
        replaces_from: int | None = None,
        after: Sequence[Commit] | None = None,
    ) -> Iterator[str]:
        """Yield a new output path and commit it only if the block succeeds.

        ``after`` is the commit history the write is based on, if the caller has already loaded it.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits, hyphens and underscores: {label!r}"
            )
        number = get_next_commit_number(self.history() if after is None else after)
        write_id = uuid.uuid4().hex[:12]
        path = f"{self.root}/{number:08d}-{write_id}"
        yield path
        if get_next_commit_number(self.history()) != number:
            raise RuntimeError(
                f"Another writer committed to {self.root} meanwhile; this write was not published"
            )
        if number == 1 and not _parse_table_kind(self._markers.names()):
            self._markers.create_empty(_KIND_PREFIX + self.kind)
        self._markers.create_empty(
            f"{number:08d}.{replaces_from or number}.{write_id}.{label}"
        )
        _log.info("Published %s", path)

    @contextmanager
    def replace(self, label: str = "write") -> Iterator[str]:
        """Like ``commit``, but supersede all previous commits."""
        with self.commit(label, replaces_from=1) as path:
            yield path

    def current(self) -> str:
        """Return the path of the latest commit."""
        return self.published()[-1].path

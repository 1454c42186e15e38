"""Table commit log: one small, numbered JSON file per version, listing the table's segments.

A *segment* is a ``write_id=<id>/period=<day, month or "all">`` directory of Parquet files.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field

from quoteloom.sources.files import Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, as recorded in its commit file.

    Attributes:
        segments: the table's segment directories, mapped to their size in bytes.
        position: the last processed source position, usually an upstream table's version.
        added: the segments containing rows added in this version.
        revised: the periods in which this version updated or deleted existing rows.
    """

    version: int = 0
    schema: str = ""
    segments: dict[str, int] = field(default_factory=dict)
    position: int = 0
    added: list[str] = field(default_factory=list)
    revised: list[str] = field(default_factory=list)

    @property
    def periods(self) -> set[str]:
        return get_segment_periods(self.segments)


class CommitLog:
    """A single reader's or writer's view of a table's commit files."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._latest = Snapshot()
        self._built_on = self.latest().version

    def latest(self) -> Snapshot:
        """Return the latest snapshot.

        Versions are consecutive, so an exponential search avoids listing every commit file.
        """
        version, stride = self._latest.version, 1
        while stride:
            if self._folder.exists(_commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._latest = latest = self.load(version)
        return latest

    def load(self, version: int) -> Snapshot:
        latest = self._latest
        if version == latest.version:
            return latest
        if version == 0:
            return Snapshot()
        return Snapshot(**json.loads(self._folder.read_text(_commit_path(version))))

    def add(self, staged: Snapshot) -> None:
        """Commit a staged snapshot, skipping no-op commits to an existing table.

        Raises ``FileExistsError`` if another writer has committed since this log was opened or
        last attempted a commit, as the staged changes could duplicate or undo that writer's work.
        """
        base = self.latest()
        expected_version = self._built_on
        self._built_on = base.version
        if base.version and base.schema != staged.schema:
            raise ValueError(
                f"{self._folder.location} has other columns: {base.schema}"
            )
        if base.version != expected_version or staged.version != base.version + 1:
            raise FileExistsError(f"another writer has changed {self._folder.location}")

        has_changes = (staged.segments, staged.position) != (
            base.segments,
            base.position,
        )
        if has_changes or not base.version:
            self._folder.create_text(
                _commit_path(staged.version), json.dumps(asdict(staged))
            )
            self._latest, self._built_on = staged, staged.version
            logger.info(
                "committed version %d of %s", staged.version, self._folder.location
            )


def period_of(segment: str) -> str:
    return segment.rpartition("period=")[2]


def get_segment_periods(segments: Iterable[str]) -> set[str]:
    return {period_of(segment) for segment in segments}


def filter_segments(
    segments: Iterable[str], periods: Collection[str] | None
) -> list[str]:
    """Return the segments in ``periods``, or all segments if ``periods`` is None."""
    return [
        segment
        for segment in segments
        if periods is None or period_of(segment) in periods
    ]


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"

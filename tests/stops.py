"""Fault injection that fails jobs after they write data but before they commit it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from quoteloom.sources.table import Snapshot, Table

Persist = Callable[[Callable[[], object], Path], int]
"""Retries a job that writes tables under a directory until it succeeds; returns the failure count."""


@contextmanager
def stops_before_every_commit() -> Iterator[Persist]:
    """Fail the first commit attempt for every table version, and yield a retry helper."""
    original_commit, failed_commits = Table.commit, []

    def flaky_commit(table: Table, staged: Snapshot) -> None:
        if (table.path, staged.version) not in failed_commits:
            failed_commits.append((table.path, staged.version))
            raise InterruptedError("stopped before the commit")
        original_commit(table, staged)

    def count_failed_commits(root_dir: Path) -> int:
        return sum(Path(path).is_relative_to(root_dir) for path, _ in failed_commits)

    def run_with_retries(job: Callable[[], object], root_dir: Path) -> int:
        for retries in count():
            failures_before = count_failed_commits(root_dir)
            try:
                job()
                return retries
            except Exception:
                if count_failed_commits(root_dir) == failures_before:
                    raise

    with patch.object(Table, "commit", flaky_commit):
        yield run_with_retries

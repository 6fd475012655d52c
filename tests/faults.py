"""Fault injection helpers that crash a job just before or after it writes a commit marker."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from unittest.mock import patch

from evenhand.sources.storage import Folder


class Stop(Exception):
    """Raised to simulate the process being killed."""


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, to detect writes by a rerun."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def stop_before_marker(marker: str, after: int = 0):
    """Allow ``after`` matching marker writes, then crash between writing data and its marker."""
    return _crash_at_marker(marker, after, write_it=False)


def stop_after_marker(marker: str):
    """Crash after the marker is written, but before Spark commits the batch to its checkpoint."""
    return _crash_at_marker(marker, 0, write_it=True)


def _crash_at_marker(marker: str, after: int, write_it: bool):
    original_write_marker = Folder.write_marker
    match_counter = count()

    def failing_write_marker(folder: Folder, name: str, text: str = "") -> None:
        should_crash = name.endswith(marker) and next(match_counter) >= after
        if write_it or not should_crash:
            original_write_marker(folder, name, text)
        if should_crash:
            raise Stop(f"stopped at {name}")

    return patch.object(Folder, "write_marker", failing_write_marker)

"""Fault injection helpers for simulating a job crash at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from rotaledger.sources.folders import Folder


@contextmanager
def stopping_at(place: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure at the version whose path contains `place` and expect the block to raise.

    It fails once the data is written: just before the commit, or just after if `after_commit`.
    """
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        should_fail = place in f"{folder.path}/{name}"
        if after_commit or not should_fail:
            original_write_text(folder, name, text)
        if should_fail:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "write_text", failing_write_text)
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }

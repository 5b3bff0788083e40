"""Helpers to simulate a job crashing after it writes data but before it writes the commit marker."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from turnout.sources.folders import Folder


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_marking(skip: int = 0) -> Iterator[None]:
    """Raise ``Stopped`` instead of writing a marker, after the first ``skip`` writes succeed."""
    original_mark = Folder.mark
    allowed_writes = iter(range(skip))

    def mark_or_raise(folder: Folder, name: str) -> None:
        if next(allowed_writes, None) is None:
            raise Stopped(name)
        original_mark(folder, name)

    with mock.patch.object(Folder, "mark", mark_or_raise):
        yield

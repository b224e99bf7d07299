"""Fault injection helpers for failing a job mid-run."""

from contextlib import contextmanager

import pytest

from tracemill.sources.tables import AppendTable


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_writing(table_name: str, after_versions: int = 0):
    """Inject and expect a crash just before a commit to the table, once it has ``after_versions`` versions."""
    original_commit = AppendTable.commit

    def failing_commit(table, rows, version=None):
        if table.path.endswith(table_name) and (
            not after_versions or table.has_version(after_versions - 1)
        ):
            raise Stopped
        return original_commit(table, rows, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(AppendTable, "commit", failing_commit)
        yield

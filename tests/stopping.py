"""Fault injection helpers that simulate a job crash just before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from supplyloom.sources import files


@contextmanager
def stopped_at(commit: str, once_committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure at the first commit file whose path contains ``commit``."""
    original_create = files.create

    def create_or_fail(spark, path, content):
        if once_committed or commit not in path:
            original_create(spark, path, content)
        if commit in path:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(files, "create", create_or_fail)
        yield


@contextmanager
def stopped_before(module: object, step: str) -> Iterator[None]:
    """Inject and expect a failure on the first call to the function ``step`` in ``module``."""

    def fail(*_):
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(module, step, fail)
        yield


def commit_count(folder: str, table: str) -> int:
    """Return the number of commits to a table."""
    return len(list(Path(folder, table, "_commits").glob("*.json")))

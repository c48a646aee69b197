"""Fault injection for interrupting jobs. Every write is committed by a rename, so failures are injected there."""

import threading
from collections.abc import Callable
from itertools import count

import pytest

from cartilha.sources.files import Folder
from cartilha.sources.lakehouse import Lakehouse


class WriteFaultInjector:
    """Simulates a crash by failing all writes to a lakehouse after a given number of commits."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.commits_left: dict[str, int] = {}
        self.lock = threading.Lock()
        original_rename = Folder.rename

        def rename_or_fail(folder: Folder, name: str, new_name: str) -> None:
            self._spend(folder.path)
            original_rename(folder, name, new_name)

        monkeypatch.setattr(Folder, "rename", rename_or_fail)

    def _spend(self, path: str) -> None:
        with self.lock:
            for root in filter(path.startswith, list(self.commits_left)):
                self.commits_left[root] -= 1
                if self.commits_left[root] < 0:
                    raise OSError("storage went away")

    def after(self, lake: Lakehouse, commits: int) -> None:
        self.commits_left[lake.root.path] = commits

    def survive(self, lake: Lakehouse, job: Callable):
        """Retry the job until it succeeds, injecting a failure after n commits on the nth attempt."""
        for commits in count(1):
            self.after(lake, commits)
            try:
                result = job()
            except Exception:
                if self.commits_left[lake.root.path] >= 0:
                    raise
            else:
                del self.commits_left[lake.root.path]
                return result

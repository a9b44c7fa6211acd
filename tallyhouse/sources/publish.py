"""Staged commit protocol: new files replace existing ones only after they have all been written.

Overwriting in place loses data if the job fails midway or reads from the path it overwrites. Instead,
changes are staged in a hidden sibling directory and marked ready with a single rename. The commit then
moves the files into place; if it is interrupted, the next reader or writer completes it. Replaced files
are archived, never deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError

from tallyhouse.sources.files import HadoopFileSystem

# Commit timeout: a writer whose commit is still pending after this long is assumed to have been killed.
PATIENCE_SECONDS = 600
POLL_SECONDS = 0.2


class Publisher:
    """Commits changes to ``target_dir`` for one writer at a time. ``archive_dir`` must be on the same file system."""

    def __init__(self, fs: HadoopFileSystem, target_dir: str, archive_dir: str) -> None:
        self._files, self._archive = fs, archive_dir
        self._parent, _, self._name = target_dir.rpartition("/")
        self._ready = f"{self._parent}/_{self._name}-ready"

    @contextmanager
    def change(self, entries_to_replace: Iterable[str] | None = None) -> Iterator[str]:
        """Yield a staging path and commit it on success, replacing the given entries (default: the whole directory)."""
        self.settle()
        with self._files.own_folder(
            self._parent, f"_{self._name}-draft"
        ) as staging_dir:
            yield f"{staging_dir}/new"
            names = (
                [self._name]
                if entries_to_replace is None
                else [f"{self._name}/{name}" for name in entries_to_replace]
            )
            outgoing = [
                name for name in names if self._files.exists(f"{self._parent}/{name}")
            ]
            plan = {"outgoing": outgoing, "since": time.time()}
            self._files.write(f"{staging_dir}/plan.json", json.dumps(plan).encode())
            self._files.move(staging_dir, self._ready)
        self._put_in_place(outgoing)

    def settle(self) -> None:
        """Wait for any pending commit, and complete it if its writer has timed out."""
        while plan := self._pending_plan():
            if time.time() - plan["since"] >= PATIENCE_SECONDS:
                self._put_in_place(plan["outgoing"])
            else:
                time.sleep(POLL_SECONDS)

    def _pending_plan(self) -> dict | None:
        path = f"{self._ready}/plan.json"
        try:
            return (
                json.loads(self._files.read(path)) if self._files.exists(path) else None
            )
        except Py4JJavaError:
            if self._files.exists(path):
                raise
            return None

    def _put_in_place(self, outgoing: list[str]) -> None:
        """Commit the staged files and archive the ``outgoing`` paths. Safe to retry after an interruption."""
        fs, ready_dir = self._files, self._ready
        for name in outgoing:
            if not fs.exists(f"{ready_dir}/old-{name}"):
                fs.move(f"{self._parent}/{name}", f"{ready_dir}/old-{name}")
        if fs.exists(f"{ready_dir}/new"):
            fs.move_into(f"{ready_dir}/new", f"{self._parent}/{self._name}")
        fs.move(
            ready_dir,
            f"{self._archive}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}",
        )

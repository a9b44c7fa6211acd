"""Append-only audit log for loads, with a start event and an end event for each step.

Each event is written to its own small JSON file, so concurrent steps can log without
coordination. A failed step leaves a start event with no end event.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import to_ddl
from tallyhouse.sources.warehouse import Warehouse

LOG_FOLDER = "logs/dag_logs"
LOG_COLUMNS = {
    "run_id": "string",
    "dag_id": "string",
    "task_id": "string",
    "load_date": "date",
    "event": "string",
    "message": "string",
    "operation_start_time": "timestamp",
    "operation_end_time": "timestamp",
    "rows_read": "bigint",
    "rows_repeated": "bigint",
    "rows_rejected": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "rows_unchanged": "bigint",
}


class AuditLog:
    """Writes audit events for a single job run."""

    def __init__(
        self, warehouse: Warehouse, dag_id: str, run_id: str | None = None
    ) -> None:
        self.dag_id = dag_id
        self.run_id = run_id or uuid.uuid4().hex
        self._files = warehouse.files
        self._folder = f"{warehouse.folder}/{LOG_FOLDER}/" + quote(
            f"{dag_id}-{self.run_id}", safe=""
        )

    def start(self, task_id: str, load_date: date | None = None) -> None:
        self._append(task_id, load_date, "start", {"message": f"{task_id} started"})

    def end(self, task_id: str, load_date: date | None = None, **counts: int) -> None:
        self._append(
            task_id, load_date, "end", {"message": f"{task_id} finished", **counts}
        )

    @contextmanager
    def step(
        self, task_id: str, load_date: date | None = None
    ) -> Iterator[dict[str, int]]:
        """Log a step's start and end. Row counts added to the yielded dict are included in the end event."""
        counts: dict[str, int] = {}
        self.start(task_id, load_date)
        yield counts
        self.end(task_id, load_date, **counts)

    def has_finished(self, task_id: str, load_date: date | None = None) -> bool:
        """Return whether any attempt of this run has already logged an end event for the step."""
        return any(
            name.startswith(_build_file_prefix(task_id, load_date, "end"))
            for name in self._files.names(self._folder)
        )

    def _append(
        self,
        task_id: str,
        load_date: date | None,
        event: str,
        details: dict[str, object],
    ) -> None:
        record = {
            "run_id": self.run_id,
            "dag_id": self.dag_id,
            "task_id": task_id,
            "load_date": load_date and load_date.isoformat(),
            "event": event,
            f"operation_{event}_time": datetime.now(timezone.utc).isoformat(
                timespec="microseconds"
            ),
            **details,
        }
        file_name = (
            f"{_build_file_prefix(task_id, load_date, event)}{uuid.uuid4().hex}.json"
        )
        self._files.publish(f"{self._folder}/{file_name}", json.dumps(record).encode())


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Read the audit events for all runs."""
    log_dir = f"{warehouse.folder}/{LOG_FOLDER}"
    return warehouse.spark.read.json(
        [log_dir] if warehouse.files.exists(log_dir) else [],
        schema=to_ddl(LOG_COLUMNS),
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        recursiveFileLookup=True,
    )


def _build_file_prefix(task_id: str, load_date: date | None, event: str) -> str:
    return f"{task_id}-{load_date or 'undated'}-{event}-"

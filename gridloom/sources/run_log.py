"""Run log that records the start and final status of each job."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from gridloom.functions.times import utc_now
from gridloom.sources.files import Folder
from gridloom.sources.inputs import SCHEMAS
from gridloom.sources.literals import empty_table

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
ALL_COUNTRIES = "ALL"


@dataclass
class Run:
    """Run metrics. A job sets ``records`` to the row count to report in its SUCCESS event."""

    records: int = 0


@dataclass(frozen=True)
class RunLog:
    """A log stored as one small JSON file per event, using the ``process_events`` input schema.

    Writing an event does not trigger a Spark job, so failures can be logged even if all executors are lost.
    """

    folder: Folder

    @contextmanager
    def run(self, process_name: str, start: datetime | None = None) -> Iterator[Run]:
        """Log RUNNING at ``start`` (default: now), then SUCCESS or FAILED. Exceptions are re-raised."""
        start = start or utc_now()
        monotonic_start = time.monotonic()

        def now() -> datetime:
            return start + timedelta(seconds=time.monotonic() - monotonic_start)

        run = Run()
        self._add(process_name, RUNNING, start, run.records)
        try:
            yield run
        except BaseException as error:
            self._add(
                process_name,
                FAILED,
                now(),
                run.records,
                f"{type(error).__name__}: {error}",
            )
            raise
        self._add(process_name, SUCCESS, now(), run.records)

    def events(self) -> DataFrame:
        spark = self.folder.spark
        schema = SCHEMAS["process_events"]
        if not self.folder.exists():
            return empty_table(spark, schema)
        return spark.read.schema(schema).json(self.folder.path)

    def _add(
        self,
        process_name: str,
        status: str,
        logged_at: datetime,
        record_count: int,
        error: str | None = None,
    ) -> None:
        event = {
            "event_id": time.time_ns(),
            "process_name": process_name,
            "country_code": ALL_COUNTRIES,
            "status": status,
            "records_processed": record_count,
            "error_message": error,
            "logged_at": logged_at.isoformat(),
        }
        self.folder.add_file(f"{uuid.uuid4().hex}.json", json.dumps(event))

"""Shared job infrastructure: CLI registration, output directories and audit logging."""

import json
import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import ConflictError
from samplekit.sources.files import Folder
from samplekit.sources.scratch import get_scratch_dir
from samplekit.sources.tables import StoredTable

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}

OUTPUT_DATABASE_SETTING = "spark.samplekit.outputDatabase"

_DESIGN_FILE = "design.json"

logger = logging.getLogger("samplekit")


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir, **options)`` function as a CLI job and return it unchanged."""
    JOBS[function.__name__] = function
    return function


class Run:
    """A single execution of a job that writes output.

    Rerunning with the same ``output_dir`` replaces, appends to or resumes the existing output.
    If it is omitted, the run uses a new directory under the cluster's shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.job_name = job_name
        self.started = datetime.now(timezone.utc)
        self.run_id = f"{self.started:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        output_dir = output_dir or f"{get_scratch_dir(spark)}/{job_name}-{self.run_id}"
        self.folder = Folder(spark, output_dir)
        self._events = 0

    def table(self, name: str, **table_options: Any) -> StoredTable:
        """Return a :class:`StoredTable` in the output directory, forwarding ``table_options``."""
        return StoredTable(self.spark, f"{self.folder.path}/{name}", **table_options)

    def publish(self, name: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Replace a table's contents with ``rows`` and return the data read back from storage.

        If the session configures an output database, the table is also registered there.
        """
        table = self.table(name).replace(rows, notes={"run_id": self.run_id, **notes})
        if database := self.spark.conf.get(OUTPUT_DATABASE_SETTING, ""):
            table.expose_as(f"{database}.{name}")
        return table.read()

    @property
    def has_design(self) -> bool:
        """Whether an earlier run pinned its options for this output directory."""
        return self.folder.has(_DESIGN_FILE)

    def fix_design(self, **options: Any) -> None:
        """Pin the output directory's options; raise ``ConflictError`` if they differ on resume."""
        design = {name: str(value) for name, value in options.items()}
        if not self.has_design:
            self.folder.create_json(_DESIGN_FILE, design)
        elif (saved_design := self.folder.read_json(_DESIGN_FILE)) != design:
            raise ConflictError(
                f"{self.folder.path} was started with other options: {saved_design}"
            )

    def record(self, event: str, *, warn: bool = False, **log_fields: Any) -> None:
        """Log a structured event and persist it under ``log/``. Never pass identifiers or salts."""
        self._events += 1
        entry = {
            "job": self.job_name,
            "run_id": self.run_id,
            "event": event,
            **log_fields,
        }
        logger.log(
            logging.WARNING if warn else logging.INFO,
            "%s",
            json.dumps(entry, default=str),
        )
        self.folder.create_json(
            f"log/{self.run_id}-{self._events:03d}-{event}.json", entry
        )

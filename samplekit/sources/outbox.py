"""Deliver plain files to an external consumer using write-audit-publish.

The consumer is not version-aware, so the delivery directory must never contain duplicated rows or
files that failed their audit. Files are written and audited in staging, then moved into place::

    <output>/staging/<run>/...              in-progress or rejected writes
    <output>/delivery/[wave=<n>/]part-...   current files only
    <output>/superseded/<run>/...           files replaced by a later delivery

Nothing is deleted, and only directories containing this module's manifest are archived.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from samplekit.errors import ConflictError
from samplekit.runs import Run
from samplekit.sources.formats import FORMATS
from samplekit.sources.tables import Audit

DELIVERY = "delivery"
MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Layout:
    """The delivery file layout: ordered ``columns``, ``headers`` for renamed columns, and format."""

    columns: Sequence[str]
    headers: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "csv"
    delimiter: str = ","

    @property
    def names(self) -> list[str]:
        """The output column names after applying ``headers``."""
        return [self.headers.get(column, column) for column in self.columns]

    def describe(self) -> dict:
        """Return the layout as a dict for the manifest."""
        columns = [list(pair) for pair in zip(self.columns, self.names)]
        return {
            "columns": columns,
            "format": self.file_format,
            "delimiter": self.delimiter,
        }


class Outbox:
    """Manages the ``delivery`` directory of a run's output."""

    def __init__(self, run: Run, layout: Layout) -> None:
        self._run = run
        self._folder = run.folder
        self._layout = layout
        self._format = FORMATS[layout.file_format]

    @property
    def folders(self) -> list[str]:
        """The directories containing the current delivery files."""
        return [
            f"{self._folder.path}/{partition}" for partition in self._parts(DELIVERY)
        ]

    def read(self, template: DataFrame) -> DataFrame:
        """Read the delivered rows using the column names and types of ``template``."""
        return self._scan(DELIVERY, template)

    def deliver(
        self, df: DataFrame, audit: Audit, waves: Iterable[int] | None = None
    ) -> None:
        """Replace the entire delivery, or only the partitions listed in ``waves``.

        A listed wave with no rows in ``df`` is cleared.
        """
        partitions = [""] if waves is None else [f"/wave={wave}" for wave in waves]
        self._check_existing({f"{DELIVERY}{partition}" for partition in partitions})
        attempt_id = f"{self._run.run_id}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"staging/{attempt_id}"
        partition_by = [] if waves is None else ["wave"]
        output = df.select(*self._layout.columns, *partition_by).toDF(
            *self._layout.names, *partition_by
        )
        writer = (
            output.hint("rebalance", *partition_by)
            .write.format(self._format.name)
            .partitionBy(*partition_by)
        )
        writer.options(**self._format.write_options, sep=self._layout.delimiter)
        writer.save(f"{self._folder.path}/{staging_dir}")
        staged = [
            partition
            for partition in partitions
            if self._folder.has(f"{staging_dir}{partition}")
        ]
        for partition in staged:
            self._folder.create_json(
                f"{staging_dir}{partition}/{MANIFEST}", self._layout.describe()
            )
        audit(self._scan(staging_dir, df))

        for partition in partitions:
            if self._folder.has(f"{DELIVERY}{partition}"):
                self._folder.move(
                    f"{DELIVERY}{partition}", f"superseded/{attempt_id}{partition}"
                )
            if partition in staged:
                self._folder.move(f"{staging_dir}{partition}", f"{DELIVERY}{partition}")

    def _check_existing(self, target_partitions: set[str]) -> None:
        managed_partitions = self._parts(DELIVERY)
        for partition in target_partitions.difference(managed_partitions):
            if self._folder.has(partition):
                raise ConflictError(
                    f"{self._folder.path}/{partition} was not delivered by this job"
                )
        for partition in set(managed_partitions) - target_partitions:
            if (
                self._folder.read_json(f"{partition}/{MANIFEST}")
                != self._layout.describe()
            ):
                raise ConflictError(
                    f"{self._folder.path}/{partition} was delivered in another layout"
                )

    def _parts(self, base_dir: str) -> list[str]:
        if self._folder.has(f"{base_dir}/{MANIFEST}"):
            return [base_dir]
        wave_dirs = (f"{base_dir}/{name}" for name in self._folder.names_in(base_dir))
        return [
            wave_dir
            for wave_dir in wave_dirs
            if self._folder.has(f"{wave_dir}/{MANIFEST}")
        ]

    def _scan(self, base_dir: str, template: DataFrame) -> DataFrame:
        partition_by = [column for column in template.columns if column == "wave"]
        template = template.select(*partition_by, *self._layout.columns)
        if not (partitions := self._parts(base_dir)):
            return template.limit(0)
        schema = (
            template.select(*self._layout.columns, *partition_by)
            .toDF(*self._layout.names, *partition_by)
            .schema
        )
        reader = self._run.spark.read.format(self._format.name).schema(schema)
        reader.options(**self._format.read_options, sep=self._layout.delimiter)
        reader.option("basePath", f"{self._folder.path}/{base_dir}")
        df = reader.load(
            [f"{self._folder.path}/{partition}" for partition in partitions]
        )
        return df.toDF(*self._layout.columns, *partition_by).select(*template.columns)
